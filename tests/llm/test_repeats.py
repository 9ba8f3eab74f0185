"""Removal of repeated bytes and repeated words, against brute-force versions."""

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from foldscope.llm import buffers
from foldscope.llm.block_dedup import remove_repeated_words
from foldscope.llm.spans import later_occurrences
from foldscope.llm.suffix_dedup import _windows, remove_repeats, text_without_spans


def brute_force(units_by_doc, size):
    """Flags per document: units in a run of ``size`` that also starts earlier."""
    seen, flags = set(), []
    for units in units_by_doc:
        gone = [False] * len(units)
        for i in range(len(units) - size + 1):
            run = tuple(units[i:i + size])
            if run in seen:
                gone[i:i + size] = [True] * size
            seen.add(run)
        flags.append(gone)
    return flags


def made_up_texts(seed, n=60):
    """Texts invented for these tests: copies, shared passages, long runs of one letter, nulls."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts = [None, "", " ", "x" * 350, "x" * 280, "ab" * 200]
    while len(texts) < n:
        text = " ".join(rng.choices(vocabulary, k=rng.randint(1, 120)))
        kind = rng.random()
        if kind < 0.3:
            cut = rng.randint(0, len(text))
            a = rng.randint(0, 150)
            text = text[:cut] + passage[a:a + rng.randint(20, 250)] + text[cut:]
        elif kind < 0.5:
            old = rng.choice(texts) or ""
            at = rng.randint(0, len(old))
            text = old[:at] + rng.choice(["", "é", "new words here"]) + old[at:]
        texts.append(text)
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_removed_bytes_equal_brute_force(spark, seed, monkeypatch):
    monkeypatch.setattr(buffers, "SLICE_BYTES", 3000)
    texts = made_up_texts(seed)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(5)
    got = {r.id: r for r in remove_repeats(docs).collect()}
    data = [(t or "").encode() for t in texts]
    for i, gone in enumerate(brute_force(data, 100)):
        kept = bytes(b for b, g in zip(data[i], gone) if not g)
        runs = sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(data[i]), sum(gone), runs), i
        assert hashlib.sha256(got[i].kept).digest() == hashlib.sha256(kept).digest()


@pytest.mark.parametrize("seed", [3, 4])
def test_removed_words_equal_brute_force(spark, seed, monkeypatch):
    monkeypatch.setattr(buffers, "SLICE_BYTES", 3000)
    texts = made_up_texts(seed) + ["a b " * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.id: r for r in remove_repeated_words(docs, filter_bits=1 << 16).collect()}
    words = [(t or "").split() for t in texts]
    for i, gone in enumerate(brute_force(words, 20)):
        kept = " ".join(w for w, g in zip(words[i], gone) if not g)
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(words[i]), sum(gone), kept), i


def test_very_long_words_are_told_apart(spark):
    # Polynomial hashes modulo a power of two mix these two words up.
    ones = [i.bit_count() % 2 for i in range(2048)]
    last = ["".join("ab"[one ^ other] for one in ones) for other in (0, 1)]
    shared = " ".join(f"word{i}" for i in range(19))
    docs = spark.createDataFrame([(i, f"{shared} {word}") for i, word in enumerate([*last, last[0]])], "doc_id long, text string")
    assert {r.id: r.n_removed for r in remove_repeated_words(docs, filter_bits=1 << 16).collect()} == {0: 0, 1: 0, 2: 20}


def test_empty_table_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert remove_repeats(spark.createDataFrame([], schema)).count() == 0
    text = "a passage of more than one hundred bytes that was made up to be repeated word for word by the rows of this test"
    assert remove_repeated_words(spark.createDataFrame([], schema), filter_bits=1 << 16).count() == 0
    rows = remove_repeats(spark.createDataFrame([(7, text), (7, text), (None, text)], schema)).collect()
    assert sorted((r.id is None, r.n_removed) for r in rows) == [(False, len(text)), (False, len(text)), (True, 0)]


def test_the_earliest_of_many_equal_windows_stays(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, -7, 0, 3, 3, 3, 3, rng.randint(0, 40)]), key, start) for key in range(40) for start in range(3)]
    rng.shuffle(rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        spans = spark.createDataFrame([(h, k, s, s + 1) for h, k, s in rows], "hash long, key long, start int, stop int")
        got = sorted((r.key, r.start) for r in later_occurrences(spans).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    earliest = {h: min((k, s) for g, k, s in rows if g == h) for h, _, _ in rows if h is not None}
    assert got == sorted((k, s) for h, k, s in rows if earliest.get(h) != (k, s))


def test_windows_known_to_repeat_are_joined():
    text = "".join(random.Random(6).choices("abcdefgh", k=300))
    spans = np.array([[0, 201]], "<i8").tobytes()
    batch = pa.RecordBatch.from_pydict({"key": [1, 2], "text": [text, text], "spans": [spans, spans]})
    rows = pa.Table.from_batches(_windows(100)([batch])).to_pylist()
    assert len(rows) == 202 and [r for r in rows if r["hash"] is None] == [{"hash": None, "key": 2, "start": 0, "stop": 300}]


def test_cutting_a_large_batch_takes_little_more_than_its_texts():
    texts = pa.array(["some words that were made up " * 120] * 10_000)
    spans = pa.array([np.array([[0, 10]], "<i8").tobytes()] * 10_000)
    tracemalloc.start()
    cut = text_without_spans.func(texts, spans)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert cut[9_999].as_py() == texts[9_999].as_py()[10:] and peak < texts.nbytes / 10
