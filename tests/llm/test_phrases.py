"""Collocations against a brute-force count, with summaries that overflow."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from foldscope.llm.phrases import Summary, _dealt, best_collocations, frequent_phrases

SCHEMA = "doc_id long, lang string, text string, count long"


def brute_force(rows, threshold, most_words=3):
    """Count, weakest cut and score of every phrase, in plain loops."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, most_words + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = {}
    for lang, all_counts in counts.items():
        frequent = {p: a for p, a in all_counts.items() if len(p) > 1 and a >= threshold}
        rows = []
        for phrase, a in frequent.items():
            inside = (b for longer, b in frequent.items() if len(longer) > len(phrase) and " ".join(phrase) in {" ".join(longer[i:i + len(phrase)]) for i in range(len(longer))})
            if any(100 * b >= 50 * a for b in inside):
                continue
            cuts = [(1000000 * a * a // (all_counts[phrase[:k]] * all_counts[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            rows.append((-score, -a, " ".join(phrase).encode(), all_counts[phrase[:k]], all_counts[phrase[k:]]))
        found[lang] = [(p.decode(), -a, l, r, totals[lang], -s) for s, a, p, l, r in sorted(rows)]
    return found


def made_up_rows(seed, n=250):
    """Texts invented for this test: set phrases in several languages among random words."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéß|", k=rng.randint(1, 5))) for _ in range(400)]
    phrases = ["New York City", "new york", "in spite of", "a a a a", "É b", "one  two\tthree"]
    rows = [(None, None), ("en", ""), ("en", " .,\n"), (None, "x y " * 40), ("", "only few words")]
    while len(rows) < n:
        words = [rng.choice(phrases) if rng.random() < 0.3 else rng.choice(vocabulary) for _ in range(rng.randint(1, 90))]
        text = "".join(w + rng.choice([" ", " ", " ", "  ", ", ", ".\n", "\t", "\x0b", " "]) for w in words)
        rows.append((rng.choice(["en", "en", "de", None]), text))
    return rows


@pytest.mark.parametrize("slice_bytes, most_words", [(700, 3), (100_000, 4)])
def test_collocations_equal_brute_force(spark, slice_bytes, most_words):
    rows = made_up_rows(slice_bytes)
    docs = spark.createDataFrame([(i, lang, text, 1) for i, (lang, text) in enumerate(rows)], SCHEMA).repartition(4)
    got = defaultdict(list)
    for r in best_collocations(docs, most=10_000, threshold=6, most_words=most_words, slice_bytes=slice_bytes).orderBy("lang", "rank").collect():
        assert r["rank"] == len(got[r.lang]) + 1
        got[r.lang].append((r.phrase, r.a, r.l, r.r, r.n, r.score))
    expected = brute_force(rows, 6, most_words)
    assert dict(got) == {lang: found for lang, found in expected.items() if found}


def test_summary_keeps_every_frequent_item():
    rng = np.random.default_rng(5)
    items = np.r_[rng.integers(1000, 50_000, 40_000), np.repeat(np.arange(20), 10), np.full(20_000, 77)].astype(np.uint32)
    rng.shuffle(items)
    summary = Summary(len(items), 10)
    for part in np.array_split(items, 50):
        summary.add(*np.unique(part, return_counts=True))
    summary.merge()
    values, counts = np.unique(items, return_counts=True)
    assert len(summary.items) <= summary.capacity < len(values)
    assert set(values[counts >= 10].tolist()) <= set(summary.items.tolist())


def test_empty_table_and_the_number_of_words(spark):
    assert frequent_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = frequent_phrases(spark.createDataFrame([(1, "en", "a b. " * 6, 1)] * 2, SCHEMA), threshold=12).collect()
    assert sorted((r.phrase, r["count"]) for r in rows) == [("", 24), ("a", 12), ("a b", 12), ("b", 12)]


def test_counts_of_many_partitions_leave_in_one_batch_per_language():
    # Words made up for this test, in three languages that take turns.
    texts = [(lang, " ".join(f"{lang}{i * k % 97}" for i in range(50))) for k in range(1, 200) for lang in ("de", "en", "fr")]
    batch = pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*texts)], ["lang", "text"])
    for step in (1, 2):
        dealt = list(_dealt(500, 2, 1 << 20, step)([batch.slice(0, 300), batch.slice(300)]))
        assert [set(b.column("lang").to_pylist()) for b in dealt] == [{"de"}, {"en"}, {"fr"}]
        assert all(len(set(b.column("part").to_pylist())) == b.num_rows > 400 for b in dealt)
        assert [sum(b.column("mass").to_pylist()) for b in dealt] == [199 * (50 + 50 + 49)] * 3  # the number of words, words and pairs
