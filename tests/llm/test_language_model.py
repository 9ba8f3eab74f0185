"""Likelihoods by counts against plain loops, and the network's against the counts on held-out texts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from foldscope.llm import language_model
from foldscope.llm.language_model import likelihood

SCHEMA = "doc_id long, text string, key string, tokens int"


def made_up_texts(seed, n=400):
    """Texts invented for this test: two languages that don't mix, with words in habitual order."""
    rng = random.Random(seed)
    languages = [[f"{mark}{i}" for i in range(40)] for mark in ("a", "É")]
    texts = [None, "", " \t\n", "Rare words, ONCE each", "x" * 5000]
    while len(texts) < n:
        words, at = rng.choice(languages), rng.randrange(40)
        text = []
        for _ in range(rng.randint(1, 120)):
            at = (at + 1) % 40 if rng.random() < 0.7 else rng.randrange(40)
            text.append(words[at] if rng.random() < 0.95 else f"new{rng.randrange(10**6)}")
        texts.append(rng.choice([" ", "\n", "  "]).join(text))
    return texts


@pytest.mark.parametrize("slice_bytes, most_words", [(4000, 20_000), (1 << 20, 200)])
def test_likelihoods(spark, slice_bytes, most_words):
    texts = made_up_texts(slice_bytes)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    got = {r.id: r for r in likelihood(docs, F.col("id") % 4 != 1, slice_bytes=slice_bytes, most_words=most_words, passes=6).collect()}
    tokens = ["".join(c.lower() if c < "\x80" else c for c in t or "").split() + [None] for t in texts]
    counts = Counter(token for i, doc in enumerate(tokens) if i % 4 != 1 for token in doc)
    total = sum(counts.values())
    held_out = [0.0, 0.0]
    assert len(got) == len(texts)
    for i, doc in enumerate(tokens):
        row = got[i]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in doc)
        assert (row.tokens, row.known, row.train_tokens) == (len(doc), sum(counts[t] > 0 for t in doc), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        if i % 4 == 1:
            held_out = [held_out[0] + row.base_score, held_out[1] + row.score]
    assert held_out[1] > 0.9 * held_out[0]


def test_empty_tables_repeated_ids_and_nothing_to_learn_from(spark, monkeypatch):
    monkeypatch.setattr(language_model, "PART_BYTES", 10)
    everything = F.lit(True)
    assert likelihood(spark.createDataFrame([], SCHEMA), everything).count() == 0
    rows = [(1, "a b", None, 1), (1, "a b", None, 1), (None, None, None, None)]
    found = likelihood(spark.createDataFrame(rows, SCHEMA), everything).collect()
    assert sorted((r.id or 0, r.tokens, r.known, r.train_tokens) for r in found) == [(0, 1, 1, 7), (1, 3, 3, 7), (1, 3, 3, 7)]
    found = likelihood(spark.createDataFrame(rows, SCHEMA), F.lit(False)).collect()
    assert all(r.known == r.train_tokens == 0 and abs(r.base_score) < 1e-9 and abs(r.score) < 1e-6 for r in found)


def test_network_learns_from_all_documents(spark):
    texts = made_up_texts(7, 1200)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    # No share of the text is enough by itself.
    found = likelihood(docs, F.col("id") % 4 != 1, share_bytes=15_000, passes=6).filter("id % 4 = 1").agg(F.sum("base_score"), F.sum("score")).first()
    assert found[1] > 0.9 * found[0]
