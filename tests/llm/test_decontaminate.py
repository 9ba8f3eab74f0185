"""Verbatim matches with benchmark items, against a brute-force version."""

import random
import re

import pytest

from foldscope.llm import buffers, decontaminate

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(window, len(item))
        for j in range(len(item) - size + 1 if size else 0):
            for i in range(len(doc) - size + 1):
                if doc[i:i + size] == item[j:j + size]:
                    hit.update(range(i, i + size))
                    found.add(item_id)
    return len(doc), len(hit), sorted(found)


@pytest.mark.parametrize("block_chars", [1 << 20, 400])
def test_matches_equal_brute_force(spark, monkeypatch, block_chars):
    monkeypatch.setattr(buffers, "SLICE_BYTES", 2000)
    monkeypatch.setattr(decontaminate.item_blocks, "__defaults__", (block_chars,))
    rng = random.Random(5)
    vocabulary = ["the", "of", "ÉCOLE", "école", "x1", "No", "no", "it's", "a-b", "straße"] + [f"w{i}" for i in range(40)]
    def make(n):
        return " ".join(rng.choices(vocabulary, k=n))

    items = [(i, make(rng.choice([0, 1, 3, 13, 20, 40]))) for i in range(12)] + [(50, None), (51, "w1 w2")]
    docs = [None, "", "...", "w1 w2", "w1. W2!"]
    for _ in range(60):
        text = make(rng.randint(0, 50))
        if rng.random() < 0.6:
            item = (rng.choice(items)[1] or "").upper().split()
            a = rng.randint(0, 10)
            text += ", " + ",\n".join(item[a:a + rng.randint(5, 40)]) + " " + make(5)
        docs.append(text)
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], "doc_id long, text string, items string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.id: r for r in decontaminate.contamination(frame, benchmark).collect()}
    for i, text in enumerate(docs):
        n, hit, found = brute_force(text, items, 13)
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (n, hit, found), (i, text)
        assert got[i].contaminated == (hit > 0 and 20 * hit >= n)


def test_longest_match_is_one_row(spark):
    item = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([(1, 1, "before " + item + " after")], "key long, id long, text string")
    row = decontaminate.find_matches(docs, spark.createDataFrame([(8, item)], "id long, text string")).first()
    assert [tuple(m) for m in row.matches] == [(8, 0, 1, 31)]


def test_empty_tables_and_repeated_ids(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "three")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, "one"), (3, "two"), (3, "two")], "item_id long, text string")
    rows = decontaminate.contamination(docs, benchmark).collect()
    assert sorted((r.n_hit, r["items"]) for r in rows) == [(0, []), (2, [3]), (2, [3])]
    assert decontaminate.contamination(docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0
    assert decontaminate.contamination(docs.limit(0), benchmark).count() == 0
