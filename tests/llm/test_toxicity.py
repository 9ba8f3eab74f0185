"""The chain's marginals against enumeration, and held-out accuracy on texts made up for these tests."""

import itertools
import random

import numpy as np

from foldscope.llm import toxicity


def test_marginals_equal_enumeration():
    chain = toxicity.Chain(steps=np.array([-0.7, 0.3, 0.9]))
    odds = np.exp(np.array([0.2, -1.0, 1.5, 0.1, -0.4]))
    one = np.array([True])
    ahead, behind = chain.ratios(odds, np.array([0]), np.array([5]), one, one)
    enter, leave, stay = np.exp(chain.steps)
    step = {(0, 0): 1, (0, 1): enter, (1, 0): leave, (1, 1): stay}
    total = np.zeros(5)
    every = 0.0
    for states in itertools.product((0, 1), repeat=5):
        weight = np.prod([odds[i] if s else 1 for i, s in enumerate(states)]) * np.prod([step[p] for p in zip((0, *states), states)])
        total += weight * np.array(states)
        every += weight
    assert np.allclose(ahead * behind / (1 + ahead * behind), total / every)


def made_up(rng, n, insults):
    vocabulary = ["".join(rng.choices("abcdeilmnorstué", k=rng.randint(2, 9))) for _ in range(400)]
    rows = []
    for i in range(n):
        words = rng.choices(vocabulary, k=rng.randint(5, 300))
        toxic = i % 4 == 0
        for _ in range(rng.randint(1, 4) if toxic else 0):
            words[rng.randrange(len(words))] = rng.choice(insults) + rng.choice(["", ",", "en", "ing"])
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_scores_and_spans(spark):
    rows = made_up(random.Random(3), 800, ["Grumbler", "blötkopf", "zzyx"])
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(5000, None), (5001, ""), (None, "Grumbler!")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 500] + [(600, None)], "doc_id long, toxic int")
    got = {r.id: r for r in toxicity.toxicity(docs, labels).collect()}
    right = sum((got[i].score >= 0.7) == bool(y) for i, _, y in rows[500:])
    assert right >= 0.97 * 300
    assert got[5000].score == got[5001].score == 0 and got[None].score > 0.7
    found = {t[a:b].split()[0].lower()[:4] for i, t, _ in rows[500:] for a, b in got[i].spans}
    assert {"grum", "blöt", "zzyx"} <= found and len(found) <= 5


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "text"), (1, "text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in toxicity.toxicity(docs, labels).collect()] == [0, 0]
    assert toxicity.toxicity(docs.limit(0), labels).count() == 0


def test_wrong_labels_do_not_empty_the_chain(spark):
    """One label in a hundred, or in twenty, is wrong; scores are held against the right ones."""
    rows = made_up(random.Random(5), 1500, ["Grumbler", "blötkopf", "zzyx"])
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    for every in (100, 20):
        wrong = set(random.Random(every).sample(range(1000), 1000 // every))
        labels = spark.createDataFrame([(i, y ^ (i in wrong)) for i, _, y in rows if i < 1000], "doc_id long, toxic int")
        got = {r.id: r.score for r in toxicity.toxicity(docs, labels).collect()}
        assert sum((got[i] >= 0.7) == bool(y) for i, _, y in rows[1000:]) >= 0.95 * 500, every
