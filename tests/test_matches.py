"""Chance scores and counterparts with several shards and tied scores, against all pairs."""

import functools

import numpy as np
import pytest

from foldscope.operators import matches, search


@pytest.fixture
def vectors():
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, search.DIM))
    found = {f"v{i:02}": centres[rng.integers(6)] + rng.normal(size=search.DIM) * rng.choice([0.0, 0.8]) for i in range(60)}
    return {name: v / np.linalg.norm(v) for name, v in found.items()}


@pytest.fixture(autouse=True)
def small_shards(monkeypatch):
    monkeypatch.setattr(matches, "stage_entries", functools.partial(search.stage_entries, max_shard_bytes=20 * search.DIM * 8))


def test_share_of_chance_scores(spark, vectors):
    classes = {name: [None, "1.10", "2.40", "3.90"][i % 4] for i, name in enumerate(vectors)}
    rows = [(name, None if cath is None else '{"cath":"%s"}' % cath, vectors[name].tolist()) for name, cath in classes.items()]
    library = spark.createDataFrame([*rows, ("zero", '{"cath":"9"}', [0.0] * search.DIM)], "target string, metadata string, embedding array<double>")
    chance = [max(vectors[a] @ vectors[b] for b in vectors if classes[b] not in (None, classes[a])) for a in vectors if classes[a]]
    queries = [(f"q{i}", "t", score, None) for i, score in enumerate([-1.0, 0.1, 0.33, 0.5, 0.77, 0.999, 1.1])]
    found = spark.createDataFrame(queries, "query string, target string, score double, cath string")
    got = {r["query"]: r["p_value"] for r in matches.match_significance(found, library).collect()}
    assert got == {q: pytest.approx(np.mean(np.array(chance) >= score)) for q, _, score, _ in queries}
    alone = matches.match_significance(found, library.filter("metadata like '%1.10%'")).collect()
    assert [r["p_value"] for r in alone] == [None] * len(queries)


def test_counterparts_are_closest_both_ways(spark, vectors):
    place = {name: "abc"[i % 3] for i, name in enumerate(vectors)}
    domains = spark.createDataFrame([*((d, q) for q, d in place.items()), ("a", "no-vector")], "dataset string, query string")
    embeddings = spark.createDataFrame([(q, v.tolist()) for q, v in vectors.items()] * 2, "query string, embedding array<double>")
    rows = matches.match_domains_across_organisms(domains, embeddings).collect()
    pairs = {(r["dataset_a"], r["query_a"], r["dataset_b"]): (r["query_b"], r["score"]) for r in rows}
    assert len(pairs) == len(rows) > 0 and {(a, b) for a, _, b in pairs} == {("a", "b"), ("a", "c"), ("b", "c")}
    for (a, query, b), (other, score) in pairs.items():
        assert score == pytest.approx(vectors[query] @ vectors[other])
        assert score >= max(vectors[query] @ vectors[x] for x in vectors if place[x] == b) - 1e-9
        assert score >= max(vectors[other] @ vectors[x] for x in vectors if place[x] == a) - 1e-9
