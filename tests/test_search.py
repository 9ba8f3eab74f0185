"""Library search, domain families and class prediction against brute-force NumPy versions."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from foldscope.operators import families as FAM
from foldscope.operators import classify as C
from foldscope.operators import search as X
from foldscope.plans import search as P
from foldscope.session import work_dir
from foldscope.storage import Location
from foldscope.tables import read_table


def valid(rows, key):
    out = {}
    for r in rows:
        v = r["embedding"]
        if v is None or len(v) != 128 or any(x is None for x in v) or not any(x != 0 for x in v):
            continue
        out[r[key]] = np.asarray(v, dtype=np.float64)
    return out


def brute_best(domains, library, k):
    names = sorted(library)
    lib = np.stack([library[n] / np.linalg.norm(library[n]) for n in names])
    out = {}
    for q, v in domains.items():
        scores = lib @ (v / np.linalg.norm(v))
        order = sorted(range(len(names)), key=lambda i: (-scores[i], names[i]))[:k]
        out[q] = [(names[i], scores[i]) for i in order]
    return out


@pytest.fixture(scope="module")
def vectors(spark, small):
    domains = valid(read_table(spark, small, "domain_embeddings").collect(), "query")
    library = valid(read_table(spark, small, "fold_library").collect(), "target")
    return domains, library


def test_top_k_matches_brute_force(spark, small, vectors):
    domains, library = vectors
    expected = brute_best(domains, library, 3)
    got = {}
    for r in P.library_search(spark, small, k=3).collect():
        got.setdefault(r["query"], []).append((r["rank"], r["target"], r["score"]))
    assert got.keys() == expected.keys()
    for q, rows in got.items():
        rows.sort()
        assert [rank for rank, _, _ in rows] == [1, 2, 3]
        for (_, target, score), (t2, s2) in zip(rows, expected[q]):
            assert abs(score - s2) < 1e-9
            assert target == t2 or abs(score - s2) < 1e-6


def test_sharded_library_gives_the_same_matches(spark, small):
    library = read_table(spark, small, "fold_library")
    shards = X.stage_library(library, f"{work_dir(spark, 'test_shards')}/lib", max_shard_bytes=64 * 1024)
    assert len(shards) > 1
    domains = X.valid_vectors(read_table(spark, small, "domain_embeddings"), "query")
    sharded = {(r["query"], r["rank"]): r["target"] for r in X.nearest_entries(domains, shards, k=2).collect()}
    single = {(r["query"], r["rank"]): r["target"] for r in P.best_matches(spark, small, k=2).collect()}
    assert sharded == single


def test_approximate_search_recall(spark, small, vectors):
    domains, library = vectors
    best = brute_best(domains, library, 1)
    got = {r["query"]: (r["target"], r["score"]) for r in P.library_search_approx(spark, small).collect()}
    assert got.keys() == best.keys()
    hits = sum(1 for q, (t, s) in got.items() if abs(s - best[q][0][1]) < 1e-6)
    assert hits >= 0.95 * len(best)
    lib = {n: v / np.linalg.norm(v) for n, v in library.items()}
    for q, (t, s) in got.items():
        assert abs(float(lib[t] @ (domains[q] / np.linalg.norm(domains[q]))) - s) < 1e-6


@pytest.mark.parametrize("threshold", [0.7, 0.2])
def test_families_are_connected_components(spark, small, vectors, threshold):
    domains, _ = vectors
    names = sorted(domains)
    mat = np.stack([domains[n] / np.linalg.norm(domains[n]) for n in names])
    parent = list(range(len(names)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    sims = mat @ mat.T
    for i in range(len(names)):
        for j in range(i + 1, len(names)):
            if sims[i, j] >= threshold:
                parent[find(i)] = find(j)
    groups = {}
    for i, n in enumerate(names):
        groups.setdefault(find(i), []).append(n)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    emb = read_table(spark, small, "domain_embeddings")
    got = {r["query"]: (r["cluster"], r["cluster_size"]) for r in
           FAM.domain_similarity_clusters(spark, emb, work_dir(spark, "test_families"), threshold, block_rows=40).collect()}
    assert got == expected


def test_class_prediction_is_accurate_on_held_out_domains(spark, small):
    rows = P.predict_domain_class(spark, small).collect()
    assert rows
    assert len({r["query"] for r in rows}) == len(rows)
    right = sum(1 for r in rows if r["predicted"] == r["label"])
    assert right >= 0.85 * len(rows)


def test_inverted_file_search_returns_true_scores_with_high_recall(spark, small, vectors):
    domains, library = vectors
    best = brute_best(domains, library, 1)
    got = {r["query"]: (r["target"], r["score"]) for r in P.library_search_approx(spark, small, index="ivf").collect()}
    assert got.keys() == best.keys()
    lib = {n: v / np.linalg.norm(v) for n, v in library.items()}
    for q, (t, s) in got.items():
        assert abs(float(lib[t] @ (domains[q] / np.linalg.norm(domains[q]))) - s) < 1e-6
    assert sum(1 for q, (t, s) in got.items() if abs(s - best[q][0][1]) < 1e-6) >= 0.95 * len(best)


def test_lost_shard_is_an_error_and_uris_work(spark, small):
    domains = X.valid_vectors(spark.read.parquet(f"{small}/domain_embeddings.parquet"), "query").limit(20)
    shards = X.stage_library(spark.read.parquet(f"{small}/fold_library.parquet"), f"{work_dir(spark, 'test_uri')}/lib")
    plain = X.nearest_entries(domains, shards).count()
    assert plain == X.nearest_entries(domains, [f"file:{s}" for s in shards]).count() == 20
    with pytest.raises(Exception, match="shard=99"):
        X.nearest_entries(domains, [*shards, shards[0].rsplit("=", 1)[0] + "=99"]).count()


def test_every_shard_of_a_class_model_is_scored(spark):
    rows = [(f"c{i}", [float(i == j) for j in range(X.DIM)]) for i in range(40)]
    shards = C.stage_centroids(spark.createDataFrame(rows, "label string, centroid array<double>"), f"{work_dir(spark, 'test_model')}/m", max_shard_bytes=8192)
    assert len(shards) > 1
    domains = spark.createDataFrame(rows, "query string, embedding array<float>")
    assert all(r["query"] == r["predicted"] for r in C.predict_classes(domains, shards).collect())


def test_shard_is_loaded_in_little_more_room_than_it_keeps(tmp_path):
    n, rng = 30_000, np.random.default_rng(3)
    vectors = rng.normal(size=(n, X.DIM)).astype(np.float32)
    names = [f"t{i}" for i in rng.permutation(n)]
    (tmp_path / "shard=0").mkdir()
    lists = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * X.DIM, vectors.ravel())
    pq.write_table(pa.table({"target": names, "metadata": names, "cath": names, "embedding": lists}), tmp_path / "shard=0" / "part.parquet")
    tracemalloc.start()
    shard = X.load_shard(Location(str(tmp_path / "shard=0")))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    order = np.argsort(np.array(names))
    exact = vectors.astype(np.float64)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    assert shard["targets"].tolist() == shard["metadata"].tolist() == sorted(names)
    assert np.array_equal(shard["matrix"], exact[order])
    assert peak < 1.7 * exact.nbytes


def test_labels_of_families_are_not_broadcast(spark, small, monkeypatch):
    plans, kind = [], type(spark.range(1))
    checkpoint = kind.checkpoint

    def noted(df, *args):
        saved = checkpoint(df, *args)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return saved

    monkeypatch.setattr(kind, "checkpoint", noted)
    found = FAM.domain_similarity_clusters(spark, read_table(spark, small, "domain_embeddings"), work_dir(spark, "test_families"))
    assert found.collect()
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert sum("Join" in plan for plan in plans) > 1 and not any("Broadcast" in plan for plan in plans)
