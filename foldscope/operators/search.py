"""Embedding search against the labelled fold library, domain families and class prediction.

Exact search is O(domains x library), so it is computed as blocked matrix products, never as a
join of row pairs. The library is validated, given its class, and staged as Parquet under the
shared work folder by Spark; each task of a ``mapInArrow`` pass over the domains loads one library
shard (cached for the life of the Python worker), scores whole Arrow batches of domains with one
matrix product per library chunk, and emits only each domain's k best entries. The shard size is
checked against ``max_shard_bytes``: a larger library is split into several shards, scored in
separate passes, and the per-shard top-k lists are merged per domain with a group limit. A staged
shard that can't be found is an error.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.dataset as pads
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldscope.functions import json_string_field
from foldscope.storage import Location, locate

DIM = 128
# Library rows and domain rows per matrix product: 8192 x 2048 doubles is 128 MiB per product.
CHUNK_ROWS = 8192
DOMAIN_ROWS = 2048
DEFAULT_SHARD_BYTES = 256 << 20

MATCH_SCHEMA = "query string, rank int, target string, score double, cath string, metadata string"


def valid_vectors(df: DataFrame, key: str, column: str = "embedding", dim: int = DIM) -> DataFrame:
    """Rows whose vector is non-null, has ``dim`` non-null values and is not all zero; one row per key."""
    v = F.col(column)
    ok = v.isNotNull() & (F.size(v) == dim) & F.forall(v, lambda x: x.isNotNull()) & F.exists(v, lambda x: x != 0)
    return df.filter(ok).dropDuplicates([key])


def stage_library(library: DataFrame, path: str, max_shard_bytes: int = DEFAULT_SHARD_BYTES) -> list[str]:
    """Write the valid library entries with their class as Parquet shards; returns the shard folders."""
    entries = valid_vectors(library, "target").select(
        "target", "metadata", json_string_field("metadata").alias("cath"), "embedding"
    )
    return stage_entries(entries, path, max_shard_bytes)


def stage_inverted_lists(library: DataFrame, path: str, lists: int | None = None, seed: int = 7) -> list[str]:
    """Stage the valid library with an inverted-file index: k-means lists of similar entries.

    MLlib's distributed k-means (on unit vectors, so Euclidean distance orders like cosine)
    splits the library into ``lists`` groups (about the square root of its size by default);
    each entry is staged with its list, and the unit centroids are written beside the shards.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector, vector_to_array

    entries = valid_vectors(library, "target").select(
        "target", "metadata", json_string_field("metadata").alias("cath"), "embedding"
    )
    n = entries.count()
    if n == 0:
        return []
    k = lists or max(1, int(math.sqrt(n)))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    unit = entries.withColumn("features", array_to_vector(F.transform("embedding", lambda x: x.cast("double") / norm)))
    model = KMeans(k=min(k, n), seed=seed, featuresCol="features", predictionCol="list").fit(unit)
    # The model holds k centroids (about the square root of the library size), a bounded table.
    centres = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    assigned = model.transform(unit).select("target", "metadata", "cath", "embedding", F.col("list").cast("int"))
    shards = stage_entries(assigned, path)
    library.sparkSession.createDataFrame(centres, "list int, centre array<double>").coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{path}/_centres")
    return shards


def stage_entries(entries: DataFrame, path: str, max_shard_bytes: int = DEFAULT_SHARD_BYTES) -> list[str]:
    """Write ``target, metadata, cath, embedding`` rows as Parquet shards of bounded size.

    The number of shards follows from the measured entry count, so every shard fits the bound.
    """
    n = entries.count()
    shards = max(1, math.ceil(n * DIM * 8 / max_shard_bytes))
    staged = entries.withColumn("shard", F.pmod(F.xxhash64("target"), F.lit(shards)))
    # Readers hold a row group at a time, beside the vectors that they have unpacked.
    writer = staged.repartition(shards, "shard").write.mode("overwrite").option("parquet.block.size", 16 << 20)
    writer.partitionBy("shard").parquet(path)
    # Few entries can leave a shard empty; those written are named, and each of them must be found later.
    written = entries.sparkSession.read.parquet(path).select("shard").distinct().collect() if n else []
    return [f"{path}/shard={s}" for s in sorted(r["shard"] for r in written)]


_LIBRARY_CACHE: dict[str, dict] = {}


def _reorder(matrix: np.ndarray, order: np.ndarray, columns: int = 8) -> None:
    """``matrix[order]`` in place, a few columns at a time."""
    for start in range(0, matrix.shape[1], columns):
        matrix[:, start:start + columns] = matrix[order, start:start + columns]


def load_shard(shard: Location) -> dict:
    """A staged shard as arrays sorted by target, kept for the next task of the same worker."""
    cached = _LIBRARY_CACHE.get(shard.path)
    if cached is not None:
        return cached
    _LIBRARY_CACHE.clear()  # before the next one is read, so that a worker never holds two
    fs, path = shard.open()
    dataset = pads.dataset(path, format="parquet", filesystem=fs)  # raises if the shard is gone
    columns = ["target", "cath", "metadata"] + (["list"] if "list" in dataset.schema.names else [])
    texts, matrix, at = [], np.empty((dataset.count_rows(), DIM)), 0
    # Vectors are unpacked in small batches into the one matrix that stays.
    for batch in dataset.to_batches(columns=[*columns, "embedding"], batch_size=CHUNK_ROWS, batch_readahead=1, fragment_readahead=1, use_threads=False):
        texts.append(batch.select(columns))
        vectors = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
        matrix[at:at + batch.num_rows] = vectors.reshape(-1, DIM)
        at += batch.num_rows
    pa.default_memory_pool().release_unused()
    table = pa.Table.from_batches(texts)
    targets = np.asarray(table.column("target").to_pylist(), dtype=object)
    order = np.argsort(targets.astype(str), kind="stable")
    for start in range(0, len(matrix), CHUNK_ROWS):
        part = matrix[start:start + CHUNK_ROWS]
        part /= np.linalg.norm(part, axis=1, keepdims=True)
    _reorder(matrix, order)
    arrays = {
        "targets": targets[order],
        "matrix": matrix,
        "cath": np.asarray(table.column("cath").to_pylist(), dtype=object)[order],
        "metadata": np.asarray(table.column("metadata").to_pylist(), dtype=object)[order],
        "lists": None,
        "centres": None,
    }
    if "list" in columns:
        lists = np.asarray(table.column("list").to_pylist(), dtype=np.int64)[order]
        centres_table = pads.dataset(path.rsplit("/", 1)[0] + "/_centres", format="parquet", filesystem=fs).to_table()
        ids = np.asarray(centres_table.column("list").to_pylist(), dtype=np.int64)
        centres = np.zeros((int(ids.max()) + 1, DIM))
        centres[ids] = centres_table.column("centre").combine_chunks().flatten().to_numpy().reshape(-1, DIM)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-300)
        arrays["lists"] = {int(l): np.flatnonzero(lists == l) for l in np.unique(lists)}
        arrays["centres"] = centres
    _LIBRARY_CACHE[shard.path] = arrays
    return arrays


def _top_k(scores: np.ndarray, k: int) -> np.ndarray:
    """Column indices of each row's k best scores, best first; equal scores keep the lower index.

    The library is sorted by target when loaded, so the lower index is the smaller target.
    """
    k = min(k, scores.shape[1])
    if k == 0:
        return np.empty((scores.shape[0], 0), dtype=np.int64)
    if scores.shape[1] > 4 * k:
        part = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    else:
        part = np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
    vals = np.take_along_axis(scores, part, axis=1)
    order = np.lexsort((part, -vals))[:, :k]
    return np.take_along_axis(part, order, axis=1)


def _merge(best_scores, best_index, cand_scores, cand_index, k):
    all_scores = np.concatenate([best_scores, cand_scores], axis=1)
    all_index = np.concatenate([best_index, cand_index], axis=1)
    order = np.lexsort((all_index, -all_scores))[:, :k]
    return np.take_along_axis(all_scores, order, axis=1), np.take_along_axis(all_index, order, axis=1)


def _scorer(shard: Location, k: int, method: str, candidates: int, probes: int | None):
    def score(batches):
        lib = load_shard(shard)
        lib32 = lib["matrix"].astype(np.float16).astype(np.float32) if method == "approx" else None
        for batch in batches:
            for offset in range(0, batch.num_rows, DOMAIN_ROWS):
                part = batch.slice(offset, DOMAIN_ROWS)
                if part.num_rows and len(lib["targets"]):
                    yield score_rows(part, lib, lib32)

    def exact_or_rough(dom, lib, lib32, best_scores, best_index):
        matrix = lib["matrix"]
        for start in range(0, len(matrix), CHUNK_ROWS):
            stop = min(start + CHUNK_ROWS, len(matrix))
            if method == "approx":
                rough = dom.astype(np.float32) @ lib32[start:stop].T
                pick = _top_k(rough, candidates) + start
                exact = np.einsum("ij,ikj->ik", dom, matrix[pick])
                local = np.argsort(-exact, axis=1, kind="stable")[:, :k]
                cand_index = np.take_along_axis(pick, local, axis=1)
                cand_scores = np.take_along_axis(exact, local, axis=1)
            else:
                block = dom @ matrix[start:stop].T
                local = _top_k(block, k)
                cand_index = local + start
                cand_scores = np.take_along_axis(block, local, axis=1)
            best_scores, best_index = _merge(best_scores, best_index, cand_scores, cand_index, k)
        return best_scores, best_index

    def inverted(dom, lib, best_scores, best_index):
        centres, members = lib["centres"], lib["lists"]
        n_probe = probes or max(1, int(math.ceil(len(members) / 2)))
        probe = _top_k(dom @ centres.T, min(n_probe, len(centres)))
        for l, rows_of_list in members.items():
            rows = np.flatnonzero((probe == l).any(axis=1))
            if len(rows) == 0:
                continue
            block = dom[rows] @ lib["matrix"][rows_of_list].T
            local = _top_k(block, k)
            cand_index = rows_of_list[local]
            cand_scores = np.take_along_axis(block, local, axis=1)
            if cand_index.shape[1] < k:
                pad = k - cand_index.shape[1]
                cand_index = np.pad(cand_index, ((0, 0), (0, pad)), constant_values=-1)
                cand_scores = np.pad(cand_scores, ((0, 0), (0, pad)), constant_values=-np.inf)
            merged_scores, merged_index = _merge(best_scores[rows], best_index[rows], cand_scores, cand_index, k)
            best_scores[rows], best_index[rows] = merged_scores, merged_index
        return best_scores, best_index

    def score_rows(batch, lib, lib32):
        queries = batch.column("query").to_pylist()
        flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
        dom = flat.astype(np.float64).reshape(-1, DIM)
        dom /= np.linalg.norm(dom, axis=1, keepdims=True)
        if method == "ivf" and lib["lists"] is not None:
            kk = min(k, len(lib["targets"]))
            best_scores = np.full((len(queries), kk), -np.inf)
            best_index = np.full((len(queries), kk), -1, dtype=np.int64)
            best_scores, best_index = inverted(dom, lib, best_scores, best_index)
        else:
            best_scores = np.full((len(queries), 0), -np.inf)
            best_index = np.empty((len(queries), 0), dtype=np.int64)
            best_scores, best_index = exact_or_rough(dom, lib, lib32, best_scores, best_index)
        n, kk = best_index.shape
        keep = best_index.reshape(-1) >= 0
        flat_index = best_index.reshape(-1)[keep]
        return pa.RecordBatch.from_pydict(
            {
                "query": np.repeat(np.asarray(queries, dtype=object), kk)[keep].tolist(),
                "rank": np.tile(np.arange(1, kk + 1, dtype=np.int32), n)[keep],
                "target": lib["targets"][flat_index].tolist(),
                "score": best_scores.reshape(-1)[keep],
                "cath": lib["cath"][flat_index].tolist(),
                "metadata": lib["metadata"][flat_index].tolist(),
            },
            schema=pa.schema(
                [("query", pa.string()), ("rank", pa.int32()), ("target", pa.string()),
                 ("score", pa.float64()), ("cath", pa.string()), ("metadata", pa.string())]
            ),
        )

    return score


def nearest_entries(
    domains: DataFrame,
    shards: list[str],
    k: int = 1,
    method: str = "exact",
    candidates: int = 16,
    probes: int | None = None,
) -> DataFrame:
    """The k best library entries per domain (``query, rank, target, score, cath, metadata``).

    ``domains`` has ``query`` and a valid ``embedding``. ``method`` is 'exact'; 'approx' (a
    half-precision scan picks ``candidates`` per domain, re-scored exactly); or 'ivf' for shards
    staged by ``stage_inverted_lists`` (each domain scores only the members of its ``probes``
    closest lists, half of them by default). With several shards, each is
    scored in its own pass and the per-shard lists are merged per query, keeping the best k.
    """
    # Scoring costs far more than moving the vectors, so they are dealt out to all cores.
    spark = domains.sparkSession
    vectors = domains.select("query", "embedding").repartition(spark.sparkContext.defaultParallelism)
    passes = [vectors.mapInArrow(_scorer(locate(spark, s), k, method, candidates, probes), MATCH_SCHEMA) for s in shards]
    if not passes:
        return vectors.sparkSession.createDataFrame([], MATCH_SCHEMA)
    if len(passes) == 1:
        return passes[0]
    merged = passes[0]
    for p in passes[1:]:
        merged = merged.unionByName(p)
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("target"))
    return (
        merged.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= k)
        .select("query", "rank", "target", "score", "cath", "metadata")
    )


def library_search(
    domains: DataFrame, library: DataFrame, work: str, k: int = 1, min_score: float | None = None, method: str = "exact"
) -> DataFrame:
    """The k library entries closest to each domain by cosine, with their metadata and class.

    ``work`` is a shared folder for the staged library. Ties break on ``target``; with
    ``min_score`` a domain keeps only entries scoring at least that much (it may have none).
    """
    shards = stage_library(library, f"{work.rstrip('/')}/entries")
    matches = nearest_entries(valid_vectors(domains, "query"), shards, k=k, method=method)
    return matches.filter(F.col("score") >= min_score) if min_score is not None else matches
