"""Domain families: connected components of the graph linking domains with cosine >= threshold.

Domains of one class lie close together, so a class can link almost every pair of its domains;
listing those edges would be quadratic in the class size. Instead, valid domains are hashed into
blocks of bounded size and staged as Parquet; each task of a ``mapInArrow`` pass over block pairs
computes the similarity block in bounded chunks of matrix products and keeps only one star per
connected component of the pair's links (a vectorised union-find inside the task, at most
``|A| + |B| - 1`` edges per pair). The union of these forests has exactly the components of the
full graph. Components are then found with
distributed min-label propagation and pointer jumping over DataFrames, checkpointing each round
to the shared checkpoint folder so lineage stays short.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.dataset as pads
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldscope.operators.search import DIM, valid_vectors
from foldscope.storage import Location, locate

EDGE_SCHEMA = "src string, dst string"

# Rows of the first block per similarity product: 2048 x 8192 doubles is 128 MiB.
CHUNK_ROWS = 2048


def stage_blocks(domains: DataFrame, path: str, block_rows: int = 8192) -> list[int]:
    """Write valid domain vectors hashed into blocks of about ``block_rows``; returns the blocks written."""
    nodes = valid_vectors(domains, "query").select("query", "embedding")
    n = nodes.count()
    blocks = max(1, math.ceil(n / block_rows))
    staged = nodes.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks)))
    staged.repartition(blocks, "block").write.mode("overwrite").partitionBy("block").parquet(path)
    written = domains.sparkSession.read.parquet(path).select("block").distinct().collect() if n else []
    return sorted(r["block"] for r in written)


_BLOCKS: dict[tuple[str, int], tuple] = {}  # by folder and block


def _read_block(path: Location, block: int):
    cached = _BLOCKS.get((path.path, block))
    if cached is not None:
        return cached
    if len(_BLOCKS) >= 2:
        _BLOCKS.pop(next(iter(_BLOCKS)))
    _BLOCKS[(path.path, block)] = _load_block(path, block)
    return _BLOCKS[(path.path, block)]


def _load_block(path: Location, block: int):
    fs, folder = path.open()
    table = pads.dataset(f"{folder}/block={block}", format="parquet", filesystem=fs).to_table(columns=["query", "embedding"])
    queries = np.asarray(table.column("query").to_pylist(), dtype=object)
    matrix = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    matrix = matrix.astype(np.float64).reshape(-1, DIM)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return queries, matrix


def _union(labels: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Merge the components linked by edges ``u - v``; ``labels`` maps each node to its root.

    Vectorised union-find: roots of linked nodes are hooked to the smaller root, then labels are
    compressed by pointer jumping, until every edge joins nodes with the same root.
    """
    while True:
        lu, lv = labels[u], labels[v]
        differ = lu != lv
        if not differ.any():
            return labels
        low = np.minimum(lu[differ], lv[differ])
        np.minimum.at(labels, lu[differ], low)
        np.minimum.at(labels, lv[differ], low)
        while True:
            jumped = labels[labels]
            if np.array_equal(jumped, labels):
                break
            labels = jumped


def _forest_edges(path: Location, written: list[int], threshold: float):
    def edges(batches):
        for batch in batches:
            pairs = zip(batch.column("a").to_pylist(), batch.column("b").to_pylist())
            for a, b in pairs:
                qa, ma = _read_block(path, written[a])
                qb, mb = (qa, ma) if a == b else _read_block(path, written[b])
                if len(qa) == 0 or len(qb) == 0:
                    continue
                same = a == b
                names = qa if same else np.concatenate([qa, qb])
                labels = np.arange(len(names))
                for start in range(0, len(qa), CHUNK_ROWS):
                    sims = ma[start:start + CHUNK_ROWS] @ mb.T
                    rows, cols = np.nonzero(sims >= threshold)
                    u = rows + start
                    v = cols if same else cols + len(qa)
                    keep = u != v
                    labels = _union(labels, u[keep], v[keep])
                linked = np.flatnonzero(labels != np.arange(len(names)))
                if len(linked):
                    yield pa.RecordBatch.from_pydict({"src": names[linked].tolist(), "dst": names[labels[linked]].tolist()})

    return edges


def similarity_forest(spark: SparkSession, path: str, written: list[int], threshold: float) -> DataFrame:
    """Spanning-forest edges of the similarity graph, one pass over all block pairs (a <= b)."""
    blocks = len(written)
    pairs = (
        spark.range(blocks)
        .select(F.col("id").cast("int").alias("a"))
        .select("a", F.explode(F.sequence(F.col("a"), F.lit(blocks - 1))).alias("b"))
        .repartition(max(1, min(blocks * (blocks + 1) // 2, spark.sparkContext.defaultParallelism * 4)))
    )
    return pairs.mapInArrow(_forest_edges(locate(spark, path), written, threshold), EDGE_SCHEMA)


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``node, label``: the smallest node text of each node's component.

    Each round takes the smallest label among a node's neighbours, then jumps every label to its
    own label's label. Rounds stop when no label changes; each round's labels are checkpointed.
    Labels are always joined by sorting: a broadcast would collect all of them on the driver, in every round.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.distinct().checkpoint()
    labels = nodes.select(F.col("query").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    for _ in range(max_rounds):
        neighbour = (
            both.join(labels.withColumnRenamed("node", "dst").hint("merge"), "dst")
            .groupBy("src")
            .agg(F.min("label").alias("nb"))
            .withColumnRenamed("src", "node")
        )
        hooked = labels.join(neighbour.hint("merge"), "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("nb"), F.col("label"))).alias("label")
        )
        target = hooked.select(F.col("node").alias("label"), F.col("label").alias("jump"))
        jumped = hooked.join(target.hint("merge"), "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("jump"), F.col("label"))).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old").hint("merge"), "node").filter(F.col("label") != F.col("old")).count()
        labels = jumped
        if changed == 0:
            return labels
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def domain_similarity_clusters(
    spark: SparkSession, domains: DataFrame, work: str, threshold: float = 0.7, block_rows: int = 8192
) -> DataFrame:
    """``query, cluster, cluster_size`` for every valid domain (lone domains are clusters of one)."""
    path = f"{work}/blocks"
    blocks = stage_blocks(domains, path, block_rows)
    nodes = spark.read.parquet(path).select("query") if blocks else spark.createDataFrame([], "query string")
    edges = similarity_forest(spark, path, blocks, threshold) if blocks else spark.createDataFrame([], EDGE_SCHEMA)
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes.hint("merge"), "label").select(F.col("node").alias("query"), F.col("label").alias("cluster"), "cluster_size")
