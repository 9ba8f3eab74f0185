"""What close matches mean: how often they arise by chance, and which ones go both ways.

Both compare all vectors of two tables, as blocked matrix products against staged shards (see
``foldscope.operators.search``). Only each vector's best score leaves a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldscope.functions import json_string_field
from foldscope.operators.search import DIM, DOMAIN_ROWS, load_shard, stage_entries, valid_vectors
from foldscope.session import work_dir
from foldscope.storage import Location, locate

# Library rows per matrix product: 2048 x 1024 doubles is 16 MiB, of which only the best scores are kept.
PRODUCT_ROWS = 1024


def _vectors(batches):
    """Keys, groups and unit vectors of ``key, own, embedding`` rows, in blocks."""
    for batch in batches:
        for offset in range(0, batch.num_rows, DOMAIN_ROWS):
            part = batch.slice(offset, DOMAIN_ROWS)
            if part.num_rows:
                matrix = part.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, DIM)
                matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
                yield part.column("key"), np.asarray(part.column("own").to_pylist(), object), matrix


def _best_elsewhere(shard: Location):
    """The highest score of each vector with any entry of another class."""

    def score(batches):
        library = load_shard(shard)
        names, classes = np.unique(library["cath"].astype(str), return_inverse=True)
        for key, own, matrix in _vectors(batches):
            at = np.minimum(np.searchsorted(names, own.astype(str)), len(names) - 1)
            own = np.where(names[at] == own.astype(str), at, -1)
            best = np.full(len(own), -np.inf)
            for start in range(0, len(classes), PRODUCT_ROWS):
                block = matrix @ library["matrix"][start:start + PRODUCT_ROWS].T
                block[own[:, None] == classes[None, start:start + PRODUCT_ROWS]] = -np.inf
                best = np.maximum(best, block.max(axis=1))
            found = pa.array(best > -np.inf)
            yield pa.RecordBatch.from_arrays([key.filter(found), pa.array(best).filter(found)], ["key", "score"])

    return score


def chance_scores(library: DataFrame) -> DataFrame:
    """``key, score``: each labelled library entry's closest match among entries of other classes."""
    spark = library.sparkSession
    entries = valid_vectors(library, "target").select("target", "metadata", json_string_field("metadata").alias("cath"), "embedding").filter("cath is not null")
    shards = stage_entries(entries, f"{work_dir(spark, 'chance')}/entries")
    rows = entries.select(F.col("target").alias("key"), F.col("cath").alias("own"), "embedding").repartition(spark.sparkContext.defaultParallelism)
    scores = spark.createDataFrame([], "key string, score double")
    for shard in shards:
        scores = scores.union(rows.mapInArrow(_best_elsewhere(locate(spark, shard)), "key string, score double"))
    return scores.groupBy("key").agg(F.max("score").alias("score"))


def match_significance(matches: DataFrame, library: DataFrame) -> DataFrame:
    """``query, target, score, cath, p_value`` of best matches (``query, target, score, cath``).

    ``p_value`` is the share of chance scores that reach the match's own; null without any. Both
    kinds of score are sorted together by range over many tasks, and chance scores are counted
    along that order.
    """
    spark, folder = matches.sparkSession, work_dir(matches.sparkSession, "significance")
    rows = matches.select("query", "target", "score", "cath", F.lit(0).alias("chance"))
    rows = rows.unionByName(chance_scores(library).select(F.col("key").alias("query"), "score", F.lit(1).alias("chance")), allowMissingColumns=True)
    order = [F.desc("score"), F.desc("chance"), F.asc("query")]  # of equal scores, those by chance come first
    rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).write.parquet(folder)
    placed = spark.read.parquet(folder).withColumn("task", F.shiftright("place", 33))  # upper bits: the task that wrote a row
    tasks = placed.groupBy("task").agg(F.sum("chance").alias("here"))
    # One row for each task of the sort.
    tasks = tasks.select("task", (F.sum("here").over(Window.orderBy("task")) - F.col("here")).alias("before"), F.sum("here").over(Window.partitionBy()).alias("all"))
    reached = F.sum("chance").over(Window.partitionBy("task").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    counted = placed.withColumn("reached", reached).filter("chance = 0").join(F.broadcast(tasks), "task")
    return counted.select("query", "target", "score", "cath", F.when(F.col("all") > 0, (F.col("before") + F.col("reached")) / F.col("all")).alias("p_value"))


PAIRS = "dataset string, query string, other_dataset string, other string, score double"


def _best_of_each_dataset(shard: Location):
    """Each domain's closest match in every other dataset; of equal scores the smallest name."""

    def score(batches):
        library = load_shard(shard)  # sorted by name
        members = {name: np.flatnonzero(library["cath"] == name) for name in sorted(set(library["cath"]))}
        for key, own, matrix in _vectors(batches):
            for name, entries in members.items():
                rows = np.flatnonzero(own != name)
                best, at = np.full(len(rows), -np.inf), np.zeros(len(rows), np.int64)
                for start in range(0, len(entries), PRODUCT_ROWS):
                    chunk = entries[start:start + PRODUCT_ROWS]
                    block = matrix[rows] @ library["matrix"][chunk].T
                    top = block.argmax(axis=1)
                    value = block[np.arange(len(rows)), top]
                    at, best = np.where(value > best, chunk[top], at), np.maximum(value, best)
                columns = [pa.array(own[rows], pa.string()), key.take(pa.array(rows)), pa.array([name] * len(rows), pa.string()), pa.array(library["targets"][at], pa.string()), pa.array(best)]
                yield pa.RecordBatch.from_arrays(columns, [column.split()[0] for column in PAIRS.split(", ")])

    return score


def match_domains_across_organisms(domains: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Domains of two datasets that are each other's closest match, for every pair of datasets.

    ``domains`` holds ``dataset, query``. Returns ``dataset_a, query_a, dataset_b, query_b, score``.
    """
    spark, folder = domains.sparkSession, work_dir(domains.sparkSession, "counterparts")
    known = domains.select("dataset", "query").distinct().join(valid_vectors(embeddings, "query"), "query")
    shards = stage_entries(known.select(F.col("query").alias("target"), F.lit(None).cast("string").alias("metadata"), F.col("dataset").alias("cath"), "embedding"), f"{folder}/entries")
    rows = known.select(F.col("query").alias("key"), F.col("dataset").alias("own"), "embedding").repartition(spark.sparkContext.defaultParallelism)
    found = spark.createDataFrame([], PAIRS)
    for shard in shards:
        found = found.union(rows.mapInArrow(_best_of_each_dataset(locate(spark, shard)), PAIRS))
    best = F.min(F.struct((-F.col("score")).alias("distance"), "other")).alias("best")
    found.groupBy("dataset", "query", "other_dataset").agg(best).select("dataset", "query", "other_dataset", "best.*").write.parquet(f"{folder}/closest")
    closest = spark.read.parquet(f"{folder}/closest")
    there = closest.filter("dataset < other_dataset").select(F.col("dataset").alias("dataset_a"), F.col("query").alias("query_a"), F.col("other_dataset").alias("dataset_b"), F.col("other").alias("query_b"), (-F.col("distance")).alias("score"))
    back = closest.filter("dataset > other_dataset").select(F.col("other_dataset").alias("dataset_a"), F.col("other").alias("query_a"), F.col("dataset").alias("dataset_b"), F.col("query").alias("query_b"))
    return there.join(back, ["dataset_a", "query_a", "dataset_b", "query_b"])
