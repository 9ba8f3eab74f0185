"""An append-only change log as the sink of update-mode streaming aggregations.

Each micro-batch writes the rows its aggregation updated to ``<folder>/epoch=<n>``, overwriting
that epoch only, so a retried micro-batch rewrites the same rows and nothing is counted twice.
The current table is the latest row per key across epochs. Only changed keys are written per
micro-batch, so a micro-batch costs what it changed, not the size of the table. Every
``compact_every`` epochs the current table is written as a snapshot under
``<folder>/_snapshots/at=<n>``; readers then scan the newest snapshot plus the later epochs only
(partition pruning on ``epoch``), so reads stay bounded by the state size plus recent changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldscope.sinks.tables import path_exists


def _snapshots(spark: SparkSession, folder: str) -> list[int]:
    root = f"{folder}/_snapshots"
    if not path_exists(spark, root):
        return []
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("at=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(name[3:]))
    return sorted(done)


def write_epoch(changes: DataFrame, epoch: int, folder: str) -> None:
    """Write one micro-batch's changed rows as epoch ``epoch`` (idempotent on retry)."""
    changes.write.mode("overwrite").parquet(f"{folder}/epoch={epoch}")


def current(spark: SparkSession, folder: str, keys: list[str], schema: str) -> DataFrame:
    """The latest row of every key: the newest snapshot overlaid with the epochs after it."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(folder)
    taken = _snapshots(spark, folder)
    if taken:
        last = taken[-1]
        base = spark.read.parquet(f"{folder}/_snapshots/at={last}").withColumn("epoch", F.lit(last))
        log = base.unionByName(log.filter(F.col("epoch") > last), allowMissingColumns=True)
    values = [c for c in log.columns if c not in keys and c != "epoch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, folder: str, keys: list[str], schema: str, epoch: int) -> None:
    """Write the current table as the snapshot at ``epoch``."""
    current(spark, folder, keys, schema).write.mode("overwrite").parquet(f"{folder}/_snapshots/at={epoch}")


def record(changes: DataFrame, epoch: int, folder: str, keys: list[str], schema: str, compact_every: int) -> None:
    """Write the epoch, and compact the log every ``compact_every`` epochs."""
    write_epoch(changes, epoch, folder)
    if compact_every and epoch > 0 and epoch % compact_every == 0:
        compact(changes.sparkSession, folder, keys, schema, epoch)
