"""Jobs over the tool's run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldscope.operators import audit as A
from foldscope.operators import runlog as L
from foldscope.operators.failures import explain_failed_runs as explain
from foldscope.session import work_dir
from foldscope.sinks import write_keyed_files
from foldscope.tables import read_table


def _inputs(spark: SparkSession, root: str) -> DataFrame:
    return A.input_structures(read_table(spark, root, "structure_files"))


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tool_runs")


def file_tool_status(spark: SparkSession, root: str) -> DataFrame:
    """Final tool outcome of every input file."""
    return L.file_tool_status(_inputs(spark, root), _runs(spark, root))


def resume_dataset_run(spark: SparkSession, root: str) -> DataFrame:
    """Input files that still need the tool after a stop."""
    return L.files_to_resume(_inputs(spark, root), _runs(spark, root))


def tool_failure_counts(spark: SparkSession, root: str, textfile_dir: str | None = None) -> DataFrame:
    """Files that used every attempt per dataset, with the monitor's metric line.

    The lines are also published as ``<textfile_dir>/<dataset>/pipeline_metrics.prom`` (the
    text-file format a host metrics exporter scrapes); the counts are materialised first so the
    published files and the returned rows agree.
    """
    target = (textfile_dir or work_dir(spark, "metrics")).rstrip("/")
    L.failure_counts(file_tool_status(spark, root)).write.mode("overwrite").parquet(f"{target}/_counts")
    counts = spark.read.parquet(f"{target}/_counts")
    lines = counts.select(
        "dataset", F.lit("pipeline_metrics.prom").alias("key"), F.concat(F.col("metric_line"), F.lit("\n")).alias("content")
    )
    write_keyed_files(lines, target).count()
    return counts


def tool_run_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Runs and processed files per host and hour."""
    return L.tool_run_throughput(_runs(spark, root))


def retry_summary(spark: SparkSession, root: str) -> DataFrame:
    """How batches failed and files were recovered, exhausted or interrupted, per dataset."""
    return L.retry_summary(_runs(spark, root))


def host_tool_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Summed tool run time and mean concurrency per host and hour."""
    return L.host_tool_occupancy(_runs(spark, root))


def interrupted_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs cut off by a stop and whether later runs took over their files."""
    return L.interrupted_runs(_runs(spark, root))


def explain_failed_runs(spark: SparkSession, root: str) -> DataFrame:
    """Memory, load and other runs on the host of every failed run, and how many of its files succeeded later."""
    return explain(_runs(spark, root), read_table(spark, root, "node_samples"))
