"""Loading the project's tables from a folder that holds one Parquet file (or folder) per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "structure_files",
    "search_hits",
    "segment_rows",
    "tool_runs",
    "output_objects",
    "domain_embeddings",
    "fold_library",
    "organism_stats",
    "node_samples",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet`` as a DataFrame; columns are pruned and filters pushed by Catalyst."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
