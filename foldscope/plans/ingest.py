"""Loading structure archives into the input area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldscope.sinks import write_keyed_files
from foldscope.sources.archives import ingest_archives


def load_structure_archives(spark: SparkSession, archives: DataFrame, input_root: str, staging: str) -> DataFrame:
    """Unpack ``dataset, archive`` tars, keep gzipped structures, and write each one decompressed
    to ``<input_root>/<dataset>/<name>`` (folders are created as needed).

    The unpacked members are staged as Parquet under ``staging`` first, so archives are read
    once; returns ``dataset, path, content`` of the kept members.
    """
    ingest_archives(archives).write.mode("overwrite").parquet(staging)
    loaded = spark.read.parquet(staging)
    keyed = loaded.select("dataset", F.substring_index("path", "/", -1).alias("key"), "content")
    write_keyed_files(keyed, input_root).count()
    return loaded
