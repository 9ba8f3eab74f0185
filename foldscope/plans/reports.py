"""Jobs that render and publish report texts and the shared stats table.

Jobs that write take an output location; when it is omitted they write under a fresh folder in
the cluster's shared checkpoint root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldscope.operators import hits as H
from foldscope.operators import render as R
from foldscope.operators import stats as S
from foldscope.session import work_dir
from foldscope.sinks import current_table, replace_table, write_keyed_files, writer_lock
from foldscope.tables import read_table


def split_search_files(spark: SparkSession, root: str) -> DataFrame:
    """One headed '<id>_search.tsv' text per structure."""
    return R.split_hits(read_table(spark, root, "search_hits"))


def split_segment_files(spark: SparkSession, root: str) -> DataFrame:
    """One headed '<filename>_segment.tsv' text per structure."""
    return R.split_segments(read_table(spark, root, "segment_rows"))


def render_parsed_reports(spark: SparkSession, root: str) -> DataFrame:
    """Each classified structure's '<id>.parsed' report."""
    return R.render_parsed(H.structure_class_totals(read_table(spark, root, "search_hits")))


def upserted_stats(spark: SparkSession, root: str, old: DataFrame | None = None) -> DataFrame:
    """The stats table after upserting every dataset's mean and spread (nothing is written)."""
    hits = read_table(spark, root, "search_hits")
    new = S.dataset_stats_rows(H.dataset_stats(hits))
    return S.upsert_stats(old if old is not None else read_table(spark, root, "organism_stats"), new)


def publish_dataset_stats(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Upsert each dataset's stats into the shared table at ``target`` and replace it atomically.

    When ``target`` does not exist yet it starts from the tables' ``organism_stats``. Rows are
    written sorted by organism; a second run over the same hits gives the same table.
    """
    target = target or f"{work_dir(spark, 'stats')}/organism_stats"
    with writer_lock(spark, target):
        table = upserted_stats(spark, root, current_table(spark, target)).orderBy("organism", "mean_plddt", "plddt_std").coalesce(1)
        replace_table(table, target)
        return current_table(spark, target)


def render_stats_csv(spark: SparkSession, root: str) -> DataFrame:
    """The upserted stats table as the shared CSV text."""
    return R.render_stats_csv(upserted_stats(spark, root))


def publish_class_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One 'cath_code,count' text per dataset, written to ``<out>/<dataset>/cath_summary.csv``."""
    texts = R.render_summary(H.dataset_class_summary(read_table(spark, root, "search_hits")))
    write_keyed_files(texts, out or work_dir(spark, "summaries")).count()
    return texts.select("dataset", "content")


def report_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every per-structure report text: search and segment splits and parsed reports."""
    return (
        split_search_files(spark, root)
        .unionByName(split_segment_files(spark, root))
        .unionByName(render_parsed_reports(spark, root))
    )


def write_report_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every per-structure report as one file per key under ``out``; returns what was written.

    The list of written files is saved as a manifest table beside them, so the files are written
    once and the returned DataFrame is a cheap read of the manifest.
    """
    target = (out or work_dir(spark, "reports")).rstrip("/")
    manifest = f"{target}/_manifest"
    write_keyed_files(report_texts(spark, root), target).write.mode("overwrite").parquet(manifest)
    return spark.read.parquet(manifest)
