"""Jobs that publish what the tool found: domains, labels after a library release, single chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldscope.operators import chains, proteins
from foldscope.operators import domains as D
from foldscope.operators import render as R
from foldscope.session import work_dir
from foldscope.sinks import write_keyed_files
from foldscope.tables import read_table


def publish_domain_catalogue(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one annotated row per domain under ``out``, sorted so that a lookup reads few files.

    Files hold separate ranges of ``(dataset, id)``, and their statistics let Spark skip all others
    for a filter on these columns.
    """
    target = out or f"{work_dir(spark, 'catalogue')}/domains"
    rows = D.domain_catalogue(read_table(spark, root, "segment_rows"), read_table(spark, root, "search_hits"))
    rows.repartitionByRange("dataset", "id").sortWithinPartitions("dataset", "id", "query").write.option("parquet.block.size", 16 << 20).parquet(target)
    return spark.read.parquet(target)


def merge_protein_fragments(spark: SparkSession, root: str) -> DataFrame:
    """Classify whole proteins: domains that overlapping fragments share count once."""
    files, segments = read_table(spark, root, "structure_files"), read_table(spark, root, "segment_rows")
    return proteins.merge_protein_fragments(files, segments, publish_domain_catalogue(spark, root))


def domain_architectures(spark: SparkSession, root: str) -> DataFrame:
    """Which fold classes come together, and in which order, in the proteins of each dataset."""
    return D.domain_architectures(read_table(spark, root, "segment_rows"), read_table(spark, root, "search_hits"))


def refresh_library_labels(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Relabel all hits by the fold library and republish the structures whose classes changed.

    Only their reports are rewritten, to ``<out>/results``. ``<out>/lost_targets`` lists the targets
    in use that the library lacks, with their number of hits. Structures that lost all classes get
    a report without any.
    """
    target = (out or work_dir(spark, "labels")).rstrip("/")
    rows = D.relabelled_hits(read_table(spark, root, "search_hits"), read_table(spark, root, "fold_library"))
    D.relabelled_totals(rows).write.parquet(f"{target}/totals")
    totals = spark.read.parquet(f"{target}/totals")
    structures = D.relabelled_structures(totals)
    changed = totals.join(structures.filter("n_changed > 0").select("dataset", "id"), ["dataset", "id"], "left_semi")
    write_keyed_files(R.render_parsed(changed), f"{target}/results").count()
    library = read_table(spark, root, "fold_library").select("target")
    lost = rows.filter("target is not null").groupBy("target").agg(F.count(F.lit(1)).alias("n_hits")).join(library, "target", "left_anti")
    lost.write.parquet(f"{target}/lost_targets")
    return structures


def split_chains(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cut solved structures into single protein chains and write each as a file of its own.

    Files go to ``<out>/chains/<dataset>``; ``<out>/without_chains`` lists the files that yield none.
    """
    target = (out or work_dir(spark, "chains")).rstrip("/")
    files = read_table(spark, root, "complex_files")
    chains.split_chains(files).write.parquet(f"{target}/table")
    rows = spark.read.parquet(f"{target}/table")
    write_keyed_files(rows.select("dataset", chains.chain_file(F.col("path"), F.col("chain")).alias("key"), "content"), f"{target}/chains").count()
    files.select("dataset", "path").join(rows.select("path").distinct(), "path", "left_anti").write.parquet(f"{target}/without_chains")
    return rows
