"""Jobs over the structure files and the tool's domain ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldscope.operators import contacts, planning, proteins
from foldscope.operators import hits as H
from foldscope.operators import structures as S
from foldscope.session import work_dir
from foldscope.tables import read_table


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "structure_files")


def _segments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "segment_rows")


def parse_atom_records(spark: SparkSession, root: str) -> DataFrame:
    """One record per alpha-carbon atom of every input structure."""
    return S.parse_atom_records(_files(spark, root)).drop("conf_text")


def parse_domain_ranges(spark: SparkSession, root: str) -> DataFrame:
    """One row per residue range of each domain in the segment results."""
    return S.parse_domain_ranges(_segments(spark, root)).drop("filename")


def domain_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Each domain's mean per-residue confidence recomputed from its structure file."""
    return S.domain_confidence(_files(spark, root), _segments(spark, root)).drop("filename")


def confidence_crosscheck(spark: SparkSession, root: str) -> DataFrame:
    """Tool-reported domain confidences that disagree with the recomputed ones."""
    hits = H.distinct_rows(read_table(spark, root, "search_hits"))
    return S.confidence_crosscheck(hits, S.domain_confidence(_files(spark, root), _segments(spark, root)))


def ingest_structure_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate the input files into a structure table partitioned by dataset, with a quarantine.

    Accepted files (path ends '.pdb' and at least one CA record) are written as Parquet
    partitioned by dataset under ``<out>/structures``; rejected ones, with their reason, under
    ``<out>/quarantine``. Two accepted files with the same dataset and id fail the job before
    anything is written.
    """
    target = (out or work_dir(spark, "ingest")).rstrip("/")
    checked = S.validate_structure_files(_files(spark, root))
    accepted = checked.filter(F.col("accepted")).select("dataset", "path", "id", "content", "n_residues")
    clashes = accepted.groupBy("dataset", "id").count().filter(F.col("count") > 1).limit(5).collect()
    if clashes:
        raise ValueError(f"accepted files share a dataset and id: {[(r['dataset'], r['id']) for r in clashes]}")
    accepted.write.mode("overwrite").partitionBy("dataset").parquet(f"{target}/structures")
    checked.filter(~F.col("accepted")).select("dataset", "path", "reason").write.mode("overwrite").parquet(
        f"{target}/quarantine"
    )
    # With a schema, a dataset named like a number stays text.
    return spark.read.schema(accepted.schema).parquet(f"{target}/structures").select("dataset", "path", "id", "content", "n_residues")


def confidence_bands(spark: SparkSession, root: str) -> DataFrame:
    """Residues and structures per dataset in each pLDDT confidence band."""
    return S.confidence_bands(S.parse_atom_records(_files(spark, root)))


def quarantine_hit_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write hit rows without a usable class to a quarantine table and return them."""
    target = f"{(out or work_dir(spark, 'quarantine')).rstrip('/')}/hit_rejects"
    H.hit_metadata_rejects(read_table(spark, root, "search_hits")).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def check_domain_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """How much more each domain touches itself than the rest of its protein."""
    return contacts.check_domain_boundaries(_files(spark, root), _segments(spark, root))


def plan_run_partitions(spark: SparkSession, root: str) -> DataFrame:
    """The partition and tool batch of every input file, balanced by the length of the proteins."""
    return planning.plan_run_partitions(_files(spark, root))


def forecast_remaining_work(spark: SparkSession, root: str) -> DataFrame:
    """How much tool time each dataset still needs, from the run log and the proteins left."""
    return planning.forecast_remaining_work(_files(spark, root), read_table(spark, root, "tool_runs"))


def map_protein_regions(spark: SparkSession, root: str) -> DataFrame:
    """Every protein from end to end as domains and the stretches between them."""
    return proteins.map_protein_regions(_files(spark, root), _segments(spark, root), read_table(spark, root, "search_hits"))
