"""Jobs over the input structures and the result-bucket listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldscope.operators import audit as A
from foldscope.tables import read_table


def _inputs(spark: SparkSession, root: str) -> DataFrame:
    return A.input_structures(read_table(spark, root, "structure_files"))


def _objects(spark: SparkSession, root: str) -> DataFrame:
    return A.classify_objects(read_table(spark, root, "output_objects"))


def classify_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct result object with its kind and structure id."""
    return _objects(spark, root).select("dataset", "key", "kind", "id")


def missing_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """Input structures lacking a segment, search or parsed output."""
    return A.missing_artifacts(_inputs(spark, root), _objects(spark, root))


def artifact_counts(spark: SparkSession, root: str) -> DataFrame:
    """Output objects of each kind per dataset."""
    return A.artifact_counts(_objects(spark, root))


def audit_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Each dataset's verdict from its missing outputs."""
    return A.audit_verdict(_inputs(spark, root), _objects(spark, root))


def stray_objects(spark: SparkSession, root: str) -> DataFrame:
    """Result objects of no known kind or naming no input, for clean-up."""
    return A.stray_objects(_inputs(spark, root), _objects(spark, root))


def sample_inputs(spark: SparkSession, root: str, fraction: float = 0.1, cap: int = 8, seed: int = 0) -> DataFrame:
    """A small reproducible random sample of input structures per dataset."""
    return A.sample_inputs(_inputs(spark, root), fraction, cap, seed)


def trial_subset(spark: SparkSession, root: str, n: int = 100, partitions: int = 12) -> DataFrame:
    """The first n input files of each dataset by path, spread over a set number of partitions."""
    return A.trial_subset(read_table(spark, root, "structure_files"), n, partitions).select("dataset", "path", "position")


def duplicate_structure_content(spark: SparkSession, root: str) -> DataFrame:
    """Input files repeating another file's content under a different name."""
    return A.duplicate_structure_content(read_table(spark, root, "structure_files"))


def structure_file_checks(spark: SparkSession, root: str) -> DataFrame:
    """Every problem found in every input file."""
    return A.structure_file_checks(read_table(spark, root, "structure_files"))
