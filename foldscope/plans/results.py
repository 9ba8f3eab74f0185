"""Jobs over the tool's hit and segment tables: one function ``(spark, root)`` per question.

``root`` is the folder holding the tables (see ``foldscope.tables``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldscope.operators import enrichment
from foldscope.operators import hits as H
from foldscope.tables import read_table


def _hits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_hits")


def _segments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "segment_rows")


def dataset_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population std of per-structure mean confidence for each dataset."""
    return H.dataset_stats(_hits(spark, root))


def hit_structure_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct hit row with the id of its structure."""
    return H.hit_structure_ids(_hits(spark, root))


def hit_classes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct hit rows with a string class in their metadata."""
    return H.hit_classes(_hits(spark, root))


def hit_metadata_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Distinct hit rows without a usable class, with the reason."""
    return H.hit_metadata_rejects(_hits(spark, root))


def redelivered_rows(spark: SparkSession, root: str) -> DataFrame:
    """Tool-output rows delivered more than once, per table."""
    return H.redelivered_rows(_hits(spark, root), _segments(spark, root))


def structure_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean numeric confidence per classified structure."""
    return H.structure_mean(_hits(spark, root))


def structure_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hit rows per structure and class."""
    return H.structure_class_counts(_hits(spark, root))


def structure_results(spark: SparkSession, root: str) -> DataFrame:
    """One nested result per classified structure."""
    return H.structure_results(_hits(spark, root))


def structures_without_hits(spark: SparkSession, root: str) -> DataFrame:
    """Processed structures that got no class, and why."""
    return H.structures_without_hits(_segments(spark, root), _hits(spark, root))


def dataset_class_summary(spark: SparkSession, root: str) -> DataFrame:
    """Hit rows per dataset and class."""
    return H.dataset_class_summary(_hits(spark, root))


def top_classes_per_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent classes per dataset with their share."""
    return H.top_classes(H.dataset_class_summary(_hits(spark, root)), k=10)


def class_level_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Class counts rolled up the four-level class hierarchy per dataset."""
    return H.class_level_rollup(H.dataset_class_summary(_hits(spark, root)))


def approx_plddt_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of per-structure mean confidence per dataset."""
    return H.approx_plddt_quantiles(H.structure_mean(_hits(spark, root)))


def approx_class_structure_counts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct structures per dataset and class."""
    return H.approx_class_structure_counts(_hits(spark, root))


def domain_length_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Domain lengths per dataset and class, with the number shorter than 40 residues."""
    return H.domain_lengths(_hits(spark, root))


def enriched_classes(spark: SparkSession, root: str) -> DataFrame:
    """The fold classes of each dataset, with the chance of finding them in as many proteins."""
    return enrichment.enriched_classes(H.structure_class_counts(read_table(spark, root, "search_hits")))
