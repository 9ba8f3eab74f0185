"""Jobs over the host metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldscope.operators import metrics as M
from foldscope.tables import read_table


def _samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "node_samples")


def counter_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per-second increase of every counter series over trailing 5-minute windows at each minute."""
    return M.counter_rates(_samples(spark, root))


def failure_rate(spark: SparkSession, root: str) -> DataFrame:
    """Rate of the tool-failure metric summed over hosts."""
    return M.failure_rate(_samples(spark, root))


def cpu_usage(spark: SparkSession, root: str) -> DataFrame:
    """CPU busy percentage per host."""
    return M.cpu_usage(_samples(spark, root))


def memory_usage(spark: SparkSession, root: str) -> DataFrame:
    """Memory used percentage per host and scrape."""
    return M.memory_usage(_samples(spark, root))


def disk_usage(spark: SparkSession, root: str) -> DataFrame:
    """Filesystem used percentage per host, filesystem and scrape."""
    return M.disk_usage(_samples(spark, root))


def network_io(spark: SparkSession, root: str) -> DataFrame:
    """Network throughput per host."""
    return M.network_io(_samples(spark, root))


def dashboard_panels(spark: SparkSession, root: str) -> DataFrame:
    """The five monitoring panels in one job."""
    return M.dashboard_panels(_samples(spark, root))


def scrape_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Periods when a host was not scraped."""
    return M.scrape_gaps(_samples(spark, root))


def counter_resets(spark: SparkSession, root: str) -> DataFrame:
    """Every counter reset per series."""
    return M.counter_resets(_samples(spark, root))


def late_samples(spark: SparkSession, root: str) -> DataFrame:
    """How late samples arrive per host."""
    return M.late_samples(_samples(spark, root))
