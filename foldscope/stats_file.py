"""The shared stats file: one CSV with the mean and spread of confidence of every organism.

People and other programs read this file while jobs update it. A new version is therefore written
beside it under another name and takes its place in a single step, so that a reader, or a restart
after a crash, finds either the old file or the new one, whole. The file has a line per organism,
so it passes through the driver as one text.
"""

from __future__ import annotations

import csv
import io
import math

from pyspark.sql import DataFrame, SparkSession

from foldscope.operators.stats import STATS_SCHEMA, upsert_stats
from foldscope.sinks.tables import read_file, replace_file, writer_lock

HEADER = ["organism", "mean plddt", "plddt std"]


def _number(text: str) -> float | None:
    return float(text) if text else None


def parse_stats(data: bytes) -> list[tuple[str, float | None, float | None]]:
    """The data lines of a stats file. Anything but the expected header, three fields and numbers is an error."""
    lines = list(csv.reader(io.StringIO(data.decode("utf-8"), newline=""), strict=True))
    if not lines or lines[0] != HEADER:
        raise ValueError(f"not a stats file: its header is {lines[0] if lines else 'missing'}")
    if wrong := [line for line in lines[1:] if len(line) != 3]:
        raise ValueError(f"not a stats file: {len(wrong)} lines don't have three fields, such as {wrong[0]}")
    return [(organism, _number(mean), _number(std)) for organism, mean, std in lines[1:]]


def format_stats(rows: list[tuple[str, float | None, float | None]]) -> bytes:
    """A stats file of these rows, in order of organism, mean and spread. Missing numbers and NaN are empty."""
    def known(value):
        return None if value is None or math.isnan(value) else value

    rows = [(organism, known(mean), known(std)) for organism, mean, std in rows]
    rows.sort(key=lambda row: (row[0], *((x is not None, x or 0.0) for x in row[1:])))
    out = io.StringIO(newline="")
    writer = csv.writer(out, lineterminator="\n")
    writer.writerow(HEADER)
    writer.writerows((organism, *("" if x is None else repr(float(x)) for x in values)) for organism, *values in rows)
    return out.getvalue().encode("utf-8")


def read_stats_file(spark: SparkSession, path: str) -> DataFrame:
    """The stats file as ``organism, mean_plddt, plddt_std``; no rows if it is absent, an error if it can't be read."""
    data = read_file(spark, path)
    return spark.createDataFrame([] if data is None else parse_stats(data), STATS_SCHEMA)


def update_stats_file(spark: SparkSession, path: str, new: DataFrame) -> DataFrame:
    """Replace the lines of the organisms in ``new``, keep all others, and return the file's rows as read afterwards.

    Organisms match as exact text. One writer at a time holds the file's lock. A file that can't be
    read stays as it is, and the update fails.
    """
    with writer_lock(spark, path):
        table = upsert_stats(read_stats_file(spark, path), new)
        replace_file(spark, path, format_stats([tuple(row) for row in table.select("organism", "mean_plddt", "plddt_std").collect()]))
    return read_stats_file(spark, path)
