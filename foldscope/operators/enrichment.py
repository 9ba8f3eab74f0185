"""Fold classes that one dataset's proteins carry more often than chance allows.

The chance is a hypergeometric upper tail. Its terms are products of huge binomials, so the first
one is computed in log space, by Loader's saddle-point form of the binomial distribution, which
keeps full precision for populations of any size. The others follow from it by ratios.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def _stirling_error(n: np.ndarray) -> np.ndarray:
    """log(n!) minus Stirling's approximation of it."""
    small = np.array([0.0, *(math.lgamma(k + 1) - (k + 0.5) * math.log(k) + k - 0.5 * math.log(2 * math.pi) for k in range(1, 16))])
    m = np.maximum(n, 16.0)
    series = (1 / 12 - (1 / 360 - (1 / 1260 - (1 / 1680 - 1 / 1188 / m**2) / m**2) / m**2) / m**2) / m
    return np.where(n < 16, small[np.minimum(n, 15).astype(int)], series)


def _deviance(x: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """x log(x / mean) + mean - x, without cancellation where x is near the mean."""
    v = (x - mean) / np.maximum(x + mean, 1e-300)
    near = np.abs(v) < 0.1
    w = np.where(near, v, 0.0)
    total, term = (x - mean) * w, 2 * x * w
    for k in range(1, 12):
        term = term * w * w
        total = total + term / (2 * k + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        plain = np.where(x > 0, x * np.log(x / mean), 0.0) + mean - x
    return np.where(near, total, plain)


def _log_binomial(x: np.ndarray, n: np.ndarray, p: np.ndarray) -> np.ndarray:
    """The log-probability of x successes in n trials, for 0 < p < 1."""
    with np.errstate(divide="ignore", invalid="ignore"):
        inner = _stirling_error(n) - _stirling_error(x) - _stirling_error(n - x) - _deviance(x, n * p) - _deviance(n - x, n * (1 - p))
        inner = inner + 0.5 * np.log(n / (2 * np.pi * x * (n - x)))
        return np.where(x == 0, n * np.log1p(-p), np.where(x == n, n * np.log(p), inner))


def upper_tail(drawn_marked: np.ndarray, marked: np.ndarray, drawn: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The chance that ``drawn`` of ``total`` items, ``marked`` of them marked, hold at least ``drawn_marked`` marked ones."""
    x, k, n, m = (np.asarray(a, np.float64) for a in (drawn_marked, marked, drawn, total))
    lowest, highest = np.maximum(0, n + k - m), np.minimum(n, k)
    # Sum away from the mean, where terms only fall: upwards from x, or downwards from x - 1.
    up = x > n * k / m
    at = np.where(up, x, x - 1)
    p = np.where(n < m, n / m, 0.5)
    first = np.exp(_log_binomial(at, k, p) + _log_binomial(n - at, m - k, p) - _log_binomial(n, m, p))
    total_sum = term = np.where((n < m) & (at >= lowest) & (at <= highest), first, 0.0)
    while (term > total_sum * 1e-18).any():
        rise = (k - at) * (n - at) / (np.maximum(at + 1, 1) * np.maximum(m - k - n + at + 1, 1))
        fall = at * np.maximum(m - k - n + at, 0) / (np.maximum(k - at + 1, 1) * np.maximum(n - at + 1, 1))
        term = term * np.where(up, rise, fall)
        at = at + np.where(up, 1, -1)
        total_sum = total_sum + term
    return np.where(x <= lowest, 1.0, np.clip(np.where(up, total_sum, 1 - total_sum), 0, 1))


@F.pandas_udf(DoubleType())
def _upper_tail(x: pd.Series, k: pd.Series, n: pd.Series, m: pd.Series) -> pd.Series:
    return pd.Series(upper_tail(x.to_numpy(), k.to_numpy(), n.to_numpy(), m.to_numpy()))


def enriched_classes(classes: DataFrame) -> DataFrame:
    """Per dataset and class: how many structures carry it, here and elsewhere, with significance.

    ``classes`` has one row for each structure and class (``dataset, id, cath``). The p-value is
    that of drawing as many carriers by chance, and the q-value corrects it for the number of
    classes tested in the dataset (Benjamini-Hochberg). Every class of a dataset is reported.
    """
    carriers = classes.groupBy("dataset", "cath").agg(F.count(F.lit(1)).alias("n_structures"))
    overall = carriers.groupBy("cath").agg(F.sum("n_structures").alias("marked"))
    sizes = classes.groupBy("dataset", "id").agg(F.lit(1).alias("one")).groupBy("dataset").agg(F.count(F.lit(1)).alias("drawn"))
    sizes = sizes.withColumn("total", F.sum("drawn").over(Window.partitionBy()))  # one row per dataset
    rows = carriers.join(overall, "cath").join(sizes, "dataset")
    n, elsewhere = F.col("n_structures"), F.col("total") - F.col("drawn")
    rows = rows.withColumn("p_value", _upper_tail("n_structures", "marked", "drawn", "total"))
    rank = F.count(F.lit(1)).over(Window.partitionBy("dataset").orderBy("p_value").rangeBetween(Window.unboundedPreceding, 0))
    tested = F.count(F.lit(1)).over(Window.partitionBy("dataset"))
    rows = rows.withColumn("corrected", F.col("p_value") * tested / rank)
    lowest = F.min("corrected").over(Window.partitionBy("dataset").orderBy(F.desc("p_value")).rangeBetween(Window.unboundedPreceding, 0))
    return rows.select(
        "dataset", "cath", "n_structures", (n / F.col("drawn")).alias("share"),
        F.when(elsewhere > 0, (F.col("marked") - n) / elsewhere).alias("share_elsewhere"), "p_value", lowest.alias("q_value"),
    )
