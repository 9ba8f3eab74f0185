"""What a host was going through while a tool run failed: memory, load, other runs, and the outcome.

Runs and samples of a host are matched by time. Both are cut into buckets of a few minutes, so that
they meet by equality of host and bucket, and the exact times decide within a bucket only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldscope.operators.metrics import memory_usage, valid_samples
from foldscope.operators.runlog import distinct_runs

LOAD = "node_load1"

#: Length of a time bucket, and how long before a run's start its first sample may be (one scrape).
BUCKET_S, LEAD_S = 300, 15


def _bucket(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / (BUCKET_S * 1_000_000))


def _buckets(start: Column, stop: Column) -> Column:
    return F.explode(F.sequence(_bucket(start), _bucket(stop)))


def explain_failed_runs(runs: DataFrame, samples: DataFrame, port: int = 9100, lead_s: int = LEAD_S) -> DataFrame:
    """One row per failed run: the host's peaks during it, runs beside it, and its files that succeeded later.

    Samples count from ``lead_s`` before the start to the end. ``other_runs`` overlap the run for
    more than an instant. A file is recovered if a run that started later lists it and succeeded.
    """
    runs = distinct_runs(runs)
    ended = runs.filter("finished_at is not null")
    failed = ended.filter("exit_code <> 0")

    begins = F.col("started_at") - F.make_dt_interval(secs=F.lit(lead_s))
    during = failed.select("run_id", F.concat("host", F.lit(f":{port}")).alias("instance"), begins.alias("begins"), "finished_at", _buckets(begins, F.col("finished_at")).alias("bucket"))
    memory = memory_usage(samples).select("instance", "ts", F.col("used_pct").alias("memory"), F.lit(None).cast("double").alias("load"))
    load = valid_samples(samples, F.col("name") == LOAD).select("instance", "ts", F.lit(None).cast("double").alias("memory"), F.col("value").alias("load"))
    gauges = memory.unionByName(load).withColumn("bucket", _bucket(F.col("ts")))
    peaks = (
        during.join(gauges, ["instance", "bucket"]).filter(F.col("ts").between(F.col("begins"), F.col("finished_at")))
        .groupBy("run_id").agg(F.max("memory").alias("max_memory_pct"), F.max("load").alias("max_load"))
    )

    def spans(rows: DataFrame, name: str) -> DataFrame:
        lasting = rows.filter("finished_at > started_at")
        return lasting.select("host", F.col("run_id").alias(name), F.struct("started_at", "finished_at").alias(f"{name}_span"), _buckets(F.col("started_at"), F.col("finished_at")).alias("bucket"))

    later_start = F.greatest("run_id_span.started_at", "other_span.started_at")
    beside = (
        spans(failed, "run_id").join(spans(ended, "other"), ["host", "bucket"])
        # Two runs share several buckets; the one in which their overlap begins counts.
        .filter((F.col("run_id") != F.col("other")) & (F.col("bucket") == _bucket(later_start)))
        .filter(later_start < F.least("run_id_span.finished_at", "other_span.finished_at"))
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("other_runs"))
    )

    succeeded = runs.filter("exit_code = 0").select(F.explode("paths").alias("path"), "started_at").groupBy("path").agg(F.max("started_at").alias("succeeded_at"))
    files = failed.select("run_id", "started_at", F.explode(F.array_distinct("paths")).alias("path"))
    recovered = files.join(succeeded, "path").filter("succeeded_at > started_at").groupBy("run_id").agg(F.count(F.lit(1)).alias("recovered_files"))

    found = failed.join(peaks, "run_id", "left").join(beside, "run_id", "left").join(recovered, "run_id", "left")
    return found.select(
        "run_id", "dataset", "host", "attempt", "exit_code", F.size("paths").cast("bigint").alias("n_files"), "max_memory_pct", "max_load",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("other_runs", "recovered_files")],
    )
