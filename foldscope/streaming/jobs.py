"""Streaming jobs. Each takes a streaming DataFrame and output folders and returns the started
``StreamingQuery``; ``*_result`` functions read the current result as a batch DataFrame.

Exactly-once across restarts comes from Spark's checkpoint (``checkpoint`` folders must be on
shared storage) plus idempotent micro-batch sinks. Redelivered rows are dropped with
``dropDuplicatesWithinWatermark``, whose state is bounded by the watermark delay.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from foldscope.functions import exact_sum, is_decimal, json_string_field, structure_id
from foldscope.operators import audit as A
from foldscope.operators import hits as H
from foldscope.operators import metrics as M
from foldscope.operators import runlog as L
from foldscope.operators import stats as S
from foldscope.sinks import replace_table
from foldscope.streaming.changes import current, record, write_epoch

COMPACT_EVERY = 20


def _started(source: DataFrame, writer):
    """Start a stream whose state has at most two partitions for each task that can run at once.

    A micro-batch commits files for every partition of the state, empty ones too, which soon takes
    longer than its rows do. A restarted stream keeps the number in its checkpoint.
    """
    spark, name = source.sparkSession, "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    spark.conf.set(name, str(min(int(usual), 2 * spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()  # the stream takes a copy of the settings
    finally:
        spark.conf.set(name, usual)


TOTALS_SCHEMA = "dataset string, id string, cath string, n bigint, plddt_sum decimal(38,12), plddt_n bigint"


def _class_totals(hits: DataFrame, dedup_delay: str) -> DataFrame:
    rows = (
        hits.select("dataset", "batch_id", "row_no", "query", "dom_plddt", "metadata", "written_at")
        .withWatermark("written_at", dedup_delay)
        .dropDuplicatesWithinWatermark(H.HIT_KEY)
        .withColumn("cath", json_string_field("metadata"))
        .filter(F.col("cath").isNotNull())
        .withColumn("id", structure_id("query"))
    )
    return rows.groupBy("dataset", "id", "cath").agg(
        F.count(F.lit(1)).alias("n"),
        exact_sum("dom_plddt").alias("plddt_sum"),
        F.count(F.when(is_decimal("dom_plddt"), 1)).alias("plddt_n"),
    )


def stream_structure_results(hits: DataFrame, totals_log: str, checkpoint: str, dedup_delay: str = "1 hour", trigger: dict | None = None):
    """Keep per-structure, per-class totals current in the change log ``totals_log``."""
    query = (
        _class_totals(hits, dedup_delay)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, epoch: record(df, epoch, totals_log, ["dataset", "id", "cath"], TOTALS_SCHEMA, COMPACT_EVERY))
    )
    return _started(hits, query.trigger(**trigger) if trigger else query)


def structure_results_result(spark: SparkSession, totals_log: str) -> DataFrame:
    """The current per-structure results (as the batch ``structure_results``)."""
    totals = current(spark, totals_log, ["dataset", "id", "cath"], TOTALS_SCHEMA)
    return H.per_structure(totals).select("dataset", "id", "mean_plddt", "class_counts")


def stream_dataset_stats(
    hits: DataFrame, old_stats: DataFrame, totals_log: str, stats_path: str, checkpoint: str, dedup_delay: str = "1 hour"
):
    """Keep each dataset's mean and spread current and upsert the stats table after every micro-batch."""
    spark = hits.sparkSession
    base_path = f"{stats_path}.base"
    old_stats.write.mode("overwrite").parquet(base_path)

    def upsert(df: DataFrame, epoch: int) -> None:
        record(df, epoch, totals_log, ["dataset", "id", "cath"], TOTALS_SCHEMA, COMPACT_EVERY)
        stats = dataset_stats_result(spark, totals_log)
        table = S.upsert_stats(spark.read.parquet(base_path), S.dataset_stats_rows(stats))
        replace_table(table.orderBy("organism", "mean_plddt", "plddt_std").coalesce(1), stats_path)

    writer = (
        _class_totals(hits, dedup_delay)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
    )
    return _started(hits, writer)


def dataset_stats_result(spark: SparkSession, totals_log: str) -> DataFrame:
    """The current per-dataset stats (as the batch ``dataset_stats``)."""
    totals = current(spark, totals_log, ["dataset", "id", "cath"], TOTALS_SCHEMA)
    return H.dataset_stats_from_means(H.per_structure(totals))


FLAGS_SCHEMA = "dataset string, id string, has_segment boolean, has_search boolean, has_parsed boolean"


def stream_audit_progress(
    objects: DataFrame, inputs: DataFrame, flags_log: str, progress: str, checkpoint: str, dedup_delay: str = "1 hour"
):
    """Track output completeness per dataset while the listing streams in; writes a snapshot of
    the audit counts after every micro-batch to ``<progress>/epoch=<n>``."""
    spark = objects.sparkSession
    p = F.concat(F.lit("s3a://"), F.col("dataset"), F.lit("-results/"))
    rest = F.when(F.col("key").startswith(p), F.expr("substring(key, length(concat('s3a://', dataset, '-results/')) + 1)")).otherwise(
        F.col("key")
    )
    kinds = A.OUTPUT_KINDS
    kind = F.lit("other")
    ident = F.lit(None).cast("string")
    for name, suffix in reversed(kinds):
        kind = F.when(F.col("rest").endswith(suffix), F.lit(name)).otherwise(kind)
        ident = F.when(F.col("rest").endswith(suffix), F.col("rest").substr(F.lit(1), F.length("rest") - len(suffix))).otherwise(ident)
    classified = (
        objects.select("dataset", "key", "last_modified")
        .withWatermark("last_modified", dedup_delay)
        .dropDuplicatesWithinWatermark(["key"])
        .withColumn("rest", rest)
        .withColumn("kind", kind)
        .withColumn("id", ident)
        .filter(F.col("kind") != "other")
    )
    flags = classified.groupBy("dataset", "id").agg(*[F.max(F.col("kind") == n).alias(f"has_{n}") for n, _ in kinds])
    static_inputs = inputs.select("dataset", "id").distinct()
    static_inputs.write.mode("overwrite").parquet(f"{progress}.inputs")

    def snapshot(df: DataFrame, epoch: int) -> None:
        record(df, epoch, flags_log, ["dataset", "id"], FLAGS_SCHEMA, COMPACT_EVERY)
        audit_progress_snapshot(spark, flags_log, f"{progress}.inputs").write.mode("overwrite").parquet(f"{progress}/epoch={epoch}")

    return _started(objects, flags.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(snapshot))


def audit_progress_snapshot(spark: SparkSession, flags_log: str, inputs_path: str) -> DataFrame:
    """Audit counts from the current output flags and the static inputs."""
    flags = current(spark, flags_log, ["dataset", "id"], FLAGS_SCHEMA)
    objects = flags.select(
        "dataset", "id",
        F.explode(F.array(*[F.when(F.col(f"has_{n}"), F.lit(n)) for n, _ in A.OUTPUT_KINDS])).alias("kind"),
    ).filter(F.col("kind").isNotNull())
    return A.audit_counts(spark.read.parquet(inputs_path), objects)


def latest_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot written by the latest micro-batch under ``folder``."""
    log = spark.read.parquet(folder)
    last = log.agg(F.max("epoch")).first()[0]
    return log.filter(F.col("epoch") == last).drop("epoch")


OUTCOME_SCHEMA = "path string, any_ok boolean, solo_failures bigint"


def stream_tool_status(
    runs: DataFrame, inputs: DataFrame, outcomes_log: str, progress: str, checkpoint: str,
    attempts: int = L.ATTEMPTS, dedup_delay: str = "1 hour",
):
    """Per-dataset counts of files ok, failed and pending while the run log streams in."""
    spark = runs.sparkSession
    unique = runs.withWatermark("started_at", dedup_delay).dropDuplicatesWithinWatermark(["run_id"])
    per_path = (
        unique.select("attempt", "exit_code", F.explode("paths").alias("path"))
        .groupBy("path")
        .agg(
            F.max(F.col("exit_code") == 0).alias("any_ok"),
            F.count_if((F.col("attempt") >= 1) & F.col("exit_code").isNotNull() & (F.col("exit_code") != 0)).alias(
                "solo_failures"
            ),
        )
    )
    inputs.select("dataset", "path").write.mode("overwrite").parquet(f"{progress}.inputs")

    def snapshot(df: DataFrame, epoch: int) -> None:
        record(df, epoch, outcomes_log, ["path"], OUTCOME_SCHEMA, COMPACT_EVERY)
        tool_status_snapshot(spark, outcomes_log, f"{progress}.inputs", attempts).write.mode("overwrite").parquet(
            f"{progress}/epoch={epoch}"
        )

    return _started(runs, per_path.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(snapshot))


def tool_status_snapshot(spark: SparkSession, outcomes_log: str, inputs_path: str, attempts: int = L.ATTEMPTS) -> DataFrame:
    """``dataset, ok_files, failed_files, pending_files`` from the current per-path outcomes."""
    outcomes = current(spark, outcomes_log, ["path"], OUTCOME_SCHEMA)
    status = F.when(F.coalesce(F.col("any_ok"), F.lit(False)), "ok").when(F.col("solo_failures") >= attempts, "failed").otherwise(
        "pending"
    )
    joined = spark.read.parquet(inputs_path).join(outcomes, "path", "left").withColumn("status", status)
    return joined.groupBy("dataset").agg(*[F.count_if(F.col("status") == s).alias(f"{s}_files") for s in ("ok", "failed", "pending")])


def _kept(samples: DataFrame, lateness_s: int) -> DataFrame:
    late = (F.unix_micros("received_at") - F.unix_micros("ts")) > lateness_s * M.MICROS
    return samples.filter(~late)


def stream_failure_alerts(
    samples: DataFrame, alerts: str, checkpoint: str, lateness_s: int = 600, window: str = "5 minutes", slack_s: int = 60
):
    """Alert per host and tumbling window in which the tool-failure gauge was above zero.

    Samples received more than ``lateness_s`` after their time are dropped; the watermark allows
    that lateness plus ``slack_s`` for clock jitter, so a kept sample is never late, and each window
    is emitted once, when it can no longer change (append mode).
    """
    watermarked = samples.withWatermark("ts", f"{lateness_s + slack_s} seconds")
    kept = _kept(watermarked, lateness_s).filter(
        (F.col("name") == M.FAILED_METRIC) & F.col("value").isNotNull() & ~F.isnan("value")
    )
    windows = kept.groupBy("instance", F.window("ts", window).alias("w")).agg(F.max("value").alias("max_failed"))
    out = windows.filter(F.col("max_failed") > 0).select(
        "instance", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "max_failed"
    )
    writer = (
        out.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, epoch: write_epoch(df, epoch, alerts))
    )
    return _started(samples, writer)


CPU_OUT = "instance string, window_end timestamp, cpu_pct double, n_cpus bigint"
CPU_STATE = "cpu array<string>, ts array<bigint>, value array<double>, next_t bigint"


def _cpu_windows(window_s: int, step_s: int):
    window_us, step_us = window_s * M.MICROS, step_s * M.MICROS

    def window_row(instance: str, buf: pd.DataFrame, t: int):
        rates = []
        inside = buf[(buf["ts"] > t - window_us) & (buf["ts"] <= t)]
        for _, series in inside.groupby("cpu"):
            if len(series) < 2:
                continue
            v = series["value"].to_numpy()
            increase = np.where(v[1:] >= v[:-1], v[1:] - v[:-1], v[1:]).sum()
            rates.append(increase / ((series["ts"].iloc[-1] - series["ts"].iloc[0]) / M.MICROS))
        if not rates:
            return None
        return (instance, pd.Timestamp(t, unit="us", tz="UTC"), 100.0 - 100.0 * float(np.mean(rates)), len(rates))

    def update(key, frames, state):
        instance = key[0]
        parts, next_t = [], None
        if state.exists:
            cpu, ts, val, next_t = state.get
            parts.append(pd.DataFrame({"cpu": list(cpu), "ts": list(ts), "value": list(val)}))
        parts += [f[["cpu", "ts_us", "value"]].rename(columns={"ts_us": "ts"}) for f in frames]
        parts = [p for p in parts if len(p)]
        if not parts:
            parts = [pd.DataFrame({"cpu": pd.Series(dtype=object), "ts": pd.Series(dtype="int64"), "value": pd.Series(dtype="float64")})]
        buf = pd.concat(parts, ignore_index=True)
        buf = buf.drop_duplicates(["cpu", "ts"]).astype({"ts": "int64", "value": "float64"}).sort_values(["cpu", "ts"])
        if next_t is None and len(buf):
            next_t = -(-int(buf["ts"].min()) // step_us) * step_us
        watermark_us = state.getCurrentWatermarkMs() * 1000
        rows = []
        while next_t is not None and next_t < watermark_us:
            if len(buf) == 0 or next_t - window_us >= int(buf["ts"].max()):
                buf, next_t = buf.iloc[0:0], None
                break
            row = window_row(instance, buf, next_t)
            if row:
                rows.append(row)
            next_t += step_us
        if next_t is None:
            state.remove()
        else:
            buf = buf[buf["ts"] > next_t - window_us]
            state.update((buf["cpu"].tolist(), buf["ts"].tolist(), buf["value"].tolist(), int(next_t)))
            state.setTimeoutTimestamp(max(next_t // 1000 + 1, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame(rows, columns=["instance", "window_end", "cpu_pct", "n_cpus"])

    return update


def stream_cpu_usage(
    samples: DataFrame, out: str, checkpoint: str, lateness_s: int = 600, window_s: int = 300, step_s: int = 60
):
    """CPU busy percentage per host on the sample stream, each window emitted once it is final.

    Samples more than ``lateness_s`` late are dropped. State is kept per host: the idle-CPU
    samples of the last window only, so it is bounded by one window of one host's series.
    """
    watermarked = samples.withWatermark("ts", f"{lateness_s + 60} seconds")
    kept = _kept(watermarked, lateness_s).filter(
        (F.col("name") == M.CPU_METRIC) & (F.col("mode") == "idle") & F.col("value").isNotNull() & ~F.isnan("value")
    )
    rows = kept.select("instance", "cpu", "ts", F.unix_micros("ts").alias("ts_us"), "value")
    result = rows.groupBy("instance").applyInPandasWithState(
        _cpu_windows(window_s, step_s), CPU_OUT, CPU_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    writer = (
        result.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, epoch: write_epoch(df, epoch, out))
    )
    return _started(samples, writer)
