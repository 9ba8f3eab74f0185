"""Host metrics scraped every 15 s: counter rates, usage panels, resets, gaps and lateness.

A series is ``(instance, name, cpu, mode, device, mountpoint, fstype)`` with NULL labels equal.
Rates are defined over the trailing window ``(t - window, t]`` at every whole step ``t``: the sum
of increases between consecutive samples inside the window (a drop is a counter reset and adds
the new value) divided by the seconds from the window's first to its last sample. At least two
samples are needed and nothing is extrapolated to the window edges.

Plan shape: samples are shuffled once by series and day for a ``lag`` window (each day also
receives the series' previous sample, so no task holds a series' whole history); each sample is
then copied to the ``window / step`` windows that contain it (a narrow explode) and aggregated
per series and window end with partial aggregation, which collapses each window to about one row
per map task before the second, small exchange.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["instance", "name", "cpu", "mode", "device", "mountpoint", "fstype"]
LABELS = ["cpu", "mode", "device", "mountpoint", "fstype"]

# Metric names read by the monitoring panels.
FAILED_METRIC = "merizo_search_failed"
CPU_METRIC = "node_cpu_seconds_total"
MEM_AVAILABLE = "node_memory_MemAvailable_bytes"
MEM_TOTAL = "node_memory_MemTotal_bytes"
FS_AVAILABLE = "node_filesystem_avail_bytes"
FS_SIZE = "node_filesystem_size_bytes"
NET_RECEIVE = "node_network_receive_bytes_total"
NET_TRANSMIT = "node_network_transmit_bytes_total"

MICROS = 1_000_000


def valid_samples(samples: DataFrame, keep: Column | None = None) -> DataFrame:
    """Samples with a real value (not NULL, not NaN), optionally filtered; filters reach the scan."""
    cond = F.col("value").isNotNull() & ~F.isnan("value")
    if keep is not None:
        cond = keep & cond
    return samples.filter(cond)


DAY_US = 86_400 * MICROS


def with_previous(rows: DataFrame, keys: list[str], order: str, values: list[str], bucket_us: int = DAY_US) -> DataFrame:
    """Add ``prev_<order>`` and ``prev_<value>``: the previous row of the same key in ``order``.

    Rows are windowed per key and time bucket (a day by default), not per key, so no task holds
    a key's whole history. Each bucket gets the last row of the key's previous non-empty bucket
    carried in; the carried rows come from one row per key and bucket (a partial aggregate), and
    finding each bucket's successor is a window over those few rows.
    """
    bucketed = rows.withColumn("_bucket", F.floor(F.col(order) / bucket_us))
    last = bucketed.groupBy(*keys, "_bucket").agg(F.max_by(F.struct(order, *values), F.col(order)).alias("_last"))
    following = Window.partitionBy(*keys).orderBy("_bucket")
    carried = (
        last.withColumn("_next", F.lead("_bucket").over(following))
        .filter(F.col("_next").isNotNull())
        .select(*keys, F.col("_next").alias("_bucket"), *[F.col(f"_last.{c}").alias(c) for c in (order, *values)])
        .withColumn("_carried", F.lit(True))
    )
    both = bucketed.select(*keys, "_bucket", order, *values).withColumn("_carried", F.lit(False)).unionByName(carried)
    w = Window.partitionBy(*keys, "_bucket").orderBy(F.col(order), F.col("_carried").desc())
    with_prev = both
    for c in (order, *values):
        with_prev = with_prev.withColumn(f"prev_{c}", F.lag(c).over(w))
    return with_prev.filter(~F.col("_carried")).drop("_carried", "_bucket")


def series_steps(samples: DataFrame) -> DataFrame:
    """Each distinct sample of a series with the previous one (``prev_ts``, ``prev_value``) and the
    increase since it (``inc``: the difference, or the new value after a reset).

    Redelivered copies share ``ts`` with their original and are dropped after the lag, so the
    dedup needs no shuffle of its own.
    """
    points = samples.select(*SERIES, F.unix_micros("ts").alias("ts_us"), "value")
    s = with_previous(points, SERIES, "ts_us", ["value"]).withColumnRenamed("prev_ts_us", "prev_ts")
    s = s.filter(F.col("prev_ts").isNull() | (F.col("prev_ts") != F.col("ts_us")))
    inc = F.when(F.col("value") >= F.col("prev_value"), F.col("value") - F.col("prev_value")).otherwise(F.col("value"))
    return s.withColumn("inc", F.when(F.col("prev_value").isNotNull(), inc))


def counter_rate(samples: DataFrame, window_s: int = 300, step_s: int = 60) -> DataFrame:
    """Per-second increase of each series over ``(t - window, t]`` at every whole step ``t``."""
    window_us, step_us = window_s * MICROS, step_s * MICROS
    steps = series_steps(samples)
    first_t = F.ceil(F.col("ts_us") / step_us).cast("bigint") * step_us
    last_t = F.floor((F.col("ts_us") + window_us - 1) / step_us).cast("bigint") * step_us
    ends = steps.withColumn("t", F.explode(F.sequence(first_t, last_t, F.lit(step_us))))
    in_window = F.col("prev_ts") > F.col("t") - window_us
    agg = ends.groupBy(*SERIES, "t").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ts_us").alias("first_us"),
        F.max("ts_us").alias("last_us"),
        F.sum(F.when(in_window, F.col("inc"))).alias("increase"),
    )
    return agg.filter(F.col("n") >= 2).select(
        *SERIES,
        F.timestamp_micros("t").alias("window_end"),
        (F.coalesce(F.col("increase"), F.lit(0.0)) / ((F.col("last_us") - F.col("first_us")) / MICROS)).alias("rate"),
    )


def counter_rates(samples: DataFrame, window_s: int = 300, step_s: int = 60) -> DataFrame:
    """``counter_rate`` of every counter series (name ending '_total')."""
    return counter_rate(valid_samples(samples, F.col("name").endswith("_total")), window_s, step_s)


def failure_rate_from(rates: DataFrame) -> DataFrame:
    """Failure-metric rates summed over instances per window end."""
    return (
        rates.filter(F.col("name") == FAILED_METRIC)
        .groupBy("window_end")
        .agg(F.sum("rate").alias("rate"), F.count(F.lit(1)).alias("n_instances"))
    )


def failure_rate(samples: DataFrame, window_s: int = 300, step_s: int = 60) -> DataFrame:
    """Rate of the tool-failure metric (treated as a counter), summed over hosts."""
    rates = counter_rate(valid_samples(samples, F.col("name") == FAILED_METRIC), window_s, step_s)
    return failure_rate_from(rates)


def cpu_usage_from(rates: DataFrame) -> DataFrame:
    """100 minus 100 times the mean idle rate over each host's CPUs, per window end."""
    return (
        rates.filter((F.col("name") == CPU_METRIC) & (F.col("mode") == "idle"))
        .groupBy("instance", "window_end")
        .agg(F.avg("rate").alias("idle"), F.count(F.lit(1)).alias("n_cpus"))
        .select("instance", "window_end", (100.0 - 100.0 * F.col("idle")).alias("cpu_pct"), "n_cpus")
    )


def cpu_usage(samples: DataFrame, window_s: int = 300, step_s: int = 60) -> DataFrame:
    """CPU busy percentage per host over trailing windows."""
    keep = (F.col("name") == CPU_METRIC) & (F.col("mode") == "idle")
    return cpu_usage_from(counter_rate(valid_samples(samples, keep), window_s, step_s))


def network_io_from(rates: DataFrame) -> DataFrame:
    """Receive plus transmit byte rates per device, summed over each host's devices."""
    rx, tx = F.col("name") == NET_RECEIVE, F.col("name") == NET_TRANSMIT
    per_device = (
        rates.filter(rx | tx)
        .groupBy("instance", "device", "window_end")
        .agg(
            F.sum(F.when(rx, F.col("rate"))).alias("rx"),
            F.sum(F.when(tx, F.col("rate"))).alias("tx"),
        )
        .filter(F.col("rx").isNotNull() & F.col("tx").isNotNull())
    )
    return per_device.groupBy("instance", "window_end").agg(
        F.sum(F.col("rx") + F.col("tx")).alias("bytes_per_s"), F.count(F.lit(1)).alias("n_devices")
    )


def network_io(samples: DataFrame, window_s: int = 300, step_s: int = 60) -> DataFrame:
    """Network throughput per host over trailing windows."""
    keep = F.col("name").isin(NET_RECEIVE, NET_TRANSMIT)
    return network_io_from(counter_rate(valid_samples(samples, keep), window_s, step_s))


def _ratio_pct(part: Column, whole: Column) -> Column:
    return F.when(whole != 0, 100.0 * (1.0 - part / whole))


def memory_usage(samples: DataFrame) -> DataFrame:
    """Memory used percentage per host at each scrape, where both gauges have a sample."""
    avail, total = F.col("name") == MEM_AVAILABLE, F.col("name") == MEM_TOTAL
    pairs = (
        valid_samples(samples, F.col("name").isin(MEM_AVAILABLE, MEM_TOTAL))
        .groupBy("instance", "ts")
        .agg(F.max(F.when(avail, F.col("value"))).alias("a"), F.max(F.when(total, F.col("value"))).alias("t"))
        .filter(F.col("a").isNotNull() & F.col("t").isNotNull())
    )
    return pairs.select("instance", "ts", _ratio_pct(F.col("a"), F.col("t")).alias("used_pct"))


def disk_usage(samples: DataFrame, skip_fstypes=("tmpfs",), skip_mounts=("/boot",)) -> DataFrame:
    """Filesystem used percentage per host, filesystem and scrape; NULL labels pass the exclusions."""
    avail, size = F.col("name") == FS_AVAILABLE, F.col("name") == FS_SIZE
    excluded = F.coalesce(F.col("fstype").isin(*skip_fstypes), F.lit(False)) | F.coalesce(
        F.col("mountpoint").isin(*skip_mounts), F.lit(False)
    )
    pairs = (
        valid_samples(samples, F.col("name").isin(FS_AVAILABLE, FS_SIZE) & ~excluded)
        .groupBy("instance", "ts", *LABELS)
        .agg(F.max(F.when(avail, F.col("value"))).alias("a"), F.max(F.when(size, F.col("value"))).alias("s"))
        .filter(F.col("a").isNotNull() & F.col("s").isNotNull())
    )
    return pairs.select(
        "instance", "device", "mountpoint", "fstype", "ts", _ratio_pct(F.col("a"), F.col("s")).alias("used_pct")
    )


def dashboard_panels(samples: DataFrame, window_s: int = 300, step_s: int = 60) -> DataFrame:
    """The five monitoring panels as one table ``panel, instance, series, at, value``.

    The three rate panels share one rate definition; Catalyst pushes each panel's name filter
    below the series window into the scan, so each panel shuffles only its own series and the
    samples are shuffled no more than once in total.
    """
    keep = F.col("name").isin(FAILED_METRIC, NET_RECEIVE, NET_TRANSMIT) | (
        (F.col("name") == CPU_METRIC) & (F.col("mode") == "idle")
    )
    rates = counter_rate(valid_samples(samples, keep), window_s, step_s)
    null = F.lit(None).cast("string")
    parts = [
        failure_rate_from(rates).select(
            F.lit("failures").alias("panel"), null.alias("instance"), null.alias("series"),
            F.col("window_end").alias("at"), F.col("rate").alias("value"),
        ),
        cpu_usage_from(rates).select(
            F.lit("cpu").alias("panel"), "instance", null.alias("series"),
            F.col("window_end").alias("at"), F.col("cpu_pct").alias("value"),
        ),
        memory_usage(samples).select(
            F.lit("memory").alias("panel"), "instance", null.alias("series"),
            F.col("ts").alias("at"), F.col("used_pct").alias("value"),
        ),
        disk_usage(samples).select(
            F.lit("disk").alias("panel"), "instance", F.col("mountpoint").alias("series"),
            F.col("ts").alias("at"), F.col("used_pct").alias("value"),
        ),
        network_io_from(rates).select(
            F.lit("network").alias("panel"), "instance", null.alias("series"),
            F.col("window_end").alias("at"), F.col("bytes_per_s").alias("value"),
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def counter_resets(samples: DataFrame) -> DataFrame:
    """Every sample of a counter series lower than the series' previous sample."""
    steps = series_steps(valid_samples(samples, F.col("name").endswith("_total")))
    return steps.filter(F.col("value") < F.col("prev_value")).select(
        *SERIES,
        F.timestamp_micros("ts_us").alias("ts"),
        F.col("prev_value").alias("before"),
        F.col("value").alias("after"),
    )


def scrape_gaps(samples: DataFrame, gap_s: int = 60) -> DataFrame:
    """Periods longer than ``gap_s`` between consecutive scrape times of a host.

    Scrape times are first reduced to one row per (instance, ts) with partial aggregation, so the
    per-host ordering window sees one row per scrape instead of every series.
    """
    times = valid_samples(samples).groupBy("instance", "ts").agg(F.lit(1).alias("_one")).select(
        "instance", F.unix_micros("ts").alias("ts_us")
    )
    steps = with_previous(times, ["instance"], "ts_us", []).withColumnRenamed("prev_ts_us", "prev")
    return steps.filter(F.col("ts_us") - F.col("prev") > gap_s * MICROS).select(
        "instance",
        F.timestamp_micros("prev").alias("gap_start"),
        F.timestamp_micros("ts_us").alias("gap_end"),
        ((F.col("ts_us") - F.col("prev")) / MICROS).alias("seconds"),
    )


def late_samples(samples: DataFrame, late_s: int = 60) -> DataFrame:
    """Per host: delivered rows, rows more than ``late_s`` late, their share and the largest delay."""
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / MICROS
    return (
        samples.select("instance", delay.alias("delay"))
        .groupBy("instance")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.count_if(F.col("delay") > late_s).alias("late"),
            F.max("delay").alias("max_delay_s"),
        )
        .select("instance", "samples", "late", (F.col("late") / F.col("samples")).alias("p_late"), "max_delay_s")
    )
