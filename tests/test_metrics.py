"""Counter rates, resets and usage panels on small hand-made samples."""

import math

import pytest

from foldscope.operators import metrics as M

from .rows import samples


def rates(df):
    return {r["window_end"].strftime("%H:%M"): r["rate"] for r in df.collect()}


def test_a_drop_is_a_reset_that_adds_the_new_value(spark):
    s = samples(spark, [(0, "h", "c_total", 10.0), (15, "h", "c_total", 20.0), (30, "h", "c_total", 5.0)])
    got = rates(M.counter_rates(s))
    assert got["06:01"] == pytest.approx(15 / 30)


def test_window_includes_its_end_and_excludes_its_start(spark):
    s = samples(spark, [(0, "h", "c_total", 0.0), (60, "h", "c_total", 6.0), (120, "h", "c_total", 18.0)])
    got = rates(M.counter_rates(s))
    assert got["06:01"] == pytest.approx(6 / 60)
    assert got["06:04"] == pytest.approx(18 / 120)
    assert got["06:05"] == pytest.approx(12 / 60)
    assert "06:06" not in got


def test_copies_nulls_and_nan_are_ignored(spark):
    s = samples(spark, [(0, "h", "c_total", 0.0), (0, "h", "c_total", 0.0), (15, "h", "c_total", None),
                        (30, "h", "c_total", math.nan), (45, "h", "c_total", 9.0)])
    assert rates(M.counter_rates(s))["06:01"] == pytest.approx(0.2)


def test_series_with_null_labels_are_kept_apart_and_equal(spark):
    s = samples(spark, [(0, "h", "c_total", 0.0, {"cpu": "0"}), (30, "h", "c_total", 3.0, {"cpu": "0"}),
                        (0, "h", "c_total", 0.0), (30, "h", "c_total", 30.0)])
    got = {(r["cpu"], r["window_end"].strftime("%H:%M")): r["rate"] for r in M.counter_rates(s).collect()}
    assert got[("0", "06:01")] == pytest.approx(0.1)
    assert got[(None, "06:01")] == pytest.approx(1.0)


def test_cpu_memory_disk_and_network_panels(spark):
    idle = [(15 * i, "h", "node_cpu_seconds_total", 0.5 * 15 * i, {"cpu": c, "mode": "idle"}) for i in range(3) for c in "01"]
    mem = [(0, "h", "node_memory_MemAvailable_bytes", 25.0), (0, "h", "node_memory_MemTotal_bytes", 100.0),
           (15, "h", "node_memory_MemAvailable_bytes", 1.0), (15, "h", "node_memory_MemTotal_bytes", 0.0)]
    disk = [(0, "h", "node_filesystem_avail_bytes", 1.0, {"mountpoint": m, "fstype": f, "device": "d"})
            for m, f in (("/", "xfs"), ("/boot", "xfs"), ("/run", "tmpfs"))]
    disk += [(0, "h", "node_filesystem_size_bytes", 4.0, {"mountpoint": m, "fstype": f, "device": "d"})
             for m, f in (("/", "xfs"), ("/boot", "xfs"), ("/run", "tmpfs"))]
    net = [(15 * i, "h", n, float(v * 15 * i), {"device": "eth0"}) for i in range(3)
           for n, v in (("node_network_receive_bytes_total", 2), ("node_network_transmit_bytes_total", 3))]
    s = samples(spark, idle + mem + disk + net)
    cpu = {r["window_end"].strftime("%H:%M"): (r["cpu_pct"], r["n_cpus"]) for r in M.cpu_usage(s).collect()}
    assert cpu["06:01"] == (pytest.approx(50.0), 2)
    memory = sorted((r["used_pct"]) for r in M.memory_usage(s).collect() if r["used_pct"] is not None)
    assert memory == [pytest.approx(75.0)]
    assert M.memory_usage(s).count() == 2
    assert [(r["mountpoint"], r["used_pct"]) for r in M.disk_usage(s).collect()] == [("/", 75.0)]
    assert {r["window_end"].strftime("%H:%M"): r["bytes_per_s"] for r in M.network_io(s).collect()}["06:01"] == pytest.approx(5.0)
    panels = {r["panel"] for r in M.dashboard_panels(s).collect()}
    assert panels == {"cpu", "memory", "disk", "network"}


def test_resets_gaps_and_lateness(spark):
    s = samples(spark, [(0, "h", "c_total", 5.0), (15, "h", "c_total", 1.0), (200, "h", "c_total", 2.0)])
    resets = M.counter_resets(s).collect()
    assert [(r["before"], r["after"]) for r in resets] == [(5.0, 1.0)]
    gaps = M.scrape_gaps(s).collect()
    assert [r["seconds"] for r in gaps] == [185.0]
    late = M.late_samples(s).collect()[0]
    assert late["samples"] == 3 and late["late"] == 0 and late["max_delay_s"] == 0.0
