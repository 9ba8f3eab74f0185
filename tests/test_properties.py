"""Property checks on generated inputs: Spark results equal plain-Python versions."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from foldscope.operators import hits as H
from foldscope.operators import metrics as M

from .rows import samples

CLASSES = ["1.10.8.10", "2.60.40.10", "3.40.50.300", "Ab.c d"]
META = st.one_of(
    st.sampled_from(CLASSES).map(lambda c: json.dumps({"cath": c, "t_len": 5})),
    st.sampled_from(["{bad", "", '{"x":1}', '{"cath":null}', '{"cath":7}']),
)
PLDDT = st.one_of(st.integers(0, 10000).map(lambda v: f"{v / 100:.2f}"), st.sampled_from(["", "nan", "1e3"]))
HIT = st.tuples(st.sampled_from(["a", "b", "c_x", "d"]), st.integers(1, 3), PLDDT, META, st.integers(0, 12))

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def python_results(rows):
    seen = {}
    for sid, dom, plddt, meta, row_no in rows:
        seen.setdefault(row_no, (sid, dom, plddt, meta))
    per = {}
    for sid, dom, plddt, meta in seen.values():
        try:
            doc = json.loads(meta)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("cath"), str):
            continue
        s = per.setdefault(sid, {"classes": {}, "values": []})
        s["classes"][doc["cath"]] = s["classes"].get(doc["cath"], 0) + 1
        text = plddt.lstrip("+-")
        if text.replace(".", "", 1).isdigit() and not text.startswith(".") and not text.endswith("."):
            s["values"].append(float(plddt))
    out = {}
    for sid, s in per.items():
        mean = sum(s["values"]) / len(s["values"]) if s["values"] else None
        counts = json.dumps(dict(sorted(s["classes"].items())), separators=(",", ":"), ensure_ascii=False)
        out[sid] = (mean, counts)
    return out


@SETTINGS
@given(st.lists(HIT, max_size=25))
def test_structure_results_match_python(spark, rows):
    from .rows import hits

    table = [(f"{sid}_merizo_{dom}", plddt, meta, row_no) for sid, dom, plddt, meta, row_no in rows]
    # Rows sharing a row number are copies, so they must carry the same cells.
    first = {}
    for r in table:
        first.setdefault(r[3], r)
    table = [first[r[3]] for r in table]
    got = {r["id"]: (r["mean_plddt"], r["class_counts"]) for r in H.structure_results(hits(spark, table)).collect()}
    expected = python_results([(q.split("_merizo_")[0], 0, p, m, n) for q, p, m, n in table])
    assert got.keys() == expected.keys()
    for k, (mean, counts) in expected.items():
        assert got[k][1] == counts
        assert (mean is None and got[k][0] is None) or abs(got[k][0] - mean) < 1e-9


def python_rates(points, window=300, step=60):
    points = sorted(set(points))
    out = {}
    if not points:
        return out
    start = (points[0][0] // step) * step
    for t in range(start, points[-1][0] + window + step, step):
        inside = [(s, v) for s, v in points if t - window < s <= t]
        if len(inside) < 2:
            continue
        inc = sum((b - a) if b >= a else b for (_, a), (_, b) in zip(inside, inside[1:]))
        out[t] = inc / (inside[-1][0] - inside[0][0])
    return out


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 1200).map(lambda s: s - s % 5), st.integers(0, 50).map(float)), max_size=40))
def test_counter_rates_match_python(spark, points):
    unique = {}
    for s, v in points:
        unique.setdefault(s, v)
    rows = [(s, "h", "x_total", v) for s, v in unique.items()]
    df = samples(spark, rows) if rows else samples(spark, [(0, "h", "other", 1.0)])
    got = {}
    base = dt.datetime(2026, 11, 2, 6, 0, 0)
    for r in M.counter_rates(df).collect():
        got[int((r["window_end"] - base).total_seconds())] = r["rate"]
    expected = python_rates(list(unique.items()))
    assert got.keys() == expected.keys()
    for t, rate in expected.items():
        assert abs(got[t] - rate) < 1e-9


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 400), st.integers(0, 9)), max_size=40))
def test_previous_rows_cross_bucket_boundaries(spark, rows):
    unique = {}
    for key, t, v in rows:
        unique.setdefault((key, t), v)
    table = [(k, t, float(v)) for (k, t), v in unique.items()]
    df = spark.createDataFrame(table, "k string, t bigint, v double") if table else spark.createDataFrame([], "k string, t bigint, v double")
    got = {(r["k"], r["t"]): (r["prev_t"], r["prev_v"]) for r in M.with_previous(df, ["k"], "t", ["v"], bucket_us=25).collect()}
    expected = {}
    for key in {k for k, _, _ in table}:
        points = sorted((t, v) for k, t, v in table if k == key)
        for i, (t, v) in enumerate(points):
            expected[(key, t)] = (points[i - 1][0], points[i - 1][1]) if i else (None, None)
    assert got == expected
