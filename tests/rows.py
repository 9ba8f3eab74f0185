"""Builders for small hand-made tables in the shapes the jobs read."""

from __future__ import annotations

import datetime as dt

HIT_SCHEMA = (
    "dataset string, batch_id bigint, row_no int, query string, chopping string, conf string, dom_plddt string, "
    "emb_rank string, target string, cos_sim string, q_len string, t_len string, len_ratio string, metadata string, "
    "written_at timestamp"
)
SEGMENT_SCHEMA = (
    "dataset string, batch_id bigint, row_no int, filename string, nres string, nres_dom string, nres_ndr string, "
    "ndom string, piou string, runtime string, result string"
)
SAMPLE_SCHEMA = (
    "ts timestamp, instance string, name string, cpu string, mode string, device string, mountpoint string, "
    "fstype string, value double, received_at timestamp"
)
T0 = dt.datetime(2026, 11, 2, 6, 0, 0)


def hits(spark, rows, dataset="ecoli", batch_id=1):
    """``rows`` are (query, dom_plddt, metadata) or (query, dom_plddt, metadata, row_no)."""
    out = []
    for i, r in enumerate(rows):
        query, plddt, meta = r[:3]
        row_no = r[3] if len(r) > 3 else i
        out.append((dataset, batch_id, row_no, query, "1-10", "0.9", plddt, "1", "t1", "0.9", "10", "10", "1.0", meta, T0))
    return spark.createDataFrame(out, HIT_SCHEMA)


def cath(code: str) -> str:
    return '{"cath":"%s"}' % code


def samples(spark, rows):
    """``rows`` are (seconds after T0, instance, name, value) with optional labels dict as 5th item."""
    out = []
    for r in rows:
        sec, instance, name, value = r[:4]
        labels = r[4] if len(r) > 4 else {}
        ts = T0 + dt.timedelta(seconds=sec)
        out.append((ts, instance, name, labels.get("cpu"), labels.get("mode"), labels.get("device"),
                    labels.get("mountpoint"), labels.get("fstype"), value, ts))
    return spark.createDataFrame(out, SAMPLE_SCHEMA)


def files(spark, names, poison=()):
    rows = [("ecoli", f"s3a://ecoli-structures/{n}", "POISON" if n in poison else "ATOM") for n in names]
    return spark.createDataFrame(rows, "dataset string, path string, content string")


def calls(log):
    with open(log) as f:
        return [line.strip() for line in f]
