"""Comparing Spark results with DuckDB reference results, order-insensitively."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = [
    "structure_files", "search_hits", "segment_rows", "tool_runs", "output_objects",
    "domain_embeddings", "fold_library", "organism_stats", "node_samples",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bool,)):
        return bool(v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


class Approx(float):
    """A float that equals another within a relative and absolute tolerance of 1e-9."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-9)

    def __hash__(self):
        return 0


def _sort_key(t):
    return tuple((x is None, f"{x:.6f}" if isinstance(x, float) else str(x)) for x in t)


def rows(records, columns, digits: int = 12):
    out = []
    for r in records:
        vals = tuple(_norm(r[c], digits) for c in columns)
        out.append(tuple(Approx(v) if isinstance(v, float) else v for v in vals))
    return sorted(out, key=_sort_key)


def spark_rows(df, digits: int = 12):
    cols = df.columns
    return cols, rows([r.asDict() for r in df.collect()], cols, digits)


def duck_rows(con, sql: str, columns, digits: int = 12):
    pdf = con.execute(sql).fetchdf()
    pdf = pdf.astype(object).where(pdf.notna(), None)
    assert list(pdf.columns) == list(columns), (list(pdf.columns), list(columns))
    return rows(pdf.to_dict("records"), columns, digits)
