"""Helpers that several text operators share: saved intermediates, unique keys, checked joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldscope.session import work_dir

#: A side of a join is broadcast only if its counted rows take at most this many bytes.
BROADCAST_BYTES = 64 << 20


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    Cuts the lineage, so a lost executor costs a reread and no recomputation.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, name: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a unique, never null 64-bit key in column ``name`` that ascends with the id.

    Ids that are unique already serve as keys. If some id is null or repeats, every row is
    numbered once in the order of id and text (nulls first) and the numbered rows are saved, so
    that all rows are kept and later reads see the same keys.
    """
    number = F.col(id_col).cast("long")
    if docs.groupBy(number.alias("id")).count().filter("count > 1 or id is null").limit(1).isEmpty():
        return docs.withColumn(name, number)
    ordered = docs.sort(F.asc_nulls_first(id_col), F.asc_nulls_first(text_col))
    return saved(ordered.withColumn(name, F.monotonically_increasing_id()), "numbered")


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``key, id, text`` of every row, with the key of :func:`numbered`."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return numbered(rows, "key", "id").select("key", "id", "text")


def join_small(left: DataFrame, right: DataFrame, on: str, how: str, row_bytes: int) -> DataFrame:
    """``left`` joined with ``right``, which is broadcast if its measured size is within bounds.

    A row counts ``row_bytes`` and the actual length of its texts and binary values. Beyond the
    bound the join shuffles both sides. ``right`` is read for this: pass a saved table.
    """
    size = F.lit(row_bytes)
    for field in right.schema:
        if field.dataType.typeName() in ("string", "binary"):
            size = size + F.coalesce(F.octet_length(field.name), F.lit(0))
    small = (right.agg(F.sum(size.cast("long"))).first()[0] or 0) <= BROADCAST_BYTES
    return left.join(F.broadcast(right) if small else right, on, how)
