"""Exact-name files, missing-id reports and atomic table replacement."""

import os
import threading

import pytest

SCHEMA = "dataset string, key string, content string"


def test_change_log_compaction_keeps_the_latest_rows(spark, scratch):
    from foldscope.streaming.changes import compact, current, record

    schema = "k string, v bigint"
    folder = f"{scratch}/log"
    for epoch, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)], [("b", 5)]]):
        record(spark.createDataFrame(rows, schema), epoch, folder, ["k"], schema, compact_every=2)
    assert sorted(tuple(r) for r in current(spark, folder, ["k"], schema).collect()) == [("a", 2), ("b", 5), ("c", 1)]
    compact(spark, folder, ["k"], schema, 3)
    record(spark.createDataFrame([("a", 9)], schema), 4, folder, ["k"], schema, compact_every=0)
    assert sorted(tuple(r) for r in current(spark, folder, ["k"], schema).collect()) == [("a", 9), ("b", 5), ("c", 1)]
