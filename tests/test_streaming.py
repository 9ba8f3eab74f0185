"""Streaming jobs on a few samples."""

import datetime

from foldscope.operators.metrics import FAILED_METRIC
from foldscope.streaming import jobs


def test_micro_batches_commit_few_partitions(spark, scratch):
    at = datetime.datetime(2024, 5, 1, 12)
    rows = [(at + datetime.timedelta(minutes=m), f"host-{m % 3}", FAILED_METRIC, float(m % 2), at + datetime.timedelta(minutes=m)) for m in range(60)]
    schema = "ts timestamp, instance string, name string, value double, received_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/samples")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        query = jobs.stream_failure_alerts(spark.readStream.schema(schema).parquet(f"{scratch}/samples"), f"{scratch}/alerts", f"{scratch}/checkpoint")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
        query.processAllAvailable()
        partitions = query.lastProgress["stateOperators"][0]["numShufflePartitions"]
        query.stop()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert partitions <= 2 * spark.sparkContext.defaultParallelism
    assert spark.read.parquet(f"{scratch}/alerts").count() > 0
