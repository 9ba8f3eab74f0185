"""One set of rules turns paths and URIs into places that tasks can open."""

import pytest

from foldscope.storage import Location, locate


def test_paths_and_schemes(spark):
    assert [locate(spark, p).path for p in ("/a/b/", "file:/a/b", "file:///a/b/")] == ["/a/b"] * 3
    assert Location.of("s3a://bucket/run 1/", {"region": "eu"}) == Location("bucket/run 1", "s3", {"region": "eu"})
    assert Location.of("hdfs://host:9000/a", {"region": "eu"}) == Location("host:9000/a", "hdfs", {})
    for bad in ("ftp://host/a", "s3a:/bucket"):
        with pytest.raises(ValueError):
            locate(spark, bad)


def test_s3_settings_come_from_the_session(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.s3a.endpoint", "store.invalid:9000")  # made up for the test; nothing is opened
    try:
        assert locate(spark, "s3a://bucket/x").settings["endpoint_override"] == "store.invalid:9000"
    finally:
        conf.unset("fs.s3a.endpoint")
