"""Opening paths from Python tasks: local folders, object stores and HDFS, by one set of rules."""

from __future__ import annotations

from dataclasses import dataclass, field

import pyarrow.fs as pafs
from pyspark.sql import SparkSession

#: URI schemes, and those by which PyArrow knows the same stores.
SCHEMES = {"s3": "s3", "s3a": "s3", "s3n": "s3", "hdfs": "hdfs", "viewfs": "viewfs", "gs": "gs", "abfs": "abfs", "abfss": "abfss"}

#: Spark's S3 settings, and PyArrow's names for them.
S3_SETTINGS = {
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
}


@dataclass(frozen=True)
class Location:
    """A path with what a task needs to open it; made on the driver by :func:`locate`."""

    path: str
    scheme: str = ""
    settings: dict[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, path: str, s3: dict[str, str]) -> Location:
        """The place of a plain path or URI; ``s3`` are the settings from :func:`s3_settings`."""
        scheme, colon, rest = path.partition(":")
        if not colon or "/" in scheme:
            return cls(path.rstrip("/") or "/")
        if scheme == "file":
            return cls("/" + rest.strip("/"))
        if scheme not in SCHEMES or not rest.startswith("//"):
            raise ValueError(f"can't open {path!r}: unknown scheme {scheme!r}")
        return cls(rest[2:].rstrip("/"), SCHEMES[scheme], s3 if SCHEMES[scheme] == "s3" else {})

    def open(self) -> tuple[pafs.FileSystem, str]:
        """The file system and the path on it, without a final slash."""
        if not self.scheme:
            return pafs.LocalFileSystem(), self.path
        if self.scheme == "s3":
            return pafs.S3FileSystem(**self.settings), self.path
        fs, path = pafs.FileSystem.from_uri(f"{self.scheme}://{self.path}")
        return fs, path.rstrip("/")


def s3_settings(spark: SparkSession) -> dict[str, str]:
    """Endpoint and credentials from the session's ``fs.s3a`` settings, under PyArrow's names."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    settings = {name: value for key, name in S3_SETTINGS.items() if (value := conf.get(key))}
    return settings | ({"scheme": "http"} if conf.get("fs.s3a.connection.ssl.enabled") == "false" else {})


def locate(spark: SparkSession, path: str) -> Location:
    """Where ``path`` lies; raises ValueError for a scheme that tasks can't open. ``file:`` URIs are local."""
    return Location.of(path, s3_settings(spark))
