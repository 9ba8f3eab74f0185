"""Loading downloaded tar archives of gzipped structure files.

Each archive is one row of a DataFrame of ``dataset, archive`` paths. A task streams its archive
from storage (``tarfile`` in stream mode over a ``pyarrow.fs`` input stream, so an archive of any
size is never held whole in memory and never passes through Spark's 2 GB binary cell), keeps the
members whose name ends with ``keep_suffix``, decompresses them and emits them in bounded
batches. The result should be repartitioned before heavy work, since one archive is one task.
"""

from __future__ import annotations

import gzip
import posixpath
import tarfile

import pandas as pd
from pyspark.sql import DataFrame

from foldscope.storage import Location, s3_settings

MEMBER_SCHEMA = "dataset string, path string, content string"


def _reader(keep_suffix: str, strip: str, prefix: str, batch_rows: int, s3: dict[str, str]):
    def read(frames):
        for pdf in frames:
            for dataset, archive in zip(pdf["dataset"], pdf["archive"]):
                fs, location = Location.of(archive, s3).open()
                out = []
                with fs.open_input_stream(location) as stream, tarfile.open(fileobj=stream, mode="r|*") as tar:
                    for member in tar:
                        if not member.isfile() or not member.name.endswith(keep_suffix):
                            continue
                        data = tar.extractfile(member).read()
                        text = gzip.decompress(data).decode("utf-8")
                        name = posixpath.basename(member.name)[: -len(strip)] if strip else posixpath.basename(member.name)
                        out.append((dataset, prefix.replace("{dataset}", dataset) + name, text))
                        if len(out) >= batch_rows:
                            yield pd.DataFrame(out, columns=["dataset", "path", "content"])
                            out = []
                if out:
                    yield pd.DataFrame(out, columns=["dataset", "path", "content"])

    return read


def ingest_archives(
    archives: DataFrame,
    keep_suffix: str = ".pdb.gz",
    prefix: str = "s3a://{dataset}-structures/",
    batch_rows: int = 256,
) -> DataFrame:
    """Members of each ``dataset, archive`` tar whose name ends ``keep_suffix``, gunzipped.

    ``path`` is ``prefix`` (with the dataset filled in) plus the member's base name without
    '.gz'. A kept member that is not valid gzip fails the job.
    """
    # A stated number of partitions keeps adaptive execution from merging the short listing into one task.
    one_per_task = archives.select("dataset", "archive").repartition(max(1, archives.count()))
    return one_per_task.mapInPandas(_reader(keep_suffix, ".gz", prefix, batch_rows, s3_settings(archives.sparkSession)), MEMBER_SCHEMA)
