"""Token ids of a corpus as compressed files: written in the order of document ids, read in parallel.

The files are Parquet, whose rows hold a group of documents each: their keys and sizes, and their
ids as blocks of the range coder. A row can be read and decoded by itself, on any storage that
Spark reaches, and Spark's commit protocol keeps files whole when a writer is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldscope.llm import range_coder
from foldscope.llm.bpe import worker_encoder
from foldscope.llm.buffers import text_slices
from foldscope.llm.frames import join_small, keyed, saved

#: Ids after which a group is closed. A longer document has a group to itself.
GROUP_IDS = 6 << 20

GROUPS = (
    "part int, first long, size long, keys array<long>, ids array<long>, sizes array<int>, known array<int>, shares array<int>, "
    "blocks array<struct<size: int, checksum: long, code: binary>>"
)


def _group(part: int, first: int, docs: list) -> pa.RecordBatch:
    ids = np.concatenate([i for _, _, i in docs])
    (known, shares), blocks = range_coder.encode(ids)
    row = {
        "part": part, "first": first, "size": len(ids),
        "keys": [k for k, _, _ in docs], "ids": [i for _, i, _ in docs], "sizes": [len(i) for _, _, i in docs],
        "known": known.astype(np.int32), "shares": shares.astype(np.int32),
        "blocks": [{"size": n, "checksum": c, "code": code} for n, c, code in blocks],
    }
    block = pa.struct([("size", pa.int32()), ("checksum", pa.int64()), ("code", pa.binary())])
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(block)]
    return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(row.values(), kinds)], list(row))


def _groups(shared, end_id: int, group_ids: int):
    def groups(batches):
        encoder, part = worker_encoder(shared.value), TaskContext.get().partitionId()
        docs, size, first = [], 0, 0
        for batch in text_slices(batches):
            encoded = encoder.encode_all(batch.column("text").to_pylist())
            for key, doc, ids in zip(batch.column("key").to_pylist(), batch.column("id").to_pylist(), encoded):
                docs.append((key, doc, np.append(ids, np.uint32(end_id))))
                size += len(ids) + 1
                if size >= group_ids:
                    yield _group(part, first, docs)
                    docs, size, first = [], 0, first + size
        encoder.forget()
        if docs:
            yield _group(part, first, docs)

    return groups


def write_tokens(docs: DataFrame, tokenizer_path: str, end_id: int, path: str | None = None, group_ids: int = GROUP_IDS) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``), add ``end_id`` to each, and write the ids; returns the written rows.

    Documents follow each other in ascending order of their id. A null text counts as an empty one
    and has its end id only. Rows that repeat an id are written each, in the order of their text.
    Other columns are ignored. Without a ``path``, files go to the shared checkpoint folder.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    ordered = keyed(docs).repartitionByRange("key").sortWithinPartitions("key")
    groups = ordered.mapInArrow(_groups(shared, end_id, group_ids), GROUPS)
    if path is None:
        return saved(groups, "tokens")
    groups.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _documents(batches):
    for batch in batches:
        for row in range(batch.num_rows):
            part, first, _, keys, docs, sizes, known, shares, blocks = (column[row].as_py() for column in batch.columns)
            ids = range_coder.decode(np.array(known, np.uint32), np.array(shares, np.uint32), [(b["size"], b["checksum"], b["code"]) for b in blocks])
            ends = np.cumsum(sizes)
            data = ids.tobytes()
            for at in range(0, len(keys), 1000):
                stop = ends[at:at + 1000]
                start = stop - sizes[at:at + 1000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(stop), pa.int32()), pa.array(keys[at:at + 1000], pa.int64()), pa.array(docs[at:at + 1000], pa.int64()), pa.array(first + start), pa.array([data[4 * a:4 * b] for a, b in zip(start, stop)], pa.binary())],
                    ["part", "key", "id", "start", "ids"],
                )


def read_tokens(files: DataFrame) -> DataFrame:
    """``key, id, start, ids`` of every document in written files; ``start`` counts the ids of all documents before it.

    Raises an error if a block doesn't match its checksum.
    """
    # One row per part of the files, so a single ordered window over them stays small.
    parts = files.groupBy("part").agg(F.sum("size").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    docs = files.mapInArrow(_documents, "part int, key long, id long, start long, ids binary")
    return join_small(docs, parts.select("part", before.alias("before")), "part", "inner", row_bytes=16).select("key", "id", (F.col("start") + F.col("before")).alias("start"), "ids")
