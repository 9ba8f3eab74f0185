"""Repeated passages as spans: which occurrence came first, merging spans, cutting them out.

A span is ``key, start, stop``: units ``start .. stop - 1`` (bytes or words) of the text ``key``.
"Earlier" always means a smaller key, or the same key and a smaller start.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldscope.llm.buffers import release_memory

SPANS = "key long, start int, stop int"
MERGED = "key long, spans binary"


def columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Columns without nulls as NumPy arrays."""
    return [batch.column(batch.schema.get_field_index(n)).to_numpy(zero_copy_only=False) for n in names]


def first_of_each(value: np.ndarray, key: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Flags the earliest occurrence of each value."""
    order = np.lexsort((start, key, value))
    first = np.ones(len(value), bool)
    first[order[1:]] = value[order[1:]] != value[order[:-1]]
    return first


class Firsts:
    """First occurrences among all slices of a task, as far as a table of fixed size remembers them.

    A value that many texts share leaves a task about once instead of once a slice. What the table
    forgets is sent on and compared after the shuffle, so nothing is lost.
    """

    def __init__(self, slots: int = 1 << 17):
        self._table = np.full((slots, 2), np.iinfo(np.int64).max)  # value and the text it was seen in

    def of(self, value: np.ndarray, key: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Flags occurrences that are not known to be later ones; each text is in one slice."""
        first = first_of_each(value, key, start)
        slot = (value & np.uint64(len(self._table) - 1)).astype(np.int64)
        seen, where = self._table[slot].T
        first &= (seen != value.view(np.int64)) | (where >= key)
        self._table[slot[first]] = np.stack([value[first].view(np.int64), key[first]], axis=1)
        return first


def islands(start: np.ndarray, stop: np.ndarray, group: np.ndarray | int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Joins overlapping or touching spans of a group: the index of the first of each, and its end.

    Spans are sorted by group number, then by start.
    """
    if len(start) == 0:
        return np.empty(0, np.int64), stop
    shift = np.asarray(group, np.int64) << 40  # keeps groups apart
    reach = np.maximum.accumulate(stop + shift)
    new = np.flatnonzero(np.r_[True, (start + shift)[1:] > reach[:-1]])
    return new, np.r_[reach[new[1:] - 1], reach[-1]] - (shift if shift.ndim == 0 else shift[new])


def later_occurrences(rows: DataFrame) -> DataFrame:
    """The spans of ``hash, key, start, stop`` whose hash also occurs earlier.

    Rows of a null hash are known repeats and pass. They are dealt out by key, not by hash. Spark
    sorts the rows on disk by their hash alone, which is faster than by several columns; of the
    hash at hand only the earliest row so far is held, so a hash may have any number of rows.
    """

    def compare(batches):
        held = None  # the earliest row of the last hash
        for batch in batches:
            known = batch.column(0).is_null()
            if known.true_count:
                yield batch.filter(known).select(["key", "start", "stop"])
                batch = batch.filter(pc.invert(known))
            if batch.num_rows == 0:
                continue
            rows = batch if held is None else pa.concat_batches([held, batch])
            hashes, key, start = columns(rows, "hash", "key", "start")
            same = hashes[1:] == hashes[:-1]
            shared = np.flatnonzero(np.r_[False, same] | np.r_[same, False])
            later = np.zeros(len(hashes), bool)
            later[shared] = ~first_of_each(hashes[shared], key[shared], start[shared])
            last = np.searchsorted(hashes, hashes[-1])  # rows of the last hash begin here
            held = rows.take(pa.array([last + np.flatnonzero(~later[last:])[0]]))
            yield rows.filter(pa.array(later)).select(["key", "start", "stop"])
        release_memory()

    dealt = rows.repartition(F.coalesce("hash", F.xxhash64("key", "start"))).sortWithinPartitions("hash")
    return dealt.mapInArrow(compare, SPANS)


def merged(spans: DataFrame) -> DataFrame:
    """One row per key: its overlapping or touching spans joined, as packed 64-bit pairs."""

    def join(batches):
        held: list[np.ndarray] = []  # of the key that the last batch ended with
        held_key = None

        def packed(key, parts):
            start, stop = np.concatenate(parts, axis=1)
            first, reach = islands(start, stop)
            return key, np.stack([start[first], reach], axis=1).astype("<i8").tobytes()

        for batch in batches:
            key, start, stop = columns(batch, "key", "start", "stop")
            done = []
            cuts = np.r_[0, np.flatnonzero(key[1:] != key[:-1]) + 1, len(key)] if len(key) else []
            for a, b in zip(cuts[:-1], cuts[1:]):
                if held and key[a] != held_key:
                    done.append(packed(held_key, held))
                    held = []
                held_key = key[a]
                held.append(np.stack([start[a:b], stop[a:b]]))
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.int64()), pa.array([s for _, s in done], pa.binary())], ["key", "spans"])
        if held:
            k, s = packed(held_key, held)
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int64()), pa.array([s], pa.binary())], ["key", "spans"])
        release_memory()

    return spans.repartition("key").sortWithinPartitions("key", "start").mapInArrow(join, MERGED)


def unpacked(spans: bytes | None) -> np.ndarray:
    """The pairs that :func:`merged` has packed, one per row; none for null."""
    return np.frombuffer(spans or b"", "<i8").reshape(-1, 2)
