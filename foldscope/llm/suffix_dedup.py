"""Removal of long byte strings that occurred before, by sorting sampled suffixes.

Every byte that lies in a string of ``length`` bytes which also starts earlier is a repeat.
Sorting all suffixes of a corpus would take many times its size on disk, so only a sample is
sorted, and the order of the rest is induced from it where it matters:

1. *Sample.* In each window of ``length`` bytes the smallest hash of its 32-byte grams is its
   anchor, of equal ones the last. Neighbouring windows mostly share one, so the text falls into
   runs of windows, about one per 35 bytes. Equal windows have equal anchors wherever they stand.
2. *Sort.* One tuple per run (anchor, hash of all bytes that its windows cover, position) is
   sorted by Spark's external sort. A run that equals its predecessor is repeated as a whole: its
   common prefix with it spans all its windows. Runs with an anchor of their own are new.
3. *Induce.* Runs that share an anchor with different bytes around it, as at the edges of a
   repeated passage, are taken one level down: their single windows are sorted likewise.

Nothing is sampled away: each repeated window is found at one of the two levels.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldscope.llm import buffers
from foldscope.llm.frames import join_small, keyed, saved
from foldscope.llm.spans import MERGED, SPANS, Firsts, columns, islands, later_occurrences, merged, unpacked

ANCHOR_BYTES = 32
#: Texts that are cut at once.
CUT_ROWS = 100
_LOW = np.uint64(0xFFFFFFFF)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, from running minima of blocks in both directions."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def _window_starts(offsets: np.ndarray, length: int, total: int) -> np.ndarray:
    """Flags the positions at which a window of ``length`` fits into its text."""
    fits = np.zeros(total + 1, np.int8)
    long = offsets[1:] - offsets[:-1] >= length
    np.add.at(fits, offsets[:-1][long], 1)
    np.add.at(fits, offsets[1:][long] - length + 1, -1)
    return np.cumsum(fits[:-1], dtype=np.int8).astype(bool)


def _run_rows(anchor, content, key, start, stop) -> pa.RecordBatch:
    anchor = pa.nulls(len(key), pa.int64()) if anchor is None else pa.array(anchor.view(np.int64))
    return pa.RecordBatch.from_arrays(
        [anchor, pa.array(content.view(np.int64)), pa.array(key), pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32))],
        ["anchor", "content", "key", "start", "stop"],
    )


def _runs(length: int):
    """For each run of windows with one anchor: anchor, hash of its bytes, span; known repeats have no anchor."""

    def runs(batches):
        firsts = Firsts()
        for batch in buffers.text_slices(batches):
            data, offsets = buffers.text_bytes(batch.column("text"))
            if len(data) < length:
                continue
            rolling = buffers.Rolling(buffers.byte_codes()[data])
            grams = rolling.windows(ANCHOR_BYTES)
            # The upper halves are compared first; of equal ones the last position wins.
            ranked = (grams & ~_LOW) | (_LOW - np.arange(len(grams), dtype=np.uint64))
            ranked = _sliding_min(ranked, length - ANCHOR_BYTES + 1)
            fits = _window_starts(offsets, length, len(data))[:len(ranked)]
            new = fits.copy()
            new[1:] &= ~fits[:-1] | (ranked[1:] != ranked[:-1])
            start = np.flatnonzero(new)
            if len(start) == 0:
                continue
            anchor = grams[_LOW - (ranked[start] & _LOW)]
            text = np.searchsorted(offsets, start, side="right") - 1
            end = np.r_[start[1:], len(data)]
            stop = np.minimum(end - 1, offsets[text + 1] - length) + length
            content = rolling.runs(start, stop)
            key = columns(batch, "key")[0][text]
            first = firsts.of(content, key, start)
            yield _run_rows(anchor[first], content[first], key[first], (start - offsets[text])[first], (stop - offsets[text])[first])
            at, reach = islands(start[~first], stop[~first], text[~first])
            at = np.flatnonzero(~first)[at]
            yield _run_rows(None, content[at], key[at], (start - offsets[text])[at], reach - offsets[text[at]])

    return runs


def _sorted_runs(runs: DataFrame) -> DataFrame:
    """Spans with ``whole``: true for repeats, false for runs to be judged window by window."""

    def compare(batches):
        held = None  # the last new run, whose successor is not known yet, and whether its predecessor shares its anchor
        for batch in batches:
            known = batch.column("anchor").is_null().to_numpy(zero_copy_only=False)
            anchor = batch.column("anchor").fill_null(0).to_numpy(zero_copy_only=False)
            content, key, start, stop = columns(batch, "content", "key", "start", "stop")
            parts = [(key[known], start[known], stop[known], np.ones(known.sum(), bool))]
            rest = ~known
            rows = np.stack([a[rest].astype(np.int64) for a in (anchor, content, key, start, stop)])
            if held is not None:
                rows = np.concatenate([held[0], rows], axis=1)
            if rows.shape[1]:
                same_anchor = rows[0, 1:] == rows[0, :-1]
                again = np.r_[False, same_anchor & (rows[1, 1:] == rows[1, :-1])]
                parts.append((*rows[2:, again], np.ones(again.sum(), bool)))
                new = rows[:, ~again]
                shared = new[0, 1:] == new[0, :-1]
                before = np.r_[held is not None and held[1], shared]
                partial = before[:-1] | shared
                parts.append((*new[2:, :-1][:, partial], np.zeros(partial.sum(), bool)))
                held = new[:, -1:], bool(before[-1])
            yield _spans(parts)
        if held is not None and held[1]:
            yield _spans([(*held[0][2:], np.zeros(1, bool))])
        buffers.release_memory()

    dealt = runs.repartition(F.coalesce("anchor", F.xxhash64("key", "start")))
    return dealt.sortWithinPartitions("anchor", "content", "key", "start").mapInArrow(compare, SPANS + ", whole boolean")


def _spans(parts: list) -> pa.RecordBatch:
    key, start, stop, whole = (np.concatenate(x) for x in zip(*parts))
    return pa.RecordBatch.from_arrays(
        [pa.array(key.astype(np.int64)), pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32)), pa.array(whole)],
        ["key", "start", "stop", "whole"],
    )


def _window_rows(value, key, start, stop) -> pa.RecordBatch:
    value = pa.nulls(len(key), pa.int64()) if value is None else pa.array(value.view(np.int64))
    return pa.RecordBatch.from_arrays([value, pa.array(key), pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32))], ["hash", "key", "start", "stop"])


def _windows(length: int):
    """Hash and span of each window that starts within the given spans of a text; known repeats come joined, without a hash."""

    def windows(batches):
        firsts = Firsts()
        for batch in buffers.text_slices(batches):
            data, offsets = buffers.text_bytes(batch.column("text"))
            spans = [unpacked(s) for s in batch.column("spans").to_pylist()]
            of = np.repeat(np.arange(len(spans)), [len(s) for s in spans])
            spans = np.concatenate(spans)
            size = spans[:, 1] - spans[:, 0]
            of, before = np.repeat(of, size), np.cumsum(size) - size
            start = np.repeat(spans[:, 0] - before, size) + np.arange(size.sum())
            value = buffers.Rolling(buffers.byte_codes()[data]).windows(length)[offsets[of] + start]
            key = columns(batch, "key")[0][of]
            first = firsts.of(value, key, start)
            yield _window_rows(value[first], key[first], start[first], start[first] + length)
            at, reach = islands(start[~first], start[~first] + length, of[~first])
            at = np.flatnonzero(~first)[at]
            yield _window_rows(None, key[at], start[at], reach)

    return windows


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """``key, spans``: the repeated bytes of each text in ``key, text`` that has any."""
    if length < ANCHOR_BYTES:
        raise ValueError(f"length must be at least {ANCHOR_BYTES}")
    docs = docs.select("key", "text")
    runs = docs.mapInArrow(_runs(length), "anchor long, content long, key long, start int, stop int")
    found = saved(_sorted_runs(runs), "suffix-runs")
    starts = found.filter("not whole").select("key", "start", (F.col("stop") - (length - 1)).alias("stop"))
    edges = saved(merged(starts), "suffix-edges")
    windows = join_small(docs, edges, "key", "inner", row_bytes=24).mapInArrow(_windows(length), "hash long, " + SPANS)
    return merged(found.filter("whole").select("key", "start", "stop").unionByName(later_occurrences(windows)))


def _cut(text: pa.Array, spans: pa.Array, kind: pa.DataType) -> pa.Array:
    """Each text without its spans, as bytes or as text. Few rows at a time become Python objects."""

    def cut(text, spans):
        data = (text or "").encode()
        if spans is not None:
            pairs = unpacked(spans)
            data = b"".join(data[a:b] for a, b in zip(np.r_[0, pairs[:, 1]], np.r_[pairs[:, 0], len(data)]))
        return data.decode("utf-8", "ignore") if kind == pa.string() else data

    buffers.release_memory()
    slices = [(text.slice(at, CUT_ROWS), spans.slice(at, CUT_ROWS)) for at in range(0, len(text), CUT_ROWS)]
    return pa.concat_arrays([pa.array([cut(t.as_py(), s.as_py()) for t, s in zip(*pair)], kind) for pair in slices] or [pa.array([], kind)])


@F.arrow_udf(T.BinaryType())
def without_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
    """The UTF-8 bytes of a text without those in its spans."""
    return _cut(text, spans, pa.binary())


@F.arrow_udf(T.StringType())
def text_without_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
    """A text without the bytes in its spans, and without characters that were cut in two."""
    return _cut(text, spans, pa.string())


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``id, n_bytes, n_removed, n_spans, kept``: each text's bytes without its repeats.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text counts as an
    empty one, and texts shorter than ``length`` are kept whole. Rows that repeat an id count as
    separate texts in the order of their text. Of several equal passages the earliest stays.
    ``kept`` is binary, because a passage may begin or end inside a character.
    """
    texts = keyed(docs)
    spans = saved(repeated_spans(texts, length), "suffix-spans")
    cut = join_small(texts, spans, "key", "left", row_bytes=24)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select(
        "id",
        size.alias("n_bytes"),
        (F.coalesce(F.octet_length("spans"), F.lit(0)) / 16).cast("long").alias("n_spans"),
        without_spans("text", "spans").alias("kept"),
    ).select("id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans", "kept")
