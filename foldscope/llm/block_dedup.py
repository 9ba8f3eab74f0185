"""Removal of word sequences that occurred before, found through fixed blocks.

Every word that lies in a window of ``window`` words which also starts earlier is a repeat. Each
text is cut into non-overlapping blocks of half a window, so any window of another text that
equals one of this text covers one of its blocks whole:

1. *Index.* The hashes of all blocks set bits in a filter of fixed size.
2. *Probe.* Each text looks up the hash of every rolling block, at every word. A block's own entry
   does not count as a hit: at block positions the hash must have been indexed twice.
3. *Extend.* Windows around hits are compared with each other by a 64-bit hash of all their
   words, and the repeated ones that touch are joined to maximal repeats.

The filter only spares comparisons. With more text than it was sized for it lets more windows
through, which costs shuffle volume and no repeats; ``filter_bits`` sizes it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldscope.llm import buffers
from foldscope.llm.frames import join_small, keyed, saved
from foldscope.llm.spans import SPANS, Firsts, columns, islands, later_occurrences, merged, unpacked

#: The filter is built in this many parts, chosen by the upper bits of a hash.
PARTS = 64


def _word_hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of a slice, and the offsets that bound each text's words."""
    data, offsets = buffers.text_bytes(batch.column("text"))
    start, stop, text = buffers.words(data, offsets, buffers.SPACED)
    return buffers.word_hashes(data, start, stop), np.searchsorted(text, np.arange(batch.num_rows + 1))


def _slots(h: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The part of the filter that holds a hash, and its two slots in it."""
    size = np.uint64(bits // PARTS - 1)
    return (h >> np.uint64(58)).astype(np.int64), ((h >> np.uint64(29)) & size).astype(np.int64), (h & size).astype(np.int64)


def _blocks(block: int):
    def blocks(batches):
        for batch in buffers.text_slices(batches):
            hashes, bounds = _word_hashes(batch)
            rolling = buffers.Rolling(hashes).windows(block)
            n = (bounds[1:] - bounds[:-1]) // block
            at = np.repeat(bounds[:-1], n) + block * (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))
            h, count = np.unique(rolling[at], return_counts=True)
            h = np.repeat(h, np.minimum(count, 2))  # whether a hash occurs twice is all that counts
            yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64))], ["hash"])

    return blocks


def _filter_parts(bits: int):
    """Per part of the filter: which slots are taken once, and which more than once."""

    def build(batches):
        parts: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            h = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            part, *slots = _slots(h, bits)
            for p in np.unique(part):
                once, again = parts.setdefault(int(p), (np.zeros(bits // PARTS, bool), np.zeros(bits // PARTS, bool)))
                for slot in slots:
                    taken, count = np.unique(slot[part == p], return_counts=True)
                    again[taken[once[taken] | (count > 1)]] = True
                    once[taken] = True
        for p, (once, again) in parts.items():
            yield pa.RecordBatch.from_pydict({"part": [p], "once": [np.packbits(once).tobytes()], "again": [np.packbits(again).tobytes()]})

    return build


def block_filter(docs: DataFrame, block: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two bitmaps of ``bits`` slots over all blocks of all texts: slots taken, and taken twice."""
    hashes = docs.mapInArrow(_blocks(block), "hash long")
    parts = hashes.repartition(F.shiftrightunsigned("hash", 58)).mapInArrow(_filter_parts(bits), "part long, once binary, again binary")
    once, again = (np.zeros((PARTS, bits // PARTS // 8), np.uint8) for _ in range(2))
    for row in parts.toLocalIterator():
        once[row.part] = np.frombuffer(row.once, np.uint8)
        again[row.part] = np.frombuffer(row.again, np.uint8)
    return once, again


def _has(bitmap: np.ndarray, part: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return (bitmap[part, slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1


def _windows(shared, window: int, block: int, bits: int):
    """Hash and span of each window round a hit; windows known to be repeated come joined, without a hash."""

    def windows(batches):
        once, again = shared.value
        firsts = Firsts()
        for batch in buffers.text_slices(batches):
            hashes, bounds = _word_hashes(batch)
            if len(hashes) < window:
                continue
            rolling = buffers.Rolling(hashes)
            part, a, b = _slots(rolling.windows(block), bits)
            text = np.repeat(np.arange(batch.num_rows), bounds[1:] - bounds[:-1])
            word = np.arange(len(hashes)) - bounds[text]
            hit = _has(once, part, a) & _has(once, part, b)
            own = np.flatnonzero(word[:len(hit)] % block == 0)
            hit[own] = _has(again, part[own], a[own]) & _has(again, part[own], b[own])
            hits = np.r_[0, np.cumsum(hit)]
            n = len(hashes) - window + 1
            near = hits[window - block + 1:window - block + 1 + n] > hits[:n]
            start = np.flatnonzero(near & (text[:n] == text[window - 1:]))
            value = rolling.windows(window)[start]
            of = text[start]
            key = columns(batch, "key")[0][of]
            first = firsts.of(value, key, start)
            yield _rows(value[first], key[first], word[start[first]], word[start[first]] + window)
            at, reach = islands(start[~first], start[~first] + window, of[~first])
            at = np.flatnonzero(~first)[at]
            yield _rows(None, key[at], word[start[at]], reach - bounds[of[at]])

    return windows


def _rows(value, key, start, stop) -> pa.RecordBatch:
    value = pa.nulls(len(key), pa.int64()) if value is None else pa.array(value.view(np.int64))
    return pa.RecordBatch.from_arrays([value, pa.array(key), pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32))], ["hash", "key", "start", "stop"])


def repeated_words(docs: DataFrame, window: int = 20, filter_bits: int = 1 << 28) -> DataFrame:
    """``key, spans``: the repeated words of each text in ``key, text`` that has any."""
    docs, block = docs.select("key", "text"), window // 2
    shared = docs.sparkSession.sparkContext.broadcast(block_filter(docs, block, filter_bits))
    return merged(later_occurrences(docs.mapInArrow(_windows(shared, window, block, filter_bits), "hash long, " + SPANS)))


@F.pandas_udf(T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())]))
def _without_words(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, spans in zip(text, spans):
        words = (text or "").encode().split()
        n = len(words)
        if spans is not None:
            pairs = unpacked(spans)
            words = [w for a, b in zip(np.r_[0, pairs[:, 1]], np.r_[pairs[:, 0], n]) for w in words[a:b]]
        rows.append((n, n - len(words), b" ".join(words).decode()))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])


def remove_repeated_words(docs: DataFrame, window: int = 20, filter_bits: int = 1 << 28) -> DataFrame:
    """``id, n_words, n_removed, kept``: each text's words, joined by one space, without its repeats.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are what ASCII white
    space separates. A null text has no words, and texts of fewer than ``window`` words are kept
    whole. Rows that repeat an id count as separate texts in the order of their text. Of several
    equal passages the earliest stays.
    """
    texts = keyed(docs)
    spans = saved(repeated_words(texts, window, filter_bits), "word-spans")
    cut = join_small(texts, spans, "key", "left", row_bytes=24)
    return cut.select("id", _without_words("text", "spans").alias("cut")).select("id", "cut.*")
