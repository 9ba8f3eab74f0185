"""Vectorised work on the UTF-8 bytes of many texts at once.

An Arrow string column already holds its texts in one contiguous buffer. These helpers read that
buffer with NumPy: they cut it into slices of bounded size, find words by their bytes, and hash
words and rolling windows without making a Python object for each.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Texts are handled in slices of about this many bytes, so that a task's arrays stay small.
SLICE_BYTES = 250_000

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


@lru_cache(maxsize=1)
def _trim():
    """The C library's function that gives freed memory back; does nothing where there is none."""
    return getattr(ctypes.CDLL(None), "malloc_trim", lambda _: 0)


def release_memory() -> None:
    """Give memory that Arrow and NumPy have freed back to the system, as workers live on between tasks."""
    pa.default_memory_pool().release_unused()
    _trim()(0)


def text_slices(batches, slice_bytes: int | None = None) -> Iterator[pa.RecordBatch]:
    """Record batches cut so that the ``text`` column of each holds about ``slice_bytes``.

    A longer text forms a slice of its own. Null texts become empty ones. Freed memory is given back
    after each batch.
    """
    for batch in batches:
        at = batch.schema.get_field_index("text")
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(at)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + (slice_bytes or SLICE_BYTES), side="right")))
            part = batch.slice(start, stop - start)
            yield part.set_column(at, "text", pc.fill_null(part.column(at), "").cast(pa.large_string()))
            start = stop
        release_memory()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets that bound each text."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def powers(base: int, size: int) -> np.ndarray:
    """``base ** 0 .. size - 1`` modulo 2**64 (sizes are rounded up so that calls share arrays)."""
    return _powers(base, 1 << max(10, int(size - 1).bit_length()))[:size]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so equal stays equal and unequal unequal)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


class Rolling:
    """Hashes of any runs of ``values`` (uint64): equal runs hash alike wherever they stand."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(_MULTIPLIER, max(1, len(values)))[:len(values)], out=self.sums[1:])

    def windows(self, size: int) -> np.ndarray:
        """The hash of each run of ``size`` values, by its start."""
        if len(self.sums) <= size:
            return np.empty(0, np.uint64)
        h = self.sums[size:] - self.sums[:-size]
        h *= powers(_INVERSE, len(h))
        return mixed(h)

    def runs(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The hash of each run ``start .. stop - 1``; its length counts as well."""
        h = (self.sums[stop] - self.sums[start]) * powers(_INVERSE, len(self.sums))[start]
        return mixed(h + (stop - start).astype(np.uint64) * np.uint64(0xA0761D6478BD642F))


@lru_cache(maxsize=1)
def byte_codes() -> np.ndarray:
    """A random 64-bit code for each byte value, the same in every process."""
    return np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start, stop, text number`` of each word: a maximal run of word bytes within one text."""
    inside = is_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True  # words end where their text ends
    edges = np.flatnonzero(edge)
    if len(data) == 0:
        return (np.empty(0, np.int64),) * 3
    word = inside[edges[:-1]]
    start, stop = edges[:-1][word], edges[1:][word]
    return start, stop, np.searchsorted(offsets, start, side="right") - 1


def word_hashes(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The XXH64 of the bytes of each word; words are given in order and don't overlap."""
    edges = np.zeros(len(data) + 1, np.int8)
    edges[start] += 1
    edges[stop] -= 1
    word, spelling = distinct_words(data[np.cumsum(edges[:-1], dtype=np.int8).view(bool)], stop - start)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in spelling.to_pylist()), np.uint64, len(spelling))
    return hashes[word]


def distinct_words(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Numbers that tell words apart by their bytes, and each number's word; ``data`` holds the words without gaps."""
    bounds = np.r_[0, np.cumsum(sizes)].astype(np.int64)
    column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    column = column.dictionary_encode()
    return column.indices.to_numpy(zero_copy_only=False).astype(np.int64), column.dictionary


def positions(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in a sorted table, and whether it does."""
    if len(table) == 0:
        return np.zeros(values.shape, np.int64), np.zeros(values.shape, bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


def byte_class(pattern: bytes) -> np.ndarray:
    """A table of 256 flags that is False for the bytes in ``pattern``."""
    table = np.ones(256, bool)
    table[list(pattern)] = False
    return table


#: Words between ASCII white space, and words of ASCII digits, lower-case letters and any non-ASCII characters.
SPACED = byte_class(b" \t\n\v\f\r")
PLAIN = byte_class(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))

#: Maps the bytes A-Z to a-z and leaves all others.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
