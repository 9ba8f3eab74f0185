"""Benchmark decontamination with suffix arrays of the training texts.

Texts are read in shards. Each shard's suffixes (from every word to the end of its text) are
sorted by their words, and every suffix of every benchmark item is searched in that order: word by
word, binary searches narrow the stretch of suffixes that begin alike, which ends with all
verbatim occurrences. A suffix whose first words begin no item suffix cannot match and is left out
of the array. Benchmark items are sent to the shards in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldscope.llm import buffers
from foldscope.llm.frames import keyed, saved
from foldscope.llm.spans import islands

#: Benchmark text that is sent to the executors at once, in characters.
BLOCK_CHARS = 16 << 20

MATCHES = "key long, id long, n_words long, matches array<struct<item: long, item_word: int, start: int, stop: int>>"


class Patterns:
    """The words of benchmark items: a vocabulary, and each item suffix as numbers of its first words.

    ``firsts`` holds one row per suffix, padded with -1 behind the suffix's end or ``window`` words.
    Only suffixes that can begin a window are kept: those of ``window`` words, or whole items.
    """

    def __init__(self, items: list[tuple[int | None, str]], window: int):
        self.ids = pa.array([i for i, _ in items], pa.int64())
        texts = pa.array([text for _, text in items], pa.large_string())
        hashes, bounds = word_hashes(texts)
        self.window = window
        self.vocabulary, numbers = np.unique(hashes, return_inverse=True)
        sizes = np.minimum(bounds[1:] - bounds[:-1], window)
        counts = np.where(sizes > 0, bounds[1:] - bounds[:-1] - sizes + 1, 0)
        of = np.repeat(np.arange(len(items)), counts)
        self.item_word = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.item = of
        self.size = sizes[of]
        padded = np.r_[numbers, np.full(window, -1)]
        self.firsts = padded[(bounds[of] + self.item_word)[:, None] + np.arange(window)]
        self.firsts[np.arange(window) >= self.size[:, None]] = -1
        # Suffixes can be told apart by as many words as the shortest pattern has, up to three.
        self.depth = int(min(3, self.size.min(initial=3)))
        self.heads = np.unique(self._heads(self.firsts[:, :self.depth].T))

    def _heads(self, words) -> np.ndarray:
        head = np.zeros(len(words[0]), np.uint64)
        for column in words:
            head = buffers.mixed(head + column.astype(np.uint64) + np.uint64(1))
        return head

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The vocabulary's number of each word; -2 for words that it lacks."""
        at, known = buffers.positions(self.vocabulary, hashes)
        return np.where(known, at, -2)

    def begins(self, numbers: np.ndarray) -> np.ndarray:
        """The positions of words from which some pattern may start."""
        n = len(numbers) - self.depth + 1
        if n <= 0:
            return np.empty(0, np.int64)
        known = numbers[:n] >= 0
        for i in range(1, self.depth):
            known &= numbers[i:n + i] >= 0
        at = np.flatnonzero(known)
        return at[buffers.positions(self.heads, self._heads([numbers[at + i] for i in range(self.depth)]))[1]]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of letters, digits and non-ASCII characters, and each text's bounds."""
    data, offsets = buffers.text_bytes(texts)
    data = buffers.LOWER[data]
    start, stop, text = buffers.words(data, offsets, buffers.PLAIN)
    return buffers.word_hashes(data, start, stop), np.searchsorted(text, np.arange(len(texts) + 1))


def _bound(column: np.ndarray, low: np.ndarray, high: np.ndarray, value: np.ndarray, right: bool) -> np.ndarray:
    """``searchsorted`` of each value within its own stretch ``low .. high`` of a column."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        seen = column[np.minimum(middle, len(column) - 1)]
        up = open_ & ((seen <= value) if right else (seen < value))
        low[up] = middle[up] + 1
        high[open_ & ~up] = middle[open_ & ~up]
    return low


def search(patterns: Patterns, numbers: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pattern and word position of every occurrence of a pattern in a shard's texts."""
    suffixes = patterns.begins(numbers)
    padded = np.r_[numbers, np.full(patterns.window, -2)]
    text_end = bounds[np.searchsorted(bounds, suffixes, side="right")] if len(suffixes) else suffixes
    ahead = [np.where(suffixes + i < text_end, padded[suffixes + i], -2) for i in range(patterns.window)]
    order = np.lexsort(ahead[::-1])
    suffixes = suffixes[order]
    low = np.zeros(len(patterns.item), np.int64)
    high = np.full(len(patterns.item), len(suffixes))
    if len(suffixes) == 0:
        return low[:0], low[:0]
    for i, column in enumerate(ahead):
        live = np.flatnonzero((patterns.size > i) & (low < high))
        if len(live) == 0:
            continue
        column, value = column[order], patterns.firsts[live, i]
        low[live], high[live] = _bound(column, low[live], high[live], value, False), _bound(column, low[live], high[live], value, True)
    found = np.maximum(high - low, 0)
    pattern = np.repeat(np.arange(len(found)), found)
    return pattern, suffixes[np.repeat(low - np.cumsum(found) + found, found) + np.arange(found.sum())]


def _matches(shared):
    def matches(batches):
        patterns: Patterns = shared.value
        for batch in buffers.text_slices(batches):
            hashes, bounds = word_hashes(batch.column("text"))
            pattern, start = search(patterns, patterns.numbers(hashes), bounds)
            text = np.searchsorted(bounds, start, side="right") - 1
            item, word = patterns.item[pattern], patterns.item_word[pattern]
            # Matches of neighbouring suffixes of an item lie on one diagonal; joined, they are the longest matches.
            order = np.lexsort((start, start - word, item, text))
            text, item, word, start, size = (a[order] for a in (text, item, word, start, patterns.size[pattern]))
            diagonal = np.r_[0, np.cumsum((np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(start - word) != 0))] if len(text) else text
            first, stop = islands(start, start + size, diagonal)
            rows = pa.StructArray.from_arrays(
                [patterns.ids.take(pa.array(item[first])), pa.array(word[first].astype(np.int32)), pa.array((start - bounds[text])[first].astype(np.int32)), pa.array((stop - bounds[text[first]]).astype(np.int32))],
                ["item", "item_word", "start", "stop"],
            )
            each = np.searchsorted(text[first], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("id"), pa.array(bounds[1:] - bounds[:-1]), pa.ListArray.from_arrays(each, rows)],
                ["key", "id", "n_words", "matches"],
            )

    return matches


def item_blocks(items: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[int | None, str]]]:
    """The ``id, text`` rows in lists of about ``block_chars`` characters."""
    block, size = [], 0
    for row in items.select("id", "text").toLocalIterator(prefetchPartitions=False):
        block.append((row.id, row.text or ""))
        size += len(row.text or "")
        if size >= block_chars:
            yield block
            block, size = [], 0
    yield block


def find_matches(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """``key, id, n_words, matches``: per row of ``docs``, its longest verbatim matches with ``items``.

    ``docs`` needs ``key, id, text`` and ``items`` needs ``id, text``. A match has at least ``window`` words, or is a whole item of
    fewer words; ``start`` and ``stop`` count the words of the text.
    """
    context, parts = docs.sparkSession.sparkContext, []
    for block in item_blocks(items):
        shared = context.broadcast(Patterns(block, window))
        part = docs.select("key", "id", "text").mapInArrow(_matches(shared), MATCHES)
        parts.append(part)
    if len(parts) == 1:
        return parts[0]
    rows = saved(parts[0], "matches")
    for part in parts[1:]:
        rows = rows.union(saved(part, "matches"))
    return rows.groupBy("key").agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"))


def _covered(matches) -> F.Column:
    """How many words lie in any of the matches."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))

    def add(so_far, match):
        reach = F.greatest(so_far["reach"], match["stop"])
        return F.struct((so_far["n"] + reach - F.greatest(so_far["reach"], F.least(match["start"], reach))).alias("n"), reach.alias("reach"))

    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["stop"].alias("stop"))))
    return F.aggregate(spans, start, add, lambda end: end["n"].cast("long"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5) -> DataFrame:
    """``key, id, n_words, n_hit, items, contaminated``: the benchmark text that each document holds.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other
    columns are ignored. Words count in lower case and without punctuation. ``n_hit`` words lie in
    an occurrence of ``window`` successive item words, or of a whole shorter item; ``items`` are
    the ids of the items found, in ascending order. Documents with at least ``percent`` of
    their words hit are contaminated. Null and empty texts have no words; items without words
    match nothing, nor does an empty benchmark.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    ids = F.array_sort(F.array_compact(F.array_distinct("matches.item")))
    hit = find_matches(keyed(docs), items, window).select("key", "id", "n_words", _covered(F.col("matches")).alias("n_hit"), ids.alias("items"))
    contaminated = (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))
    return hit.withColumn("contaminated", contaminated)
