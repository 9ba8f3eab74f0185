"""Frequent phrases and collocations of a corpus, counted exactly in bounded memory.

Most phrases of a large corpus occur once or twice, so counting all of them would need a table
about as large as the corpus. Two passes over the text avoid that:

1. Every slice of text counts its own phrases. The counts are dealt out by a hash of the phrase, so
   that each hash partition is a small corpus of its own. A partition adds them up in a Misra-Gries
   summary, whose capacity exceeds the partition's mass (all its occurrences) divided by the
   threshold. Whenever it overflows, all counters are lowered until enough of them are gone. What a
   phrase can lose that way stays below the threshold, so every frequent phrase keeps a counter.
2. Every slice hands its phrases to the same partitions once more, now with their text. Only those
   with a counter are added up, so the counts are exact and take no more room than the summary.

A phrase is a run of words without punctuation or a line end between them. Phrases of different
languages are counted apart. The phrase of no words stands for the number of all words.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldscope.llm.buffers import LOWER, byte_class, distinct_words, mixed, positions, release_memory, text_bytes, text_slices, word_hashes, words
from foldscope.llm.frames import join_small, saved

#: Bytes of text whose phrases are counted at once, and the counters that one summary should have at most.
SLICE_BYTES, COUNTERS = 2_500_000, 1 << 18

#: Bytes that end a run of words, and those that words are made of.
_ENDS = ~byte_class(b".,;:!?\n\v\f\r")
_WORD = byte_class(b" \t.,;:!?\n\v\f\r")

_DEALT = "part int, step int, mass long, lang string, hashes binary, counts binary, phrases binary"


def _pieces(batches, slice_bytes: int):
    """Slices of ``lang, text`` of about ``slice_bytes``, one language each; long texts are cut after punctuation.

    Texts wait until their language fills a slice, so that mixed languages don't make many small ones.
    """
    waiting: dict[str, list[pa.Array]] = {}
    sizes: Counter = Counter()

    def taken(lang: str):
        sizes.pop(lang)
        return lang, *text_bytes(pa.concat_arrays(waiting.pop(lang)))

    for batch in text_slices(batches, max(1, slice_bytes // 4)):
        texts = batch.column("text")
        if len(texts) == 1 and pc.binary_length(texts)[0].as_py() > slice_bytes:
            data, _ = text_bytes(texts)
            start = 0
            while start < len(data):
                stop = start + slice_bytes
                while stop < len(data) and not (ends := np.flatnonzero(_ENDS[data[stop:stop + 65536]])).size:
                    stop += 65536
                stop = min(len(data), stop + int(ends[0]) + 1) if stop < len(data) else len(data)
                yield batch.column("lang")[0].as_py(), data[start:stop], np.array([0, stop - start])
                start = stop
            continue
        langs = batch.column("lang")
        for lang in pc.unique(langs):
            some = texts.filter(pc.equal(langs, lang))
            waiting.setdefault(lang.as_py(), []).append(some)
            sizes[lang.as_py()] += pc.sum(pc.binary_length(some)).as_py()
            if sizes[lang.as_py()] >= slice_bytes:
                yield taken(lang.as_py())
        while sizes.total() > 4 * slice_bytes:
            yield taken(sizes.most_common(1)[0][0])
    for lang in list(waiting):
        yield taken(lang)


def _counted(data: np.ndarray, offsets: np.ndarray, most_words: int, with_text: bool):
    """``hashes, counts, phrases`` of the distinct phrases of each length, shortest first.

    Words are told apart by their bytes, and longer phrases by their first words and their last.
    """
    data = LOWER[data]
    start, stop, text = words(data, offsets, _WORD)
    yield np.zeros(1, np.uint64), np.array([len(start)]), pa.array([b""], pa.large_binary())
    if len(start) == 0:
        return
    ends = np.flatnonzero(_ENDS[data])
    run = np.searchsorted(ends, start) + text  # words of one run share this number
    word, spelling = distinct_words(data[_WORD[data]], stop - start)
    _, spelt = text_bytes(spelling)
    hashes = word_hashes(text_bytes(spelling)[0], spelt[:-1], spelt[1:])
    phrase, at, hashed, texts = word, np.arange(len(word)), hashes, spelling
    yield hashes, np.bincount(word, minlength=len(spelling)), texts
    for size in range(2, most_words + 1):
        inside = at + size - 1 < len(word)
        at, phrase = at[inside], phrase[inside]
        inside = run[at + size - 1] == run[at]
        at, phrase = at[inside], phrase[inside]
        pairs, phrase, counts = np.unique(phrase * len(spelling) + word[at + size - 1], return_inverse=True, return_counts=True)
        first, last = np.divmod(pairs, len(spelling))
        hashed = mixed(hashed[first] * np.uint64(0x9E3779B97F4A7C15) + hashes[last])
        if with_text:
            texts = pc.binary_join_element_wise(texts.take(pa.array(first)), spelling.take(pa.array(last)), pa.scalar(b" ", pa.large_binary()))
        yield hashed, counts, texts


def _dealt(parts: int, most_words: int, slice_bytes: int, step: int):
    """Each slice's phrase counts, packed by hash partition: hashes and counts, at the second step texts too."""

    def deal(batches):
        for lang, data, offsets in _pieces(batches, slice_bytes):
            sizes = list(_counted(data, offsets, most_words, step == 2))
            seed = np.uint64(language_number(lang))
            hashes = mixed(np.concatenate([h + np.uint64(n) for n, (h, _, _) in enumerate(sizes)]) ^ seed)
            counts = np.concatenate([c for _, c, _ in sizes])
            part = (hashes >> np.uint64(32)) % np.uint64(parts)
            order = np.argsort(part.astype(np.uint16 if parts <= 65536 else np.uint64), kind="stable")
            cuts = np.r_[0, np.flatnonzero(np.diff(part[order])) + 1, len(order)]
            low, counts = hashes.astype(np.uint32)[order], counts[order]
            texts = pa.chunked_array([t for _, _, t in sizes]).combine_chunks().take(pa.array(order)) if step == 2 else None
            # All partitions of a slice leave in one batch: batches cost far more than rows, and there are many partitions.
            rows = []
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                packed = None if texts is None else _packed(texts[a:b])
                rows.append((int(part[order[a]]), step, int(counts[a:b].sum()), lang, low[a:b].tobytes(), _packed_counts(counts[a:b]), packed))
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), _KINDS)], _NAMES)

    return deal


_KINDS = [pa.int32(), pa.int32(), pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.binary()]
_NAMES = [column.split()[0] for column in _DEALT.split(", ")]


def language_number(lang: str) -> int:
    """A 64-bit number for a language code, the same in every process."""
    code = np.frombuffer(lang.encode() + b"\0", np.uint8)
    return int(word_hashes(code, np.array([0]), np.array([len(code)]))[0])


def _packed(texts: pa.Array) -> bytes:
    """Phrases one per line, compressed after their size; no phrase holds a line end."""
    lines = text_bytes(pc.binary_join_element_wise(texts, pa.scalar(b"", pa.large_binary()), pa.scalar(b"\n", pa.large_binary())))[0].tobytes()
    return len(lines).to_bytes(8, "little") + pa.Codec("zstd").compress(lines, asbytes=True)


def _unpacked(packed: bytes) -> pa.Array:
    lines = pa.Codec("zstd").decompress(packed[8:], int.from_bytes(packed[:8], "little"))
    ends = np.flatnonzero(np.frombuffer(lines, np.uint8) == 10)
    # Each text begins after the line end before it, which is cut off once few texts are left.
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(np.r_[0, ends]), lines])


def _packed_counts(counts: np.ndarray) -> bytes:
    return pa.Codec("zstd").compress(counts.astype("<i8").tobytes(), asbytes=True)


def _unpacked_counts(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.Codec("zstd").decompress(packed, 8 * size), "<i8")


class Summary:
    """A Misra-Gries summary: the items of a stream that can occur ``threshold`` times or more."""

    def __init__(self, mass: int, threshold: int):
        self.capacity = mass // threshold + 1
        self.items, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        self.new: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, items: np.ndarray, counts: np.ndarray) -> None:
        """Take in the counts of another part of the stream."""
        self.new.append((items, counts))
        if sum(len(i) for i, _ in self.new) > self.capacity:
            self.merge()

    def merge(self) -> None:
        """Add up equal items and lower all counts until they fit the capacity."""
        items = np.concatenate([self.items, *(i for i, _ in self.new)])
        counts = np.concatenate([self.counts, *(c for _, c in self.new)])
        self.new = []
        order = np.argsort(items, kind="stable")
        items = items[order]
        first = np.flatnonzero(np.r_[True, items[1:] != items[:-1]]) if len(items) else np.empty(0, np.int64)
        counts = np.add.reduceat(counts[order], first) if len(items) else counts
        items = items[first]
        if len(items) > self.capacity:
            counts = counts - np.partition(counts, -self.capacity - 1)[-self.capacity - 1]
        self.items, self.counts = items[counts > 0], counts[counts > 0]


def _summarised(threshold: int):
    """One row of surviving hashes for each hash partition; a partition's masses are read before its counts."""

    def survivors(part, summary):
        summary.merge()
        row = [part, 0, 0, None, summary.items.tobytes(), None, None]
        return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(row, _KINDS)], _NAMES)

    def summarise(batches):
        part, mass, summary = None, 0, None
        for batch in batches:
            for row in range(batch.num_rows):
                now, step, size, _, hashes, counts, _ = (column[row].as_py() for column in batch.columns)
                if now != part:
                    if part is not None:
                        yield survivors(part, summary)
                    part, mass, summary = now, 0, None
                if step == 0:
                    mass += size
                    continue
                summary = summary or Summary(mass, threshold)
                items = np.frombuffer(hashes, np.uint32)
                summary.add(items, _unpacked_counts(counts, len(items)))
        if part is not None:
            yield survivors(part, summary)

    return summarise


def _added(tables: list[pa.Table]) -> list[pa.Table]:
    rows = pa.concat_tables(tables).group_by(["lang", "phrase"]).aggregate([("count", "sum")])
    return [rows.select(["lang", "phrase", "count_sum"]).rename_columns(["lang", "phrase", "count"])]


def _exact(threshold: int):
    """The exact counts of the phrases whose hashes survived; a partition's survivors are read before its phrases."""

    def frequent(tables):
        for table in _added(tables) if tables else []:
            table = table.filter(pc.greater_equal(table["count"], threshold))
            yield from table.set_column(1, "phrase", table["phrase"].cast(pa.string())).to_batches(max_chunksize=10_000)

    def count(batches):
        part, survivors, tables, held, least = None, None, [], 0, 0
        for batch in batches:
            for row in range(batch.num_rows):
                now, step, _, lang, hashes, counts, phrases = (column[row].as_py() for column in batch.columns)
                items = np.frombuffer(hashes, np.uint32)
                if now != part:
                    yield from frequent(tables)
                    release_memory()
                    part, tables, held, least = now, [], 0, 0
                if step == 0:
                    survivors = items
                    continue
                kept = np.flatnonzero(positions(survivors, items)[1])
                texts = pc.utf8_ltrim(_unpacked(phrases).take(pa.array(kept)).cast(pa.large_string()), "\n")
                sums = pa.array(_unpacked_counts(counts, len(items))[kept])
                tables.append(pa.table({"lang": pa.array([lang] * len(kept), pa.string()), "phrase": texts, "count": sums}))
                held += len(kept)
                if held > max(2 * least, 1 << 18):
                    tables = _added(tables)
                    held = least = tables[0].num_rows
        yield from frequent(tables)

    return count


def frequent_phrases(docs: DataFrame, threshold: int = 10, most_words: int = 3, slice_bytes: int = SLICE_BYTES, counters: int = COUNTERS) -> DataFrame:
    """``lang, phrase, count`` of all phrases of at most ``most_words`` words that occur ``threshold`` times or more.

    ``docs`` needs ``lang`` (null: ``und``) and ``text`` (null: empty); other columns are ignored and
    repeated rows count each. Upper-case A-Z count as lower case. The empty phrase stands for the
    number of words of a language, if that reaches the threshold. Counts are exact.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    tasks = docs.sparkSession.sparkContext.defaultParallelism
    # About one word for every six bytes, and as many phrases of each length.
    parts = max(4 * tasks, size * most_words // (6 * threshold * counters) + 1)
    counted = docs.mapInArrow(_dealt(parts, most_words, slice_bytes, 1), _DEALT)
    masses = counted.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("row"))
    packed = [F.when(F.col("row") == 1, F.col(c)).alias(c) for c in ("lang", "hashes", "counts", "phrases")]
    masses = masses.select("part", F.col("row").alias("step"), "mass", *packed)
    survivors = saved(_gathered(masses, parts).mapInArrow(_summarised(threshold), _DEALT), "frequent-hashes")
    texts = docs.mapInArrow(_dealt(parts, most_words, slice_bytes, 2), _DEALT)
    return _gathered(survivors.union(texts), parts).mapInArrow(_exact(threshold), "lang string, phrase string, count long")


def _gathered(rows: DataFrame, parts: int) -> DataFrame:
    """One task for each hash partition, rows of the first step first."""
    return rows.repartitionById(parts, "part").sortWithinPartitions("part", "step")


def collocations(docs: DataFrame, threshold: int = 10, most_words: int = 3, absorbed: int = 50, **options) -> DataFrame:
    """``lang, phrase, n_words, a, l, r, n, score`` of each phrase that isn't part of a longer one.

    A phrase of two words or more is scored by its weakest cut: ``a`` is its count, ``l`` and ``r``
    those of the parts before and after the cut, and the score ``floor(1,000,000 a^2 / (l r))``. Of
    equal cuts the first counts. Phrases are left out if a longer phrase that contains them occurs
    at least ``absorbed`` percent as often. ``n`` is the number of words in the language. Options
    and columns are those of :func:`frequent_phrases`.
    """
    counts = saved(frequent_phrases(docs, threshold, most_words, **options).withColumn("words", F.when(F.col("phrase") == "", F.array().cast("array<string>")).otherwise(F.split("phrase", " "))), "frequent-phrases")
    totals = counts.filter("phrase = ''").select("lang", F.col("count").alias("n"))
    phrases = counts.filter(F.size("words") > 1)

    def part(first, size):
        return F.array_join(F.slice("words", first, size), " ")

    cut = phrases.select("lang", "phrase", F.col("count").alias("a"), F.size("words").alias("n_words"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cut = cut.select("*", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("n_words") - F.col("cut")).alias("right")).drop("words")
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    whole = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    cut = cut.withColumn("score", F.call_function("div", whole["a"] * whole["a"] * F.lit(1_000_000).cast("decimal(7,0)"), whole["l"] * whole["r"]))
    weakest = F.min(F.struct("score", "cut", "l", "r")).alias("weakest")
    scored = cut.groupBy("lang", "phrase", "n_words", "a").agg(weakest).select("lang", "phrase", "n_words", "a", "weakest.l", "weakest.r", "weakest.score")
    longer = reduce(DataFrame.union, [_inside(phrases, size) for size in range(2, most_words)]) if most_words > 2 else None
    if longer is not None:
        longer = longer.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
        scored = scored.join(longer, ["lang", "phrase"], "left").filter((F.col("longer").isNull()) | (100 * F.col("longer") < absorbed * F.col("a")))
    # Languages are few; without a shuffle by language, the best phrases of a large one are found by many tasks.
    return join_small(scored, totals, "lang", "inner", row_bytes=64).select("lang", "phrase", "n_words", "a", "l", "r", "n", "score")


def _inside(phrases: DataFrame, size: int) -> DataFrame:
    """``lang, phrase, count``: the runs of ``size`` words within longer phrases, with the longer one's count."""
    longer = phrases.filter(F.size("words") > size)
    first = F.explode(F.sequence(F.lit(1), F.size("words") - size + 1)).alias("first")
    return longer.select("lang", "count", "words", first).select("lang", F.array_join(F.slice("words", F.col("first"), F.lit(size)), " ").alias("phrase"), "count")


def best_collocations(docs: DataFrame, most: int = 2000, **options) -> DataFrame:
    """The ``most`` highest-scoring :func:`collocations` of each language, with their ``rank`` from 1."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return collocations(docs, **options).withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= most)
