"""The likelihood of whole documents under a word model that is learnt from the corpus itself.

Counts of all words come from all training documents. Every slice of text hands its words, by hash
partition, to the task that counts them; the same task then looks up the words of each document
and returns what they add to its likelihood. Neither words nor counts pass through the driver.

A gated recurrent network refines the counts: it predicts each word from those before it, over the
words that make up a fair share of the corpus and one stand-in for all others. Among the others,
a word's probability follows its count, so that all probabilities still add up to one.

The network reads every training document. Documents are dealt into shares of bounded size by a hash
of their key. One task trains on the first share; in each round after it, several times as many
tasks go on from the weights so far, each with a share of its own, and their weights are averaged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldscope.llm.buffers import LOWER, SPACED, distinct_words, positions, text_bytes, text_slices, words
from foldscope.llm.frames import keyed, saved
from foldscope.llm.gated_network import GatedNetwork

#: Words that the network predicts one by one occur at least once in this many; there can't be more of them.
MOST_WORDS = 20_000
#: A task trains the network on documents of about this many bytes.
SHARE_BYTES = 12_000_000
#: Each round of training has this many times the shares of the round before, and weights are averaged in blocks of this size.
GROWTH, BLOCK = 8, 1 << 16
#: Bytes of text that are scored at once, and those whose distinct words one task should count.
SLICE_BYTES, PART_BYTES = 8_000_000, 64_000_000

#: The end of a document counts as a word; no word of a text holds a space.
END = xxhash.xxh64_intdigest(b" ", 0)

_DEALT = "part int, step int, hashes binary, counts binary, keys binary, word binary, text binary"
_FOUND = "key long, known long, tokens long, log_sum double, word long, count long"


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's word number and text number, in order, and the hashes of the numbered words. Texts close with END."""
    data, offsets = text_bytes(texts)
    lowered = data.tobytes().translate(LOWER.tobytes())
    start, stop, text = words(data, offsets, SPACED)
    joined = np.frombuffer(lowered.translate(None, b" \t\n\v\f\r"), np.uint8)  # the words without gaps
    word, spelling = distinct_words(joined, stop - start)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w, 0) for w in spelling.to_pylist()), np.uint64, len(spelling))
    last = np.searchsorted(text, np.arange(len(texts)), side="right")
    return np.insert(word, last, len(hashes)), np.insert(text, last, np.arange(len(texts))), np.append(hashes, np.uint64(END))


def _pack(values: np.ndarray) -> bytes:
    data = np.ascontiguousarray(values).tobytes()
    return len(data).to_bytes(8, "little") + pa.Codec("zstd").compress(data, asbytes=True)


def _unpack(data: bytes, kind) -> np.ndarray:
    return np.frombuffer(pa.Codec("zstd").decompress(data[8:], int.from_bytes(data[:8], "little")), kind)


def _row(*values) -> pa.RecordBatch:
    names = [column.split()[0] for column in _DEALT.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], pa.int32() if n < 2 else pa.binary()) for n, v in enumerate(values)], names)


def _dealt(parts: int, slice_bytes: int):
    """Each slice's words by hash partition: counts of the training documents first, then the words of each document."""

    def deal(batches):
        for batch in text_slices(batches, slice_bytes):
            word, text, hashes = _tokens(batch.column("text"))
            learnt = batch.column("learnt").to_numpy(zero_copy_only=False)[text]
            counts = np.bincount(word[learnt], minlength=len(hashes))
            part = ((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            number = np.empty(len(hashes), np.int64)
            number[order] = np.arange(len(hashes))
            pairs, times = np.unique(number[word] * batch.num_rows + text, return_counts=True)
            pair_word, pair_text = np.divmod(pairs, batch.num_rows)
            pair_cuts = np.searchsorted(pair_word, cuts)
            keys = batch.column("key").to_numpy()
            for p in np.flatnonzero(cuts[1:] > cuts[:-1]).tolist():
                own, some = order[cuts[p]:cuts[p + 1]], slice(pair_cuts[p], pair_cuts[p + 1])
                seen = own[counts[own] > 0]
                if len(seen):
                    yield _row(p, 0, hashes[seen].tobytes(), _pack(counts[seen]), None, None, None)
                texts, text_at = np.unique(pair_text[some], return_inverse=True)
                yield _row(p, 1, hashes[own].tobytes(), _pack(times[some]), _pack(keys[texts]), _pack((pair_word[some] - cuts[p]).astype(np.uint32)), _pack(text_at.astype(np.uint32)))

    return deal


def _totals(items: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    items, counts = np.concatenate([np.empty(0, np.uint64), *items]), np.concatenate([np.empty(0, np.int64), *counts])
    order = np.argsort(items)
    items, first = np.unique(items[order], return_index=True)
    return items, np.add.reduceat(counts[order], first) if len(first) else counts


def _looked_up(most_words: int):
    """Counts a partition's words, then adds up what they mean for each document."""

    def found(**columns) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        kinds = {c.split()[0]: pa.float64() if c.endswith("double") else pa.int64() for c in _FOUND.split(", ")}
        return pa.RecordBatch.from_arrays([pa.array(columns[n], kind) if n in columns else pa.nulls(size, kind) for n, kind in kinds.items()], list(kinds))

    def look_up(batches):
        part, items, counts, held, table = None, [], [], 0, None
        for batch in batches:
            for row in range(batch.num_rows):
                now, step, hashes, times, keys, word, text = (column[row].as_py() for column in batch.columns)
                hashes, times = np.frombuffer(hashes, np.uint64), _unpack(times, np.int64)
                if now != part:
                    part, items, counts, held, table = now, [], [], 0, None
                if step == 0:
                    items.append(hashes)
                    counts.append(times)
                    held += len(hashes)
                    if held > 2 * len(items[0]) + (1 << 20):
                        items, counts = ([x] for x in _totals(items, counts))
                        held = len(items[0])
                    continue
                if table is None:
                    table = _totals(items, counts)
                    # One row for the partition (no word), and one for each word that may be frequent enough.
                    often = table[1] * most_words >= table[1].sum()
                    yield found(known=[len(table[0])], count=[int(table[1].sum())])
                    yield found(word=table[0][often].view(np.int64), count=table[1][often])
                at, known = positions(table[0], hashes)
                c = np.where(known, table[1][at], 0) if len(table[0]) else np.zeros(len(hashes), np.int64)
                keys, word, text = _unpack(keys, np.int64), _unpack(word, np.uint32), _unpack(text, np.uint32)
                size = len(keys)
                sums = (np.bincount(text, weights=w, minlength=size) for w in (times * (c > 0)[word], times, times * np.log10(c + 0.5)[word]))
                known, tokens, log_sum = sums
                yield found(key=keys, known=known.astype(np.int64), tokens=tokens.astype(np.int64), log_sum=log_sum)

    return look_up


class _Vocabulary:
    """Numbers for the words that the network predicts, by falling count, after 0 for all others."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, mass: float):
        order = np.lexsort((hashes, -counts))
        self.counts = counts[order]
        by_hash = np.argsort(hashes[order])
        self.hashes, self.numbers = hashes[order][by_hash], by_hash + 1
        self.rest = max(mass - float((self.counts + 0.5).sum()), 0.5)  # of all other words, unseen ones included
        # The network wants falling counts; the stand-in takes its place among the words.
        all_counts = np.r_[self.rest, self.counts + 0.5]
        self.place = np.empty(len(all_counts), np.int64)
        self.place[np.argsort(-all_counts, kind="stable")] = np.arange(len(all_counts))
        self.falling = np.sort(all_counts)[::-1]
        self.logs = np.r_[0.0, np.log10(self.counts + 0.5)]

    def numbered(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each token's number, and how many tokens each text has."""
        word, text, hashes = _tokens(texts)
        at, known = positions(self.hashes, hashes)
        number = np.where(known, self.numbers[at], 0) if len(self.hashes) else np.zeros(len(hashes), np.int64)
        return number[word], np.bincount(text, minlength=len(texts))

    @property
    def end(self) -> int:
        at, known = positions(self.hashes, np.array([END], np.uint64))
        return int(self.numbers[at[0]]) if known[0] else 0


def _trained(shared, passes: int):
    """Trains the network on all rows that the task is given; returns what it has learnt in numbered blocks."""

    def train(batches):
        vocabulary, learnt = shared.value
        parts = [vocabulary.numbered(b.column("text")) for b in text_slices(batches, SLICE_BYTES)]
        if not parts:
            return
        net = GatedNetwork(vocabulary.falling)
        if learnt is not None:
            net.take(learnt)
        numbers, sizes = (np.concatenate(x) for x in zip(*parts))
        starts = np.zeros(len(numbers), bool)
        starts[np.cumsum(sizes) - sizes] = True
        net.learn(vocabulary.place[numbers], starts, passes)
        values = net.to_vector()
        blocks = [values[at:at + BLOCK].tobytes() for at in range(0, len(values), BLOCK)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array(blocks, pa.binary())], ["block", "weights"])

    return train


def _averaged(batches):
    """The mean of all rows of each block; rows are sorted by block."""
    block, total, n = None, None, 0

    def mean():
        return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([(total / n).astype(np.float32).tobytes()], pa.binary())], ["block", "weights"])

    for batch in batches:
        for now, weights in zip(batch.column("block").to_pylist(), batch.column("weights")):
            values = np.frombuffer(weights.as_buffer(), np.float32).astype(np.float64)
            if now != block:
                if n:
                    yield mean()
                block, total, n = now, np.zeros(len(values)), 0
            total += values
            n += 1
    if n:
        yield mean()


def _network(docs: DataFrame, vocabulary: _Vocabulary, shares: int, passes: int) -> GatedNetwork:
    """The network after it has read all of ``key, text``, dealt into ``shares``."""
    context, learnt = docs.sparkSession.sparkContext, None
    docs = docs.withColumn("share", F.pmod(F.xxhash64(F.lit("share"), "key"), F.lit(shares)).cast("int"))
    first, size = 0, 1
    while first < shares:
        size = min(size, shares - first)
        own = docs.filter(F.col("share").between(first, first + size - 1)).withColumn("share", F.col("share") - first)
        own = own.repartitionById(size, "share").sortWithinPartitions("key")
        shared = context.broadcast((vocabulary, learnt))
        trained = own.mapInArrow(_trained(shared, passes), "block int, weights binary")
        means = trained.repartition("block").sortWithinPartitions("block").mapInArrow(_averaged, "block int, weights binary")
        # One network, whose size is bounded by that of its vocabulary.
        blocks = sorted((r["block"], bytes(r["weights"])) for r in saved(means, "language-model").collect())
        learnt = np.frombuffer(b"".join(w for _, w in blocks), np.float32) if blocks else learnt  # a share may have no rows
        shared.unpersist()
        first, size = first + size, size * GROWTH
    net = GatedNetwork(vocabulary.falling)
    return net if learnt is None else net.take(learnt)


def _scored(shared, slice_bytes: int):
    """What the network adds to each document: its log-likelihood, and the parts of the counts' that it replaces."""

    def score(batches):
        vocabulary, weights = shared.value
        net = GatedNetwork(vocabulary.falling).load(weights)
        for batch in text_slices(batches, slice_bytes):
            numbers, sizes = vocabulary.numbered(batch.column("text"))
            text = np.repeat(np.arange(len(sizes)), sizes)
            found = net.score(vocabulary.place[numbers], sizes, int(vocabulary.place[vocabulary.end])) / np.log(10)
            other = np.bincount(text, weights=numbers == 0, minlength=len(sizes))
            replaced = np.bincount(text, weights=vocabulary.logs[numbers], minlength=len(sizes))
            change = found - replaced - other * np.log10(vocabulary.rest)
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("id"), pa.array(change)], ["key", "id", "change"])

    return score


def likelihood(docs: DataFrame, learnt, share_bytes: int = SHARE_BYTES, most_words: int = MOST_WORDS, passes: int = 2, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``id, tokens, known, train_tokens, base_score, score``: each document's log10-likelihood, by counts and by the network.

    ``docs`` needs ``doc_id`` and ``text`` (null: empty); other columns are ignored, and repeated
    rows count each. ``learnt`` is a condition on the column ``id``: the documents whose words are
    counted, and which train the network, about ``share_bytes`` in a task. Tokens are what
    white space separates, A-Z in lower case, and one end for each document. With ``c`` the count
    of a token, ``n`` of all and ``v`` of distinct ones, the base score adds up
    ``log10((c + 0.5) / (n + 0.5 (v + 1)))``. ``known`` counts tokens with ``c > 0``.
    """
    spark = docs.sparkSession
    docs = keyed(docs).withColumn("learnt", F.coalesce(learnt, F.lit(False)))
    size, learnt_size = docs.agg(*(F.coalesce(F.sum(x), F.lit(0)) for x in (F.octet_length("text"), F.when(F.col("learnt"), F.octet_length("text"))))).first()
    parts = max(2 * spark.sparkContext.defaultParallelism, size // PART_BYTES + 1)
    dealt = docs.select("key", "learnt", "text").mapInArrow(_dealt(parts, slice_bytes), _DEALT)
    found = saved(dealt.repartitionById(parts, "part").sortWithinPartitions("part", "step").mapInArrow(_looked_up(most_words), _FOUND), "word-likelihoods")

    totals = found.filter("key is null and word is null").agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("count", "known"))).first()
    mass = totals[0] + 0.5 * (totals[1] + 1)
    # Each of these words makes up one of most_words tokens at least, so there are no more than that.
    frequent = found.filter((F.col("word").isNotNull()) & (F.col("count") * most_words >= totals[0])).select("word", "count").toArrow()
    vocabulary = _Vocabulary(frequent["word"].to_numpy().view(np.uint64), frequent["count"].to_numpy(), mass)

    shares = max(1, -(-learnt_size // share_bytes))
    weights = _network(docs.filter("learnt").select("key", "text"), vocabulary, shares, passes).to_bytes()
    shared = spark.sparkContext.broadcast((vocabulary, weights))
    changes = docs.select("key", "id", "text").mapInArrow(_scored(shared, slice_bytes), "key long, id long, change double")

    sums = found.filter("key is not null").groupBy("key").agg(*(F.sum(c).alias(c) for c in ("tokens", "known", "log_sum")))
    base = (F.col("log_sum") - F.col("tokens") * float(np.log10(mass))).alias("base_score")
    return changes.join(sums, "key").select("id", "tokens", "known", F.lit(totals[0]).cast("long").alias("train_tokens"), base, (F.col("log_sum") + F.col("change")).alias("score"))
