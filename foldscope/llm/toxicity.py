"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say which documents are toxic, not which of their words. Training first labels tokens: a
feature (a word, or its first four or five bytes) that many toxic documents have, and hardly any
clean one, marks its tokens in toxic documents. A two-state chain is then fitted to these
token labels. Scoring runs the forward-backward algorithm over each text; a document's score is
the largest marginal of its tokens, and tokens above one half form the offending spans.

Tokens without a known feature all weigh the same, and after a few of them the chain has forgotten
what came before. Only stretches round other tokens are therefore computed, with the chain's
resting state at both ends.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldscope.llm import buffers
from foldscope.llm.frames import join_small, keyed
from foldscope.llm.simhash import fingerprint

#: Tokens after which the chain is taken to be at rest, and tokens in a training sequence.
MEMORY, SEQUENCE = 32, 128
#: By how much the odds of a marking feature are at least higher in toxic texts than in clean ones, and by how many
#: standard errors. If one label in twenty is wrong, a word of toxic texts alone still has about 20 times the odds.
RATIO, ERRORS = 10, 1
SCORES = "key long, id long, score double, spans array<struct<start: int, stop: int>>"


@dataclass
class Chain:
    """Weights of features, and log-potentials of a token: toxic at all, entering, leaving and staying toxic."""

    features: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    weights: np.ndarray = field(default_factory=lambda: np.empty(0))
    bias: float = -4.0
    steps: np.ndarray = field(default_factory=lambda: np.zeros(3))

    def odds(self, numbers: np.ndarray) -> np.ndarray:
        """Each token's own odds of being toxic; ``numbers`` are its features, -1 where unknown."""
        return np.exp(np.clip(self.bias + np.r_[self.weights, 0.0][numbers].sum(axis=0), -30, 30))

    def ratios(self, odds: np.ndarray, start: np.ndarray, size: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward ratios (toxic to clean) of each token of the sequences.

        ``first`` and ``last`` flag sequences that begin or end with their text; others are at rest.
        """
        enter, leave, stay = np.exp(self.steps)
        ahead, behind = np.ones(len(odds)), np.ones(len(odds))
        quiet = np.exp(self.bias)
        rest_ahead = rest_behind = 0.0
        for _ in range(4 * MEMORY):
            rest_ahead = quiet * (enter + rest_ahead * stay) / (1 + rest_ahead * leave)
            rest_behind = (leave + stay * quiet * rest_behind) / (1 + enter * quiet * rest_behind)
        order = np.argsort(-size, kind="stable")
        start, size, first, last = start[order], size[order], first[order], last[order]
        live = np.searchsorted(-size, -np.arange(1, size.max(initial=0) + 1), side="right")
        x = np.where(first, 0.0, rest_ahead)
        for i, n in enumerate(live):
            at = start[:n] + i
            x = x[:n]
            x = ahead[at] = odds[at] * (enter + x * stay) / (1 + x * leave)
        end = start + size - 1
        y = np.where(last, 1.0, rest_behind)
        behind[end] = y
        for i, n in enumerate(live[1:], 1):
            at = end[:n] - i
            seen = odds[at + 1] * y[:n]
            y = behind[at] = (leave + stay * seen) / (1 + enter * seen)
        return ahead, behind


def _features(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Three hashes per word: of the word, and of its first four and five bytes."""
    rolling = buffers.Rolling(buffers.byte_codes()[data])
    prefixes = [rolling.runs(start, np.minimum(start + n, stop)) ^ np.uint64(n) for n in (4, 5)]
    return np.stack([rolling.runs(start, stop), *prefixes])


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = buffers.text_bytes(texts)
    start, stop, text = buffers.words(buffers.LOWER[data], offsets, buffers.PLAIN)
    return data, offsets, start, stop, text


def _all_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The features of all tokens and the number of each token's text, found slice by slice."""
    hashes, numbers, before = [], [], 0
    for batch in buffers.text_slices([pa.RecordBatch.from_pydict({"text": texts})]):
        data, _, start, stop, text = _tokens(batch.column("text"))
        hashes.append(_features(buffers.LOWER[data], start, stop))
        numbers.append(text + before)
        before += batch.num_rows
    return np.concatenate(hashes, axis=1), np.concatenate(numbers)


def _unlike(texts: list[str], most_bits: int = 10) -> list[str]:
    """One text of each group of near copies."""
    prints, kept = np.empty(len(texts), np.uint64), []
    for text in texts:
        value = np.uint64(fingerprint(text))
        if not (np.bitwise_count(prints[:len(kept)] ^ value) <= most_bits).any():
            prints[len(kept)] = value
            kept.append(text)
    return kept


def _marking(bad: np.ndarray, toxic: int, good: np.ndarray, clean: int, errors: float = ERRORS) -> np.ndarray:
    """Which features mark toxic texts, given how many texts of either label have each.

    The smoothed log-odds ratio must exceed that of ``RATIO`` by ``errors`` standard errors.
    """
    cells = np.stack([bad, toxic - bad, good, clean - good]) + 0.5
    odds = np.log(cells[0] / cells[1]) - np.log(cells[2] / cells[3])
    return odds - errors * np.sqrt((1 / cells).sum(axis=0)) >= np.log(RATIO)


def candidates(toxic: list[str], clean: list[str], least: int = 5) -> np.ndarray:
    """Features that at least ``least`` of the toxic texts and far fewer of the clean ones have, sorted."""
    if not toxic or not clean:
        return np.empty(0, np.uint64)
    known, bad, good = _document_counts(*_all_features(toxic + clean), len(toxic))
    return known[(bad >= least) & _marking(bad, len(toxic), good, len(clean), errors=0)]


def _document_counts(hashes: np.ndarray, text: np.ndarray, n_toxic: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct features, and how many of the first ``n_toxic`` texts and of the others have each."""
    known, numbers = np.unique(hashes, return_inverse=True)
    texts = int(text.max(initial=0)) + 1
    feature, of = np.divmod(np.unique(numbers.reshape(3, -1) * np.int64(texts) + text), texts)
    return known, np.bincount(feature[of < n_toxic], minlength=len(known)), np.bincount(feature[of >= n_toxic], minlength=len(known))


def confirmed(labelled: DataFrame, features: np.ndarray, least_share: float = 0.01) -> np.ndarray:
    """The features that hold up over all ``text, toxic`` rows, not just a sample.

    Each must occur in ``least_share`` of the toxic texts and far less often in clean ones.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(features)

    def count(batches):
        for batch in buffers.text_slices(batches):
            data, _, start, stop, text = _tokens(batch.column("text"))
            at, known = buffers.positions(shared.value, _features(buffers.LOWER[data], start, stop))
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False) == 1
            pairs = np.unique(np.stack([at[known], np.broadcast_to(text, at.shape)[known]]), axis=1)
            size = len(shared.value)
            counts = np.bincount(pairs[0] * 2 + toxic[pairs[1]], minlength=2 * size) if size else np.empty(0, np.int64)
            # One more row counts the texts themselves.
            counts = np.r_[counts, (~toxic).sum(), toxic.sum()].reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), pa.array(counts[:, 0]), pa.array(counts[:, 1])], ["feature", "good", "bad"])

    rows = labelled.select("text", "toxic").mapInArrow(count, "feature long, good long, bad long").filter("good + bad > 0")
    rows = rows.groupBy("feature").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).collect()
    good, bad = np.zeros(len(features) + 1), np.zeros(len(features) + 1)
    for row in rows:
        good[row.feature], bad[row.feature] = row.good, row.bad
    kept = (bad >= max(5, least_share * bad[-1])) & _marking(bad, bad[-1], good, good[-1])
    return features[kept[:-1]]


def fit(toxic: list[str], clean: list[str], features: np.ndarray, rounds: int = 80) -> Chain:
    """The chain for texts labelled toxic and clean, given the sorted features that mark toxic tokens."""
    if len(features) == 0:
        return Chain()
    hashes, text = _all_features(toxic + clean)
    numbers, found = buffers.positions(features, hashes)
    numbers[~found] = -1
    label = (found.any(axis=0) & (text < len(toxic))).astype(float)
    chain = Chain(features, np.zeros(len(features)))
    new = np.r_[True, text[1:] != text[:-1]]
    within = np.arange(len(text)) - np.maximum.accumulate(np.where(new, np.arange(len(text)), 0))
    begin = np.flatnonzero(within % SEQUENCE == 0)
    size = np.diff(np.r_[begin, len(text)])
    ends = np.ones(len(begin), bool)
    follows = np.ones(len(text), bool)
    follows[begin] = False
    follows = np.flatnonzero(follows)
    known_at, known_number = np.nonzero(numbers.T >= 0)[0], numbers.T[numbers.T >= 0]
    moments = np.full(len(features) + 4, 1e-8)
    was, now = label[follows - 1], label[follows]
    seen = np.array([(now * (1 - was)).sum() + label[begin].sum(), ((1 - now) * was).sum(), (now * was).sum()])
    for _ in range(rounds):
        odds = chain.odds(numbers)
        ahead, behind = chain.ratios(odds, begin, size, ends, ends)
        chance = ahead * behind / (1 + ahead * behind)
        enter, leave, stay = np.exp(chain.steps)
        x, r = ahead[follows - 1], odds[follows] * behind[follows]
        total = 1 + enter * r + x * leave + x * stay * r
        expected = np.array([(enter * r / total).sum() + chance[begin].sum(), (x * leave / total).sum(), (x * stay * r / total).sum()])
        miss = label - chance
        slope = np.r_[np.bincount(known_number, miss[known_at], len(features)) - 0.1 * chain.weights, miss.sum(), seen - expected - 0.1 * chain.steps]
        moments += slope * slope
        step = 2.0 * slope / np.sqrt(moments)
        chain.weights += step[:-4]
        chain.bias = float(np.clip(chain.bias + step[-4], -15, 0))
        chain.steps += step[-3:]
    return chain


def _scored(shared):
    def score(batches):
        chain: Chain = shared.value
        for batch in buffers.text_slices(batches):
            data, offsets, start, stop, text = _tokens(batch.column("text"))
            numbers, known = buffers.positions(chain.features, _features(buffers.LOWER[data], start, stop))
            active = np.flatnonzero(known.any(axis=0))
            scores, spans, bounds = np.zeros(batch.num_rows), np.empty((2, 0), np.int64), np.zeros(batch.num_rows + 1, np.int32)
            if len(active):
                of = text[active]
                new = np.r_[True, (np.diff(active) > 2 * MEMORY) | (np.diff(of) != 0)]
                lowest, highest = np.searchsorted(text, of, side="left"), np.searchsorted(text, of, side="right")
                ends = np.r_[new[1:], True]
                a = np.maximum(active[new] - MEMORY, lowest[new])
                b = np.minimum(active[ends] + MEMORY + 1, highest[ends])
                size = b - a
                at = np.repeat(a - np.cumsum(size) + size, size) + np.arange(size.sum())
                odds = chain.odds(np.where(known[:, at], numbers[:, at], -1))
                ahead, behind = chain.ratios(odds, np.cumsum(size) - size, size, a == lowest[new], b == highest[ends])
                chance = ahead * behind / (1 + ahead * behind)
                np.maximum.at(scores, text[at], chance)
                bad = at[chance > 0.5]
                joined = np.r_[True, (np.diff(bad) > 1) | (np.diff(text[bad]) != 0)][:len(bad)]
                letters = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
                base = letters[offsets[text[bad[joined]]]]
                spans = np.stack([letters[start[bad[joined]]] - base, letters[stop[bad[np.r_[joined[1:], True][:len(bad)]]]] - base])
                bounds = np.searchsorted(text[bad[joined]], np.arange(batch.num_rows + 1)).astype(np.int32)
            parts = pa.StructArray.from_arrays([pa.array(s.astype(np.int32)) for s in spans], ["start", "stop"])
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("id"), pa.array(scores), pa.ListArray.from_arrays(bounds, parts)], ["key", "id", "score", "spans"])

    return score


def _sample(labelled: DataFrame, toxic: int, size: int) -> list[str]:
    """Up to ``size`` unlike texts of one label, chosen by a hash of their id.

    Ids are chosen first, so that only the chosen texts travel. An id that repeats gives one text.
    """
    rows = labelled.filter(F.col("toxic") == toxic)
    chosen = [r.doc_id for r in rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(size).collect()]
    texts = dict(rows.filter(F.col("doc_id").isin(chosen)).groupBy("doc_id").agg(F.min("text")).collect()) if chosen else {}
    return _unlike([texts[i] for i in chosen])


def learnt(docs: DataFrame, labels: DataFrame, each: int = 500) -> Chain:
    """The chain for the labelled texts; it is fitted on at most ``each`` texts of either label.

    ``docs`` must carry the ids that ``labels`` refer to.
    """
    labels = labels.filter("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    labelled = join_small(docs.select("doc_id", "text"), labels, "doc_id", "inner", row_bytes=16).filter("text is not null")
    toxic, clean = _sample(labelled, 1, each), _sample(labelled, 0, each)
    return fit(toxic, clean, confirmed(labelled, candidates(toxic, clean)))


def scored(docs: DataFrame, chain: Chain) -> DataFrame:
    """The result of :func:`toxicity` for a chain learnt before, perhaps under other ids."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    return keyed(docs).mapInArrow(_scored(shared), SCORES)


def toxicity(docs: DataFrame, labels: DataFrame, each: int = 500) -> DataFrame:
    """``key, id, score, spans``: how likely each text is toxic, from 0 to 1, and where.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``toxic`` (1 or 0; rows
    of other values are ignored). The model is fitted on at most ``each`` texts of either label, with
    features that all labelled texts confirm.
    Spans count characters. Null texts, empty ones and texts without any known feature score 0.
    Without labelled texts of both kinds every score is 0. Rows that repeat an id are scored each.
    """
    return scored(docs, learnt(docs, labels, each))
