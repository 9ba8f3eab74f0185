"""How the tokens of two tokenizers correspond, over a whole corpus.

Corpora hold many copies of the same texts, so texts are shuffled and each distinct one is encoded
and aligned once. Its pairs of tokens count as often as the text occurs, and its measures are then
joined to all documents that hold it.

Tokens are compared by the bytes they stand for. Where a token of each tokenizer ends at the same
byte, the two are linked, and the text is cut into groups that both sides spell out in full.
Neither tokenizer has tokens that span the space between two words, so texts are aligned word by
word, and a worker remembers the words it has met.
"""

from __future__ import annotations

import hashlib
import re
from base64 import b64decode
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldscope.llm.buffers import text_bytes, text_slices
from foldscope.llm.frames import join_small, keyed, saved

#: Words whose tokens a Python worker remembers, characters aligned at once, and links of a text that one row holds.
REMEMBERED, PART_CHARS, ROW_LINKS = 300_000, 250_000, 50_000

_BETWEEN_WORDS = re.compile(r"(?<=\S)(?= \S)")

#: How the byte-level vocabulary splits texts before its merges.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ALIGNED = "digest binary, copies long, first boolean, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>"


class Aligner:
    """Aligns texts as a byte-level tokenizer (A) and a sentence-piece model (B) encode them.

    Both see a space before the text. Strings of special tokens are plain text.
    """

    def __init__(self, ranks: bytes, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        tokens = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=tokens, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=piece_model)
        self.b_bytes = [self._piece(i) for i in range(self.b.get_piece_size())]
        self.a_sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        self.a_sizes[list(tokens.values())] = [len(token) for token in tokens]
        self.b_sizes = np.array([len(piece) for piece in self.b_bytes])
        # Each id as text with what follows it: inside a group, or at the end of its side of the group.
        spelt = [f"{i}{mark}" for size, marks in ((len(self.a_sizes), ",|"), (len(self.b_sizes), ",;")) for mark in marks for i in range(size)]
        self.spelt = pa.array(spelt, pa.large_string())
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def learn(self, words: list[str]) -> None:
        """Encode words, each with the space before it; one that B changes is remembered as None.

        Words are encoded as one text, whose tokens end where the words do.
        """
        text = "".join(words)
        few = ["".join(words[at:at + 10])[1:] for at in range(0, len(words), 10)]  # the model is slow with long texts
        a, b = np.array(self.a.encode_ordinary(text), "<i4"), np.array([i for ids in self.b.encode(few, num_threads=1) for i in ids], "<i4")
        if b"".join(map(self.b_bytes.__getitem__, b.tolist())) != text.encode():
            if len(words) == 1:
                self.known[text] = None
            else:
                self.learn(words[:len(words) // 2])
                self.learn(words[len(words) // 2:])
            return
        ends = np.cumsum([len(word.encode()) for word in words])
        cuts = [(np.searchsorted(np.cumsum(sizes[ids]), ends) * 4 + 4).tolist() for ids, sizes in ((a, self.a_sizes), (b, self.b_sizes))]
        a, b = a.tobytes(), b.tobytes()
        for word, i, j, x, y in zip(words, [0, *cuts[0]], [0, *cuts[1]], *cuts):
            self.known[word] = a[i:x], b[j:y]

    def align(self, words: list[str]) -> tuple[int, int, memoryview, np.ndarray] | None:
        """Numbers of tokens, the groups as text and the links as pairs of ids; None if B changes a word."""
        tokens = [self.known[word] for word in words]
        if None in tokens:
            return None
        a, b = (np.frombuffer(b"".join(side), "<i4").astype(np.int64) for side in zip(*tokens))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        at = np.searchsorted(b_ends, a_ends)  # the last ends are equal, so every end of A has one of B from there on
        a_last = b_ends[at] == a_ends
        a_at, b_at = np.flatnonzero(a_last), at[a_last]
        b_last = np.zeros(len(b), bool)
        b_last[b_at] = True
        # Groups are written one after another, each side in turn.
        order = np.empty(len(a) + len(b), np.int64)
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        order[np.arange(len(a)) + np.r_[0, b_at + 1][a_group]] = a + len(self.a_sizes) * a_last
        order[np.arange(len(b)) + (a_at + 1)[b_group]] = b + 2 * len(self.a_sizes) + len(self.b_sizes) * b_last
        groups = self.spelt.take(pa.array(order))
        return len(a), len(b), memoryview(text_bytes(groups)[0]), a[a_at] << 32 | b[b_at]

    def align_all(self, texts: list[str]) -> list[tuple[int, int, str, np.ndarray] | None]:
        """Each text's numbers of tokens, digest of groups and links; None if it has no tokens."""
        split = [_BETWEEN_WORDS.split(" " + text) if text else [] for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        missing, size = [], 0
        for word in set().union(*split).difference(self.known):
            if word[-1].isspace():  # the end of a text, which nothing may follow
                self.learn([word])
                continue
            missing.append(word)
            size += len(word)
            if size > PART_CHARS:
                self.learn(missing)
                missing, size = [], 0
        if missing:
            self.learn(missing)
        found = []
        for words in split:
            parts = [self.align(words[at:at + PART_CHARS // 5]) for at in range(0, len(words), PART_CHARS // 5)]
            if not parts or None in parts:
                found.append(None)
                continue
            digest = hashlib.sha256()
            for part in parts[:-1]:
                digest.update(part[2])
            digest.update(parts[-1][2][:-1])
            found.append((sum(p[0] for p in parts), sum(p[1] for p in parts), digest.hexdigest(), np.concatenate([p[3] for p in parts])))
        return found


@lru_cache(maxsize=1)
def _worker_aligner(ranks: bytes, piece_model: bytes) -> Aligner:
    return Aligner(ranks, piece_model)


def _aligned(shared):
    """One row for each distinct text, and further rows for the links of long ones."""

    def align(batches):
        aligner = _worker_aligner(*shared.value)
        for batch in text_slices(batches):
            rows = []
            for digest, copies, found in zip(batch.column("digest").to_pylist(), batch.column("copies").to_pylist(), aligner.align_all(batch.column("text").to_pylist())):
                a, b, sha, links = found or (0, 0, "", np.empty(0, np.int64))
                rows.append((digest, copies, True, a, b, len(links), sha, links[:ROW_LINKS]))
                rows += [(digest, copies, False, 0, 0, 0, None, links[at:at + ROW_LINKS]) for at in range(ROW_LINKS, len(links), ROW_LINKS)]
            kinds = [pa.binary(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], [c.split()[0] for c in _ALIGNED.split(", ")])
        aligner.known = {}

    return align


def aligned_tokens(docs: DataFrame, ranks_path: str, piece_model_path: str) -> tuple[DataFrame, DataFrame]:
    """Each document's alignment measures, and the corpus-wide counts of linked token pairs.

    The byte-level tokenizer is given by a file of its tokens' ranks, in base 64. ``docs`` needs
    ``doc_id`` and ``text``; other columns are ignored. The first result has one row
    for each row of ``docs``: ``id, n_a, n_b`` (tokens), ``n_groups, n_links, n_best`` (links whose
    pair is the most frequent one of its B token, ties included), ``count_sum`` (the sum of the
    links' pair counts) and ``groups_sha256``, the digest of the groups' ids. The second has
    ``pair, count, best``, with the A id in the upper half of ``pair``. Null and empty texts, and
    texts that either tokenizer changes, have no tokens: zeros and an empty digest.
    """
    with open(ranks_path, "rb") as f, open(piece_model_path, "rb") as g:
        shared = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))
    digest = F.unhex(F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)).alias("digest")
    docs = keyed(docs)
    texts = docs.filter("text <> ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    aligned = saved(texts.select(digest, "copies", "text").mapInArrow(_aligned(shared), _ALIGNED), "aligned")

    links = aligned.select("digest", "copies", F.explode("links").alias("pair"))
    counts = saved(links.groupBy("pair").agg(F.sum("copies").alias("count")), "pair-counts")
    b_id = F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b_id")
    highest = counts.groupBy(b_id).agg(F.max("count").alias("highest"))
    pairs = saved(join_small(counts.withColumn("b_id", b_id), highest, "b_id", "inner", 16).select("pair", "count", (F.col("count") == F.col("highest")).alias("best")), "pairs")

    linked = join_small(links, pairs, "pair", "inner", row_bytes=32)
    linked = linked.groupBy("digest").agg(F.count_if("best").alias("n_best"), F.sum("count").alias("count_sum"))
    measures = aligned.filter("first").select("digest", "n_a", "n_b", "n_groups", "groups_sha256").join(linked, "digest", "left")
    found = docs.select("id", digest).join(measures, "digest", "left")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(name) for name, c in
               [("n_a", "n_a"), ("n_b", "n_b"), ("n_groups", "n_groups"), ("n_links", "n_groups"), ("n_best", "n_best"), ("count_sum", "count_sum")]]
    return found.select("id", *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")), pairs
