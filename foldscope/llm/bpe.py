"""Byte-pair encoding and decoding of texts of any length, by tree concatenation.

A long text is cut into halves until the pieces are short, wherever the cuts fall. The pieces are
encoded independently and joined in pairs. A cut changes tokens near it only, so each join encodes
a window round its cut anew and grows it until the window's tokens agree with those of both sides
over a stretch of several tokens. Left tokens, window and right tokens then continue each other
exactly as if the text had never been cut. Pieces of very long texts are encoded by different
tasks.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from foldscope.llm.buffers import text_slices
from foldscope.llm.frames import keyed

#: Longest piece that is encoded at once, first half-width of a window, and tokens that must agree, in characters and tokens.
LEAF_CHARS, WINDOW_CHARS, AGREEING = 16384, 48, 4
#: Texts longer than this are encoded by several tasks.
TASK_CHARS = 1 << 16
#: Words whose tokens a Python worker remembers.
REMEMBERED = 200_000

_BEFORE_WORD = re.compile(r"(?= \S)")
_LONE_SPACE = re.compile(r" (?:\s|\Z)|\0")


class Encoder:
    """Encodes like ``tokenizer.encode(text, add_special_tokens=False)`` and remembers frequent words."""

    def __init__(self, tokenizer: Tokenizer, leaf: int = LEAF_CHARS):
        self.tokenizer, self.leaf = tokenizer, leaf
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        # Tokens that end a word have a suffix, or else those that begin one have a mark for its space.
        tokens = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
        self.edge_is_end = any(t.endswith("</w>") for t in tokens)
        self.at_edge = np.array([t.endswith("</w>") if self.edge_is_end else t.startswith("\u0120") for t in tokens])
        self.tokens = tokens

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers."""
        trees = [self._halves(text) for text in texts]
        words = [[_words(leaf) for leaf in leaves] for leaves in trees]
        self._learn(set().union(*(leaf for leaves in words for leaf in leaves)))
        ids = [[np.frombuffer(b"".join(map(self.recent.__getitem__, leaf)), "<u4") for leaf in leaves] for leaves in words]
        return [self.join(list(zip(leaves, parts))) for leaves, parts in zip(trees, ids)]

    def decode_all(self, ids: list[bytes]) -> list[str]:
        """The texts of packed ids, special tokens included."""
        ids = [np.frombuffer(i, "<u4").tolist() for i in ids]
        if self.tokenizer.decoder is None:  # tokens are then joined as they are
            return [" ".join(map(self.tokens.__getitem__, i)) for i in ids]
        return self.tokenizer.decode_batch(ids, skip_special_tokens=False)

    def _halves(self, text: str) -> list[str]:
        if len(text) <= self.leaf:
            return [text]
        middle = len(text) // 2
        return self._halves(text[:middle]) + self._halves(text[middle:])

    def forget(self) -> None:
        """Free the remembered words; workers live on between tasks, and other tasks need the memory."""
        self.recent, self.older = {}, {}

    def _learn(self, words: set[str]) -> None:
        """Make sure that ``recent`` has the ids of all words."""
        if len(self.recent) > REMEMBERED:
            self.recent, self.older = {}, self.recent
        recent, missing, marked = self.recent, set(), []
        for word in words.difference(recent):
            if (ids := self.older.get(word)) is not None:
                recent[word] = ids
            elif word[-1:] in (",", ".") and word[-2:-1].isalpha():  # the mark is a token of its own
                marked.append(word)
            else:
                missing.add(word)
        missing.update({word[:-1] for word in marked}.difference(recent), {",", "."}.difference(recent))
        plain = [word for word in missing if word[0:1] == " " and word[1:].isalpha()]
        recent.update(self._each(plain))
        rest = list(missing.difference(recent))
        for word, encoding in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            recent[word] = array("I", encoding.ids).tobytes()
        for word in marked:
            recent[word] = recent[word[:-1]] + recent[word[-1]]

    def _each(self, words: list[str]) -> dict[str, bytes]:
        """The ids of words of a space and letters, encoded as one text; none if their tokens can't be told apart."""
        if not words:
            return {}
        ids = np.array(self.tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)[0].ids, "<u4")
        cuts = np.flatnonzero(self.at_edge[ids]) + self.edge_is_end
        cuts = [0, *(cuts * 4).tolist()] if self.edge_is_end else [*(cuts * 4).tolist(), len(ids) * 4]
        data = ids.tobytes()
        return {word: data[a:b] for word, a, b in zip(words, cuts, cuts[1:])} if len(cuts) == len(words) + 1 else {}

    def join(self, parts: list[tuple[str, np.ndarray]]) -> np.ndarray:
        """The ids of successive pieces' whole text, given each piece's text and ids."""
        while len(parts) > 1:
            pairs = zip(parts[::2], parts[1::2])
            parts = [(a[0] + b[0], self._joined(*a, *b)) for a, b in pairs] + parts[len(parts) // 2 * 2:]
        return parts[0][1]

    def _joined(self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray) -> np.ndarray:
        size = WINDOW_CHARS
        while size < len(left) or size < len(right):
            tail, head = left[-size:], right[:size]
            window, tail_ids, head_ids = (np.array(self._plain(t), np.uint32) for t in (tail + head, tail, head))
            # The window and the tail begin alike, and the tail ends as the left side does. A stretch
            # of tokens that all three share lets the left side pass over into the window.
            begin = _alike(window, tail_ids)
            shared = begin - (len(tail_ids) - _alike(left_ids[::-1], tail_ids[::-1]))
            end = _alike(window[::-1], head_ids[::-1])
            also = end - (len(head_ids) - _alike(right_ids, head_ids))
            whole_left, whole_right = size >= len(left), size >= len(right)
            if (shared >= AGREEING or whole_left) and (also >= AGREEING or whole_right):
                first = 0 if whole_left else begin
                last = len(window) if whole_right else len(window) - end
                if first <= last:
                    before = left_ids[:0] if whole_left else left_ids[:len(left_ids) - len(tail_ids) + begin]
                    after = right_ids[:0] if whole_right else right_ids[len(head_ids) - end:]
                    return np.concatenate([before, window[first:last], after])
            size *= 2
        return np.array(self._plain(left + right), np.uint32)

    def _plain(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


def _alike(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items two sequences share."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def _words(text: str) -> list[str]:
    """Cuts a text before each space that a word follows; no token of either tokenizer kind spans such a cut."""
    if _LONE_SPACE.search(text):
        return _BEFORE_WORD.split(text)
    return text.replace(" ", "\0 ").split("\0")


@lru_cache(maxsize=2)
def worker_encoder(definition: str) -> Encoder:
    """This process's encoder for a tokenizer given as JSON, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return Encoder(tokenizer)


def _encoded(shared, with_text: bool):
    """Adds ``ids`` to batches; drops the text unless it is needed for joins."""

    def encode(batches):
        encoder = worker_encoder(shared.value)
        for batch in text_slices(batches):
            ids = encoder.encode_all(batch.column("text").to_pylist())
            ids = pa.array([i.astype("<u4", copy=False).tobytes() for i in ids], pa.binary())
            if with_text:
                batch = batch.set_column(batch.schema.get_field_index("text"), "text", batch.column("text").cast(pa.string()))
                yield batch.append_column("ids", ids)
            else:
                yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("id"), ids], ["key", "id", "ids"])
        encoder.forget()

    return encode


def encode_texts(docs: DataFrame, tokenizer_path: str, task_chars: int = TASK_CHARS) -> DataFrame:
    """``key, id, ids`` for ``key, id, text``: each text's ids as little-endian unsigned 32-bit integers."""
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    docs = docs.select("key", "id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.length("text")
    short = docs.filter(size <= task_chars).mapInArrow(_encoded(shared, False), "key long, id long, ids binary")
    pieces = docs.filter(size > task_chars).select("key", "id", "text", F.explode(F.sequence(F.lit(0), F.floor((size - 1) / task_chars).cast("int"))).alias("piece"))
    pieces = pieces.select("key", "id", "piece", F.substring("text", F.col("piece") * task_chars + 1, F.lit(task_chars)).alias("text"))
    pieces = pieces.repartition("key", "piece").mapInArrow(_encoded(shared, True), "key long, id long, piece int, text string, ids binary")

    def join(group: pa.Table) -> pa.Table:
        group = group.sort_by("piece")
        parts = [(t, np.frombuffer(i, "<u4")) for t, i in zip(group["text"].to_pylist(), group["ids"].to_pylist())]
        ids = worker_encoder(shared.value).join(parts).tobytes()
        return group.select(["key", "id"]).slice(0, 1).append_column("ids", pa.array([ids], pa.binary()))

    return short.union(pieces.groupBy("key").applyInArrow(join, "key long, id long, ids binary"))


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Adds ``decoded``, the text of ``ids`` as the tokenizer gives it back, special tokens included."""
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = encoded.sparkSession.sparkContext.broadcast(f.read())

    def decode(batches):
        encoder = worker_encoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                yield part.append_column("decoded", pa.array(encoder.decode_all(part.column("ids").to_pylist()), pa.string()))

    return encoded.select("key", "id", "ids").mapInArrow(decode, "key long, id long, ids binary, decoded string")


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``key, id, ids, decoded`` for each row of ``docs``, which needs ``doc_id`` and ``text``.

    A null text counts as an empty one, which has no ids. Rows that repeat an id are encoded each.
    Other columns are ignored.
    """
    return decode_ids(encode_texts(keyed(docs), tokenizer_path), tokenizer_path)
