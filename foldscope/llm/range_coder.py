"""A range coder for token ids that mixes predictions of order 0 to 2.

Ids are coded in blocks. Each block starts from an empty model, has a checksum and can be decoded
alone, and NumPy codes all blocks of a group in step, one id of each at a time. For every id the
two previous ids, and the previous one, each predict an id; the frequencies of the group's ids
stand behind them. How much of the code range each of the three gets is learnt while coding, for
each combination of how often the two predictions have held.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Ids in a block, and slots of a block's two tables of predictions.
BLOCK, SLOTS = 4096, 4096
#: The code range is dealt out in 256 shares, and the share of order 0 in 2**20 parts.
SHARES, PARTS_BITS = 256, 20
_U = np.uint64
_WORD, _MASK = _U(32), _U(0xFFFFFFFF)


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and how many of the ``2**PARTS_BITS`` parts each gets, at least one."""
    known, counts = np.unique(ids, return_counts=True)
    free = (1 << PARTS_BITS) - len(known)
    if free < 0:
        raise ValueError(f"more than {1 << PARTS_BITS} distinct ids")
    parts = 1 + (counts * (free / max(1, counts.sum()))).astype(np.int64)
    parts[np.argmax(parts)] += (1 << PARTS_BITS) - parts.sum()
    return known.astype(np.uint32), parts.astype(np.uint32)


class _Model:
    """The predictions of many blocks, each in a row of its own."""

    def __init__(self, rows: int):
        self.tables = [np.zeros(rows * SLOTS, np.int64) for _ in range(2)]  # predicted id * 4 + how often it held
        self.base = np.arange(rows) * SLOTS
        held = np.arange(16)
        # Learnt chances of the predictions of order 2 and 1, in 1/65536, by how often either held.
        self.chances = [np.tile(np.array([500, 24000, 40000, 52000])[held >> 2], rows), np.tile(np.array([500, 12000, 24000, 32000])[held & 3] * (4 - (held >> 2)) // 5, rows)]
        self.states = np.arange(rows) * 16
        self.last = self.before = np.zeros(rows, np.int64)

    def predict(self) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Predicted ids of order 2 and 1, and the shares of their codes."""
        two = ((self.last * 40503 + self.before * 30011) >> 3) & (SLOTS - 1)
        one = (self.last * 40503 >> 4) & (SLOTS - 1)
        self.at = [self.base + two, self.base + one]
        self.seen = [table[at] for table, at in zip(self.tables, self.at)]
        self.state = self.states + ((self.seen[0] & 3) << 2) + (self.seen[1] & 3)
        self.chance = [chances[self.state] for chances in self.chances]
        first = 1 + (self.chance[0] * (SHARES - 3) >> 16)
        second = 1 + (self.chance[1] * (SHARES - 2 - first) >> 16)
        return [seen >> 2 for seen in self.seen], [first, second]

    def learn(self, ids: np.ndarray, hits: list[np.ndarray]) -> None:
        """Take in the ids that came, and which prediction coded them."""
        for chances, chance, hit in zip(self.chances, self.chance, hits):
            chances[self.state] = chance + (((hit * 65535) - chance) >> 5)
        for table, at, seen in zip(self.tables, self.at, self.seen):
            held = seen & 3
            right = (seen >> 2) == ids
            table[at] = np.where(right, seen + (held < 3), np.where(held > 0, seen - 1, ids << 2))
        self.before, self.last = self.last, ids


def encode(ids: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], list[tuple[int, int, bytes]]]:
    """The frequencies of a group of ids, and per block its size, checksum and code."""
    ids = np.ascontiguousarray(ids, "<u4")
    if len(ids) == 0:
        return (ids, ids), []
    known, parts = frequencies(ids)
    rows = -(-len(ids) // BLOCK)
    size = min(len(ids), BLOCK)
    padded = np.full(rows * size, ids[-1], np.int64)
    padded[:len(ids)] = ids
    padded = np.ascontiguousarray(padded.reshape(rows, size).T)  # ids that are coded together lie together
    numbers = np.searchsorted(known, padded)
    begin = (np.cumsum(parts) - parts).astype(np.int64)
    model = _Model(rows)
    low, width = np.zeros(rows, _U), np.full(rows, _U(0xFFFFFFFFFFFFFFFF))
    out, filled = np.zeros((rows, size + 4), np.uint32), np.zeros(rows, np.int64)
    for i in range(size):
        now, number = padded[i], numbers[i]
        predicted, (first, second) = model.predict()
        two = predicted[0] == now
        one = (predicted[1] == now) & ~two
        rest = SHARES - first - second
        start = np.where(two, 0, np.where(one, first << PARTS_BITS, ((first + second) << PARTS_BITS) + rest * begin[number]))
        share = np.where(two, first << PARTS_BITS, np.where(one, second << PARTS_BITS, rest * parts[number].astype(np.int64)))
        step = width >> _U(PARTS_BITS + 8)
        low += step * start.astype(_U)
        width = step * share.astype(_U)
        full = np.flatnonzero(width <= _MASK)
        if len(full):
            at, room = low[full], width[full]
            # If the range straddles a word's end, only the part before it is used.
            edge = (at & _MASK) + room > _MASK
            room[edge] = _MASK - (at[edge] & _MASK)
            out[full, filled[full]] = at >> _WORD
            filled[full] += 1
            low[full], width[full] = at << _WORD, np.maximum(room, _U(1)) << _WORD
        model.learn(now, [two, one])
    for word in (low >> _WORD, low & _MASK):
        out[np.arange(rows), filled] = word
        filled += 1
    sizes = np.minimum(size, len(ids) - np.arange(rows) * size)
    return (known, parts), [(int(n), zlib.crc32(ids[r * size:r * size + n]), out[r, :filled[r]].astype("<u4").tobytes()) for r, n in enumerate(sizes)]


def decode(known: np.ndarray, parts: np.ndarray, blocks: list[tuple[int, int, bytes]]) -> np.ndarray:
    """The ids of any blocks of a group; raises ValueError if one doesn't match its checksum."""
    if not blocks:
        return np.empty(0, "<u4")
    rows, size = len(blocks), max(n for n, _, _ in blocks)
    words = np.zeros((rows, max(len(code) for _, _, code in blocks) // 4 + 4), _U)
    for row, (_, _, code) in enumerate(blocks):
        words[row, :len(code) // 4] = np.frombuffer(code, "<u4")
    begin = (np.cumsum(parts) - parts).astype(np.int64)
    number_of = np.repeat(np.arange(len(known), dtype=np.int32), parts)
    values = known.astype(np.int64)
    model = _Model(rows)
    low, width = np.zeros(rows, _U), np.full(rows, _U(0xFFFFFFFFFFFFFFFF))
    code, read = (words[:, 0] << _WORD) | words[:, 1], np.full(rows, 2)
    ids = np.zeros((size, rows), "<u4")
    for i in range(size):
        predicted, (first, second) = model.predict()
        rest = SHARES - first - second
        step = width >> _U(PARTS_BITS + 8)
        point = np.minimum((code - low) // step, _U((SHARES << PARTS_BITS) - 1)).astype(np.int64)
        two = point < first << PARTS_BITS
        before = (first + second) << PARTS_BITS
        one = (point < before) & ~two
        number = number_of[np.maximum(point - before, 0) // rest]
        now = np.where(two, predicted[0], np.where(one, predicted[1], values[number]))
        start = np.where(two, 0, np.where(one, first << PARTS_BITS, before + rest * begin[number]))
        share = np.where(two, first << PARTS_BITS, np.where(one, second << PARTS_BITS, rest * parts[number].astype(np.int64)))
        low += step * start.astype(_U)
        width = step * share.astype(_U)
        full = np.flatnonzero(width <= _MASK)
        if len(full):
            at, room = low[full], width[full]
            edge = (at & _MASK) + room > _MASK
            room[edge] = _MASK - (at[edge] & _MASK)
            code[full] = (code[full] << _WORD) | words[full, np.minimum(read[full], words.shape[1] - 1)]
            read[full] += 1
            low[full], width[full] = at << _WORD, np.maximum(room, _U(1)) << _WORD
        model.learn(now, [two, one])
        ids[i] = now
    parts_of = [np.ascontiguousarray(ids[:n, row]) for row, (n, _, _) in enumerate(blocks)]
    for row, (part, (_, checksum, _)) in enumerate(zip(parts_of, blocks)):
        if zlib.crc32(part) != checksum:
            raise ValueError(f"block {row} is damaged")
    return np.concatenate(parts_of)
