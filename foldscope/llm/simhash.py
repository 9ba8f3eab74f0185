"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two 64-bit fingerprints that differ in at most three bits differ in at most one bit of one of
their halves. Each fingerprint is therefore indexed under both halves, and looked up under every
half within one bit of its own. One of two halves that differ in a single bit has an odd number of
ones, so only odd halves need to be flipped. Where very many fingerprints share a half, they are told
apart by the quarters of their other half in the same way. Fingerprints that meet under a key are
verified over all 64 bits, and links that add nothing to their group are left out: a group of any
number of near copies yields one link less than it has members.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldscope.llm.buffers import text_slices
from foldscope.llm.components import components
from foldscope.llm.frames import join_small, keyed, saved
from foldscope.llm.spans import columns

#: The halves of a fingerprint guarantee that fingerprints this close meet.
MOST_BITS = 3

#: Halves that more fingerprints than this have in common are split by further bits.
COMMON = 1000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's shingles of words, repeats included; 0 without words.

    A-Z count as lower case, and words are what ASCII white space separates. A text of fewer words
    than a shingle is one shingle. A bit is set if more than half of the shingles' hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``key, id, fingerprint`` (a signed 64-bit integer) for each text in ``key, id, text``."""

    def fingerprints(batches):
        for batch in text_slices(batches):
            values = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("id"), pa.array(values.view(np.int64))], ["key", "id", "fingerprint"])

    return docs.select("key", "id", "text").mapInArrow(fingerprints, "key long, id long, fingerprint long")


def _spanning_links(values: np.ndarray, most_bits: int):
    """Pairs of positions that link distinct fingerprints to the same groups as all close pairs do."""
    left = np.arange(len(values))
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(values[left] ^ values[at]) <= most_bits
            found, left = left[near], left[~near]
            yield from ((at, other) for other in found)
            queue.extend(found)


def _verified(most_bits: int):
    def verify(batches):
        held: list[np.ndarray] = []  # fingerprints and keys of the half that the last batch ended with
        half = None
        for batch in batches:
            halves, value, key = columns(batch, "half", "fingerprint", "key")
            rows, links = np.stack([value, key]), []
            cuts = np.r_[0, np.flatnonzero(halves[1:] != halves[:-1]) + 1, len(halves)] if len(halves) else [0]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if held and halves[a] != half:
                    links += _links(held, most_bits)
                    held = []
                half = halves[a]
                held.append(rows[:, a:b])
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.array(links, np.int64).T], ["a", "b"])
        if held and (links := _links(held, most_bits)):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.array(links, np.int64).T], ["a", "b"])

    return verify


def _links(parts: list[np.ndarray], most_bits: int) -> list[tuple[int, int]]:
    if len(parts) == 1 and parts[0].shape[1] == 1:
        return []
    value, key = np.concatenate(parts, axis=1)
    return [(key[i], key[j]) for i, j in _spanning_links(value.view(np.uint64), most_bits)]


def near_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links ``a, b`` between keys that join distinct fingerprints of at most ``most_bits`` differing bits."""
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must be from 0 to {MOST_BITS}")
    upper, lower = F.shiftrightunsigned("fingerprint", 32), F.col("fingerprint").bitwiseAND(0xFFFFFFFF)
    sides = F.array(F.struct(upper.alias("half"), lower.alias("other")), F.struct((lower + (1 << 32)).alias("half"), upper.alias("other")))
    halves = prints.select("fingerprint", "key", F.inline(sides))
    common = halves.groupBy("half").count().filter(F.col("count") > COMMON)
    # Fingerprints of a common half also meet under all halves next to it.
    common = saved(common.select(F.explode(F.concat(F.array("half"), _flipped("half", 32))).alias("half")).distinct(), "common-halves")
    probes = halves.select("fingerprint", "key", "other", F.explode(_ball("half", 32)).alias("half"))
    probes = join_small(probes, common.withColumn("common", F.lit(True)), "half", "left", row_bytes=16)
    quarters = F.array(F.shiftrightunsigned("other", 16), F.col("other").bitwiseAND(0xFFFF) + (1 << 16))
    quarters = F.flatten(F.transform(quarters, lambda quarter: _ball(quarter, 16)))
    part = F.explode(F.when(F.col("common"), F.transform(quarters, lambda quarter: quarter + 1)).otherwise(F.array(F.lit(0).cast("long"))))
    probes = probes.select("fingerprint", "key", "half", part.alias("part"))
    probes = probes.select("fingerprint", "key", (F.col("half") * (1 << 18) + F.col("part")).alias("half"))
    return probes.repartition("half").sortWithinPartitions("half").mapInArrow(_verified(most_bits), "a long, b long")


def _flipped(value: Column | str, bits: int) -> Column:
    """All values that differ from ``value`` in one of its lowest ``bits`` bits."""
    value = F.col(value) if isinstance(value, str) else value
    return F.transform(F.array(*(F.lit(1 << bit).cast("long") for bit in range(bits))), lambda one: value.bitwiseXOR(one))


def _ball(value: Column | str, bits: int) -> Column:
    """Keys of a segment: two segments that differ in at most one of their ``bits`` bits share a key."""
    value = F.col(value) if isinstance(value, str) else value
    odd = F.bit_count(value.bitwiseAND((1 << bits) - 1)) % 2 == 1
    return F.when(odd, F.concat(F.array(value), _flipped(value, bits))).otherwise(F.array(value))


def near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """``key, id, fingerprint, component``: near-duplicate groups of all rows.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts whose fingerprints
    differ in at most ``most_bits`` bits are linked, and ``component`` is the smallest id that a
    row's links lead to, its own included. Null texts and texts without words share the
    fingerprint 0. Rows that repeat an id are linked like any others.
    """
    rows = saved(fingerprints(keyed(docs), shingle), "fingerprints")
    prints = saved(rows.groupBy("fingerprint").agg(F.min("key").alias("key"), F.min("id").alias("id")), "distinct-fingerprints")
    groups = components(near_links(prints, most_bits)).withColumnRenamed("node", "key")
    named = groups.join(prints.select(F.col("key").alias("component"), F.col("id").alias("smallest")), "component")
    named = prints.select("fingerprint", "key", "id").join(named, "key", "left")
    named = named.select("fingerprint", F.coalesce("smallest", "id").alias("component"), F.coalesce(F.col("component"), "key").alias("first_key"))
    return rows.join(named, "fingerprint").select("key", "id", "fingerprint", "component", "first_key")
