"""Fingerprints and near-duplicate groups, against brute-force versions."""

import random

import pytest
import xxhash

from foldscope.llm import simhash
from foldscope.llm.components import components


def smallest_reachable(nodes, linked):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            if group[a] != low or group[b] != low:
                group[a] = group[b] = low
                changed = True
    return group


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 200), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == smallest_reachable({n for link in links for n in link}, links)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_counts_bits_of_all_shingles():
    text = "One two  three two\tthree One two three é"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint("Two words") == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize(("most_bits", "common"), [(3, 1000), (1, 1000), (3, 2), (2, 20)])
def test_groups_of_close_fingerprints_equal_brute_force(spark, most_bits, common, monkeypatch):
    monkeypatch.setattr(simhash, "COMMON", common)
    rng = random.Random(most_bits)
    values = [rng.getrandbits(64) for _ in range(40)]
    values += [values[0] ^ rng.getrandbits(32) for _ in range(40)] + [values[1] ^ rng.getrandbits(32) << 32 for _ in range(40)]
    for _ in range(260):
        value = rng.choice(values)
        for _ in range(rng.randint(0, 5)):
            value ^= 1 << rng.randrange(64)
        values.append(value)
    values = list(dict.fromkeys(values))
    signed = [(v - (1 << 64) if v >> 63 else v, i) for i, v in enumerate(values)]
    links = simhash.near_links(spark.createDataFrame(signed, "fingerprint long, key long"), most_bits).distinct()
    got = {r.node: r.component for r in components(links).collect()}
    close = [(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= most_bits]
    assert {i: got.get(i, i) for i in range(len(values))} == smallest_reachable(range(len(values)), close)


def test_near_duplicates_of_odd_rows(spark):
    text = "a text that was made up for this test and is repeated with another case"
    rows = [(5, text), (3, text.upper()), (9, None), (8, ""), (2, "something else"), (5, text), (None, "nothing like the others")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component int")
    got = sorted(((r.id or 0, r.component or 0) for r in simhash.near_duplicates(docs).collect()))
    assert got == [(0, 0), (2, 2), (3, 3), (5, 3), (5, 3), (8, 8), (9, 8)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
