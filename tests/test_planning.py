"""Plans of partitions and batches, hypergeometric tails and contacts, against their definitions."""

import random
import tracemalloc
from collections import defaultdict
from fractions import Fraction
from math import comb

import numpy as np
import pyarrow as pa
import pytest

from foldscope.operators.contacts import _checked, contacts
from foldscope.operators.enrichment import upper_tail
from foldscope.operators.planning import plan_run_partitions


def atoms(n):
    return "\n".join(f"ATOM  {i + 1:>5}  CA  ALA A{i % 9000 + 1:>4}    " for i in range(n))


def loads(rows, key):
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r["work"])
    return groups


def test_plans_are_balanced_complete_and_repeatable(spark):
    rng = random.Random(2)
    rows = [("one", "s3a://x/only.pdb", atoms(3)), ("none", "s3a://x/readme.txt", atoms(3)), ("nulls", "s3a://x/null.pdb", None)]
    rows += [("big", f"s3a://x/{i}.pdb", atoms(rng.choice([0, 5, 5, 40, rng.randint(1, 400)]))) for i in range(437)]
    files = spark.createDataFrame(rows, "dataset string, path string, content string")
    plan = plan_run_partitions(files).collect()
    assert sorted(r["path"] for r in plan) == sorted(p for _, p, _ in rows if p.endswith(".pdb"))
    assert {tuple(r) for r in plan} == {tuple(r) for r in plan_run_partitions(files.repartition(7)).collect()}
    partitions = loads(plan, lambda r: (r["dataset"], r["partition"]))
    assert {p for d, p in partitions if d == "big"} == set(range(5))
    big = [work for (dataset, _), work in partitions.items() if dataset == "big"]
    assert max(map(len, big)) <= 99
    assert max(map(sum, big)) <= sum(map(sum, big)) / 5 + max(map(max, big))
    batches = loads(plan, lambda r: (r["dataset"], r["partition"], r["batch"]))
    for (dataset, partition), work in partitions.items():
        inside = [w for (d, p, _), w in batches.items() if (d, p) == (dataset, partition)]
        assert {b for d, p, b in batches if (d, p) == (dataset, partition)} == set(range(-(-len(work) // 8)))
        assert max(map(len, inside)) <= 8 and max(map(sum, inside)) <= sum(work) / len(inside) + max(work)


def exact_tail(x, k, n, m):
    return float(Fraction(sum(comb(k, i) * comb(m - k, n - i) for i in range(x, min(k, n) + 1)), comb(m, n)))


@pytest.mark.parametrize("largest", [12, 60, 3000])
def test_upper_tails_equal_exact_fractions(largest):
    rng = random.Random(largest)
    cases = []
    while len(cases) < 300:
        m = rng.randint(1, largest)
        k, n = rng.randint(1, m), rng.randint(1, m)
        cases.append((rng.randint(max(0, n + k - m), min(n, k)), k, n, m))
    got = upper_tail(*np.array(cases).T)
    for case, p in zip(cases, got):
        assert p == pytest.approx(exact_tail(*case), rel=1e-9, abs=1e-13), case


def test_contacts_equal_all_pairs():
    rng = np.random.default_rng(4)
    for n in (0, 1, 2, 300):
        place = rng.integers(-30_000_000, 30_000_000, (n, 3)) // 1000 * 1000
        if n > 2:
            place[1] = place[0] + [8_000_000, 0, 0]  # exactly 8 apart: no contact
            place[3] = place[2] = place[7]
        number = rng.integers(-5, 200, n)
        found = {tuple(sorted(pair)) for pair in contacts(number, place).tolist()}
        expected = {(i, j) for i in range(n) for j in range(i + 1, n) if abs(int(number[i] - number[j])) > 3 and ((place[i] - place[j]) ** 2).sum() < 64 * 10**12}
        assert found == expected and len(contacts(number, place)) == len(expected)


def test_residues_of_many_proteins_take_little_memory():
    residue = {"number": 7, "x": 1_000_000, "y": -2_000_000, "z": 3_000_000}
    residues = pa.array([[residue | {"number": 9 * i} for i in range(300)]] * 300 + [None, []])
    domains = pa.array([[{"query": "d1", "ranges": [{"start_res": 0, "end_res": 9}]}]] * 302)
    batch = pa.RecordBatch.from_arrays([pa.array(["x"] * 302), residues, domains], ["dataset", "residues", "domains"])
    tracemalloc.start()
    found, = _checked(1.0, 3)([batch])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.column("n_residues").to_pylist() == [2] * 300 + [0, 0]
    assert found.column("inner_contacts").to_pylist() == [1] * 300 + [0, 0]
    assert found.column("outer_contacts").to_pylist() == [2 * 298] * 300 + [0, 0]
    assert peak < 30_000_000
