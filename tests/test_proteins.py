"""Whole proteins, region maps and forecasts, against plain versions on small made-up tables."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from foldscope.operators.planning import forecast_remaining_work
from foldscope.operators.proteins import map_protein_regions, merge_protein_fragments

from .rows import SEGMENT_SCHEMA, hits

CATALOGUE = "dataset string, id string, query string, chopping string, dom_plddt double, target string, cath string"
FILES = "dataset string, path string, content string"


def atom(number, conf="90.00"):
    return f"ATOM      1  CA  ALA A{number:>4}    " + " " * 30 + f"{conf:>6}"


def structure(length):
    return "\n".join(atom(i) for i in range(1, length + 1))


def test_domains_of_overlapping_fragments_count_once(spark):
    rng = random.Random(5)
    parts = {f"AF-{protein}-F{n}-model_v4": (protein, 200 * (n - 1), rng.choice([300, 450, 700])) for protein in "PQ" for n in range(1, 7)}
    parts |= {"AF-P-F2-model_v3": ("P", 200, 450), "AF-P-x-F2-model_v4": ("AF-P-x-F2-model_v4", 0, 80), "P": ("P", 0, 320)}
    catalogue = []
    for part, (_, _, length) in parts.items():
        for k in range(1, rng.randint(2, 8)):
            a = rng.randint(1, length - 40)
            chopping = rng.choice([f"{a}-{a + 20}", f"{a + 25}-{a + 39}_{a}-{a + 9}", None, "all of it"])
            catalogue.append(("d", part, f"{part}_merizo_{k}", chopping, rng.choice([None, 50.5, 75.25]), None, rng.choice([None, "1.10", "3.40"])))
    expected = defaultdict(list)
    for _, part, _, chopping, plddt, _, cath in catalogue:
        protein, before, length = parts[part]
        if chopping and chopping[0].isdigit():
            ends = [int(x) for piece in chopping.split("_") for x in piece.split("-")]
            middle = before + (min(ends) + max(ends)) / 2
            covering = [(abs(b + (1 + n) / 2 - middle), other) for other, (p, b, n) in parts.items() if p == protein and b + 1 <= middle <= b + n]
            if min(covering)[1] != part:
                continue
        expected[protein].append((plddt, cath))
    files = [("d", f"x/{part}.pdb", structure(length)) for part, (_, _, length) in parts.items()]
    files += [("d", "x/no-atoms.pdb", None), ("d", "x/never-searched.pdb", structure(5))]
    files, found = spark.createDataFrame(files, FILES), spark.createDataFrame(catalogue, CATALOGUE)
    segments = spark.createDataFrame([("d", 1, i, part, *[None] * 7) for i, part in enumerate([*parts, "no-atoms"])], SEGMENT_SCHEMA)
    got = {r["protein"]: r for r in merge_protein_fragments(files, segments, found).collect()}
    assert set(got) == {protein for protein, _, _ in parts.values()}
    assert sum(len(kept) for kept in expected.values()) < len(catalogue)
    for protein, row in got.items():
        kept = expected[protein]
        scores = [plddt for plddt, _ in kept if plddt is not None]
        counts = sorted(Counter(cath for _, cath in kept if cath).items())
        assert (row["n_parts"], row["n_domains"]) == (sum(p == protein for p, _, _ in parts.values()), len(kept))
        assert row["mean_plddt"] == (pytest.approx(sum(scores) / len(scores)) if scores else None)
        assert row["class_counts"] == "{" + ",".join(f'"{c}":{n}' for c, n in counts) + "}"


def test_regions_cover_every_record_in_order(spark):
    # Residue 7 is missing, 9 occurs twice, 12 has no confidence; the domains overlap at 5 and 6.
    numbers = [12, 1, 2, 3, 4, 5, 6, 8, 9, 9, 10, 11]
    files = [("d", "x/s.pdb", "\n".join(atom(n, "" if n == 12 else f"{n}.00") for n in numbers)), ("d", "x/bare.pdb", structure(3)), ("d", "x/none.pdb", "")]
    segments = spark.createDataFrame([("d", 1, 0, "s", *[None] * 6, "3-6_9-9,5-8")], SEGMENT_SCHEMA)
    found = hits(spark, [("s_merizo_2", "80", '{"cath":"1.10"}')], dataset="d")
    rows = map_protein_regions(spark.createDataFrame(files, FILES), segments, found).orderBy("id", "region_no").collect()
    assert [tuple(r)[1:] for r in rows] == [
        ("bare", 1, 1, 3, 3, None, None, 90.0),
        ("s", 1, 1, 2, 2, None, None, 1.5),
        ("s", 2, 3, 6, 4, "s_merizo_1", None, 4.5),
        ("s", 3, 8, 8, 1, "s_merizo_2", "1.10", 8.0),
        ("s", 4, 9, 9, 2, "s_merizo_1", None, 9.0),
        ("s", 5, 10, 12, 3, None, None, 10.5),
    ]


def test_forecast_follows_the_line_through_finished_runs(spark):
    start = dt.datetime(2026, 1, 1)
    lengths = {"a": 10, "b": 30, "c": 7, "e": 5}
    files = spark.createDataFrame([("one" if name != "e" else "two", f"{name}.pdb", structure(n)) for name, n in lengths.items()], FILES)
    schema = "run_id string, dataset string, host string, attempt int, exit_code int, started_at timestamp, finished_at timestamp, paths array<string>"

    def run(name, seconds, paths, code=0):
        return (name, "one", "h", 0, code, start, start + dt.timedelta(seconds=seconds), paths)

    rows = [run("1", 4.5, ["a.pdb"]), run("1", 4.5, ["a.pdb"]), run("2", 5.5, ["b.pdb"]), run("3", 99.0, ["c.pdb"], 1), run("4", 4.25, ["e.pdb"])]
    got = {r["dataset"]: tuple(r)[1:] for r in forecast_remaining_work(files, spark.createDataFrame(rows, schema)).collect()}
    assert got == {"one": (1, 7, pytest.approx(4 + 0.05 * 7)), "two": (0, 0, 0.0)}
    got = {r["dataset"]: tuple(r)[1:] for r in forecast_remaining_work(files, spark.createDataFrame(rows[:2], schema)).collect()}
    assert got == {"one": (2, 37, None), "two": (1, 5, None)}
