"""Cutting made-up solved structures into single chains."""

import os

from pyspark.sql import functions as F

from foldscope.operators.chains import protein_chains
from foldscope.plans.domains import split_chains


def atom(name, chain, residue, place=" ", kind="ATOM  "):
    return f"{kind}    1 {name}{place}ALA {chain}{residue:<5}".ljust(30) + "   1.000   2.000   3.000  1.00 20.00"


def test_first_model_alternates_insertions_and_case():
    text = "\r\n".join([
        "MODEL        1", atom(" N  ", "A", "  -1 "), atom(" CA ", "A", "  -1 "), atom(" CA ", "A", "  -1 ", "B"), atom(" CA ", "A", "  -1A"),
        atom(" CA ", "a", "   7 "), atom(" P  ", "R", "   1 "), atom(" CA ", " ", "   2 "), atom("ZN  ", "A", " 900 ", kind="HETATM"), "ATOM  cut off",
        "ENDMDL", atom(" CA ", "Z", "   1 "), "END",
    ])
    chains = protein_chains(text)
    assert [(letter, n) for letter, n, _ in chains] == [("A", 2), ("a", 1), (" ", 1)]
    lines = chains[0][2].split("\n")
    assert [line[12:16] + line[22:27] for line in lines[:-2]] == [" N     1 ", " CA    1 ", " CA    2 "] and lines[-2:] == ["END", ""]
    assert lines[2][27:] == atom(" CA ", "A", "  -1A")[27:]
    assert protein_chains("") == protein_chains("HEADER\n" + atom(" P  ", "R", "   1 ")) == []


def test_chains_are_written_under_distinct_names(spark, small, scratch):
    rows = split_chains(spark, small, scratch)
    names = [name.lower() for folder, _, files in os.walk(f"{scratch}/chains") for name in (os.path.join(folder, f) for f in files) if name.endswith(".pdb")]
    assert len(names) == len(set(names)) == rows.count() > 0
    every = spark.read.parquet(f"{small}/complex_files.parquet").select("path")
    without = spark.read.parquet(f"{scratch}/without_chains")
    assert without.select("path").union(rows.select("path").distinct()).exceptAll(every).isEmpty()
    assert without.count() + rows.select(F.count_distinct("path")).first()[0] == every.count()
