"""Whole runs from folders and resumed runs, on a few made-up structure files."""

import os
from foldscope.plans import folders
from foldscope.stats_file import read_stats_file

from .rows import  calls

RUNS = "run_id bigint, dataset string, host string, attempt int, paths array<string>, exit_code int, started_at timestamp, finished_at timestamp"


def put(folder, names):
    for name, text in names.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write(text)


def contents(folder):
    found = {}
    for base, _, names in os.walk(folder):
        for name in names:
            if not name.endswith(".crc"):
                with open(os.path.join(base, name), "rb") as f:
                    found[os.path.relpath(os.path.join(base, name), folder)] = f.read()
    return found


def test_a_folder_is_analysed_audited_and_stays_the_same(spark, scratch, fake):
    command, log = fake
    inputs, results = f"{scratch}/in", f"{scratch}/out"
    put(inputs, {"ecoli/a b.pdb": "ATOM", "ecoli/_u.pdb": "", "ecoli/bad.pdb": "POISON", "fly/x.pdb": "ATOM", "fly/notes.txt": "ATOM", "top.pdb": "ATOM"})
    tool = folders.tool_command(command, attempts=1)
    rows = {r["dataset"]: r for r in folders.run_and_audit_folders(spark, inputs, f"file://{results}", tool).collect()}
    assert {d: (r["n_inputs"], r["n_parsed"], r["missing_segment"], r["verdict"]) for d, r in rows.items()} == {
        "ecoli": (3, 2, 1, "failed"), "fly": (1, 1, 0, "complete")}
    first = contents(results)
    assert first["ecoli/missing_search.csv"] == b"id\nbad\n" and first["fly/missing_parsed.csv"] == b"id\n"
    assert first["fly/cath_summary.csv"] == b"cath_code,count\n1.10,1"
    assert {"ecoli/a b_search.tsv", "ecoli/_u_segment.tsv", "fly/x.parsed", "organism_stats.csv"} <= set(first)
    assert read_stats_file(spark, f"{results}/organism_stats.csv").count() == 2
    again = {r["dataset"]: r for r in folders.run_and_audit_folders(spark, inputs, results, tool).collect()}
    assert again == rows and contents(results) == first
    assert not any("notes" in call or "top" in call for call in calls(log))


def test_folders_without_inputs_give_no_rows(spark, scratch, fake):
    os.makedirs(f"{scratch}/in")
    os.makedirs(f"{scratch}/out")
    assert folders.audit_folders(spark, f"{scratch}/in", f"{scratch}/out").count() == 0
