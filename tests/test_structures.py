"""Atom records, domain ranges and domain confidence, checked against plain-Python parsing."""

from pyspark.sql import functions as F

from foldscope.operators import audit as A
from foldscope.operators import structures as S
from foldscope.tables import read_table

from .rows import SEGMENT_SCHEMA


def atom(serial, name, res, conf):
    return f"ATOM  {serial:5d} {name:<4} ALA A{res:4d}       0.000   0.000   0.000  1.00{conf}           C"


def structure(spark, rows):
    return spark.createDataFrame(rows, "dataset string, path string, content string")


def test_only_alpha_carbon_records_are_parsed(spark):
    lines = [
        "HEADER    made up for the test",
        atom(1, " N", 1, " 50.00"),
        atom(2, " CA", 1, " 61.25"),
        atom(3, " CA", 2, "      "),
        atom(4, " CA", 3, " 70.00")[:62],
        "HETATM    5  CA  HOH A   4       0.000   0.000   0.000  1.00 99.00           C",
        atom(6, " CA", 5, " 80.50") + "\r",
        "TER",
        "END",
    ]
    df = structure(spark, [("ecoli", "s3a://ecoli-structures/x.pdb", "\n".join(lines))])
    got = [(r["residue"], r["res_name"], r["confidence"]) for r in S.parse_atom_records(df).orderBy("residue").collect()]
    assert got == [(1, "ALA", 61.25), (2, "ALA", None), (3, "ALA", None), (5, "ALA", 80.5)]


def test_domain_ranges_keep_order_and_reject_bad_results(spark):
    seg = spark.createDataFrame(
        [("e", 1, 0, "x", "", "", "", "2", "", "", "1-2_6-7,3-5"), ("e", 1, 1, "y", "", "", "", "1", "", "", "1-a"),
         ("e", 1, 2, "z", "", "", "", "0", "", "", "  "), ("e", 2, 0, "x", "", "", "", "9", "", "", "8-9")],
        SEGMENT_SCHEMA,
    )
    got = sorted((r["query"], r["domain_no"], r["range_no"], r["start_res"], r["end_res"]) for r in S.parse_domain_ranges(seg).collect())
    assert got == [("x_merizo_1", 1, 1, 1, 2), ("x_merizo_1", 1, 2, 6, 7), ("x_merizo_2", 2, 1, 3, 5)]


def test_discontinuous_domain_confidence(spark):
    lines = [atom(i, " CA", i, f"{10.0 * i:6.2f}") for i in range(1, 9)]
    files = structure(spark, [("e", "s3a://e-structures/x.pdb", "\n".join(lines))])
    seg = spark.createDataFrame([("e", 1, 0, "x", "", "", "", "2", "", "", "1-2_6-7,3-5,20-30")], SEGMENT_SCHEMA)
    got = {r["query"]: (r["n_residues"], r["dom_plddt"]) for r in S.domain_confidence(files, seg).collect()}
    assert got["x_merizo_1"] == (4, (10 + 20 + 60 + 70) / 4)
    assert got["x_merizo_2"] == (3, 40.0)
    assert got["x_merizo_3"] == (0, None)


def _python_ca(text):
    out = {}
    for line in text.split("\n"):
        line = line[:-1] if line.endswith("\r") else line
        if line.startswith("ATOM") and line[12:16] == " CA " and line[22:26].strip().lstrip("-").isdigit():
            conf = line[60:66].strip()
            ok = len(line) >= 66 and conf.replace(".", "", 1).lstrip("+-").isdigit()
            out.setdefault(int(line[22:26]), []).append(float(conf) if ok else None)
    return out


def test_domain_confidence_matches_plain_python(spark, small):
    files = read_table(spark, small, "structure_files")
    segs = read_table(spark, small, "segment_rows")
    got = {(r["dataset"], r["query"]): (r["n_residues"], r["dom_plddt"]) for r in S.domain_confidence(files, segs).collect()}
    texts = {(r["dataset"], r["path"].rsplit("/", 1)[1][:-4]): r["content"] for r in files.filter(F.col("path").endswith(".pdb")).collect()}
    first = {}
    for r in sorted(segs.collect(), key=lambda r: (r["batch_id"], r["row_no"])):
        first.setdefault((r["dataset"], r["filename"]), r["result"])
    expected = {}
    for (dataset, name), result in first.items():
        if (dataset, name) not in texts or not (result or "").strip():
            continue
        ca = _python_ca(texts[(dataset, name)])
        for k, dom in enumerate(result.strip().split(","), 1):
            covered = set()
            for part in dom.split("_"):
                lo, hi = map(int, part.split("-"))
                covered |= set(range(lo, hi + 1))
            values = [v for r in covered for v in ca.get(r, []) if v is not None]
            expected[(dataset, f"{name}_merizo_{k}")] = (len(values), sum(values) / len(values) if values else None)
    assert got.keys() == expected.keys()
    for key, (n, mean) in expected.items():
        assert got[key][0] == n
        assert (got[key][1] is None and mean is None) or abs(got[key][1] - mean) < 1e-9


def test_file_checks_report_each_problem(spark):
    good = "\n".join([atom(1, " CA", 1, " 50.00"), "END"])
    rows = [
        ("e", "s3a://e-structures/notes.txt", "x"),
        ("e", "s3a://e-structures/empty.pdb", ""),
        ("e", "s3a://e-structures/cut.pdb", atom(1, " CA", 1, " 50.00")[:63]),
        ("e", "s3a://e-structures/crlf.pdb", good.replace("\n", "\r\n")),
        ("e", "s3a://e-structures/none.pdb", "HEADER\nEND"),
        ("e", "s3a://e-structures/ok.pdb", good),
    ]
    got = sorted((r["path"].rsplit("/", 1)[1], r["problem"]) for r in A.structure_file_checks(structure(spark, rows)).collect())
    assert got == [("crlf.pdb", "crlf"), ("cut.pdb", "bad_confidence"), ("cut.pdb", "truncated"), ("empty.pdb", "empty"),
                   ("none.pdb", "no_atoms"), ("notes.txt", "not_pdb")]


def test_validation_accepts_structures_and_counts_residues(spark):
    rows = [("e", "s3a://e-structures/a.pdb", "\n".join([atom(1, " CA", 1, " 5.00"), atom(2, " CA", 1, " 5.00"), atom(3, " CA", 2, " 5.00")])),
            ("e", "s3a://e-structures/_b c.pdb", "HEADER"), ("e", "s3a://e-structures/c.PDB", "x")]
    got = {r["path"].rsplit("/", 1)[1]: (r["accepted"], r["reason"], r["n_residues"]) for r in S.validate_structure_files(structure(spark, rows)).collect()}
    assert got == {"a.pdb": (True, None, 2), "_b c.pdb": (False, "no_atoms", 0), "c.PDB": (False, "not_pdb", None)}
