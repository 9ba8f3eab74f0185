"""Readers: whole files, tool TSVs by header and as cells, the stats CSV and tar archives."""

import gzip
import io
import os
import tarfile

import pytest
from pyspark.sql import functions as F

from foldscope.operators import hits as H
from foldscope.sources.archives import ingest_archives
from foldscope.sources.files import list_files, read_result_tsv, read_stats_table, read_tsv_cells, scan_whole_files

from .rows import cath, hits


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(text)


def test_whole_files_keep_exact_names_and_text(spark, scratch):
    write(scratch, "b c.pdb", "ATOM 1\r\nEND")
    write(scratch, "a+b%20.pdb", "ATOM 2\n")
    write(scratch, "notes.txt", "x")
    write(scratch, "_h.pdb", "ATOM 3\n")
    write(scratch, "empty.pdb", "")
    write(os.path.join(scratch, "sub"), "d.pdb", "ATOM 4\n")
    got = {r["path"].rsplit("/", 1)[1]: r["content"] for r in scan_whole_files(spark, scratch).collect()}
    assert got == {"b c.pdb": "ATOM 1\r\nEND", "a+b%20.pdb": "ATOM 2\n", "_h.pdb": "ATOM 3\n", "empty.pdb": "", "d.pdb": "ATOM 4\n"}
    names = {r["path"].rsplit("/", 1)[1] for r in list_files(spark, scratch).collect()}
    assert names == {"b c.pdb", "a+b%20.pdb", "notes.txt", "_h.pdb", "empty.pdb", "d.pdb"}


def test_tsv_by_header_keeps_text_and_unknown_columns(spark, scratch):
    # Cells made up for the test: a quoted JSON cell, a padded number and an extra column.
    write(scratch, "1_search.tsv", 'query\tdom_plddt\tmetadata\textra\nq_merizo_1\t1.50\t"{""cath"":""1.10""}"\t007\n')
    df = read_result_tsv(spark, f"{scratch}/1_search.tsv")
    row = df.collect()[0]
    assert (row["query"], row["dom_plddt"], row["metadata"], row["extra"]) == ("q_merizo_1", "1.50", '{"cath":"1.10"}', "007")
    assert read_result_tsv(spark, f"{scratch}/missing_search.tsv").count() == 0


def test_tsv_cells_keep_positions_and_quoted_breaks(spark, scratch):
    write(scratch, "7_segment.tsv", 'filename\tresult\nx\t"1-5\n6-9"\ny\t\n')
    rows = sorted(read_tsv_cells(spark, scratch, "*_segment.tsv").collect(), key=lambda r: r["row_no"])
    assert [(r["row_no"], r["cells"]) for r in rows] == [(0, ["x", "1-5\n6-9"]), (1, ["y", ""])]


def test_stats_table_absent_means_empty(spark, scratch):
    assert read_stats_table(spark, f"{scratch}/none.csv").count() == 0
    write(scratch, "stats.csv", "organism,mean plddt,plddt std\necoli,90.0,0.0\nmouse,,\n")
    got = sorted(tuple(r) for r in read_stats_table(spark, f"{scratch}/stats.csv").collect())
    assert got == [("ecoli", 90.0, 0.0), ("mouse", None, None)]


def make_tar(path, members):
    with tarfile.open(path, "w") as tar:
        for name, data in members:
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))


def test_archives_keep_gzipped_structures_only(spark, scratch):
    archive = os.path.join(scratch, "ecoli.tar")
    make_tar(archive, [("top/a.pdb.gz", gzip.compress(b"ATOM a")), ("top/a.pdb", b"ATOM a"),
                       ("top/_b c.pdb.gz", gzip.compress(b"")), ("top/readme.txt.gz", gzip.compress(b"x"))])
    listing = spark.createDataFrame([("ecoli", archive)], "dataset string, archive string")
    got = sorted(tuple(r) for r in ingest_archives(listing).collect())
    assert got == [("ecoli", "s3a://ecoli-structures/_b c.pdb", ""), ("ecoli", "s3a://ecoli-structures/a.pdb", "ATOM a")]


def test_a_corrupt_member_fails_the_job(spark, scratch):
    archive = os.path.join(scratch, "bad.tar")
    make_tar(archive, [("top/x.pdb.gz", b"not gzip")])
    listing = spark.createDataFrame([("ecoli", archive)], "dataset string, archive string")
    with pytest.raises(Exception):
        ingest_archives(listing).collect()


def test_strict_class_mode_fails_on_bad_metadata(spark):
    good = hits(spark, [("a_merizo_1", "90", cath("x"))])
    assert [r["cath"] for r in H.require_class(good).collect()] == ["x"]
    bad = hits(spark, [("a_merizo_1", "90", "{bad")])
    with pytest.raises(Exception, match="without a usable class"):
        H.require_class(bad).collect()


def test_required_tsv_columns_are_checked(spark, scratch):
    write(scratch, "2_search.tsv", "query\tdom_plddt\nq\t1\n")
    assert read_result_tsv(spark, f"{scratch}/2_search.tsv", required=("query",)).count() == 1
    with pytest.raises(ValueError, match="metadata"):
        read_result_tsv(spark, f"{scratch}/2_search.tsv", required=("query", "metadata"))
    assert read_result_tsv(spark, f"{scratch}/none.tsv", required=("query",)).columns == ["query", "source_file"]


def test_classify_files_by_suffix_not_characters(spark):
    from foldscope.operators.audit import classify_files

    listing = spark.createDataFrame([(p,) for p in ["out/1a.parsed", "out/1ab_search.tsv", "out/x_segment.tsv", "out/x.log", "out/in/y.pdb"]], "path string")
    got = sorted((r["path"], r["kind"], r["id"]) for r in classify_files(listing, "out").collect())
    assert got == [("out/1a.parsed", "parsed", "1a"), ("out/1ab_search.tsv", "search", "1ab"), ("out/in/y.pdb", "input", "in/y"),
                   ("out/x_segment.tsv", "segment", "x")]


def test_files_under_a_hidden_folder_come_once(spark, scratch):
    root = os.path.join(scratch, "_in", ".x")
    write(root, "a.pdb", "ATOM")
    write(os.path.join(root, "_sub"), "b.pdb", "ATOM")
    for uri in (root, f"file:{root}", f"file://{root}/"):
        assert sorted(r["path"].rsplit("/", 1)[1] for r in scan_whole_files(spark, uri).collect()) == ["a.pdb", "b.pdb"]


def test_tsv_files_are_matched_by_header_and_missing_ones_skipped(spark, scratch):
    write(scratch, "1.tsv", "query\tconf\nq1\t0.5\n")
    write(scratch, "2.tsv", "conf\tquery\n0.7\tq2\n")
    rows = read_result_tsv(spark, [f"{scratch}/{n}.tsv" for n in (1, 2, 3)], required=("query",)).collect()
    assert sorted((r["query"], r["conf"]) for r in rows) == [("q1", "0.5"), ("q2", "0.7")]
    with pytest.raises(ValueError):
        read_result_tsv(spark, [f"{scratch}/1.tsv"], required=("target",))


def test_archives_are_read_by_a_task_each(spark, scratch):
    for i in range(8):
        make_tar(f"{scratch}/{i}.tar", [(f"{i}.pdb.gz", gzip.compress(b"ATOM"))])
    listing = spark.createDataFrame([("d", f"file:{scratch}/{i}.tar") for i in range(8)], "dataset string, archive string")
    assert ingest_archives(listing).select(F.spark_partition_id()).distinct().count() > 1


def test_tsv_folders_and_wildcards(spark, scratch):
    for i in range(12):
        write(scratch, f"{i}.tsv", f'query\t"odd\tname"\textra{i % 2}\n{i}\tx\ty\n')
    write(scratch, "_hidden.tsv", "other\n1\n")
    write(scratch, "empty.tsv", "")
    for paths in (scratch, f"file:{scratch}/", f"{scratch}/[0-9]*.tsv", [f"{scratch}/{i}.tsv" for i in range(12)]):
        df = read_result_tsv(spark, paths)
        assert set(df.columns) == {"query", "odd\tname", "extra0", "extra1", "source_file"}
        assert sorted((int(r["query"]), r["extra0"], r["extra1"]) for r in df.collect()) == [(i, *((None, "y") if i % 2 else ("y", None))) for i in range(12)]
