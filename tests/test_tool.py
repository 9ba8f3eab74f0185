"""The batched tool runner: one call per good batch, isolation of bad files, clean scratch space."""

import os

from foldscope import tool as T

from .rows import calls, files

def test_a_good_batch_is_one_call(spark, fake):
    command, log = fake
    tagged = T.run_tool(files(spark, ["a.pdb", "b.pdb"]), command).cache()
    tagged.count()
    assert len(calls(log)) == 1
    assert sorted(r["query"] for r in T.tool_hits(tagged).collect()) == ["a_merizo_1", "b_merizo_1"]
    assert T.tool_hits(tagged).collect()[0]["metadata"] == '{"cath":"1.10"}'
    assert {r["status"] for r in T.tool_file_status(tagged).collect()} == {"ok"}


def test_names_that_share_characters_keep_separate_results(spark, fake):
    command, _ = fake
    tagged = T.run_tool(files(spark, ["1a.pdb", "1ab.pdb", "bad.pdb"], poison={"bad.pdb"}), command).cache()
    assert sorted(r["query"] for r in T.tool_hits(tagged).collect()) == ["1a_merizo_1", "1ab_merizo_1"]


def test_same_name_twice_never_shares_a_batch(spark, fake):
    command, log = fake
    rows = [("ecoli", "s3a://x/a/s.pdb", "ATOM"), ("ecoli", "s3a://x/b/s.pdb", "ATOM")]
    df = spark.createDataFrame(rows, "dataset string, path string, content string")
    T.run_tool(df, command).count()
    assert sorted(calls(log)) == ["s.pdb", "s.pdb"]


def test_scratch_folders_are_removed(spark, fake, tmp_path):
    command, _ = fake
    before = set(os.listdir("/tmp"))
    T.run_tool(files(spark, ["a.pdb", "p.pdb"], poison={"p.pdb"}), command).count()
    left = {d for d in set(os.listdir("/tmp")) - before if d.startswith("foldscope-tool-")}
    assert not left


def test_results_do_not_depend_on_batch_size(spark, fake):
    command, _ = fake
    names = [f"s{i}.pdb" for i in range(11)]
    tree = files(spark, names, poison={"s4.pdb"})
    seen = []
    for size in (1, 3, 8):
        tagged = T.run_tool(tree, command, batch_size=size, files_per_task=5).cache()
        hits = sorted((r["query"], r["dom_plddt"], r["metadata"]) for r in T.tool_hits(tagged).collect())
        status = sorted((r["path"], r["status"]) for r in T.tool_file_status(tagged).collect())
        seen.append((hits, status))
    assert seen[0] == seen[1] == seen[2]


def test_finished_batches_are_read_back_not_rerun(spark, fake, scratch):
    command, log = fake
    names = [f"r{i}.pdb" for i in range(10)]
    tree = files(spark, names, poison={"r2.pdb"})
    checkpoint = os.path.join(scratch, "batches")
    first = sorted(tuple(r) for r in T.run_tool(tree, command, checkpoint=checkpoint).drop("started_at", "finished_at").collect())
    calls_after_first = len(calls(log))
    second = sorted(tuple(r) for r in T.run_tool(tree, command, checkpoint=checkpoint).drop("started_at", "finished_at").collect())
    assert len(calls(log)) == calls_after_first
    assert first == second
    assert len([f for f in os.listdir(checkpoint) if f.endswith(".parquet")]) == 2


def test_batched_runner_does_not_retry_and_isolating_runner_does(spark, fake):
    command, log = fake
    tree = files(spark, ["a.pdb", "p.pdb"], poison={"p.pdb"})
    batched = {r["path"].rsplit("/", 1)[1]: r["status"] for r in T.tool_file_status(T.run_tool_batched(tree, command)).collect()}
    assert batched == {"a.pdb": "failed", "p.pdb": "failed"}
    isolating = {r["path"].rsplit("/", 1)[1]: r["status"] for r in T.tool_file_status(T.run_tool_isolating(tree, command)).collect()}
    assert isolating == {"a.pdb": "ok", "p.pdb": "failed"}


def test_operator_library_search_with_a_minimum_score(spark, small, scratch):
    from foldscope.operators.search import library_search
    from foldscope.tables import read_table

    domains = read_table(spark, small, "domain_embeddings")
    library = read_table(spark, small, "fold_library")
    all_best = library_search(domains, library, scratch, k=1)
    strong = library_search(domains, library, scratch + "/again", k=1, min_score=0.8)
    assert strong.count() == all_best.filter("score >= 0.8").count() < all_best.count()
