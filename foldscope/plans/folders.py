"""Running the analysis from folders: structure files in, result files out, and an audit of both.

Input files lie at ``<inputs>/<dataset>/<name>``, results at ``<results>/<dataset>/<key>``, both
local or in any store that Spark reaches. Next to the results of its structures a dataset has one
class summary and three lists of the structures that lack an output. The shared stats file covers
all datasets. Running the job again over the same folders leaves the same files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldscope.operators import audit as A
from foldscope.operators import hits as H
from foldscope.operators import render as R
from foldscope.operators import runlog as L
from foldscope.operators import stats as S
from foldscope.plans.analysis import ToolOutput, checkpoint_tool_output, fresh_tool_output
from foldscope.session import work_dir
from foldscope.sinks.files import write_keyed_files, write_line_files
from foldscope.sources.files import list_files, read_files
from foldscope.stats_file import update_stats_file
from foldscope.storage import locate
from foldscope.tables import read_table

#: Names beside the results: the classes of a dataset, what it lacks, and the stats of all datasets.
SUMMARY, MISSING, STATS = "cath_summary.csv", "missing_{kind}.csv", "organism_stats.csv"

Tool = Callable[[DataFrame, str], ToolOutput]


def tool_command(command: list[str], **options) -> Tool:
    """A tool for the jobs below that runs ``command`` (see ``foldscope.tool``)."""
    return lambda files, folder: fresh_tool_output(files, command, folder, **options)


def list_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Every file that lies in a dataset's folder below ``root``: ``dataset, key, path, size_bytes``."""
    files = list_files(spark, root)
    below = F.col("path").substr(F.lit(len(locate(spark, root).open()[1].rstrip("/")) + 2), F.length("path"))
    dataset = F.substring_index(below, "/", 1)
    return files.filter(below.contains("/")).select(
        dataset.alias("dataset"), below.substr(F.length(dataset) + 2, F.length(below)).alias("key"), "path", "size_bytes"
    )


def _write_reports(hits: DataFrame, segments: DataFrame, results: str, stats_path: str, folder: str) -> DataFrame:
    """Write all result files, summaries and stats; returns the per-structure results."""
    spark = hits.sparkSession
    H.structure_class_totals(hits).write.parquet(f"{folder}/structure_totals")
    totals = spark.read.parquet(f"{folder}/structure_totals")
    summaries = R.render_summary(totals.groupBy("dataset", "cath").agg(F.sum("n").alias("n")), SUMMARY)
    texts = R.split_hits(hits).unionByName(R.split_segments(segments)).unionByName(R.render_parsed(totals)).unionByName(summaries)
    write_keyed_files(texts, results).count()
    structures = H.per_structure(totals)
    update_stats_file(spark, stats_path, S.dataset_stats_rows(H.dataset_stats_from_means(structures)))
    return structures


def run_and_audit_folders(spark: SparkSession, inputs: str, results: str, tool: Tool, stats_path: str | None = None) -> DataFrame:
    """Analyse all structure files below ``inputs`` into ``results``, then compare the two folders.

    Returns the audit: one row for each dataset with an input, counted from the files found. Tool
    rows that name no input leave no file. ``stats_path`` is the shared stats file, by default one
    in ``results``. The tool's output is saved in a new folder under the shared checkpoint folder.
    """
    folder = work_dir(spark, "folder-run")
    structures = list_datasets(spark, inputs).filter(F.col("key").endswith(A.INPUT_SUFFIX)).select("dataset", "path")
    found = A.input_structures(structures)
    ids = found.select("dataset", "id").distinct()
    output = checkpoint_tool_output(tool(read_files(spark, structures, inputs), f"{folder}/tool"), f"{folder}/output")
    hits = H.with_structure_id(output.hits).join(ids, ["dataset", "id"], "left_semi").drop("id")
    segments = output.segments.join(ids.withColumnRenamed("id", "filename"), ["dataset", "filename"], "left_semi")
    _write_reports(hits, segments, results, stats_path or f"{results.rstrip('/')}/{STATS}", folder)
    return audit_folders(spark, inputs, results)


def audit_folders(spark: SparkSession, inputs: str, results: str) -> DataFrame:
    """Compare two folders by their file names alone, and list what each dataset lacks.

    Writes three lists for each dataset with an input, headed ``id``, also when nothing is missing.
    """
    folder = work_dir(spark, "folder-audit")
    A.input_structures(list_datasets(spark, inputs).select("dataset", "path")).select("dataset", "id").write.parquet(f"{folder}/inputs")
    found = spark.read.parquet(f"{folder}/inputs")
    objects = A.classify_objects(list_datasets(spark, results).select("dataset", F.concat_ws("/", "dataset", "key").alias("key"), "size_bytes"), "{dataset}/")
    objects.write.parquet(f"{folder}/results")
    objects = spark.read.parquet(f"{folder}/results")
    kinds = [kind for kind, _ in A.OUTPUT_KINDS]
    lists = found.select("dataset").distinct().select("dataset", F.explode(F.array(*map(F.lit, kinds))).alias("kind"))
    lines = lists.select("dataset", "kind", F.lit(0).alias("place"), F.lit("id").alias("line"))
    missing = A.missing_artifacts(found, objects).select("dataset", "kind", F.lit(1).alias("place"), _csv_field(F.col("id")).alias("line"))
    name = F.replace(F.lit(MISSING), F.lit("{kind}"), F.col("kind"))
    write_line_files(lines.unionByName(missing).withColumn("key", name), results).count()
    counts = A.audit_counts(found, objects)
    counts.write.parquet(f"{folder}/counts")
    return spark.read.parquet(f"{folder}/counts")


def _csv_field(value):
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.rlike('[",\r\n]'), quoted).otherwise(value)


def finish_interrupted_run(
    spark: SparkSession, files: DataFrame, runs: DataFrame, stopped: ToolOutput, tool: Tool, results: str, stats_path: str | None = None
) -> DataFrame:
    """Run the tool on the files that a stopped session left, and publish both sessions as one.

    ``runs`` is the stopped session's log and ``stopped`` its output. A file is finished if a run
    that lists it succeeded or if it used up its attempts; the tool never sees it again, and only
    rows of successful runs that list it count. All other ``.pdb`` files go to the tool. Reports,
    class summaries and stats then cover the structures of both sessions. Returns one row for each
    structure with a class: ``dataset, id, session, n_hits, n_classes, mean_plddt``.

    The second session's output is saved before anything is published, and a file belongs to one
    session only, so stopping again and resuming from the merged log gives the same rows.
    """
    folder = work_dir(spark, "finished-run")
    inputs = A.input_structures(files)
    L.files_to_resume(inputs, runs).select("dataset", "path").write.parquet(f"{folder}/left")
    left = spark.read.parquet(f"{folder}/left")
    todo = files.select("dataset", "path", "content").join(left, ["dataset", "path"], "left_semi")
    second = checkpoint_tool_output(tool(todo, f"{folder}/tool"), f"{folder}/output")

    done = inputs.join(left, ["dataset", "path"], "left_anti")
    succeeded = L.run_files(L.distinct_runs(runs).filter("exit_code = 0")).select(F.col("run_id").alias("batch_id"), "path")
    listed = done.join(succeeded, "path").select("dataset", "id", "batch_id").distinct()
    first_hits = H.with_structure_id(stopped.hits).join(listed, ["dataset", "id", "batch_id"], "left_semi")
    first_segments = stopped.segments.join(listed.withColumnRenamed("id", "filename"), ["dataset", "filename", "batch_id"], "left_semi")
    left_ids = A.input_structures(left).select("dataset", "id").distinct()
    second_hits = H.with_structure_id(second.hits).join(left_ids, ["dataset", "id"], "left_semi")
    second_segments = second.segments.join(left_ids.withColumnRenamed("id", "filename"), ["dataset", "filename"], "left_semi")

    hits = first_hits.unionByName(second_hits).drop("id")
    segments = first_segments.unionByName(second_segments)
    structures = _write_reports(hits, segments, results, stats_path or f"{results.rstrip('/')}/{STATS}", folder)
    sessions = left_ids.withColumn("session", F.lit(2))
    rows = structures.join(sessions, ["dataset", "id"], "left")
    return rows.select("dataset", "id", F.coalesce("session", F.lit(1)).alias("session"), "n_hits", "n_classes", "mean_plddt")


def update_stats(spark: SparkSession, root: str, stats_path: str) -> DataFrame:
    """Upsert every dataset's mean and spread of confidence into the shared stats file, and return its rows."""
    return update_stats_file(spark, stats_path, S.dataset_stats_rows(H.dataset_stats(read_table(spark, root, "search_hits"))))
