"""Spreading structure files over partitions and tool batches, so that each has about the same work,
and forecasting the tool time that is left.

Files are ranked by work and dealt out in turn, like cards. The heaviest file of a round is never
heavier than any file of the round before, so two hands differ by one file's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldscope.operators.audit import INPUT_SUFFIX
from foldscope.operators.runlog import distinct_runs, path_outcomes, seconds_between
from foldscope.operators.structures import ca_lines
from foldscope.session import work_dir

#: Files that a partition and a batch may have.
PARTITION_FILES, BATCH_FILES = 99, 8


def ranked(rows: DataFrame, group: str, order: list) -> DataFrame:
    """Add ``rank``, each row's place in its group from 0, and ``size``, the rows of the group.

    Rows are sorted by range over many tasks; a group may have any number of them. ``order`` must
    tell all rows of a group apart.
    """
    spark, folder = rows.sparkSession, work_dir(rows.sparkSession, "ranked")
    place = F.monotonically_increasing_id()  # the task in the upper bits, the row within it in the lower ones
    rows.repartitionByRange(F.col(group), *order).sortWithinPartitions(F.col(group), *order).withColumn("_place", place).write.parquet(folder)
    placed = spark.read.parquet(folder).withColumn("_task", F.shiftright("_place", 33))
    tasks = placed.groupBy(group, "_task").agg(F.count(F.lit(1)).alias("_rows"), F.min("_place").alias("_first"))
    before = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select(group, "_task", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"), F.sum("_rows").over(Window.partitionBy(group)).alias("size"))
    joined = placed.join(tasks, [group, "_task"])
    return joined.withColumn("rank", F.col("_place") - F.col("_first") + F.col("_before")).drop("_place", "_task", "_first", "_before")


def file_work(files: DataFrame) -> DataFrame:
    """``dataset, path, work`` of every ``.pdb`` file; work is its number of CA records."""
    inputs = files.filter(F.col("path").endswith(INPUT_SUFFIX))
    return inputs.select("dataset", "path", F.coalesce(F.size(ca_lines(F.col("content"))), F.lit(0)).cast("bigint").alias("work"))


def plan_run_partitions(files: DataFrame, partition_files: int = PARTITION_FILES, batch_files: int = BATCH_FILES) -> DataFrame:
    """``dataset, path, work, partition, batch`` for every ``.pdb`` file; work is its number of CA records.

    Partitions belong to one dataset and are numbered in it, batches in their partition. The same
    files give the same plan.
    """
    rows = ranked(file_work(files), "dataset", [F.desc("work"), F.asc("path")])
    partitions = F.ceil(F.col("size") / partition_files)
    rows = rows.withColumn("partitions", partitions).withColumn("partition", F.col("rank") % partitions)
    # Of the files dealt to a partition this one is number rank div partitions, and so many there are:
    dealt = F.ceil((F.col("size") - F.col("partition")) / F.col("partitions"))
    batch = F.floor(F.col("rank") / F.col("partitions")) % F.ceil(dealt / batch_files)
    return rows.select("dataset", "path", "work", F.col("partition").cast("int").alias("partition"), batch.cast("int").alias("batch"))


def run_time_line(work: DataFrame, runs: DataFrame) -> tuple[float, float] | None:
    """Seconds that a run takes by itself and for each CA record, fitted by least squares.

    Every successful run is a point. Without two runs of different work there is no line.
    """
    done = distinct_runs(runs).filter("exit_code = 0 and finished_at is not null")
    listed = done.select("run_id", seconds_between("finished_at", "started_at").alias("seconds"), F.explode_outer(F.array_distinct("paths")).alias("path"))
    points = listed.join(work.select("path", "work"), "path", "left").groupBy("run_id").agg(F.coalesce(F.sum("work"), F.lit(0)).alias("work"), F.max("seconds").alias("seconds"))
    line = points.agg(F.min("work").alias("least"), F.max("work").alias("most"), F.regr_intercept("seconds", "work").alias("run"), F.regr_slope("seconds", "work").alias("record")).first()
    return None if line["least"] == line["most"] else (line["run"], line["record"])


def forecast_remaining_work(files: DataFrame, runs: DataFrame, batch_files: int = BATCH_FILES) -> DataFrame:
    """``dataset, n_left, residues_left, expected_seconds``: tool time still needed, summed over workers.

    Files that neither succeeded nor used up their attempts are left. They are expected to run in
    full batches; failures to come are not foreseen. Lengths are read from the files once and saved.
    """
    folder = work_dir(files.sparkSession, "file-work")
    file_work(files).write.parquet(folder)
    work = files.sparkSession.read.parquet(folder)
    line = run_time_line(work, runs)
    left = F.coalesce(F.col("status"), F.lit("pending")) == "pending"
    totals = work.join(path_outcomes(runs).select("path", "status"), "path", "left").groupBy("dataset").agg(
        F.count_if(left).alias("n_left"), F.coalesce(F.sum(F.when(left, F.col("work"))), F.lit(0)).alias("residues_left")
    )
    seconds = F.lit(None) if line is None else line[0] * F.ceil(F.col("n_left") / batch_files) + line[1] * F.col("residues_left")
    return totals.withColumn("expected_seconds", F.when(F.col("n_left") == 0, 0.0).otherwise(seconds.cast("double")))
