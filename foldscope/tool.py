"""Running the external domain-search command over structure files, in batches, isolating failures.

The command is an argument list (no shell) with placeholders:

* ``{input}``   the batch's staged files as a glob (``<dir>/*.pdb``), or one staged file for a solo run;
* ``{output}``  the output prefix; the tool writes ``<output>_search.tsv`` and ``<output>_segment.tsv``;
* ``{workdir}`` a scratch folder for the tool's own temporary files.

Each task stages up to ``batch_size`` files in a fresh scratch folder on the executor, runs the
command once with a timeout, reads both TSVs back as text cells and deletes the folder, whatever
happened. When a batch exits non-zero its output is discarded and each file runs alone, in its
own folder, up to ``attempts`` times; a file that fails every attempt is reported, never fatal.
Two files with the same name never share a batch. Output rows are tagged by ``kind``:

* ``search`` / ``segment``: one row per TSV data line with ``header`` and ``cells`` (text, verbatim);
* ``run``: one row per invocation with its files, attempt, exit code and times;
* ``file``: one row per input file with its final ``status`` ('ok' or 'failed') and attempts used.

Spark partitions the files (about ``files_per_task`` per task, like the recommended <100 files
per partition) and each task is a generator, so memory stays bounded by one batch. Set
``spark.task.cpus`` to the tool's thread count so executors are not oversubscribed.

With a ``checkpoint`` folder on shared storage, each finished batch's rows (including its solo
retries) are written there under the batch's id, which is a hash of its dataset and files. A
restarted job, or a retried task after a lost executor, reads a finished batch back instead of
running the tool again, so no finished batch is ever rerun and the input is scanned only once.
"""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
import math
import os
import shutil
import subprocess
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldscope.operators.hits import HIT_COLUMNS, SEGMENT_COLUMNS
from foldscope.storage import Location, locate

TOOL_SCHEMA = (
    "kind string, dataset string, batch_id bigint, attempt int, row_no int, path string, "
    "paths array<string>, header array<string>, cells array<string>, exit_code int, status string, "
    "started_at timestamp, finished_at timestamp"
)

TIMEOUT_EXIT = -9

_ARROW_SCHEMA = pa.schema([
    ("kind", pa.string()), ("dataset", pa.string()), ("batch_id", pa.int64()), ("attempt", pa.int32()),
    ("row_no", pa.int32()), ("path", pa.string()), ("paths", pa.list_(pa.string())),
    ("header", pa.list_(pa.string())), ("cells", pa.list_(pa.string())), ("exit_code", pa.int32()),
    ("status", pa.string()), ("started_at", pa.timestamp("us", tz="UTC")), ("finished_at", pa.timestamp("us", tz="UTC")),
])


def _run_id(dataset: str, paths: list[str], attempt: int) -> int:
    text = f"{dataset}\x00{attempt}\x00" + "\x00".join(paths)
    h = hashlib.blake2b(text.encode("utf-8"), digest_size=8).digest()
    return int.from_bytes(h, "big") >> 2


def _read_tsv(path: str):
    if not os.path.exists(path):
        return None, []
    with open(path, newline="", encoding="utf-8") as f:
        rows = list(csv.reader(f, delimiter="\t", quotechar='"'))
    if not rows:
        return None, []
    return rows[0], rows[1:]


def _runner(command: list[str], batch_size: int, attempts: int, timeout_s: float, checkpoint: Location | None = None):
    def invoke(input_arg: str, prefix: str, workdir: str) -> int:
        argv = [a.replace("{input}", input_arg).replace("{output}", prefix).replace("{workdir}", workdir) for a in command]
        try:
            return subprocess.run(argv, stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL, timeout=timeout_s).returncode
        except subprocess.TimeoutExpired:
            return TIMEOUT_EXIT

    def one_run(dataset, files, attempt, scratch):
        """Stage ``files`` in a folder of ``scratch``, run once; returns (rows, exit_code)."""
        run_dir = tempfile.mkdtemp(prefix=f"a{attempt}-", dir=scratch)
        in_dir, tmp_dir = os.path.join(run_dir, "in"), os.path.join(run_dir, "tmp")
        os.makedirs(in_dir)
        os.makedirs(tmp_dir)
        staged = []
        for path, content in files:
            local = os.path.join(in_dir, os.path.basename(path))
            with open(local, "w", encoding="utf-8", newline="") as f:
                f.write(content or "")
            staged.append(local)
        paths = [p for p, _ in files]
        batch_id = _run_id(dataset, paths, attempt)
        prefix = os.path.join(run_dir, "output")
        started = dt.datetime.now(dt.timezone.utc)
        code = invoke(staged[0] if attempt > 0 else os.path.join(in_dir, "*.pdb"), prefix, tmp_dir)
        finished = dt.datetime.now(dt.timezone.utc)
        rows = [("run", dataset, batch_id, attempt, None, None, paths, None, None, code, None, started, finished)]
        if code == 0:
            for kind in ("search", "segment"):
                header, lines = _read_tsv(f"{prefix}_{kind}.tsv")
                for i, cells in enumerate(lines):
                    rows.append((kind, dataset, batch_id, attempt, i, None, None, header, cells, None, None, None, None))
        return rows, code

    def process(dataset, batch, scratch):
        rows, code = one_run(dataset, batch, 0, scratch)
        if code == 0:
            return rows + [("file", dataset, None, 0, None, p, None, None, None, 0, "ok", None, None) for p, _ in batch]
        out = [rows[0]]
        for path, content in batch:
            status, last, attempt = "failed", code, 0
            for attempt in range(1, attempts + 1):
                solo, last = one_run(dataset, [(path, content)], attempt, scratch)
                out.extend(solo)
                if last == 0:
                    status = "ok"
                    break
            out.append(("file", dataset, None, attempt, None, path, None, None, None, last, status, None, None))
        return out

    columns = [f.split(" ")[0] for f in TOOL_SCHEMA.split(", ")]

    def checkpointed(dataset, batch, scratch):
        if not checkpoint:
            return pd.DataFrame(process(dataset, batch, scratch), columns=columns)
        fs, base = checkpoint.open()
        done = f"{base.rstrip('/')}/{_run_id(dataset, [p for p, _ in batch], 0)}.parquet"
        if fs.get_file_info(done).type == pafs.FileType.File:
            with fs.open_input_file(done) as f:
                return pq.read_table(f).to_pandas()
        frame = pd.DataFrame(process(dataset, batch, scratch), columns=columns)
        fs.create_dir(base, recursive=True)
        temp = f"{done}.{os.getpid()}.tmp"
        with fs.open_output_stream(temp) as f:
            pq.write_table(pa.Table.from_pandas(frame, schema=_ARROW_SCHEMA, preserve_index=False), f)
        fs.move(temp, done)
        return frame

    def run(frames):
        scratch = tempfile.mkdtemp(prefix="foldscope-tool-")
        try:
            pending: dict[str, list] = {}
            names: dict[str, set] = {}
            for pdf in frames:
                for dataset, path, content in zip(pdf["dataset"], pdf["path"], pdf["content"]):
                    batch = pending.setdefault(dataset, [])
                    seen = names.setdefault(dataset, set())
                    base = os.path.basename(path)
                    if base in seen or len(batch) >= batch_size:
                        yield checkpointed(dataset, batch, scratch)
                        batch.clear()
                        seen.clear()
                    batch.append((path, content))
                    seen.add(base)
            for dataset, batch in pending.items():
                if batch:
                    yield checkpointed(dataset, batch, scratch)
        finally:
            shutil.rmtree(scratch, ignore_errors=True)

    return run


def run_tool(
    files: DataFrame,
    command: list[str],
    batch_size: int = 8,
    attempts: int = 3,
    timeout_s: float = 3600.0,
    files_per_task: int = 96,
    checkpoint: str | None = None,
    threads: int = 2,
) -> DataFrame:
    """Run ``command`` over ``dataset, path, content`` rows; returns the tagged rows described above.

    ``{threads}`` in the command is replaced by ``threads``.

    Batches never mix datasets. The file count sets the number of tasks; files are hash
    partitioned by path, so a retried task sees the same files in the same order.
    """
    store = locate(files.sparkSession, checkpoint) if checkpoint else None
    argv = [a.replace("{threads}", str(threads)) for a in command]
    n = files.count()
    tasks = max(1, math.ceil(n / files_per_task))
    ordered = files.select("dataset", "path", "content").repartition(tasks, "path").sortWithinPartitions("dataset", "path")
    return ordered.mapInPandas(_runner(argv, batch_size, attempts, timeout_s, store), TOOL_SCHEMA)


def run_tool_batched(
    files: DataFrame, command: list[str], batch_size: int = 8, threads: int = 2, **options
) -> DataFrame:
    """Run the command once per batch of ``batch_size`` files, without solo retries.

    ``{threads}`` in the command is replaced by ``threads``; a failed batch's files are reported
    as failed.
    """
    return run_tool(files, command, batch_size=batch_size, attempts=0, threads=threads, **options)


def run_tool_isolating(
    files: DataFrame, command: list[str], attempts: int = 3, batch_size: int = 8, threads: int = 2, **options
) -> DataFrame:
    """Run batches, and after a failed batch run each of its files alone up to ``attempts`` times."""
    return run_tool(files, command, batch_size=batch_size, attempts=attempts, threads=threads, **options)


def _cell(name: str):
    return F.try_element_at(F.map_from_arrays(F.col("header"), F.col("cells")), F.lit(name))


def tool_hits(tagged: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The hit table from tagged tool rows: ``dataset, batch_id, row_no`` and the hit columns by header."""
    cols = columns or HIT_COLUMNS
    rows = tagged.filter(F.col("kind") == "search")
    return rows.select("dataset", "batch_id", "row_no", *[_cell(c).alias(c) for c in cols])


def tool_segments(tagged: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The segment table from tagged tool rows, by header."""
    cols = columns or SEGMENT_COLUMNS
    rows = tagged.filter(F.col("kind") == "segment")
    return rows.select("dataset", "batch_id", "row_no", *[_cell(c).alias(c) for c in cols])


def tool_file_status(tagged: DataFrame) -> DataFrame:
    """Final status of every file the runner was given: ``dataset, path, status, attempts, exit_code``."""
    return tagged.filter(F.col("kind") == "file").select(
        "dataset", "path", "status", F.col("attempt").alias("attempts"), "exit_code"
    )


def tool_run_log(tagged: DataFrame, host: str = "") -> DataFrame:
    """The invocations as a run log shaped like ``tool_runs``."""
    return tagged.filter(F.col("kind") == "run").select(
        F.col("batch_id").alias("run_id"), "dataset", F.lit(host).alias("host"), "attempt", "paths", "exit_code",
        "started_at", "finished_at",
    )
