"""Reading whole structure files, the tool's TSV tables and the stats CSV."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldscope.operators.stats import STATS_SCHEMA
from foldscope.storage import Location, locate, s3_settings


LISTING_SCHEMA = "path string, size_bytes bigint, modified_at timestamp"


def _lister(root: Location, recursive: bool):
    """Lists the folders in ``path``: files, and folders too unless the listing is recursive."""

    def listing(frames):
        import pandas as pd
        import pyarrow.fs as pafs

        fs, _ = root.open()
        for pdf in frames:
            for folder in pdf["path"]:
                found = fs.get_file_info(pafs.FileSelector(folder, recursive=recursive))
                for start in range(0, len(found), 10_000):
                    rows = [(i.path, i.size, i.mtime, i.type == pafs.FileType.Directory) for i in found[start:start + 10_000]]
                    yield pd.DataFrame(rows, columns=["path", "size_bytes", "modified_at", "folder"])

    return listing


def list_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Every file under ``root`` matching ``glob`` (on the file name): path, size, modification time.

    Unlike Spark's file index this keeps empty files and names starting with '_' or '.'. The
    folders directly under ``root`` are found first and listed by different tasks, so no task holds
    the whole listing, and the names never pass through the driver.
    """
    place, schema = locate(spark, root), f"{LISTING_SCHEMA}, folder boolean"
    top = spark.createDataFrame([(place.open()[1],)], "path string").mapInPandas(_lister(place, False), schema)
    folders = top.filter("folder").select("path").repartition(spark.sparkContext.defaultParallelism, "path")
    found = top.union(folders.mapInPandas(_lister(place, True), schema)).filter("not folder").drop("folder")
    name = F.substring_index("path", "/", -1)
    pattern = "^" + "".join(".*" if c == "*" else "." if c == "?" else "\\" + c if not c.isalnum() else c for c in glob) + "$"
    return found.filter(name.rlike(pattern))


def read_files(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """``dataset, path, content`` for listed ``dataset, path`` rows under ``root``, read by many tasks."""
    tasks = 4 * spark.sparkContext.defaultParallelism
    return files.select("dataset", "path").repartition(tasks, "path").mapInPandas(_reader(locate(spark, root), True), "dataset string, path string, content string")


def _reader(root: Location, with_dataset: bool = False):
    def read(frames):
        import pandas as pd

        fs, _ = root.open()
        for pdf in frames:
            rows = []
            for path in pdf["path"]:
                with fs.open_input_stream(path) as f:
                    rows.append((path, f.read().decode("utf-8")))
            contents = pd.DataFrame(rows, columns=["path", "content"])
            yield contents.assign(dataset=pdf["dataset"])[["dataset", "path", "content"]] if with_dataset else contents

    return read


def scan_whole_files(spark: SparkSession, root: str, glob: str = "*.pdb", dataset: str | None = None) -> DataFrame:
    """One row per file under ``root`` matching ``glob``: ``path, content`` (and ``dataset`` if given).

    Files are read with the binary-file source and decoded as UTF-8, so ``path`` is the file's
    name exactly (the text source's metadata paths are URI-encoded: 'b c.pdb' would become
    'b%20c.pdb'). Spark's file sources skip empty files and those with a part that starts with
    '_' or '.' below ``root``; these are found by ``list_files`` and read by tasks, so nothing
    is skipped. Paths of that second group are plain file-system paths.
    """
    df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    seen = df.filter("length > 0").select("path", F.decode(F.col("content"), "UTF-8").alias("content"))
    place = locate(spark, root)
    below = F.col("path").substr(F.lit(len(place.open()[1]) + 1), F.length("path"))
    hidden = F.exists(F.split(below, "/"), lambda part: part.startswith("_") | part.startswith("."))
    skipped = list_files(spark, root, glob).filter((F.col("size_bytes") == 0) | hidden)
    rest = skipped.select("path").repartition(spark.sparkContext.defaultParallelism).mapInPandas(_reader(place), "path string, content string")
    out = seen.unionByName(rest)
    return out.withColumn("dataset", F.lit(dataset)) if dataset is not None else out


def _headers(settings: dict[str, str]):
    """Reads the header of each file in ``path``; of a folder, those of its visible files."""

    def read(frames):
        import csv
        import io

        import pandas as pd
        import pyarrow.fs as pafs

        for pdf in frames:
            rows = []
            for path in pdf["path"]:
                fs, place = Location.of(path, settings).open()
                kind, names = fs.get_file_info(place).type, [""]
                if kind == pafs.FileType.NotFound:
                    continue
                if kind == pafs.FileType.Directory:
                    found = [f.base_name for f in fs.get_file_info(pafs.FileSelector(place)) if f.is_file]
                    names = ["/" + name for name in found if name[0] not in "._"]
                for name in names:
                    with fs.open_input_stream(place + name) as stream, io.TextIOWrapper(stream, "utf-8-sig", newline="") as text:
                        rows.append((path.rstrip("/") + name, next(csv.reader(text, delimiter="\t", quotechar='"'), [])))
            yield pd.DataFrame(rows, columns=["path", "header"])

    return read


def read_result_tsv(spark: SparkSession, paths: str | list[str], required: tuple[str, ...] = ()) -> DataFrame:
    """Headed TSV files read by header as text (cells unchanged, unknown columns kept).

    Each file's columns are matched by name; a column that a file lacks is NULL in its rows. A path
    may name a folder or hold wildcards, and a missing one gives no rows. Headers are read by
    tasks, and only the files' names come back. Quotes follow the tool's writer: '"' quotes a cell, '""' is a
    literal quote, and quoted cells may hold tabs or line breaks. Columns in ``required`` must
    be in every header.
    """
    reader = spark.read.options(
        sep="\t", header=True, quote='"', escape='"', multiLine=True, inferSchema=False, enforceSchema=False,
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, nullValue="\u0000", emptyValue="",
    )
    paths = [paths] if isinstance(paths, str) else paths
    wild = [path for path in paths if any(c in path for c in "*?[{")]
    listed = spark.createDataFrame([(path,) for path in paths if path not in wild], "path string")
    if wild:
        listed = listed.union(spark.read.format("binaryFile").load(wild).select("path"))
    found = listed.repartition(spark.sparkContext.defaultParallelism).mapInPandas(_headers(s3_settings(spark)), "path string, header array<string>")
    by_header = {tuple(r["header"]): r["paths"] for r in found.groupBy("header").agg(F.sort_array(F.collect_list("path")).alias("paths")).collect()}
    for header, group in by_header.items():
        if absent := [c for c in required if c not in header]:
            raise ValueError(f"the header of {group[0]} lacks required columns {absent}")
    by_header.pop((), None)  # empty files
    if not by_header:
        return spark.createDataFrame([], ", ".join([f"`{c}` string" for c in required] + ["source_file string"]))
    # Files with one header are read together, so there are as many parts as kinds of header.
    parts = [reader.csv(group).withColumn("source_file", F.col("_metadata.file_path")) for group in by_header.values()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_stats_table(spark: SparkSession, path: str) -> DataFrame:
    """The shared stats CSV (``organism,mean plddt,plddt std``) as a typed table; absent means empty."""
    try:
        df = spark.read.option("header", True).schema(STATS_SCHEMA).csv(path)
        df.schema  # resolves the path now, so a missing table is detected here
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], STATS_SCHEMA)
        raise


TSV_CELLS_SCHEMA = "source_file string, row_no int, header array<string>, cells array<string>"


def _parse_tsv(frames):
    import csv
    import io

    import pandas as pd

    for pdf in frames:
        out = []
        for path, text in zip(pdf["source_file"], pdf["content"]):
            rows = list(csv.reader(io.StringIO(text or "", newline=""), delimiter="\t", quotechar='"'))
            if not rows:
                continue
            header = rows[0]
            for i, cells in enumerate(rows[1:]):
                out.append((path, i, header, cells))
        yield pd.DataFrame(out, columns=["source_file", "row_no", "header", "cells"])


def read_tsv_cells(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """Every data line of the headed TSV files matching ``glob`` under ``root``, as text cells.

    One row per line: ``source_file``, ``row_no`` (0-based position after the header), the
    file's ``header`` and the line's ``cells`` in header order (empty cells are empty text).
    Each file is parsed whole by one task with Python's csv reader, which follows the tool's
    quoting (cells with tabs, quotes or line breaks are quoted, inner quotes doubled).
    """
    texts = scan_whole_files(spark, root, glob).select(F.col("path").alias("source_file"), "content")
    return texts.mapInPandas(_parse_tsv, TSV_CELLS_SCHEMA)


def read_tool_tables(spark: SparkSession, root: str) -> DataFrame:
    """``kind, batch_id, row_no, cells`` for every '<batch>_search.tsv' and '<batch>_segment.tsv' under ``root``."""
    parts = []
    for kind in ("search", "segment"):
        suffix = f"_{kind}.tsv"
        cells = read_tsv_cells(spark, root, f"*{suffix}")
        name = F.substring_index(F.col("source_file"), "/", -1)
        parts.append(
            cells.select(
                F.lit(kind).alias("kind"),
                F.regexp_extract(name, r"^(.*)" + suffix.replace(".", r"\.") + "$", 1).cast("bigint").alias("batch_id"),
                "row_no",
                "cells",
            )
        )
    return parts[0].unionByName(parts[1])
