"""Auditing a result bucket against its inputs, and choosing inputs for trial runs and spot checks.

Inputs are structure files whose path ends '.pdb' (case matters); their id is the file name
without that suffix. Outputs are result-bucket keys ``s3a://<dataset>-results/<id><suffix>``.
Only names are read here: Parquet column pruning keeps file contents out of every audit scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldscope.functions import DECIMAL_PATTERN, file_name, strip_suffix

INPUT_SUFFIX = ".pdb"

# Output kinds and the key suffix that marks each, as the analysis run names its files.
OUTPUT_KINDS = [("segment", "_segment.tsv"), ("search", "_search.tsv"), ("parsed", ".parsed")]

# Where a dataset's outputs live; '{dataset}' is replaced by the dataset column.
RESULTS_PREFIX = "s3a://{dataset}-results/"


def _prefix(template: str) -> Column:
    head, _, tail = template.partition("{dataset}")
    return F.concat(F.lit(head), F.col("dataset"), F.lit(tail))


def input_structures(files: DataFrame, suffix: str = INPUT_SUFFIX) -> DataFrame:
    """Input structures: ``dataset, path, id`` for paths ending in ``suffix``."""
    return (
        files.select("dataset", "path")
        .filter(F.col("path").endswith(suffix))
        .withColumn("id", strip_suffix(file_name("path"), suffix))
    )


def classify_objects(outputs: DataFrame, prefix: str = RESULTS_PREFIX) -> DataFrame:
    """Each distinct result key with its kind (segment, search, parsed, other) and structure id."""
    p = _prefix(prefix)
    rest = F.when(F.col("key").startswith(p), F.expr("substring(key, length(_p) + 1)")).otherwise(F.col("key"))
    kind = F.lit("other")
    ident = F.lit(None).cast("string")
    for name, suffix in reversed(OUTPUT_KINDS):
        kind = F.when(F.col("rest").endswith(suffix), F.lit(name)).otherwise(kind)
        ident = F.when(F.col("rest").endswith(suffix), strip_suffix(F.col("rest"), suffix)).otherwise(ident)
    return (
        outputs.select("dataset", "key", "size_bytes")
        .dropDuplicates(["key"])
        .withColumn("_p", p)
        .withColumn("rest", rest)
        .withColumn("kind", kind)
        .withColumn("id", ident)
        .drop("_p", "rest")
    )


def classify_files(listing: DataFrame, root: str, input_suffix: str = INPUT_SUFFIX) -> DataFrame:
    """Give each listed ``path`` under ``root`` a kind and an id; paths of other kinds are dropped.

    Kinds: 'input' (ends ``input_suffix``), 'segment', 'search', 'parsed'. The id is the path
    without ``root`` and without the suffix (a suffix, never a set of characters).
    """
    base = root.rstrip("/") + "/"
    rest = F.when(F.col("path").startswith(base), F.col("path").substr(F.lit(len(base) + 1), F.length("path"))).otherwise(F.col("path"))
    kinds = [("input", input_suffix), *OUTPUT_KINDS]
    kind = F.lit(None).cast("string")
    ident = F.lit(None).cast("string")
    for name, suffix in reversed(kinds):
        kind = F.when(F.col("_rest").endswith(suffix), F.lit(name)).otherwise(kind)
        ident = F.when(F.col("_rest").endswith(suffix), strip_suffix(F.col("_rest"), suffix)).otherwise(ident)
    return (
        listing.withColumn("_rest", rest)
        .withColumn("kind", kind)
        .withColumn("id", ident)
        .filter(F.col("kind").isNotNull())
        .drop("_rest")
    )


def output_ids(objects: DataFrame) -> DataFrame:
    """Per dataset and output id, whether each known output kind exists for it."""
    return (
        objects.filter(F.col("kind") != "other")
        .groupBy("dataset", "id")
        .agg(*[F.max(F.col("kind") == name).alias(f"has_{name}") for name, _ in OUTPUT_KINDS])
    )


def output_flags(inputs: DataFrame, objects: DataFrame, per_id: DataFrame | None = None) -> DataFrame:
    """Per input structure, whether each output kind exists for it (one join, clustered by id)."""
    per_id = per_id if per_id is not None else output_ids(objects)
    ids = inputs.select("dataset", "id").distinct()
    flags = ids.join(per_id, ["dataset", "id"], "left")
    return flags.select(
        "dataset", "id", *[F.coalesce(F.col(f"has_{n}"), F.lit(False)).alias(f"has_{n}") for n, _ in OUTPUT_KINDS]
    )


def missing_artifacts(inputs: DataFrame, objects: DataFrame) -> DataFrame:
    """Input ids lacking a segment, search or parsed output: ``dataset, kind, id``."""
    flags = output_flags(inputs, objects)
    kinds = F.array(*[F.when(~F.col(f"has_{n}"), F.lit(n)) for n, _ in OUTPUT_KINDS])
    return (
        flags.select("dataset", "id", F.explode(kinds).alias("kind"))
        .filter(F.col("kind").isNotNull())
        .select("dataset", "kind", "id")
    )


def artifact_counts(objects: DataFrame) -> DataFrame:
    """Distinct output keys of each kind per dataset, and their total bytes."""
    return objects.groupBy("dataset").agg(
        *[F.count_if(F.col("kind") == n).alias(f"n_{n}") for n, _ in OUTPUT_KINDS],
        F.count_if(F.col("kind") == "other").alias("n_other"),
        F.sum("size_bytes").alias("bytes"),
    )


def verdict(missing_segment: Column, missing_search: Column, missing_parsed: Column) -> Column:
    """'complete' when nothing is missing; 'failed' when a segment is missing or the search and
    parsed gaps differ in size; otherwise 'needs_spot_check'."""
    return (
        F.when((missing_segment == 0) & (missing_search == 0) & (missing_parsed == 0), "complete")
        .when((missing_segment > 0) | (missing_search != missing_parsed), "failed")
        .otherwise("needs_spot_check")
    )


def audit_counts(inputs: DataFrame, objects: DataFrame) -> DataFrame:
    """Per dataset with inputs: input and output counts, missing counts, verdict and whether the
    ids missing search equal those missing parsed."""
    per_id = output_ids(objects)
    flags = output_flags(inputs, objects, per_id)
    missing = flags.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_inputs"),
        *[F.count_if(~F.col(f"has_{n}")).alias(f"missing_{n}") for n, _ in OUTPUT_KINDS],
        F.count_if(F.col("has_search") != F.col("has_parsed")).alias("_mismatch"),
    )
    outputs = per_id.groupBy("dataset").agg(*[F.count_if(F.col(f"has_{n}")).alias(f"n_{n}") for n, _ in OUTPUT_KINDS])
    joined = missing.join(outputs, "dataset", "left")
    return joined.select(
        "dataset",
        "n_inputs",
        *[F.coalesce(F.col(f"n_{n}"), F.lit(0)).alias(f"n_{n}") for n, _ in OUTPUT_KINDS],
        *[F.col(f"missing_{n}") for n, _ in OUTPUT_KINDS],
        verdict(F.col("missing_segment"), F.col("missing_search"), F.col("missing_parsed")).alias("verdict"),
        (F.col("_mismatch") == 0).alias("same_missing_ids"),
    )


def audit_verdict(inputs: DataFrame, objects: DataFrame) -> DataFrame:
    """The verdict per dataset with inputs, and ``same_missing_ids``."""
    return audit_counts(inputs, objects).select("dataset", "verdict", "same_missing_ids")


def stray_objects(inputs: DataFrame, objects: DataFrame) -> DataFrame:
    """Result keys of no known kind ('unknown_kind') or naming no input of their dataset ('no_input').

    Keys of unknown kind have no id, so they bypass the join: joining them on a NULL id would send
    every such key to one task.
    """
    columns = ["dataset", "key", "size_bytes"]
    unknown = objects.filter(F.col("kind") == "other").select(*columns, F.lit("unknown_kind").alias("reason"))
    ids = inputs.select("dataset", "id").distinct()
    orphans = (
        objects.filter(F.col("kind") != "other")
        .join(ids, ["dataset", "id"], "left_anti")
        .select(*columns, F.lit("no_input").alias("reason"))
    )
    return unknown.unionByName(orphans)


def _unit_hash(seed: int, salt: str, *cols: str) -> Column:
    """A reproducible uniform draw in [0, 1) per row, independent of partitioning."""
    h = F.xxhash64(F.lit(salt), F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def sample_inputs(inputs: DataFrame, fraction: float = 0.1, cap: int = 8, seed: int = 0) -> DataFrame:
    """Bernoulli sample of input structures per dataset, at most ``cap`` rows per dataset.

    Draws are hashes of the path and seed, so the same seed and input give the same rows on any
    cluster layout. The cap keeps a uniformly random subset of the kept rows; it is planned as a
    per-partition group limit, so only ``cap`` rows per dataset and partition are shuffled.
    """
    kept = inputs.filter(_unit_hash(seed, "keep", "path") < fraction)
    order = Window.partitionBy("dataset").orderBy(_unit_hash(seed, "order", "path"), F.col("path"))
    return kept.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= cap).select("dataset", "path", "id")


def trial_subset(files: DataFrame, n: int = 100, partitions: int = 12, suffix: str = INPUT_SUFFIX) -> DataFrame:
    """The first ``n`` input files of each dataset by path (byte order), spread over ``partitions``.

    Returns ``dataset, path, position`` and the file ``content`` for the trial run.
    """
    order = Window.partitionBy("dataset").orderBy("path")
    chosen = (
        files.select("dataset", "path")
        .filter(F.col("path").endswith(suffix))
        .withColumn("position", F.row_number().over(order).cast("int"))
        .filter(F.col("position") <= n)
    )
    # The chosen side is at most n rows per dataset; adaptive execution measures it at run time
    # and broadcasts it, so file contents are filtered map-side instead of being shuffled.
    contents = files.select("path", "content")
    return chosen.join(contents, "path").repartition(partitions).select("dataset", "path", "position", "content")


def limit_subset(files: DataFrame, n: int = 100, partitions: int = 12) -> DataFrame:
    """A repeatable trial subset: the first ``n`` input files of each dataset, over ``partitions``."""
    return trial_subset(files, n, partitions)


def duplicate_structure_content(files: DataFrame, suffix: str = INPUT_SUFFIX) -> DataFrame:
    """Input files repeating another file's exact bytes in the same dataset, with the group's first path.

    Contents are compared by SHA-256 computed map-side, so file texts are never shuffled; groups
    are reduced to their smallest path with partial aggregation before joining back.
    """
    candidates = (
        files.filter(F.col("path").endswith(suffix) & (F.length("content") > 0))
        .select("dataset", "path", F.sha2(F.col("content"), 256).alias("digest"), F.length("content").alias("len"))
    )
    groups = (
        candidates.groupBy("dataset", "digest", "len")
        .agg(F.min("path").alias("same_as"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return (
        candidates.join(groups, ["dataset", "digest", "len"])
        .filter(F.col("path") != F.col("same_as"))
        .select("dataset", "path", "same_as")
    )


def content_lines(content: Column) -> Column:
    """The lines of a file text, split at '\\n' with a trailing '\\r' dropped from each."""
    return F.transform(F.split(content, "\n", -1), lambda line: F.regexp_replace(line, "\r$", ""))


def is_ca_line(line: Column) -> Column:
    """An alpha-carbon ATOM record: starts 'ATOM' and has ' CA ' in columns 13-16."""
    return line.startswith("ATOM") & (F.substring(line, 13, 4) == " CA ")


def structure_file_checks(files: DataFrame, suffix: str = INPUT_SUFFIX) -> DataFrame:
    """One row per file and problem: not_pdb, empty, no_atoms, truncated, bad_confidence, crlf."""
    lines = content_lines(F.col("content"))
    ca = F.filter(F.col("lines"), is_ca_line)
    nonblank = F.filter(F.col("lines"), lambda l: F.trim(l) != "")
    bad_conf = F.exists(
        F.col("ca"),
        lambda l: (F.length(l) < 66) | ~F.coalesce(F.trim(F.substring(l, 61, 6)).rlike(DECIMAL_PATTERN), F.lit(False)),
    )
    checked = files.select("dataset", "path", "content").withColumn(
        "pdb", F.col("path").endswith(suffix)
    ).withColumn("empty", F.col("content") == "")
    parsed = (
        checked.withColumn("lines", F.when(F.col("pdb") & ~F.col("empty"), lines))
        .withColumn("ca", ca)
        .withColumn("last", F.try_element_at(nonblank, F.lit(-1)))
    )
    problems = F.when(~F.col("pdb"), F.array(F.lit("not_pdb"))).when(F.col("empty"), F.array(F.lit("empty"))).otherwise(
        F.array(
            F.when(F.size("ca") == 0, F.lit("no_atoms")),
            F.when(F.coalesce(F.trim(F.col("last")), F.lit("")) != "END", F.lit("truncated")),
            F.when(bad_conf, F.lit("bad_confidence")),
            F.when(F.col("content").contains("\r\n"), F.lit("crlf")),
        )
    )
    return (
        parsed.select("dataset", "path", F.explode(problems).alias("problem"))
        .filter(F.col("problem").isNotNull())
    )
