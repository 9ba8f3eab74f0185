"""Structure files and domain ranges: atom records, domain residues and domain confidence.

Files are fixed-width PDB text. An alpha-carbon record is an ``ATOM`` line with ' CA ' in
columns 13-16 and an integer residue number in columns 23-26; its confidence (pLDDT) is in
columns 61-66. Lines are split and filtered with higher-order functions inside each file row.
File contents are never shuffled, and domains are averaged inside the row of their file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldscope.functions import (
    DECIMAL_PATTERN,
    DOMAIN_SEPARATOR,
    exact_mean,
    file_name,
    is_decimal,
    strip_suffix,
)
from foldscope.functions.text import EXACT_SUM_TYPE
from foldscope.operators.audit import INPUT_SUFFIX, content_lines, is_ca_line

INTEGER_PATTERN = r"^-?[0-9]+\z"


def residue_text(line: Column) -> Column:
    """The residue columns of a line, trimmed."""
    return F.trim(F.substring(line, 23, 4))


def is_ca_record(line: Column) -> Column:
    """A CA line whose residue columns hold an integer."""
    return is_ca_line(line) & F.coalesce(residue_text(line).rlike(INTEGER_PATTERN), F.lit(False))


def ca_lines(content: Column) -> Column:
    """The CA record lines of a file text, in file order."""
    return F.filter(content_lines(content), is_ca_record)


def parse_atom_records(files: DataFrame, suffix: str = INPUT_SUFFIX) -> DataFrame:
    """One row per CA record of every input structure: residue, residue name and confidence.

    Also returns ``conf_text`` (the trimmed confidence field when it is a decimal) for exact sums.
    """
    structures = (
        files.select("dataset", "path", "content")
        .filter(F.col("path").endswith(suffix))
        .withColumn("id", strip_suffix(file_name("path"), suffix))
    )
    lines = structures.select("dataset", "id", F.explode(ca_lines(F.col("content"))).alias("line"))
    conf = F.trim(F.substring(F.col("line"), 61, 6))
    usable = (F.length("line") >= 66) & is_decimal(conf)
    return lines.select(
        "dataset",
        "id",
        residue_text(F.col("line")).cast("int").alias("residue"),
        F.substring(F.col("line"), 18, 3).alias("res_name"),
        F.when(usable, conf.cast("double")).alias("confidence"),
        F.when(usable, conf).alias("conf_text"),
    )


def first_segment_rows(segments: DataFrame) -> DataFrame:
    """Per dataset and filename, its segment row with the smallest (batch_id, row_no)."""
    return (
        segments.groupBy("dataset", "filename")
        .agg(F.min(F.struct("batch_id", "row_no", "ndom", "result")).alias("s"))
        .select("dataset", "filename", F.col("s.ndom").alias("ndom"), F.col("s.result").alias("result"))
    )


def parse_domain_ranges(segments: DataFrame, sep: str = DOMAIN_SEPARATOR) -> DataFrame:
    """One row per residue range of each domain in the tool's segment results.

    Domains are separated by ',', ranges within a domain by '_'; domain k is ``<filename><sep>k``.
    A filename whose result has any malformed part gives no rows.
    """
    first = first_segment_rows(segments)
    domains = F.split(F.trim(F.col("result")), ",", -1)
    parts = F.flatten(F.transform(domains, lambda d: F.split(d, "_", -1)))
    valid = F.forall(parts, lambda p: p.rlike(r"^[0-9]+-[0-9]+\z"))
    usable = first.filter((F.coalesce(F.trim(F.col("result")), F.lit("")) != "") & valid)
    per_domain = usable.select("dataset", "filename", F.posexplode(domains).alias("d", "domain"))
    per_range = per_domain.select(
        "dataset", "filename", (F.col("d") + 1).alias("domain_no"),
        F.posexplode(F.split(F.col("domain"), "_", -1)).alias("r", "range"),
    )
    return per_range.select(
        "dataset",
        F.concat(F.col("filename"), F.lit(sep), F.col("domain_no").cast("string")).alias("query"),
        F.col("domain_no").cast("int").alias("domain_no"),
        (F.col("r") + 1).cast("int").alias("range_no"),
        F.split(F.col("range"), "-").getItem(0).cast("int").alias("start_res"),
        F.split(F.col("range"), "-").getItem(1).cast("int").alias("end_res"),
        "filename",
    )


def domains_of_structures(ranges: DataFrame) -> DataFrame:
    """``dataset, filename, domains``: each structure's domains with their residue ranges.

    All of them come from one segment row, so a structure's list is as short as that row.
    """
    spans = F.collect_list(F.struct("start_res", "end_res")).alias("spans")
    domains = ranges.groupBy("dataset", "filename", "query").agg(spans)
    return domains.groupBy("dataset", "filename").agg(F.collect_list(F.struct("query", "spans")).alias("domains"))


def residue_confidences(content: Column) -> Column:
    """Residue number and confidence of each CA record of a file text; the confidence may be null."""

    def text(line: Column) -> Column:
        return F.trim(F.substring(line, 61, 6))

    return F.transform(ca_lines(content), lambda line: F.struct(
        residue_text(line).cast("int").alias("residue"),
        F.when((F.length(line) >= 66) & is_decimal(text(line)), text(line).cast(EXACT_SUM_TYPE)).alias("conf"),
    ))


def _confidences(content: Column) -> Column:
    """Residue number and confidence of each CA record of a file text that has a confidence."""
    return F.filter(residue_confidences(content), lambda record: record["conf"].isNotNull())


def _total(domain: Column, records: Column) -> Column:
    """How many records lie in any of a domain's ranges, ends included, and the sum of their confidence."""

    def add(total: Column, record: Column) -> Column:
        inside = F.exists(domain["spans"], lambda span: record["residue"].between(span["start_res"], span["end_res"]))
        more = F.struct((total["n"] + 1).alias("n"), (total["conf_sum"] + record["conf"]).cast(EXACT_SUM_TYPE).alias("conf_sum"))
        return F.when(inside, more).otherwise(total)

    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast(EXACT_SUM_TYPE).alias("conf_sum"))
    return F.aggregate(records, nothing, add)


def domain_confidence(files: DataFrame, segments: DataFrame) -> DataFrame:
    """Mean CA confidence over each domain's residues, for domains whose structure file exists.

    Each file meets the list of its domains as one row, which holds its confidences and no text;
    they are summed there. Several files of one structure count together.
    """
    structures = files.filter(F.col("path").endswith(INPUT_SUFFIX)).select(
        "dataset", strip_suffix(file_name("path"), INPUT_SUFFIX).alias("filename"), _confidences(F.col("content")).alias("records")
    )
    joined = structures.join(domains_of_structures(parse_domain_ranges(segments)), ["dataset", "filename"])
    totals = F.transform("domains", lambda domain: F.struct(domain["query"].alias("query"), _total(domain, F.col("records")).alias("total")))
    found = joined.select("dataset", "filename", F.explode(totals).alias("domain"))
    summed = found.groupBy("dataset", "domain.query", "filename").agg(
        F.coalesce(F.sum("domain.total.n"), F.lit(0)).alias("n_residues"), F.sum("domain.total.conf_sum").alias("conf_sum")
    )
    return summed.select("dataset", "query", "filename", "n_residues", exact_mean(F.col("conf_sum"), F.col("n_residues")).alias("dom_plddt"))


def confidence_crosscheck(hits: DataFrame, recomputed: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Tool-reported domain confidences that disagree with the recomputed value, with the reason."""
    tool = (
        hits.select("dataset", "query", "dom_plddt")
        .filter(F.col("dom_plddt").rlike(DECIMAL_PATTERN))
        .select("dataset", "query", F.col("dom_plddt").cast("double").alias("tool_plddt"))
        .distinct()
    )
    joined = tool.join(recomputed.select("dataset", "query", F.col("dom_plddt").alias("recomputed")), ["dataset", "query"], "left")
    reason = F.when(F.col("recomputed").isNull(), "no_value").when(
        F.abs(F.col("tool_plddt") - F.col("recomputed")) > tolerance, "differs"
    )
    return (
        joined.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("dataset", "query", "tool_plddt", "recomputed", "reason")
    )


def validate_structure_files(files: DataFrame, suffix: str = INPUT_SUFFIX) -> DataFrame:
    """Every file with ``accepted``, ``reason`` (not_pdb, empty, no_atoms), ``id`` and ``n_residues``."""
    ca = ca_lines(F.col("content"))
    residues = F.array_distinct(F.transform(ca, lambda l: residue_text(l).cast("int")))
    pdb = F.col("path").endswith(suffix)
    checked = files.select("dataset", "path", "content").withColumn(
        "n_residues", F.when(pdb & (F.col("content") != ""), F.size(residues).cast("bigint"))
    )
    reason = (
        F.when(~pdb, "not_pdb")
        .when(F.col("content") == "", "empty")
        .when(F.col("n_residues") == 0, "no_atoms")
    )
    return (
        checked.withColumn("reason", reason)
        .withColumn("id", strip_suffix(file_name("path"), suffix))
        .withColumn("accepted", F.col("reason").isNull())
    )


# Confidence bands of the public structure database's convention, from the top: pLDDT above 90
# is very high, above 70 confident, above 50 low, otherwise very low.
CONFIDENCE_BANDS = [("very_high", 90.0), ("confident", 70.0), ("low", 50.0)]


def confidence_band(value: Column) -> Column:
    """The band a confidence falls in; NULL for a missing confidence."""
    band = F.lit("very_low")
    for name, floor in reversed(CONFIDENCE_BANDS):
        band = F.when(value > floor, F.lit(name)).otherwise(band)
    return F.when(value.isNotNull(), band)


def confidence_bands(atoms: DataFrame) -> DataFrame:
    """Per dataset and band: CA records with a confidence in it, and structures whose mean CA
    confidence falls in it. Both counts use partial aggregation."""
    residues = (
        atoms.filter(F.col("confidence").isNotNull())
        .groupBy("dataset", confidence_band(F.col("confidence")).alias("band"))
        .agg(F.count(F.lit(1)).alias("n_residues"))
    )
    structures = (
        atoms.groupBy("dataset", "id")
        .agg(F.avg("confidence").alias("mean"))
        .filter(F.col("mean").isNotNull())
        .groupBy("dataset", confidence_band(F.col("mean")).alias("band"))
        .agg(F.count(F.lit(1)).alias("n_structures"))
    )
    joined = residues.join(structures, ["dataset", "band"], "full")
    return joined.select(
        "dataset", "band",
        F.coalesce(F.col("n_residues"), F.lit(0)).alias("n_residues"),
        F.coalesce(F.col("n_structures"), F.lit(0)).alias("n_structures"),
    )
