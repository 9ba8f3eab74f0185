"""Whole proteins: fragments of long ones put together, and each chain mapped from end to end.

Long proteins are predicted as overlapping fragments, ``AF-<protein>-F<n>-model_v<version>``, each
starting ``STEP`` residues after the one before. Any other structure is a protein of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldscope.functions import exact_mean, file_name, json_string_field, strip_suffix
from foldscope.operators.audit import INPUT_SUFFIX
from foldscope.operators.domains import best_hits
from foldscope.operators.structures import ca_lines, parse_domain_ranges, residue_confidences, residue_text

#: Residues between the starts of neighbouring fragments.
STEP = 200

FRAGMENT = r"^AF-([^-]+)-F([0-9]{1,9})-model_v[0-9]+\z"
RANGES = r"^[0-9]{1,9}-[0-9]{1,9}(_[0-9]{1,9}-[0-9]{1,9})*\z"


def protein_parts(files: DataFrame, known: DataFrame) -> DataFrame:
    """``dataset, id, protein, before, length`` of the structures in ``known`` that have CA records.

    ``before`` counts the protein's residues ahead of the part, ``length`` is its last residue number.
    """
    last = F.array_max(F.transform(ca_lines(F.col("content")), lambda line: residue_text(line).cast("long")))
    parts = files.filter(F.col("path").endswith(INPUT_SUFFIX)).select("dataset", strip_suffix(file_name("path"), INPUT_SUFFIX).alias("id"), last.alias("length"))
    parts = parts.groupBy("dataset", "id").agg(F.max("length").alias("length")).filter("length is not null")
    fragment = F.col("id").rlike(FRAGMENT)
    return parts.join(known, ["dataset", "id"], "left_semi").select(
        "dataset", "id", F.when(fragment, F.regexp_extract("id", FRAGMENT, 1)).otherwise(F.col("id")).alias("protein"),
        F.when(fragment, (F.regexp_extract("id", FRAGMENT, 2).try_cast("long") - 1) * STEP).otherwise(0).alias("before"), "length",
    )


def domains_once(parts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The domains of all parts, each from the part whose middle is nearest to the domain's own.

    Parts are dealt into cells of ``STEP`` residues, so a domain meets only those around its middle.
    Positions are doubled, which keeps middles whole. Domains without readable ranges all stay.
    """
    ends = F.when(F.col("chopping").rlike(RANGES), F.transform(F.split("chopping", "[-_]"), lambda number: number.cast("long")))
    domains = catalogue.withColumn("ends", ends).join(parts, ["dataset", "id"]).select(
        "dataset", "protein", "id", "dom_plddt", "cath",
        (F.array_min("ends") + F.array_max("ends") + 2 * F.col("before")).alias("middle"), (2 * F.col("before") + 1 + F.col("length")).alias("centre"),
    ).withColumn("cell", F.floor(F.col("middle") / (2 * STEP)))
    first, last = F.col("before") + 1, F.col("before") + F.col("length")
    others = parts.filter("length > 0").select(
        "dataset", "protein", F.col("id").alias("other"), (2 * first).alias("first"), (2 * last).alias("last"), (first + last).alias("other_centre"),
        F.explode(F.sequence(F.floor(first / STEP), F.floor(last / STEP))).alias("cell"),
    )
    d, o = domains.alias("d"), others.alias("o")
    away, other_away = F.abs(F.col("centre") - F.col("middle")), F.abs(F.col("other_centre") - F.col("middle"))
    same = [F.col(f"d.{name}") == F.col(f"o.{name}") for name in ("dataset", "protein", "cell")]
    better = (F.col("other") != F.col("d.id")) & F.col("middle").between(F.col("first"), F.col("last"))
    better &= (other_away < away) | ((other_away == away) & (F.col("other") < F.col("d.id")))
    return d.join(o, same[0] & same[1] & same[2] & better, "left_anti").select("dataset", "protein", "dom_plddt", "cath")


def merge_protein_fragments(files: DataFrame, segments: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``dataset, protein, n_parts, n_domains, mean_plddt, class_counts``: one row per whole protein.

    A domain that several overlapping fragments show counts once.
    """
    known = segments.select("dataset", F.col("filename").alias("id")).union(catalogue.select("dataset", "id"))
    parts = protein_parts(files, known)
    classes = domains_once(parts, catalogue).groupBy("dataset", "protein", "cath").agg(
        F.count(F.lit(1)).alias("n"), F.sum("dom_plddt").alias("plddt_sum"), F.count("dom_plddt").alias("plddt_n")
    )
    counts = F.map_from_entries(F.array_sort(F.collect_list(F.when(F.col("cath").isNotNull(), F.struct("cath", "n")))))
    domains = classes.groupBy("dataset", "protein").agg(
        F.sum("n").alias("n_domains"), exact_mean(F.sum("plddt_sum"), F.sum("plddt_n")).alias("mean_plddt"), F.to_json(counts).alias("class_counts")
    )
    proteins = parts.groupBy("dataset", "protein").agg(F.count(F.lit(1)).alias("n_parts"))
    return proteins.join(domains, ["dataset", "protein"], "left").select(
        "dataset", "protein", "n_parts", F.coalesce("n_domains", F.lit(0)).alias("n_domains"), "mean_plddt", F.coalesce("class_counts", F.lit("{}")).alias("class_counts")
    )


def map_protein_regions(files: DataFrame, segments: DataFrame, hits: DataFrame) -> DataFrame:
    """Every structure as a row of regions: its domains, and the stretches that belong to none.

    A region is a longest run of residues of one domain, or of none; residues in several domains
    belong to the first. Files are reduced to residue numbers and confidences before they are
    grouped by structure, and all later steps keep that grouping.
    """
    records = files.filter(F.col("path").endswith(INPUT_SUFFIX)).select(
        "dataset", strip_suffix(file_name("path"), INPUT_SUFFIX).alias("id"), residue_confidences(F.col("content")).alias("records")
    ).groupBy("dataset", "id").agg(F.flatten(F.collect_list("records")).alias("records"))
    span = F.struct("domain_no", "start_res", "end_res", "query")
    domains = parse_domain_ranges(segments).groupBy("dataset", F.col("filename").alias("id")).agg(F.array_sort(F.collect_list(span)).alias("spans"))
    residues = records.join(domains, ["dataset", "id"], "left").select("dataset", "id", "spans", F.explode("records").alias("record"))
    holding = F.filter("spans", lambda span: F.col("record.residue").between(span["start_res"], span["end_res"]))
    residues = residues.select("dataset", "id", "record.*", F.get(holding, F.lit(0))["query"].alias("query"))
    chain = Window.partitionBy("dataset", "id").orderBy("residue")
    starts = (F.row_number().over(chain) == 1) | ~F.col("query").eqNullSafe(F.lag("query").over(chain))
    numbered = residues.withColumn("starts", starts.cast("int")).withColumn("region_no", F.sum("starts").over(chain.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    regions = numbered.groupBy("dataset", "id", "region_no").agg(
        F.min("residue").alias("start_res"), F.max("residue").alias("end_res"), F.count(F.lit(1)).alias("n_residues"), F.first("query").alias("query"),
        exact_mean(F.sum("conf"), F.count("conf")).alias("mean_confidence"),
    )
    classes = best_hits(hits).select("dataset", "query", json_string_field("metadata").alias("cath"))
    return regions.join(classes, ["dataset", "query"], "left").select(
        "dataset", "id", "region_no", "start_res", "end_res", "n_residues", "query", "cath", "mean_confidence"
    )
