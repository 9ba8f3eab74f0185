"""The domains that the tool found, each with its best match, and what is built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldscope.functions import DOMAIN_SEPARATOR, decimal_value, exact_mean, exact_sum, is_decimal, json_string_field, structure_id
from foldscope.operators.hits import HIT_KEY
from foldscope.operators.structures import INTEGER_PATTERN, parse_domain_ranges


def best_hits(hits: DataFrame) -> DataFrame:
    """Per ``dataset, query``, its hit of the smallest rank; of equal ranks the earliest row counts."""
    rank = F.when(F.trim("emb_rank").rlike(INTEGER_PATTERN), F.trim("emb_rank").cast("decimal(38,0)"))
    order = F.struct(rank.isNull().alias("unranked"), rank.alias("rank"), *HIT_KEY)
    best = F.struct("chopping", "dom_plddt", "target", "metadata")
    return hits.groupBy("dataset", "query").agg(F.min_by(best, order).alias("best")).select("dataset", "query", "best.*")


def domain_catalogue(segments: DataFrame, hits: DataFrame) -> DataFrame:
    """One row per domain: ``dataset, id, query, chopping, dom_plddt, target, cath``.

    Domains come from the segment results and from the hits. The residue ranges are those of the
    segment result, or else the hit's own text. Domains without a hit have no match.
    """
    ranges = parse_domain_ranges(segments).groupBy("dataset", "query").agg(
        F.array_sort(F.collect_list(F.struct("range_no", F.concat_ws("-", "start_res", "end_res").alias("text")))).alias("ranges")
    ).select("dataset", "query", F.array_join(F.col("ranges.text"), "_").alias("ranges"))
    rows = ranges.join(best_hits(hits), ["dataset", "query"], "full")
    return rows.select(
        "dataset", structure_id("query").alias("id"), "query", F.coalesce("ranges", "chopping").alias("chopping"),
        decimal_value("dom_plddt").alias("dom_plddt"), "target", json_string_field("metadata").alias("cath"),
    )


def domain_architectures(segments: DataFrame, hits: DataFrame) -> DataFrame:
    """How many structures of each dataset have the same classes in the same order along their chain.

    Structures count if they have two domains or more, one of them with a class. Domains without a
    class are written ``-``.
    """
    domains = parse_domain_ranges(segments).filter("range_no = 1").select("dataset", "filename", "query", "domain_no")
    classes = best_hits(hits).select("dataset", "query", json_string_field("metadata").alias("cath"))
    chains = domains.join(classes, ["dataset", "query"], "left").groupBy("dataset", "filename").agg(
        F.array_sort(F.collect_list(F.struct("domain_no", F.coalesce("cath", F.lit("-")).alias("cath")))).alias("domains"), F.count("cath").alias("known")
    ).filter((F.size("domains") > 1) & (F.col("known") > 0))
    counts = chains.groupBy("dataset", F.array_join(F.col("domains.cath"), "|").alias("architecture"), F.size("domains").cast("bigint").alias("n_domains")).agg(F.count(F.lit(1)).alias("n_structures"))
    counts = counts.groupBy("dataset", "architecture").agg(F.max("n_domains").alias("n_domains"), F.sum("n_structures").alias("n_structures"))
    everywhere = counts.groupBy("architecture").agg(F.count(F.lit(1)).alias("n_datasets"))
    return counts.join(everywhere, "architecture").select("dataset", "architecture", "n_domains", "n_structures", "n_datasets")


def relabelled_hits(hits: DataFrame, library: DataFrame, sep: str = DOMAIN_SEPARATOR) -> DataFrame:
    """Distinct hits with the class they were given, ``old``, and that of their target in ``library``, ``new``."""
    rows = hits.select("dataset", *HIT_KEY, structure_id("query", sep).alias("id"), "target", "dom_plddt", json_string_field("metadata").alias("old")).dropDuplicates(HIT_KEY)
    return rows.join(library.select("target", json_string_field("metadata").alias("new")), "target", "left")


def relabelled_totals(rows: DataFrame) -> DataFrame:
    """Hits and exact confidence sums of each structure and new class, with the hits whose class changed."""
    return rows.groupBy("dataset", "id", F.col("new").alias("cath")).agg(
        F.count(F.lit(1)).alias("n"), exact_sum("dom_plddt").alias("plddt_sum"), F.count(F.when(is_decimal("dom_plddt"), 1)).alias("plddt_n"),
        F.count_if(~F.col("old").eqNullSafe(F.col("new"))).alias("changed"), F.count("old").alias("had_class"),
    )


def relabelled_structures(totals: DataFrame) -> DataFrame:
    """``dataset, id, n_hits, n_changed, mean_plddt, class_counts`` of structures with an old or a new class."""
    known = F.col("cath").isNotNull()

    def total(name):
        return F.coalesce(F.sum(F.when(known, F.col(name))), F.lit(0))

    counts = F.map_from_entries(F.array_sort(F.collect_list(F.when(known, F.struct("cath", "n")))))
    rows = totals.groupBy("dataset", "id").agg(
        total("n").alias("n_hits"), F.sum("changed").alias("n_changed"), F.sum("had_class").alias("had_class"),
        exact_mean(F.sum(F.when(known, F.col("plddt_sum"))), total("plddt_n")).alias("mean_plddt"), F.to_json(counts).alias("class_counts"),
    )
    return rows.filter("had_class > 0 or n_hits > 0").drop("had_class")
