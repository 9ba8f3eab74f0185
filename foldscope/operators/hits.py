"""The tool's hit table: ids, classes, per-structure results and per-dataset summaries.

A hit row is one line of a ``_search.tsv`` output. Rows that share ``(batch_id, row_no)`` are
redeliveries of the same line and count once. Every aggregate below starts from
``structure_class_totals``, which shuffles the hit rows exactly once, clustered by
``(dataset, id)``; deduplication, per-class counts and per-structure results all reuse that
partitioning, and per-dataset totals use partial (map-side) aggregation, so a dataset or class
holding a large share of all rows never lands on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldscope.functions import (
    DOMAIN_SEPARATOR,
    exact_mean,
    exact_sum,
    is_decimal,
    json_field_problem,
    json_string_field,
    structure_id,
)

HIT_KEY = ["batch_id", "row_no"]

# Columns of the tool's _search.tsv, in the order the tool writes them.
HIT_COLUMNS = [
    "query", "chopping", "conf", "dom_plddt", "emb_rank", "target",
    "cos_sim", "q_len", "t_len", "len_ratio", "metadata",
]

# Columns of the tool's _segment.tsv, in the order the tool writes them.
SEGMENT_COLUMNS = ["filename", "nres", "nres_dom", "nres_ndr", "ndom", "piou", "runtime", "result"]


def distinct_rows(rows: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per delivery key: redelivered copies of an output line count once."""
    return rows.dropDuplicates(key or HIT_KEY)


def with_structure_id(hits: DataFrame, sep: str = DOMAIN_SEPARATOR) -> DataFrame:
    """Add ``id``: the structure a hit belongs to, the query text before the first separator."""
    return hits.withColumn("id", structure_id("query", sep))


def with_class(hits: DataFrame, field: str = "cath") -> DataFrame:
    """Add ``cath`` (the metadata's string class, exact text) and ``reason`` (why it has none)."""
    return hits.withColumn("cath", json_string_field("metadata", field)).withColumn(
        "reason", json_field_problem("metadata", field)
    )


def require_class(hits: DataFrame, field: str = "cath") -> DataFrame:
    """Add ``cath``, failing the job on the first row whose metadata has no string class.

    The strict alternative to quarantining rejects: evaluation raises with the row's query and
    the reason instead of silently dropping it.
    """
    problem = json_field_problem("metadata", field)
    message = F.concat(F.lit("hit metadata without a usable class ("), problem, F.lit("): "), F.col("query"))
    return hits.withColumn(
        "cath", F.when(problem.isNull(), json_string_field("metadata", field)).otherwise(F.raise_error(message))
    )


def hit_structure_ids(hits: DataFrame, sep: str = DOMAIN_SEPARATOR) -> DataFrame:
    """Every distinct hit row with the id of its structure."""
    return with_structure_id(distinct_rows(hits.select("batch_id", "row_no", "dataset", "query")), sep).select(
        "batch_id", "row_no", "dataset", "query", "id"
    )


def hit_classes(hits: DataFrame) -> DataFrame:
    """Distinct hit rows whose metadata holds a string class, with that class."""
    rows = distinct_rows(hits.select("batch_id", "row_no", "dataset", "query", "metadata"))
    return (
        rows.withColumn("cath", json_string_field("metadata"))
        .filter(F.col("cath").isNotNull())
        .select("batch_id", "row_no", "dataset", "query", "cath")
    )


def hit_metadata_rejects(hits: DataFrame) -> DataFrame:
    """Distinct hit rows whose metadata carries no usable class, with the reason.

    Together with ``hit_classes`` this holds every distinct hit row exactly once.
    """
    rows = distinct_rows(hits.select("batch_id", "row_no", "dataset", "query", "metadata"))
    return (
        rows.withColumn("reason", json_field_problem("metadata"))
        .filter(F.col("reason").isNotNull())
        .select("batch_id", "row_no", "dataset", "query", "metadata", "reason")
    )


def redelivered_rows(hits: DataFrame, segments: DataFrame) -> DataFrame:
    """Delivery keys that occur more than once in either tool table, with their number of copies."""

    def copies(rows: DataFrame, table_name: str) -> DataFrame:
        return (
            rows.groupBy("batch_id", "row_no")
            .agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1)
            .select(F.lit(table_name).alias("table_name"), "batch_id", "row_no", "copies")
        )

    return copies(hits.select(*HIT_KEY), "search_hits").unionByName(copies(segments.select(*HIT_KEY), "segment_rows"))


def classified_hits(hits: DataFrame, sep: str = DOMAIN_SEPARATOR) -> DataFrame:
    """Distinct hit rows that have a class, with ``id`` and ``cath``, clustered by ``(dataset, id)``.

    The class and id are computed before the shuffle (narrow), rows without a class are dropped
    before it, and the redelivery dedup runs on the already clustered rows, so this is one shuffle.
    """
    rows = (
        hits.select("dataset", "batch_id", "row_no", "query", "dom_plddt", "metadata")
        .withColumn("id", structure_id("query", sep))
        .withColumn("cath", json_string_field("metadata"))
        .filter(F.col("cath").isNotNull())
        .drop("metadata")
    )
    return rows.repartition("dataset", "id").dropDuplicates(["dataset", "id", *HIT_KEY])


def structure_class_totals(hits: DataFrame, sep: str = DOMAIN_SEPARATOR) -> DataFrame:
    """Per structure and class: hit rows ``n`` and the exact sum and count of numeric confidences."""
    return classified_hits(hits, sep).groupBy("dataset", "id", "cath").agg(
        F.count(F.lit(1)).alias("n"),
        exact_sum("dom_plddt").alias("plddt_sum"),
        F.count(F.when(is_decimal("dom_plddt"), 1)).alias("plddt_n"),
    )


def structure_class_counts(hits: DataFrame) -> DataFrame:
    """Hit rows per structure and class; every row counts, two rows for one domain included."""
    return structure_class_totals(hits).select("dataset", "id", "cath", "n")


def per_structure(totals: DataFrame) -> DataFrame:
    """Per-structure results from per-(structure, class) totals."""
    return totals.groupBy("dataset", "id").agg(
        F.sum("n").alias("n_hits"),
        F.count(F.lit(1)).alias("n_classes"),
        F.sum("plddt_n").alias("n_values"),
        exact_mean(F.sum("plddt_sum"), F.sum("plddt_n")).alias("mean_plddt"),
        F.to_json(F.map_from_entries(F.array_sort(F.collect_list(F.struct("cath", "n"))))).alias("class_counts"),
    )


def structure_summary(hits: DataFrame) -> DataFrame:
    """One row per classified structure: n_hits, n_classes, n_values, mean_plddt and class_counts."""
    return per_structure(structure_class_totals(hits))


def structure_mean(hits: DataFrame) -> DataFrame:
    """Mean numeric confidence over each classified structure's hit rows (NULL when none is numeric)."""
    return structure_summary(hits).select("dataset", "id", "n_values", "mean_plddt")


def structure_results(hits: DataFrame) -> DataFrame:
    """One nested result per classified structure: mean confidence and a class-to-count JSON object.

    Class keys are sorted by code point, so the text does not depend on partitioning or row order.
    """
    return structure_summary(hits).select("dataset", "id", "mean_plddt", "class_counts")


def drop_unmatched(results: DataFrame) -> DataFrame:
    """Keep structures with at least one class (a structure without hits never counts as zero)."""
    return results.filter(F.col("n_classes") > 0)


def dataset_class_summary(hits: DataFrame) -> DataFrame:
    """Hit rows per dataset and class, the sum of every structure's class counts."""
    return structure_class_totals(hits).groupBy("dataset", "cath").agg(F.sum("n").alias("n"))


# Exact decimal type for adding structure means (confidences are below 10^3 and a dataset has far
# fewer than 10^17 structures), so dataset sums do not depend on order or partitioning.
MEAN_SUM_TYPE = "decimal(38,18)"


def dataset_stats_from_means(means: DataFrame) -> DataFrame:
    """Unweighted mean and population std of non-null structure means, per dataset.

    Both are order-independent: the mean comes from an exact decimal sum, and the spread is a
    second pass summing squared deviations from that mean, also exactly (no cancellation, and
    exactly 0.0 for a single structure). The per-dataset means joined back are one row per
    dataset, which adaptive execution measures and broadcasts at run time; the hit shuffle under
    both passes is the same exchange, which Spark reuses.
    """
    valid = means.filter(F.col("mean_plddt").isNotNull()).select("dataset", "mean_plddt")
    centre = valid.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_structures"),
        F.sum(F.col("mean_plddt").cast(MEAN_SUM_TYPE)).alias("_total"),
    ).select("dataset", "n_structures", (F.col("_total").cast("double") / F.col("n_structures")).alias("mean"))
    squares = (
        valid.join(centre.select("dataset", "mean"), "dataset")
        .select("dataset", F.pow(F.col("mean_plddt") - F.col("mean"), 2).cast(MEAN_SUM_TYPE).alias("sq"))
        .groupBy("dataset")
        .agg(F.sum("sq").alias("_squares"))
    )
    return centre.join(squares, "dataset").select(
        "dataset",
        "n_structures",
        F.col("mean").alias("mean_plddt"),
        F.sqrt(F.col("_squares").cast("double") / F.col("n_structures")).alias("plddt_std"),
    )


def dataset_stats(hits: DataFrame) -> DataFrame:
    """Mean of per-structure mean confidence and its population standard deviation, per dataset."""
    return dataset_stats_from_means(structure_mean(hits))


def top_classes(summary: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent classes per dataset (ties by class text), with their share of classified hits."""
    by_count = Window.partitionBy("dataset").orderBy(F.col("n").desc(), F.col("cath").asc())
    per_dataset = Window.partitionBy("dataset")
    return (
        summary.withColumn("share", F.col("n") / F.sum("n").over(per_dataset))
        .withColumn("rank", F.row_number().over(by_count))
        .filter(F.col("rank") <= k)
        .select("dataset", F.col("rank").cast("int").alias("rank"), "cath", "n", "share")
    )


def class_level_rollup(summary: DataFrame, levels: int = 4) -> DataFrame:
    """Class counts rolled up the dotted class hierarchy; level 0 is the dataset total under code ''."""
    parts = F.split(F.col("cath"), r"\.", -1)
    codes = F.array(
        F.struct(F.lit(0).alias("level"), F.lit("").alias("code")),
        *[
            F.struct(
                F.lit(level).alias("level"),
                F.when(F.size(parts) >= level, F.array_join(F.slice(parts, 1, level), ".")).alias("code"),
            )
            for level in range(1, levels + 1)
        ],
    )
    return (
        summary.select("dataset", "n", F.explode(codes).alias("c"))
        .filter(F.col("c.code").isNotNull())
        .groupBy("dataset", F.col("c.level").cast("int").alias("level"), F.col("c.code").alias("code"))
        .agg(F.sum("n").alias("n"))
    )


def approx_plddt_quantiles(means: DataFrame, quantiles=(0.1, 0.25, 0.5, 0.75, 0.9), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of non-null structure means per dataset (Greenwald-Khanna sketches).

    Each returned value is one of the dataset's means; rank error is at most 1/accuracy.
    """
    qs = list(quantiles)
    return (
        means.filter(F.col("mean_plddt").isNotNull())
        .groupBy("dataset")
        .agg(F.percentile_approx("mean_plddt", qs, accuracy).alias("values"))
        .select("dataset", F.posexplode("values").alias("i", "value"))
        .select("dataset", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), "value")
    )


def approx_class_structure_counts(hits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct structures per dataset and class, from HyperLogLog++ sketches.

    Redelivered rows do not change a distinct count, so no dedup shuffle is needed: sketches are
    built map-side and only they are shuffled, by (dataset, class).
    """
    rows = (
        hits.select("dataset", "query", "metadata")
        .withColumn("cath", json_string_field("metadata"))
        .filter(F.col("cath").isNotNull())
        .withColumn("id", structure_id("query"))
    )
    return rows.groupBy("dataset", "cath").agg(F.approx_count_distinct("id", rsd).alias("structures"))


def structures_without_hits(segments: DataFrame, hits: DataFrame, sep: str = DOMAIN_SEPARATOR) -> DataFrame:
    """Structures the tool processed (segment rows) that got no class, with the reason.

    'no_domains' when the segment result is blank, 'no_hits' when no hit row names the structure,
    otherwise 'bad_metadata' (its hit rows all lack a usable class).
    """
    first_segment = segments.groupBy("dataset", "filename").agg(
        F.min(F.struct("batch_id", "row_no", "ndom", "result")).alias("s")
    )
    hit_state = (
        hits.select("dataset", "query", "metadata")
        .withColumn("id", structure_id("query", sep))
        .groupBy("dataset", "id")
        .agg(F.max(json_string_field("metadata").isNotNull()).alias("has_class"))
    )
    joined = first_segment.join(
        hit_state, (first_segment.dataset == hit_state.dataset) & (first_segment.filename == hit_state.id), "left"
    )
    blank = F.coalesce(F.trim(F.col("s.result")), F.lit("")) == ""
    return joined.filter(~F.coalesce(F.col("has_class"), F.lit(False))).select(
        first_segment.dataset.alias("dataset"),
        F.col("filename").alias("id"),
        F.col("s.ndom").alias("ndom"),
        F.when(blank, "no_domains").when(F.col("has_class").isNull(), "no_hits").otherwise("bad_metadata").alias("reason"),
    )


def domain_lengths(hits: DataFrame) -> DataFrame:
    """Domain lengths per dataset and class from the tool's chopping text.

    A domain's length is the residues its ranges cover (``s-e`` joined by '_', ends included);
    rows whose chopping is not such text are left out. Hit rows that share ``(batch_id,
    row_no)`` count once, and only rows with a string class count. Partial aggregation keeps a
    class with a large share of rows off any single task.
    """
    ranges = F.split(F.col("chopping"), "_", -1)
    valid = F.forall(ranges, lambda r: r.rlike(r"^[0-9]+-[0-9]+\z"))
    length = F.aggregate(
        ranges, F.lit(0).cast("bigint"),
        lambda acc, r: acc + F.split(r, "-").getItem(1).cast("bigint") - F.split(r, "-").getItem(0).cast("bigint") + 1,
    )
    rows = (
        distinct_rows(hits.select("batch_id", "row_no", "dataset", "chopping", "metadata"))
        .withColumn("cath", json_string_field("metadata"))
        .filter(F.col("cath").isNotNull() & F.col("chopping").isNotNull() & valid)
        .withColumn("length", length)
    )
    return rows.groupBy("dataset", "cath").agg(
        F.count(F.lit(1)).alias("n_domains"),
        F.avg("length").alias("mean_length"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
        F.count_if(F.col("length") < 40).alias("n_short"),
    )
