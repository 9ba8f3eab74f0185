"""Jobs that search the fold library, rebuild hit tables without the tool, and learn classes.

The library (and the class centroids) are staged under a fresh folder in the shared checkpoint
root before scoring; see ``foldscope.operators.search``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldscope.operators import classify as C
from foldscope.operators import families as FAM
from foldscope.operators import hits as H
from foldscope.operators import matches as M
from foldscope.operators import render as R
from foldscope.operators import search as X
from foldscope.operators import structures as S
from foldscope.operators.domains import domain_catalogue
from foldscope.session import work_dir
from foldscope.sinks import write_keyed_files
from foldscope.tables import read_table


def _domains(spark: SparkSession, root: str) -> DataFrame:
    return X.valid_vectors(read_table(spark, root, "domain_embeddings"), "query")


def best_matches(spark: SparkSession, root: str, k: int = 1, method: str = "exact") -> DataFrame:
    """The k best library entries for every valid domain vector."""
    shards = X.stage_library(read_table(spark, root, "fold_library"), f"{work_dir(spark, 'library')}/entries")
    return X.nearest_entries(_domains(spark, root), shards, k=k, method=method)


def library_search(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """Each domain's k most similar library entries by cosine, with their classes."""
    return best_matches(spark, root, k).select("query", "rank", "target", "score", "cath")


def library_search_approx(spark: SparkSession, root: str, index: str = "scan") -> DataFrame:
    """Approximate nearest library entry per domain.

    ``index='scan'`` scores half-precision copies of the library to pick 16 candidates per domain
    and re-scores those exactly. ``index='ivf'`` splits the library into k-means lists and scores
    only the members of each domain's closest lists, which pays off for very large libraries.
    """
    if index == "ivf":
        shards = X.stage_inverted_lists(read_table(spark, root, "fold_library"), f"{work_dir(spark, 'library_ivf')}/entries")
        matches = X.nearest_entries(_domains(spark, root), shards, k=1, method="ivf")
    else:
        matches = best_matches(spark, root, 1, method="approx")
    return matches.select("query", "target", "score", "cath")


def novel_domains(spark: SparkSession, root: str, max_score: float = 0.5) -> DataFrame:
    """Domains whose closest library entry scores below ``max_score``: candidate new folds.

    Returns ``query, target, score`` of each such domain's best entry (the nearest known fold).
    """
    return best_matches(spark, root, 1).filter(F.col("score") < max_score).select("query", "target", "score")


def match_significance(spark: SparkSession, root: str) -> DataFrame:
    """Each domain's best library match, and how often one as close arises by chance."""
    return M.match_significance(best_matches(spark, root, 1), read_table(spark, root, "fold_library"))


def match_domains_across_organisms(spark: SparkSession, root: str) -> DataFrame:
    """Domains of different organisms that are each other's closest match."""
    catalogue = domain_catalogue(read_table(spark, root, "segment_rows"), read_table(spark, root, "search_hits"))
    return M.match_domains_across_organisms(catalogue, read_table(spark, root, "domain_embeddings"))


def _domain_table(spark: SparkSession, root: str) -> DataFrame:
    """Domains with their chopping text and recomputed confidence."""
    segments = read_table(spark, root, "segment_rows")
    ranges = S.parse_domain_ranges(segments)
    chopping = ranges.groupBy("dataset", "filename", "query").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("range_no", "start_res", "end_res"))),
                lambda r: F.concat(r["start_res"].cast("string"), F.lit("-"), r["end_res"].cast("string")),
            ),
            "_",
        ).alias("chopping")
    )
    confidence = S.domain_confidence(read_table(spark, root, "structure_files"), segments).select(
        "dataset", "query", "dom_plddt"
    )
    return chopping.join(confidence, ["dataset", "query"], "left")


def build_hit_table(spark: SparkSession, root: str) -> DataFrame:
    """A tool-like hit table from recomputed domain confidence and the best library match."""
    matches = best_matches(spark, root, 1).select("query", "target", F.col("score").alias("cos_sim"), "metadata")
    return _domain_table(spark, root).join(matches, "query").select(
        "dataset", "query", "chopping", "dom_plddt", "target", "cos_sim", "metadata"
    )


def tool_vs_library_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How often the tool's best-hit class equals the nearest library entry's class, per dataset."""
    hits = read_table(spark, root, "search_hits")
    tool = (
        hits.select(*H.HIT_KEY, "dataset", "query", "emb_rank", "metadata")
        .dropDuplicates(H.HIT_KEY)
        .filter(F.col("emb_rank") == "1")
        .withColumn("cath", H.json_string_field("metadata"))
        .filter(F.col("cath").isNotNull())
        .groupBy("dataset", "query")
        .agg(F.min("cath").alias("lo"), F.max("cath").alias("hi"))
        .filter(F.col("lo") == F.col("hi"))
        .select("dataset", "query", F.col("lo").alias("tool_class"))
    )
    library = best_matches(spark, root, 1).filter(F.col("cath").isNotNull()).select("query", F.col("cath").alias("lib_class"))
    both = tool.join(library, "query")
    return both.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_domains"),
        F.count_if(F.col("tool_class") == F.col("lib_class")).alias("n_same"),
    ).withColumn("agreement", F.col("n_same") / F.col("n_domains"))


def reclassify_without_tool(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-structure results rebuilt from the files and embeddings alone.

    Writes the derived hit table and the per-structure search, segment and '.parsed' files of a
    run with the tool under ``out``.
    """
    target = (out or work_dir(spark, "reclassify")).rstrip("/")
    segments = read_table(spark, root, "segment_rows")
    confidence = S.domain_confidence(read_table(spark, root, "structure_files"), segments)
    matches = best_matches(spark, root, 1).filter(F.col("cath").isNotNull())
    counted = confidence.join(matches.select("query", "target", "score", "cath", "metadata"), "query")
    counted.select("dataset", "query", "filename", "dom_plddt", "target", F.col("score").alias("cos_sim"), "metadata").write.mode(
        "overwrite"
    ).parquet(f"{target}/hit_table")
    derived = spark.read.parquet(f"{target}/hit_table")
    per_structure = derived.groupBy("dataset", F.col("filename").alias("id")).agg(
        F.count(F.lit(1)).alias("n_domains"),
        F.count_distinct(H.json_string_field("metadata")).alias("n_classes"),
        F.avg("dom_plddt").alias("mean_plddt"),
    )
    totals = derived.groupBy("dataset", F.col("filename").alias("id"), H.json_string_field("metadata").alias("cath")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("dom_plddt").cast("decimal(38,12)")).alias("plddt_sum"),
        F.count("dom_plddt").alias("plddt_n"),
    )
    # One derived "batch" per dataset; its rows are numbered by domain within each structure.
    place = F.row_number().over(Window.partitionBy("dataset", "filename").orderBy("query"))
    rows = derived.withColumns({"batch_id": F.lit(0), "row_no": place, "dom_plddt": R.plain_decimal("dom_plddt"), "cos_sim": R.plain_decimal("cos_sim")})
    texts = R.render_parsed(totals).unionByName(R.split_hits(rows, ["query", "dom_plddt", "target", "cos_sim", "metadata"]))
    classified = derived.select("dataset", "filename").distinct()
    texts = texts.unionByName(R.split_segments(segments.join(classified, ["dataset", "filename"], "left_semi")))
    write_keyed_files(texts, f"{target}/reports").count()
    return per_structure


def domain_similarity_clusters(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Domain families: connected components of the cosine >= threshold graph."""
    domains = read_table(spark, root, "domain_embeddings")
    return FAM.domain_similarity_clusters(spark, domains, work_dir(spark, "families"), threshold)


def predict_domain_class(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Nearest-centroid class prediction trained on library entries and even-batch tool labels,
    scored on the odd-batch labelled domains. The centroids are saved under ``model_dir``."""
    model = (model_dir or work_dir(spark, "class_model")).rstrip("/")
    labels = C.best_hit_labels(read_table(spark, root, "search_hits"))
    vectors = _domains(spark, root).select("query", "embedding")
    labelled = labels.join(vectors, "query")
    training = labelled.filter(F.col("batch_id") % 2 == 0).select("label", "embedding").unionByName(
        C.labelled_library(read_table(spark, root, "fold_library"))
    )
    shards = C.stage_centroids(C.train_centroids(training), f"{model}/centroids")
    test = labelled.filter(F.col("batch_id") % 2 == 1)
    predicted = C.predict_classes(test.select("query", "embedding"), shards)
    return test.select("query", "label").join(predicted, "query", "left")
