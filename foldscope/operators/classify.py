"""Predicting a domain's class from its embedding with a nearest-centroid model.

Training rows are labelled library entries and labelled tool hits. The model is one unit
centroid per class: vectors are normalised, averaged per class with ``Summarizer`` (a JVM
aggregate with partial aggregation, so a class holding a large share of rows is no problem) and
normalised again. The centroid table has one row per class, so it is small and bounded by the
number of classes; scoring reuses the blocked search against it as a library.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldscope.functions import json_string_field
from foldscope.operators.hits import HIT_KEY
from foldscope.operators.search import DEFAULT_SHARD_BYTES, nearest_entries, stage_entries, valid_vectors


def unit(v: Column) -> Column:
    """A vector divided by its length (as doubles)."""
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    return F.transform(v, lambda x: x.cast("double") / norm)


def best_hit_labels(hits: DataFrame, rank: str = "1") -> DataFrame:
    """``query, label, batch_id`` from distinct best-rank hit rows with a string class; queries
    whose best-rank rows disagree on the class are left out."""
    rows = (
        hits.select(*HIT_KEY, "query", "emb_rank", "metadata")
        .dropDuplicates(HIT_KEY)
        .filter(F.col("emb_rank") == rank)
        .withColumn("cath", json_string_field("metadata"))
        .filter(F.col("cath").isNotNull())
    )
    return (
        rows.groupBy("query")
        .agg(F.min("cath").alias("lo"), F.max("cath").alias("hi"), F.min("batch_id").alias("batch_id"))
        .filter(F.col("lo") == F.col("hi"))
        .select("query", F.col("lo").alias("label"), "batch_id")
    )


def train_centroids(training: DataFrame) -> DataFrame:
    """One unit centroid per class from ``label, embedding`` rows: ``label, centroid``."""
    vectors = training.select("label", array_to_vector(unit(F.col("embedding"))).alias("v"))
    means = vectors.groupBy("label").agg(Summarizer.mean(F.col("v")).alias("m"))
    return means.select("label", unit(vector_to_array("m")).alias("centroid"))


def predict_classes(domains: DataFrame, centroids: list[str]) -> DataFrame:
    """``query, predicted``: the class whose centroid, of all shards of the model, is closest by cosine."""
    matches = nearest_entries(domains, centroids, k=1)
    return matches.select("query", F.col("cath").alias("predicted"))


def stage_centroids(centroids: DataFrame, path: str, max_shard_bytes: int = DEFAULT_SHARD_BYTES) -> list[str]:
    """Save the model's centroids as a search library (class as target and class)."""
    entries = centroids.select(
        F.col("label").alias("target"),
        F.lit("").alias("metadata"),
        F.col("label").alias("cath"),
        F.col("centroid").cast("array<float>").alias("embedding"),
    )
    return stage_entries(entries, path, max_shard_bytes)


def labelled_library(library: DataFrame) -> DataFrame:
    """Library entries with a valid vector and a string class, as ``label, embedding``."""
    return (
        valid_vectors(library, "target")
        .withColumn("label", json_string_field("metadata"))
        .filter(F.col("label").isNotNull())
        .select("label", "embedding")
    )
