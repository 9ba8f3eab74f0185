"""Cleaning a text corpus for training, stage by stage.

Each stage takes the documents that the one before it kept and applies one operator of
``foldscope.llm`` to all of them. ``run`` writes every stage's result before the next one reads it,
so a stage that is lost can start from its input again.

Rows with equal or missing ids are handled one by one. Columns other than ``doc_id``, ``text`` and
``n_chars`` pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldscope.llm import bpe, decontaminate, queries, simhash, suffix_dedup, toxicity
from foldscope.llm.frames import join_small, numbered, saved
from foldscope.tables import read_table

KEY, SPANS = "corpus_row", "corpus_row_spans"


def _by_key(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents with a unique key, and the operators' view of them: key and text alone."""
    docs = numbered(docs, KEY)
    return docs, docs.select(F.col(KEY).alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose key is not among the ids of ``rejected``."""
    rejected = saved(rejected.select(F.col("id").alias(KEY)), "rejected")
    return join_small(docs, rejected, KEY, "left_anti", row_bytes=16).drop(KEY)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the toxicity model does not reject; it learns from the labelled ones."""
    labels = read_table(spark, sf_dir, "labels").filter(~queries.held_out(F.col("doc_id")))
    # Labels name documents by their own ids, which the unique key may replace.
    chain = toxicity.learnt(docs, labels)
    docs, texts = _by_key(docs)
    return _without(docs, toxicity.scored(texts, chain).filter(F.col("score") >= queries.TOXIC))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    docs, texts = _by_key(docs)
    return _without(docs, simhash.near_duplicates(texts).filter("key <> first_key"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has; ``n_chars`` follows the text."""
    docs, texts = _by_key(docs)
    repeats = suffix_dedup.repeated_spans(texts.withColumnRenamed("doc_id", "key"))
    repeats = saved(repeats.select(F.col("key").alias(KEY), F.col("spans").alias(SPANS)), "repeats")
    docs = join_small(docs, repeats, KEY, "left", row_bytes=24)
    whole = F.col(SPANS).isNull()
    cut = suffix_dedup.text_without_spans(F.when(~whole, F.col("text")), SPANS)  # whole texts stay out of Python
    docs = docs.withColumn("text", F.when(whole, F.col("text")).otherwise(cut)).drop(KEY, SPANS)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that are not contaminated with benchmark text."""
    docs, texts = _by_key(docs)
    found = decontaminate.contamination(texts, read_table(spark, sf_dir, "benchmark"))
    return _without(docs, found.filter("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded``: each document's token ids (32-bit, little-endian) and the text they stand for."""
    rows = bpe.encode_and_decode(docs, queries.tokenizer_file("word_bpe_49k.json"))
    return rows.select(F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark text", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
