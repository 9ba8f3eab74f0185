"""The text operators over whole tables: one function ``(spark, tables_dir)`` per job.

Each runs an operator with its production settings over every row and derives compact columns
(counts and digests) from its results, by which two runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldscope.llm import alignment, block_dedup, bpe, decontaminate, language_model, licences, phrases, quality, simhash, suffix_dedup, token_files, toxicity, urls
from foldscope.tables import read_table

#: Host and path rules for crawled pages.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
#: Documents whose score reaches this count as toxic.
TOXIC = 0.7


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id) -> F.Column:
    """Whether a document belongs to the third that models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of ids, and digests of ids and text."""
    rows = bpe.encode_and_decode(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return rows.select(
        F.col("id").alias("doc_id"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as read back from compressed token files: position, size and checksum."""
    files = token_files.write_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    rows = token_files.read_tokens(files)
    return rows.select(F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score and the number of offending spans of every document."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    rows = toxicity.toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))
    predicted = (F.col("score") >= TOXIC).cast("int").alias("predicted")
    return rows.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score", predicted, F.size("spans").alias("n_spans"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much benchmark text every document holds, and from how many items."""
    rows = decontaminate.contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return rows.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), "contaminated")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document, and the smallest id among its near copies."""
    rows = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return rows.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names, and whether it is a licence text as a whole."""
    return licences.licences(read_table(spark, tables_dir, "documents")).select(F.col("id").alias("doc_id"), "licences", "whole")


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occurred before."""
    rows = suffix_dedup.remove_repeats(read_table(spark, tables_dir, "documents"))
    return rows.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts behind the quality rules for every document, and whether the rules keep it."""
    rows = quality.judged(read_table(spark, tables_dir, "documents"))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return rows.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"), "kept")


def documents_without_repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without runs of 20 words that occurred before."""
    rows = block_dedup.remove_repeated_words(read_table(spark, tables_dir, "documents"))
    return rows.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def filtered_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule that fits each page's URL, if any, and whether to allow or block the page."""
    rows = urls.filter_urls(read_table(spark, tables_dir, "pages"), spark.createDataFrame(URL_RULES, "rule string, verdict string"))
    return rows.select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "unwanted")


def corpus_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language, with the counts behind their scores."""
    return phrases.best_collocations(read_table(spark, tables_dir, "documents")).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer correspond in every document."""
    files = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    rows, _ = alignment.aligned_tokens(read_table(spark, tables_dir, "documents"), *files)
    return rows.withColumnRenamed("id", "doc_id")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log10-probability by word counts and by a recurrent network, learnt without a fifth of the documents."""
    held_out = F.coalesce(F.crc32(F.col("id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    rows = language_model.likelihood(read_table(spark, tables_dir, "documents"), ~held_out)
    return rows.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), F.col("tokens").alias("n_tokens"), F.col("known").alias("n_known"), "train_tokens", "base_score", "score")
