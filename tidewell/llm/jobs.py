"""Corpus jobs over the ``documents`` table: each runs one operator and digests its result.

Every job takes (spark, data_dir). Tokenizer files are read from ``tokenizer_dir``, by
default the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.llm import (
    bpe,
    exact_dedup,
    jaccard_join,
    mixing,
    quality_model,
    quality_rules,
    repeated_spans,
    secret_scan,
    shared_passages,
    token_files,
)
from tidewell.session import work_dir
from tidewell.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> bytes:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_bytes()


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes they decode to."""
    documents = read_table(spark, data_dir, "documents")
    return bpe.encode(documents, tokenizer_file(RANK_FILE, tokenizer_dir), decoded=True).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return quality_rules.judge(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "soft_failures", "failure_rate")


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    return exact_dedup.exact_groups(read_table(spark, data_dir, "documents"))


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree by 75% or more."""
    return jaccard_join.similar_groups(read_table(spark, data_dir, "documents"), n=5, percent=75)


def write_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as bit-packed token files and describe each document from the files."""
    definition = tokenizer_file(TOKENIZER_FILE, tokenizer_dir).decode()
    manifest = token_files.write_shards(read_table(spark, data_dir, "documents"), definition, work_dir(spark, "ids"))
    return token_files.read_shards(spark, manifest).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def rotating_weights(totals: DataFrame) -> DataFrame:
    """Weights 5, 2, 1, repeating over the sources in code point order, null last."""
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3
    return totals.withColumn("weight", F.when(place == 0, 5.0).when(place == 1, 2.0).otherwise(1.0))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from every document."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"), rotating_weights, share=1.5, most=2)
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "copies")


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from ``labels.quality`` outside the held-out fold."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = quality_model.classify(read_table(spark, data_dir, "documents"), labels)
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def scan_documents(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document. ``ledger`` continues an earlier scan's ledger; by default a new one starts."""
    found = secret_scan.scan(read_table(spark, data_dir, "documents"), ledger or work_dir(spark, "ledger"))
    base = F.filter("findings", lambda x: x["place"] < len(secret_scan.BASE_RULES))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(rule.kind) for rule in secret_scan.BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("findings")).alias("spans"), "blob")


def remove_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    left = repeated_spans.remove_repeats(read_table(spark, data_dir, "documents"), length=200)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def find_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its passages of 50 words or more that others have, nearly or exactly, and its class by such links."""
    return shared_passages.passage_groups(read_table(spark, data_dir, "documents"), words=50, n=5, percent=75)
