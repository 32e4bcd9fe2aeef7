"""Corpus pipeline: from the raw ``documents`` table to token ids.

``STAGES`` lists the steps in order. Each takes (spark, docs, data_dir), where ``docs``
is the stored result of the step before, and returns what goes on: the documents it
keeps, with all their columns, and at last the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm import bpe, exact_dedup, jaccard_join, mixing, quality_rules
from tidewell.llm.common import stage
from tidewell.llm.jobs import RANK_FILE, rotating_weights, tokenizer_file
from tidewell.sources.tables import read_table


def unused(docs: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores after it as it takes to be no column of the table."""
    taken = {column.lower() for column in docs.columns}
    out = []
    for name in names:
        while name in taken:
            name += "_"
        taken.add(name)
        out.append(name)
    return out


def with_keys(docs: DataFrame) -> DataFrame:
    """Add a last column that no two rows share: the doc_id, or a new number where that is null or repeated."""
    spark = docs.sparkSession
    key, of, new = unused(docs, "row_key", "of", "new")
    repeated = docs.groupBy(F.col("doc_id").alias(of)).count().where((F.col("count") > 1) & F.col(of).isNotNull()).select(of)
    repeated = stage(spark, repeated, "repeated_ids")
    number = F.xxhash64(F.monotonically_increasing_id(), F.lit("row"))
    own = F.when(F.col(of).isNull() & F.col("doc_id").isNotNull(), F.col("doc_id")).otherwise(F.col(new))
    keyed = docs.withColumn(new, number).join(repeated, F.col("doc_id") == F.col(of), "left").select(*docs.columns, own.alias(key))
    return stage(spark, keyed, "keyed")


def by_key(docs: DataFrame) -> DataFrame:
    """The documents with their key, the last column, in place of the doc_id."""
    key = docs.columns[-1]
    return docs.withColumn("doc_id", F.col(key)).drop(key)


def keep(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose key is a doc_id in ``kept``, with their own columns."""
    of, = unused(docs, "of")
    return docs.join(kept.select(F.col("doc_id").alias(of)), F.col(docs.columns[-1]) == F.col(of), "left_semi")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the rules keep, each with a key of its own for the steps that follow."""
    docs = with_keys(docs)
    return keep(docs, quality_rules.judge(by_key(docs)).where("kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return keep(docs, exact_dedup.exact_groups(by_key(docs)).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one of smallest key, of each group of similar documents."""
    return keep(docs, jaccard_join.similar_groups(by_key(docs)).where("doc_id = component_id"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated as often as the source mix takes them."""
    of, times, copy = unused(docs, "of", "times", "copy")
    mixed = mixing.mix(by_key(docs), rotating_weights).where("copies > 0").select(
        F.col("doc_id").alias(of), F.col("copies").alias(times))
    return docs.join(mixed, F.col(docs.columns[-1]) == F.col(of)).select(
        *docs.columns, F.explode(F.array_repeat(F.lit(1), F.col(times))).alias(copy)).drop(copy)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids) of every document in the mix."""
    return bpe.encode(docs, tokenizer_file(RANK_FILE))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact dedup", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_to_targets),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is stored before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for at, (name, apply) in enumerate(STAGES):
        docs = apply(spark, docs, data_dir)
        if at < len(STAGES) - 1:
            docs = stage(spark, docs, name.replace(" ", "_"))
    return docs
