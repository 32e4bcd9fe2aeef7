"""Pretrained word vectors: parsing with rejects, and the classifier's embedding rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_vector_lines(lines: DataFrame, dim: int = 50) -> DataFrame:
    """Split ``line`` on single spaces: word, then numbers. Adds ``word``, ``vector``, ``valid``.

    A line is valid with exactly ``dim`` numbers that all parse as floats.
    """
    parts = F.split(F.col("line"), " ", -1)
    nums = F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), lambda x: F.when(x.rlike(NUMBER), x.try_cast("float")))
    staged = lines.select("line_no", "line", F.get(parts, 0).alias("word"), nums.alias("vector"),
                          (F.size(parts) - 1).alias("_n"))
    valid = (F.col("_n") == dim) & F.forall("vector", lambda x: x.isNotNull()) & F.col("word").isNotNull()
    return staged.withColumn("valid", F.coalesce(valid, F.lit(False))).drop("_n")


def word_vectors(parsed: DataFrame) -> DataFrame:
    """One row per word from valid lines; the line with the greatest line_no wins."""
    ok = parsed.where("valid")
    return ok.groupBy("word").agg(F.max_by("vector", "line_no").alias("vector"))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("valid")).select("line_no", "line")


def embedding_matrix(vocab: DataFrame, vectors: DataFrame, dim: int = 50) -> DataFrame:
    """One row per index 0..max(idx): the word's vector, zeros for 0 and for words without one.

    The index range is bounded by the vocabulary size cap.
    """
    top = vocab.agg(F.coalesce(F.max("idx"), F.lit(0)).alias("m"))
    idxs = top.select(F.explode(F.sequence(F.lit(0), F.col("m"))).alias("idx"))
    joined = idxs.join(vocab.select("idx", "word"), "idx", "left").join(vectors, "word", "left")
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    return joined.select(
        F.col("idx").cast("int").alias("idx"),
        F.coalesce(F.col("vector"), zeros).alias("vector"),
        (F.col("vector").isNotNull() & (F.col("idx") > 0)).alias("found"),
    )
