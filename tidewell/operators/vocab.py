"""The classifier's word index: seeded splits, vocabulary fit and sequence encoding."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.hashing import md5_unit
from tidewell.functions.text import clean_post, word_index_tokens

# Split thresholds on the hashed unit value: train below 0.675, test below 0.9.
SPLIT_BOUNDS = (("train", 0.675), ("test", 0.9))


def split_ids(df: DataFrame, seed: str = "42", key: str = "id", bounds=SPLIT_BOUNDS) -> DataFrame:
    """One row per distinct key with its split, from md5(seed:key); repeatable and disjoint."""
    u = md5_unit(F.lit(seed), F.col(key))
    split = F.lit("unused")
    for name, upper in reversed(bounds):
        split = F.when(u < upper, F.lit(name)).otherwise(split)
    return df.select(key).distinct().select(key, split.alias("split"))


def with_split(df: DataFrame, seed: str = "42", key: str = "id", bounds=SPLIT_BOUNDS) -> DataFrame:
    """Adds the split column row-wise (no join: the split is a function of the key)."""
    u = md5_unit(F.lit(seed), F.col(key))
    split = F.lit("unused")
    for name, upper in reversed(bounds):
        split = F.when(u < upper, F.lit(name)).otherwise(split)
    return df.withColumn("split", split)


def fit_vocabulary(texts: DataFrame, size: int = 25000, text_col: str = "text", order_cols=("id",)) -> DataFrame:
    """Word index: words by corpus count descending from index 1, ties by first appearance.

    First appearance is the smallest (order_cols..., text, position) at which the
    word occurs. Only ``idx < size`` is kept, so ``size - 1`` words at most; the cut
    is a top-k (``TakeOrderedAndProject``), so only the kept words reach one task.
    """
    tokens = texts.select(*order_cols, text_col, F.posexplode(word_index_tokens(F.col(text_col))).alias("pos", "word"))
    first = F.struct(*[F.col(c) for c in order_cols], F.col(text_col), F.col("pos"))
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"), F.min(first).alias("_first"))
    order = [F.col("count").desc(), F.col("_first").asc()]
    top = counts.orderBy(*order).limit(size - 1)
    return top.select(
        "word", F.row_number().over(Window.orderBy(*order)).cast("int").alias("idx"), "count"
    )


def word_numbers(vocab: DataFrame) -> dict[str, int]:
    """The word index as a dictionary; the vocabulary's size cap bounds it."""
    return {row["word"]: row["idx"] for row in vocab.select("word", "idx").toLocalIterator()}


def encode_sequences(df: DataFrame, vocab: DataFrame | dict[str, int], maxlen: int = 50, text_col: str = "text",
                     clean: bool = True, out: str = "seq") -> DataFrame:
    """Adds ``seq``: the last ``maxlen`` known word indices, left-padded with 0.

    Texts are cleaned and split JVM-side; Arrow batches of words are then looked up in
    the word index, which travels with the tasks. Nothing is shuffled. A null text or
    one with no known word gets all zeros.
    """
    numbers = vocab if isinstance(vocab, dict) else word_numbers(vocab)

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        def one(words) -> np.ndarray:
            known = [numbers[w] for w in words if w in numbers] if words is not None else []
            sequence = np.zeros(maxlen, np.int32)
            if known:
                sequence[-len(known[-maxlen:]):] = known[-maxlen:]
            return sequence

        return pd.Series([one(words) for words in texts], dtype=object)

    source = clean_post(F.col(text_col)) if clean else F.col(text_col)
    return df.withColumn(out, encode(word_index_tokens(source)))
