"""The labelled training file: six headerless columns, read by position, Latin-1 text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LABELED_SCHEMA = T.StructType([
    T.StructField("sentiment", T.IntegerType()),
    T.StructField("id", T.LongType()),
    T.StructField("time", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("text", T.StringType()),
])

# Sentiment codes of the labelled file to binary labels; other codes (2 = neutral) map to null.
SENTIMENT_CODE_TO_LABEL = {0: 0, 4: 1}


def read_labeled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless CSV with the six columns by position; text decoded as ISO-8859-1."""
    return (
        spark.read.schema(LABELED_SCHEMA)
        .option("header", "false")
        .option("encoding", "ISO-8859-1")
        .option("escape", '"')
        .option("multiLine", "true")
        .csv(path)
    )


def by_position(df: DataFrame) -> DataFrame:
    """Apply the explicit six-column schema by position to an already-tabular copy."""
    cols = df.columns
    if len(cols) != len(LABELED_SCHEMA):
        raise ValueError(f"expected {len(LABELED_SCHEMA)} columns, got {len(cols)}")
    return df.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(cols, LABELED_SCHEMA.fields)])


def map_codes(col, mapping: dict) -> F.Column:
    """Map codes through a small literal map; unmapped values become null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col)


def labeled_posts(df: DataFrame) -> DataFrame:
    """Binary-labelled rows: 0 -> 0, 4 -> 1; neutral and unknown codes dropped; repeats kept."""
    return df.select(
        "id", "text", map_codes(F.col("sentiment"), SENTIMENT_CODE_TO_LABEL).cast("int").alias("label")
    ).where(F.col("label").isNotNull())
