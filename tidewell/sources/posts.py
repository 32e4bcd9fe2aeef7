"""Schemas and readers for the post feed, the message bus and the scored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewell.sources.tables import split_stream_path

# The feed's nested post as delivered; every field nullable.
RAW_POST_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("full_text", T.StringType()),
    T.StructField("extended_tweet", T.StructType([T.StructField("full_text", T.StringType())])),
    T.StructField("user", T.StructType([
        T.StructField("id", T.LongType()), T.StructField("screen_name", T.StringType())])),
    T.StructField("retweeted_status", T.StructType([T.StructField("id", T.LongType())])),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("coordinates", T.StructType([
        T.StructField("coordinates", T.ArrayType(T.DoubleType()))])),
    T.StructField("place", T.StructType([T.StructField("country_code", T.StringType())])),
    T.StructField("entities", T.StructType([
        T.StructField("hashtags", T.ArrayType(T.StructType([
            T.StructField("text", T.StringType()),
            T.StructField("indices", T.ArrayType(T.IntegerType()))]))),
        T.StructField("user_mentions", T.ArrayType(T.StructType([
            T.StructField("screen_name", T.StringType()),
            T.StructField("indices", T.ArrayType(T.IntegerType()))]))),
    ])),
    T.StructField("received_at", T.TimestampType()),
])

# Bus message as stored: id, post id attribute, UTF-8 JSON payload, publish time.
POST_MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("attr_id", T.StringType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("publish_time", T.TimestampType()),
])

# The scored-post sink.
SCORED_POST_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("sentiment", T.DoubleType()),
    T.StructField("posted_at", T.TimestampType()),
])


def read_post_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     schema: T.StructType = RAW_POST_SCHEMA, fmt: str = "parquet") -> DataFrame:
    """Unbounded read of delivered posts (files landing under ``path``) with an explicit schema."""
    folder, name_filter = split_stream_path(spark, path)
    reader = spark.readStream.schema(schema).format(fmt)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)
