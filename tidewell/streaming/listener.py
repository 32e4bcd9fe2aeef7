"""The listener job: delivered raw posts -> English bus messages keyed by post id.

Reads the landing folder as a file stream with the explicit nested schema,
counts every received row (before the language filter) with ``observe``, and
appends JSON messages ``(key, value)`` to the message folder. The checkpoint makes
a restart resume after the last committed micro-batch: no loss, no duplicates
(the file sink is exactly-once through its metadata log).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewell.operators.posts import to_messages
from tidewell.sources.posts import RAW_POST_SCHEMA, read_post_stream

MESSAGE_FIELDS = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("posted_at", T.StringType()),
])


@dataclass
class ListenerRun:
    batches: int
    received: int
    english: int


def run_listener(spark: SparkSession, source: str, message_dir: str, checkpoint: str,
                 lang: str = "en", max_files_per_trigger: int | None = None,
                 source_format: str = "parquet") -> ListenerRun:
    """Process every file currently under ``source`` (availableNow) and stop."""
    raw = read_post_stream(spark, source, max_files_per_trigger, RAW_POST_SCHEMA, source_format)
    counted = raw.observe(
        "received",
        F.count(F.lit(1)).alias("received"),
        F.coalesce(F.sum(F.when(F.col("lang") == lang, 1).otherwise(0)), F.lit(0)).alias("english"),
    )
    query = (
        to_messages(counted, lang)
        .writeStream.format("json")
        .option("path", message_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    # a query keeps only its latest progress entries, so they are gathered while it runs
    counts: dict[int, tuple[int, int]] = {}
    ended = False
    while not ended:
        ended = query.awaitTermination(1)
        for progress in query.recentProgress:
            metrics = (progress.get("observedMetrics") or {}).get("received")
            if metrics:
                counts[progress["batchId"]] = (int(metrics["received"] or 0), int(metrics["english"] or 0))
    return ListenerRun(batches=len(counts), received=sum(r for r, _ in counts.values()),
                       english=sum(e for _, e in counts.values()))


def read_messages(spark: SparkSession, message_dir: str) -> DataFrame:
    """Published messages with the JSON value's fields alongside the key."""
    msgs = spark.read.schema("key STRING, value STRING").json(message_dir)
    parsed = F.from_json("value", MESSAGE_FIELDS)
    return msgs.select("key", parsed.alias("m")).select(
        "key", "m.text", "m.user_id", "m.id", "m.posted_at"
    )
