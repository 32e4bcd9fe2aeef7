"""Jobs over the message bus and the live scoring path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators.classifier import SentimentModel
from tidewell.operators.messages import (
    MESSAGE_COLUMNS, decode_messages, earliest_per_post, valid_messages,
)
from tidewell.operators.timeline import sentiment_timeline
from tidewell.plans.classifier import train_model
from tidewell.plans.sentiment import BROADCAST_HOURS
from tidewell.session import work_dir
from tidewell.sources.tables import read_table, stage_exists, table_path
from tidewell.streaming import bus, listener


def parse_post_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed message rows; undecodable payloads go to a quarantine folder with a reason.

    Payloads are decoded once: the decoded table is written partitioned by
    status, so ``status=rejected`` is the quarantine (message_id, payload,
    reason) and ``status=valid`` is the result, read back with its lineage cut.
    """
    base = work_dir(spark, "parsed_messages")
    decoded = decode_messages(read_table(spark, data_dir, "post_messages"))
    rejected = F.col("reason").isNotNull()
    staged = decoded.select(
        *MESSAGE_COLUMNS, F.when(rejected, F.col("payload")).alias("payload"), "reason",
        F.when(rejected, F.lit("rejected")).otherwise(F.lit("valid")).alias("status"),
    )
    staged.write.mode("overwrite").partitionBy("status").parquet(f"{base}/decoded")
    schema = staged.schema  # explicit, so an input with no rows (no files written) still reads back
    return spark.read.schema(schema).parquet(f"{base}/decoded").where(F.col("status") == "valid").select(
        *MESSAGE_COLUMNS)


def dedup_messages_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the redelivery filter: earliest message per post id."""
    return earliest_per_post(valid_messages(decode_messages(read_table(spark, data_dir, "post_messages"))))


def dedup_post_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redeliveries dropped by the checkpointed dedup stream (same result as the batch form)."""
    base = work_dir(spark, "dedup_stream")
    bus.run_dedup_stream(spark, table_path(data_dir, "post_messages"), f"{base}/messages",
                         f"{base}/quarantine", f"{base}/checkpoint")
    schema = dedup_messages_batch(spark, data_dir).schema
    return spark.read.schema(schema).parquet(f"{base}/messages").select(*MESSAGE_COLUMNS)


def score_post_stream(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The live scoring job end to end.

    Loads the saved classifier at ``model_path`` (training and saving one from the
    labelled file when no path is given) once, streams the bus through decode /
    quarantine / dedup / score into the date-partitioned scored table, then feeds
    the window-means table from the scored rows.
    """
    base = work_dir(spark, "live_scoring")
    if model_path is None:
        model_path = f"{base}/model"
        train_model(spark, data_dir)[0].save(model_path)
    loaded = SentimentModel.load(spark, model_path)
    bus.run_scoring_stream(spark, table_path(data_dir, "post_messages"), loaded, f"{base}/scored",
                           f"{base}/quarantine", f"{base}/checkpoints/scoring")
    bus.run_window_stream(spark, f"{base}/scored", f"{base}/windows", f"{base}/checkpoints/windows")
    scored = bus.read_scored(spark, f"{base}/scored")
    bus.drain_windows(spark, scored, f"{base}/windows")
    return scored


def window_sentiment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-second window means of the stored scored rows, as the second sink stores them.

    Streams the scored table through a watermarked window aggregation (each
    window appended once), then adds the windows still open at the end.
    """
    base = work_dir(spark, "window_means")
    source = table_path(data_dir, "scored_posts")
    bus.run_window_stream(spark, source, f"{base}/windows", f"{base}/checkpoint")
    return bus.drain_windows(spark, read_table(spark, data_dir, "scored_posts"), f"{base}/windows")


def late_post_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window means of the bus posts in order of publication, without posts that come after their window has closed.

    Redelivered posts count once. The classifier that scores the live stream gives the scores.
    """
    model = train_model(spark, data_dir)[0]
    return bus.late_window_means(spark, model.score(dedup_messages_batch(spark, data_dir)), work_dir(spark, "late_posts"))


def window_sentiment_means_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window means of scored posts that reach the table in several files, without late rows."""
    return bus.late_window_means(spark, read_table(spark, data_dir, "scored_arrivals"), work_dir(spark, "late_arrivals"))


def run_broadcast(spark: SparkSession, source: str, model: SentimentModel, base: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Take the posts that have arrived at ``source`` through all steps of the live project; returns the scored table.

    Each step reads the table that the one before appends to and keeps its own checkpoint, so
    a later call with the same ``base`` goes on where this one or a crashed one ended.
    ``messages`` holds the bus messages as JSON, ``scored`` each post once, ``windows`` the ten-second means.
    """
    listener.run_listener(spark, source, f"{base}/messages", f"{base}/checkpoints/messages",
                          max_files_per_trigger=max_files_per_trigger)
    bus.run_published_scoring(spark, f"{base}/messages", model, f"{base}/scored", f"{base}/checkpoints/scored",
                              max_files_per_trigger)
    bus.run_window_stream(spark, f"{base}/scored", f"{base}/windows", f"{base}/checkpoints/windows", delay="1 day",
                          max_files_per_trigger=max_files_per_trigger)
    scored = bus.read_scored(spark, f"{base}/scored")
    bus.drain_windows(spark, scored, f"{base}/windows")
    return scored


def broadcast_report(spark: SparkSession, data_dir: str, model_path: str | None = None, base: str | None = None,
                     max_files_per_trigger: int | None = None, hours=BROADCAST_HOURS) -> DataFrame:
    """The live project end to end: raw posts to bus messages, scored posts and the timeline of the broadcast night.

    ``base`` names the folder of an earlier run that is to go on; by default a new one starts. Without a
    ``model_path`` the classifier is trained on the labelled file first.
    """
    base = base or work_dir(spark, "broadcast")
    if model_path is None:
        model_path = f"{base}/model"
        if not stage_exists(spark, f"{model_path}/vocabulary"):
            train_model(spark, data_dir)[0].save(model_path)
    scored = run_broadcast(spark, table_path(data_dir, "raw_posts"), SentimentModel.load(spark, model_path), base,
                           max_files_per_trigger)
    return sentiment_timeline(scored, hours)


# SQL statement of what the window-means job returns (DuckDB dialect), used in tests.
WINDOW_SENTIMENT_MEANS_SQL = """
WITH w AS (SELECT to_timestamp(floor(epoch(posted_at) / 10) * 10) AS window_start, sentiment, epoch(posted_at) AS s
           FROM scored_posts)
SELECT window_start, to_timestamp(floor(avg(floor(s)))) AS posted_at, avg(sentiment) AS sentiment, count(*) AS n_posts
FROM w GROUP BY window_start
"""

_SQL_VALID_MESSAGES = r"""
d AS (SELECT message_id, attr_id, publish_time, try(decode(payload)) AS s FROM post_messages),
j AS (SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) THEN s END AS js FROM d),
t AS (SELECT *, json_type(js) AS kind, json_type(js, '$.id') AS idt, json_type(js, '$.user_id') AS ut,
             json_type(js, '$.text') AS tt, json_type(js, '$.posted_at') AS pt FROM j),
v AS (SELECT message_id, attr_id, publish_time, kind,
             CASE WHEN idt IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(js, '$.id') AS BIGINT) END AS id,
             CASE WHEN ut IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(js, '$.user_id') AS BIGINT) END AS user_id,
             CASE WHEN tt = 'VARCHAR' THEN json_extract_string(js, '$.text') END AS text,
             CASE WHEN pt = 'VARCHAR'
                       AND regexp_matches(json_extract_string(js, '$.posted_at'), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
                  THEN try_strptime(json_extract_string(js, '$.posted_at'), '%Y-%m-%d %H:%M:%S') END AS posted_at
      FROM t),
valid AS (SELECT message_id, attr_id, id, user_id, text, posted_at, publish_time FROM v
          WHERE kind = 'OBJECT' AND id IS NOT NULL AND posted_at IS NOT NULL)
"""

PARSE_POST_MESSAGES_SQL = "WITH " + _SQL_VALID_MESSAGES + "SELECT * FROM valid"

DEDUP_POST_MESSAGES_SQL = "WITH " + _SQL_VALID_MESSAGES + """
SELECT DISTINCT ON (attr_id) * FROM valid ORDER BY attr_id, publish_time, message_id
"""

# A window takes rows up to the file after the first one with a post at or past the window's end.
WINDOW_SENTIMENT_MEANS_LATE_SQL = """
WITH a AS (SELECT *, floor(epoch(publish_time) / 21600) AS block, floor(epoch(posted_at) / 10) * 10 AS w FROM scored_arrivals),
f AS (SELECT block, max(epoch(posted_at)) AS latest FROM a GROUP BY block),
c AS (SELECT block, max(latest) OVER (ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS closed FROM f)
SELECT to_timestamp(w) AS window_start, to_timestamp(floor(avg(floor(epoch(posted_at))))) AS posted_at,
       avg(sentiment) AS sentiment, count(*) AS n_posts
FROM a JOIN c USING (block) WHERE closed IS NULL OR w + 10 > closed GROUP BY w
"""
