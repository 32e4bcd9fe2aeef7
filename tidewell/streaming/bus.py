"""Streams over the message bus: decode with quarantine, drop redeliveries, score, window.

Every stream is a chain of the same operators as the batch jobs, so a text scores the same
in both. Redeliveries are dropped by keyed state that keeps the first copy of each post.
Results are appended through the file sink, whose log makes each batch count once, also for
the stream that reads them next: a restart neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewell.functions.timefmt import parse_plain_time
from tidewell.operators.messages import MESSAGE_COLUMNS, decode_messages, rejected_messages, valid_messages
from tidewell.operators.timeline import window_means
from tidewell.sources.posts import POST_MESSAGE_SCHEMA, SCORED_POST_SCHEMA, read_post_stream
from tidewell.sources.tables import split_stream_path
from tidewell.streaming.listener import MESSAGE_FIELDS
from tidewell.streaming.state import first_copies

# Redeliveries come within minutes; a day also covers a bus that catches up after an outage.
DEDUP_HORIZON_SECONDS = 24 * 3600


def _append(rows: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Start appending a stream's rows to the Parquet table at ``path``, by date if they have one."""
    writer = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if "date" in rows.columns:
        writer = writer.partitionBy("date")
    return writer.outputMode("append").trigger(availableNow=True).start()


def _finish(*queries: StreamingQuery) -> None:
    for query in queries:
        query.awaitTermination()


def _decoded_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    return decode_messages(read_post_stream(spark, source, max_files_per_trigger, POST_MESSAGE_SCHEMA, "parquet"))


def first_deliveries(messages: DataFrame, horizon_seconds: int = DEDUP_HORIZON_SECONDS) -> DataFrame:
    """Valid messages without redeliveries: per post the earliest by publish_time, then message_id."""
    return first_copies(messages, "attr_id", ["publish_time", "message_id"], "publish_time", horizon_seconds)


def run_dedup_stream(spark: SparkSession, source: str, out_dir: str, quarantine_dir: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Decoded, deduplicated messages appended to ``out_dir``; rejects to ``quarantine_dir``."""
    decoded = _decoded_stream(spark, source, max_files_per_trigger)
    kept = first_deliveries(valid_messages(decoded)).withColumn("date", F.to_date("publish_time"))
    _finish(_append(kept, out_dir, f"{checkpoint}/kept"),
            _append(rejected_messages(decoded), quarantine_dir, f"{checkpoint}/rejected"))


def score_stream(posts: DataFrame, model) -> DataFrame:
    """Rows of the scored table from a stream of (id, user_id, text, posted_at); ``model`` is a loaded ``SentimentModel``."""
    return model.score(posts.select("id", "user_id", "text", "posted_at")).select(
        F.col("id").cast("string").alias("id"), "text", F.col("user_id").cast("string").alias("user_id"),
        "sentiment", "posted_at", F.to_date("posted_at").alias("date"))


def run_scoring_stream(spark: SparkSession, source: str, model, scored_dir: str, quarantine_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """The live scoring job: decode, quarantine, drop redeliveries, score, append by date."""
    decoded = _decoded_stream(spark, source, max_files_per_trigger)
    _finish(_append(score_stream(first_deliveries(valid_messages(decoded)), model), scored_dir, f"{checkpoint}/scored"),
            _append(rejected_messages(decoded), quarantine_dir, f"{checkpoint}/rejected"))


def run_published_scoring(spark: SparkSession, message_dir: str, model, scored_dir: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Score the messages that the listener publishes, each post once however late or often it was delivered.

    The listener's JSON table is this stream's source. Posts without a time are left out.
    """
    published = read_post_stream(spark, message_dir, max_files_per_trigger, "key STRING, value STRING", "json")
    fields = published.select("key", F.from_json("value", MESSAGE_FIELDS).alias("post")).select("key", "post.*")
    posts = fields.withColumn("posted_at", parse_plain_time(F.col("posted_at"))).where("posted_at is not null")
    _finish(_append(score_stream(first_copies(posts, "key", ["posted_at"]), model), scored_dir, checkpoint))


def read_scored(spark: SparkSession, scored_dir: str) -> DataFrame:
    return spark.read.schema(SCORED_POST_SCHEMA).parquet(scored_dir)


WINDOW_ROW_SCHEMA = "posted_at TIMESTAMP, sentiment DOUBLE, publish_time TIMESTAMP"
WINDOW_SCHEMA = "window_start TIMESTAMP, posted_at TIMESTAMP, sentiment DOUBLE, n_posts BIGINT"
OPEN_WINDOWS = -1  # in place of a batch's number


def _write_windows(windows: DataFrame, window_dir: str, batch_id: int) -> None:
    """Put windows in the batch's own partition of the table, in place of what an interrupted run left there."""
    windows.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(window_dir)


def run_window_stream(spark: SparkSession, scored_source: str, window_dir: str, checkpoint: str,
                      delay: str = "10 seconds", size: str = "10 seconds",
                      max_files_per_trigger: int | None = None, source_format: str = "parquet") -> None:
    """Window means of scored rows, appended once per window when the watermark closes it."""
    reader = spark.readStream.schema(SCORED_POST_SCHEMA).format(source_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name_filter = split_stream_path(spark, scored_source)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    else:
        reader = reader.option("recursiveFileLookup", "true")
    stream = reader.load(folder).withWatermark("posted_at", delay)
    _finish(window_means(stream, "posted_at", size).writeStream.foreachBatch(
        lambda windows, batch_id: _write_windows(windows, window_dir, batch_id)).option(
        "checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start())


def read_windows(spark: SparkSession, window_dir: str) -> DataFrame:
    return spark.read.schema(WINDOW_SCHEMA).parquet(window_dir).drop("batch")


def drain_windows(spark: SparkSession, scored: DataFrame, window_dir: str, size: str = "10 seconds") -> DataFrame:
    """Add the windows that are still open when the input ends to the window table, and return it whole.

    The watermark only moves with data, so the last windows of a finite input stay in state.
    They fill a partition of their own, which the next run's end replaces: by then the
    stream has appended those that closed.
    """
    closed = spark.read.schema(f"{WINDOW_SCHEMA}, batch INT").parquet(window_dir).where(F.col("batch") != OPEN_WINDOWS)
    still_open = window_means(scored, "posted_at", size).join(closed.select("window_start"), "window_start", "left_anti")
    _write_windows(still_open, window_dir, OPEN_WINDOWS)
    return read_windows(spark, window_dir)


def late_window_means(spark: SparkSession, rows: DataFrame, base: str, size: str = "10 seconds",
                      block_seconds: int = 6 * 3600) -> DataFrame:
    """Window means of rows (posted_at, sentiment, publish_time) that arrive in files, late rows dropped.

    A file holds one block of publish times. The stream reads the files in time order, one
    in each micro-batch, with no allowed lateness, and appends every window once, when a
    later post has closed it. Windows that nothing closes take all their rows at the end.
    """
    blocks, files, windows = f"{base}/blocks", f"{base}/files", f"{base}/windows"
    rows = rows.select("posted_at", "sentiment", "publish_time")
    rows.withColumn("block", F.floor(F.unix_seconds("publish_time") / block_seconds)).write.partitionBy("block").parquet(blocks)
    stored = spark.read.schema(f"{WINDOW_ROW_SCHEMA}, block BIGINT").parquet(blocks)
    rows.limit(0).write.parquet(files)  # the source exists even without rows
    for block in sorted(r["block"] for r in stored.select("block").distinct().toLocalIterator()):  # as many as the time span has
        stored.where(F.col("block") == block).drop("block").coalesce(1).write.mode("append").parquet(files)
    run_window_stream(spark, files, windows, f"{base}/checkpoint", delay="0 seconds", size=size, max_files_per_trigger=1)
    last = stored.agg(F.max("posted_at")).scalar()
    still_open = window_means(stored, "posted_at", size).where(F.col("window_start") + F.expr(f"INTERVAL {size}") > last)
    _write_windows(still_open, windows, OPEN_WINDOWS)
    return read_windows(spark, windows)


def drop_redeliveries(stream: DataFrame, key: str = "attr_id", ts: str = "publish_time",
                      horizon: str = "15 minutes") -> DataFrame:
    """Built-in streaming dedup for consumers that do not care which copy survives.

    ``dropDuplicatesWithinWatermark`` keeps the first copy a micro-batch sees and
    forgets a key once the watermark passes its horizon, so state stays bounded.
    The scoring job uses ``first_deliveries`` instead, which keeps the earliest copy.
    """
    return stream.withWatermark(ts, horizon).dropDuplicatesWithinWatermark([key])
