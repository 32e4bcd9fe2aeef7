"""Operators over the scored-post table: standardisation, timelines, summaries.

The scored table has no unique key (a post can be stored twice, or rescored), so
every operator states which rows it deduplicates and which it counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.text import clean_post, word_index_tokens
from tidewell.functions.timefmt import hour_ranges_predicate, time_bucket


def standardize(df: DataFrame, col: str = "sentiment", out: str = "z") -> DataFrame:
    """z = (x - mean) / sample deviation over the whole table; null when the deviation is 0/null.

    The statistics are a scalar subquery: one partial-then-final aggregate over the
    table, computed once (the second reference reuses it) and shipped to every
    task as a value; no join, no shuffle of the rows.
    """
    stats = df.agg(F.struct(F.avg(col).alias("m"), F.stddev_samp(col).alias("sd")).alias("s")).scalar()
    z = F.when(stats["sd"] != 0, (F.col(col) - stats["m"]) / stats["sd"])
    return df.withColumn(out, z)


def sentiment_zscores(scored: DataFrame) -> DataFrame:
    return standardize(scored.select("id", "posted_at", "sentiment")).select(
        "id", "posted_at", "sentiment", "z"
    )


def moving_mean(series: DataFrame, order_col: str, value_col: str, n: int = 5, out: str = "moving_mean") -> DataFrame:
    """Trailing mean over ``n`` rows; the raw value until the frame holds ``n`` rows.

    The window has no partition key, so it runs in one task: only apply it to an
    already-aggregated, bounded series (e.g. minutes of a few hours).
    """
    w = Window.orderBy(order_col).rowsBetween(-(n - 1), 0)
    return series.withColumn(
        out,
        F.when(F.count(F.lit(1)).over(w) == n, F.avg(value_col).over(w)).otherwise(F.col(value_col)),
    )


def sentiment_timeline(scored: DataFrame, hours, grain: str = "minute", window_rows: int = 5) -> DataFrame:
    """Standardised sentiment per minute for chosen hours, post counts, trailing mean.

    Order matters: statistics over the whole table (repeats included), then the
    hour filter, then DISTINCT over (text, id, sentiment, z, minute), then the
    per-minute mean rounded to 4 places, then the trailing mean of the rounded values.
    """
    z = standardize(scored.select("id", "text", "sentiment", "posted_at"))
    picked = z.where(hour_ranges_predicate(F.col("posted_at"), hours))
    distinct_rows = picked.select(
        "text", "id", "sentiment", "z", time_bucket(F.col("posted_at"), grain).alias("minute")
    ).distinct()
    per_minute = distinct_rows.groupBy("minute").agg(
        F.round(F.avg("z"), 4).alias("avg_sentiment"),
        F.count(F.lit(1)).alias("number_posts"),
    )
    out = moving_mean(per_minute, "minute", "avg_sentiment", window_rows)
    return out.select(
        F.col("minute").alias("posted_at"), "avg_sentiment", "number_posts", "moving_mean"
    )


def timeline_markers(timeline: DataFrame, markers: DataFrame) -> DataFrame:
    """Timeline value at each named instant (exact minute match, not as-of)."""
    t = timeline.select(F.col("posted_at").alias("_t"), "moving_mean")
    return (
        markers.join(F.broadcast(t), markers["posted_at"] == t["_t"], "left")
        .select("posted_at", "label", "moving_mean")
    )


def hourly_sentiment(scored: DataFrame) -> DataFrame:
    """Per hour over distinct stored rows: mean sentiment, distinct ids, distinct rows.

    Two-level grouping: (hour, id) first, so the distinct-id count needs no
    COUNT(DISTINCT) expansion and a hot id is combined map-side.
    """
    distinct_rows = scored.select("id", "text", "user_id", "sentiment", "posted_at").distinct()
    per_id = distinct_rows.groupBy(time_bucket(F.col("posted_at"), "hour").alias("hour"), "id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("sentiment").alias("_sum")
    )
    return per_id.groupBy("hour").agg(
        (F.sum("_sum") / F.sum("_rows")).alias("mean_sentiment"),
        F.count(F.lit(1)).alias("posts"),
        F.sum("_rows").cast("bigint").alias("rows"),
    )


def label_score(p) -> tuple:
    """(label, score) columns for a probability: positive when > 0.5, score to 4 places."""
    label = F.when(p > 0.5, F.lit("positive")).otherwise(F.lit("negative"))
    return label, F.round(p, 4)


def label_scores(scored: DataFrame) -> DataFrame:
    label, score = label_score(F.col("sentiment"))
    return scored.select("id", label.alias("label"), score.alias("score"))


def latest_rows(scored: DataFrame, n: int = 5) -> DataFrame:
    """The n most recent stored rows (a top-k: TakeOrderedAndProject, no full sort)."""
    order = [
        F.col("posted_at").desc_nulls_last(),
        F.col("id").desc_nulls_last(),
        F.col("sentiment").desc_nulls_last(),
        F.col("text").desc_nulls_last(),
    ]
    top = scored.select("id", "text", "user_id", "sentiment", "posted_at").orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "id", "text", "user_id", "sentiment", "posted_at")


def user_sentiment_summary(scored: DataFrame) -> DataFrame:
    """Per account: distinct posts, mean over distinct (id, sentiment) rows, share of all posts."""
    rows = scored.where(F.col("user_id").isNotNull()).select("id", "user_id", "sentiment").distinct()
    per_id = rows.groupBy("user_id", "id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("sentiment").alias("_sum")
    )
    per_user = per_id.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        (F.sum("_sum") / F.sum("_rows")).alias("mean_sentiment"),
    )
    total = rows.select("id").distinct().agg(F.count(F.lit(1))).scalar()
    return per_user.select("user_id", "posts", "mean_sentiment", (F.col("posts") / total).alias("share"))


def window_means(df: DataFrame, ts: str = "posted_at", size: str = "10 seconds") -> DataFrame:
    """Per epoch-aligned tumbling window: mean score, mean post time (whole second), rows.

    The same expression serves batch and stream; in a stream it becomes a
    stateful aggregation that needs a watermark on ``ts``.
    """
    return df.groupBy(F.window(ts, size).alias("w")).agg(
        F.avg("sentiment").alias("sentiment"),
        F.timestamp_seconds(F.floor(F.avg(F.unix_seconds(F.col(ts))))).alias("posted_at"),
        F.count(F.lit(1)).alias("n_posts"),
    ).select(F.col("w.start").alias("window_start"), "posted_at", "sentiment", "n_posts")


def talking_points(scored: DataFrame, hours, k: int = 10) -> DataFrame:
    """(hour, rank, word, posts, weight, sentiment): the words that set each of ``hours`` apart from the others.

    A word weighs the hour's posts with it times the logarithm of how rare it is among all posts. A post
    counts once in an hour, with the words of all its stored texts; a null text has none. Repeats collapse
    per post first, so a word that everybody uses is never counted by a single task.
    """
    rows = scored.where(hour_ranges_predicate(F.col("posted_at"), hours)).select(
        time_bucket(F.col("posted_at"), "hour").alias("hour"), "id", "sentiment", "text")
    posts = rows.select("hour", "id").distinct().agg(F.count("*")).scalar()
    words = F.array_distinct(word_index_tokens(clean_post(F.col("text"))))
    said = rows.select("hour", "id", "sentiment", F.explode(words).alias("word")).distinct()
    per_post = said.groupBy("hour", "word", "id").agg(F.sum("sentiment").alias("total"), F.count("sentiment").alias("scores"))
    per_hour = per_post.groupBy("hour", "word").agg(
        F.count("*").alias("posts"), (F.sum("total") / F.sum("scores")).alias("sentiment"))
    everywhere = F.sum("posts").over(Window.partitionBy("word"))
    weighed = per_hour.withColumn("weight", F.round(F.col("posts") * F.log(posts / everywhere), 6)).where("weight > 0")
    order = Window.partitionBy("hour").orderBy(F.desc("weight"), "word")
    return weighed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "hour", "rank", "word", "posts", "weight", "sentiment")


def score_changes(rescored: DataFrame) -> DataFrame:
    """(hour, posts, old_sentiment, new_sentiment, changed) from posts with a stored and a new score.

    ``changed`` counts the posts whose label differs between the columns ``sentiment`` and ``new_sentiment``.
    """
    labels = [label_score(F.col(score))[0] for score in ("sentiment", "new_sentiment")]
    return rescored.groupBy(time_bucket(F.col("posted_at"), "hour").alias("hour")).agg(
        F.count("*").alias("posts"), F.avg("sentiment").alias("old_sentiment"),
        F.avg("new_sentiment").alias("new_sentiment"), F.count_if(labels[0] != labels[1]).alias("changed"))


def preview(df: DataFrame, key: str, n: int = 5, last: bool = False) -> DataFrame:
    """First (or last) n rows by ``key``; a top-k, not a full sort."""
    return df.orderBy(F.col(key).desc() if last else F.col(key).asc()).limit(n)
