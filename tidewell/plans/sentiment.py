"""Jobs over the stored scored-post table: timeline, markers, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewell.operators import timeline as tl
from tidewell.plans.sql import SQL_CLEAN_TEXT, SQL_TOKENS
from tidewell.sources.tables import read_table

# The broadcast night: the hours the timeline covers (UTC hour starts).
BROADCAST_HOURS = (
    "2026-04-13 01:00:00",
    "2026-04-13 02:00:00",
    "2026-04-13 03:00:00",
    "2026-04-13 04:00:00",
)

# Named moments of the broadcast used to annotate the timeline (UTC instant, label).
BROADCAST_MARKERS = (
    ("2026-04-13 01:30:00", "opening"),
    ("2026-04-13 02:47:00", "battle"),
    ("2026-04-13 03:58:00", "ending"),
    ("2026-04-13 06:10:00", "after"),
)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_posts")


def sentiment_timeline(spark: SparkSession, data_dir: str, hours=BROADCAST_HOURS) -> DataFrame:
    """Standardised per-minute sentiment for the broadcast hours with a 5-row moving mean."""
    return tl.sentiment_timeline(_scored(spark, data_dir), hours)


def sentiment_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored score standardised against the whole table."""
    return tl.sentiment_zscores(_scored(spark, data_dir))


def timeline_markers(spark: SparkSession, data_dir: str, markers=BROADCAST_MARKERS, hours=BROADCAST_HOURS) -> DataFrame:
    """The smoothed timeline value at each named broadcast moment (null when no such minute)."""
    schema = T.StructType([T.StructField("posted_at", T.StringType()), T.StructField("label", T.StringType())])
    marks = spark.createDataFrame(list(markers), schema).withColumn(
        "posted_at", F.col("posted_at").cast("timestamp")
    )
    return tl.timeline_markers(tl.sentiment_timeline(_scored(spark, data_dir), hours), marks)


def hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean raw sentiment and distinct posts per hour over the whole stored stream."""
    return tl.hourly_sentiment(_scored(spark, data_dir))


def label_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored probability as the served prediction (label, 4-place score)."""
    return tl.label_scores(_scored(spark, data_dir))


def latest_scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most recent stored rows."""
    return tl.latest_rows(_scored(spark, data_dir), 5)


def user_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: distinct posts, mean sentiment and share of all posts."""
    return tl.user_sentiment_summary(_scored(spark, data_dir))


def hourly_talking_points(spark: SparkSession, data_dir: str, hours=BROADCAST_HOURS) -> DataFrame:
    """The ten words that set each broadcast hour apart, with the mood of the posts that use them."""
    return tl.talking_points(_scored(spark, data_dir), hours)


# SQL statements of what these jobs return (DuckDB dialect, tables as views under their names), used in tests.
SENTIMENT_ZSCORES_SQL = """
WITH s AS (SELECT avg(sentiment) AS m, stddev_samp(sentiment) AS sd FROM scored_posts)
SELECT id, posted_at, sentiment,
       CASE WHEN sd IS NULL OR sd = 0 THEN NULL ELSE (sentiment - m) / sd END AS z
FROM scored_posts, s
"""

HOURLY_SENTIMENT_SQL = """
WITH d AS (SELECT DISTINCT id, text, user_id, sentiment, posted_at FROM scored_posts)
SELECT date_trunc('hour', posted_at) AS hour, avg(sentiment) AS mean_sentiment,
       count(DISTINCT id) AS posts, count(*) AS rows
FROM d GROUP BY 1
"""

LABEL_SCORES_SQL = """
SELECT id, CASE WHEN sentiment > 0.5 THEN 'positive' ELSE 'negative' END AS label,
       round(sentiment, 4) AS score
FROM scored_posts
"""

LATEST_SCORED_POSTS_SQL = """
SELECT row_number() OVER (ORDER BY posted_at DESC NULLS LAST, id DESC NULLS LAST,
                          sentiment DESC NULLS LAST, text DESC NULLS LAST)::INT AS rank,
       id, text, user_id, sentiment, posted_at
FROM scored_posts
ORDER BY posted_at DESC NULLS LAST, id DESC NULLS LAST, sentiment DESC NULLS LAST, text DESC NULLS LAST
LIMIT 5
"""

USER_SENTIMENT_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT id, user_id, sentiment FROM scored_posts WHERE user_id IS NOT NULL),
     t AS (SELECT count(DISTINCT id) AS n FROM d)
SELECT user_id, count(DISTINCT id) AS posts, avg(sentiment) AS mean_sentiment,
       count(DISTINCT id) / any_value(t.n) AS share
FROM d, t GROUP BY user_id
"""

SENTIMENT_TIMELINE_SQL = """
WITH s AS (SELECT avg(sentiment) AS m, stddev_samp(sentiment) AS sd FROM scored_posts),
z AS (SELECT text, id, sentiment,
             CASE WHEN sd IS NULL OR sd = 0 THEN NULL ELSE (sentiment - m) / sd END AS z,
             date_trunc('minute', posted_at) AS minute, posted_at
      FROM scored_posts, s),
f AS (SELECT DISTINCT text, id, sentiment, z, minute FROM z
      WHERE date_trunc('hour', posted_at) IN (TIMESTAMPTZ '2026-04-13 01:00:00+00', TIMESTAMPTZ '2026-04-13 02:00:00+00',
                                              TIMESTAMPTZ '2026-04-13 03:00:00+00', TIMESTAMPTZ '2026-04-13 04:00:00+00')),
g AS (SELECT minute, round(avg(z), 4) AS avg_sentiment, count(*) AS number_posts FROM f GROUP BY minute)
SELECT minute AS posted_at, avg_sentiment, number_posts,
       CASE WHEN count(*) OVER w = 5 THEN avg(avg_sentiment) OVER w ELSE avg_sentiment END AS moving_mean
FROM g WINDOW w AS (ORDER BY minute ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

TIMELINE_MARKERS_SQL = "WITH t AS (" + SENTIMENT_TIMELINE_SQL + """),
m AS (SELECT * FROM (VALUES (TIMESTAMPTZ '2026-04-13 01:30:00+00', 'opening'), (TIMESTAMPTZ '2026-04-13 02:47:00+00', 'battle'),
                            (TIMESTAMPTZ '2026-04-13 03:58:00+00', 'ending'), (TIMESTAMPTZ '2026-04-13 06:10:00+00', 'after'))
      AS v(posted_at, label))
SELECT m.posted_at, m.label, t.moving_mean FROM m LEFT JOIN t ON t.posted_at = m.posted_at
"""

HOURLY_TALKING_POINTS_SQL = f"""
WITH r AS (SELECT date_trunc('hour', posted_at) AS hour, id, sentiment, {SQL_CLEAN_TEXT} AS t FROM scored_posts
           WHERE date_trunc('hour', posted_at) IN ({", ".join(f"TIMESTAMP '{hour}'" for hour in BROADCAST_HOURS)})),
p AS (SELECT count(*) AS posts FROM (SELECT DISTINCT id, hour FROM r)),
w AS (SELECT DISTINCT hour, id, sentiment, unnest({SQL_TOKENS.format(src="t")}) AS word FROM r),
h AS (SELECT hour, word, count(DISTINCT id) AS posts, avg(sentiment) AS sentiment FROM w GROUP BY hour, word),
n AS (SELECT word, sum(posts) AS everywhere FROM h GROUP BY word),
s AS (SELECT hour, word, h.posts, round(h.posts * ln(p.posts / everywhere), 6) AS weight, sentiment FROM h JOIN n USING (word), p)
SELECT hour, row_number() OVER (PARTITION BY hour ORDER BY weight DESC, word) AS rank, word, posts, weight, sentiment
FROM s WHERE weight > 0 QUALIFY rank <= 10
"""
