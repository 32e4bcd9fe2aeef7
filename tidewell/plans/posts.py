"""Jobs over delivered raw posts: flattening, feed statistics and the listener."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewell.operators import posts as P
from tidewell.session import work_dir
from tidewell.sources.tables import read_table, table_path
from tidewell.streaming.listener import read_messages, run_listener

# Hashtags the listener tracks (lower-case, without '#').
TRACKED_TAGS = ("ironcrown", "ironcrownfinale")


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_posts")


def flatten_raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested raw posts as flat rows (ids, counts, coordinates, place, time, entities, text)."""
    return P.flatten_posts(_raw(spark, data_dir))


def count_received_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, English deliveries and distinct post ids."""
    return P.count_received(_raw(spark, data_dir))


def track_hashtag_posts(spark: SparkSession, data_dir: str, tracked=TRACKED_TAGS) -> DataFrame:
    """Deliveries carrying a tracked hashtag, matched without regard to case."""
    return P.track(_raw(spark, data_dir), tracked)


def hashtag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags ranked by the number of distinct posts carrying them."""
    return P.hashtag_frequency(_raw(spark, data_dir))


def hourly_post_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts and deliveries per UTC hour and language."""
    return P.hourly_volume(_raw(spark, data_dir))


def retweet_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far and how fast each retweeted post spread, and whether one account did most of it."""
    return P.retweet_spread(_raw(spark, data_dir))


def top_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty accounts with the most distinct posts."""
    return P.top_posters(_raw(spark, data_dir), 20)


def posts_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per country code, and how many carry coordinates."""
    return P.posts_by_country(_raw(spark, data_dir))


def influential_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts scored by how widely those who retweet them are retweeted themselves."""
    return P.influence(_raw(spark, data_dir))


def publish_post_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listener job over the delivered posts: stream, flatten, keep English, publish.

    Runs the streaming job into a fresh message folder under the checkpoint root
    and returns the published messages' fields.
    """
    base = work_dir(spark, "listener")
    run = run_listener(spark, table_path(data_dir, "raw_posts"), f"{base}/messages", f"{base}/checkpoint")
    spark.createDataFrame([(run.batches, run.received, run.english)],
                          "batches INT, received BIGINT, english BIGINT").write.parquet(f"{base}/received")
    return read_messages(spark, f"{base}/messages")


# SQL statements of what these jobs return (DuckDB dialect, tables as views under their names), used in tests.
COUNT_RECEIVED_POSTS_SQL = """
SELECT count(*) AS received, count(*) FILTER (WHERE lang = 'en') AS english, count(DISTINCT id) AS distinct_ids
FROM raw_posts
"""

POSTS_BY_COUNTRY_SQL = """
SELECT place.country_code AS country_code, count(DISTINCT id) AS posts,
       count(DISTINCT id) FILTER (WHERE coordinates IS NOT NULL) AS with_coordinates
FROM raw_posts WHERE place IS NOT NULL GROUP BY 1
"""

# Feed time string to timestamp, as the jobs parse it (weekday checked, '+0000' only).
_PARSED_CREATED_AT = (
    "CASE WHEN regexp_matches(created_at, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Za-z]{3} [0-9]{2} "
    "[0-9]{2}:[0-9]{2}:[0-9]{2} [+]0000 [0-9]{4}$') "
    "THEN try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y') END"
)

FLATTEN_RAW_POSTS_SQL = f"""
SELECT id, lang, retweeted_status.id AS retweeted_id,
       coalesce(favorite_count, 0) AS favorite_count, coalesce(retweet_count, 0) AS retweet_count,
       coalesce(coordinates.coordinates[2], 0.0) AS coordinates_latitude,
       coalesce(coordinates.coordinates[1], 0.0) AS coordinates_longitude,
       place.country_code AS place, "user".id AS user_id, {_PARSED_CREATED_AT} AS created_at,
       coalesce(list_transform(entities.hashtags, lambda h: {{'text': h.text, 'startindex': h.indices[1]}}), []) AS hashtags,
       coalesce(list_transform(entities.user_mentions, lambda m: {{'screen_name': m.screen_name, 'startindex': m.indices[1]}}), [])
           AS usermentions,
       coalesce(extended_tweet.full_text, full_text, text) AS text
FROM raw_posts
"""

HASHTAG_FREQUENCY_SQL = f"""
WITH t AS (SELECT id, {_PARSED_CREATED_AT} AS created,
                  unnest(list_distinct(list_transform(entities.hashtags, lambda h: lower(h.text)))) AS tag
           FROM raw_posts)
SELECT tag, count(DISTINCT id) AS posts, min(created) AS first_seen FROM t WHERE tag IS NOT NULL GROUP BY tag
"""

HOURLY_POST_VOLUME_SQL = f"""
WITH t AS (SELECT id, lang, date_trunc('hour', {_PARSED_CREATED_AT}) AS hour FROM raw_posts)
SELECT hour, lang, count(DISTINCT id) AS posts, count(*) AS deliveries FROM t WHERE hour IS NOT NULL GROUP BY hour, lang
"""

RETWEET_SPREAD_SQL = f"""
WITH r AS (SELECT retweeted_status.id AS retweeted_id, id, max("user".id) AS user_id, min({_PARSED_CREATED_AT}) AS created
           FROM raw_posts WHERE retweeted_status.id IS NOT NULL GROUP BY 1, 2),
u AS (SELECT retweeted_id, max(n) AS busiest FROM (SELECT retweeted_id, user_id, count(*) AS n FROM r
      WHERE user_id IS NOT NULL GROUP BY 1, 2) GROUP BY 1)
SELECT retweeted_id, count(*) AS retweets, count(DISTINCT user_id) AS accounts, any_value(busiest) / count(*) AS busiest_share,
       min(created) AS first_retweet, max(created) AS last_retweet, retweeted_id IN (SELECT id FROM raw_posts) AS captured
FROM r LEFT JOIN u USING (retweeted_id) GROUP BY retweeted_id
"""

TOP_POSTERS_SQL = """
WITH u AS (SELECT "user".id AS user_id, "user".screen_name AS screen_name, id FROM raw_posts WHERE "user" IS NOT NULL),
t AS (SELECT count(DISTINCT id) AS n FROM u),
g AS (SELECT user_id, max(screen_name) AS screen_name, count(DISTINCT id) AS posts FROM u GROUP BY user_id)
SELECT row_number() OVER (ORDER BY posts DESC, user_id ASC)::INT AS rank, user_id, screen_name, posts,
       posts / (SELECT n FROM t) AS share
FROM g ORDER BY posts DESC, user_id ASC LIMIT 20
"""

TRACK_HASHTAG_POSTS_SQL = """
WITH t AS (SELECT id, received_at,
                  list_sort(list_distinct(list_filter(list_transform(entities.hashtags, lambda h: lower(h.text)),
                                                      lambda x: x IN ('ironcrown', 'ironcrownfinale')))) AS tags
           FROM raw_posts)
SELECT id, received_at, tags FROM t WHERE len(tags) > 0
"""

PUBLISH_POST_MESSAGES_SQL = f"""
SELECT id::VARCHAR AS key, coalesce(extended_tweet.full_text, full_text, text) AS text, "user".id AS user_id, id,
       strftime({_PARSED_CREATED_AT}, '%Y-%m-%d %H:%M:%S') AS posted_at
FROM raw_posts WHERE lang = 'en'
"""
