"""Operators over delivered raw posts: flattening, entity extraction and feed statistics.

A post can be delivered many times (exact copies or redeliveries), so counts of
posts are counts of distinct ids. Distinct counts are computed as two-level
groupings -- first by (key, id), then by key -- which removes repeats map-side and
keeps a hot key (a bot account, a trending tag) from landing whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.timefmt import format_time, parse_post_time, time_bucket


def resolve_text(raw: DataFrame) -> Column:
    """First present of extended_tweet.full_text, full_text, text."""
    return F.coalesce(F.col("extended_tweet.full_text"), F.col("full_text"), F.col("text"))


def extract_entities(raw: DataFrame) -> tuple[Column, Column]:
    """Hashtags as {text, startindex}, mentions as {screen_name, startindex}; [] when missing."""
    tags = F.transform(
        F.col("entities.hashtags"),
        lambda h: F.struct(h["text"].alias("text"), F.get(h["indices"], 0).alias("startindex")),
    )
    mentions = F.transform(
        F.col("entities.user_mentions"),
        lambda m: F.struct(m["screen_name"].alias("screen_name"), F.get(m["indices"], 0).alias("startindex")),
    )
    empty_tags = F.array().cast("array<struct<text:string,startindex:int>>")
    empty_mentions = F.array().cast("array<struct<screen_name:string,startindex:int>>")
    return F.coalesce(tags, empty_tags), F.coalesce(mentions, empty_mentions)


def flatten_posts(raw: DataFrame) -> DataFrame:
    """Nested raw posts to flat rows; one row per delivery, nothing trimmed or case-folded.

    Coordinates are GeoJSON [longitude, latitude]; missing counts and coordinates are 0.
    """
    coords = F.col("coordinates.coordinates")
    tags, mentions = extract_entities(raw)
    return raw.select(
        F.col("id"),
        F.col("lang"),
        F.col("retweeted_status.id").alias("retweeted_id"),
        F.coalesce(F.col("favorite_count"), F.lit(0).cast("bigint")).alias("favorite_count"),
        F.coalesce(F.col("retweet_count"), F.lit(0).cast("bigint")).alias("retweet_count"),
        F.coalesce(F.get(coords, 1), F.lit(0.0)).alias("coordinates_latitude"),
        F.coalesce(F.get(coords, 0), F.lit(0.0)).alias("coordinates_longitude"),
        F.col("place.country_code").alias("place"),
        F.col("user.id").alias("user_id"),
        parse_post_time(F.col("created_at")).alias("created_at"),
        tags.alias("hashtags"),
        mentions.alias("usermentions"),
        resolve_text(raw).alias("text"),
    )


def filter_lang(df: DataFrame, lang: str = "en") -> DataFrame:
    """Rows in exactly one language (case-sensitive; null languages never match)."""
    return df.where(F.col("lang") == lang)


def to_messages(raw: DataFrame, lang: str = "en") -> DataFrame:
    """Bus messages for one language: key = id as text, value = JSON of text, user_id, id, posted_at.

    Nulls are written as JSON null (``ignoreNullFields`` off), so every message has all four fields.
    """
    fields = filter_lang(raw, lang).select(
        F.col("id").cast("string").alias("key"),
        resolve_text(raw).alias("text"),
        F.col("user.id").alias("user_id"),
        F.col("id"),
        format_time(parse_post_time(F.col("created_at"))).alias("posted_at"),
    )
    value = F.to_json(
        F.struct("text", "user_id", "id", "posted_at"), {"ignoreNullFields": "false"}
    )
    return fields.select("key", value.alias("value"))


def count_received(raw: DataFrame, lang: str = "en") -> DataFrame:
    """One row: deliveries, deliveries in ``lang``, distinct post ids."""
    per_id = raw.groupBy("id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(F.col("lang") == lang, 1).otherwise(0)).alias("_en"),
    )
    return per_id.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("received"),
        F.coalesce(F.sum("_en"), F.lit(0)).cast("bigint").alias("english"),
        F.count("id").alias("distinct_ids"),
    )


def lower_tags(raw: DataFrame) -> Column:
    return F.transform(F.col("entities.hashtags"), lambda h: F.lower(h["text"]))


def track(raw: DataFrame, tracked) -> DataFrame:
    """Deliveries carrying any tracked tag (case-insensitive), with the matched tags."""
    tracked = [t.lower() for t in tracked]
    matched = F.array_sort(F.array_distinct(F.filter(lower_tags(raw), lambda t: t.isin(tracked))))
    return (
        raw.select("id", "received_at", matched.alias("tags"))
        .where(F.size(F.coalesce(F.col("tags"), F.array())) > 0)
    )


def hashtag_frequency(raw: DataFrame) -> DataFrame:
    """Per lower-cased tag: distinct posts carrying it and the earliest post time among them."""
    tagged = raw.select(
        "id", "created_at", F.explode(F.array_distinct(lower_tags(raw))).alias("tag"),
    ).where(F.col("tag").isNotNull())
    # Times are parsed after the explode, only for rows that carry a tag.
    per_post = tagged.groupBy("tag", "id").agg(F.min(parse_post_time(F.col("created_at"))).alias("created"))
    return per_post.groupBy("tag").agg(
        F.count(F.lit(1)).alias("posts"), F.min("created").alias("first_seen")
    )


def retweet_spread(raw: DataFrame) -> DataFrame:
    """Per retweeted post: retweets, accounts, the busiest account's share, first and last retweet.

    ``captured`` tells whether the retweeted post was delivered itself. Redeliveries collapse
    first, then counts per account, so neither a viral post nor a bot burdens one task.
    """
    retweets = raw.where(F.col("retweeted_status.id").isNotNull()).select(
        F.col("retweeted_status.id").alias("retweeted_id"), "id", F.col("user.id").alias("user_id"),
        parse_post_time(F.col("created_at")).alias("created"))
    once = retweets.groupBy("retweeted_id", "id").agg(F.max("user_id").alias("user_id"), F.min("created").alias("created"))
    accounts = once.groupBy("retweeted_id", "user_id").agg(
        F.count("*").alias("n"), F.min("created").alias("first"), F.max("created").alias("last"))
    spread = accounts.groupBy("retweeted_id").agg(
        F.sum("n").alias("retweets"), F.count("user_id").alias("accounts"),
        F.max(F.when(F.col("user_id").isNotNull(), F.col("n"))).alias("busiest"),
        F.min("first").alias("first_retweet"), F.max("last").alias("last_retweet"))
    delivered = raw.select(F.col("id").alias("own_id")).distinct()
    return spread.join(delivered, F.col("retweeted_id") == F.col("own_id"), "left").select(
        "retweeted_id", "retweets", "accounts", (F.col("busiest") / F.col("retweets")).alias("busiest_share"),
        "first_retweet", "last_retweet", F.col("own_id").isNotNull().alias("captured"))


def hourly_volume(raw: DataFrame) -> DataFrame:
    """Distinct posts and deliveries per UTC hour and language (null language is a group)."""
    timed = raw.select(
        "id", "lang", time_bucket(parse_post_time(F.col("created_at")), "hour").alias("hour")
    ).where(F.col("hour").isNotNull())
    per_id = timed.groupBy("hour", "lang", "id").agg(F.count(F.lit(1)).alias("_n"))
    return per_id.groupBy("hour", "lang").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("_n").cast("bigint").alias("deliveries")
    )


def top_posters(raw: DataFrame, k: int = 20) -> DataFrame:
    """The k accounts with the most distinct posts, their share of all posts, latest name."""
    with_user = raw.where(F.col("user").isNotNull()).select(
        F.col("user.id").alias("user_id"), F.col("user.screen_name").alias("screen_name"), "id"
    )
    per_post = with_user.groupBy("user_id", "id").agg(F.max("screen_name").alias("screen_name"))
    per_user = per_post.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"), F.max("screen_name").alias("screen_name")
    )
    total = with_user.select("id").distinct().agg(F.count(F.lit(1))).scalar()
    order = [F.col("posts").desc(), F.col("user_id").asc()]
    top = per_user.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "user_id", "screen_name", "posts", (F.col("posts") / total).alias("share"))


def posts_by_country(raw: DataFrame) -> DataFrame:
    """Distinct posts per place country code and how many of them carry coordinates."""
    placed = raw.where(F.col("place").isNotNull()).select(
        F.col("place.country_code").alias("country_code"),
        "id",
        F.col("coordinates").isNotNull().alias("has_coords"),
    )
    per_post = placed.groupBy("country_code", "id").agg(F.max("has_coords").alias("has_coords"))
    return per_post.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(F.col("has_coords").cast("int")).cast("bigint").alias("with_coordinates"),
    )


def dedupe_posts_by_id(df: DataFrame, cols) -> DataFrame:
    """One row per id; copies of an id share these columns, so the smallest value is taken."""
    return df.groupBy("id").agg(*[F.min(c).alias(c) for c in cols])


def tag_sentiment(raw: DataFrame, model, lang: str = "en") -> DataFrame:
    """(hour, tag, posts, sentiment): distinct posts of one language with a tag, and the mean score of their texts.

    ``model`` adds ``sentiment`` to a table of texts. Redeliveries collapse before the texts are scored, and
    posts before they are counted, so a trending tag does not burden one task. Posts without a time are left out.
    """
    tags = F.array_sort(F.array_distinct(F.array_compact(lower_tags(raw))))
    hour = time_bucket(parse_post_time(F.col("created_at")), "hour")
    tagged = filter_lang(raw, lang).select("id", hour.alias("hour"), resolve_text(raw).alias("text"), tags.alias("tags")).where(
        F.col("hour").isNotNull() & (F.size("tags") > 0)).distinct()
    scored = model.score(tagged).select("hour", "id", "text", "sentiment", F.explode("tags").alias("tag")).distinct()
    per_post = scored.groupBy("hour", "tag", "id").agg(F.sum("sentiment").alias("total"), F.count("*").alias("texts"))
    return per_post.groupBy("hour", "tag").agg(
        F.count("*").alias("posts"), (F.sum("total") / F.sum("texts")).alias("sentiment"))


def account_links(raw: DataFrame) -> DataFrame:
    """(user_id, linked_id): accounts and the other accounts whose posts they retweeted, each pair once."""
    posts = raw.where(F.col("user.id").isNotNull())
    retweets = posts.where(F.col("retweeted_status.id").isNotNull()).select(
        F.col("user.id").alias("user_id"), F.col("retweeted_status.id").alias("retweeted")).distinct()
    owners = posts.select("id", F.col("user.id").alias("linked_id")).distinct()
    return retweets.join(owners, F.col("retweeted") == F.col("id")).where("user_id <> linked_id").select(
        "user_id", "linked_id").distinct()


def influence(raw: DataFrame, follow: float = 0.85, precision: float = 1e-4) -> DataFrame:
    """(user_id, retweeted_by, score) of every account: how likely a reader who follows retweets ends up there.

    A reader goes on to a random account that the present one retweeted with probability ``follow``, else, or
    where it retweeted none, to any account. The scores add up to 1. Leaving out the accounts without links on the way
    scales all scores alike, so each round only passes on what the links carry; scores only grow, and the
    rounds end once all that is still to come is below ``precision`` of the smallest score.
    """
    links = account_links(raw).checkpoint()
    shares = links.join(links.groupBy("user_id").agg((follow / F.count("*")).alias("part")), "user_id").checkpoint()
    accounts = raw.select(F.col("user.id").alias("user_id")).where("user_id is not null").distinct()
    accounts = accounts.join(links.groupBy(F.col("linked_id").alias("user_id")).agg(F.count("*").alias("retweeted_by")), "user_id", "left")
    accounts = accounts.select("user_id", F.coalesce("retweeted_by", F.lit(0)).alias("retweeted_by"))
    step = accounts.select("user_id", F.lit(1.0).alias("passed"))
    reached = [step]
    while True:
        step = shares.join(step, "user_id").groupBy(F.col("linked_id").alias("user_id")).agg(
            F.sum(F.col("part") * F.col("passed")).alias("passed")).checkpoint()
        reached.append(step)
        if (step.agg(F.sum("passed")).first()[0] or 0.0) * follow / (1 - follow) < precision:
            break
        if len(reached) == 10:
            reached = [_summed(reached).checkpoint()]
    total = _summed(reached).checkpoint()
    return accounts.join(total, "user_id").select(
        "user_id", "retweeted_by", (F.col("passed") / total.agg(F.sum("passed")).scalar()).alias("score"))


def _summed(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, parts).groupBy("user_id").agg(F.sum("passed").alias("passed"))
