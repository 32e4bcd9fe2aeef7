"""Time parsing and bucketing (all in UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed times look like 'Mon Apr 13 03:00:07 +0000 2026'. Spark rejects the weekday
# letter 'E' when parsing, so the weekday is checked by pattern and skipped.
_FEED_TIME_SHAPE = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} \+0000 \d{4}$"


def parse_post_time(s: Column) -> Column:
    """Parse a feed time string into a UTC timestamp; null when it does not parse."""
    parsed = F.try_to_timestamp(F.substring(s, 5, 100), F.lit("MMM dd HH:mm:ss '+0000' yyyy"))
    return F.when(s.rlike(_FEED_TIME_SHAPE), parsed)


def format_time(ts: Column) -> Column:
    """Timestamp as 'yyyy-MM-dd HH:mm:ss' (session zone, UTC)."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def parse_plain_time(s: Column) -> Column:
    """Strict 'yyyy-MM-dd HH:mm:ss' string to timestamp; null otherwise."""
    return F.when(
        s.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss")),
    )


def time_bucket(ts: Column, grain: str) -> Column:
    """Truncate to 'minute', 'hour', 'day', ... ."""
    return F.date_trunc(grain, ts)


def hour_ranges_predicate(ts: Column, hour_starts) -> Column:
    """OR of half-open [h, h + 1 hour) ranges on the raw column.

    Comparing the raw column (not date_trunc(ts)) lets the filter reach the Parquet
    scan as pushed predicates and prune row groups / date partitions.
    """
    cond = None
    for h in hour_starts:
        start = F.lit(h).cast("timestamp")
        part = (ts >= start) & (ts < start + F.expr("INTERVAL 1 HOUR"))
        cond = part if cond is None else (cond | part)
    return cond
