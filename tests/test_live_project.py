"""The live project end to end, keyed stream state, and jobs that take a caller's own model."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tidewell.operators.classifier import BatchPredictor
from tidewell.operators.posts import influence, tag_sentiment
from tidewell.plans import bus as jobs
from tidewell.plans.classifier import rescore_stored_posts
from tidewell.sources.posts import RAW_POST_SCHEMA
from tidewell.streaming.state import first_copies

T0 = dt.datetime(2026, 4, 13, 1, 0, 0)


# A made-up model: the longer a text, the more positive.
LENGTH_MODEL = BatchPredictor(lambda: lambda texts: np.array([min(1.0, len(t) / 20) for t in texts]))


def _post(i, lang="en", second=None, text=None, tags=(), user=1, retweeted=None, late=0):
    # Made-up delivered post for the test.
    created = T0 + dt.timedelta(seconds=37 * i if second is None else second)
    return (i, lang, created.strftime("%a %b %d %H:%M:%S +0000 %Y"), text, None, None, None if user is None else (user, "u"),
            None if retweeted is None else (retweeted,), None, None, None, None,
            ([(t, [0, 1]) for t in tags], None), created + dt.timedelta(minutes=late))


def _expected_minutes(posts):
    minutes = defaultdict(set)
    for p in posts:
        if p[1] == "en":
            created = dt.datetime.strptime(p[2], "%a %b %d %H:%M:%S +0000 %Y")
            minutes[created.replace(second=0)].add(p[0])
    return {minute: len(ids) for minute, ids in minutes.items()}


def test_broadcast_counts_each_post_once_in_any_order_and_after_a_restart(spark, tmp_path):
    posts = [_post(i, "en" if i % 5 else "fr", text=None if i == 7 else f"text {'x' * (i % 9)}") for i in range(90)]
    delivered = posts + [_post(i, text=f"text {'x' * (i % 9)}", late=80) for i in range(1, 90, 11) if i % 5]
    want = _expected_minutes(posts)
    for order in (1, 2):
        random.Random(order).shuffle(delivered)
        source, base = tmp_path / f"in{order}", str(tmp_path / f"base{order}")
        for part in range(3):
            spark.createDataFrame(delivered[part * 33:(part + 1) * 33], RAW_POST_SCHEMA).coalesce(1).write.mode(
                "append").parquet(str(source))
            if part == 2 or part == order:  # once the job stops after the second arrival, and goes on from its checkpoints
                scored = jobs.run_broadcast(spark, str(source), LENGTH_MODEL, base, max_files_per_trigger=order)
        ids = [r.id for r in scored.collect()]
        assert len(ids) == len(set(ids)) == sum(want.values())
        timeline = jobs.sentiment_timeline(scored, jobs.BROADCAST_HOURS).collect()
        assert {r.posted_at: r.number_posts for r in timeline} == want
        windows = jobs.bus.read_windows(spark, f"{base}/windows").collect()
        assert len({r.window_start for r in windows}) == len(windows)
        assert sum(r.n_posts for r in windows) == len(ids)


def test_first_copies_keep_large_numbers_and_forget_after_the_horizon(spark, tmp_path):
    big = 2**60 + 1

    def row(key, second, number, at):
        return key, T0 + dt.timedelta(seconds=at), f"{second}", number

    schema = "key string, at timestamp, tag string, number long"
    files = [[row("a", 1, big, 5), row("a", 0, None, 3), row("b", 2, None, 4)],
             [row("a", 3, 1, 60), row("c", 4, big, 5000)],
             [row("a", 5, 2, 5001)], [row("a", 6, 3, 5002)]]
    kept = {}
    for horizon in (None, 100):
        source, out = str(tmp_path / f"in{horizon}"), str(tmp_path / f"out{horizon}")
        for rows in files:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
            stream = first_copies(spark.readStream.schema(schema).parquet(source), "key", ["at"], "at", horizon)
            stream.writeStream.format("parquet").option("path", out).option(
                "checkpointLocation", f"{out}.ckpt").trigger(availableNow=True).start().awaitTermination()
        kept[horizon] = sorted((r.key, r.tag, r.number) for r in spark.read.parquet(out).collect())
    assert kept[None] == [("a", "0", None), ("b", "2", None), ("c", "4", big)]
    assert kept[100] == [("a", "0", None), ("a", "5", 2), ("b", "2", None), ("c", "4", big)]


def test_rescoring_with_a_callers_model(spark, sf001, tmp_path):
    out = str(tmp_path / "rescored")
    certain = BatchPredictor(lambda: lambda texts: np.ones(len(texts)))
    stored = spark.read.parquet(f"{sf001}/scored_posts.parquet")
    found = rescore_stored_posts(spark, sf001, certain, out).agg(
        F.sum("posts"), F.sum("changed"), F.min("new_sentiment"), F.max("new_sentiment")).first()
    distinct = stored.distinct()
    assert tuple(found) == (distinct.count(), distinct.where("sentiment <= 0.5").count(), 1.0, 1.0)
    assert spark.read.parquet(out).columns == stored.columns
    assert spark.read.parquet(out).count() == distinct.count()


def test_tag_sentiment_ignores_repeats_and_case(spark):
    posts = [_post(1, text="x" * 10, tags=("Crown", "CROWN", None)), _post(1, text="x" * 10, tags=("crown",)),
             _post(2, text=None, tags=("crown", "É")), _post(3, "fr", text="xx", tags=("crown",)), _post(4, text="xx")]
    found = tag_sentiment(spark.createDataFrame(posts, RAW_POST_SCHEMA), LENGTH_MODEL).collect()
    assert sorted((r.hour, r.tag, r.posts, r.sentiment) for r in found) == [(T0, "crown", 2, 0.25), (T0, "é", 1, 0.0)]


def test_influence_solves_the_equation(spark):
    rng = random.Random(4)
    posts = [_post(i, user=rng.randrange(12) if i % 9 else None, retweeted=rng.randrange(i) if i and i % 3 else None)
             for i in range(60)]
    posts += posts[:9] + [_post(5, user=11)]
    owners, links, accounts = defaultdict(set), defaultdict(set), sorted({p[6][0] for p in posts if p[6]})
    for p in posts:
        if p[6]:
            owners[p[0]].add(p[6][0])
    for p in posts:
        if p[6] and p[7]:
            links[p[6][0]] |= owners[p[7][0]] - {p[6][0]}
    n = len(accounts)
    step = np.zeros((n, n))
    for a, account in enumerate(accounts):
        for b, other in enumerate(accounts):
            step[b, a] = (other in links[account]) / len(links[account]) if links[account] else 1 / n
    want = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
    found = {r.user_id: r for r in influence(spark.createDataFrame(posts, RAW_POST_SCHEMA)).collect()}
    assert sorted(found) == accounts
    for account, score in zip(accounts, want, strict=True):
        assert abs(found[account].score - score) < 1e-3 * score
        assert found[account].retweeted_by == sum(account in of for of in links.values())
