"""Scored-post operators, message decoding and the streaming jobs (replay, restart, batch parity)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tidewell.operators import timeline as tl
from tidewell.operators.messages import decode_messages, earliest_per_post, valid_messages
from tidewell.operators.posts import flatten_posts, track
from tidewell.sources.posts import POST_MESSAGE_SCHEMA, RAW_POST_SCHEMA
from tidewell.streaming import bus

T0 = dt.datetime(2026, 4, 13, 3, 0, 0)


def test_standardize_golden(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (1.0,)], "sentiment double")
    assert sorted(r.z for r in tl.standardize(df).collect()) == [-1.0, 0.0, 1.0]
    flat = spark.createDataFrame([(0.3,), (0.3,)], "sentiment double")
    assert [r.z for r in tl.standardize(flat).collect()] == [None, None]


def test_moving_mean_golden(spark):
    s = spark.createDataFrame([(i, float(i)) for i in range(1, 7)], "t int, v double")
    got = [r.moving_mean for r in tl.moving_mean(s, "t", "v", 5).orderBy("t").collect()]
    assert got == [1.0, 2.0, 3.0, 4.0, 3.0, 4.0]


def test_window_means_golden(spark):
    rows = [(0.2, T0 + dt.timedelta(seconds=1)), (0.4, T0 + dt.timedelta(seconds=8)), (0.9, T0 + dt.timedelta(seconds=10))]
    df = spark.createDataFrame(rows, "sentiment double, posted_at timestamp")
    got = {r.window_start: (round(r.sentiment, 9), r.posted_at, r.n_posts) for r in tl.window_means(df).collect()}
    assert got[T0] == (0.3, T0 + dt.timedelta(seconds=4), 2)
    assert got[T0 + dt.timedelta(seconds=10)][2] == 1


def test_label_score_golden(spark):
    df = spark.createDataFrame([(0.5,), (0.50004,), (0.91237,)], "p double")
    label, score = tl.label_score(F.col("p"))
    assert [tuple(r) for r in df.select(label, score).collect()] == [
        ("negative", 0.5), ("positive", 0.5), ("positive", 0.9124)]


def test_flatten_and_track_odd_rows(spark):
    # Made-up posts for the test: one full, one nearly empty.
    rows = [
        (1, "en", "Mon Apr 13 03:00:07 +0000 2026", "short", None, ("long text",), (7, "a"), None, None, 3,
         ([10.5, 20.25],), ("NO",), ([("IronCrown", [4, 14]), ("x", None)], None), T0),
        (2, None, "", None, None, None, None, None, None, None, None, None, None, T0),
    ]
    raw = spark.createDataFrame(rows, RAW_POST_SCHEMA)
    flat = {r.id: r for r in flatten_posts(raw).collect()}
    a, b = flat[1], flat[2]
    assert (a.text, a.user_id, a.favorite_count, a.retweet_count) == ("long text", 7, 0, 3)
    assert (a.coordinates_longitude, a.coordinates_latitude) == (10.5, 20.25)
    assert a.created_at == dt.datetime(2026, 4, 13, 3, 0, 7)
    assert [tuple(h) for h in a.hashtags] == [("IronCrown", 4), ("x", None)]
    assert a.usermentions == []
    assert (b.created_at, b.hashtags, b.coordinates_latitude) == (None, [], 0.0)
    tracked = track(raw, ["ironcrown"]).collect()
    assert [(r.id, r.tags) for r in tracked] == [(1, ["ironcrown"])]


def _msg(mid, attr, payload, minute):
    return (mid, attr, payload, T0 + dt.timedelta(minutes=minute))


def _payload(i, **over):
    body = {"text": f"post {i}", "user_id": 5, "id": i, "posted_at": "2026-04-13 03:00:00"}
    body.update(over)
    return json.dumps(body).encode()


def test_decode_routes_rejects(spark):
    rows = [
        _msg("m1", "1", _payload(1), 0),
        _msg("m2", "2", _payload(2, id="2"), 0),
        _msg("m3", "3", b'{"id": 3, "posted_at": "2026-04-13 03:00', 0),
        _msg("m4", "4", b"\xff\xfe", 0),
        _msg("m5", "5", _payload(5, posted_at="13/04/2026"), 0),
        _msg("m6", "6", _payload(6, text=7, user_id="x"), 0),
        _msg("m7", "7", b"[1, 2]", 0),
    ]
    decoded = decode_messages(spark.createDataFrame(rows, POST_MESSAGE_SCHEMA)).collect()
    reasons = {r.message_id: r.reason for r in decoded}
    assert reasons["m1"] is None and reasons["m6"] is None
    assert all(reasons[m] for m in ("m2", "m3", "m4", "m5", "m7"))
    m6 = [r for r in decoded if r.message_id == "m6"][0]
    assert (m6.text, m6.user_id, m6.id) == (None, None, 6)


def _messages_with_redeliveries(spark):
    rows = []
    for i in range(40):
        rows.append(_msg(f"a{i:03d}", str(i), _payload(i), i))
    # Redeliveries a few minutes later (made up for the test), and one bad payload.
    for i in range(0, 40, 3):
        rows.append(_msg(f"b{i:03d}", str(i), _payload(i), i + 4))
    rows.append(_msg("zzz", "999", b"not json", 5))
    return spark.createDataFrame(rows, POST_MESSAGE_SCHEMA)


def test_dedup_stream_restart_equals_batch(spark, tmp_path):
    msgs = _messages_with_redeliveries(spark)
    src = tmp_path / "src"
    # Two landings in publish order; the stream runs, stops, and resumes from its checkpoint.
    msgs.where(F.col("publish_time") < T0 + dt.timedelta(minutes=20)).coalesce(1).write.parquet(str(src / "p1"))
    out, quarantine, ckpt = str(tmp_path / "out"), str(tmp_path / "q"), str(tmp_path / "ckpt")
    bus.run_dedup_stream(spark, str(src / "*"), out, quarantine, ckpt)
    msgs.where(F.col("publish_time") >= T0 + dt.timedelta(minutes=20)).coalesce(1).write.parquet(str(src / "p2"))
    bus.run_dedup_stream(spark, str(src / "*"), out, quarantine, ckpt)
    streamed = sorted(tuple(r) for r in spark.read.parquet(out).select("message_id", "attr_id").collect())
    batch = sorted(tuple(r) for r in earliest_per_post(valid_messages(decode_messages(msgs))).select("message_id", "attr_id").collect())
    assert streamed == batch
    assert len(streamed) == 40
    assert spark.read.parquet(quarantine).count() == 1


def test_window_stream_with_drain_equals_batch(spark, tmp_path):
    rows = [(str(i), "t", "u", i / 50.0, T0 + dt.timedelta(seconds=3 * i)) for i in range(50)]
    rows += rows[:5]  # stored twice
    scored = spark.createDataFrame(rows, "id string, text string, user_id string, sentiment double, posted_at timestamp")
    src = tmp_path / "scored"
    scored.coalesce(1).write.parquet(str(src))
    bus.run_window_stream(spark, str(src), str(tmp_path / "w"), str(tmp_path / "ck"))
    streamed = bus.drain_windows(spark, scored, str(tmp_path / "w"))
    got = sorted(tuple(r) for r in streamed.collect())
    want = sorted(tuple(r) for r in tl.window_means(scored).collect())
    assert got == want


def test_listener_counts_every_row_and_resumes(spark, tmp_path):
    from tidewell.streaming.listener import read_messages, run_listener

    def post(i, lang):
        # Made-up delivered post for the test.
        return (i, lang, "Mon Apr 13 03:00:07 +0000 2026", f"t{i}", None, None, (i * 10, "u"), None, None, None,
                None, None, None, T0)

    first = [post(i, "en" if i % 3 else None) for i in range(10)] + [post(1, "en")]
    second = [post(i, "en" if i % 2 else "fr") for i in range(10, 16)]
    src = tmp_path / "landing"
    spark.createDataFrame(first, RAW_POST_SCHEMA).coalesce(1).write.parquet(str(src / "a"))
    out, ckpt = str(tmp_path / "msgs"), str(tmp_path / "ckpt")
    r1 = run_listener(spark, str(src / "*"), out, ckpt)
    assert (r1.received, r1.english) == (11, 7)
    spark.createDataFrame(second, RAW_POST_SCHEMA).coalesce(1).write.parquet(str(src / "b"))
    r2 = run_listener(spark, str(src / "*"), out, ckpt)
    assert (r2.received, r2.english) == (6, 3)
    r3 = run_listener(spark, str(src / "*"), out, ckpt)
    assert r3.received == 0
    msgs = read_messages(spark, out).collect()
    assert len(msgs) == 10
    assert all(m.key == str(m.id) and m.posted_at == "2026-04-13 03:00:07" for m in msgs)


def test_posts_after_their_window_has_closed_are_dropped(spark, tmp_path):
    def row(block, second, sentiment):
        return T0 + dt.timedelta(seconds=second), sentiment, T0 + dt.timedelta(hours=6 * block)

    # the second file closes the first window; the third may still add to it, the fourth may not
    rows = [row(0, 1, 0.2), row(1, 30, 0.5), row(2, 2, 0.4), row(3, 3, 0.9), row(3, 55, 1.0)]
    means = bus.late_window_means(spark, spark.createDataFrame(rows, bus.WINDOW_ROW_SCHEMA), str(tmp_path / "late"))
    found = {(r.window_start - T0).seconds: (r.n_posts, round(r.sentiment, 9)) for r in means.collect()}
    assert found == {0: (2, 0.3), 30: (1, 0.5), 50: (1, 1.0)}


def test_window_stream_restart_emits_each_window_once(spark, tmp_path):
    schema = "id string, text string, user_id string, sentiment double, posted_at timestamp"
    first = [(str(i), "t", "u", i / 40.0, T0 + dt.timedelta(seconds=2 * i)) for i in range(20)]
    second = [(str(i), "t", "u", i / 40.0, T0 + dt.timedelta(seconds=2 * i)) for i in range(20, 40)]
    src, out, ck = tmp_path / "scored", str(tmp_path / "w"), str(tmp_path / "ck")
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(str(src / "a"))
    bus.run_window_stream(spark, str(src), out, ck)
    # The job stops; new rows land; the restarted job resumes from its checkpoint.
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(str(src / "b"))
    bus.run_window_stream(spark, str(src), out, ck)
    emitted = [r.window_start for r in spark.read.parquet(out).collect()]
    assert len(emitted) == len(set(emitted)) and emitted
    everything = spark.createDataFrame(first + second, schema)
    final = sorted(tuple(r) for r in bus.drain_windows(spark, everything, out).collect())
    assert final == sorted(tuple(r) for r in tl.window_means(everything).collect())
