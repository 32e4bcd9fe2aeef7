"""The live scoring stream: restart without loss or duplicates, and the same scores as batch."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tidewell.operators.classifier import SentimentModel
from tidewell.plans.classifier import train_model
from tidewell.sources.posts import POST_MESSAGE_SCHEMA
from tidewell.streaming import bus

T0 = dt.datetime(2026, 4, 13, 3, 0, 0)


def _message(i, minute, mid):
    # Made-up bus message for the test.
    body = {"text": f"the show was {'great' if i % 2 else 'awful'} tonight {i}", "user_id": 7, "id": i,
            "posted_at": (T0 + dt.timedelta(seconds=7 * i)).strftime("%Y-%m-%d %H:%M:%S")}
    return (mid, str(i), json.dumps(body).encode(), T0 + dt.timedelta(minutes=minute))


def test_scoring_stream_restart_and_batch_parity(spark, sf001, tmp_path):
    model, _ = train_model(spark, sf001)
    model.save(str(tmp_path / "model"))
    loaded = SentimentModel.load(spark, str(tmp_path / "model"))
    first = [_message(i, i, f"a{i}") for i in range(20)] + [_message(3, 25, "r3")]
    second = [_message(i, i, f"a{i}") for i in range(20, 30)] + [_message(5, 40, "r5"), _message(21, 41, "r21")]
    src = tmp_path / "bus"
    spark.createDataFrame(first, POST_MESSAGE_SCHEMA).coalesce(1).write.parquet(str(src / "1"))
    dirs = {k: str(tmp_path / k) for k in ("scored", "quarantine", "ckpt")}
    bus.run_scoring_stream(spark, str(src / "*"), loaded, dirs["scored"], dirs["quarantine"], dirs["ckpt"])
    # Messages land while the job is stopped; the restarted job scores only those.
    spark.createDataFrame(second, POST_MESSAGE_SCHEMA).coalesce(1).write.parquet(str(src / "2"))
    bus.run_scoring_stream(spark, str(src / "*"), loaded, dirs["scored"], dirs["quarantine"], dirs["ckpt"])
    streamed = bus.read_scored(spark, dirs["scored"])
    rows = streamed.collect()
    assert sorted(int(r.id) for r in rows) == list(range(30))
    texts = spark.createDataFrame([(r.text,) for r in rows], "text string")
    batch = {r.text: r.sentiment for r in loaded.score(texts).collect()}
    assert all(batch[r.text] == r.sentiment for r in rows)
    assert streamed.where((F.col("sentiment") < 0) | (F.col("sentiment") > 1)).count() == 0
