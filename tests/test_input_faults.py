"""Inputs with faults that the jobs must see through; all of it is made up for the tests."""

import json

from pyspark.sql import functions as F

from tidewell.functions.text import decode_entities
from tidewell.operators.messages import decode_messages
from tidewell.operators.subtitles import clean_subtitle_files
from tidewell.operators.wordvec import parse_vector_lines
from tidewell.streaming.listener import run_listener


def test_payload_with_text_after_the_object_is_rejected(spark):
    good = json.dumps({"text": "a } ] b", "user_id": 1, "id": 2, "posted_at": "2026-04-13 01:00:00"})
    tails = ["", " \n", " garbage", good, "}", "]", "]x", "}x", ", 1", ', "a": 1']
    rows = [(str(i), str(i), bytearray((good + t).encode()), None) for i, t in enumerate(tails)]
    msgs = spark.createDataFrame(rows, "message_id string, attr_id string, payload binary, publish_time timestamp")
    found = {r.message_id: r.reason for r in decode_messages(msgs).collect()}
    assert [found[str(i)] for i in range(len(tails))] == [None, None] + ["not_json"] * 8


def test_word_vector_numbers_have_a_plain_form(spark):
    lines = [(1, "a 0.5 -1e-3"), (2, "b 0.1f 1.0"), (3, "c NaN 1"), (4, "d .5 2."), (5, "e 1d 2")]
    parsed = parse_vector_lines(spark.createDataFrame(lines, "line_no long, line string"), dim=2)
    assert {r.line_no for r in parsed.where("valid").collect()} == {1, 4}


def test_entities(spark):
    text = "Caf&eacute; &amp;lt; &#233;&#xE9;&#x1F600; &nope; A&B &#0; &nbsp;&apos;"
    found = spark.createDataFrame([(text,), ("plain",), (None,)], "t string").select(decode_entities(F.col("t"))).collect()
    assert [r[0] for r in found] == ["Caf\u00e9 &lt; \u00e9\u00e9\U0001F600 &nope; A&B &#0;  '", "plain", None]


def test_compressed_subtitles_keep_their_catalog_id(spark):
    files = spark.createDataFrame([("tt01.srt.gz", "x"), ("tt02.srt", "x")], "file_name string, content string")
    assert {r.catalog_id for r in clean_subtitle_files(files).collect()} == {"tt01", "tt02"}


def test_listener_counts_rows_of_more_than_a_hundred_batches(spark, sf001, tmp_path):
    posts = spark.read.parquet(f"{sf001}/raw_posts.parquet").limit(110).repartition(110)
    posts.write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "in"))
    run = run_listener(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "state"), max_files_per_trigger=1)
    assert run.received == 110 and run.batches > 100
