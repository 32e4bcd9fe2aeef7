"""File readers (CSV, subtitles, logs, histories, images) and small helper operators."""

import json
import struct
import zlib

from pyspark.sql import functions as F

from tidewell.functions.text import has_keyword_pair
from tidewell.operators import corpus as C
from tidewell.operators.runs import epoch_log_lines, experiment_key
from tidewell.operators.subtitles import clean_subtitle_files, read_subtitle_folder
from tidewell.sources.images import read_image_files
from tidewell.sources.labeled import labeled_posts, read_labeled_csv
from tidewell.sources.logs import append_epoch_logs, read_epoch_log_files, read_run_history_files


def test_labeled_csv_latin1_by_position(spark, tmp_path):
    # Made-up labelled rows for the test, written in Latin-1.
    body = '0,1,"Mon Apr 13",NO_QUERY,ana,"caf\xe9, ""quoted"""\n4,2,"x",NO_QUERY,bo,great\n2,3,"x",NO_QUERY,cy,meh\n'
    (tmp_path / "l.csv").write_bytes(body.encode("latin-1"))
    rows = sorted(tuple(r) for r in labeled_posts(read_labeled_csv(spark, str(tmp_path / "l.csv"))).collect())
    assert rows == [(1, 'café, "quoted"', 0), (2, "great", 1)]


def test_subtitle_folder_reader(spark, tmp_path):
    (tmp_path / "tt9.srt").write_bytes(b"1\r\n00:00:01,000 --> 00:00:02,000\r\nHI\r\n")
    docs = clean_subtitle_files(read_subtitle_folder(spark, str(tmp_path))).collect()
    assert [(d.catalog_id, d.text) for d in docs] == [("tt9", "hi")]


def test_epoch_log_and_history_files(spark, tmp_path):
    folder = tmp_path / "training_files" / "128.0.5"
    lines = spark.createDataFrame([(0, 2.0, 2.5, 10.0), (1, 1.5, 2.0, 20.0)], "epoch int, loss double, val_loss double, time double")
    append_epoch_logs(lines, str(folder))
    append_epoch_logs(lines.limit(1), str(folder))
    got = epoch_log_lines(read_epoch_log_files(spark, str(tmp_path / "training_files"))).collect()
    assert {r.experiment for r in got} == {"128.0.5"} and sorted(r.step for r in got) == [0, 1, 2]
    runs = tmp_path / "runs"
    runs.mkdir()
    (runs / "flowers_adam_r1.json").write_text(json.dumps({"acc": [0.1, 0.2], "val_acc": [0.05, 0.1, 0.2]}))
    hist = sorted((r.run_file, r.pos, r.acc, r.val_acc) for r in read_run_history_files(spark, str(runs)).collect())
    assert hist == [("flowers_adam_r1.json", 0, 0.1, 0.05), ("flowers_adam_r1.json", 1, 0.2, 0.1),
                    ("flowers_adam_r1.json", 2, None, 0.2)]


def _png(width, height, rgb_rows):
    raw = b"".join(b"\x00" + bytes(row) for row in rgb_rows)
    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def test_image_folder_reader_gives_rgb(spark, tmp_path):
    folder = tmp_path / "Training" / "Kiwi"
    folder.mkdir(parents=True)
    (folder / "1_100.png").write_bytes(_png(2, 1, [[255, 0, 0, 0, 0, 255]]))
    r = read_image_files(spark, str(tmp_path)).first()
    assert (r.split, r["class"], r.height, r.width, r.channels) == ("Training", "Kiwi", 1, 2, 3)
    assert bytes(r.pixels) == bytes([255, 0, 0, 0, 0, 255])


def test_helpers(spark):
    df = spark.createDataFrame([(["the", "lantern", "harbour"],), (["snow", "snow"],)], "t array<string>")
    kw = ["lantern", "harbour", "snow", "bakery"]
    assert [r[0] for r in df.select(has_keyword_pair(F.col("t"), kw)).collect()] == [True, False]
    assert spark.range(1).select(experiment_key(512, 0.7, 2)).first()[0] == "512.0.7.512.0.7"
    toks = spark.createDataFrame([("d1", 1, "b"), ("d1", 2, "a"), ("d2", 1, "a"), ("d2", 2, "b"), ("d2", 3, "c")],
                                 "catalog_id string, pos int, token string")
    assert [(r.term, r["count"], r.rank) for r in C.top_terms(toks, 2).orderBy("rank").collect()] == [("b", 2, 1), ("a", 2, 2)]


def test_small_operators(spark):
    import datetime as dt

    from tidewell.operators.timeline import preview
    from tidewell.session import shuffle_partitions_for

    df = spark.createDataFrame([(i, f"t{i}") for i in range(10)], "k int, v string")
    assert [r.k for r in preview(df, "k", 3).collect()] == [0, 1, 2]
    assert [r.k for r in preview(df, "k", 2, last=True).collect()] == [9, 8]
    titles = spark.createDataFrame(
        [("A Snow Day", dt.date(2012, 1, 1), 1, "x"), ("snowfall", dt.date(2015, 1, 1), 2, None),
         ("Snow Queen", dt.date(2008, 1, 1), 1, "y")], "title string, date date, cluster int, subtitles_text string")
    got = C.select_corpus(titles, contains="Snow", after_year=2009, cluster=1, not_null="subtitles_text").collect()
    assert [r.title for r in got] == ["A Snow Day"]
    assert shuffle_partitions_for(10) == 200
    assert shuffle_partitions_for(100 * 1024 ** 4) == 100_000
    assert shuffle_partitions_for(500 * 1024 ** 3) == 500


def test_builtin_redelivery_filter_keeps_one_copy(spark, tmp_path):
    import datetime as dt

    from tidewell.sources.posts import POST_MESSAGE_SCHEMA, read_post_stream
    from tidewell.streaming.bus import drop_redeliveries

    t0 = dt.datetime(2026, 4, 13, 3, 0, 0)
    # Made-up messages for the test: id 1 redelivered two minutes later.
    rows = [("m1", "1", b"{}", t0), ("m2", "2", b"{}", t0), ("m3", "1", b"{}", t0 + dt.timedelta(minutes=2))]
    spark.createDataFrame(rows, POST_MESSAGE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "in" / "a"))
    stream = drop_redeliveries(read_post_stream(spark, str(tmp_path / "in" / "*"), schema=POST_MESSAGE_SCHEMA))
    q = (stream.writeStream.format("parquet").option("path", str(tmp_path / "out"))
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    assert sorted(r.attr_id for r in spark.read.parquet(str(tmp_path / "out")).collect()) == ["1", "2"]


def test_python_workers_get_batches_of_bounded_size(spark):
    import pyarrow as pa

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    long_texts = spark.range(0, 100, 1, 1).select(F.repeat(F.lit("word "), 20_000).alias("text"))
    got = long_texts.mapInArrow(sizes, "rows long, bytes long").collect()
    assert sum(r["rows"] for r in got) == 100
    assert max(r["bytes"] for r in got) < 5_000_000
