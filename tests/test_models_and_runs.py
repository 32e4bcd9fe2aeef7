"""Character model, training-log and image operators: golden cases, laws, round trips."""

import math

import numpy as np
from pyspark.sql import functions as F
from tidewell.operators import images as IM
from tidewell.operators import runs as R


def test_epoch_gaps_and_envelope(spark):
    logs = spark.createDataFrame(
        [("training_files/512.0.7.512.0.7_p1/loss.logg.json", e, 1.0, 1.0, t) for e, t in ((0, 100.0), (1, 110.0), (2, 130.0))],
        "log_path string, epoch int, loss double, val_loss double, time double",
    )
    lines = R.epoch_log_lines(logs)
    d = R.epoch_durations(lines).first()
    assert (d.lines, d.mean_gap, d.max_gap) == (3, 15.0, 20.0)
    c = R.experiment_curves(lines).first()
    assert (c.hidden, c.dropout, c.layers) == (512, 0.7, 2)
    rows = spark.createDataFrame(
        [("r1", "adam", 1, "acc", 0.1), ("r1", "adam", 2, "acc", 0.5), ("r2", "adam", 1, "acc", 0.3), ("r2", "adam", 2, "acc", 0.4)],
        "run_file string, optimizer string, epoch int, metric string, value double",
    )
    env = {r.epoch: (r.low, r.high, r.runs) for r in R.metric_envelope(rows).collect()}
    assert env == {1: (0.1, 0.3, 2), 2: (0.4, 0.5, 2)}


def test_checkpoint_epochs_skip_nan(spark):
    logs = spark.createDataFrame(
        [("training_files/x/loss.logg.json", e, 1.0, v, float(e)) for e, v in
         ((0, 3.0), (1, float("nan")), (2, 2.0), (3, None), (4, 2.5), (5, 1.0))],
        "log_path string, epoch int, loss double, val_loss double, time double",
    )
    got = [(r.epoch, r.best, r.periodic) for r in R.checkpoint_epochs(R.epoch_log_lines(logs)).orderBy("step").collect()]
    assert got == [(0, True, False), (2, True, False), (4, False, True), (5, True, False)]


def test_plateau_events(spark):
    acc = [0.5, 0.6, 0.6, 0.6, 0.6, 0.6, 0.6, 0.6]
    loss = [1.0, 0.9, 0.9, 0.9, 0.9, 0.9, 0.9, 0.9]
    rows = [("r", "o", e + 1, "val_acc", v) for e, v in enumerate(acc)] + [("r", "o", e + 1, "val_loss", v) for e, v in enumerate(loss)]
    df = spark.createDataFrame(rows, "run_file string, optimizer string, epoch int, metric string, value double")
    got = sorted((r.epoch, r.event) for r in R.plateau_events(df).collect())
    assert got == [(5, "halve"), (7, "stop")]


def test_percent_runs_normalised(spark):
    rows = [("p", "adam", e, "acc", 50.0) for e in (1, 151)] + [("p", "adam", 1, "loss", 2.0), ("q", "sgd", 200, "acc", 0.5)]
    df = spark.createDataFrame(rows, "run_file string, optimizer string, epoch int, metric string, value double")
    got = sorted(tuple(r) for r in R.normalize_runs(df).collect())
    assert got == [("p", "adam", 1, "acc", 0.5), ("p", "adam", 1, "loss", 2.0), ("q", "sgd", 200, "acc", 0.5)]


def _images(spark):
    rng = np.random.default_rng(0)
    rows = []
    for i in range(40):
        h, w, c = (16, 16, 3) if i % 4 else (20, 20, 1)
        rows.append((i, f"Training/c{i % 3}/{i}_100.jpg", h, w, c, bytes(rng.integers(0, 256, h * w * c, dtype=np.uint8))))
    rows.append((99, "Test/c0/99_100.jpg", 16, 16, 3, b"\x00" * 10))  # made-up broken image
    df = spark.createDataFrame(rows, "image_id long, path string, height int, width int, channels int, pixels binary")
    return IM.with_path_fields(df)


def test_resize_flip_and_validity(spark):
    imgs = _images(spark)
    assert imgs.where(~F.col("valid")).count() == 1
    one = imgs.where("image_id = 1")
    feats = IM.resize_features(one).first().features
    raw = one.first().pixels
    assert np.allclose(feats, np.frombuffer(raw, dtype=np.uint8) / 255.0, atol=1e-6)
    flipped = np.array(IM.flipped_features(one).first().flipped).reshape(16, 16, 3)
    assert np.allclose(flipped[:, ::-1, :], np.array(feats).reshape(16, 16, 3))
    grey = IM.resize_features(imgs.where("image_id = 0")).first().features
    g = np.array(grey).reshape(16, 16, 3)
    assert np.allclose(g[..., 0], g[..., 1]) and np.allclose(g[..., 1], g[..., 2])


def test_batches_cover_every_image_once(spark):
    imgs = _images(spark).where("valid")
    b = IM.shuffle_batches(imgs, "1", 0, size=16, bucket_bits=3).collect()
    positions = sorted(r.batch * 16 + r.slot for r in b)
    assert positions == list(range(len(b)))


def test_codec_error_falls_with_rank(spark):
    feats = IM.resize_features(_images(spark).where("valid")).select("image_id", "features")
    errs = []
    for k in (2, 8, 24):
        codec = IM.LinearCodec.fit(feats, k)
        errs.append(codec.encode(feats).agg(F.avg("mse")).first()[0])
    assert errs[0] > errs[1] > errs[2]


def test_vae_loss_golden(spark):
    df = spark.createDataFrame([([1.0, 0.0], [0.0, 0.0], [1.0, 0.0], [0.0, 0.0])], "x array<double>, r array<double>, mu array<double>, lv array<double>")
    got = df.select(IM.vae_loss(F.col("x"), F.col("r"), F.col("mu"), F.col("lv"))).first()[0]
    assert math.isclose(got, 1.5)
    z = df.select(IM.reparameterize(F.col("mu"), F.col("lv"), F.array(F.lit(1.0), F.lit(2.0)))).first()[0]
    assert z == [2.0, 2.0]


def test_augmentation_without_warp_is_the_resized_image(spark):
    imgs = _images(spark).where("valid")
    aug = IM.augment_features(imgs, epoch=3, shear=0.0, zoom=(1.0, 1.0))
    base = {r.image_id: np.array(r.features).reshape(16, 16, 3) for r in IM.resize_features(imgs).collect()}
    for r in aug.collect():
        got = np.array(r.augmented).reshape(16, 16, 3)
        want = base[r.image_id][:, ::-1, :] if r.flipped else base[r.image_id]
        assert np.allclose(got, want, atol=1e-6)
    again = {r.image_id: r.augmented for r in IM.augment_features(imgs, epoch=3).collect()}
    assert again == {r.image_id: r.augmented for r in IM.augment_features(imgs, epoch=3).collect()}
