"""Training of the image model, and the search for the most similar images, on small made-up pictures."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewell.operators import image_model as VAE
from tidewell.operators import images as IM
from tidewell.operators.nearest_images import nearest_images

PIXELS = 24


@pytest.fixture(scope="module")
def pictures():
    """Mixtures of two patterns, as bytes divided by 255; the last four repeat earlier ones."""
    rng = np.random.default_rng(2)
    x = np.clip(0.4 + rng.standard_normal((40, 2)) @ rng.standard_normal((2, PIXELS)), 0, 1)
    return np.rint(255 * np.vstack((x, x[:4]))).astype(np.float32) / np.float32(255)


def _table(spark, pictures, start=0):
    rows = [(start + i, f"c{i % 3}", row.tolist()) for i, row in enumerate(pictures)]
    return spark.createDataFrame(rows, "image_id long, class string, features array<float>")


def test_training_loss_falls_below_the_spread_of_the_images(spark, pictures):
    images = _table(spark, pictures)
    losses = [loss / count for _, _, loss, count in VAE.training(images, 3, 12, PIXELS)]
    again = [loss / count for _, _, loss, count in VAE.training(images.repartition(3), 3, 12, PIXELS)]
    assert losses == pytest.approx(again)
    assert min(losses) > 0
    assert losses[-1] < losses[0]
    assert losses[-1] < ((pictures - pictures.mean(axis=0)) ** 2).sum(axis=1).mean()


def test_model_is_saved_whole_and_its_pictures_are_repeatable(spark, pictures, tmp_path):
    images = _table(spark, pictures)
    model = VAE.fit(images, 2, 3, PIXELS)
    model.save(spark, str(tmp_path / "model"))
    loaded = VAE.ImageModel.load(spark, str(tmp_path / "model"))
    assert np.array_equal(loaded.weights, model.weights) and np.array_equal(loaded.bias, model.bias)
    drawn = [sorted(map(tuple, VAE.draw_pictures(m, images, 3, new=5).fillna(-1.0).collect()), key=repr) for m in (model, loaded)]
    assert drawn[0] == drawn[1]
    assert sum(row[0] == "new" and row[2] is None for row in drawn[0]) == 5
    latents = loaded.latents(images).where((F.size("mu") == 2) & (F.size("logvar") == 2))
    assert latents.count() == len(pictures)
    with pytest.raises(ValueError, match="no training images"):
        VAE.fit(images.limit(0), 2, 3, PIXELS)


@pytest.mark.parametrize("rows", [5, 1000])
def test_nearest_images_equal_a_full_comparison(spark, pictures, rows):
    among, asked = pictures[3:], pictures[:9]
    table = nearest_images(_table(spark, asked), _table(spark, among, 100), chunk_rows=rows, block_rows=rows)
    found = table.collect()
    assert table.count() == len(asked)
    assert "explode" not in table._jdf.queryExecution().toString()  # no image is copied for each block it meets
    a, b = (np.rint(255 * x.astype(float)) for x in (asked, among))
    distances = ((a[:, None] - b) ** 2).sum(axis=2)
    want = [(i, f"c{i % 3}", 100 + int(row.argmin()), f"c{row.argmin() % 3}", int(row.min())) for i, row in enumerate(distances)]
    assert sorted(map(tuple, found)) == want
    assert nearest_images(_table(spark, asked), _table(spark, among).limit(0)).count() == 0


@pytest.mark.parametrize("operator", [IM.resize_features, IM.flipped_features, IM.augment_features])
def test_pixels_stay_in_flat_arrays(spark, operator):
    rows = [(i, bytearray(range(12 * c)), 4, 3, c) for i, c in enumerate([1, 3, 3])]
    images = spark.createDataFrame(rows, "image_id long, pixels binary, height int, width int, channels int")
    out = operator(images)
    assert all(len(row[-1]) == IM.FEATURES for row in out.collect())
    # a pandas UDF (200) turns every value into a Python object, an Arrow UDF (250) does not
    plan = out._jdf.queryExecution().toString()
    assert "], 250" in plan and "], 200" not in plan


def test_work_on_pixels_is_cut_into_small_pieces(spark, pictures, monkeypatch):
    largest = []
    monkeypatch.setattr(VAE.ImageModel, "means", lambda self, x: largest.append(len(x)) or np.zeros((len(x), 2)))
    batch = _table(spark, np.tile(pictures, (60, 1))).select("image_id", "features").toArrow().combine_chunks().to_batches()
    images = type("Images", (), {"select": lambda self, *_: self, "mapInArrow": lambda self, run, _: list(run(iter(batch)))})()
    assert sum(map(len, VAE.ImageModel.start(PIXELS, 2).latents(images))) == 60 * len(pictures)
    assert max(largest) <= 1024
