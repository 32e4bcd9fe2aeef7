"""A variational autoencoder with linear layers, trained epoch by epoch.

Every image has a normal distribution of codes, given by a mean and a log-variance for each
component; a picture is decoded from a code as ``weights @ code + bias``. For given weights the
distributions of least loss have a closed form, and so have the weights for given
distributions. An epoch does one after the other: one pass over the images adds up a few
matrices whose size depends on the pixels and the components alone, however many images there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators.blocks import list_rows, pixel_matrix, small_batches
from tidewell.sources.tables import load_stage, save_stage

LATENTS = "image_id long, mu array<double>, logvar array<double>"


def drawn_noise(seed: int, ids: np.ndarray, k: int) -> np.ndarray:
    """Standard normal values that depend on the seed and the row's id alone, so a lost task draws them again."""
    return np.array([np.random.default_rng([seed, int(i) % 2**63]).standard_normal(k) for i in ids]).reshape(len(ids), k)


@dataclass
class ImageModel:
    weights: np.ndarray  # pixels x components
    bias: np.ndarray

    @classmethod
    def start(cls, pixels: int, k: int, seed: int = 0) -> "ImageModel":
        """An untrained model, which paints everything black but for faint noise."""
        return cls(np.random.default_rng(seed).standard_normal((pixels, k)) / pixels, np.zeros(pixels))

    @property
    def logvar(self) -> np.ndarray:
        """The log-variances of an image's code: the more a component shows in the picture, the closer it is drawn."""
        return -np.log1p(2 * (self.weights**2).sum(axis=0))

    def means(self, x: np.ndarray) -> np.ndarray:
        inner = 2 * self.weights.T @ self.weights + np.eye(self.weights.shape[1])
        return np.linalg.solve(inner, 2 * self.weights.T @ (x - self.bias).T).T

    def pictures(self, codes: np.ndarray) -> np.ndarray:
        return codes @ self.weights.T + self.bias

    def losses(self, x: np.ndarray, means: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Per image the squared error of the picture from its code, plus the divergence of its distribution from the standard normal."""
        divergence = -0.5 * (1 + self.logvar - means**2 - np.exp(self.logvar)).sum(axis=1)
        return ((x - self.pictures(codes)) ** 2).sum(axis=1) + divergence

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(i, w.tolist(), float(b)) for i, (w, b) in enumerate(zip(self.weights, self.bias, strict=True))]
        save_stage(spark.createDataFrame(rows, "pixel int, weights array<double>, bias double"), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ImageModel":
        rows = load_stage(spark, path).orderBy("pixel").collect()  # one row for each pixel
        return cls(np.array([r.weights for r in rows]), np.array([r.bias for r in rows]))

    def latents(self, images: DataFrame) -> DataFrame:
        """(image_id, mu, logvar) of (image_id, features)."""
        def run(batches):
            for ids, features in small_batches(batches):
                means = self.means(pixel_matrix(features))
                yield pa.RecordBatch.from_arrays(
                    [ids, list_rows(means), list_rows(np.tile(self.logvar, (len(ids), 1)))], ["image_id", "mu", "logvar"])

        return images.select("image_id", "features").mapInArrow(run, LATENTS)


def train_epoch(model: ImageModel, images: DataFrame, epoch: int) -> tuple[ImageModel, float, int]:
    """The model after one more pass over (image_id, features), the summed loss during it, and the number of images.

    Pictures are decoded from codes drawn around the means. Each task hands on one row for
    each pixel and component, which Spark adds up before the driver solves for the new weights.
    """
    pixels, k = model.weights.shape

    def run(batches):
        sums = np.zeros((pixels + k + 2, k + 1))  # rows: pixels, components with the constant, loss and count
        for ids, features in small_batches(batches):
            x = pixel_matrix(features)
            means = model.means(x)
            codes = means + drawn_noise(epoch, ids.to_numpy(), k) * np.exp(model.logvar / 2)
            known = np.column_stack((means, np.ones(len(x))))
            sums[:-1] += np.vstack((x.T, known.T)) @ known
            sums[-1, :2] += model.losses(x, means, codes).sum(), len(x)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(sums)), pa.int32()), *(pa.array(column) for column in sums.T)], names)

    names = ["row", *(f"s{i}" for i in range(k + 1))]
    added = images.select("image_id", "features").mapInArrow(run, ", ".join(["row int", *(f"{n} double" for n in names[1:])]))
    added = added.groupBy("row").agg(*(F.sum(n).alias(n) for n in names[1:]))
    rows = sorted(map(tuple, added.collect()))
    sums = np.array(rows)[:, 1:] if rows else np.zeros((1, 2))
    loss, count = sums[-1, :2]
    if not count:
        return model, 0.0, 0
    spread = np.diag(np.append(count * np.exp(model.logvar), 0))
    # einsum stays in this thread: a multithreaded product can hang in a process that has started a JVM
    solved = np.einsum("pi,ij->pj", sums[:pixels], np.linalg.inv(sums[pixels:-1] + spread))
    return ImageModel(solved[:, :k], solved[:, k]), float(loss), int(count)


def training(images: DataFrame, k: int, epochs: int, pixels: int) -> Iterator[tuple[int, ImageModel, float, int]]:
    """(epoch from 1, the model after it, summed training loss, number of images) of a new model, epoch by epoch."""
    model = ImageModel.start(pixels, k)
    for epoch in range(1, epochs + 1):
        model, loss, count = train_epoch(model, images, epoch)
        yield epoch, model, loss, count


def fit(images: DataFrame, k: int, epochs: int, pixels: int) -> ImageModel:
    """A model trained on (image_id, features); raises an error if there are no images."""
    for _, model, _, count in training(images, k, epochs, pixels):
        if not count:
            raise ValueError("no training images to fit the model on")
    return model


def draw_pictures(model: ImageModel, test: DataFrame, epoch: int, new: int = 64) -> DataFrame:
    """(kind, id, original, picture, loss): the test images rebuilt from their mean codes, and ``new`` invented ones.

    Invented pictures are decoded from standard normal codes; they have neither original nor loss.
    """
    k = model.weights.shape[1]

    def run(batches):
        for ids, given in small_batches(batches):
            rebuilt = given.is_valid().to_numpy(zero_copy_only=False)
            codes = drawn_noise(-epoch % 2**32, ids.to_numpy(), k)
            losses = np.full(len(ids), np.nan)
            if rebuilt.any():
                x = pixel_matrix(given.drop_null())
                codes[rebuilt] = means = model.means(x)
                losses[rebuilt] = model.losses(x, means, means)
            pictures = np.clip(model.pictures(codes), 0, 1).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(rebuilt, "test", "new")), ids, given, list_rows(pictures),
                 pa.array(losses, from_pandas=True)], ["kind", "id", "original", "picture", "loss"])

    invented = test.sparkSession.range(new).select("id", F.lit(None).cast("array<float>").alias("features"))
    rows = test.select(F.col("image_id").alias("id"), "features").union(invented)
    return rows.mapInArrow(run, "kind string, id long, original array<float>, picture array<float>, loss double")
