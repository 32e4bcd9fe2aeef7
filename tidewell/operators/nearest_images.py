"""The most similar image among many for each of another set of images."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.operators.blocks import in_blocks
from tidewell.session import work_dir
from tidewell.sources.tables import load_stage, save_stage

BLOCK = "ids array<long>, classes array<string>, pixels binary"
FOUND = "image_id long, class string, distance long, nearest_id long, nearest_class string"
STRIP = 4096


def _packed(images: DataFrame, name: str, size: int) -> DataFrame:
    """One row for each ``size`` images or so, pixels as bytes; written down, so that it can be read again and again."""
    def run(batches):
        ids, classes, pixels = [], [], []
        for batch in batches:
            ids.append(batch.column(0))
            classes.append(batch.column(1))
            pixels.append(np.rint(batch.column(2).flatten().to_numpy() * np.float32(255)).astype(np.uint8).tobytes())
        if sum(map(len, ids)):
            yield pa.RecordBatch.from_arrays(
                [pa.array([pa.concat_arrays(ids)], pa.list_(pa.int64())), pa.array([pa.concat_arrays(classes)], pa.list_(pa.string())),
                 pa.array([b"".join(pixels)], pa.binary())], ["ids", "classes", "pixels"])

    path = work_dir(images.sparkSession, name)
    save_stage(in_blocks(images.select("image_id", "class", "features"), size).mapInArrow(run, BLOCK), path)
    return load_stage(images.sparkSession, path)


def _centred(pixels: bytes, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Bytes less 128 as a matrix, and the squared lengths of its rows.

    The products of up to 1,024 such values add up to whole numbers that single precision holds exactly.
    """
    x = np.frombuffer(pixels, np.uint8).reshape(count, -1).astype(np.float32) - np.float32(128)
    return x, np.einsum("ij,ij->i", x, x).astype(np.int64)


def nearest_images(images: DataFrame, among: DataFrame, chunk_rows: int = 2048, block_rows: int = 16384) -> DataFrame:
    """(image_id, class, nearest_id, nearest_class, distance): for each image the one at the least distance ``among`` others.

    Both tables hold (image_id, class, features) with up to 1,024 byte values divided by 255. The distance is the sum of
    squared differences of the bytes; ties go to the smaller image_id. Blocks of the one table meet blocks of the other.
    They are read from the work folder for that, not shuffled, and each pair keeps one row per image.
    """
    def run(batches):
        for batch in batches:
            for at in range(len(batch)):
                ids, classes, pixels, other_ids, other_classes, others = (column[at] for column in batch.columns)
                x, lengths = _centred(pixels.as_py(), len(ids))
                order = np.argsort(other_ids.values.to_numpy(), kind="stable")  # the first of equals has the smallest id
                y = np.frombuffer(others.as_py(), np.uint8).reshape(len(order), -1)
                least, best = np.full(len(x), np.iinfo(np.int64).max), np.zeros(len(x), np.int64)
                for start in range(0, len(order), STRIP):
                    part, other_lengths = _centred(y[order[start:start + STRIP]].tobytes(), len(order[start:start + STRIP]))
                    distances = other_lengths.astype(np.int32) - 2 * (x @ part.T).astype(np.int32)
                    place = distances.argmin(axis=1)
                    distance = distances[np.arange(len(x)), place] + lengths
                    closer = distance < least
                    least[closer], best[closer] = distance[closer], order[start + place[closer]]
                near = pa.array(best)
                yield pa.RecordBatch.from_arrays(
                    [ids.values, classes.values, pa.array(least), other_ids.values.take(near), other_classes.values.take(near)],
                    ["image_id", "class", "distance", "nearest_id", "nearest_class"])

    left = _packed(images, "images", chunk_rows)
    right = _packed(among, "images", block_rows).toDF("other_ids", "other_classes", "others")
    best = F.min(F.struct("distance", "nearest_id", "nearest_class")).alias("best")
    return left.crossJoin(right).mapInArrow(run, FOUND).groupBy("image_id", "class").agg(best).select(
        "image_id", "class", "best.nearest_id", "best.nearest_class", "best.distance")
