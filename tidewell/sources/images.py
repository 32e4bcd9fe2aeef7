"""Image files under ``root/<split>/<class>/`` read with Spark's image data source."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _bgr_to_rgb_udf():
    from pyspark.sql.functions import pandas_udf

    @pandas_udf(T.BinaryType())
    def to_rgb(data: pd.Series, channels: pd.Series) -> pd.Series:
        out = []
        for buf, c in zip(data, channels):
            arr = np.frombuffer(buf, dtype=np.uint8)
            c = int(c)
            if c >= 3:
                px = arr.reshape(-1, c)
                arr = np.concatenate([px[:, 2::-1], px[:, 3:]], axis=1).reshape(-1)
            out.append(arr.tobytes())
        return pd.Series(out)

    return to_rgb


def read_image_files(spark: SparkSession, root: str) -> DataFrame:
    """Decoded images as rows shaped like the image table.

    The image source decodes each file (JPEG, PNG, ...) into BGR channel-last
    bytes; they are reordered to RGB. ``path`` is relative to ``root`` so split
    and class come from its first two folders; ``image_id`` is a hash of it.
    """
    root = root.rstrip("/")
    img = (
        spark.read.format("image").option("recursiveFileLookup", "true").option("dropInvalid", "true").load(root)
        .select("image.*")
    )
    rel = F.regexp_extract(F.col("origin"), r"^.*?" + root.split("://")[-1].replace(".", r"\.") + r"/(.*)$", 1)
    parts = F.split(rel, "/")
    return img.select(
        F.xxhash64(rel).alias("image_id"),
        rel.alias("path"),
        F.get(parts, 0).alias("split"),
        F.get(parts, 1).alias("class"),
        F.col("height"), F.col("width"), F.col("nChannels").alias("channels"),
        _bgr_to_rgb_udf()(F.col("data"), F.col("nChannels")).alias("pixels"),
    )
