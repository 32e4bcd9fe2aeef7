"""Image tables: validation, resizing to model input, augmentation, batching, a linear codec.

Pixels arrive as 8-bit channel-last bytes. Decoding, resizing, channel
expansion, flipping and affine augmentation run as NumPy over Arrow batches
(Arrow UDFs); random draws, batching, validation and the codec's fit are Spark
columns and MLlib; matrix products of the codec use ``mapInArrow``. Pixel values stay
in flat arrays throughout: as Python objects they would take ten times the memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewell.functions.hashing import hashed_normal, md5_u32, md5_unit
from tidewell.operators.blocks import list_rows, pixel_matrix, small_batches

SIDE = 16
CHANNELS = 3
FEATURES = SIDE * SIDE * CHANNELS


def with_path_fields(images: DataFrame) -> DataFrame:
    """Adds split/class from the path's first two '/'-fields and a validity flag."""
    parts = F.split("path", "/")
    valid = (
        (F.octet_length("pixels") == F.col("height") * F.col("width") * F.col("channels"))
        & F.col("channels").isin(1, 3)
    )
    return images.withColumn("split", F.get(parts, 0)).withColumn("class", F.get(parts, 1)).withColumn(
        "valid", F.coalesce(valid, F.lit(False))
    )


def class_balance(images: DataFrame) -> DataFrame:
    """Valid images per class: training, test and total counts."""
    v = images.where("valid")
    return v.groupBy("class").agg(
        F.sum((F.col("split") == "Training").cast("int")).cast("bigint").alias("training"),
        F.sum((F.col("split") == "Test").cast("int")).cast("bigint").alias("test"),
        F.count(F.lit(1)).alias("total"),
    )


def _resize_udf(side: int, flip: bool):
    """An Arrow UDF doing a nearest-neighbour resize of each batch as one NumPy matrix.

    Everything it needs is defined inside, so it is shipped by value and the
    workers do not need this package installed.
    """
    channels_out = CHANNELS

    def places(h: int, w: int, c: int) -> np.ndarray:
        """Where each value of the resized image lies in the bytes of one of this shape."""
        rows, cols = (np.arange(side) * h) // side, (np.arange(side) * w) // side
        grid = rows[:, None] * w + (cols[::-1] if flip else cols)
        return (grid[:, :, None] * c + np.arange(channels_out) % c).ravel()

    def resize(pixels: pa.Array, h: pa.Array, w: pa.Array, c: pa.Array) -> pa.Array:
        size = side * side * channels_out
        out = np.empty((len(pixels), size), np.uint8)
        shapes = list(zip(h.to_pylist(), w.to_pylist(), c.to_pylist()))
        known = {shape: places(*shape) for shape in set(shapes)}
        for i, (buf, shape) in enumerate(zip(pixels, shapes)):
            out[i] = np.frombuffer(buf.as_buffer(), np.uint8)[known[shape]]
        ends = np.arange(0, out.size + 1, size, dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array((out / np.float32(255.0)).ravel()))

    return F.arrow_udf(resize, T.ArrayType(T.FloatType()))


def resize_features(images: DataFrame, side: int = SIDE, out: str = "features") -> DataFrame:
    """Adds ``out``: nearest-neighbour resize to side x side, grey to RGB, bytes / 255,
    in row, column, channel order. Valid images only (pixel length matches the shape).

    Byte decoding is vectorised NumPy over Arrow batches; Spark partitions the work.
    """
    udf = _resize_udf(side, False)
    return images.withColumn(out, udf("pixels", "height", "width", "channels"))


def flipped_features(images: DataFrame, side: int = SIDE, out: str = "flipped") -> DataFrame:
    """Adds ``out``: the resized image mirrored left to right ((i, j) takes (i, side - 1 - j))."""
    udf = _resize_udf(side, True)
    return images.withColumn(out, udf("pixels", "height", "width", "channels"))


def _augment_udf(side: int):
    """An Arrow UDF applying each image's inverse affine warp to its resized grid (NumPy)."""
    channels_out = CHANNELS
    cen = (side - 1) / 2.0
    ii, jj = np.meshgrid(np.arange(side), np.arange(side), indexing="ij")

    def warp(pixels: pa.Array, *drawn: pa.Array) -> pa.Array:
        size = side * side * channels_out
        out = np.empty((len(pixels), size), np.uint8)
        for i, (buf, h, w, c, sh, zx, zy, fl) in enumerate(zip(pixels, *(x.to_pylist() for x in drawn))):
            img = np.frombuffer(buf.as_buffer(), np.uint8).reshape(h, w, c)
            cols = (side - 1 - jj) if fl else jj
            y = (ii - cen) / zy
            x = (cols - cen) / zx + sh * y
            gi = np.clip(np.floor(y + cen + 0.5), 0, side - 1).astype(int)
            gj = np.clip(np.floor(x + cen + 0.5), 0, side - 1).astype(int)
            out[i] = np.broadcast_to(img[(gi * h) // side, (gj * w) // side], (side, side, channels_out)).ravel()
        ends = np.arange(0, out.size + 1, size, dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array((out / np.float32(255.0)).ravel()))

    return F.arrow_udf(warp, T.ArrayType(T.FloatType()))


def augment_features(images: DataFrame, epoch: int = 0, seed: str = "augment", shear: float = 0.2,
                     zoom=(0.8, 1.2), side: int = SIDE) -> DataFrame:
    """Random shear, zoom and horizontal flip of the resized image, drawn per (image, epoch)
    from hashed uniforms (so a rerun or a lost task redraws the same values).

    Inverse affine mapping about the image centre with nearest-neighbour sampling;
    coordinates outside the image clamp to the edge. The draws are Spark columns;
    the resampling is NumPy over Arrow batches.
    """
    key = F.col("image_id")
    d = (images
         .withColumn("shear", (md5_unit(seed, epoch, key, "shear") * 2 - 1) * shear)
         .withColumn("zoom_x", F.lit(zoom[0]) + md5_unit(seed, epoch, key, "zx") * (zoom[1] - zoom[0]))
         .withColumn("zoom_y", F.lit(zoom[0]) + md5_unit(seed, epoch, key, "zy") * (zoom[1] - zoom[0]))
         .withColumn("flipped", md5_unit(seed, epoch, key, "flip") < 0.5))
    warp = _augment_udf(side)
    out = d.withColumn("augmented", warp("pixels", "height", "width", "channels", "shear", "zoom_x", "zoom_y", "flipped"))
    return out.select("image_id", F.lit(epoch).alias("epoch"), "shear", "zoom_x", "zoom_y", "flipped", "augmented")


def shuffle_batches(images: DataFrame, seed: str = "1", epoch: int = 0, size: int = 64, bucket_bits: int = 12) -> DataFrame:
    """(image_id, batch, slot): images dealt in hash order (md5(seed:epoch:id), then id) into batches.

    A global position without a one-task sort: the hash is uniform, so its top
    ``bucket_bits`` bits split the rows into balanced buckets; bucket counts (a
    small table, 2^bucket_bits rows) give each bucket's offset, and a window
    per bucket numbers rows inside it.
    """
    h = md5_u32(F.lit(seed), F.lit(str(epoch)), F.col("image_id"))
    staged = images.select("image_id", h.alias("_h")).withColumn("_b", F.shiftright("_h", 32 - bucket_bits))
    counts = staged.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_b", (F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    ).fillna(0, ["_off"])
    rn = F.row_number().over(Window.partitionBy("_b").orderBy("_h", "image_id"))
    pos = staged.withColumn("_rn", rn).join(F.broadcast(offsets), "_b").select(
        "image_id", (F.col("_off") + F.col("_rn") - 1).alias("_pos")
    )
    return pos.select(
        "image_id", F.floor(F.col("_pos") / size).cast("bigint").alias("batch"), (F.col("_pos") % size).cast("int").alias("slot")
    )


class LinearCodec:
    """Best rank-k linear codec: centre by the training mean, project on the top-k principal
    directions, map back. Fitted with MLlib's distributed covariance (d x d, d = 768)."""

    def __init__(self, mean: np.ndarray, components: np.ndarray, code_std: np.ndarray | None = None):
        self.mean = mean
        self.components = components  # d x k
        self.code_std = code_std

    @classmethod
    def fit(cls, train: DataFrame, k: int = 32) -> "LinearCodec":
        if train.isEmpty():
            raise ValueError("no training images to fit the codec on")
        vec = train.select(array_to_vector("features").alias("v"))
        centred = StandardScaler(withMean=True, withStd=False, inputCol="v", outputCol="c").fit(vec)
        mean = centred.mean.toArray()
        pca = PCA(k=k, inputCol="c", outputCol="p").fit(centred.transform(vec))
        comps = pca.pc.toArray()
        codes = pca.transform(centred.transform(vec)).select(vector_to_array("p").alias("p"))
        std = codes.select(*[F.stddev_samp(F.col("p")[i]).alias(f"s{i}") for i in range(k)]).first()
        return cls(mean, comps, np.array([float(std[i] or 0.0) for i in range(k)]))

    def encode(self, df: DataFrame, key: str = "image_id") -> DataFrame:
        """(key, code, mse) per image."""
        def run(batches):
            for ids, features in small_batches(batches):
                x = pixel_matrix(features)
                code = (x - self.mean) @ self.components
                mse = ((x - code @ self.components.T - self.mean) ** 2).mean(axis=1)
                yield pa.RecordBatch.from_arrays([ids, list_rows(code.astype(np.float32)), pa.array(mse)], [key, "code", "mse"])

        schema = T.StructType([T.StructField(key, T.LongType()), T.StructField("code", T.ArrayType(T.FloatType())),
                               T.StructField("mse", T.DoubleType())])
        return df.select(key, "features").mapInArrow(run, schema)

    def decode_codes(self, codes: DataFrame, code_col: str = "code", clip: bool = True) -> DataFrame:
        """Adds ``features`` decoded from ``code_col`` (clipped to [0, 1])."""
        place, names = codes.columns.index(code_col), [*codes.columns, "features"]

        def run(batches):
            for columns in small_batches(batches):
                x = pixel_matrix(columns[place]) @ self.components.T + self.mean
                if clip:
                    x = np.clip(x, 0.0, 1.0)
                yield pa.RecordBatch.from_arrays([*columns, list_rows(x.astype(np.float32))], names)

        schema = T.StructType(codes.schema.fields + [T.StructField("features", T.ArrayType(T.FloatType()))])
        return codes.mapInArrow(run, schema)


def latent_samples(spark, codec: LinearCodec, n: int = 64, seed: str = "64") -> DataFrame:
    """(sample_id, features): standard-normal codes scaled by each component's training spread, decoded."""
    k = len(codec.code_std)
    std = F.array(*[F.lit(float(s)) for s in codec.code_std])
    ids = spark.range(n).select(F.col("id").cast("int").alias("sample_id"))
    code = F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                       lambda i: (hashed_normal(seed, F.col("sample_id"), i) * F.get(std, i)).cast("float"))
    return codec.decode_codes(ids.withColumn("code", code)).select("sample_id", "features")


def reparameterize(mu: Column, logvar: Column, eps: Column, training: bool = True) -> Column:
    """mu + eps * exp(logvar / 2) in training; mu alone in evaluation."""
    if not training:
        return mu
    return F.transform(mu, lambda m, i: m + F.get(eps, i) * F.exp(F.get(logvar, i) / 2))


def vae_loss(x: Column, recon: Column, mu: Column, logvar: Column) -> Column:
    """Summed squared error plus KL: -0.5 * sum(1 + logvar - mu^2 - exp(logvar))."""
    sse = F.aggregate(F.zip_with(x, recon, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v)
    kl = F.aggregate(
        F.zip_with(mu, logvar, lambda m, lv: F.lit(1.0) + lv - m * m - F.exp(lv)), F.lit(0.0), lambda acc, v: acc + v
    )
    return sse - F.lit(0.5) * kl
