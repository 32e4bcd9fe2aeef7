"""Jobs over the image table: validation, model input, augmentation, batching, codec, latents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.hashing import hashed_normal
from tidewell.operators import image_model as VAE
from tidewell.operators import images as IM
from tidewell.operators.nearest_images import nearest_images
from tidewell.session import work_dir
from tidewell.sources.tables import read_table

CODE_SIZE = 32
PIXELS = IM.FEATURES
SHUFFLE_SEED = "1"


def _images(spark: SparkSession, data_dir: str) -> DataFrame:
    return IM.with_path_fields(read_table(spark, data_dir, "images"))


def read_image_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image rows with split and class from the path and a shape check; invalid rows also
    go to a reject folder."""
    imgs = _images(spark, data_dir)
    imgs.where(~F.col("valid")).select("image_id", "path", "height", "width", "channels").write.mode(
        "overwrite").parquet(work_dir(spark, "image_rejects"))
    return imgs.select("image_id", "split", "class", "height", "width", "channels", "valid")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid images per class and split."""
    return IM.class_balance(_images(spark, data_dir))


def shuffle_batches(spark: SparkSession, data_dir: str, seed: str = SHUFFLE_SEED, epoch: int = 0) -> DataFrame:
    """Valid training images dealt into repeatable shuffled batches of 64."""
    train = _images(spark, data_dir).where(F.col("valid") & (F.col("split") == "Training"))
    return IM.shuffle_batches(train, seed, epoch, 64)


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = _images(spark, data_dir).where("valid")
    return IM.resize_features(valid).select("image_id", "split", "class", "features")


def prepare_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid image as 16x16 RGB values in [0, 1], flattened."""
    return _prepared(spark, data_dir)


def flip_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training images mirrored left to right."""
    train = _images(spark, data_dir).where(F.col("valid") & (F.col("split") == "Training"))
    return IM.flipped_features(train).select("image_id", "flipped")


def augment_images(spark: SparkSession, data_dir: str, epoch: int = 0) -> DataFrame:
    """Training images with random shear, zoom and flip drawn per image and epoch."""
    train = _images(spark, data_dir).where(F.col("valid") & (F.col("split") == "Training"))
    return IM.augment_features(train, epoch)


def _codec(spark: SparkSession, data_dir: str, k: int = CODE_SIZE, prepared: DataFrame | None = None):
    """Prepared features (checkpointed once) and a codec fitted on the training images."""
    if prepared is None:
        prepared = _prepared(spark, data_dir).checkpoint(eager=True)
    codec = IM.LinearCodec.fit(prepared.where(F.col("split") == "Training"), k)
    return prepared, codec


def fit_image_codec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-32 linear codec fitted on training images; code and reconstruction error per image."""
    prepared, codec = _codec(spark, data_dir)
    return codec.encode(prepared)


def sample_latent_images(spark: SparkSession, data_dir: str, n: int = 64) -> DataFrame:
    """64 new images decoded from normal codes scaled by each component's training spread."""
    _, codec = _codec(spark, data_dir)
    return IM.latent_samples(spark, codec, n)


def _fitted(spark: SparkSession, data_dir: str, epochs: int) -> tuple[DataFrame, VAE.ImageModel]:
    """Prepared features and a model trained on the training images."""
    prepared = _prepared(spark, data_dir).checkpoint(eager=True)
    return prepared, VAE.fit(prepared.where(F.col("split") == "Training"), CODE_SIZE, epochs, PIXELS)


def _latents(prepared: DataFrame, model: VAE.ImageModel, epoch: int) -> DataFrame:
    """(image_id, split, mu, logvar, z): in training the code is drawn around the mean, in testing it is the mean."""
    eps = F.transform(F.sequence(F.lit(0), F.lit(CODE_SIZE - 1)),
                      lambda i: hashed_normal("eps", F.lit(epoch), F.col("image_id"), i))
    latents = model.latents(prepared).join(prepared.select("image_id", "split"), "image_id")
    drawn = IM.reparameterize(F.col("mu"), F.col("logvar"), F.col("eps"), True)
    return latents.withColumn("eps", eps).select(
        "image_id", "split", "mu", "logvar", F.when(F.col("split") == "Training", drawn).otherwise(F.col("mu")).alias("z"))


def reparameterize_latents(spark: SparkSession, data_dir: str, epoch: int = 0, epochs: int = 20) -> DataFrame:
    """Per image: mean and log-variance of its code, and the code drawn from them for training images, the mean for others."""
    prepared, model = _fitted(spark, data_dir, epochs)
    return _latents(prepared, model, epoch)


def vae_loss(spark: SparkSession, data_dir: str, epochs: int = 20) -> DataFrame:
    """Per image: summed squared reconstruction error plus the KL term of its latent draw."""
    prepared, model = _fitted(spark, data_dir, epochs)
    codes = _latents(prepared, model, 0).drop("split").join(prepared.select("image_id", "split", F.col("features").alias("x")), "image_id")
    decoded = IM.LinearCodec(model.bias, model.weights).decode_codes(codes, code_col="z", clip=False)
    loss = IM.vae_loss(F.col("x"), F.col("features"), F.col("mu"), F.col("logvar"))
    return decoded.select("image_id", "split", loss.alias("loss"))


def epoch_loss(spark: SparkSession, data_dir: str, sizes=(8, 16, 32), epochs: int = 5) -> DataFrame:
    """Per run (size of the image model's code), split and epoch of its training: mean loss over the examples.

    The training loss is that during the epoch, the test loss that of the model after it.
    """
    prepared = _prepared(spark, data_dir).checkpoint(eager=True)
    train, test = (prepared.where(F.col("split") == split) for split in ("Training", "Test"))
    rows = []
    for k in sizes:
        for epoch, model, loss, count in VAE.training(train, k, epochs, PIXELS):
            tested = VAE.draw_pictures(model, test, epoch, new=0).agg(F.sum("loss"), F.count("loss")).first()
            rows += [(f"code{k}", split, epoch, total / n, n) for split, total, n in
                     (("Training", loss, count), ("Test", *tested)) if n]
    return spark.createDataFrame(rows, "run string, split string, epoch int, loss double, examples long")


def image_model_study(spark: SparkSession, data_dir: str, epochs: int = 50, out: str | None = None) -> DataFrame:
    """The image study end to end: train epoch by epoch, test on unseen images, save the model and pictures.

    ``out`` (by default a new work folder) gets the trained ``model``, and after each epoch ``pictures/epoch=N``: the
    test images beside their rebuilt versions, and 64 new images.
    """
    out = out or work_dir(spark, "image_model")
    prepared = _prepared(spark, data_dir).checkpoint(eager=True)
    train, test = (prepared.where(F.col("split") == split) for split in ("Training", "Test"))
    losses = []
    for epoch, model, loss, count in VAE.training(train, CODE_SIZE, epochs, PIXELS):
        losses.append((epoch, count, round(loss / count, 6) if count else None))
        VAE.draw_pictures(model, test, epoch).write.partitionBy("kind").parquet(f"{out}/pictures/epoch={epoch}")
    model.save(spark, f"{out}/model")
    pictures = spark.read.parquet(f"{out}/pictures").groupBy("epoch").agg(
        F.count("loss").alias("test_images"), F.round(F.avg("loss"), 6).alias("test_loss"))
    trained = spark.createDataFrame(losses, "epoch int, train_images long, train_loss double")
    return trained.join(pictures, "epoch").select("epoch", "train_images", "test_images", "train_loss", "test_loss")


def nearest_training_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each test image the most similar training image, of whatever class."""
    prepared = _prepared(spark, data_dir).checkpoint(eager=True)
    return nearest_images(prepared.where(F.col("split") == "Test"), prepared.where(F.col("split") == "Training"))


# SQL statements of what these jobs return (DuckDB dialect, tables as views under their names), used in tests.
CLASS_BALANCE_SQL = """
WITH v AS (SELECT split_part(path, '/', 1) AS split, split_part(path, '/', 2) AS class FROM images
           WHERE octet_length(pixels) = height * width * channels AND channels IN (1, 3))
SELECT class, count(*) FILTER (WHERE split = 'Training') AS training, count(*) FILTER (WHERE split = 'Test') AS test,
       count(*) AS total
FROM v GROUP BY class
"""

READ_IMAGE_FOLDER_SQL = """
SELECT image_id, split_part(path, '/', 1) AS split, split_part(path, '/', 2) AS class, height, width, channels,
       coalesce(octet_length(pixels) = height * width * channels AND channels IN (1, 3), false) AS valid
FROM images
"""

SHUFFLE_BATCHES_SQL = """
WITH v AS (SELECT image_id FROM images
           WHERE octet_length(pixels) = height * width * channels AND channels IN (1, 3)
             AND split_part(path, '/', 1) = 'Training'),
h AS (SELECT image_id, ('0x' || substr(md5('1:0:' || image_id::VARCHAR), 1, 8))::UBIGINT AS h FROM v),
r AS (SELECT image_id, row_number() OVER (ORDER BY h, image_id) - 1 AS p FROM h)
SELECT image_id, (p // 64)::BIGINT AS batch, (p % 64)::INT AS slot FROM r
"""
