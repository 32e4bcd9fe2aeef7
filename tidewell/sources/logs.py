"""Training-log files: per-epoch JSON lines per experiment folder, and per-run history files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH_LINE_SCHEMA = T.StructType([
    T.StructField("epoch", T.IntegerType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("val_loss", T.DoubleType()),
    T.StructField("time", T.DoubleType()),
])

HISTORY_METRIC_NAMES = ("lr", "acc", "loss", "val_acc", "val_loss", "acc_train", "acc_val")


def read_epoch_log_files(spark: SparkSession, root: str, file_glob: str = "*.json") -> DataFrame:
    """Every JSON-lines log under ``root/<experiment>/`` as rows shaped like the epoch-log table.

    ``log_path`` keeps the path from the ``training_files/`` folder on, so the
    experiment is the folder name, as in ``epoch_log_lines``.
    """
    df = (
        spark.read.schema(EPOCH_LINE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", file_glob)
        .json(root)
    )
    path = F.col("_metadata.file_path")
    rel = F.regexp_extract(path, r"(training_files/.*)$", 1)
    return df.select(F.when(rel != "", rel).otherwise(path).alias("log_path"), "epoch", "loss", "val_loss", "time")


def append_epoch_logs(df: DataFrame, path: str) -> None:
    """Append (epoch, loss, val_loss, time) lines as JSON, the form the readers take."""
    df.select("epoch", "loss", "val_loss", "time").write.mode("append").json(path)


def read_run_history_files(spark: SparkSession, root: str, file_glob: str = "*.json") -> DataFrame:
    """One file per run, each a JSON object of metric name -> list of per-epoch values,
    as rows shaped like the run-history table: (run_file, pos, metrics...)."""
    schema = T.StructType([T.StructField(m, T.ArrayType(T.DoubleType())) for m in HISTORY_METRIC_NAMES])
    df = (
        spark.read.schema(schema)
        .option("multiLine", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", file_glob)
        .json(root)
        .withColumn("run_file", F.col("_metadata.file_name"))
    )
    longest = F.greatest(*[F.coalesce(F.size(m), F.lit(0)) for m in HISTORY_METRIC_NAMES])
    staged = df.withColumn("pos", F.explode(F.sequence(F.lit(0), longest - 1)))
    return staged.where(longest > 0).select(
        "run_file", F.col("pos").cast("int").alias("pos"),
        *[F.get(F.col(m), F.col("pos")).alias(m) for m in HISTORY_METRIC_NAMES],
    )
