"""Parquet table access by name under a data folder, plus stage save/load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def save_stage(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    """Persist a working table between job stages (cuts lineage, survives restarts)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def load_stage(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def stage_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Parquet stage (has _SUCCESS)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    return p.getFileSystem(conf).exists(p)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under ``path``."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(p).getLength()


def split_stream_path(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream source watches a folder; a single-file table becomes (folder, file-name filter)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return str(p.getParent().toString()), p.getName()
    return path, None
