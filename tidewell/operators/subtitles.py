"""Subtitle files to running dialogue, entirely with higher-order array functions.

Each step is its own ``transform``/``filter`` over the line array, materialised
as a column, so no step's expression is inlined into the next one more than
once. No shuffle: every file is cleaned where it was read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_DIGITS_ONLY = r"(?U)^\d+$"
_SPEAKER_TAG = r"(?U)\[\S+\]:"
_ARROW = " --> "


def _count_of(line: Column, needle: str) -> Column:
    return (F.length(line) - F.length(F.replace(line, F.lit(needle), F.lit("")))) / F.lit(len(needle))


def _is_all_upper(line: Column) -> Column:
    """Has a cased letter and all cased letters are upper case."""
    return (F.upper(line) == line) & (F.lower(line) != line)


def clean_subtitle_text(content: Column, df: DataFrame, out: str = "text") -> DataFrame:
    """Adds ``out``: the subtitle file turned into one line of running dialogue."""
    text = F.replace(F.make_valid_utf8(content), F.lit("\r\n"), F.lit("\n"))
    pieces = F.split(text, "\n", -1)
    # Drop the empty piece after a final newline.
    lines = F.when(text.endswith("\n"), F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    staged = df.withColumn("_l", lines)
    steps = [
        lambda l: F.regexp_replace(l, r"^[ \-]+|[ \-]+$", ""),
        lambda l: F.replace(F.replace(l, F.lit("<i>"), F.lit("")), F.lit("</i>"), F.lit("")),
        lambda l: F.when(_is_all_upper(l), F.lower(l)).otherwise(l),
    ]
    for step in steps:
        staged = staged.withColumn("_l", F.transform("_l", step))
    staged = staged.withColumn(
        "_l", F.filter("_l", lambda l: ~(l.rlike(_DIGITS_ONLY) | (_count_of(l, _ARROW) == 1)))
    )
    later = [
        lambda l: F.when(
            l.startswith("..."),
            F.when(F.length(l) > 4, F.concat(F.lower(F.substring(l, 5, 1)), F.substring(l, 6, 1 << 30)))
            .otherwise(F.lit("")),
        ).otherwise(l),
        lambda l: F.when(l.endswith("..."), F.regexp_replace(l, r"^\.+|\.+$", "")).otherwise(l),
        lambda l: F.regexp_replace(l, _SPEAKER_TAG, ""),
    ]
    for step in later:
        staged = staged.withColumn("_l", F.transform("_l", step))
    joined = F.array_join("_l", " ")
    collapsed = F.replace(F.replace(joined, F.lit("  "), F.lit(" ")), F.lit("  "), F.lit(" "))
    return staged.withColumn(out, collapsed).drop("_l")


def clean_subtitle_files(files: DataFrame) -> DataFrame:
    """(file_name, content) rows to (catalog_id, text): id is the file name without '.srt'."""
    ids = files.select(
        F.regexp_replace("file_name", r"\.srt(\.gz)?$", "").alias("catalog_id"), F.col("content")
    )
    return clean_subtitle_text(F.col("content"), ids).select("catalog_id", "text")


def read_subtitle_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file under ``folder``, read whole, with its file name (as a subtitle table)."""
    return spark.read.text(folder, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content")
    )
