"""Hard negatives: for an anchor vector and each of its positives, the best-scoring rows of other labels.

Anchors meet all rows in blocks. A block is read column by column, each anchor starting with
its largest components. After every few columns the least and greatest values of the columns
still to come bound what a row can score; rows that can no longer be among the results drop
out, and only the rest are read further.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.llm.common import stage

COLUMNS_PER_STEP = 8
ANY_SCORE = (np.iinfo(np.int64).min, np.iinfo(np.int64).max)


def usable_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, v) of the rows that take part, components scaled up and rounded down to integers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        "vec_id", F.struct(F.col("label").cast("long").alias("label"), whole.alias("v")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.v")


def _columns(vectors: pa.ChunkedArray, dims: int) -> np.ndarray:
    """One array for each component; shorter vectors are filled up with zeros."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    columns = np.zeros((dims, len(lengths)), np.int64)
    columns[np.arange(lengths.sum()) - np.repeat(starts, lengths),
            np.repeat(np.arange(len(lengths)), lengths)] = vectors.flatten().to_numpy()
    return columns


def _in_reach(least: np.ndarray, most: np.ndarray, windows, k: int) -> np.ndarray:
    """Rows that can still be among the ``k`` best within one of the score windows, given bounds of their scores."""
    alive = np.zeros(len(least), bool)
    for low, high in windows:
        reach = (most >= low) & (least <= high)
        sure = least[(least >= low) & (most <= high)]
        if len(sure) >= k:
            reach &= most >= np.partition(sure, -k)[-k]
        alive |= reach
    return alive


def vertical_scan(columns: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], anchor: np.ndarray,
                  rows: np.ndarray, windows, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, scores): those of ``rows`` that may be among the ``k`` best of a window, with their exact scores."""
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort(np.stack((anchor * bounds[0], anchor * bounds[1])), axis=0)[:, order]
    to_come = ends.sum(axis=1, keepdims=True) - np.cumsum(ends, axis=1)
    scores = np.zeros(len(rows), np.int64)
    for start in range(0, len(order), COLUMNS_PER_STEP):
        step = order[start:start + COLUMNS_PER_STEP]
        for at in step:
            scores += columns[at][rows] * anchor[at]
        least, most = to_come[:, start + len(step) - 1]
        alive = _in_reach(scores + least, scores + most, windows, k)
        rows, scores = rows[alive], scores[alive]
    return rows, scores


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _meet(rows: DataFrame, anchors: DataFrame, blocks: int, chunks: int, search, schema: str) -> DataFrame:
    """Run ``search(anchor row, its vector, ids, labels, columns, bounds)`` for every anchor on every block of rows."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(block: pa.Table, chunk: pa.Table) -> pa.Table:
        found = []
        if len(block) and len(chunk):
            dims = max(max(t["v"].combine_chunks().value_lengths().to_numpy()) for t in (block, chunk))
            columns, vectors = _columns(block["v"], dims), _columns(chunk["v"], dims).T
            ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
            bounds = columns.min(axis=1), columns.max(axis=1)
            for anchor, vector in zip(chunk.drop_columns("v").to_pylist(), vectors, strict=True):
                found.extend(search(anchor, vector, ids, labels, columns, bounds))
        return pa.table([pa.array(x, pa.int64()) for x in zip(*found, strict=True)] or [pa.array([], pa.int64())] * len(names),
                        names)

    block, chunk = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id"), F.lit(chunks))
    left = rows.select("*", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"))
    right = anchors.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), chunk.alias("chunk"))
    keys = [F.col("block").cast("long"), F.col("chunk").cast("long")]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, k_positives: int = 5, k_negatives: int = 5,
                   percents: tuple[int, int] = (80, 100), scale: int = 256, block_rows: int = 8192,
                   chunk_anchors: int = 2048) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A row's score is its inner product with the anchor, over components multiplied by ``scale`` and
    rounded down. An anchor's positives are its ``k_positives`` best other rows of the same label. A
    positive's negatives are the ``k_negatives`` best rows of other labels that score between the two
    ``percents`` of the positive's score. Equal scores are ordered by vec_id. ``is_anchor`` is a condition
    on vec_id.

    Rows with a null id, label or vector, or a null or non-finite component, take no part. Of rows with
    the same vec_id the smallest by label and vector counts. Shorter vectors count as filled up with zeros.
    Scores must fit 64 bits. An empty table gives an empty result; other columns are not read.
    """
    spark = vectors.sparkSession
    rows = stage(spark, usable_vectors(vectors, scale), "vectors")
    anchors = rows.where(is_anchor)
    blocks, chunks = (max(1, -(-t.count() // size)) for t, size in ((rows, block_rows), (anchors, chunk_anchors)))

    def same_label(anchor, vector, ids, labels, columns, bounds):
        mates = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))
        at, scores = vertical_scan(columns, bounds, vector, mates, [ANY_SCORE], k_positives)
        for i in _best(ids[at], scores, k_positives):
            yield anchor["vec_id"], ids[at[i]], scores[i]

    def other_labels(anchor, vector, ids, labels, columns, bounds):
        windows = [(-(-percents[0] * p["score"] // 100), percents[1] * p["score"] // 100) for p in anchor["positives"]]
        others = np.flatnonzero(labels != anchor["label"])
        at, scores = vertical_scan(columns, bounds, vector, others, windows, k_negatives)
        for positive, (low, high) in zip(anchor["positives"], windows, strict=True):
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            for i in inside[_best(ids[at[inside]], scores[inside], k_negatives)]:
                yield anchor["vec_id"], positive["id"], positive["score"], ids[at[i]], scores[i]

    found = _meet(rows, anchors, blocks, chunks, same_label, "anchor_id long, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    positives = found.withColumn("place", place).where(F.col("place") <= k_positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("id", "score")).alias("positives"))
    paired = stage(spark, anchors.join(positives, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "positives")
    found = _meet(rows, paired, blocks, chunks, other_labels,
                  "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    place = F.row_number().over(
        Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k_negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
