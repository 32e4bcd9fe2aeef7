"""The most similar documents of each document, by the dot product of their term weights.

Documents are packed into blocks, and every two blocks meet once. Their similarities are one
matrix product, of which only the best few of each document are kept: no table of pairs is
written, however many documents share a term.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.operators.blocks import in_blocks
from tidewell.session import work_dir
from tidewell.sources.tables import load_stage, save_stage

BLOCK = "docs array<string>, sizes array<long>, terms array<long>, weights array<double>"
PLACES = 10**9  # similarities are rounded to 9 places
TERMS = 2048


def _one_per_vector(weights: DataFrame, key: str, k: int) -> tuple[DataFrame, DataFrame]:
    """(rep, copies, others): of the documents with the same weights the smallest, and ``others``, every document's rep.

    ``copies`` lists the smallest k + 1 documents of the vector: no list of k neighbours needs more.
    """
    vector = F.sort_array(F.collect_list(F.struct("term", F.round("weight", 12).alias("weight"))))
    same = Window.partitionBy("vector")
    docs = weights.groupBy(key).agg(F.md5(F.to_json(vector)).alias("vector")).select(
        F.col(key).alias("doc"), F.min(key).over(same).alias("rep"), F.row_number().over(same.orderBy(key)).alias("place"))
    docs = docs.checkpoint()
    return docs.where(F.col("place") <= k + 1).groupBy("rep").agg(F.sort_array(F.collect_list("doc")).alias("copies")), docs


def _packed(weights: DataFrame, size: int) -> DataFrame:
    """One row for each ``size`` documents or so, in order of their names, of (doc, term, weight) rows."""
    def run(batches):
        found = [batch for batch in batches if len(batch)]
        if found:
            docs, terms, weights = (column.combine_chunks() for column in pa.Table.from_batches(found).sort_by("doc").columns)
            columns = [docs, terms.value_lengths().cast(pa.int64()), terms.flatten(), weights.flatten()]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns], ["docs", "sizes", "terms", "weights"])

    numbers = weights.select("term").distinct().withColumn("number", F.monotonically_increasing_id()).checkpoint()
    vectors = weights.join(numbers, "term").groupBy("doc").agg(F.collect_list(F.struct("number", "weight")).alias("v")).select(
        "doc", F.col("v.number").alias("terms"), F.col("v.weight").alias("weights"))
    path = work_dir(weights.sparkSession, "vectors")
    save_stage(in_blocks(vectors.checkpoint(), size).mapInArrow(run, BLOCK), path)
    return load_stage(weights.sparkSession, path)


def _matrix(block: list[np.ndarray], terms: np.ndarray) -> np.ndarray:
    """The documents' weights of the given terms, a row for each document."""
    sizes, numbers, weights = block
    at = np.minimum(np.searchsorted(terms, numbers), len(terms) - 1)
    hit = terms[at] == numbers
    out = np.zeros((len(sizes), len(terms)))
    out[np.repeat(np.arange(len(sizes)), sizes)[hit], at[hit]] = weights[hit]
    return out


def _similarities(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The dot products of two blocks' documents; 0 without a common term, as all weights are positive."""
    total = np.zeros((len(left[0]), len(right[0])))
    terms = np.intersect1d(left[1], right[1])
    for at in range(0, len(terms), TERMS):
        total += _matrix(left, terms[at:at + TERMS]) @ _matrix(right, terms[at:at + TERMS]).T
    return total


def _greatest(similarities: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, rounded similarity) of each row's ``k`` greatest above 0; ties go to the smaller column."""
    width = similarities.shape[1]
    k = min(k, width)
    order = np.rint(similarities * PLACES).astype(np.int64) * width + np.arange(width)[::-1]
    order[similarities == 0] = -1
    columns = np.argpartition(order, width - k, axis=1)[:, width - k:].ravel()
    rows = np.repeat(np.arange(len(order)), k)
    found = order[rows, columns]
    return rows[found >= 0], columns[found >= 0], (found[found >= 0] // width) / PLACES


def _neighbours(weights: DataFrame, k: int, block_rows: int) -> DataFrame:
    """(doc, other, similarity): each document's ``k`` most similar ones of every block, among them those of all."""
    def run(batches):
        for batch in batches:
            for at in range(len(batch)):
                left_docs, *left, right_docs, a, b, c = (column[at].values for column in batch.columns)
                similar = _similarities([x.to_numpy() for x in left], [x.to_numpy() for x in (a, b, c)])
                sides = [(left_docs, right_docs, similar), (right_docs, left_docs, similar.T)]
                if left_docs[0] == right_docs[0]:  # a block and itself; no document is its own neighbour
                    similar = np.triu(similar, 1)
                    sides = [(left_docs, right_docs, similar + similar.T)]
                for docs, others, matrix in sides:
                    rows, columns, score = _greatest(matrix, k)
                    yield pa.RecordBatch.from_arrays(
                        [docs.take(pa.array(rows)), others.take(pa.array(columns)), pa.array(score)], ["doc", "other", "similarity"])

    blocks = _packed(weights, block_rows)
    others = blocks.toDF(*(f"other_{name}" for name in blocks.columns))
    # each pair is scored once, so both sides see the same similarity
    once = F.get("docs", F.lit(0)) <= F.get("other_docs", F.lit(0))
    return blocks.crossJoin(others).where(once).mapInArrow(run, "doc string, other string, similarity double")


def _best(order: list[Column], k: int, rows: DataFrame, by: str) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= k)


def nearest_documents(weights: DataFrame, key: str = "catalog_id", k: int = 5, strongest: int | None = None,
                      block_rows: int = 2048) -> DataFrame:
    """(key, rank, other_id, similarity): for each document the ``k`` others of greatest similarity.

    ``weights`` holds (key, term, weight) rows, positive and of length 1 for each document. The similarity is
    rounded to 9 places; ties go to the smaller id. Documents without a common term are no neighbours. The
    result does not depend on ``block_rows``, the documents in a block. ``strongest`` has no effect; it is
    accepted for callers that still pass it.
    """
    copies, docs = _one_per_vector(weights, key, k)
    reps = docs.where("doc = rep").select("doc")
    distinct = weights.withColumnRenamed(key, "doc").join(reps, "doc", "left_semi").select("doc", "term", "weight")
    both = _neighbours(distinct, k + 1, block_rows).union(copies.select("rep", "rep", F.lit(1.0)))  # a copy is a neighbour too
    vectors = _best([F.desc("similarity"), F.col("other")], k + 1, both, "doc")
    near = vectors.join(copies, F.col("other") == F.col("rep")).select("doc", "similarity", F.explode("copies").alias("other_id"))
    near = near.withColumnRenamed("doc", "of")
    lists = _best([F.desc("similarity"), F.col("other_id")], k + 1, near, "of").drop("rank")
    mine = docs.join(lists, F.col("rep") == F.col("of")).where("doc <> other_id")
    return _best([F.desc("similarity"), F.col("other_id")], k, mine, "doc").select(
        F.col("doc").alias(key), "rank", "other_id", "similarity")
