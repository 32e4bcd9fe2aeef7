"""Rows in blocks of bounded size, and matrices from and to Arrow columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def in_blocks(rows: DataFrame, size: int) -> DataFrame:
    """The rows in as many even partitions as it takes for each to have about ``size`` of them."""
    return rows.repartition(max(1, -(-rows.count() // size)))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[list[pa.Array]]:
    """The columns of Arrow batches in pieces of at most ``rows`` rows, so that work on a piece takes little memory."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows).columns


def pixel_matrix(features: pa.Array) -> np.ndarray:
    """One row of pixel values for each image."""
    return features.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(features), -1)


def list_rows(matrix: np.ndarray) -> pa.Array:
    """A matrix as a column of arrays, one for each row."""
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(matrix.shape[1])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(matrix).ravel()))
