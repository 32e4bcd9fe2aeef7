"""Keyed streaming state: the first copy of each key, however often it is delivered."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def _first_of_each(rows: pa.Table, key: str, order: list[str]) -> pa.Table:
    rows = rows.sort_by([(name, "ascending") for name in (key, *order)]).combine_chunks()
    codes = rows[key].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
    return rows.take(pa.array(np.flatnonzero(np.diff(codes, prepend=-1))))


def first_copies(stream: DataFrame, key: str, order: list[str], event_time: str | None = None,
                 horizon_seconds: int | None = None) -> DataFrame:
    """One row per ``key`` over the whole life of the stream: its first by ``order`` in the batch that brings it.

    The copies within a batch meet in one partition, which keeps the first; Spark's own streaming
    deduplication drops what earlier batches brought, so no batch reads what they wrote. With a horizon
    a key is forgotten when ``event_time`` has moved on by twice so long since its first copy, and rows
    that lag behind the newest by more than the horizon are dropped; without one, keys are remembered
    for good and rows may come in any order.
    """
    def keep_first(batches):
        kept, rows = [], 0
        limit = 100_000
        for batch in batches:
            kept.append(pa.Table.from_batches([batch]))
            rows += len(batch)
            if rows > limit:
                kept = [_first_of_each(pa.concat_tables(kept), key, order)]
                rows = len(kept[0])
                limit = max(limit, 2 * rows)  # so that a row is sorted few times
        if kept:
            yield from _first_of_each(pa.concat_tables(kept), key, order).to_batches(max_chunksize=10_000)

    firsts = stream.repartition(key).mapInArrow(keep_first, stream.schema)
    if horizon_seconds is None:
        return firsts.dropDuplicates([key])
    return firsts.withWatermark(event_time, f"{horizon_seconds} seconds").dropDuplicatesWithinWatermark([key])
