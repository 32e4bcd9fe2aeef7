"""Removal of repeated byte strings by distributed prefix doubling.

A position's rank names the string of a given length that starts there; equal strings
have equal ranks. Doubling turns the ranks of two neighbouring strings into the rank of
both together, and positions whose rank is unique drop out, until the threshold is
reached. Starting from every byte would write each text many times over, so the
first rounds sort sampled positions only:

1.  Every string of threshold length holds an anchor, its substring of a quarter of that
    length with the smallest hash. Windows with the same anchor form a run. Anchors
    whose rank is unique drop out with all their windows, which is most of the text.
2.  Runs are ranked by all they cover. Equal runs repeat as a whole.
3.  Of the other runs around a repeated anchor, one of each kind is cut into blocks of a few
    neighbouring windows, ranked by the core that all windows of a block share. Blocks
    with a unique core drop out, blocks that are equal throughout repeat as a whole.
4.  Only the blocks at the edges of a repeat list their single windows, which are ranked by
    the pair (rank of the core, rank of what the window adds to it).

Ranks are 64-bit hashes of content, so they agree across tasks without a global count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.common import stage, texts

_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x5851F42D4C957F2D  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Ranks:
    """Ranks of any substring of a text, from prefix sums of its bytes' values."""

    _powers: np.ndarray = np.ones(1, np.uint64)
    _inverses: np.ndarray = np.ones(1, np.uint64)

    def __init__(self, data: bytes) -> None:
        if len(self._powers) <= len(data):
            size = max(len(data) + 1, 1 << 17)
            for name, factor in (("_powers", _BASE), ("_inverses", _INVERSE)):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(Ranks, name, np.multiply.accumulate(steps))
        self.size = len(data)
        values = _BYTES[np.frombuffer(data, np.uint8)] * self._powers[:self.size]
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))

    def of(self, starts: np.ndarray, length) -> np.ndarray:
        """Rank of the ``length`` bytes from each start."""
        return _mixed((self._sums[starts + length] - self._sums[starts]) * self._inverses[starts]
                      + np.asarray(length).astype(np.uint64))


def spread(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the range, position) for every position of the ranges."""
    before = np.cumsum(counts) - counts
    return np.repeat(np.arange(len(counts)), counts), np.arange(counts.sum()) + np.repeat(starts - before, counts)


def runs(ranks: Ranks, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first window, last window, anchor rank, whether the anchor recurs in the run) of each run."""
    part = max(1, length // 4)
    count = ranks.size - length + 1
    if count <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool)
    own = ranks.of(np.arange(ranks.size - part + 1), part)
    # smallest rank within each window, by doubling the width of the minimum
    width, reach, least = length - part + 1, 1, own
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[:count], least[width - reach:])
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    last, anchor = np.append(first[1:], count) - 1, least[first]
    # places of all anchors, by rank and position: does a run hold a second one?
    known, number = np.unique(anchor, return_inverse=True)
    at = np.minimum(np.searchsorted(known, own), len(known) - 1)
    places = np.flatnonzero(known[at] == own)
    span = ranks.size + 1
    keys = np.append(np.sort(at[places] * span + places), [np.iinfo(np.int64).max] * 2)
    second = keys[np.searchsorted(keys, number * span + first) + 1]
    return first, last, anchor, second <= number * span + last + width - 1


def _as_long(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64), pa.int64())


def blocks(ranks: Ranks, first: np.ndarray, last: np.ndarray, anchor: np.ndarray, length: int,
           wide: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(run, first window, last window, start of the core) of the blocks of at most ``wide`` windows in each run.

    Blocks are laid out from the first anchor in each window, so equal windows have the
    same place in blocks with the same core.
    """
    part, span = max(1, length // 4), ranks.size + 1
    run, at = spread(first, last - first + length - part + 1)
    anchors = (run * span + at)[ranks.of(at, part) == anchor[run]]
    run, at = spread(first, last - first + 1)
    ahead = anchors[np.searchsorted(anchors, run * span + at)] - run * span
    core = ahead - (ahead - at) // wide * wide
    begins = np.flatnonzero(np.diff(run * span + core, prepend=-1))
    return run[begins], at[begins], at[np.append(begins[1:], len(at)) - 1], core[begins]


def rows_of(docs: DataFrame) -> DataFrame:
    """(row, doc_id, text); ``row`` tells apart rows that share a doc_id but not the text."""
    return texts(docs).select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")


def anchored(docs: DataFrame, length: int) -> DataFrame:
    """(row, first, last, anchor, recurs, run) of all runs; ``run`` ranks everything the run covers."""
    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 500):
                found, ids = [], []
                for row, text in zip(batch.column(0)[at:at + 500].to_pylist(), batch.column(1)[at:at + 500], strict=True):
                    ranks = Ranks(text.as_py().encode("utf-8", "replace"))
                    first, last, anchor, recurs = runs(ranks, length)
                    found.append((first, last, anchor, recurs, ranks.of(first, last - first + length)))
                    ids.append(np.full(len(first), row))
                first, last, anchor, recurs, covered = map(np.concatenate, zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(ids), pa.int64()), pa.array(first, pa.int64()), pa.array(last, pa.int64()),
                     _as_long(anchor), pa.array(recurs), _as_long(covered)],
                    ["row", "first", "last", "anchor", "recurs", "run"])

    return rows_of(docs).select("row", "text").mapInArrow(
        run, "row long, first long, last long, anchor long, recurs boolean, run long")


def cut_into_blocks(docs: DataFrame, kinds: DataFrame, length: int, wide: int) -> DataFrame:
    """(row, first, last, core, left, right, alone) of all blocks of the runs in ``kinds`` (row, first, last, anchor, alone).

    ``core`` is the rank of what the block's windows share, ``left`` and ``right`` are the
    bytes that they cover before and after it.
    """
    def run(batches):
        for batch in batches:
            for row, text, wanted in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                data, wanted = text.as_py().encode("utf-8", "replace"), wanted.as_py()
                ranks = Ranks(data)
                first, last, anchor, alone = (np.array([w[c] for w in wanted]) for c in ("first", "last", "anchor", "alone"))
                number, first, last, core = blocks(ranks, first, last, anchor.view(np.uint64), length, wide)
                shared = length - wide + 1
                left = [data[a:b] for a, b in zip(first.tolist(), core.tolist(), strict=True)]
                right = [data[a:b] for a, b in zip((core + shared).tolist(), (last + length).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(first), row)), pa.array(first), pa.array(last), _as_long(ranks.of(core, shared)),
                     pa.array(left, pa.binary()), pa.array(right, pa.binary()), pa.array(alone[number])],
                    ["row", "first", "last", "core", "left", "right", "alone"])

    lists = kinds.groupBy(F.col("row").alias("of")).agg(
        F.collect_list(F.struct("first", "last", "anchor", "alone")).alias("wanted"))
    read = rows_of(docs).join(lists, F.col("row") == F.col("of")).select("row", "text", "wanted")
    return read.mapInArrow(
        run, "row long, first long, last long, core long, left binary, right binary, alone boolean")


def single_windows(parts: DataFrame, wide: int) -> DataFrame:
    """(row, at, rank, alone) of every window of the blocks in ``parts``."""
    size = F.length("left")
    back = F.explode(F.sequence((size + F.col("first") - F.col("last")).cast("int"), size))  # bytes before the core
    return parts.withColumn("back", back).select(
        "row", (F.col("first") + size - F.col("back")).alias("at"),
        F.xxhash64("core", "back", F.substring("left", size - F.col("back") + 1, F.col("back")),
                   F.substring("right", F.lit(1), F.lit(wide - 1) - F.col("back"))).alias("rank"), "alone")


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """(row, first, last): ranges of positions at which a string of ``length`` bytes starts that occurs elsewhere too."""
    spark, wide = docs.sparkSession, max(1, length // 16)
    same = (F.col("low") == F.col("high")).alias("same")
    found = stage(spark, anchored(docs, length), "runs")
    repeated = stage(spark, found.groupBy(F.col("anchor").alias("of")).agg(
        (F.count("*") + F.count_if("recurs")).alias("times"), F.min("run").alias("low"), F.max("run").alias("high"))
        .where("times > 1").select("of", same), "anchors")
    alive = stage(spark, found.join(repeated, F.col("anchor") == F.col("of")).select(
        "row", "first", "last", "anchor", "run", "same"), "runs")
    kinds = stage(spark, alive.groupBy("anchor", "run", "same").agg(
        F.count("*").alias("times"), F.min(F.struct("row", "first", "last")).alias("one")), "kinds")
    whole = kinds.where("times > 1").select(F.col("anchor").alias("a"), F.col("run").alias("r"))
    runs_again = alive.join(whole, (F.col("anchor") == F.col("a")) & (F.col("run") == F.col("r")))

    listed = kinds.where("not same or times = 1").select("one.*", "anchor", (F.col("times") == 1).alias("alone"))
    parts = stage(spark, cut_into_blocks(docs, listed, length, wide), "blocks")
    ends = F.xxhash64("left", "right")
    cores = parts.groupBy(F.col("core").alias("of")).agg(
        F.count("*").alias("times"), F.min(ends).alias("low"), F.max(ends).alias("high")).where("times > 1").select("of", same)
    parts = stage(spark, parts.join(cores, F.col("core") == F.col("of")).drop("of"), "blocks")
    blocks_again = parts.where("same and alone")

    windows = stage(spark, single_windows(parts.where("not same"), wide), "windows")
    again = windows.groupBy(F.col("rank").alias("of")).agg(F.count("*").alias("times")).where("times > 1")
    windows_again = windows.where("alone").join(again, F.col("rank") == F.col("of")).select(
        "row", F.col("at").alias("first"), F.col("at").alias("last"))
    return runs_again.select("row", "first", "last").union(blocks_again.select("row", "first", "last")).union(windows_again)


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """One row per document: (doc_id, n_bytes, spans, kept), texts as UTF-8 bytes.

    Every byte goes that lies in a string of ``length`` bytes which also starts anywhere
    else, in the same document or another; overlapping occurrences count. ``spans`` lists
    the removed (start, end), ``kept`` holds the remaining bytes. Null texts are empty; rows
    that repeat a doc_id or have none count like any other; an empty table gives an empty result.
    """
    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 500):
                sizes, spans, kept = [], [], []
                for text, wanted in zip(batch.column(1)[at:at + 500], batch.column(2)[at:at + 500], strict=True):
                    data = text.as_py().encode("utf-8", "replace")
                    edges = np.zeros(len(data) + 1, np.int64)
                    for w in wanted.as_py() or ():
                        edges[w["first"]] += 1
                        edges[w["last"] + length] -= 1
                    gone = np.cumsum(edges[:-1]) > 0
                    bounds = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False]))))
                    sizes.append(len(data))
                    spans.append([{"start": a, "end": b} for a, b in bounds.reshape(-1, 2).tolist()])
                    kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[at:at + 500], pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())],
                    ["doc_id", "n_bytes", "spans", "kept"])

    lists = repeated_windows(docs, length).groupBy(F.col("row").alias("of")).agg(
        F.collect_list(F.struct("first", "last")).alias("wanted"))
    read = rows_of(docs).join(lists, F.col("row") == F.col("of"), "left")
    return read.select("doc_id", "text", "wanted").mapInArrow(
        run, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
