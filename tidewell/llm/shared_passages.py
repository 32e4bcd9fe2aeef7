"""Near-duplicate passages: stretches of a document that mostly occur in another one, too.

Only word sequences that several documents have can match, so these are counted first. A
window of a document matches another document if few of its sequences are missing there.
So several of its rarest sequences occur there, if more of them are taken than may be missing.
Documents that meet at enough of these are compared sequence by sequence.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.common import KeyFilter, stage, texts
from tidewell.llm.components import components
from tidewell.llm.jaccard_join import ordered_shingles, shingles

FEW = 8  # documents with a common shingle that meet in the first turn, and how many times more in each later one
GROWTH = 32
KEY_BYTES = 5
PART_CHARS = 1 << 22
AT_ONCE = 1 << 21  # shingles that a task sorts by part at once
RARITY = (1, 8)
MEETINGS = 16  # rare shingles of a window that a document with the window has at least
MOST_LEVELS = 1 << 20
PASSAGE = "doc_id long, partner_id long, start_word long, end_word long, matched double"


def common_shingles(docs: DataFrame, n: int) -> DataFrame:
    """(key, times) of the n-word shingles that ``times`` > 1 texts have; the key is the end of their hash.

    Hashes are dealt by their first bits into parts that stay small however many texts there are.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = max(chars // PART_CHARS, 15).bit_length()

    def in_parts(found: np.ndarray) -> pa.RecordBatch:
        found.sort()
        ends = np.searchsorted(found >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
        packed = found.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
        filled = np.flatnonzero(np.diff(ends))
        return pa.RecordBatch.from_arrays(
            [pa.array(filled, pa.int64()), pa.array([packed[ends[i]:ends[i + 1]].tobytes() for i in filled], pa.binary())],
            ["part", "hashes"])

    def deal(batches):
        found, held = [], 0
        for batch in batches:
            for text in batch.column(1):
                found.append(shingles(text.as_py(), n))
                held += len(found[-1])
                if held >= AT_ONCE:  # few rows for each part, however small the batches are
                    yield in_parts(np.concatenate(found))
                    found, held = [], 0
        if found:
            yield in_parts(np.concatenate(found))

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        packed = np.frombuffer(b"".join(rows["hashes"]), np.uint8).reshape(-1, KEY_BYTES)
        whole = np.zeros((len(packed), 8), np.uint8)
        whole[:, :KEY_BYTES] = packed
        keys, times = np.unique(whole.view("<i8").ravel(), return_counts=True)
        return pd.DataFrame({"key": keys[times > 1], "times": times[times > 1]})

    dealt = texts(docs).where("doc_id is not null").mapInArrow(deal, "part long, hashes binary")
    return dealt.groupBy("part").applyInPandas(count, "key long, times long")


def meetings(least: int, percent: int) -> int:
    return max(1, min(MEETINGS, -(-least * percent // 100)))


def among(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether each of the hashes ``x`` is one of ``y``, which isn't empty."""
    y = np.sort(y)
    return y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x


def good_windows(hit: np.ndarray, least: int, percent: int) -> np.ndarray:
    """For every window of ``least`` places, whether ``percent`` % of them are hit."""
    total = np.concatenate(([0], np.cumsum(hit)))
    return 100 * (total[least:] - total[:-least]) >= percent * least


def rarest(hashes: np.ndarray, level: np.ndarray, good: np.ndarray, least: int, most: int) -> np.ndarray:
    """Hashes of the places that are among the ``most`` rarest of a good window; those at level 0 count, but are left out."""
    levels = np.minimum(level.astype(np.uint64), MOST_LEVELS - 1)
    rank = np.where(level > 0, levels * np.uint64((1 << 64) // MOST_LEVELS) + hashes // np.uint64(MOST_LEVELS), np.uint64(0))
    chosen = np.zeros(len(rank), bool)
    windows = np.lib.stride_tricks.sliding_window_view(rank, least)
    starts = np.flatnonzero(good)
    for at in range(0, len(starts), 4096):
        some = starts[at:at + 4096]
        ranks = windows[some]
        row, column = np.nonzero(ranks <= np.partition(ranks, most - 1, axis=1)[:, most - 1:most])
        chosen[some[row] + column] = True
    return hashes[chosen & (rank > 0)].view(np.int64)


def outlines(docs: DataFrame, common: DataFrame, least: int, n: int, percent: int) -> DataFrame:
    """Per document what others may have too: the hashes, their places, and the rarest ones of every window.

    Each task states equal texts once and leaves the rest null on the others.
    """
    filters = [KeyFilter(common.where(F.col("times") > times), "key") for times in RARITY]
    most = least - -(-least * percent // 100) + meetings(least, percent)

    def run(batches):
        tests = [x.test() for x in filters]
        stated: set[bytes] = set()
        for batch in batches:
            for at in range(0, len(batch), 500):
                out = []
                for doc_id, text in zip(batch.column(0)[at:at + 500].to_pylist(), batch.column(1)[at:at + 500], strict=True):
                    hashes = ordered_shingles(text.as_py(), n)
                    whole = hashlib.blake2b(hashes.tobytes(), digest_size=8).digest()
                    row = [doc_id, len(hashes), int.from_bytes(whole, "little", signed=True)]
                    level = np.zeros(len(hashes), np.uint8)
                    if whole not in stated:
                        stated.add(whole)
                        known = np.arange(len(hashes))
                        for passes in tests:
                            known = known[passes(hashes[known].view(np.int64))]
                            level[known] += 1
                    places = np.flatnonzero(level)
                    if not len(places):
                        out.append((*row, None, None, []))
                        continue
                    keys = np.empty(0, np.int64)
                    if len(hashes) >= least:
                        keys = rarest(hashes, level, good_windows(level > 0, least, percent), least, most)
                    out.append((*row, hashes[places].tobytes(), places.astype(np.int32).tobytes(), keys))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*out, strict=True), kinds, strict=True)], names)

    names = ["doc_id", "size", "whole", "hashes", "places", "keys"]
    kinds = [pa.int64()] * 3 + [pa.binary()] * 2 + [pa.list_(pa.int64())]
    return texts(docs).where("doc_id is not null").mapInArrow(
        run, "doc_id long, size long, whole long, hashes binary, places binary, keys array<long>")


def open_stretches(outlined: DataFrame, passages: DataFrame, common: DataFrame, least: int, n: int, percent: int) -> DataFrame:
    """Stretches of windows that may match, but lie in none of the passages found so far.

    Each has the places and hashes of its common shingles, and as ``keys`` the rarest ones of its windows. As many
    are taken as may be missing and one more, so a document with the window has one of them.
    """
    most = least - -(-least * percent // 100) + 1

    def stretches(batches):
        for batch in batches:
            out = []
            for row in zip(*batch.columns, strict=True):
                doc_id, size, hashes, places, starts, ends = (x.as_py() for x in row)
                hashes, places = np.frombuffer(hashes, np.int64), np.frombuffer(places, np.int32)
                hit = np.zeros(size, bool)
                hit[places] = True
                good = good_windows(hit, least, percent)
                for start, end in zip(starts or [], ends or [], strict=True):
                    good[start:end - n - least + 2] = False
                edges = np.flatnonzero(np.diff(np.concatenate(([False], good, [False])).astype(np.int8)))
                for start, end in edges.reshape(-1, 2).tolist():
                    a, b = np.searchsorted(places, (start, end + least - 1))
                    out.append((doc_id, start, end - start, places[a:b] - start, hashes[a:b]))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*out, strict=True), kinds, strict=True)], names)

    def choose(batches):
        for batch in batches:
            out = []
            for doc_id, start, windows, found in zip(*batch.columns, strict=True):
                places, hashes, times = (x.to_numpy() for x in found.values.flatten())
                whole, level = np.zeros(windows.as_py() + least - 1, np.uint64), np.zeros(windows.as_py() + least - 1, np.int64)
                whole[places], level[places] = hashes.view(np.uint64), times
                keys = rarest(whole, level, good_windows(level > 0, least, percent), least, most)
                if len(keys):
                    out.append((doc_id.as_py(), start.as_py(), windows.as_py(), places, hashes, np.unique(keys)))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*out, strict=True), [*kinds, kinds[-1]], strict=True)],
                    [*names, "keys"])

    names = ["doc_id", "start", "windows", "places", "hashes"]
    kinds = [pa.int64()] * 3 + [pa.list_(pa.int32()), pa.list_(pa.int64())]
    schema = "doc_id long, start long, windows long, places array<int>, hashes array<long>"
    covered = passages.groupBy(F.col("doc_id").alias("d")).agg(
        F.collect_list(F.struct("start_word", "end_word")).alias("x")).select("d", "x.start_word", "x.end_word")
    left = outlined.where(F.size("keys") > 0).join(covered, F.col("doc_id") == F.col("d"), "left").select(
        "doc_id", "size", "hashes", "places", "start_word", "end_word").mapInArrow(
        stretches, schema)
    each = left.select("doc_id", "start", "windows", F.explode(F.arrays_zip("places", "hashes")).alias("x")).select(
        "doc_id", "start", "windows", "x.*", F.col("x.hashes").bitwiseAND(F.lit((1 << 8 * KEY_BYTES) - 1)).alias("end"))
    counted = each.join(common.withColumnRenamed("key", "end"), "end").groupBy("doc_id", "start", "windows").agg(
        F.collect_list(F.struct("places", "hashes", "times")).alias("found"))
    return counted.mapInArrow(choose, schema + ", keys array<long>")


def having(outlined: DataFrame, stretches: DataFrame, pairs: DataFrame, least: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (doc_id, start, holder) whose holder has a window of the stretch, as (doc_id, holder)."""
    def run(batches):
        for batch in batches:
            *columns, windows, places, hashes, theirs = batch.columns
            passed = np.zeros(len(batch), bool)
            for i in range(len(batch)):
                hit = np.zeros(windows[i].as_py() + least - 1, bool)
                hit[places[i].values.to_numpy()] = among(
                    hashes[i].values.to_numpy(), np.frombuffer(theirs[i].as_py(), np.int64))
                passed[i] = good_windows(hit, least, percent).any()
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "holder"]).filter(pa.array(passed))

    theirs = outlined.select(F.col("doc_id").alias("h"), F.col("hashes").alias("theirs"))
    return pairs.join(stretches.drop("keys"), ["doc_id", "start"]).join(theirs, F.col("holder") == F.col("h")).select(
        "doc_id", "holder", "windows", "places", "hashes", "theirs").mapInArrow(run, "doc_id long, holder long")


def matching_stretches(hit: np.ndarray, least: int, percent: int) -> list[tuple[int, int]]:
    """(start, end) of stretches made of windows of ``least`` places with ``percent`` % of them hit."""
    if len(hit) < least:
        return []
    good = good_windows(hit, least, percent)
    edges = np.flatnonzero(np.diff(np.concatenate(([False], good, [False])).astype(np.int8)))
    out: list[tuple[int, int]] = []
    for a, b in edges.reshape(-1, 2).tolist():
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], b + least - 1)
        else:
            out.append((a, b + least - 1))
    return out


def matches(outlined: DataFrame, pairs: DataFrame, least: int, n: int, percent: int) -> DataFrame:
    """The passages of both documents of each pair (a, b) that the other one has too."""
    def verify(batches):
        for batch in batches:
            out = []
            for row in zip(*batch.columns, strict=True):
                a, b, size_a, size_b, hashes_a, hashes_b, places_a, places_b = (x.as_py() for x in row)
                own, other = np.frombuffer(hashes_a, np.uint64), np.frombuffer(hashes_b, np.uint64)
                for doc_id, partner_id, size, x, y, places in (
                        (a, b, size_a, own, other, places_a), (b, a, size_b, other, own, places_b)):
                    hit = np.zeros(size, bool)
                    hit[np.frombuffer(places, np.int32)] = among(x, y)
                    out.extend((doc_id, partner_id, start, end + n - 1, float(hit[start:end].mean()))
                               for start, end in matching_stretches(hit, least, percent))
            columns = list(zip(*out, strict=True)) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.float64())],
                ["doc_id", "partner_id", "start_word", "end_word", "matched"])

    read = pairs
    for side in "ab":
        read = read.join(outlined.where("hashes is not null").select(
            F.col("doc_id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("size", "hashes", "places"))), side)
    return read.select("a", "b", *(f"{c}_{side}" for c in ("size", "hashes", "places") for side in "ab")).mapInArrow(verify, PASSAGE)


def _pair(one, other) -> list:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def passage_groups(docs: DataFrame, words: int = 50, n: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: (doc_id, class_id, passages).

    A passage is a stretch of at least ``words`` words, made of windows of that length whose
    n-word shingles occur to ``percent`` % in another document. Documents link when one has a
    passage of the other; the class is the smallest doc_id reachable by links, itself included.
    ``passages`` holds (start_word, end_word, matched, partner_id) and covers every window that
    any other document has; the partner is one that has the stretch, ``matched`` the share of the
    stretch's shingles found there. Words are separated by white space, A-Z are lower-cased.
    Null, empty and shorter texts have no passages; rows without a doc_id are left out.

    Documents with a common sequence are first held against one that has it. Windows that this
    leaves open are held against all documents that may have them. At last, documents of other
    classes are compared, if enough of a window's rarest sequences occur there.
    """
    spark = docs.sparkSession
    least = words - n + 1
    common = stage(spark, common_shingles(docs, n), "common")
    outlined = stage(spark, outlines(docs, common, least, n, percent), "outlines")
    # equal texts have each other's whole text, and one of them stands for all
    equal = outlined.where(F.col("size") >= least).groupBy(F.col("whole").alias("w")).agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
        F.min(F.when(F.col("hashes").isNotNull(), F.col("doc_id"))).alias("first")).where("low < high")
    partner = F.when(F.col("doc_id") == F.col("low"), F.col("high")).otherwise(F.col("low"))
    equal = stage(spark, outlined.select("doc_id", "size", "whole").join(equal, F.col("whole") == F.col("w")).select(
        "doc_id", partner.alias("partner_id"), F.lit(0).cast("long").alias("start_word"),
        (F.col("size") + n - 1).alias("end_word"), F.lit(1.0).alias("matched"), "first"), "copies")
    copies = equal.drop("first")
    spare = equal.where(F.coalesce(F.col("doc_id") != F.col("first"), F.lit(True))).select(F.col("doc_id").alias("d"))
    outlined_once = outlined.where("hashes is not null").join(spare, F.col("doc_id") == F.col("d"), "left_anti")

    def holders(keys: DataFrame) -> DataFrame:
        """(of, holder) of all documents that may have one of the keys."""
        wanted = KeyFilter(keys, "key")

        def choose(batches):
            passes = wanted.test()
            for batch in batches:
                for at in range(0, len(batch), 500):
                    found = [np.unique(np.frombuffer(x.as_py(), np.int64)) for x in batch.column(1)[at:at + 500]]
                    found = [x[passes(x)] for x in found]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(found)),
                         pa.array(np.repeat(batch.column(0)[at:at + 500].to_numpy(), [len(x) for x in found]))], ["of", "holder"])

        return outlined_once.select("doc_id", "hashes").mapInArrow(choose, "of long, holder long")

    probes = outlined_once.select("doc_id", F.explode("keys").alias("key"))
    tally = holders(probes).groupBy("of").agg(
        F.count("*").alias("times"), F.min("holder").alias("low"), F.max("holder").alias("high")).where("low < high")
    held = stage(spark, probes.join(tally, F.col("key") == F.col("of")).select(
        "key", "doc_id", partner.alias("partner"), (F.col("times") > 2).alias("more")), "held")
    done = stage(spark, held.select(*_pair("doc_id", "partner")).distinct(), "pairs")
    result = copies.union(stage(spark, matches(outlined, done, least, n, percent), "passages"))

    bare = stage(spark, open_stretches(outlined_once, result, common, least, n, percent), "open")
    keys = bare.select("doc_id", "start", F.explode("keys").alias("key"))
    pairs = keys.join(holders(keys), F.col("key") == F.col("of")).where(F.col("doc_id") != F.col("holder"))
    pairs = having(outlined_once, bare, pairs.select("doc_id", "start", "holder").distinct(), least, percent)
    pairs = stage(spark, pairs.select(*_pair("doc_id", "holder")).distinct().join(done, ["a", "b"], "left_anti"), "pairs")
    result = result.union(stage(spark, matches(outlined, pairs, least, n, percent), "passages"))
    done = done.union(pairs)

    # keys of two documents are settled now
    active = held.where("more").select("key", "doc_id")
    others = stage(spark, holders(active).join(active.select("key").distinct(), F.col("of") == F.col("key"), "left_semi"), "others")
    turn = F.pmod(F.xxhash64("holder"), F.lit(1 << 30)) / float(1 << 30)
    start, end = 0.0, FEW / (others.groupBy("of").count().agg(F.max("count")).first()[0] or 1)
    classes, found = None, result
    while True:
        if classes is None or not found.isEmpty():
            classes = stage(spark, components(result.select(F.col("doc_id").alias("a"), F.col("partner_id").alias("b"))), "classes")
        placed = others.join(classes, F.col("holder") == F.col("node"), "left").select(
            "of", "holder", turn.alias("turn"), F.coalesce("component", "holder").alias("other_class"))
        apart = placed.groupBy("of").agg(F.min("other_class").alias("x"), F.max("other_class").alias("y")).where("x < y").select("of")
        active = active.join(apart, F.col("key") == F.col("of"), "left_semi")
        enough = active.groupBy(F.col("doc_id").alias("d")).count().where(F.col("count") >= meetings(least, percent))
        active = stage(spark, active.join(enough, F.col("doc_id") == F.col("d"), "left_semi"), "active")
        if start >= 1 or active.isEmpty():
            break
        mine = active.join(classes, F.col("doc_id") == F.col("node"), "left").select(
            "key", "doc_id", F.coalesce("component", "doc_id").alias("class"))
        pairs = mine.join(placed.where((F.col("turn") >= start) & (F.col("turn") < end)), F.col("key") == F.col("of")).where(
            F.col("class") != F.col("other_class"))
        pairs = pairs.groupBy("doc_id", "holder").count().where(F.col("count") >= meetings(least, percent))
        pairs = stage(spark, pairs.select(*_pair("doc_id", "holder")).distinct().join(done, ["a", "b"], "left_anti"), "pairs")
        found = stage(spark, matches(outlined, pairs, least, n, percent), "passages")
        result = result.union(found)
        done, start, end = done.union(pairs), end, end * GROWTH

    best = result.groupBy("doc_id", "start_word", "end_word").agg(
        F.min(F.struct((-F.col("matched")).alias("missing"), "partner_id")).alias("best"))
    passages = best.groupBy(F.col("doc_id").alias("d")).agg(F.sort_array(F.collect_list(F.struct(
        "start_word", "end_word", (-F.col("best.missing")).alias("matched"), F.col("best.partner_id").alias("partner_id")))).alias("passages"))
    return outlined.select("doc_id").join(classes, F.col("doc_id") == F.col("node"), "left").join(
        passages, F.col("doc_id") == F.col("d"), "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("class_id"), F.coalesce("passages", F.array()).alias("passages"))


def shared_passages(docs: DataFrame, words: int = 50, n: int = 5, percent: int = 75) -> DataFrame:
    """One row per passage: (doc_id, partner_id, start_word, end_word, matched), see ``passage_groups``."""
    return passage_groups(docs, words, n, percent).select("doc_id", F.explode("passages").alias("x")).select(
        "doc_id", "x.partner_id", "x.start_word", "x.end_word", "x.matched")
