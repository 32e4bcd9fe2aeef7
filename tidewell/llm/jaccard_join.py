"""Exact Jaccard join over word n-grams by a grouped prefix filter.

Two sets that are similar enough share an element among the first few of each, in any
fixed order of all elements. Rare elements come first here, by a sketch of how often each
occurs, so passages that many documents share rarely bring documents together.

Documents with the same prefix elements and size form one group. Groups whose prefixes have
enough in common form a family: no link leaves a family. Families are then expanded and
their members' whole sets compared, first with a few pivots, which settles near-copies
in one pass however many there are, then what is still apart with the rest, in blocks.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.common import KeyFilter, stage, texts
from tidewell.llm.components import components

SLOTS = 1 << 24
FEW = 16
BLOCK = 512
PIVOTS = 16
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ordered_shingles(text: str, n: int) -> np.ndarray:
    """64-bit hashes of a text's n-word shingles in text order, A-Z lower-cased.

    Words are separated by ASCII white space. A text of fewer words is one shingle, one
    without words has none.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    data = np.frombuffer(b"".join(words), np.uint8)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes) - sizes
    place = (np.arange(len(data)) - np.repeat(starts, sizes)).astype(np.uint64)
    hashes = _mixed(np.add.reduceat(_mixed(_BYTES[data] + place * _MULTIPLIER), starts) + sizes.astype(np.uint64))
    n = min(n, len(words))
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total = _mixed(total * _MULTIPLIER + hashes[i:len(words) - n + 1 + i])
    return total


def shingles(text: str, n: int) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    return np.unique(ordered_shingles(text, n))


def _digest(hashes: np.ndarray) -> int:
    """One 64-bit number for a set of hashes, whatever their order."""
    both = np.array([np.bitwise_xor.reduce(hashes), hashes.sum(), len(hashes)], np.uint64)
    return int(_mixed(_mixed(_mixed(both[:1]) + both[1:2]) + both[2:]).view(np.int64)[0])


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(20)).astype(np.int64) & (SLOTS - 1)


def frequency_classes(docs: DataFrame, n: int) -> np.ndarray:
    """For each of SLOTS hash slots, how often its shingles occur in all documents, on a scale of 256 steps.

    The scale is exact below 64 and logarithmic above. A task counts no further than 65,535, which
    only blurs the order of very frequent shingles. The result has a fixed size.
    Partial sketches are added up in two levels, so no task reads more than a share.
    """
    parts = 64

    def count(batches):
        counts = np.zeros(SLOTS, np.uint16)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                found = [_slots(shingles(text.as_py(), n)) for text in batch.column(1)[at:at + 1000]]
                slots, times = np.unique(np.concatenate(found), return_counts=True)
                counts[slots] = np.minimum(counts[slots] + times, np.iinfo(np.uint16).max)
        for part, values in enumerate(counts.reshape(parts, -1)):
            yield pa.RecordBatch.from_pydict({"part": [part], "counts": [zlib.compress(values.astype(np.uint32).tobytes(), 1)]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(SLOTS // parts, np.uint64)
        for x in rows["counts"]:
            total += np.frombuffer(zlib.decompress(x), np.uint32)
        total = np.minimum(total, np.iinfo(np.uint32).max).astype(np.uint32)
        return pd.DataFrame({"part": [rows["part"].iloc[0]], "counts": [zlib.compress(total.tobytes(), 1)]})

    schema = "part long, counts binary"
    # about as many groups as each of them has members
    partial = texts(docs).mapInArrow(count, schema).withColumn("salt", F.floor(F.sqrt(F.spark_partition_id())))
    once = partial.groupBy("part", "salt").applyInPandas(add, schema)
    classes = np.zeros((parts, SLOTS // parts), np.uint8)
    for row in once.groupBy("part").applyInPandas(add, schema).toLocalIterator():  # SLOTS numbers in all
        counts = np.frombuffer(zlib.decompress(row["counts"]), np.uint32)
        steps = np.where(counts < 64, counts, 64 + 7 * np.log2(np.maximum(counts, 64) / 64))
        classes[row["part"]] = np.minimum(steps, 255).astype(np.uint8)
    return classes.ravel()


def prefixes(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """(doc_id, size, whole, key, prefix): set size, hash of the whole set, hash of prefix and size, the prefix.

    Documents with the same key are one group. Each task states a group's prefix once
    and leaves it null on the group's other documents, so copies cost next to nothing.
    """
    classes = zlib.compress(frequency_classes(docs, n).tobytes(), 1)

    def run(batches):
        magnitude = np.frombuffer(zlib.decompress(classes), np.uint8)
        stated: set[int] = set()
        for batch in batches:
            size, whole, keys, prefix = [], [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py(), n)
                length = len(found) - -(-len(found) * percent // 100) + 1 if len(found) else 0
                first = found[np.argsort(magnitude[_slots(found)], kind="stable")[:length]]
                size.append(len(found))
                whole.append(_digest(found))
                keys.append(_digest(np.append(first, np.uint64(len(found)))))
                prefix.append(None if keys[-1] in stated or not length else first.view(np.int64))
                stated.add(keys[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(whole, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(prefix, pa.list_(pa.int64()))], ["doc_id", "size", "whole", "key", "prefix"])

    return texts(docs).where("doc_id is not null").mapInArrow(
        run, "doc_id long, size long, whole long, key long, prefix array<long>")


def _incidence(sets: list[np.ndarray], known: np.ndarray) -> np.ndarray:
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    hit = known[at] == values
    out = np.zeros((len(sets), len(known)), np.float32)
    out[rows[hit], at[hit]] = 1
    return out


def similar(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of one list are similar to which of the other, as a matrix."""
    a, b = (np.unique(np.concatenate(x)) for x in (left, right))
    known = np.intersect1d(a, b, assume_unique=True)
    if not len(known):
        return np.zeros((len(left), len(right)), bool)
    common = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, len(known), 8192):
        some = known[at:at + 8192]
        common += _incidence(left, some) @ _incidence(right, some).T
    sizes = np.add.outer([len(s) for s in left], [len(s) for s in right])
    return 100 * common.astype(np.int64) >= percent * (sizes - common.astype(np.int64))


def spanning_links(ids: np.ndarray, other: np.ndarray, similar: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what the matrix ``similar`` connects: each member with its part's smallest id."""
    left, right, out = np.ones(len(ids), bool), np.ones(len(other), bool), []
    for start in np.flatnonzero(similar.any(axis=1)):
        if not left[start]:
            continue
        rows, columns, edge = np.array([start]), [], [start]
        left[start] = False
        while len(rows):
            found = np.flatnonzero(similar[rows].any(axis=0) & right)
            right[found] = False
            columns.extend(found)
            rows = np.flatnonzero(similar[:, found].any(axis=1) & left)
            left[rows] = False
            edge.extend(rows)
        members = np.unique(np.concatenate((ids[edge], other[columns])))
        out.extend((int(m), int(members[0])) for m in members[1:])
    return out


def compare(rows: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within every block pair (family, x, y) of rows (doc_id, side, shingles).

    Rows of side 0 are compared with those of side 1; rows of side 2 are on both sides.
    """
    def run(block: pd.DataFrame) -> pd.DataFrame:
        sides = [block[(block["side"] == s) | (block["side"] == 2)] for s in (0, 1)]
        links = []
        if all(len(s) for s in sides):
            sets = [[np.frombuffer(x, np.uint64) for x in s["shingles"]] for s in sides]
            links = spanning_links(*(s["doc_id"].to_numpy() for s in sides), similar(*sets, percent))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return rows.groupBy("family", "x", "y").applyInPandas(run, "a long, b long")


def candidates(found: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between groups that connect every two groups with similar documents.

    An element that at most FEW groups have in their prefix lists its pairs. Two sets
    share at most the elements common to their prefixes and what follows one of them, so a
    pair with too few common elements goes. Each group with a more frequent element is
    linked to one group that has it; how many such elements two groups share is not
    known, so the pair filter counts as many as possible.
    """
    spark = found.sparkSession
    heads = found.where("prefix is not null").select("doc_id", "size", "prefix")
    elements = heads.select("doc_id", "size", F.explode("prefix").alias("element"))
    shared = stage(spark, elements.groupBy("element").agg(
        F.count("*").alias("times"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("times > 1"), "shared")
    # two holders are known at once; only elements with more are looked up in the prefixes again
    twos = shared.where("times = 2 and low < high").select(F.col("high").alias("a"), F.col("low").alias("b"))
    more = stage(spark, shared.where("times > 2").select(F.col("element").alias("of"), "times", F.col("low").alias("hub")), "more")
    wanted = KeyFilter(more, "of")

    def look_up(batches):
        passes = wanted.test()
        for batch in batches:
            prefix = batch.column(2)
            element = prefix.flatten().to_numpy()
            rows = np.repeat(np.arange(len(batch)), prefix.value_lengths().to_numpy())
            hit = passes(element)
            found = batch.select(["doc_id", "size"]).take(pa.array(rows[hit]))
            yield pa.RecordBatch.from_arrays([*found.columns, pa.array(element[hit])], ["doc_id", "size", "element"])

    elements = heads.mapInArrow(look_up, "doc_id long, size long, element long")
    alike = stage(spark, elements.join(more, F.col("element") == F.col("of")).drop("of"), "alike")
    often = alike.where(F.col("times") > FEW)
    rare = alike.where(F.col("times") <= FEW)
    a, b = (rare.select("element", F.col("doc_id").alias(side), F.col("size").alias(f"size_{side}")) for side in "ab")
    small, large = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    near = 100 * small >= percent * large
    pairs = twos.union(a.join(b, "element").where(F.col("a") > F.col("b")).where(near).select("a", "b"))
    pairs = pairs.groupBy("a", "b").agg(F.count("*").alias("common"))
    counts = often.groupBy(F.col("doc_id").alias("d")).agg(F.count("*").alias("often"))
    about = stage(spark, heads.join(counts, F.col("doc_id") == F.col("d"), "left").select(
        "doc_id", "size", F.coalesce("often", F.lit(0)).alias("often")), "about")
    for side in "ab":
        pairs = pairs.join(about.select(F.col("doc_id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in ("size", "often")]), side)
    needed = F.ceil(percent * (small + large) / (100 + percent)) - F.ceil(percent * large / 100) + 1
    pairs = pairs.where(near).where(F.col("common") + F.least("often_a", "often_b") >= needed)
    return pairs.select("a", "b").union(often.select("doc_id", "hub"))


def family_members(found: DataFrame, percent: int) -> DataFrame:
    """(doc_id, family, members, whole, size) of one document per distinct set, for families of two sets or more."""
    spark = found.sparkSession
    families = components(candidates(found, percent))
    groups = found.where("prefix is not null").groupBy("key").agg(F.min("doc_id").alias("node"))
    sets = found.where("size > 0").groupBy("whole", "size", "key").agg(F.min("doc_id").alias("doc_id"))
    # a group without links to others may still hold different sets: it is a family of its own
    members = stage(spark, sets.join(groups, "key").join(families, "node", "left").select(
        "doc_id", F.coalesce("component", "node").alias("family"), "whole", "size"), "members")
    counts = members.groupBy(F.col("family").alias("f")).agg(F.count("*").alias("members")).where("members > 1")
    return stage(spark, members.join(counts, F.col("family") == F.col("f")).drop("f"), "families")


def _block(total: str):
    return F.pmod(F.xxhash64("doc_id"), F.ceil(F.col(total) / BLOCK))


def _numbers(total: str):
    return F.explode(F.sequence(F.lit(0), F.ceil(F.col(total) / BLOCK) - 1))


def links(docs: DataFrame, members: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar documents of every family."""
    spark = docs.sparkSession
    wanted = members.select(F.col("doc_id").alias("of"), "family", "members")
    chosen = KeyFilter(members, "doc_id")

    def run(batches):
        passes = chosen.test()
        for batch in batches:
            some = batch.filter(pa.array(passes(batch.column(0).to_numpy())))
            sets = [shingles(text.as_py(), n).tobytes() for text in some.column(1)]
            yield pa.RecordBatch.from_arrays([some.column(0), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    # one Python worker for a task: the sets are made before the join
    read = texts(docs).where("doc_id is not null").mapInArrow(run, "doc_id long, shingles binary")
    sets = stage(spark, read.join(wanted, F.col("doc_id") == F.col("of")).select("doc_id", "family", "members", "shingles"), "sets")
    columns = ["family", "x", "y", "side", "doc_id", "shingles"]
    small = sets.where(F.col("members") <= BLOCK).withColumns({"x": F.lit(0), "y": F.lit(0), "side": F.lit(2)})
    large = sets.where(F.col("members") > BLOCK)
    # a few pivots of each large family meet all its documents
    pivots = large.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("members")) < PIVOTS)
    first = large.withColumns({"x": _block("members"), "y": F.lit(0), "side": F.lit(0)}).select(columns).union(
        pivots.select("*", _numbers("members").alias("x")).withColumns({"y": F.lit(0), "side": F.lit(1)}).select(columns))
    found = stage(spark, compare(small.select(columns).union(first), percent), "links")
    # what the pivots did not bring into a family's largest component meets the whole family
    joined = components(found)
    labelled = large.select("doc_id", "family").join(joined, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "family", F.coalesce("component", "doc_id").alias("component"))
    labelled = stage(spark, labelled, "labels")
    main = labelled.groupBy("family", "component").count().groupBy("family").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"))
    rest = labelled.join(main, "family").where("component <> main").select("doc_id", "family")
    rest = stage(spark, rest, "rest")
    counts = rest.groupBy(F.col("family").alias("f")).agg(F.count("*").alias("apart"))
    whole = large.join(counts, F.col("family") == F.col("f"))
    apart = whole.join(rest.select(F.col("doc_id").alias("of")), F.col("doc_id") == F.col("of"))
    second = whole.select("*", _numbers("apart").alias("y")).withColumns({"x": _block("members"), "side": F.lit(0)}).select(
        columns).union(apart.select("*", _numbers("members").alias("x")).withColumns(
            {"y": _block("apart"), "side": F.lit(1)}).select(columns))
    return found.union(compare(second, percent))


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: (doc_id, n_shingles, component_id).

    Documents link when their sets of n-word shingles have at least ``percent`` % in common;
    the component is the smallest doc_id reachable by links. Null and empty texts have
    no shingles and link with nothing. Rows without a doc_id are left out; rows that repeat a
    doc_id are linked with each other. An empty table has no groups.
    """
    spark = docs.sparkSession
    found = stage(spark, prefixes(docs, n, percent), "prefixes")
    joined = components(links(docs, family_members(found, percent), n, percent))
    # equal sets are similar: all their documents follow the first one
    sets = found.where("size > 0").groupBy("whole", "size").agg(F.min("doc_id").alias("holder"))
    sets = sets.join(joined, F.col("holder") == F.col("node"), "left").select(
        F.col("whole").alias("w"), F.col("size").alias("s"), F.coalesce("component", "holder").alias("component"))
    sets = stage(spark, sets, "sets")
    return found.select("doc_id", "size", "whole").join(
        sets, (F.col("whole") == F.col("w")) & (F.col("size") == F.col("s")), "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
