"""Exact deduplication by composable polynomial fingerprints.

A text's fingerprint is its bytes read as a number in a fixed base, modulo a Mersenne
prime. Chunks are hashed independently and combined by shifting the left hash by the
right chunk's length, so besides the text itself a huge document needs the memory of one chunk. Rows with
equal fingerprints are then compared chunk by chunk: a group is one text exactly when
the smallest and the largest chunk at every position agree, which Spark checks with
partial aggregation however large the group is.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.common import SPACES, stage, texts

PRIME = (1 << 61) - 1
BASE = 1_000_003_579_111
CHUNK = 1 << 16


def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Low and high halves of BASE**(CHUNK - 1) ... BASE**0 modulo PRIME."""
    powers, value = [], 1
    for _ in range(CHUNK):
        powers.append(value)
        value = value * BASE % PRIME
    powers = np.array(powers[::-1], np.uint64)
    return powers & np.uint64(0xFFFFFFFF), powers >> np.uint64(32)


_POWERS: list = []


def chunk_hash(data: bytes) -> int:
    """Fingerprint of up to CHUNK bytes."""
    if not _POWERS:
        _POWERS.extend(_powers())
    low, high = (p[CHUNK - len(data):] for p in _POWERS)
    values = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    return ((int(values @ high) << 32) + int(values @ low)) % PRIME


def combine(left: int, right: int, right_length: int) -> int:
    """Fingerprint of two joined parts from the fingerprints of each."""
    return (left * pow(BASE, right_length, PRIME) + right) % PRIME


def fingerprint(data: bytes) -> int:
    value = 0
    for at in range(0, len(data), CHUNK):
        part = data[at:at + CHUNK]
        value = combine(value, chunk_hash(part), len(part))
    return value


def fingerprints(docs: DataFrame, modulus: int = PRIME) -> DataFrame:
    """(doc_id, n_chars, n_bytes, fingerprint, text_sha256) of every text without its white space."""
    def run(batches):
        for batch in batches:
            out = []
            for text in batch.column(1):
                text = text.as_py()
                data = text.encode("utf-8", "replace").translate(None, SPACES.encode())
                out.append((len(text), len(data), fingerprint(data) % modulus, hashlib.sha256(data).hexdigest()))
            columns = zip(*out, strict=True) if out else [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["doc_id", "n_chars", "n_bytes", "fingerprint", "text_sha256"])

    return texts(docs).mapInArrow(
        run, "doc_id long, n_chars long, n_bytes long, fingerprint long, text_sha256 string")


def differing(docs: DataFrame, members: DataFrame, chunk_chars: int = 65_536) -> DataFrame:
    """Of the fingerprints in ``members`` (doc_id, fingerprint, n_bytes; no row twice), those that stand for several texts."""
    # one pass cuts all chunks; empty texts have none and are equal
    parts = F.regexp_extract_all(F.translate("text", SPACES, ""), F.lit(f"(?s).{{1,{chunk_chars}}}"), F.lit(0))
    chunks = texts(docs).join(members, "doc_id").select(
        "fingerprint", "n_bytes", F.posexplode(parts).alias("chunk", "part"))
    same = chunks.groupBy("fingerprint", "n_bytes", "chunk").agg(F.min("part").alias("a"), F.max("part").alias("b"))
    return same.where("a <> b").select("fingerprint", "n_bytes").distinct()


def exact_groups(docs: DataFrame, modulus: int = PRIME) -> DataFrame:
    """One row per document: (doc_id, keep_id, group_size, kept, text_sha256).

    Texts are equal when they agree without white space; null counts as empty, and all
    empty texts are one group. Of equal texts the one with the most characters stays,
    then the smallest doc_id. Repeated rows of one doc_id are equal texts like any other
    and all carry ``kept`` if their doc_id is the one that stays; a null doc_id stays only
    if no other row of the group has an id. ``modulus`` narrows the fingerprints in tests.
    """
    spark = docs.sparkSession
    prints = stage(spark, fingerprints(docs, modulus), "fingerprints")
    key = ["fingerprint", "n_bytes"]
    best = F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("none"), "doc_id"))

    def groups(of: DataFrame, by: list[str]) -> DataFrame:
        return stage(spark, of.groupBy(*by).agg(F.count("*").alias("group_size"), best.alias("best")), "groups")

    found = groups(prints, key)
    # repeated rows of a doc_id bring their text once; made distinct first, a large group can be split in the join
    members = prints.select("doc_id", *key).distinct().join(found.where("group_size > 1").select(*key), key)
    collided = stage(spark, differing(docs, members), "collisions")
    if not collided.isEmpty():  # fingerprints shared by several texts: tell those apart by digest
        marked = prints.join(collided.withColumn("mixed", F.lit(True)), key, "left")
        prints = stage(spark, marked.withColumn("part", F.when(F.col("mixed"), F.col("text_sha256")).otherwise("")),
                       "fingerprints")
        key = [*key, "part"]
        found = groups(prints, key)
    return prints.join(found, key).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"), "text_sha256")
