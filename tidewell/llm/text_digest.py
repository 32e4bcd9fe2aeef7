"""Text digests that stay alike when a text is edited.

Every byte with the fourth and the eighth byte after it is hashed into one of 1,024 buckets. The
digest keeps only in which quartile each bucket's count lies, and the text's length on a logarithmic
scale. Triplets that reach over word ends tell texts of one language apart, where neighbouring bytes
mostly tell the language. Copies and edited copies are found by comparing 257 bytes a text.
"""

from __future__ import annotations

import hashlib
from math import log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 1024
OFFSETS = (0, 4, 8)  # of the three bytes
SLICE = 1 << 20  # bytes hashed at a time
LENGTH_STEPS = 8  # length steps for every doubling
LENGTH_WEIGHT = 0.2  # quartiles that a doubling of the length counts for
UNRELATED = 1.25  # mean distance of two quartiles drawn at random
HASHES = np.frombuffer(hashlib.shake_128(b"byte triplets").digest(3 * 256 * 2), "<u2").reshape(3, 256) % BUCKETS


def digest_bytes(text: bytes) -> bytes:
    """One byte for the length, then two bits for each bucket."""
    data = np.frombuffer(text + bytes(OFFSETS[-1]), np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(text), SLICE):
        end = min(start + SLICE, len(text))
        first, second, third = (table[data[start + at:end + at]] for table, at in zip(HASHES, OFFSETS, strict=True))
        counts += np.bincount(first ^ second ^ third, minlength=BUCKETS)
    limits = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quartiles = (counts[:, None] > limits).sum(axis=1).reshape(-1, 4)
    return bytes([min(255, round(LENGTH_STEPS * log2(len(text) + 1)))]) + (quartiles @ [1, 4, 16, 64]).astype(np.uint8).tobytes()


@F.pandas_udf(T.StringType())
def digest(text: pd.Series) -> pd.Series:
    """The digest of a text column in hexadecimal digits. A null text has the digest of an empty one."""
    return pd.Series([digest_bytes((t or "").encode("utf-8", "replace")).hex() for t in text], dtype=object)


def _unpack(digests: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(len(digests), -1)
    return data[:, 0].astype(float), (data[:, 1:, None] >> np.array([0, 2, 4, 6], np.uint8) & 3).astype(np.int8)


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """How alike two digests are: 1 for equal ones, 0 for such as unrelated texts have; null without both.

    Texts of a few words fill few buckets, so that their digests differ little.
    """
    given = a.notna() & b.notna()
    out = pd.Series(np.nan, index=a.index)
    if given.any():
        (length_a, a_codes), (length_b, b_codes) = _unpack(a[given]), _unpack(b[given])
        difference = np.abs(a_codes - b_codes).mean(axis=(1, 2)) + LENGTH_WEIGHT * np.abs(length_a - length_b) / LENGTH_STEPS
        out[given] = 1 - np.minimum(1, difference / UNRELATED)
    return out


def fingerprint(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Add the digest of each text column: ``texts`` names the new column for each.

    All other columns stay. Equal texts have equal digests; null texts count as empty; very long texts are
    hashed slice by slice. An empty table gives an empty result.
    """
    return docs.withColumns({name: digest(F.col(f"`{column}`")) for column, name in texts.items()})
