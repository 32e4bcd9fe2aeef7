"""Helpers shared by the corpus operators: document columns, stages, ragged arrays, distinct words."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.session import work_dir
from tidewell.sources.tables import load_stage, save_stage

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_CLASS = r"[\x20\x09-\x0D]"
SPACES = " \t\n\x0b\x0c\r"


def texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text) of a document table; a null text is an empty one, other columns are left out."""
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts lineage so that nothing is computed twice and a lost executor costs no
    recomputation; the planner also learns the table's true size.
    """
    path = work_dir(spark, name)
    save_stage(df, path)
    return load_stage(spark, path)


FILTER_BITS = 1 << 27


class KeyFilter:
    """Tells keys that may be in a table's column from keys that are not.

    One bit for each remainder of the key: 16 MB however large the table is. A key that is in
    the table always passes, so the filter only spares a join rows without a partner.
    """

    def __init__(self, keys: DataFrame, column: str) -> None:
        slot = F.col(column).bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
        rows = keys.where(F.col(column).isNotNull()).groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        bits = np.zeros(FILTER_BITS // 8, np.uint8)
        for row in rows.toLocalIterator():
            part = np.frombuffer(row["bits"], np.uint8)
            bits[(row["part"] - 1) * len(part):row["part"] * len(part)] = part
        self._packed = zlib.compress(bits.tobytes(), 1)

    def test(self):
        """A function that tells for an array of keys which of them pass."""
        bits = np.frombuffer(zlib.decompress(self._packed), np.uint8)

        def passes(keys: np.ndarray) -> np.ndarray:
            slots = keys & (FILTER_BITS - 1)
            return (bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1
        return passes


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``flat[start:start + length]`` over all given ranges."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return flat[:0]
    return flat[np.arange(ends[-1]) - np.repeat(ends - lengths - starts, lengths)]


_ODD_SPACES = re.compile(r"^\s|\s\s|\s$")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


class WordIndex:
    """Numbers the distinct words of a slice of the corpus.

    A text is cut before every single space that stands between two visible
    characters. Byte-level tokenizers never build a token across such a cut, so
    the tokens of a text are those of its words in order. ``words()`` gives each
    distinct word with its leading space.
    """

    def __init__(self) -> None:
        self._ids: defaultdict = defaultdict()
        self._ids.default_factory = self._ids.__len__

    def add(self, text: str) -> np.ndarray:
        """The numbers of the text's words, in order."""
        if not text:
            return np.empty(0, np.int32)
        parts = _SINGLE_SPACE.split(text) if _ODD_SPACES.search(text) else text.split(" ")
        parts[0] = (parts[0],)  # the first word has no leading space
        return np.fromiter(map(self._ids.__getitem__, parts), np.int32, len(parts))

    def words(self) -> list[str]:
        return [w[0] if isinstance(w, tuple) else " " + w for w in self._ids]


def slices(batches, max_chars: int = 8_000_000):
    """Group the (doc_id, text) rows of Arrow batches into lists of about ``max_chars`` characters."""
    ids, rows, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text = text.as_py()
            ids.append(doc_id)
            rows.append(text)
            size += len(text)
            if size >= max_chars:
                yield ids, rows
                ids, rows, size = [], [], 0
    if ids:
        yield ids, rows
