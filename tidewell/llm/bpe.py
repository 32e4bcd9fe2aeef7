"""Byte-level BPE encoding and decoding by replaying the merges over a slice's distinct words.

Each task numbers the distinct words of its slice of the corpus and lays their bytes
out in one array. An inverted index from token pair to word positions then applies
every merge in rank order to all words at once, updating only the neighbours it touches.
Documents are put together from the encoded words, so nothing is shuffled.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tidewell.llm.common import WordIndex, gather, slices, texts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ENCODED = "doc_id long, n_tokens long, ids binary"
NAMES = ["doc_id", "n_tokens", "ids", "decoded"]
NONE = np.iinfo(np.int32).max


class MergeTable:
    """A rank file's tokens, and the rank of every pair of tokens that joins into another."""

    def __init__(self, rank_file: bytes) -> None:
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.size = max(self.ranks.values()) + 1
        keys, ranks = [], []
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    keys.append(left * (self.size + 1) + right)
                    ranks.append(rank)
        order = np.argsort(np.array(keys, np.int64))
        self._keys = np.append(np.array(keys, np.int64)[order], np.iinfo(np.int64).max)
        self._ranks = np.append(np.array(ranks, np.int32)[order], NONE)
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        by_rank = sorted(self.ranks.items(), key=lambda item: item[1])
        self.lengths = np.zeros(self.size, np.int64)
        self.lengths[[rank for _, rank in by_rank]] = [len(token) for token, _ in by_rank]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(token for token, _ in by_rank), np.uint8)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair, NONE where the pair is no token. The token number ``size`` joins with nothing."""
        keys = left.astype(np.int64) * (self.size + 1) + right
        at = np.searchsorted(self._keys, keys)
        return np.where(self._keys[at] == keys, self._ranks[at], NONE)


@lru_cache(maxsize=4)
def merge_table(rank_file: bytes) -> MergeTable:
    return MergeTable(rank_file)


def _first_of_runs(positions: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Of pairs that overlap (``aaaa``), the ones taken from left to right."""
    chained = np.r_[False, following[positions[:-1]] == positions[1:]]
    if not chained.any():
        return positions
    at = np.arange(len(positions))
    return positions[(at - np.maximum.accumulate(np.where(chained, 0, at))) % 2 == 0]


def replay_merges(words: list[bytes], table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words, one after another, and the number of ids of each word.

    Within a word the pair of lowest rank merges first, the leftmost of equals. A merge
    that would open a pair of lower rank in its word is therefore applied once there
    before the index is consulted again.
    """
    sizes = np.array([len(w) for w in words], np.int64)
    n = int(sizes.sum())
    word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
    token = np.append(table.of_byte[np.frombuffer(b"".join(words), np.uint8)], np.int32(table.size))
    after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
    ends = np.cumsum(sizes)[sizes > 0]
    after[ends - 1] = n
    before[ends - sizes[sizes > 0]] = n
    pair = np.append(table.pair_ranks(token[:n], token[after[:n]]), np.int32(NONE))

    index: dict[int, list[np.ndarray]] = {}
    waiting: list[int] = []

    def note(positions: np.ndarray) -> None:
        ranks = pair[positions]
        order = ranks.argsort(kind="stable")
        positions, ranks = positions[order], ranks[order]
        ends = [*((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist(), len(ranks)]
        starts = [0, *ends[:-1]]
        for rank, start, end in zip(ranks[starts].tolist(), starts, ends, strict=True):
            if rank == NONE:
                break
            if rank not in index:
                index[rank] = []
                heapq.heappush(waiting, rank)
            index[rank].append(positions[start:end])

    def leftmost(at: np.ndarray, rank: int) -> np.ndarray:
        """The merges to apply now where some words hold the pair more than once."""
        at = _first_of_runs(at, after)
        second = after[at]
        same = np.full(len(at), rank)
        left = np.where(np.isin(before[at], second), rank, token[before[at]])
        opened = np.minimum(table.pair_ranks(same, token[after[second]]), table.pair_ranks(left, same)) < rank
        first = np.r_[True, word[at[1:]] != word[at[:-1]]]
        return at[first | ~np.isin(word[at], word[at[opened]])]

    if n:
        note(np.arange(n, dtype=np.int32))
    while waiting:
        rank = heapq.heappop(waiting)
        found = index.pop(rank)
        at = found[0] if len(found) == 1 else np.concatenate(found)
        at = at[pair[at] == rank]
        if not len(at):
            continue
        at.sort()
        at = at[np.append(True, at[1:] != at[:-1])]
        rest = None
        if len(at) > 1 and (word[at[1:]] == word[at[:-1]]).any():
            at, rest = leftmost(at, rank), at
        second = after[at]
        third = after[second]
        token[at] = rank
        token[second] = -1
        pair[second] = NONE
        after[at] = third
        before[third] = at
        left = before[at]
        touched = np.concatenate((at, left))
        touched = touched[touched != n]
        token[n] = table.size
        pair[touched] = table.pair_ranks(token[touched], token[after[touched]])
        note(touched if rest is None else np.concatenate((touched, rest)))
    alive = token[:n] >= 0
    return token[:n][alive], np.bincount(word[alive], minlength=len(words))


def encode_words(words: list[str], table: MergeTable, splitter) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, start, length) of every word; each match of the split pattern is encoded by itself."""
    numbers: dict[bytes, int] = {}
    pieces, counts = [], np.empty(len(words), np.int64)
    for i, w in enumerate(words):
        found = splitter.findall(w)
        counts[i] = len(found)
        for piece in found:
            pieces.append(numbers.setdefault(piece.encode("utf-8", "replace"), len(numbers)))
    distinct = list(numbers)
    whole = np.array([table.ranks.get(piece, -1) for piece in distinct], np.int64)
    rest = np.flatnonzero(whole < 0)
    ids, lengths = replay_merges([distinct[i] for i in rest], table)
    piece_lengths = np.ones(len(distinct), np.int64)
    piece_lengths[rest] = lengths
    piece_starts = np.arange(len(distinct)) + len(ids)
    piece_starts[rest] = np.cumsum(lengths) - lengths
    flat = np.concatenate((ids, whole)).astype(np.uint32)
    pieces = np.array(pieces, np.int64)
    flat = gather(flat, piece_starts[pieces], piece_lengths[pieces])
    ends = np.concatenate(([0], np.cumsum(piece_lengths[pieces])))
    bounds = np.concatenate(([0], np.cumsum(counts)))
    return flat, ends[bounds[:-1]], np.diff(ends[bounds])


def decode_ids(ids: bytes, table: MergeTable) -> bytes:
    numbers = np.frombuffer(ids, "<u4")
    return gather(table.bytes, table.starts[numbers], table.lengths[numbers]).tobytes()


def encode(docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN, decoded: bool = False) -> DataFrame:
    """Encode every text: (doc_id, n_tokens, ids), ids as little-endian unsigned 32-bit integers.

    With ``decoded``, the bytes that the ids decode to follow, without a second pass. ``rank_file``
    is the content of a rank file (base64 token and rank per line); it travels with the task. Null and
    empty texts have no tokens. Repeated rows and null ids pass through. No special tokens are recognised
    or added. An empty table gives an empty result; a very long text is encoded whole, by its distinct words.
    """
    def run(batches):
        table, splitter = merge_table(rank_file), regex.compile(pattern)
        for ids, rows in slices(batches, 4_000_000):
            words = WordIndex()
            numbered = [words.add(text) for text in rows]
            rows.clear()
            flat, starts, lengths = encode_words(words.words(), table, splitter)
            for at in range(0, len(ids), 1000):
                out = [gather(flat, starts[w], lengths[w]).astype("<u4").tobytes() for w in numbered[at:at + 1000]]
                columns = [pa.array(ids[at:at + 1000], pa.int64()), pa.array([len(x) // 4 for x in out], pa.int64()),
                           pa.array(out, pa.binary())]
                if decoded:
                    columns.append(pa.array([decode_ids(x, table) for x in out], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, NAMES[:len(columns)])

    return texts(docs).mapInArrow(run, ENCODED + ", decoded binary" * decoded)


def decode(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for, to (doc_id, n_tokens, ids)."""
    def run(batches):
        table = merge_table(rank_file)
        for batch in batches:
            out = [decode_ids(ids.as_py() or b"", table) for ids in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], NAMES)

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(run, ENCODED + ", decoded binary")
