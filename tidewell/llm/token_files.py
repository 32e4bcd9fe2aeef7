"""Token-id files with fixed-width bit packing.

A shard holds the ids of consecutive documents, each id in the fewest bits that the
vocabulary needs. Layout: packed blocks, then the footer arrays (block offsets, document
ids, document ends; little-endian 64-bit integers), then a fixed trailer. Every block
holds the same number of ids and starts on a whole byte, so NumPy unpacks any range
after reading only the blocks it touches.
"""

from __future__ import annotations

import struct
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.llm.common import WordIndex, gather, slices, stage, texts

TRAILER = struct.Struct("<4sIIQQQQ")  # magic, bits, ids in a block, ids, blocks, documents, footer offset
MAGIC = b"TIDS"
NO_ID = np.iinfo(np.int64).min  # stands for a null document id


def bits_for(vocab_size: int) -> int:
    return max(1, int(vocab_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive ``bits``-wide big-endian numbers, padded to whole bytes."""
    rows = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(rows[:, 32 - bits:]).tobytes()


def unpack(data: bytes, count: int, bits: int) -> np.ndarray:
    rows = np.zeros((count, 32), np.uint8)
    rows[:, 32 - bits:] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits).reshape(count, bits)
    return np.packbits(rows, axis=1).view(">u4").ravel().astype(np.uint32)


def filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a URI such as ``hdfs://...``, ``s3://...`` or ``file:/...``, and the path in it."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[5:]
    if path.startswith("s3a://"):  # Spark's name for the same store
        path = "s3://" + path[6:]
    return pyarrow.fs.FileSystem.from_uri(path)


class ShardWriter:
    """Streams ids into a shard; keeps at most one unfinished block in memory."""

    def __init__(self, out, bits: int, block_ids: int) -> None:
        self._out, self.bits, self.block_ids = out, bits, block_ids
        self._rest = np.empty(0, np.uint32)
        self._at, self._blocks, self._doc_ids, self._lengths = 0, [], [], []

    def _write(self, ids: np.ndarray) -> None:
        self._blocks.append(self._at)
        data = pack(ids, self.bits)
        self._out.write(data)
        self._at += len(data)

    def add(self, doc_ids: list, lengths: np.ndarray, ids: np.ndarray) -> None:
        if len(ids) and int(ids.max()) >> self.bits:
            raise ValueError(f"id {ids.max()} needs more than {self.bits} bits")
        self._doc_ids.append(np.array([NO_ID if x is None else x for x in doc_ids], np.int64))
        self._lengths.append(lengths)
        ids = np.concatenate((self._rest, ids))
        whole = len(ids) - len(ids) % self.block_ids
        for at in range(0, whole, self.block_ids):
            self._write(ids[at:at + self.block_ids])
        self._rest = ids[whole:]

    def close(self) -> int:
        """Write the last block and the footer; returns the number of ids."""
        if len(self._rest):
            self._write(self._rest)
        ends = np.cumsum(np.concatenate(self._lengths)) if self._lengths else np.empty(0, np.int64)
        doc_ids = np.concatenate(self._doc_ids) if self._doc_ids else ends
        for part in (np.array(self._blocks, np.int64), doc_ids, ends):
            self._out.write(part.astype("<i8").tobytes())
        count = int(ends[-1]) if len(ends) else 0
        self._out.write(TRAILER.pack(MAGIC, self.bits, self.block_ids, count, len(self._blocks), len(ends), self._at))
        self._out.close()
        return count


class ShardReader:
    """Random access to the ids of one shard."""

    def __init__(self, path: str) -> None:
        system, inner = filesystem(path)
        self._file = system.open_input_file(inner)
        size = self._file.size()
        magic, self.bits, self.block_ids, self.count, blocks, docs, footer = TRAILER.unpack(
            self._file.read_at(TRAILER.size, size - TRAILER.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        arrays = np.frombuffer(self._file.read_at(8 * (blocks + 2 * docs), footer), "<i8")
        self.doc_ids, self.ends = arrays[blocks:blocks + docs], arrays[blocks + docs:]
        self._offsets = np.append(arrays[:blocks], footer)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the shard, from the blocks that hold them."""
        if start >= stop:
            return np.empty(0, np.uint32)
        first, last = start // self.block_ids, (stop - 1) // self.block_ids
        out = []
        for block in range(first, last + 1):
            at, end = int(self._offsets[block]), int(self._offsets[block + 1])
            count = min(self.block_ids, self.count - block * self.block_ids)
            out.append(unpack(self._file.read_at(end - at, at), count, self.bits))
        at = first * self.block_ids
        return np.concatenate(out)[start - at:stop - at]


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    """The tokenizer and the number of text bytes that each id stands for."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    vocab = tokenizer.get_vocab(with_added_tokens=False)  # spelt with one character for each byte
    lengths = np.zeros(tokenizer.get_vocab_size(), np.int64)
    lengths[list(vocab.values())] = [len(token) for token in vocab]
    for number, token in tokenizer.get_added_tokens_decoder().items():
        lengths[number] = len(token.content.encode())
    return tokenizer, lengths


def encode_words(words: list[str], tokenizer, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words, one after another, and the number of ids of each.

    Words with a leading space are encoded joined, many in a call; as ids stand for whole
    bytes, the byte lengths tell where each word ends. Other words are encoded one by one.
    """
    joins = np.array([w[:1] == " " and w[1:2] != " " for w in words], bool)
    # a new text begins at every 2000th word and wherever the next word cannot follow
    begins = np.flatnonzero(~joins | (np.arange(len(words)) % 2000 == 0)).tolist()
    joined = ["".join(words[a:b]) for a, b in zip(begins, [*begins[1:], len(words)], strict=True)]
    found = [np.array(x.ids, np.uint32) for x in tokenizer.encode_batch(joined, add_special_tokens=False)]
    ids = np.concatenate(found) if found else np.empty(0, np.uint32)
    ends = np.cumsum([len(w.encode("utf-8", "replace")) for w in words])
    at = np.searchsorted(np.cumsum(lengths[ids]), ends, "right")
    return ids, np.diff(at, prepend=0)


KEPT_WORDS = 250_000


@lru_cache(maxsize=2)
def _kept_words(definition: str) -> dict[str, bytes]:
    """Ids of words that occurred more than once in a slice; a worker keeps them for its next slices."""
    return {}


def encode_distinct(words: list[str], counts: np.ndarray, definition: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, start, length) of every word, of which only those are encoded that this worker has not kept."""
    kept = _kept_words(definition)
    known = np.array([w in kept for w in words], bool)
    fresh = np.flatnonzero(~known)
    ids, sizes = encode_words([words[i] for i in fresh], *_tokenizer(definition))
    old = [kept[words[i]] for i in np.flatnonzero(known)]
    lengths = np.zeros(len(words), np.int64)
    lengths[fresh], lengths[known] = sizes, [len(x) // 4 for x in old]
    starts = np.zeros(len(words), np.int64)
    starts[fresh] = np.cumsum(sizes) - sizes
    starts[known] = len(ids) + np.cumsum(lengths[known]) - lengths[known]
    for i in fresh[counts[fresh] > 1][:KEPT_WORDS - len(kept)].tolist():
        kept[words[i]] = ids[starts[i]:starts[i] + lengths[i]].tobytes()
    return np.concatenate((ids, np.frombuffer(b"".join(old), np.uint32))), starts, lengths


def write_shards(docs: DataFrame, definition: str, folder: str, end_id: int | None = 0,
                 block_ids: int = 65_536) -> DataFrame:
    """Encode all texts with a ``tokenizers`` definition and write them in ascending doc_id order.

    ``definition`` is the tokenizer's JSON (byte-level, so that words encode one by one);
    ``end_id`` follows every document. Null texts are empty, null doc_ids come first,
    repeated rows are written as often as they occur. Returns the manifest (shard, path,
    first_id, n_ids), itself stored in the shared folder. File names are unique to a task
    attempt and only the manifest makes a file count, so retried tasks do no harm.
    """
    def run(batches):
        tokenizer, _ = _tokenizer(definition)
        bits = bits_for(tokenizer.get_vocab_size())
        shard = TaskContext.get().partitionId()
        path, writer = f"{folder}/shard-{shard:06d}-{uuid.uuid4().hex}.ids", None
        for doc_ids, rows in slices(batches, 10_000_000):
            if writer is None:
                system, inner = filesystem(path)
                system.create_dir(inner.rpartition("/")[0], recursive=True)
                writer = ShardWriter(system.open_output_stream(inner), bits, block_ids)
            words = WordIndex()
            numbered = [words.add(text) for text in rows]
            rows.clear()
            distinct = words.words()
            counts = np.bincount(np.concatenate(numbered), minlength=len(distinct))
            flat, starts, lengths = encode_distinct(distinct, counts, definition)
            lengths, starts = np.append(lengths, 0 if end_id is None else 1), np.append(starts, len(flat))
            flat = np.append(flat, np.uint32(end_id or 0))
            for at in range(0, len(numbered), 500):
                some = [np.append(w, len(distinct)) for w in numbered[at:at + 500]]
                writer.add(doc_ids[at:at + 500], np.array([lengths[w].sum() for w in some], np.int64),
                           gather(flat, starts[w := np.concatenate(some)], lengths[w]))
        if writer is not None:
            yield pa.RecordBatch.from_pydict({"shard": [shard], "path": [path], "n_ids": [writer.close()]})

    ordered = texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = stage(docs.sparkSession, ordered.mapInArrow(run, "shard long, path string, n_ids long"), "token_files")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("first_id", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_shards(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Every document of the shards: (doc_id, start, n_tokens, ids).

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    def run(batches):
        for batch in batches:
            for path, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                shard = ShardReader(path)
                starts = np.concatenate(([0], shard.ends[:-1])) if len(shard.ends) else shard.ends
                at = 0
                while at < len(starts):
                    stop = max(at + 1, int(np.searchsorted(shard.ends, starts[at] + 2_000_000, "right")))
                    ids = shard.read(int(starts[at]), int(shard.ends[stop - 1])).astype("<u4")
                    cuts = starts[at:stop] - starts[at]
                    counts = shard.ends[at:stop] - starts[at:stop]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(shard.doc_ids[at:stop], mask=shard.doc_ids[at:stop] == NO_ID),
                        "start": pa.array(first + starts[at:stop]), "n_tokens": pa.array(counts),
                        "ids": pa.array([ids[a:a + n].tobytes() for a, n in zip(cuts, counts, strict=True)],
                                        pa.binary())})
                    at = stop

    shards = manifest.select("path", "first_id").repartition(max(1, manifest.count()))
    return shards.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
