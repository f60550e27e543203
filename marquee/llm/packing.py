"""Packing documents into training sequences along a space-filling curve.

A document's hashed word-piece counts are projected to four dimensions; its cell on a
Hilbert curve through them is its sort key, so documents with like content lie close
together. The sorted documents are cut into sequences of 4096 ids in that order.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.sources.sinks import write_table
from marquee.sources.tables import job_dir

SEQUENCE = 4096
END_ID = 2                # closes every document
BUCKETS, DIMENSIONS, BITS = 1024, 4, 15
CACHED_WORDS = 1_200_000  # per Python worker; about 200 MB
CACHED_LENGTH = 64        # bytes; longer words are encoded anew each time


class WordIds(dict):
    """Little-endian 16-bit ids of lower-case words, encoded when they are first looked up."""

    def __init__(self, definition: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.merges = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(b".,;:!?")
        if word.isalpha():                              # plain letters need no normalising or splitting
            ids = _packed([t.id for t in self.merges.tokenize(word.decode())])
        elif stem != word and stem[-1:].isalpha():      # closing punctuation is a token run of its own
            ids = self[stem] + self[word[len(stem):]]
        else:
            ids = _packed(self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids)
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) <= CACHED_LENGTH:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text``, then the closing id.

        The tokenizer never joins across white space and ignores case, so a text's ids are its
        lower-case words' ids in a row.
        """
        words = (text or "").encode("utf-8", "replace").lower().split()
        return b"".join([*map(self.__getitem__, words), _packed([END_ID])])


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}H", *ids)


@cache
def _encoder(definition: str) -> WordIds:
    return WordIds(definition)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of ``cells`` (integers below 2**bits)."""
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i, axis in enumerate(x):
            inside = (axis >> bit) & 1 == 1
            swap = np.where(inside, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(inside, low, swap)
            if i:
                axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> bit) & 1)
    return key


@cache
def _projection() -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every 16-bit id, and the direction of every bucket."""
    rng = np.random.default_rng(11)
    return rng.integers(0, BUCKETS, 1 << 16), rng.standard_normal((BUCKETS, DIMENSIONS))


def curve_keys(encoded: list[bytes]) -> np.ndarray:
    """Hilbert key of each document, from the logarithms of its hashed id counts."""
    bucket, directions = _projection()
    points = np.zeros((len(encoded), DIMENSIONS))
    for i, ids in enumerate(encoded):
        v = np.log1p(np.bincount(bucket[np.frombuffer(ids, "<u2")], minlength=BUCKETS))
        points[i] = v @ directions / np.linalg.norm(v)
    side = 1 << BITS
    return hilbert_keys(np.clip((points + 4) / 8 * side, 0, side - 1), BITS)


def token_count(spark: SparkSession, tokenizer_file: str, text: str = "text") -> Column:
    """How many ids a text fills in training sequences, its closing id included."""
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        encoder = _encoder(definition.value)
        return pa.array([len(encoder.encode(t.as_py())) // 2 for t in texts], pa.int64())

    return count(F.col(f"`{text}`"))


def tokenize(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n`` (ids), ``key`` (place on the curve) and ``ids`` (compressed) per row."""
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pack = _encoder(definition.value), zstandard.ZstdCompressor(level=1)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                b = whole.slice(at, 1000)
                ids = [encoder.encode(t.as_py()) for t in b.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [b.column("doc_id"), pa.array([len(x) // 2 for x in ids], pa.int64()),
                     pa.array(curve_keys(ids), pa.int64()),
                     pa.array([pack.compress(x) for x in ids], pa.binary())],
                    names=["doc_id", "n", "key", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n bigint, key bigint, ids binary")


PIECES = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
          "offset bigint, ids binary")


class _Cutter:
    """Cuts a stream of documents into full sequences and collects their pieces."""

    def __init__(self, first: int) -> None:
        self.sequence, self.fill = first, 0
        self.open: list[tuple] = []
        self.done: list[tuple] = []

    def add(self, doc_id: int | None, start: int, total: int, ids: bytes, size: int = SEQUENCE) -> None:
        """Append ``ids`` to sequences of ``size``; ``start`` of the document's ids come before them."""
        at = 0
        while at < len(ids):
            part = ids[at: at + 2 * (size - self.fill)]
            self.open.append((doc_id, start + at // 2, len(part) // 2, total, self.sequence, self.fill, part))
            self.fill += len(part) // 2
            at += len(part)
            if self.fill == size:
                self.done += self.open
                self.sequence, self.fill, self.open = self.sequence + 1, 0, []

    def close(self) -> None:
        """Recut the unfinished sequence at powers of two, largest first: none needs padding."""
        rest, left = self.open, self.fill
        self.open, self.fill = [], 0
        for doc_id, start, _, total, _, _, ids in rest:
            at = 0
            while at < len(ids):
                size = 1 << (left.bit_length() - 1)
                part = ids[at: at + 2 * (size - self.fill)]
                full = self.fill + len(part) // 2 == size
                self.add(doc_id, start + at // 2, total, part, size)
                at += len(part)
                left -= size if full else 0

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.done, strict=True)) or [()] * 7
        self.done = []
        ids = [np.frombuffer(x, "<u2").astype("<u4").tobytes() for x in columns[6]]
        return pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(ids, pa.binary())],
            names=[c.split()[0] for c in PIECES.split(", ")])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cutter, unpack = _Cutter(TaskContext.get().partitionId() << 32), zstandard.ZstdDecompressor()
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            b = whole.slice(at, 1000)
            for doc_id, n, ids in zip(*(b.column(c) for c in ("doc_id", "n", "ids")), strict=True):
                cutter.add(doc_id.as_py(), 0, n.as_py(), unpack.decompress(ids.as_py()))
            yield cutter.take()
    cutter.close()
    yield cutter.take()


def pack(docs: DataFrame, tokenizer_file: str, source: str) -> DataFrame:
    """One row per piece of a document, with its place in a sequence and its 32-bit ids.

    Every id of every row lies in exactly one piece; a null or empty text holds the closing id
    alone. Sequences hold 4096 ids; each range of the curve ends in a few shorter ones whose
    lengths are powers of two, so none needs padding.
    """
    folder = job_dir(docs.sparkSession, "packing", source)
    tokens = write_table(tokenize(docs, tokenizer_file), f"{folder}/tokens")
    # The id in the key splits long runs of equal documents between ranges.
    return (tokens.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
            .select("doc_id", "n", "ids").mapInArrow(_cut, PIECES))
