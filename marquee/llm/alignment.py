"""Alignment of two tokenizers over the same texts, by the bytes that their tokens cover.

Each tokenizer's tokens end at a rising list of byte positions. The shorter list drives a galloping
search into the longer one: positions in both cut the text into groups, and the ranks found for
neighbouring positions bound the tokens that overlap. How many documents link two ids is counted
over the whole corpus, then sent back to blocks of documents, each with the pairs that it holds.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from marquee.sources.sinks import write_table
from marquee.sources.tables import job_dir

# Neither tokenizer joins what stands before a space or line break to it, so these parts of a text
# can be encoded one by one, and repeated ones looked up.
PART = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
SPLIT = (r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")   # of byte-level vocabularies
CACHED_PARTS = 600_000    # per Python worker
CACHED_LENGTH = 64
BATCH_BYTES = 4_000_000   # texts that are aligned together
BLOCK_LINKS = 4_000_000   # distinct links, over all documents, that a block holds on average


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, with its byte.

    Printable Latin-1 characters stand for themselves, the other bytes for those from 256 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoders:
    """Both tokenizers, their tokens' bytes, and the ids of text parts seen before.

    The byte-level vocabulary is a tokenizer definition whose ids follow the order of its merges;
    special tokens are left out, so their strings in a text are plain text.
    """

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        definition, letters = json.loads(byte_level), byte_letters()
        special = {t["content"] for t in definition["added_tokens"]}
        ranks = {bytes(letters[c] for c in name): i for name, i in definition["model"]["vocab"].items()
                 if name not in special}
        self.a = Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = {i: x for x, i in ranks.items()}
        self.b_bytes = {i: self._piece(i) for i in range(self.b.get_piece_size())}
        self.sizes = [np.array([len(table.get(i, b"")) for i in range(max(table) + 1)])
                      for table in (self.a_bytes, self.b_bytes)]
        self.seen: dict[str, tuple[bytes, bytes] | None] = {}

    def _piece(self, i: int) -> bytes:
        name = self.b.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()

    def _checked(self, text: str, a: list[int], b: list[int]) -> tuple[bytes, bytes] | None:
        """Both lists as little-endian 16-bit ids, or None if their bytes are not the text's."""
        raw = text.encode()
        if b"".join([self.a_bytes[i] for i in a]) != raw or b"".join([self.b_bytes[i] for i in b]) != raw:
            return None
        return struct.pack(f"<{len(a)}H", *a), struct.pack(f"<{len(b)}H", *b)

    def _learn(self, parts: set[str]) -> None:
        """Encode parts that were not seen before; each starts with a space or a line break."""
        new = [p for p in parts if p not in self.seen]
        if len(self.seen) + len(new) > CACHED_PARTS:
            self.seen, new = {}, list(parts)
        # The piece vocabulary puts a space first: it replaces that of the part, or goes again.
        pieces = self.b.encode([p.removeprefix(" ") for p in new], num_threads=1)
        for p, b in zip(new, pieces, strict=True):
            self.seen[p] = self._checked(p, self.a.encode_ordinary(p), b if p[0] == " " else b[1:])

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        """16-bit ids of a space and each text; none if it is empty or a tokenizer changes its bytes."""
        split = [PART.findall(" " + t) if t else [] for t in texts]
        self._learn({p for parts in split for p in parts if len(p) <= CACHED_LENGTH})
        out = []
        for text, parts in zip(texts, split, strict=True):
            found = [self.seen.get(p) for p in parts]
            if None in found:       # a long part, or one whose bytes change: the whole text decides
                found = [self._checked(" " + text, self.a.encode_ordinary(" " + text), self.b.encode(text)) or (b"", b"")]
            out.append((b"".join([f[0] for f in found]), b"".join([f[1] for f in found])))
        return out


@cache
def _encoders(byte_level: str, pieces: bytes) -> Encoders:
    return Encoders(byte_level, pieces)


def gallop(short: np.ndarray, long: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For every value of ``short``, the rank of the first value of ``long`` that is not smaller.

    Both lists rise and end with the same value. From a guessed rank ``start``, each search doubles
    its steps until it has passed the value, then halves the last one. All values advance together.
    """
    last, low = len(long) - 1, start.copy()
    back, step = np.flatnonzero(long[low] >= short), 1
    while len(back):            # started too far along
        low[back] = np.maximum(low[back] - step, -1)
        back = back[(low[back] >= 0) & (long[low[back]] >= short[back])]
        step *= 2
    high, ahead, step = np.minimum(low + 1, last), np.arange(len(short)), 1
    while len(ahead := ahead[long[high[ahead]] < short[ahead]]):
        low[ahead] = high[ahead]
        step *= 2
        high[ahead] = np.minimum(high[ahead] + step, last)
    while len(wide := np.flatnonzero(high - low > 1)):
        middle = (low[wide] + high[wide]) // 2
        less = long[middle] < short[wide]
        low[wide[less]], high[wide[~less]] = middle[less], middle[~less]
    return high


def align(ends: list[np.ndarray], sizes: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Groups and links of two rising lists of token ends over the same bytes.

    ``sizes`` has a row for each text laid end to end, with its number of tokens in both lists.
    Returns the ranks, in each list, of the ends that both share, and the ranks of both tokens of
    every overlapping pair, in order.
    """
    order = [1, 0] if len(ends[0]) > len(ends[1]) else [0, 1]
    (short, long), (n, m) = (ends[i] for i in order), sizes.T[order]
    # A token is looked for as far along in the other list as it stands in its own text.
    place = np.arange(len(short)) - np.repeat(np.cumsum(n) - n, n)
    rank = gallop(short, long, np.repeat(np.cumsum(m) - m, n) + place * np.repeat(m, n) // np.repeat(n, n))
    shared = long[rank] == short
    # A token overlaps the other list's tokens from where the one before it ended.
    first = np.concatenate([[0], rank + shared])[:-1]
    links = rank - first + 1
    left = np.repeat(np.arange(len(short)), links)
    right = np.arange(len(left)) + np.repeat(first - np.cumsum(links) + links, links)
    cuts = np.flatnonzero(shared)
    return [(cuts, rank[cuts])[i] for i in order], [(left, right)[i] for i in order]


@cache
def _labels() -> list[bytes]:
    """Every 16-bit id in decimal before a comma, then before a bar, then before a semicolon."""
    return [b"%d%c" % (i, mark) for mark in b",|;" for i in range(1 << 16)]


def group_labels(ids: list[np.ndarray], cuts: list[np.ndarray]) -> list[bytes]:
    """The labels of all tokens, group by group: ``a1,a2|b1;a3|b2,b3;``."""
    sizes = [np.diff(c, prepend=-1) for c in cuts]
    before = [np.cumsum(sizes[1]) - sizes[1], np.cumsum(sizes[0])]
    codes = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    for x, cut, size, other, mark in zip(ids, cuts, sizes, before, (1, 2), strict=True):
        at = np.arange(len(x)) + np.repeat(other, size)
        codes[at] = x
        codes[at[cut]] += mark << 16
    return list(map(_labels().__getitem__, codes.tolist()))


def align_batch(encoders: Encoders, texts: list[str | None]) -> Iterator[tuple]:
    """The columns of :func:`align_texts` for each of ``texts``."""
    encoded, packer = encoders.encode(texts), zstandard.ZstdCompressor(level=1)
    sizes = np.array([(len(a) // 2, len(b) // 2) for a, b in encoded])
    ids = [np.frombuffer(b"".join([e[i] for e in encoded]), "<u2") for i in (0, 1)]
    cuts, links = align([np.cumsum(n[x]) for n, x in zip(encoders.sizes, ids, strict=True)], sizes)
    labels, pairs = group_labels(ids, cuts), (ids[0][links[0]].astype("<u4") << 16) | ids[1][links[1]]
    ends = np.cumsum(sizes, axis=0)
    groups_at, links_at = np.searchsorted(cuts[0], ends[:, 0]), np.searchsorted(links[0], ends[:, 0])
    label = group = link = 0
    for (n_a, n_b), to_label, to_group, to_link in zip(
            sizes.tolist(), ends.sum(axis=1).tolist(), groups_at.tolist(), links_at.tolist(), strict=True):
        own, times = np.unique(pairs[link:to_link], return_counts=True)
        text = b"".join(labels[label:to_label])[:-1]
        yield (n_a, n_b, to_group - group, to_link - link, hashlib.sha256(text).hexdigest() if text else "",
               len(own), packer.compress(own.tobytes() + times.astype("<u4").tobytes()))
        label, group, link = to_label, to_group, to_link


COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def align_texts(docs: DataFrame, byte_level_file: str, pieces_file: str) -> DataFrame:
    """``doc_id``, ``COUNTS``, ``groups_sha256``, ``n_pairs`` and ``links`` for every row of ``docs``.

    ``links`` is compressed: the distinct pairs of ids that overlap, as 32-bit numbers with the
    first tokenizer's id above, then how often each does. The driver reads the vocabulary files.
    """
    sc = docs.sparkSession.sparkContext
    files = sc.broadcast((Path(byte_level_file).read_text("utf-8"), Path(pieces_file).read_bytes()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = _encoders(*files.value)
        for whole in batches:
            size = pc.fill_null(pc.binary_length(whole.column("text")), 0).to_numpy(zero_copy_only=False)
            batch = np.cumsum(size, dtype="i8") // BATCH_BYTES
            for at, end in pairwise([0, *(np.flatnonzero(np.diff(batch)) + 1), whole.num_rows]):
                part = whole.slice(at, end - at)
                columns = zip(*align_batch(encoders, part.column("text").to_pylist()), strict=True)
                if part.num_rows:
                    yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(
                        pa.array(c, kind) for c, kind in zip(columns, TYPES, strict=True))], names=NAMES)

    return docs.select("doc_id", "text").mapInArrow(run, (
        "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
        "n_pairs bigint, links binary"))


NAMES = ["doc_id", *COUNTS, "groups_sha256", "n_pairs", "links"]
TYPES = [pa.int64()] * 4 + [pa.string(), pa.int64(), pa.binary()]


def _unpack(links: bytes, n: int) -> np.ndarray:
    """Pairs and their numbers of occurrences, as two rows."""
    raw = zstandard.ZstdDecompressor().decompress(links) if n else b""
    return np.frombuffer(raw, "<u4").reshape(2, n).astype(np.int64)


def _block_pairs(blocks: pd.DataFrame) -> pd.DataFrame:
    """How many documents of one block link each pair."""
    found = [_unpack(x, n)[0] for x, n in zip(blocks["links"], blocks["n_pairs"], strict=True)]
    pairs, n = np.unique(np.concatenate(found), return_counts=True)
    return pd.DataFrame({"block": blocks["block"].iloc[0], "pair": pairs, "n": n})


def _weigh(docs: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """Corpus-wide counts of the links of one block's documents."""
    known = known.sort_values("pair_")
    pairs, count, best = (known[c].to_numpy() for c in ("pair_", "count", "best"))
    out = docs.drop(columns=["block", "links", "n_pairs"])
    sums = []
    for links, n in zip(docs["links"], docs["n_pairs"], strict=True):
        mine, times = _unpack(links, n)
        at = np.searchsorted(pairs, mine)
        sums.append((int(times[best[at]].sum()), int((times * count[at]).sum())) if n else (0, 0))
    return out.assign(**{c: [s[i] for s in sums] for i, c in enumerate(("n_best", "count_sum"))})


def align_corpus(docs: DataFrame, byte_level_file: str, pieces_file: str, source: str) -> DataFrame:
    """Every document's alignment, weighed by how many documents link the same ids.

    Adds to :func:`align_texts`, without the packed links: ``n_best``, the links whose pair is the
    most common one of its first id in the corpus (ties included), and ``count_sum``, the sum of
    the counts over all links. Every row is a document. One without text, or whose bytes a
    tokenizer changes, has zeros and an empty hash.
    """
    folder = job_dir(docs.sparkSession, "alignment", source)
    rows = write_table(align_texts(docs, byte_level_file, pieces_file), f"{folder}/rows")
    n_blocks = 1 + (rows.agg(F.sum("n_pairs")).first()[0] or 0) // BLOCK_LINKS
    # The hash covers the text too, so repeated ids don't crowd one block.
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "groups_sha256"), F.lit(n_blocks)))
    in_block = write_table(rows.select("block", "n_pairs", "links").where("n_pairs > 0").groupBy("block").applyInPandas(
        _block_pairs, "block bigint, pair bigint, n bigint"), f"{folder}/pairs")
    counts = in_block.groupBy("pair").agg(F.sum("n").alias("count"))
    a = F.shiftright("pair", 16)
    best = counts.groupBy(a.alias("a")).agg(F.max("count").alias("most"))   # one row for each id
    known = counts.join(F.broadcast(best), a == F.col("a")).select(
        "pair", "count", (F.col("count") == F.col("most")).alias("best"))
    sent = in_block.select("block", "pair").join(known, "pair").select(
        F.col("block").alias("block_"), F.col("pair").alias("pair_"), "count", "best")
    return (rows.groupBy("block").cogroup(sent.groupBy("block_")).applyInPandas(
        _weigh, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
        "n_best bigint, count_sum bigint"))
