"""Near-duplicate documents: SimHash fingerprints matched through Golay codewords.

Two 64-bit fingerprints that differ in at most two bits agree fully in one of three
segments. The next segment then holds at most two differing bits, and the perfect binary
Golay code absorbs those: each 23-bit word is decoded to the codewords around it, and two
words at most two bits apart always share one. A key is an intact segment with a codeword
index of the next segment; fingerprints that share a key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

from marquee.llm.components import components
from marquee.sources.sinks import write_table
from marquee.sources.tables import job_dir

WORDS = 3                 # words in a shingle
MAX_BITS = 2              # fingerprints at this distance or less are linked
CROWDED = 16              # keys with more fingerprints are linked through shared neighbours
GENERATOR = 0b110001110101    # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, of the Golay code
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
SEGMENTS = ((0, 21), (21, 21), (42, 22))    # first bit and length


def text_fingerprint(text: str | None, words: int = WORDS) -> int:
    """SimHash of one text: a bit is set if more than half of the shingles' hashes set it."""
    tokens = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not tokens:
        return 0
    joined, n = b" ".join(tokens), max(1, len(tokens) - words + 1)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], 42) for s, e in
                          zip(starts, ends[-n:].tolist(), strict=True)), "<u8", n)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, n // 65_536 + 1):  # bounds the unpacked bits of a long text
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


@pandas_udf(LongType())
def fingerprint(text: pd.Series) -> pd.Series:
    return text.map(text_fingerprint).astype("int64")


def _remainder(value: int) -> int:
    while value.bit_length() > 11:
        value ^= GENERATOR << (value.bit_length() - 12)
    return value


@cache
def _decoder() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the 12 high bits, and per remainder the error patterns to undo.

    A word at most two bits from its codeword has that pattern alone; a word three bits away
    also has the five patterns that lead to codewords four bits away. Missing ones repeat the first.
    """
    high = np.array([_remainder(i << 11) for i in range(4096)])
    errors: dict[int, list[int]] = {}
    for weight in range(5):
        for bits in combinations(range(23), weight):
            word = sum(1 << b for b in bits)
            own = errors.setdefault(_remainder(word), [])
            if weight < 4 or own[0].bit_count() == 3:
                own.append(word)
    table = np.array([(errors[s] + [errors[s][0]] * 5)[:6] for s in range(2048)])
    return high, table


def codewords(words: np.ndarray) -> np.ndarray:
    """Six 12-bit codeword indices for each 23-bit word; fewer distinct ones repeat."""
    high, table = _decoder()
    return (words[:, None] ^ table[high[words >> 11] ^ (words & 2047)]) >> 11


def _keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for df in batches:
        bits = df["fp"].to_numpy().view("u8")
        parts = [((bits >> np.uint64(at)) & np.uint64((1 << n) - 1)).astype(np.int64)
                 for at, n in SEGMENTS]
        for i in range(3):
            near = codewords(parts[(i + 1) % 3])
            once = np.ones(near.shape, bool)
            once[:, 1:] = near[:, 1:] != near[:, :1]
            key = (i << 34) | (parts[i][:, None] << 12) | near
            yield pd.DataFrame({"key": key[once], "fp": np.repeat(df["fp"].to_numpy(), once.sum(axis=1))})


def links(prints: DataFrame, folder: str) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``fp`` at most two bits apart.

    Keys shared by few fingerprints are joined and verified pair by pair. For crowded keys
    that would grow with the square of the group, so their fingerprints are linked exactly
    through shared neighbours instead: two of them are at most two bits apart only if flipping
    one bit (or none) of each gives the same number, and at most 65 can meet at one number.
    """
    keys = write_table(prints.select("fp").mapInPandas(_keys, "key bigint, fp bigint"), f"{folder}/keys")
    sizes = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    small = keys.join(sizes.where(F.col("n") <= CROWDED), "key").select("key", "fp")
    pairs = small.select("key", F.col("fp").alias("a")).join(
        small.select("key", F.col("fp").alias("b")), "key").where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))
    crowded = keys.join(sizes.where(F.col("n") > CROWDED), "key", "left_semi").select("fp").distinct()
    flips = F.array(F.lit(0).cast("bigint"), *(F.lit(1 << i if i < 63 else -1 << 63).cast("bigint")
                                               for i in range(64)))
    met = crowded.select("fp", F.explode(F.transform(flips, lambda x: x.bitwiseXOR(F.col("fp"))))
                         .alias("at")).groupBy("at").agg(F.collect_list("fp").alias("all"))
    stars = met.where(F.size("all") > 1).select(F.array_min("all").alias("a"), F.explode("all").alias("b"))
    return pairs.select("a", "b").unionByName(stars.where("a <> b")).distinct()


def group(docs: DataFrame, source: str) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fp`` and ``component_id`` for every row of ``docs``.

    The component is the least id that linked fingerprints reach; rows without an id never
    give one (null if no row has any). A null text counts as empty, and all texts without
    words are linked. Texts themselves are never shuffled.
    """
    folder = job_dir(docs.sparkSession, "near-duplicates", source)
    rows = write_table(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                                   fingerprint("text").alias("fp")), f"{folder}/rows")
    prints = write_table(rows.groupBy("fp").agg(F.min("doc_id").alias("id")), f"{folder}/prints")
    roots = components(links(prints, folder), f"{folder}/roots")
    placed = prints.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "id", F.coalesce("root", "fp").alias("root"))
    least = placed.groupBy("root").agg(F.min("id").alias("component_id"))
    return rows.join(placed.join(least, "root").select("fp", "component_id"), "fp")


def keep_one(docs: DataFrame, source: str) -> DataFrame:
    """One document of each group, its columns unchanged: the one with the least id.

    A row without an id stays only if its whole group has none. Of equal ids the least text
    hash stays, of repeated rows the first.
    """
    key = F.coalesce(F.col("doc_id"), F.lit((1 << 63) - 1)).alias("key")
    # Groups without any id are told apart by fingerprint.
    chosen = (group(docs, source).select(key, "text_hash", F.coalesce("component_id", "fp").alias("c"),
                                         F.col("component_id").isNull().alias("no_id"))
              .groupBy("no_id", "c").agg(F.min(F.struct("key", "text_hash")).alias("k")).select("k.*")
              .distinct())
    rows = docs.select(F.struct("*").alias("row"), key, F.xxhash64("text").alias("text_hash"))
    first = F.row_number().over(Window.partitionBy("key", "text_hash").orderBy("key"))
    return (rows.join(chosen, ["key", "text_hash"], "left_semi")
            .withColumn("n", first).where("n = 1").select("row.*"))


def as_hex(fp: Column) -> Column:
    return F.lower(F.lpad(F.hex(fp), 16, "0"))
