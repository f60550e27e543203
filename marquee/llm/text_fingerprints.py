"""Document fingerprints by locally consistent parsing.

A text is cut into phrases by deterministic coin tossing: where a phrase starts depends only
on a few symbols around it, so equal passages are cut alike wherever they stand. Phrases get
names from their content, and the names are parsed again, level upon level. A fingerprint
keeps the least hashes among the names of the levels above single words' parts, which makes
two fingerprints comparable.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, StringType

KEPT = 64                 # hashes in a fingerprint, 8 hexadecimal digits each
FIRST_LEVEL = 2           # names of lower levels are too short to tell texts apart
STEP_BYTES = 1 << 18      # texts are parsed together up to this size, to bound memory
U = np.uint64


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers (a bijection, so different names stay different)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def _toss(x: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Twice the lowest bit in which a symbol differs from the one before it, plus that bit.

    Neighbours that differ still differ afterwards, with far smaller labels.
    """
    before = np.empty_like(x)
    before[1:] = x[:-1]
    before[first] = ~x[first]
    differ = x ^ before
    lowest = differ & (~differ + differ.dtype.type(1))
    place = np.bitwise_count(lowest - differ.dtype.type(1))
    return (2 * place + ((x & lowest) != 0)).astype(np.uint8)


def _content(place: np.ndarray, names: np.ndarray) -> np.ndarray:
    """What a name at a place adds to the name of its phrase."""
    return _mix(names + place.astype(U) * U(0xD6E8FEB86659FD93))


# The same for the 256 names of bytes, at places below 64; phrases of bytes are shorter.
BYTES = _mix(np.arange(1, 257, dtype=U))
BYTE_CONTENT = _content(np.repeat(np.arange(64), 256), np.tile(BYTES, 64))


def parse_level(names: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of each document, from the names one level below (or from bytes).

    ``doc`` numbers the document of every name. Runs of one name become one symbol first, so
    neighbours differ; then a phrase starts wherever a label is larger than both neighbours.
    """
    edge = np.empty(len(names), bool)
    edge[:1] = True
    np.not_equal(doc[1:], doc[:-1], out=edge[1:])
    new = edge.copy()
    new[1:] |= names[1:] != names[:-1]
    at = np.flatnonzero(new)
    x, doc, edge = names[at], doc[at], edge[at]
    runs = np.diff(at, append=len(names))
    first = np.flatnonzero(edge)
    label = _toss(_toss(_toss(x, first), first), first)
    start = edge.copy()
    start[1:-1] |= (label[1:-1] > label[:-2]) & (label[1:-1] > label[2:]) & ~edge[2:]
    at = np.flatnonzero(start)
    place = np.arange(len(x)) - np.repeat(at, np.diff(at, append=len(x)))
    content = BYTE_CONTENT[(place << 8) | x] if x.dtype == np.uint8 else _content(place, x)
    long = np.flatnonzero(runs > 1)
    content[long] = _mix(content[long] + runs[long].astype(U) * U(0x9E3779B97F4A7C15))
    return _mix(np.add.reduceat(content, at)), doc[at]


def _fingerprints(texts: list[bytes]) -> list[str]:
    """Fingerprints of several texts, parsed as one array."""
    sizes = np.array([len(t) for t in texts])
    doc = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    if not len(doc):
        return [""] * len(texts)
    names, found, level = np.frombuffer(b"".join(texts), np.uint8), [], 0
    while True:
        names, doc = parse_level(names, doc)
        level += 1
        single = np.bincount(doc, minlength=len(texts))[doc] == 1    # parsed to the end
        use = single | (level >= FIRST_LEVEL)
        found.append((doc[use].astype(U) << U(32)) | (names[use] >> U(32)))
        names, doc = names[~single], doc[~single]
        if not len(doc):
            break
    keys = np.sort(np.concatenate(found))
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    of = (keys >> U(32)).astype(np.int64)
    keys = keys[np.arange(len(keys)) - np.searchsorted(of, of) < KEPT]
    ends = np.searchsorted(keys >> U(32), np.arange(1, len(texts)).astype(U))
    return [part.astype(">u4").tobytes().hex() for part in np.split(keys & U(0xFFFFFFFF), ends)]


@pandas_udf(StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """The fingerprint of each text; equal texts have equal ones, null and empty texts an empty one."""
    out, some, held = [], [], 0
    for t in text:
        some.append((t or "").encode("utf-8", "surrogatepass"))
        held += len(some[-1])
        if held >= STEP_BYTES:
            out += _fingerprints(some)
            some, held = [], 0
    return pd.Series(out + _fingerprints(some) if some else out, dtype=object)


def likeness_of(a: str, b: str) -> float:
    """Estimated share of phrases that two fingerprints' texts have in common, 0 to 1."""
    if a == b:
        return 1.0
    x = {a[i: i + 8] for i in range(0, len(a), 8)}
    y = {b[i: i + 8] for i in range(0, len(b), 8)}
    least = sorted(x | y)[:KEPT]
    both = sum(h in x and h in y for h in least) / len(least)
    return 2 * both / (1 + both)


@pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([likeness_of(x or "", y or "") for x, y in zip(a, b, strict=True)], dtype=float)
