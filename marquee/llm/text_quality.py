"""Quality scores: a regularised quadratic discriminant over statistics of whole texts.

Each class of labelled documents gets a mean and a covariance of the transformed statistics. The
covariances are shrunk toward the common one, their Cholesky factors kept, and a document's score
comes from the difference of its Mahalanobis log-densities under the two classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHRINK = 0.3              # weight of the common covariance in that of each class
FLOOR = 0.02              # variance added to every statistic, so that constant ones stay usable
ACCEPT_AT = 0.3

CAPITALS = bytes(range(65, 91))
DIGITS = b"0123456789"
SYMBOLS = b"#*$%&<>{}[]~^=\\_@/+"
CLOSING = b".!?"
STATISTICS = ("words", "word length", "distinct words", "repeated words", "symbols", "bars", "calls",
              "capitals", "digits", "sentence ends", "commas", "repeated lines", "line length")


def text_statistics(text: str | None) -> list[float]:
    """``STATISTICS`` of one text, as logarithms; a null text counts as empty."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x and not x.isspace()]
    n, size = max(1, len(words)), max(1, sum(map(len, words)))

    def rate(characters: bytes, of: int = n) -> float:
        return (len(raw) - len(raw.translate(None, characters))) / of

    shares = (len(set(words)) / n, sum(map(eq, words, words[1:])) / n, rate(SYMBOLS), rate(b"|"), rate(b"!?"),
              rate(CAPITALS, size), rate(DIGITS, size), rate(CLOSING), rate(b",;:"),
              1 - len(set(lines)) / max(1, len(lines)))
    return [np.log1p(len(words)), np.log(size / n), *np.log1p(20 * np.array(shares)),
            np.log1p(n / max(1, len(lines)))]


def statistics(text: str = "text") -> Column:
    """The statistics of a text column, one array a row."""
    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([text_statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return measure(F.col(f"`{text}`"))


@dataclass
class Discriminant:
    """Means and inverse Cholesky factors of both classes; without two classes a constant score."""

    prior: float
    means: np.ndarray | None = None
    factors: np.ndarray | None = None

    def log_odds(self, v: np.ndarray) -> np.ndarray:
        """Logarithm of how much likelier class 1 is than class 0, for each row of ``v``."""
        density = [np.log(np.diag(f)).sum() - (((v - m) @ f.T) ** 2).sum(axis=1) / 2
                   for m, f in zip(self.means, self.factors, strict=True)]
        return density[1] - density[0] + np.log(self.prior / (1 - self.prior))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count, sums and sums of products of each class in a task, as numbered values."""
    sums = {}
    for b in batches:
        v = np.array(b.column("v").to_pylist()).reshape(b.num_rows, len(STATISTICS))
        v = np.hstack([np.ones((len(v), 1)), v])
        label = b.column("label").to_numpy()
        for k in np.unique(label):
            sums[k] = sums.get(k, 0) + v[label == k].T @ v[label == k]
    for k, s in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array(np.full(s.size, k, "i4")), pa.array(np.arange(s.size, dtype="i4")),
                                          pa.array(s.ravel())], names=["label", "place", "value"])


def fit(measured: DataFrame, labels: DataFrame, shrink: float = SHRINK) -> Discriminant:
    """Fit on every row of ``measured`` (``doc_id``, ``v``) with a label in ``labels`` (``doc_id``, ``label``).

    Null ids and labels are left out; documents with equal statistics and labels count once, so
    that copies do not outweigh the rest. Only the classes' sums reach the driver.
    """
    rows = (measured.join(labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int")), "doc_id")
            .select("label", "v").distinct())
    found = (rows.mapInArrow(_moments, "label int, place int, value double").groupBy("label", "place")
             .agg(F.sum("value").alias("value")).collect())
    d = len(STATISTICS) + 1
    sums = {k: np.zeros(d * d) for k in {r.label for r in found}}
    for r in found:
        sums[r.label][r.place] = r.value
    if set(sums) != {0, 1}:
        return Discriminant(float(next(iter(sums), 0.5)))
    n = np.array([sums[k][0] for k in (0, 1)])
    means = np.array([sums[k][1:d] for k in (0, 1)]) / n[:, None]
    scatter = np.array([sums[k].reshape(d, d)[1:, 1:] for k in (0, 1)]) - n[:, None, None] * np.einsum(
        "ki,kj->kij", means, means)
    common = scatter.sum(axis=0) / n.sum()
    spread = (1 - shrink) * scatter / n[:, None, None] + shrink * common + FLOOR * np.eye(d - 1)
    return Discriminant(n[1] / n.sum(), means, np.linalg.inv(np.linalg.cholesky(spread)))


def score(measured: DataFrame, model: Discriminant, v: str = "v") -> DataFrame:
    """``measured`` with ``score``, 0 to 1 and higher for better texts.

    The log-odds are far larger than the evidence, since statistics depend on each other; their
    logarithm keeps the order and leaves very good and very bad texts apart.
    """
    if model.means is None:
        return measured.withColumn("score", F.lit(model.prior))

    @F.arrow_udf("double")
    def judge(rows: pa.Array) -> pa.Array:
        z = model.log_odds(np.array(rows.to_pylist()).reshape(len(rows), len(STATISTICS)))
        return pa.array(1 / (1 + np.exp(-np.sign(z) * np.log1p(np.abs(z)))))

    return measured.withColumn("score", judge(F.col(v)))
