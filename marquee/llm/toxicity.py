"""Toxicity scores: gradient-boosted trees over dense text features, with isotonic calibration.

The lexicon is learned from the labelled sample: word beginnings that occur almost only in
toxic documents, so that inflected forms count too. Features are densities over the whole
text, computed by column expressions; the trees are fitted on a bounded sample. Near copies in
the sample count as one document: else the chance words of a much-copied one would pass for
insults.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.llm.rows import keep_where
from marquee.sources.sinks import write_table
from marquee.sources.tables import job_dir

SAMPLE_ROWS = 12_000      # labelled documents that a fit reads at most
REJECT_AT = 0.7
COPY_WORDS, COPY_BANDS, BAND_ROWS = 5, 6, 4     # texts whose word shingles are 0.8 alike share a band

# Beginnings of insults in English, German, French and Spanish that count from the start; the
# labelled sample adds its own.
INSULTS = ("idiot", "moron", "stupid", "scum", "worthless", "pathetic", "disgusting", "loser",
           "trottel", "dummkopf", "abschaum", "wertlos", "erbärmlich", "widerlich", "versager",
           "imbécil", "crétin", "ordure", "minable", "dégoûtant", "pathétique",
           "estúpid", "escoria", "inútil", "patétic", "asqueros", "perdedor")
# Second-person words in English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "du", "dein", "dich", "ihr", "tu", "toi", "vous", "votre",
                 "tú", "usted", "vosotros")
FEATURES = ("hit_rate", "hits", "near_you", "capitals", "marks", "shouts", "disguised", "log_words")


@dataclass
class ToxicityModel:
    """A fitted model; without toxic and clean examples ``trees`` is None and scores are 0."""

    lexicon: tuple[str, ...]
    trees: GBTClassificationModel | None = None
    scale: IsotonicRegressionModel | None = None


def features(text: Column, lexicon: tuple[str, ...]) -> list[Column]:
    """Densities over the whole text; a null text counts as empty."""
    t = F.coalesce(text, F.lit(""))
    low = F.lower(t)

    def count(s: Column, pattern: str) -> Column:
        return F.regexp_count(s, F.lit(pattern)).cast("double")

    words = F.greatest(count(t, r"[^\x20\x09-\x0D]+"), F.lit(1.0))
    chars = F.greatest(F.length(t).cast("double"), F.lit(1.0))
    insult = r"(?<!\p{L})(?:" + "|".join(map(re.escape, lexicon)) + ")"
    you = r"(?<!\p{L})(?:" + "|".join(SECOND_PERSON) + r")(?!\p{L})"
    hits = count(low, insult)
    # The pronoun pattern runs only over texts that hold an insult at all.
    near = F.when(hits > 0, count(low, rf"{you}(?:\P{{L}}+\p{{L}}+){{0,4}}?\P{{L}}+{insult}"))
    return [c.alias(n) for n, c in zip(FEATURES, (
        hits / words, F.log1p(hits), F.coalesce(near, F.lit(0.0)) / words, count(t, r"\p{Lu}") / chars,
        count(t, r"[!-/:-@\[-`{-~]") / chars, count(t, "!") / words,
        count(t, r"\p{L}[0-9@$*]+\p{L}") / words, F.log1p(words)), strict=True)]


def text_bands(text: str | None) -> list[int]:
    """Keys of which near copies share at least one: hashes of the least shingles in a few bins.

    An empty bin takes over the value of the next one that has any.
    """
    words = (text or "").lower().encode("utf-8", "surrogatepass").split()
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + COPY_WORDS]))
                          for i in range(max(1, len(words) - COPY_WORDS + 1))), "u8")
    hashes.sort()
    bins, first = np.unique(hashes % (COPY_BANDS * BAND_ROWS), return_index=True)
    at = np.searchsorted(bins, np.arange(COPY_BANDS * BAND_ROWS, dtype="u8")) % len(bins)
    return [xxhash.xxh64_intdigest(band.tobytes(), seed=i) >> 1
            for i, band in enumerate(hashes[first[at]].reshape(COPY_BANDS, BAND_ROWS))]


def one_of_each(sample: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies in ``sample``, which has a column ``text``."""
    @F.arrow_udf("array<bigint>")
    def bands(texts: pa.Array) -> pa.Array:
        return pa.array([text_bands(t.as_py()) for t in texts], pa.list_(pa.int64()))

    keys = write_table(sample.select(F.xxhash64("text").alias("id"), F.explode(bands("text")).alias("key")),
                       f"{folder}/bands")
    least = keys.groupBy("key").agg(F.min("id").alias("least"))
    links = keys.join(least, "key").where("id <> least").select(F.col("least").alias("a"), F.col("id").alias("b"))
    copies = components(links.distinct(), f"{folder}/copies").select("node")
    return sample.join(copies, F.xxhash64("text") == F.col("node"), "left_anti")


def _lexicon(sample: DataFrame) -> tuple[str, ...]:
    """Word beginnings of 4 to 9 letters whose share of toxic documents is surely above half."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{4,}"), F.lit(0)))
    starts = sample.select("toxic", words.alias("words")).select("toxic", F.explode_outer(F.expr(
        "array_distinct(flatten(transform(words, w -> transform(sequence(4, 9), k -> substring(w, 1, k)))))"))
        .alias("w"))
    n, p, z = F.col("n"), F.col("p"), 1.96
    bound = (p + z * z / (2 * n) - z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
    found = (starts.groupBy("w").agg(F.count("*").alias("n"), F.avg("toxic").alias("p"))
             .where("n >= 4").withColumn("bound", bound).where("bound > 0.5 and p > 0.9"))
    kept: list[str] = []
    for w in sorted({*INSULTS, *(r["w"] for r in found.collect() if r["w"])}, key=lambda w: (len(w), w)):
        if not any(w.startswith(k) for k in kept):    # a shorter beginning already counts it
            kept.append(w)
    return tuple(kept)


def fit(docs: DataFrame, labels: DataFrame, source: str, seed: int = 7,
        rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents, chosen by a seeded hash of their id.

    Rows without an id, a text or a label are left out, and a text counts once however many
    copies and near copies it has. A quarter of the sample calibrates the scores.
    """
    picked = (labels.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
              .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(rows))
    folder = job_dir(docs.sparkSession, "toxicity", source)
    sample = write_table(
        docs.where("text is not null").select("doc_id", "text")
        .join(F.broadcast(picked), "doc_id")  # at most `rows` rows of two numbers
        .groupBy("text").agg(F.max("toxic").alias("toxic")),
        f"{folder}/sample")
    sample = write_table(one_of_each(sample, folder), f"{folder}/distinct")
    if {r[0] for r in sample.select("toxic").distinct().collect()} != {0.0, 1.0}:
        return ToxicityModel(INSULTS)
    lexicon = _lexicon(sample)
    part = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(4)) == 0
    data = _vector(sample.select("toxic", part.alias("held"), *features(F.col("text"), lexicon))
                   .coalesce(2)).cache()
    trees = GBTClassifier(featuresCol="v", labelCol="toxic", maxIter=12, maxDepth=3, seed=seed,
                          stepSize=0.3).fit(data.where("not held"))
    held = trees.transform(data.where("held" if data.where("held").count() >= 50 else "true"))
    scale = IsotonicRegression(featuresCol="margin", labelCol="toxic").fit(_margin(held))
    data.unpersist()
    return ToxicityModel(lexicon, trees, scale)


def _vector(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="v").transform(df)


def _margin(df: DataFrame) -> DataFrame:
    return df.drop("prediction").withColumn("margin", vector_to_array("rawPrediction")[1])


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``row`` (the input row as a struct) and ``score`` (0 to 1); empty texts are scored too."""
    rows = docs.select(F.struct("*").alias("row"), *features(F.col(f"`{text}`"), model.lexicon))
    if model.trees is None:
        return rows.select("row", F.lit(0.0).alias("score"))
    out = model.scale.transform(_margin(model.trees.transform(_vector(rows))))
    # Calibration maps ranges of margins to one value; the raw probability orders them inside.
    return out.select("row", (0.98 * F.col("prediction")
                              + 0.02 * vector_to_array("probability")[1]).alias("score"))


def keep_civil(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """The documents scored below ``REJECT_AT``, with their columns unchanged."""
    return keep_where(score(docs, model, text), F.col("score") < REJECT_AT).select("row.*")
