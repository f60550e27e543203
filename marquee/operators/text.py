"""Document-term tables: tokens, raw counts, document frequencies and TF-IDF weights.

Vectors are long tables ``(tmdb_id, term, weight)`` rather than a matrix, so the
vocabulary is never capped and no row of the catalog needs the whole vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import ENGLISH_STOP_WORDS, tokenize


def tokens(docs: DataFrame, text: str, stop_words=ENGLISH_STOP_WORDS,
           id_col: str = "tmdb_id") -> DataFrame:
    """One row per document: its tokens in text order, repeats kept (a NULL text is empty)."""
    return docs.select(id_col, tokenize(text, stop_words).alias("tokens"))


def term_counts(docs: DataFrame, text: str, stop_words=ENGLISH_STOP_WORDS,
                id_col: str = "tmdb_id") -> DataFrame:
    """One row per (document, term) with the term's count ``tf``; empty documents have none.

    ``explode_outer`` plus a NULL filter, rather than ``explode``: for ``explode`` the
    optimizer adds a ``size(tokens) > 0`` filter that would tokenise every text twice.
    """
    exploded = tokens(docs, text, stop_words, id_col).select(
        id_col, F.explode_outer("tokens").alias("term"))
    return (exploded.where(F.col("term").isNotNull())
            .groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf")))


def smooth_idf(n_docs: Column, df: Column) -> Column:
    return F.ln((F.lit(1) + n_docs) / (F.lit(1) + df)) + F.lit(1.0)


def vocabulary(counts: DataFrame, n_docs, id_col: str = "tmdb_id") -> DataFrame:
    """Document frequency and smoothed idf ``ln((1+N)/(1+df)) + 1`` of every term.

    ``n_docs`` is N, a column (e.g. a scalar subquery) or a number; it counts the
    documents with no terms too.
    """
    n = n_docs if not isinstance(n_docs, (int, float)) else F.lit(n_docs)
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return df.withColumn("idf", smooth_idf(n, F.col("df")))


def tfidf(counts: DataFrame, vocab: DataFrame, id_col: str = "tmdb_id") -> DataFrame:
    """Unit-length TF-IDF weights per (document, term).

    The vocabulary join is on ``term``; a common term is a hot key, which adaptive
    skew-join handling splits. The norm is a window over each document's rows.
    """
    raw = counts.join(vocab.select("term", "idf"), "term").select(
        id_col, "term", (F.col("tf") * F.col("idf")).alias("w"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(id_col)))
    return raw.select(id_col, "term", (F.col("w") / norm).alias("weight"))


def unit_counts(counts: DataFrame, id_col: str = "tmdb_id") -> DataFrame:
    """Raw counts scaled to unit length: cosine similarity becomes a dot product."""
    norm = F.sqrt(F.sum(F.col("tf") * F.col("tf")).over(Window.partitionBy(id_col)))
    return counts.select(id_col, "term", (F.col("tf") / norm).alias("weight"))

