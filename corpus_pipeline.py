"""From stored documents to training sequences, in five stages.

Toxic and low-quality documents go, one document of each near-duplicate group stays, sources
are mixed to their target weights, and the rest is packed. Every stage reads what the one
before it wrote; all but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import near_duplicates, quality, queries, toxicity
from marquee.sources.sinks import write_table
from marquee.sources.tables import job_dir, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return toxicity.keep_civil(docs, queries.toxicity_model(spark, sf_dir))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_duplicates.keep_one(docs, sf_dir)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of the training mix, once for each use."""
    return queries.mix(docs, sf_dir).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces in training sequences."""
    return queries.pack(docs, sf_dir)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents, each written before the next one starts."""
    docs = read_table(spark, sf_dir, "documents")
    folder = job_dir(spark, "corpus", sf_dir)
    for i, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{i}")
    return docs
