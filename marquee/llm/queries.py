"""The operators of this subpackage applied to the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (alignment, archives, html_text, licenses, mixing, near_duplicates, packing, quality,
                         text_quality, toxicity)
from marquee.sources.sinks import write_table
from marquee.sources.tables import job_dir, read_table


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of line-first cleaning for every document."""
    return quality.measure(read_table(spark, sf_dir, "documents")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def _held_out(doc_id: str = "doc_id"):
    """A third of the ids, by checksum; their labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """A model fitted on the stored labels, without the held-out third."""
    labels = read_table(spark, sf_dir, "labels").where(~_held_out())
    return toxicity.fit(read_table(spark, sf_dir, "documents"), labels, sf_dir)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out third."""
    scored = toxicity.score(read_table(spark, sf_dir, "documents"), toxicity_model(spark, sf_dir))
    return scored.select("row.doc_id", _held_out("row.doc_id").alias("held_out"), "score",
                         (F.col("score") >= toxicity.REJECT_AT).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = near_duplicates.group(read_table(spark, sf_dir, "documents"), sf_dir)
    return found.select("doc_id", near_duplicates.as_hex(F.col("fp")).alias("fingerprint"),
                        "component_id")


def _tokenizer_file() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def pack(docs: DataFrame, source: str) -> DataFrame:
    """The documents' places in training sequences, packed along the curve."""
    pieces = packing.pack(docs, _tokenizer_file(), source)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stored document's place in training sequences."""
    return pack(read_table(spark, sf_dir, "documents"), sf_dir)


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every paragraph of the documents that speaks of licences, with the family it grants."""
    docs = read_table(spark, sf_dir, "documents")
    return licenses.scan(docs, licenses.fit(docs))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to web archives, equal ones as revisits, and read the records back."""
    folder = job_dir(spark, "archives", sf_dir)
    pages = read_table(spark, sf_dir, "pages").select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    name = "urn:page:"
    records = archives.mark_revisits(pages, "page_id").select(
        F.concat(F.lit(name), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        "url", "payload", "sha1", F.concat(F.lit(name), F.col("first").cast("string")).alias("refers_to"))
    packages = write_table(archives.write_archives(records, f"{folder}/packages"), f"{folder}/list")

    def page(column: str):
        return F.expr(f"try_cast(substring({column}, {len(name) + 1}) AS BIGINT)")

    return archives.read_archives(packages).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))


# Token shares of the training mix. The one big crawl is a domain of its own; languages and
# sources without an entry weigh the same as their siblings.
MIX = mixing.Mix({("crawl",): 0.4, ("sites",): 0.6, **{
    (d, lang): w for d in ("crawl", "sites") for lang, w in
    {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}.items()}}, other=1.0, share=1.0, epochs=2)


def mix(docs: DataFrame, source: str) -> DataFrame:
    """Documents used by the training mix, measured in the tokens that packing gives them."""
    domain = F.when(F.col("source") == "src0", "crawl").otherwise("sites")
    tokens = packing.token_count(docs.sparkSession, _tokenizer_file())
    return mixing.mix_documents(docs, domain, tokens, MIX, source)


def training_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents the training mix uses, with the number of each use."""
    return mix(read_table(spark, sf_dir, "documents"), sf_dir).select(
        "row.doc_id", "row.lang", "row.source", "epoch")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every stored page."""
    found = html_text.extract(read_table(spark, sf_dir, "pages"), html_text.train())
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, by a model that never saw the labels of the held-out fifth."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    measured = write_table(
        read_table(spark, sf_dir, "documents").select("doc_id", text_quality.statistics().alias("v")),
        f"{job_dir(spark, 'text-quality', sf_dir)}/statistics")
    labels = read_table(spark, sf_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return text_quality.score(measured, text_quality.fit(measured, labels)).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= text_quality.ACCEPT_AT).cast("int").alias("predicted"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.align_corpus(read_table(spark, sf_dir, "documents"), f"{folder}/byte_bpe_50k.json",
                                  f"{folder}/piece_bpe_32k.model", sf_dir).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
