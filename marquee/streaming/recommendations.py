"""Recommendation lists kept current while ratings arrive, by a factor model that stays as it is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import ratings as ops
from marquee.operators.fold_in import user_vectors
from marquee.operators.recommend import top_unrated
from marquee.sources.sinks import write_table
from marquee.sources.tables import RATINGS_SCHEMA
from marquee.streaming.ratings import file_stream, run_available

LISTS_SCHEMA = "user_id bigint, rank bigint, movie_id bigint, title string, prediction float, n_ratings bigint"


def maintain_lists(spark: SparkSession, model, log: DataFrame, supported: DataFrame, folder: str, pattern: str,
                   out: str, checkpoint: str, k: int = 25, files_per_batch: int | None = None) -> None:
    """Bring the lists of all users with newly arrived ratings up to date.

    Each batch is stored under ``out/received``. Its users are then placed in ``model`` by everything
    they have rated so far, there and in ``log``, and their new lists go to ``out/lists``. A replayed batch
    replaces its own folders, so restarts neither lose nor repeat ratings. The log is read once for each
    batch, so large logs want large batches.
    """
    factors = model.itemFactors.select(F.col("id").cast("bigint").alias("id"), "features")
    candidates = factors.join(supported.select(F.col("movie_id").alias("id")), "id", "left_semi")

    def update(batch: DataFrame, batch_id: int) -> None:
        name = f"batch_id={batch_id:012d}"
        users = write_table(batch.select(*ops.RATING_COLUMNS), f"{out}/received/{name}", replace=True).select(
            "user_id").distinct()
        received = (spark.read.parquet(f"{out}/received").where(F.col("batch_id") <= batch_id)
                    .select(*ops.RATING_COLUMNS).join(users, "user_id", "left_semi"))
        rated = received.where(F.col("rating").isNotNull())
        earlier = log.select(*ops.RATING_COLUMNS).join(users, "user_id", "left_semi")
        vectors = write_table(
            user_vectors(rated.unionByName(ops.valid_ratings(earlier)), factors, model.rank)
            .join(rated.select(F.col("user_id").alias("id")), "id", "left_semi"), f"{out}/vectors/{name}", replace=True)
        best = top_unrated(vectors, candidates, earlier.unionByName(received), k)
        write_table(best.join(supported, "movie_id").select(
            "user_id", "rank", "movie_id", "title", "prediction", "n_ratings"), f"{out}/lists/{name}", replace=True)

    source = file_stream(spark, folder, pattern, RATINGS_SCHEMA, files_per_batch)
    run_available(source.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
                  .trigger(availableNow=True).start())


def current_lists(spark: SparkSession, out: str) -> DataFrame:
    """Each user's list from the last batch that held a row of theirs."""
    last = spark.read.parquet(f"{out}/received").groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    return (spark.read.schema(f"{LISTS_SCHEMA}, batch_id bigint").parquet(f"{out}/lists")
            .join(last, ["user_id", "batch_id"]).drop("batch_id"))
