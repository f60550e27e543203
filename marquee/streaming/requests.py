"""Scoring requested (user, movie) pairs as they arrive, against a saved factor model."""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import collaborative
from marquee.sources.sinks import read_batches
from marquee.sources.tables import REQUESTS_SCHEMA
from marquee.streaming.ratings import file_stream, run_available

SCORED_SCHEMA = "request_id bigint, user_id bigint, movie_id bigint, prediction float"
UNSCORABLE_SCHEMA = "request_id bigint, user_id bigint, movie_id bigint, reason string"


def score_stream(spark: SparkSession, model: ALSModel, folder: str, pattern: str,
                 scored: str, unscorable: str, checkpoint: str,
                 files_per_batch: int | None = None) -> None:
    """Score each micro-batch of requests with ``model``; unscorable ones get a reason.

    Each batch writes ``batch_id=<n>`` folders in both outputs; a replayed batch
    replaces its own folders, so every request appears once across restarts.
    """
    users = model.userFactors.select(F.col("id").cast("bigint").alias("fu"))
    items = model.itemFactors.select(F.col("id").cast("bigint").alias("fm"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        pairs = batch.select("request_id", "user_id", "movie_id").persist()
        preds = collaborative.predict(model, pairs).select(
            "request_id", "user_id", "movie_id", "prediction")
        preds.write.mode("overwrite").parquet(f"{scored}/batch_id={batch_id:012d}")
        tagged = (pairs.join(users, pairs["user_id"] == users["fu"], "left")
                  .join(items, pairs["movie_id"] == items["fm"], "left"))
        reason = (F.when(F.col("fu").isNull() & F.col("fm").isNull(), F.lit("unknown_both"))
                  .when(F.col("fu").isNull(), F.lit("unknown_user"))
                  .when(F.col("fm").isNull(), F.lit("unknown_movie")))
        (tagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
         .select("request_id", "user_id", "movie_id", "reason")
         .write.mode("overwrite").parquet(f"{unscorable}/batch_id={batch_id:012d}"))
        pairs.unpersist()

    source = file_stream(spark, folder, pattern, REQUESTS_SCHEMA, files_per_batch)
    query = (source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_available(query)


def read_outputs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every batch folder of a per-batch output, without the batch column."""
    return read_batches(spark, path, schema)
