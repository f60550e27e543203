"""Structured Streaming jobs over rating files as they land.

Sources are file streams: every new Parquet file in a landing folder whose name
matches a pattern becomes part of a micro-batch. Offsets are logged in the
checkpoint before a batch runs, so a restart replays exactly the unfinished
batch. Sinks are either Spark's file sink (exactly once through its commit log)
or per-batch folders written in ``foreachBatch`` and replaced when a batch is
replayed, so no row is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.ratings import is_valid_rating, rating_problem
from marquee.sources import files
from marquee.sources.tables import RATINGS_SCHEMA

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")


def file_stream(spark: SparkSession, folder: str, pattern: str, schema: str,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files, or folders of such files, in ``folder`` that match ``pattern``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def run_available(query) -> None:
    """Wait for a query started with an available-now trigger, raising its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_valid_ratings(spark: SparkSession, folder: str, pattern: str, table: str,
                         quarantine: str, checkpoint: str,
                         files_per_batch: int | None = None) -> None:
    """Append every valid rating row to ``table`` and every other row to ``quarantine``.

    Two file-sink queries read the same source, each with its own checkpoint; the
    file sink commits each batch once, so restarts neither lose nor repeat rows.
    Late rows are appended like any other: nothing here depends on event time.
    """
    source = file_stream(spark, folder, pattern, RATINGS_SCHEMA, files_per_batch)
    valid = source.where(is_valid_rating("rating")).select(*RATING_COLUMNS)
    bad = (source.withColumn("reason", rating_problem("rating"))
           .where(F.col("reason").isNotNull()).select(*RATING_COLUMNS, "reason"))
    queries = [
        valid.writeStream.format("parquet").option("path", table)
        .option("checkpointLocation", f"{checkpoint}/valid").trigger(availableNow=True).start(),
        bad.writeStream.format("parquet").option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(availableNow=True).start(),
    ]
    for q in queries:
        run_available(q)


def maintain_movie_stats(spark: SparkSession, folder: str, pattern: str, table: str,
                         checkpoint: str, files_per_batch: int | None = None) -> None:
    """Keep per-movie counts and means of valid ratings current as files arrive.

    The running counts and sums live in the checkpointed state store. Each batch
    writes only the movies it changed, as a ``batch_id=<n>`` folder; a replayed
    batch rewrites its own folder with the same rows. Storage grows with the
    input, not with the catalog times the number of batches.
    """
    source = file_stream(spark, folder, pattern, RATINGS_SCHEMA, files_per_batch)
    stats = (source.where(is_valid_rating("rating")).groupBy("movie_id")
             .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id:012d}")

    query = (stats.writeStream.outputMode("update").foreachBatch(write_changes)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_available(query)


def current_stats(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The current statistics: for each movie, its row from the latest batch that changed it."""
    if not files.list_dirs(spark, table):
        return spark.createDataFrame([], schema)
    names = [f.split()[0] for f in schema.split(",")]
    latest = (spark.read.parquet(table).groupBy(names[0])
              .agg(F.max_by(F.struct(*names[1:]), "batch_id").alias("s")))
    return latest.select(names[0], *[F.col(f"s.{n}").alias(n) for n in names[1:]])
