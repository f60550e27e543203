"""A stored rating table keyed by user and movie, into which batches are merged.

Users are hashed into a fixed number of buckets. A merge rewrites only the buckets that its batch
touches, in a folder of its own, and then writes a version: the list of the folder that holds each
bucket. Readers use the last complete version, so an interrupted merge leaves the table as it
was. One writer at a time.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import ratings as ops
from marquee.sources import files
from marquee.sources.tables import RATINGS_SCHEMA

BUCKETS = 256             # also the most folders that a version lists


def _current(spark: SparkSession, table: str) -> dict[int, str]:
    """The folder of each stored bucket in the last complete version."""
    versions = [v for v in files.list_dirs(spark, f"{table}/versions")
                if files.exists(spark, f"{table}/versions/{v}/_SUCCESS")]
    if not versions:
        return {}
    return {r.bucket: r.run for r in spark.read.parquet(f"{table}/versions/{max(versions)}").collect()}


def _stored(spark: SparkSession, table: str, buckets: dict[int, str]) -> DataFrame:
    paths = [f"{table}/data/{run}/bucket={b}" for b, run in sorted(buckets.items())]
    return spark.read.schema(RATINGS_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], RATINGS_SCHEMA)


def exists(spark: SparkSession, table: str) -> bool:
    return bool(_current(spark, table))


def read(spark: SparkSession, table: str) -> DataFrame:
    """The table's ratings, one for each user and movie."""
    return _stored(spark, table, _current(spark, table))


def merge(batch: DataFrame, table: str, buckets: int = BUCKETS) -> int:
    """Merge the valid ratings of ``batch`` into ``table`` and return how many buckets changed.

    The latest rating of a pair stays; at equal times that of the batch, then the greater one. The
    same batch again changes nothing. ``buckets`` must be the same for all merges into a table.
    """
    spark = batch.sparkSession
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int").alias("bucket")
    rows = ops.valid_ratings(batch).select(*ops.RATING_COLUMNS)
    touched = sorted(r.bucket for r in rows.select(bucket).distinct().collect())    # at most `buckets`
    if not touched:
        return 0
    now = _current(spark, table)
    merged = ops.upsert_ratings(_stored(spark, table, {b: now[b] for b in touched if b in now}), rows)
    run = f"{time.time_ns():020d}"
    # Rows of a bucket come from few tasks, so its folder holds few files.
    (merged.select(*ops.RATING_COLUMNS, bucket).repartition("bucket", F.pmod(F.xxhash64("movie_id"), F.lit(4)))
     .write.partitionBy("bucket").parquet(f"{table}/data/{run}"))
    version = now | dict.fromkeys(touched, run)
    spark.createDataFrame(sorted(version.items()), "bucket int, run string").coalesce(1).write.parquet(
        f"{table}/versions/{run}")
    return len(touched)
