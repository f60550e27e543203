"""Reading the stored tables and naming the working folder of a job."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Stored times are UTC wall-clock values without a time zone (``timestamp_ntz``), so
# reading and writing them never depends on the session's time zone.
RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz"
REQUESTS_SCHEMA = ("request_id bigint, user_id bigint, movie_id bigint, "
                   "requested_at timestamp_ntz")


# Version of the layout of the jobs' folders; a new version starts new streams and tables.
LAYOUT = "v2"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table: the Parquet data ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def content_key(rows: DataFrame) -> str:
    """A name for the rows themselves: their count and the sum of their hashes."""
    n, total = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    return f"{n}_{total or 0}"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir``. On a cluster it must be set, since
    every executor has to reach it. Only a local-mode session without one gets a
    fresh folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs write their tables under it")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str, fresh: bool = True) -> str:
    """Folder of one job over one input folder, under the shared folder.

    With ``fresh`` each call gets its own run folder, so one run never touches the
    output of another; without it the folder is stable for the input, which streams
    use to resume from their checkpoints.
    """
    key = hashlib.md5(source.encode("utf-8")).hexdigest()[:10]
    base = f"{shared_dir(spark)}/marquee/{LAYOUT}/{job}-{key}"
    return f"{base}/run-{uuid.uuid4().hex[:12]}" if fresh else base
