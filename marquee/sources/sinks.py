"""Writing result tables and fitted models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import collaborative
from marquee.sources import files


def write_table(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    With ``replace`` a rerun replaces the table instead of appending to it; without
    it an existing table is an error. Reading the written table back cuts the
    lineage, so later steps do not recompute the plan.
    """
    df.write.mode("overwrite" if replace else "errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_batch(df: DataFrame, table: str, batch_id: str) -> bool:
    """Append one named batch to a table folder, at most once.

    Each batch lands in its own ``batch_id=<id>`` sub-folder; a batch whose folder
    is already complete is skipped, so rerunning the same batch never appends it
    twice. Returns whether rows were written.
    """
    spark = df.sparkSession
    target = f"{table}/batch_id={batch_id}"
    if files.exists(spark, f"{target}/_SUCCESS"):
        return False
    df.write.mode("overwrite").parquet(target)
    return True


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All appended batches of a table folder, without the batch column."""
    if not files.list_dirs(spark, table):
        return spark.createDataFrame([], schema)
    names = [f.split()[0] for f in schema.split(",")]
    return spark.read.parquet(table).select(*names)


def save_model(model, path: str, overwrite: bool = False) -> str:
    """Save the model passed in; an existing folder is replaced only when asked."""
    return collaborative.save(model, path, overwrite)


def load_model(path: str, spark: SparkSession | None = None):
    """Load a model written by :func:`save_model`."""
    return collaborative.load(spark or SparkSession.getActiveSession(), path)
