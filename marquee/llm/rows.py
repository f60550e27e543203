"""Filtering by expensive computed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """The rows that meet a ``condition`` on computed columns, which are computed once.

    The optimizer moves a plain filter below the projections under it and copies their
    expressions into it, nested ones many times over. It leaves a filter in place that also
    reads a column like the partition number.
    """
    return df.withColumn("part", F.spark_partition_id()).where((F.col("part") >= 0) & condition)
