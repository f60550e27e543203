"""Ranking rows, globally or within groups, without funnelling data through one task."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.tables import shared_dir


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` and number them from 1.

    ``row_number() <= k`` is planned as a partial ``WindowGroupLimit`` before the
    shuffle, so a hot group sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("bigint"))
            .where(F.col(rank_col) <= k))


def preview(df: DataFrame, n: int = 5, order: list[Column] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order`` when given (so that repeated runs agree)."""
    return (df.orderBy(*order) if order else df).limit(n)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows overall, numbered from 1 (a take-ordered, then a k-row window)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row 1..n in a total ``order`` (ties must be broken by a unique key).

    A window without partitions would pull every row into one task. Instead the
    rows are range-partitioned and sorted, each partition counts its rows, the
    small table of counts gives each partition its offset, and a row's rank is its
    partition's offset plus its position inside the partition. The sorted rows are written
    once: a second evaluation could draw other range bounds.
    """
    pid, mid = "__part", "__pos"
    ordered = (df.orderBy(*order)
               .withColumn(pid, F.spark_partition_id())
               .withColumn(mid, F.monotonically_increasing_id()))
    path = f"{shared_dir(df.sparkSession)}/marquee/ranks-{uuid.uuid4().hex[:12]}"
    ordered.write.parquet(path)
    ordered = df.sparkSession.read.parquet(path)
    counts = ordered.groupBy(pid).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        pid, (F.sum("__n").over(Window.orderBy(pid)) - F.col("__n")).alias("__offset"))
    within = F.col(mid) - F.shiftleft(F.col(pid).cast("bigint"), 33)
    ranked = ordered.join(F.broadcast(offsets), pid)
    return ranked.select(
        (F.col("__offset") + within + 1).cast("bigint").alias(rank_col),
        *[F.col(f"`{c}`") for c in df.columns])
