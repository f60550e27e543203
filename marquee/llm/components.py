"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.sinks import write_table


def _contract(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point every node's neighbours (all larger ones, or all smaller ones and itself) at the least.

    A minimum per node, joined back to the links, never gathers a node's neighbours.
    """
    if larger_only:
        pairs = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        out = pairs.where("b > a").join(least, "a").select(F.col("b"), F.col("m").alias("a"))
    else:
        pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = pairs.groupBy("a").agg(F.min("b").alias("m"))
        out = pairs.join(least, "a").select(F.col("b"), F.col("m").alias("a")).unionByName(
            least.select(F.col("a").alias("b"), F.col("m").alias("a")))
    return out.where("a <> b").select("a", "b").distinct()


def components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root`` (the least node it reaches) for every linked node but the roots.

    ``links`` has columns ``a`` and ``b``. Every pass is written under ``folder``, so a lost
    executor costs one pass at most; the number of passes grows with the logarithm of the
    longest chain.
    """
    state = None
    for i in range(100):
        links = write_table(_contract(_contract(links, True), False), f"{folder}/pass-{i}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("b").alias("node"), F.col("a").alias("root"))
        state = now
    raise RuntimeError("components did not settle")
