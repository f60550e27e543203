"""Mixing documents to target weights through a tree of domains, languages and sources.

A token budget is shared out from the root down. A node that cannot use its share, even when
its documents are repeated, leaves the rest to its siblings by their weights; only what all of
them together cannot use is shared further up. Each leaf then takes a prefix, measured in
tokens, of its documents in a seeded order, after whole epochs if it is due more than it has.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.sinks import write_table
from marquee.sources.tables import job_dir

LEVELS = ("domain", "lang", "source")
SLICES = 4096             # parts of a leaf's order that are summed before the last one is ranked


@dataclass(frozen=True)
class Mix:
    """Weights by node path, such as ``("web", "en")``; a node without one weighs ``other``.

    ``share`` is the budget as a share of the corpus' tokens, ``epochs`` how often a document
    may be used at most.
    """

    weights: dict[tuple[str, ...], float] = field(default_factory=dict)
    other: float = 1.0
    share: float = 1.0
    epochs: int = 4
    seed: int = 17


def _weight(mix: Mix, depth: int) -> Column:
    """The weight of the node named by the first ``depth`` levels."""
    known = {p: w for p, w in mix.weights.items() if len(p) == depth}
    if not known:
        return F.lit(float(mix.other))
    table = F.create_map(*(F.lit(x) for p, w in known.items() for x in ("\x1f".join(p), float(w))))
    return F.coalesce(table[F.concat_ws("\x1f", *LEVELS[:depth])], F.lit(float(mix.other)))


def budgets(leaves: DataFrame, mix: Mix) -> DataFrame:
    """``budget`` of every leaf, from its ``tokens``.

    Siblings are filled to one common level (budget per weight): the fullest they reach when
    those with little to give, in order, are used up. A leaf below a node of weight zero gets
    nothing and gives none of its tokens to the nodes above.
    """
    due = leaves.agg((F.sum("tokens") * mix.share).alias("budget"))
    for depth in range(1, len(LEVELS) + 1):
        leaves = leaves.where(_weight(mix, depth) > 0)
    for depth in range(1, len(LEVELS) + 1):
        above, path = list(LEVELS[: depth - 1]), list(LEVELS[:depth])
        nodes = leaves.groupBy(*path).agg((F.sum("tokens") * mix.epochs).cast("double").alias("most"))
        nodes = nodes.withColumn("w", _weight(mix, depth))
        # The root's budget is one row, so this is no product of two tables.
        nodes = nodes.join(due, above) if above else nodes.crossJoin(F.broadcast(due))
        order = Window.partitionBy(*(above or [F.lit(0)])).orderBy(F.col("most") / F.col("w"), *path)
        used = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        left = F.sum("w").over(order.rowsBetween(0, Window.unboundedFollowing))
        level = F.max("level").over(Window.partitionBy(*(above or [F.lit(0)])))
        due = (nodes.withColumn("level", (F.col("budget") - used) / left).withColumn("level", level)
               .select(*path, F.least("most", F.col("w") * F.col("level")).alias("budget")))
    return due


def mix_documents(docs: DataFrame, domain: Column, tokens: Column, mix: Mix, source: str) -> DataFrame:
    """``row`` (the input row as a struct) and ``epoch`` (from 0), a row for each use of a document.

    Null languages and sources form nodes of their own, named by the empty text. Equal rows
    share their place in the order, so all or none of them are in a prefix. A prefix never
    exceeds its budget. Documents without tokens are used once per whole epoch.
    """
    folder = job_dir(docs.sparkSession, "mixing", source)
    path = [F.coalesce(c, F.lit("")).alias(n) for n, c in zip(LEVELS, (domain, F.col("lang"), F.col("source")),
                                                            strict=True)]
    name = F.xxhash64("doc_id", "text").alias("name")
    light = write_table(docs.select(*path, name, F.coalesce(tokens, F.lit(0)).cast("bigint").alias("tokens")),
                        f"{folder}/sizes")
    leaves = light.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(1)
    plan = write_table(leaves.join(budgets(leaves, mix), list(LEVELS)).select(
        *LEVELS, whole.cast("int").alias("whole"),
        (F.col("budget") - whole * F.col("tokens")).alias("rest")), f"{folder}/plan")
    # The order of a leaf's last epoch. Sums of slices find the one where the budget ends.
    place = F.xxhash64("name", F.lit(mix.seed), "whole").alias("place")
    at = (light.join(plan, list(LEVELS)).select(*LEVELS, "rest", "tokens", place)
          .withColumn("slice", F.floor(F.col("place") / (2.0**64 / SLICES))))
    sums = at.groupBy(*LEVELS, "slice").agg(F.sum("tokens").alias("n"), F.first("rest").alias("rest"))
    so_far = F.sum("n").over(Window.partitionBy(*LEVELS).orderBy("slice"))
    last = (sums.withColumn("so_far", so_far).where("so_far > rest").groupBy(*LEVELS)
            .agg(F.min(F.struct("slice", (F.col("so_far") - F.col("n")).alias("before"))).alias("s"))
            .select(*LEVELS, "s.slice", "s.before"))
    # Only rows of that slice are ranked; the first that no longer fits ends the prefix.
    exact = F.col("before") + F.sum("tokens").over(
        Window.partitionBy(*LEVELS, "slice").orderBy("place"))
    ends = (at.join(last, [*LEVELS, "slice"]).withColumn("so_far", exact).where("so_far > rest")
            .groupBy(*LEVELS).agg(F.min("place").alias("end")))
    plan = write_table(plan.join(ends, list(LEVELS), "left").select(*LEVELS, "whole", "rest", "end"), f"{folder}/ends")
    rows = docs.select(F.struct("*").alias("row"), *path, name).join(plan, list(LEVELS))
    uses = F.col("whole") + F.when((F.col("rest") > 0) & (place < F.col("end")), 1).otherwise(0)
    return rows.withColumn("uses", uses).where("uses > 0").select(
        "row", F.explode(F.sequence(F.lit(0), F.col("uses") - 1)).alias("epoch"))
