"""Collaborative filtering with alternating least squares (``pyspark.ml``).

The factor model is explicit-feedback ALS with regularisation scaled by each
user's and item's rating count, 10 iterations and seed 5. Predictions are dot
products of the factors, unclipped; pairs with an unseen user or item get no
prediction and are counted as dropped rather than scored as NaN.
"""

from __future__ import annotations

import gc
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import blocks, evaluation
from marquee.operators import ratings as ops
from marquee.operators.ranking import global_rank
from marquee.operators.recommend import top_unrated
from marquee.sources import files
from marquee.sources.tables import shared_dir

RANKS = (4, 8, 12)
MIN_SUPPORT = 25
# Blocks of users and of movies in a fit, so also how many tasks it keeps busy. Large clusters want
# about one for each core. The count changes the fitted factors slightly, so it never follows the
# cluster by itself: every job takes it as an argument.
BLOCKS = 10


def als(rank: int = 8, max_iter: int = 10, reg: float = 0.1, seed: int = 5,
        blocks_per_side: int = BLOCKS) -> ALS:
    """The estimator.

    Movie factors are checkpointed to the session's checkpoint folder in every iteration. They are
    small, and the solver then drops the shuffle files of the iterations before, so that the disk
    holds those of one iteration and not of several.
    """
    return ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed, implicitPrefs=False,
               checkpointInterval=1,
               nonnegative=False, userCol="user_id", itemCol="movie_id", ratingCol="rating",
               coldStartStrategy="drop", numUserBlocks=blocks_per_side,
               numItemBlocks=blocks_per_side)


INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


class IndexedModel:
    """An ALS model fitted on dense 32-bit indexes of ids that do not fit 32 bits.

    ``users`` and ``items`` map ``user_id`` / ``movie_id`` to ``idx``; they are
    written tables, so the mapping is fixed. The model offers what the jobs use
    from ``ALSModel``: ``rank``, ``userFactors``, ``itemFactors`` (in original ids)
    and ``transform`` (unseen ids dropped).
    """

    def __init__(self, model: ALSModel, users: DataFrame, items: DataFrame):
        self.model, self.users, self.items = model, users, items
        self.rank = model.rank

    @property
    def userFactors(self) -> DataFrame:
        return self.model.userFactors.join(self.users, F.col("id") == F.col("idx")).select(
            F.col("user_id").alias("id"), "features")

    @property
    def itemFactors(self) -> DataFrame:
        return self.model.itemFactors.join(self.items, F.col("id") == F.col("idx")).select(
            F.col("movie_id").alias("id"), "features")

    def transform(self, pairs: DataFrame) -> DataFrame:
        mapped = (pairs.join(self.users.withColumnRenamed("idx", "__u"), "user_id")
                  .join(self.items.withColumnRenamed("idx", "__m"), "movie_id"))
        inner = self.model.copy().setUserCol("__u").setItemCol("__m")
        return inner.transform(mapped).drop("__u", "__m")

    def save(self, path: str, overwrite: bool = False) -> None:
        writer = self.model.write()
        (writer.overwrite() if overwrite else writer).save(f"{path}/als")
        mode = "overwrite" if overwrite else "errorifexists"
        self.users.write.mode(mode).parquet(f"{path}/users")
        self.items.write.mode(mode).parquet(f"{path}/items")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IndexedModel":
        return cls(ALSModel.load(f"{path}/als"), spark.read.parquet(f"{path}/users"),
                   spark.read.parquet(f"{path}/items"))


def ids_fit_32_bits(ratings: DataFrame) -> bool:
    """Whether every user and movie id fits a 32-bit integer (one aggregate pass)."""
    r = ratings.agg(F.min("user_id"), F.max("user_id"), F.min("movie_id"),
                    F.max("movie_id")).first()
    return all(v is None or INT_MIN <= v <= INT_MAX for v in r)


def dense_index(ids: DataFrame, key: str, path: str) -> DataFrame:
    """``key, idx``: distinct ids numbered 0..n-1 in id order, written to ``path``.

    The numbering comes from a global rank (range partitioning and per-partition
    offsets), so no single task sees all ids.
    """
    ranked = global_rank(ids.select(key).distinct(), [F.col(key).asc()], "idx")
    ranked.select(key, (F.col("idx") - 1).cast("int").alias("idx")).write.parquet(path)
    return ids.sparkSession.read.parquet(path)


def free_unused(spark: SparkSession) -> None:
    """Have Spark drop the shuffle files and cached blocks of models that are no longer in use.

    Spark does so once the driver's garbage collector has found them, which may take half an hour
    on a driver with room to spare. Jobs of many fits would fill the disks before.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def fit(ratings: DataFrame, rank: int = 8, **kwargs):
    """Fit on ``user_id, movie_id, rating`` rows, after freeing what earlier fits left behind.

    Ids that fit 32 bits go to ALS as they are. Otherwise both id columns are
    mapped to dense indexes first and an :class:`IndexedModel` is returned. ``kwargs`` go to
    :func:`als`.
    """
    free_unused(ratings.sparkSession)
    rows = ratings.select("user_id", "movie_id", "rating")
    if ids_fit_32_bits(rows):
        return als(rank, **kwargs).fit(rows)
    base = f"{shared_dir(rows.sparkSession)}/marquee/ids-{uuid.uuid4().hex[:12]}"
    users = dense_index(rows, "user_id", f"{base}/users")
    items = dense_index(rows, "movie_id", f"{base}/items")
    mapped = (rows.join(users, "user_id").select(F.col("idx").alias("user_id"), "movie_id", "rating")
              .join(items, "movie_id").select("user_id", F.col("idx").alias("movie_id"), "rating"))
    return IndexedModel(als(rank, **kwargs).fit(mapped), users, items)


def save(model, path: str, overwrite: bool = False) -> str:
    """Save a fitted model (plain or indexed) to ``path``; replace only when asked."""
    if isinstance(model, IndexedModel):
        model.save(path, overwrite)
    else:
        writer = model.write()
        (writer.overwrite() if overwrite else writer).save(path)
    return path


def load(spark: SparkSession, path: str):
    """Load a model saved by :func:`save`."""
    if files.exists(spark, f"{path}/users"):
        return IndexedModel.load(spark, path)
    return ALSModel.load(path)


def training_rows(ratings: DataFrame, new: DataFrame | None = None) -> DataFrame:
    """Valid rows of the log plus, if given, every non-NULL new rating as submitted."""
    rows = ops.valid_ratings(ratings).select(*ops.RATING_COLUMNS)
    if new is not None:
        rows = rows.unionByName(new.where(F.col("rating").isNotNull()).select(*ops.RATING_COLUMNS))
    return rows


def factor_table(model: ALSModel) -> DataFrame:
    """User and movie factors as ``kind, id, features``."""
    return (model.userFactors.select(F.lit("user").alias("kind"), F.col("id").cast("bigint"),
                                     "features")
            .unionByName(model.itemFactors.select(F.lit("movie").alias("kind"),
                                                  F.col("id").cast("bigint"), "features")))


def ratings_from_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Literal ``(user_id, movie_id, rating)`` rows, e.g. a new user's first ratings."""
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")


def predict_one(model, spark: SparkSession, user_id: int, movie_id: int) -> DataFrame:
    """The predicted rating of one (user, movie) pair; no row when either is unknown."""
    pair = spark.createDataFrame([(user_id, movie_id)], "user_id bigint, movie_id bigint")
    return predict(model, pair)


def predict(model, pairs: DataFrame) -> DataFrame:
    """``pairs`` with a float ``prediction``; pairs with an unseen user or movie are dropped.

    A plain model reads the ids as 32-bit integers, so larger ones are unseen by it; ids are
    returned as 64-bit, as stored.
    """
    if not isinstance(model, IndexedModel):
        pairs = pairs.where(F.col("user_id").between(INT_MIN, INT_MAX)
                            & F.col("movie_id").between(INT_MIN, INT_MAX))
    return (model.transform(pairs)
            .withColumn("user_id", F.col("user_id").cast("bigint"))
            .withColumn("movie_id", F.col("movie_id").cast("bigint")))


def holdout(model: ALSModel, scored_part: DataFrame) -> DataFrame:
    """One row ``rmse, n_scored, n_dropped`` for a fitted model on a held-out part."""
    err = evaluation.prediction_error(predict(model, scored_part))
    total = scored_part.agg(F.count(F.lit(1))).scalar()
    return err.select("rmse", "n_scored", (total - F.col("n_scored")).alias("n_dropped"))


def select_rank(spark: SparkSession, train: DataFrame, validation: DataFrame,
                ranks=RANKS, parallelism: int = 3,
                blocks_per_side: int = BLOCKS) -> tuple[DataFrame, dict[int, object]]:
    """Validation error per rank and the fitted models; ``is_best`` marks the lowest rmse.

    The earlier rank in ``ranks`` wins an exact tie. Each fit is distributed; up to
    ``parallelism`` ranks are fitted at once from driver threads (as Spark ML's
    tuning estimators do), which keeps the cluster busy when one fit alone does
    not fill it. Every fit has its own fixed seed, so the result does not depend
    on the order in which they finish.
    """
    def run(r: int):
        model = fit(train, r, blocks_per_side=blocks_per_side)
        res = holdout(model, validation).first()
        return model, (r, float(res["rmse"]), int(res["n_scored"]), int(res["n_dropped"]))

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(ranks)))) as pool:
        done = list(pool.map(run, ranks))
    models = {r: m for r, (m, _) in zip(ranks, done)}
    rows = [(*row, pos) for pos, (_, row) in enumerate(done)]
    best = min(rows, key=lambda x: (x[1], x[4]))[0]
    table = spark.createDataFrame(
        [(r, e, n, d, r == best) for r, e, n, d, _ in rows],
        "rank int, rmse double, n_scored bigint, n_dropped bigint, is_best boolean")
    return table, models


def support(ratings: DataFrame, movies: DataFrame, minimum: int = MIN_SUPPORT) -> DataFrame:
    """Movies of the movie list with at least ``minimum`` valid ratings: ``movie_id, title, n_ratings``."""
    stats = ops.movie_rating_stats(ratings).select("movie_id", "n_ratings")
    return (movies.select("movie_id", "title").join(stats, "movie_id")
            .where(F.col("n_ratings") >= minimum))


def unrated_candidates(users: DataFrame, supported: DataFrame, rated: DataFrame) -> DataFrame:
    """Every (user, supported movie) pair the user has no row for: ``user_id, movie_id, n_ratings``.

    The product of users and movies is formed block by block. Each user brings the rated movies of
    a block along, so the product is filtered where it is formed and never shuffled.
    """
    wanted = users.select("user_id").distinct()
    items = supported.select("movie_id", "n_ratings")
    n_items = blocks.block_count(items, 4096, min_block=4096)
    n_users = blocks.block_count(wanted, 4096, other=n_items)
    seen = (rated.select("user_id", "movie_id").join(wanted, "user_id", "left_semi")
            .join(items.select("movie_id"), "movie_id", "left_semi").distinct())
    lists = (blocks.assign_pair(seen, "user_id", "movie_id", n_users, n_items)
             .groupBy("user_id", "lb", "rb").agg(F.collect_list("movie_id").alias("seen")))
    left = (blocks.assign_left(wanted, "user_id", n_users, n_items).join(lists, ["user_id", "lb", "rb"], "left")
            .select("lb", "rb", "user_id", F.coalesce("seen", F.array().cast("array<bigint>")).alias("seen")))
    right = blocks.assign_right(items, "movie_id", n_users, n_items)
    return (left.join(right, ["lb", "rb"]).where(~F.array_contains("seen", F.col("movie_id")))
            .select("user_id", "movie_id", "n_ratings"))


def recommend(model: ALSModel, users: DataFrame, supported: DataFrame, rated: DataFrame,
              k: int = 25) -> DataFrame:
    """Top ``k`` unrated supported movies per user, with title and support.

    Returns ``user_id, rank, movie_id, title, prediction, n_ratings``.
    """
    uf = model.userFactors.select(F.col("id").cast("bigint").alias("id"), "features").join(
        users.select(F.col("user_id").alias("id")), "id", "left_semi")
    itf = model.itemFactors.select(F.col("id").cast("bigint").alias("id"), "features").join(
        supported.select(F.col("movie_id").alias("id")), "id", "left_semi")
    top = top_unrated(uf, itf, rated.select("user_id", "movie_id"), k)
    return top.join(supported, "movie_id").select(
        "user_id", "rank", "movie_id", "title", "prediction", "n_ratings")


def unscorable(model_rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests whose user or movie never occurs in ``model_rows``, with the reason."""
    users = model_rows.select(F.col("user_id").alias("u")).distinct()
    items = model_rows.select(F.col("movie_id").alias("m")).distinct()
    tagged = (requests.join(users, requests["user_id"] == users["u"], "left")
              .join(items, requests["movie_id"] == items["m"], "left"))
    reason = (F.when(F.col("u").isNull() & F.col("m").isNull(), F.lit("unknown_both"))
              .when(F.col("u").isNull(), F.lit("unknown_user"))
              .when(F.col("m").isNull(), F.lit("unknown_movie")))
    return (tagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("request_id", "user_id", "movie_id", "reason"))
