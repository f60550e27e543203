"""Hygiene and statistics over the rating log.

The log arrives in arrival order, with exact repeats, re-ratings, late rows and
bad ratings. Every operator here is a filter, a grouped aggregate or a join, so
map-side partial aggregation absorbs hot keys (one movie holds a tenth of the
log, one user rates far more than anyone else) before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.ratings import is_valid_rating, latest_key, rating_problem

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")

# The documented codes of user profiles.
GENDERS = ("M", "F")
AGE_BANDS = (1, 18, 25, 35, 45, 50, 56)
OCCUPATIONS = tuple(range(0, 21))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows whose rating is on the half-star scale."""
    return ratings.where(is_valid_rating("rating"))


def quarantined_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with a NULL or off-scale rating, with the reason; the complement of valid_ratings."""
    return (ratings.withColumn("reason", rating_problem("rating"))
            .where(F.col("reason").isNotNull())
            .select(*RATING_COLUMNS, "reason"))


def append_ratings(ratings: DataFrame, batch: DataFrame) -> DataFrame:
    """A plain union: no row is merged, replaced or dropped."""
    return ratings.select(*RATING_COLUMNS).unionByName(batch.select(*RATING_COLUMNS))


def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """One row per (user, movie): the latest ``rated_at``, then the greatest rating.

    One grouped hash aggregate with partial aggregation, independent of arrival
    order: ``max_by`` over a single number that orders by time, then rating.
    """
    return (valid_ratings(ratings).groupBy("user_id", "movie_id")
            .agg(F.max_by("rating", latest_key()).alias("rating"),
                 F.max("rated_at").alias("rated_at"),
                 F.count(F.lit(1)).alias("n_versions")))


def upsert_ratings(ratings: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch into the table keyed by (user, movie); each pair keeps its latest valid row.

    At equal ``rated_at`` the batch row wins, then the greater rating. Applying the
    same batch again leaves the result unchanged.
    """
    old = valid_ratings(ratings).select(*RATING_COLUMNS, F.lit(0).alias("src"))
    new = valid_ratings(batch).select(*RATING_COLUMNS, F.lit(1).alias("src"))
    return (old.unionByName(new).groupBy("user_id", "movie_id")
            .agg(F.max_by("rating", latest_key(src=F.col("src"))).alias("rating"),
                 F.max("rated_at").alias("rated_at")))


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Count and mean of the valid ratings of each movie, unknown movie ids included."""
    return (valid_ratings(ratings).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")))


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per-user activity over valid ratings.

    Catalyst plans the distinct movie count as an aggregate on (user, movie) first,
    so the heaviest user is reduced map-side before its rows are grouped.
    """
    return valid_ratings(ratings).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.countDistinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("avg_rating"),
        F.min("rated_at").alias("first_rated_at"), F.max("rated_at").alias("last_rated_at"))


def users_below_min_ratings(ratings: DataFrame, minimum: int = 20) -> DataFrame:
    """Users with fewer than ``minimum`` distinct validly rated movies."""
    pairs = valid_ratings(ratings).select("user_id", "movie_id").distinct()
    return (pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_movies"))
            .where(F.col("n_movies") < minimum))


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating rows whose movie id is not in the movie list, whatever their rating."""
    return ratings.join(movies.select("movie_id"), "movie_id", "left_anti").select(*RATING_COLUMNS)


def profile_problems(profiles: DataFrame) -> DataFrame:
    """Each profile row with ``problem``: NULL when valid, else the first failed check."""
    gender_ok = F.coalesce(F.col("gender").isin(*GENDERS), F.lit(False))
    age_ok = F.coalesce(F.col("age").isin(*AGE_BANDS), F.lit(False))
    occupation_ok = F.coalesce(F.col("occupation").isin(*OCCUPATIONS), F.lit(False))
    problem = (F.when(~gender_ok, F.lit("gender")).when(~age_ok, F.lit("age"))
               .when(~occupation_ok, F.lit("occupation")))
    return profiles.select("user_id", "gender", "age", "occupation", "zip",
                           problem.alias("problem"))


def rated_recently(ratings: DataFrame, days: int) -> DataFrame:
    """Valid ratings of the last ``days`` times 24 hours before the latest valid one."""
    valid = valid_ratings(ratings)
    start = valid.agg((F.max("rated_at") - F.make_dt_interval(F.lit(days))).alias("start")).scalar()
    return valid.where(F.col("rated_at") > start)
