"""What was known about a user and a movie before each rating was given."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.ratings import epoch_micros
from marquee.operators import ratings as ops

NO_GENRES = "(no genres listed)"


def earlier(keys: list[str]) -> tuple[Column, Column]:
    """Count and sum of ``rating`` over the rows of the same ``keys`` with an earlier time ``micros``."""
    past = Window.partitionBy(*keys).orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    return F.count("rating").over(past), F.coalesce(F.sum("rating").over(past), F.lit(0.0))


def with_movie_history(rows: DataFrame, genres: DataFrame) -> DataFrame:
    """``rows`` with ``movie_count`` and ``movie_mean`` of the movie's earlier ratings, and its ``genres``.

    ``rows`` are partitioned by ``movie_id, day``. Days are added up first and running totals taken over
    them. Only rows of one movie and day are then put in order together, so a movie with a large share of
    all ratings is spread over many tasks.
    """
    days = rows.groupBy("movie_id", "day").agg(F.count("*").alias("n"), F.sum("rating").alias("s"))
    past = Window.partitionBy("movie_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("movie_id", "day", F.coalesce(F.sum("n").over(past), F.lit(0)).alias("n_past"),
                       F.coalesce(F.sum("s").over(past), F.lit(0.0)).alias("s_past")).join(genres, "movie_id", "left")
    n_today, today = earlier(["movie_id", "day"])
    n = F.col("n_past") + n_today
    return rows.join(days, ["movie_id", "day"]).select(
        *ops.RATING_COLUMNS, "micros", "genres", n.alias("movie_count"),
        F.try_divide(F.col("s_past") + today, n).alias("movie_mean"))


def movie_genres(movies: DataFrame) -> DataFrame:
    """``movie_id, genre``: the distinct genre names of each listed movie."""
    names = movies.select("movie_id", F.explode(F.split("genres", r"\|")).alias("genre"))
    return names.where(~F.col("genre").isin("", NO_GENRES)).distinct()


def ranking_training_table(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every distinct valid rating with the earlier ratings of its user, its movie and the user's taste.

    ``taste_mean`` averages the user's earlier mean in each genre of the movie, genres without earlier
    ratings left out. Ratings given at the same time don't count for each other. Later ratings change no row.

    The log is dealt twice: by movie and day, and then by user. A user's genres are told apart within the
    task that holds the user.
    """
    rows = (ops.valid_ratings(ratings).select(*ops.RATING_COLUMNS, F.to_date("rated_at").alias("day"))
            .repartition("movie_id", "day").distinct().withColumn("micros", epoch_micros("rated_at")))
    genres = movie_genres(movies).groupBy("movie_id").agg(F.collect_list("genre").alias("genres"))
    n, total = earlier(["user_id"])
    known = with_movie_history(rows, genres).repartition("user_id").withColumns(
        {"user_count": n, "user_mean": F.try_divide(total, n)})
    n, total = earlier(["user_id", "genre"])
    by_genre = known.withColumn("genre", F.explode_outer("genres")).withColumn(
        "genre_mean", F.when(F.col("genre").isNotNull(), F.try_divide(total, n)))
    facts = ["user_count", "user_mean", "movie_count", "movie_mean"]
    return by_genre.groupBy(*ops.RATING_COLUMNS).agg(
        *(F.first(c).alias(c) for c in facts), F.avg("genre_mean").alias("taste_mean")).select(
        "user_id", "movie_id", "rated_at", "rating", *facts, "taste_mean")
