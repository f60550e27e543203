"""How good each movie is and how generously each user rates, told apart.

A rating is taken as the overall mean plus an offset of its user and one of its movie. The offsets
minimise the squared errors plus ``shrink`` times the squared offsets, summed over all ratings. At
the minimum ``(1 + shrink) * c`` is the movie's mean of ``rating - mean - b``, and likewise for users.
Putting the users' equations into the movies' leaves one equation per movie, made of means alone. It
is solved by conjugate gradients: each step is one pass over the ratings, and its vectors are small
tables of movies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.sinks import write_table


def rating_offsets(ratings: DataFrame, out: str, shrink: float = 0.1, tolerance: float = 1e-5) -> DataFrame:
    """``kind, id, n_ratings, avg_rating, score``: the overall mean plus the offset of each user and movie.

    ``ratings`` holds one ``user_id, movie_id, rating`` row per pair. Scores are within
    ``tolerance`` of the exact ones. Steps are written below ``out``; no ratings give no rows.
    """
    mean = ratings.agg(F.avg("rating")).first()[0] or 0.0
    keep = 1 + shrink
    # Kept in the order of users, so that their means need neither a shuffle nor a sort in each step.
    rows = (ratings.select("user_id", "movie_id", "rating", (F.col("rating") - mean).alias("dev"))
            .repartition("user_id").sortWithinPartitions("user_id").persist())
    user_mean = Window.partitionBy("user_id")

    def through_users(direction: DataFrame) -> DataFrame:
        """For each movie, the mean over its ratings of their users' mean ``p``."""
        return (rows.join(direction.select("movie_id", "p"), "movie_id")
                .select("movie_id", F.avg("p").over(user_mean).alias("p"))
                .groupBy("movie_id").agg(F.avg("p").alias("back")))

    start = (rows.select("movie_id", "rating", (F.col("dev") - F.avg("dev").over(user_mean) / keep).alias("r"))
             .groupBy("movie_id").agg(F.count("*").alias("n"), F.avg("rating").alias("avg_rating"), F.avg("r").alias("r")))
    state = write_table(start.select("*", F.lit(0.0).alias("c"), F.col("r").alias("p")), f"{out}/step-0")
    size = F.sum(F.col("n") * F.col("r") * F.col("r"))
    left, worst = state.agg(size, F.max(F.abs("r"))).first()
    # No offset is further from the exact one than the largest remainder over this bound.
    bound = keep - 1 / keep
    step = 0
    while worst and worst > tolerance / 2 * bound:
        step += 1
        state = write_table(state.join(through_users(state), "movie_id")
                            .withColumn("q", keep * F.col("p") - F.col("back") / keep).drop("back"), f"{out}/step-{step}")
        length = left / state.agg(F.sum(F.col("n") * F.col("p") * F.col("q"))).first()[0]
        state = state.withColumns({"c": F.col("c") + length * F.col("p"), "r": F.col("r") - length * F.col("q")})
        before, (left, worst) = left, state.agg(size, F.max(F.abs("r"))).first()
        state = state.withColumn("p", F.col("r") + left / before * F.col("p")).drop("q")

    movies = state.select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"), F.col("n").alias("n_ratings"),
                          "avg_rating", (mean + F.col("c")).alias("score"))
    users = (rows.join(state.select("movie_id", "c"), "movie_id").groupBy("user_id")
             .agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("avg_rating"),
                  (mean + F.avg(F.col("dev") - F.col("c")) / keep).alias("score"))
             .select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "n_ratings", "avg_rating", "score"))
    result = write_table(users.unionByName(movies), f"{out}/offsets")
    rows.unpersist()
    return result
