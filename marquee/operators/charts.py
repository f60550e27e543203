"""Weighted-rating charts and the trending list.

The chart shrinks each movie's mean vote R toward the global mean C by its vote
count v, against a minimum-votes threshold m (a quantile of the vote counts):
``score = v/(v+m)·R + m/(v+m)·C``. C and m cover all items, before the vote filter.

C and m are scalar subqueries: Spark computes the one-row aggregate once and uses
its values as constants in the scoring stage, so no join is needed to attach them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.records import parse_records
from marquee.functions.scoring import weighted_rating
from marquee.operators.ranking import global_rank, top_k, top_k_per_group


def _score_order(id_col: str) -> list[Column]:
    return [F.round("score", 6).desc_nulls_last(), F.col(id_col).asc()]


def chart_constants(items: DataFrame, quantile: float = 0.9) -> DataFrame:
    """One row: mean vote ``c``, exact quantile ``m`` of the vote counts, item counts.

    ``percentile`` is exact and linearly interpolated; it keeps one entry per
    distinct vote count, which stays small however many items there are.
    """
    consts = items.agg(F.avg("vote_average").alias("c"),
                       F.percentile("vote_count", quantile).alias("m"),
                       F.count(F.lit(1)).alias("n_items"))
    m = consts.select("m").scalar()
    n_qualified = items.where(F.col("vote_count") >= m).agg(F.count(F.lit(1))).scalar()
    return consts.select("c", "m", "n_items", n_qualified.alias("n_qualified"))


def qualified_scores(items: DataFrame, quantile: float = 0.9, votes: str = "vote_count",
                     mean_vote: str = "vote_average") -> DataFrame:
    """Items with at least ``m`` votes, with their weighted ``score``."""
    consts = items.agg(F.struct(F.avg(mean_vote).alias("c"),
                                F.percentile(votes, quantile).alias("m")).alias("k"))
    k = consts.scalar()
    return (items.where(F.col(votes) >= k["m"])
            .withColumn("score", weighted_rating(F.col(votes), F.col(mean_vote), k["m"], k["c"])))


def weighted_chart(items: DataFrame, quantile: float = 0.9, k: int = 10) -> DataFrame:
    """The top ``k`` qualifying items by weighted rating."""
    scored = qualified_scores(items, quantile)
    return top_k(scored, _score_order("tmdb_id"), k).select(
        "rank", "tmdb_id", "title", "vote_count", "vote_average", "score")


def qualified_items_scored(items: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Every qualifying item, scored and ranked 1..n."""
    scored = qualified_scores(items, quantile).select(
        "tmdb_id", "title", "vote_count", "vote_average", "score")
    return global_rank(scored, _score_order("tmdb_id")).select(
        "rank", "tmdb_id", "title", "vote_count", "vote_average", "score")


def trending(items: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` most popular items."""
    return top_k(items, [F.col("popularity").desc_nulls_last(), F.col("tmdb_id").asc()], k).select(
        "rank", "tmdb_id", "title", "popularity")


def ratings_chart(stats: DataFrame, movies: DataFrame, quantile: float = 0.9,
                  k: int = 10) -> DataFrame:
    """The weighted chart computed from rating statistics of the movies in the movie list.

    ``stats`` holds ``movie_id, n_ratings, avg_rating``: rating counts act as votes and
    mean stars as the mean vote.
    """
    rated = (stats.join(movies.select("movie_id", "title"), "movie_id", "inner")
             .select("movie_id", "title", F.col("n_ratings").alias("vote_count"),
                     F.col("avg_rating").alias("vote_average")))
    scored = qualified_scores(rated, quantile)
    return top_k(scored, _score_order("movie_id"), k).select(
        "rank", "movie_id", "title", "vote_count", "vote_average", "score")


def chart_by_genre(items: DataFrame, quantile: float = 0.9, k: int = 10) -> DataFrame:
    """The weighted chart within each genre, with C and m computed per genre.

    An item belongs to every distinct genre name of its parsed genres cell. The
    per-genre constants are a grouped aggregate joined back on the genre; the
    top-k keeps at most ``k`` rows per genre per task before the final shuffle,
    so a genre holding most of the catalog does not land in one task whole.
    """
    genres = parse_records("genres")
    member = (items.select("tmdb_id", "title", "vote_count", "vote_average",
                           F.explode(F.array_distinct(F.transform(genres, lambda g: g["name"])))
                           .alias("genre"))
              .where(F.col("genre").isNotNull()))
    consts = member.groupBy("genre").agg(F.avg("vote_average").alias("c_g"),
                                         F.percentile("vote_count", quantile).alias("m_g"))
    scored = (member.join(consts, "genre")
              .where(F.col("vote_count") >= F.col("m_g"))
              .withColumn("score", weighted_rating(F.col("vote_count"), F.col("vote_average"),
                                                   F.col("m_g"), F.col("c_g"))))
    return top_k_per_group(scored, ["genre"], _score_order("tmdb_id"), k).select(
        "genre", "rank", "tmdb_id", "title", "score")


def approx_vote_threshold(items: DataFrame, quantile: float = 0.9,
                          accuracy: int = 10000) -> DataFrame:
    """An approximate vote threshold with rank error at most ``1/accuracy`` of the items.

    ``percentile_approx`` keeps a bounded sketch per task and returns a stored value,
    so memory does not grow with the number of distinct vote counts.
    """
    approx = items.agg(F.percentile_approx("vote_count", quantile, accuracy)
                       .cast("double").alias("m_approx"))
    m = approx.scalar()
    n_qualified = items.where(F.col("vote_count") >= m).agg(F.count(F.lit(1))).scalar()
    return approx.select("m_approx", n_qualified.alias("n_qualified"))


def grouped_ratings_chart(stats: DataFrame, movies: DataFrame, group: str,
                          quantile: float = 0.9, k: int = 10) -> DataFrame:
    """The rating-log chart within each value of ``group``, constants per group.

    ``stats`` holds ``<group>, movie_id, n_ratings, avg_rating``; only movies of the
    movie list take part. Per group, C is the mean of the movies' mean ratings and
    m the exact quantile of their rating counts.
    """
    rated = (stats.join(movies.select("movie_id", "title"), "movie_id", "inner")
             .select(group, "movie_id", "title", F.col("n_ratings").alias("vote_count"),
                     F.col("avg_rating").alias("vote_average")))
    consts = rated.groupBy(group).agg(F.avg("vote_average").alias("c_g"),
                                      F.percentile("vote_count", quantile).alias("m_g"))
    scored = (rated.join(consts, group)
              .where(F.col("vote_count") >= F.col("m_g"))
              .withColumn("score", weighted_rating(F.col("vote_count"), F.col("vote_average"),
                                                   F.col("m_g"), F.col("c_g"))))
    return top_k_per_group(scored, [group], _score_order("movie_id"), k).select(
        group, "rank", "movie_id", "title", "vote_count", "vote_average", "score")
