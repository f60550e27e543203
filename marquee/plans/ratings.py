"""Rating-log jobs over a folder of stored tables: hygiene, statistics, splits, merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import catalog, charts, co_rating, evaluation, history, offsets
from marquee.operators import ratings as ops
from marquee.sources import merged, sinks
from marquee.sources.tables import RATINGS_SCHEMA, content_key, job_dir, read_table


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_ratings")


def movie_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean of each movie's valid ratings: the support behind recommendation filters."""
    return ops.movie_rating_stats(_ratings(spark, folder))


def user_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user activity: ratings, distinct movies, mean rating, first and last rating time."""
    return ops.user_rating_stats(_ratings(spark, folder))


def users_below_min_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Users with fewer than 20 distinct validly rated movies."""
    return ops.users_below_min_ratings(_ratings(spark, folder))


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows whose movie id is not in the movie list."""
    return ops.orphan_ratings(_ratings(spark, folder), read_table(spark, folder, "movies"))


def quarantined_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows with a NULL or off-scale rating, with the reason."""
    return ops.quarantined_ratings(_ratings(spark, folder))


def latest_rating_per_pair(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated ratings table, written and read back."""
    out = job_dir(spark, "latest-ratings", folder)
    return sinks.write_table(ops.latest_rating_per_pair(_ratings(spark, folder)), f"{out}/ratings")


def ratings_weighted_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 by weighted rating computed from the rating log itself."""
    stats = ops.movie_rating_stats(_ratings(spark, folder))
    return charts.ratings_chart(stats, read_table(spark, folder, "movies"))


def load_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles with their first failed check; valid and rejected rows are written apart."""
    out = job_dir(spark, "profiles", folder)
    checked = sinks.write_table(ops.profile_problems(read_table(spark, folder, "user_profiles")),
                                f"{out}/checked")
    sinks.write_table(checked.where(F.col("problem").isNull()).drop("problem"), f"{out}/profiles")
    sinks.write_table(checked.where(F.col("problem").isNotNull()), f"{out}/rejected")
    return checked


def _write_parts(split: DataFrame, out: str) -> DataFrame:
    """Write the parts of a split in one pass, one ``part=<name>`` folder each."""
    split.write.partitionBy("part").parquet(out)
    return split.sparkSession.read.parquet(out).select(*split.columns)


def split_ratings_three_way(spark: SparkSession, folder: str) -> DataFrame:
    """All rows tagged train, validation or test (6:2:2), each part written to its folder."""
    out = job_dir(spark, "split-622", folder)
    return _write_parts(evaluation.three_way(_ratings(spark, folder)), out)


def split_ratings_two_way(spark: SparkSession, folder: str) -> DataFrame:
    """All rows tagged train or test (8:2) by the md5 bucket of their pair."""
    return evaluation.two_way(_ratings(spark, folder))


def mean_baseline_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE of the training mean on the validation and test parts of the 6:2:2 split."""
    tagged = evaluation.three_way(ops.valid_ratings(_ratings(spark, folder)))
    return evaluation.mean_baselines(tagged, ("validation", "test"))


def append_new_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The rating table with the new batch appended; a rerun does not append it again.

    A batch is named by its content, so other ratings under the same table name are another batch.
    """
    table = job_dir(spark, "appended-ratings", folder, fresh=False)
    new = read_table(spark, folder, "new_ratings").select(*ops.RATING_COLUMNS)
    batch = content_key(new)
    sinks.append_batch(new, table, batch)
    stored = spark.read.schema(RATINGS_SCHEMA).parquet(f"{table}/batch_id={batch}")
    return ops.append_ratings(_ratings(spark, folder), stored)


def upsert_new_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table keyed by (user, movie) after merging the new batch into it.

    The first run for a rating log fills the table from it; later ones only merge the batch.
    """
    log = _ratings(spark, folder).select(*ops.RATING_COLUMNS)
    table = f"{job_dir(spark, 'merged-ratings', folder, fresh=False)}/{content_key(log)}"
    if not merged.exists(spark, table):
        merged.merge(log, table)
    merged.merge(read_table(spark, folder, "new_ratings"), table)
    return merged.read(spark, table)


def demographic_chart(spark: SparkSession, folder: str) -> DataFrame:
    """The rating-log chart per age band, from the ratings of users with a valid profile.

    Demographic filtering: what users of one age band rate highly, with the chart's
    shrinkage toward that band's own mean.
    """
    profiles = ops.profile_problems(read_table(spark, folder, "user_profiles")).where(
        F.col("problem").isNull()).select("user_id", "age")
    rows = ops.valid_ratings(_ratings(spark, folder)).join(profiles, "user_id")
    stats = rows.groupBy("age", "movie_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                                F.avg("rating").alias("avg_rating"))
    return charts.grouped_ratings_chart(stats, read_table(spark, folder, "movies"), "age")


def rating_neighbours_all_movies(spark: SparkSession, folder: str) -> DataFrame:
    """For every movie, the ten that the same users rate most alike, written as a lookup table."""
    out = job_dir(spark, "rating-neighbours", folder)
    movies = read_table(spark, folder, "movies").select("movie_id", "title").distinct()
    current = ops.latest_rating_per_pair(_ratings(spark, folder))
    # A user's mean covers movies that the list lacks; their vectors are not needed after that.
    rows = sinks.write_table(co_rating.deviations(current).join(movies, "movie_id", "left_semi"), f"{out}/deviations")
    near = co_rating.rated_alike(rows).join(movies, "movie_id")
    return sinks.write_table(near.select("query_movie_id", "rank", "movie_id", "title", "score", "n_common"),
                             f"{out}/neighbours")


def merge_duplicate_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The rating log with movies that are listed under several ids brought under the lowest one.

    Writes the movie list without the repeated entries, each dropped id with the one that replaces it,
    and the ratings. All ratings stay, also those that a user gave under two ids.
    """
    out = job_dir(spark, "merged-movies", folder)
    movies = read_table(spark, folder, "movies")
    replaced = sinks.write_table(catalog.repeated_movies(movies), f"{out}/replaced")
    sinks.write_table(movies.join(replaced, "movie_id", "left_anti").select(*movies.columns), f"{out}/movies")
    merged_rows = _ratings(spark, folder).join(replaced, "movie_id", "left").select(
        "user_id", F.coalesce("kept_id", "movie_id").alias("movie_id"), F.col("movie_id").alias("old_movie_id"),
        "rating", "rated_at")
    return sinks.write_table(merged_rows, f"{out}/ratings")


def ranking_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating with what was known about its user and movie before it was given, written."""
    rows = history.ranking_training_table(_ratings(spark, folder), read_table(spark, folder, "movies"))
    return sinks.write_table(rows, f"{job_dir(spark, 'ranking-training', folder)}/rows")


def rating_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Fair scores of movies and the generosity of users, from the current rating of each pair, written."""
    out = job_dir(spark, "rating-offsets", folder)
    current = sinks.write_table(ops.latest_rating_per_pair(_ratings(spark, folder)), f"{out}/current")
    return offsets.rating_offsets(current, out)
