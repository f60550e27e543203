"""The items table (metadata joined to credits) and lookups and counts over the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.ratings import is_valid_rating

METADATA_COLUMNS = ("tmdb_id", "title", "overview", "vote_average", "vote_count",
                    "popularity", "keywords", "genres")


def join_items(metadata: DataFrame, credits: DataFrame, *more: str) -> DataFrame:
    """Metadata inner-joined to credits on ``tmdb_id``: the items table.

    Metadata columns are kept as stored; the credits title, cast and crew come
    along unparsed as ``credits_title``, ``cast`` and ``crew``. ``more`` names further
    metadata columns to keep.
    """
    right = credits.select("tmdb_id", F.col("title").alias("credits_title"), "cast", "crew")
    return metadata.select(*METADATA_COLUMNS, *more).join(right, "tmdb_id", "inner")


def unmatched_ids(metadata: DataFrame, credits: DataFrame) -> DataFrame:
    """Ids present in only one of metadata and credits, tagged by the side holding them."""
    left = metadata.select("tmdb_id", F.struct("title").alias("m"))
    right = credits.select("tmdb_id", F.struct("title").alias("c"))
    joined = left.join(right, "tmdb_id", "full_outer").where(F.col("m").isNull() | F.col("c").isNull())
    side = F.when(F.col("c").isNull(), F.lit("metadata_only")).otherwise(F.lit("credits_only"))
    return joined.select("tmdb_id", side.alias("side"), F.coalesce("m.title", "c.title").alias("title"))


def resolve_titles(queries: DataFrame, items: DataFrame) -> DataFrame:
    """(query_id, title, tmdb_id) for every item whose title equals the query title exactly."""
    return (queries.select("query_id", "title")
            .join(items.select("title", "tmdb_id"), "title", "inner")
            .select("query_id", "title", "tmdb_id"))


def repeated_titles(metadata: DataFrame) -> DataFrame:
    """Titles held by two or more rows, with the count and the ascending ids."""
    return (metadata.groupBy("title")
            .agg(F.count(F.lit(1)).alias("n_items"),
                 F.array_sort(F.collect_list("tmdb_id")).alias("tmdb_ids"))
            .where(F.col("n_items") >= 2))


def dataset_counts(ratings: DataFrame, movies: DataFrame, metadata: DataFrame,
                   credits: DataFrame) -> DataFrame:
    """One row of headline sizes; each count is its own scalar subquery."""
    valid = is_valid_rating("rating")
    r = ratings.agg(
        F.count(F.lit(1)).alias("n_rating_rows"),
        F.count(F.when(valid, 1)).alias("n_valid_ratings"),
        F.countDistinct("user_id").alias("n_users"))
    rated = (ratings.where(valid).select("movie_id").distinct()
             .agg(F.count(F.lit(1))).scalar())
    n_items = (metadata.select("tmdb_id").join(credits.select("tmdb_id"), "tmdb_id", "left_semi")
               .agg(F.count(F.lit(1))).scalar())
    return r.select(
        "n_rating_rows", "n_valid_ratings", "n_users",
        rated.alias("n_rated_movies"),
        movies.agg(F.count(F.lit(1))).scalar().alias("n_movies"),
        metadata.agg(F.count(F.lit(1))).scalar().alias("n_metadata"),
        credits.agg(F.count(F.lit(1))).scalar().alias("n_credits"),
        n_items.alias("n_items"))


def repeated_movies(movies: DataFrame) -> DataFrame:
    """``movie_id, kept_id``: each movie listed again under a higher id, with the lowest id of its title.

    Titles are equal but for spaces at their ends; blank ones match no other. An id listed several
    times counts under the first of its titles in order.
    """
    listed = (movies.groupBy("movie_id").agg(F.min(F.trim(F.coalesce("title", F.lit("")))).alias("title"))
              .where(F.col("title") != ""))
    kept = listed.groupBy("title").agg(F.min("movie_id").alias("kept_id"), F.count("*").alias("n")).where("n > 1")
    return listed.join(kept, "title").where("movie_id > kept_id").select("movie_id", "kept_id")
