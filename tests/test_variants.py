"""Neighbours within a language, recommendations by recent support, errors by user activity."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from marquee.operators import content
from marquee.plans import collaborative
from marquee.plans import content as jobs


def test_neighbours_within_a_language_ignore_all_other_items(spark, sf001):
    got = jobs.similar_by_plot_in_language(spark, sf001)
    assert got.columns == ["query_id", "query_tmdb_id", "rank", "tmdb_id", "title", "score"]
    items = jobs.load_items(spark, sf001, "original_language")
    queries = spark.read.parquet(f"{sf001}/title_queries.parquet")
    for language in ("en", "fr"):
        own = items.where(F.col("original_language") == language)
        expected = content.similar_for_titles(content.plot_vectors(own), own, queries)
        found = got.join(own.select(F.col("tmdb_id").alias("query_tmdb_id")), "query_tmdb_id", "left_semi")
        table = [{(r.query_id, r.query_tmdb_id, r.rank): (r.tmdb_id, round(r.score, 5)) for r in df.collect()}
                 for df in (found, expected)]
        assert table[0] == table[1] and table[0]


def test_a_long_support_window_changes_nothing(spark, sf001):
    usual = {tuple(r) for r in collaborative.recommend_for_new_users(spark, sf001).drop("prediction").collect()}
    wide = collaborative.recommend_with_support_window(spark, sf001, days=100_000)
    assert wide.columns == ["user_id", "rank", "movie_id", "title", "prediction", "n_recent"]
    assert {tuple(r) for r in wide.drop("prediction").collect()} == usual and usual
    log = spark.read.parquet(f"{sf001}/user_ratings.parquet").where("rating * 2 IN (1,2,3,4,5,6,7,8,9,10)").toPandas()
    recent = log[log.rated_at > log.rated_at.max() - pd.Timedelta(days=2000)]
    counts = recent.groupby("movie_id").size()
    narrow = collaborative.recommend_with_support_window(spark, sf001, days=2000).collect()
    assert all(r.n_recent == counts[r.movie_id] >= 25 for r in narrow)


def test_rows_without_a_title_are_on_the_right_side(spark):
    from marquee.operators import catalog
    metadata = spark.createDataFrame([(1, None), (2, None), (3, "c")], "tmdb_id bigint, title string")
    credits = spark.createDataFrame([(1, None), (3, None), (4, None)], "tmdb_id bigint, title string")
    got = sorted(tuple(r) for r in catalog.unmatched_ids(metadata, credits).collect())
    assert got == [(2, "metadata_only", None), (4, "credits_only", None)]
