"""The weighted chart on a hand-made catalog whose answers are worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.operators import charts


@pytest.fixture()
def items(spark):
    rows = [(1, "a", 10, 9.0, 1.0), (2, "b", 20, 8.0, 5.0), (3, "c", 30, 7.0, 3.0),
            (4, "d", 40, 6.0, 4.0), (5, "e", 1000, 5.0, 2.0)]
    return spark.createDataFrame(rows, "tmdb_id bigint, title string, vote_count bigint, "
                                       "vote_average double, popularity double")


def test_constants_are_exact_interpolated_quantile(items):
    row = charts.chart_constants(items).first()
    assert row["c"] == pytest.approx(7.0)
    assert row["m"] == pytest.approx(616.0)
    assert (row["n_items"], row["n_qualified"]) == (5, 1)


def test_chart_at_quantile_09(items):
    rows = charts.weighted_chart(items, 0.9).collect()
    assert [(r["rank"], r["tmdb_id"]) for r in rows] == [(1, 5)]
    assert rows[0]["score"] == pytest.approx(5.762376, abs=1e-6)


def test_chart_at_median(items):
    rows = charts.weighted_chart(items, 0.5).collect()
    assert [r["tmdb_id"] for r in rows] == [3, 4, 5]
    assert [round(r["score"], 6) for r in rows] == [7.0, 6.428571, 5.058252]


def test_all_qualified_ranks_match_top_k(items):
    full = charts.qualified_items_scored(items, 0.5).orderBy("rank").collect()
    top = charts.weighted_chart(items, 0.5).orderBy("rank").collect()
    assert [(r["rank"], r["tmdb_id"]) for r in full] == [(r["rank"], r["tmdb_id"]) for r in top]


def test_zero_denominator_scores_null(spark):
    df = spark.createDataFrame([(1, "a", 0, 0.0), (2, "b", 0, 0.0)],
                               "tmdb_id bigint, title string, vote_count bigint, vote_average double")
    rows = charts.weighted_chart(df).collect()
    assert [r["score"] for r in rows] == [None, None]
    assert [r["tmdb_id"] for r in rows] == [1, 2]


def test_trending_breaks_ties_by_id(items):
    df = items.withColumn("popularity", F.lit(1.0))
    assert [r["tmdb_id"] for r in charts.trending(df, 3).collect()] == [1, 2, 3]


def test_genre_chart_uses_per_genre_constants(spark):
    g = '[{"id": 1, "name": "Drama"}]'
    rows = [(1, "a", 10, 9.0, g), (2, "b", 20, 8.0, g), (3, "c", 30, 7.0, g),
            (4, "d", 40, 6.0, g), (5, "e", 1000, 5.0, g), (6, "f", 5, 1.0, "oops")]
    df = spark.createDataFrame(rows, "tmdb_id bigint, title string, vote_count bigint, "
                                     "vote_average double, genres string")
    out = charts.chart_by_genre(df).collect()
    assert [(r["genre"], r["tmdb_id"]) for r in out] == [("Drama", 5)]
    assert out[0]["score"] == pytest.approx(5.762376, abs=1e-6)


def test_approximate_threshold_is_a_stored_value_within_rank_error(spark):
    n = 20000
    df = spark.range(n).select(F.col("id").alias("tmdb_id"),
                               ((F.col("id") * 7919) % 5003).alias("vote_count"))
    row = charts.approx_vote_threshold(df).first()
    m = row["m_approx"]
    lo = df.where(F.col("vote_count") < m).count()
    hi = df.where(F.col("vote_count") <= m).count()
    assert hi >= 0.899 * n - 1 and lo <= 0.901 * n + 1
    assert row["n_qualified"] == df.where(F.col("vote_count") >= m).count()


def test_global_rank_numbers_rows_in_order_across_partitions(spark):
    from marquee.operators.ranking import global_rank
    df = spark.range(5000).select(F.col("id"), ((F.col("id") * 37) % 101).alias("v")).repartition(7)
    ranked = global_rank(df, [F.col("v").desc(), F.col("id").asc()]).toPandas()
    expected = ranked.sort_values(["v", "id"], ascending=[False, True])["id"].tolist()
    assert ranked.sort_values("rank")["id"].tolist() == expected
    assert sorted(ranked["rank"]) == list(range(1, 5001))
