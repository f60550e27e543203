"""Physical-plan properties of the jobs: no nested-loop products, no per-row Python."""

from __future__ import annotations

import pytest

from marquee.plans import content, ratings

LAZY_JOBS = [
    content.unmatched_metadata_credits, content.dataset_counts, content.resolve_titles,
    content.chart_constants, content.weighted_chart, content.qualified_items_scored,
    content.trending_now, content.weighted_chart_by_genre, content.approx_vote_threshold,
    content.credit_people, content.movie_directors, content.metadata_features,
    content.invalid_list_cells, content.overview_tfidf, content.soup_term_counts,
    ratings.movie_rating_stats, ratings.user_rating_stats, ratings.users_below_min_ratings,
    ratings.orphan_ratings, ratings.quarantined_ratings, ratings.ratings_weighted_chart,
    ratings.mean_baseline_rmse, ratings.split_ratings_two_way,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_products_or_row_udfs(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_rating_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(ratings.movie_rating_stats(spark, sf001))
    assert "In(rating, [0.5" in plan and "IsNotNull(rating)" in plan
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan


def test_top_k_is_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(content.weighted_chart(spark, sf001))
    assert "TakeOrderedAndProject" in _plan(content.trending_now(spark, sf001))


def test_per_group_top_k_is_limited_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in _plan(content.weighted_chart_by_genre(spark, sf001))


def test_block_products_are_cogroups_not_cross_joins(spark, sf001):
    from pyspark.sql import functions as F
    from marquee.operators import collaborative as cf
    from marquee.operators import content as cops
    from marquee.operators import ratings as ops
    from marquee.sources.tables import read_table
    items = content.load_items(spark, sf001)
    near = cops.all_item_neighbours(cops.plot_vectors(items), items)
    valid = ops.valid_ratings(read_table(spark, sf001, "user_ratings"))
    model = cf.fit(valid, 2)
    supported = cf.support(valid, read_table(spark, sf001, "movies"), 5)
    recs = cf.recommend(model, valid.select("user_id").distinct(), supported,
                        valid.select("user_id", "movie_id"))
    cands = cf.unrated_candidates(valid.select("user_id").distinct(), supported,
                                  valid.select("user_id", "movie_id"))
    for df in (near, recs):
        plan = _plan(df)
        assert "FlatMapCoGroupsInPandas" in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in _plan(cands) and "BroadcastNestedLoopJoin" not in _plan(cands)
    assert recs.where(F.col("rank") > 25).count() == 0


def test_the_product_of_users_and_movies_is_not_shuffled(spark, sf001):
    from marquee.plans import collaborative
    plan = _plan(collaborative.unrated_candidates(spark, sf001)).split("== Initial Plan ==")[-1]
    top = plan[: plan.index("Exchange")]
    assert "Join" in top and "array_contains" in plan    # nothing above the join of the blocks moves rows
