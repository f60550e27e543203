"""Rating offsets, duplicate movies, the ranking model's training table and yearly refits."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marquee.operators import catalog, history, offsets
from marquee.operators import ratings as ops
from marquee.plans import collaborative, ratings
from marquee.sources.tables import read_table

RATING = "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz"


def _exact_offsets(rows: pd.DataFrame, shrink: float = 0.1) -> dict:
    """The scores from the dense normal equations of all offsets at once."""
    users, u = np.unique(rows.user_id, return_inverse=True)
    movies, m = np.unique(rows.movie_id, return_inverse=True)
    design = np.zeros((len(rows), len(users) + len(movies)))
    design[np.arange(len(rows)), u] = design[np.arange(len(rows)), len(users) + m] = 1
    system = design.T @ design
    system += shrink * np.diag(np.diag(system))
    mean = rows.rating.mean()
    found = mean + np.linalg.solve(system, design.T @ (rows.rating - mean))
    return dict(zip([("user", i) for i in users] + [("movie", i) for i in movies], found))


@pytest.mark.parametrize("seed", [1, 2])
def test_offsets_solve_the_normal_equations(spark, scratch, seed):
    rng = np.random.default_rng(seed)
    rows = pd.DataFrame({"user_id": rng.integers(0, 60, 400), "movie_id": rng.integers(0, 40, 400) ** 2 // 40,
                         "rating": rng.integers(1, 11, 400) / 2}).drop_duplicates(["user_id", "movie_id"])
    # Pairs that share no user or movie with any other rating are the slowest to settle.
    rows = pd.concat([rows, pd.DataFrame({"user_id": [900, 901], "movie_id": [900, 901], "rating": [0.5, 5.0]})])
    got = {(r.kind, r.id): r for r in offsets.rating_offsets(spark.createDataFrame(rows), scratch).collect()}
    want = _exact_offsets(rows)
    assert got.keys() == want.keys()
    assert max(abs(got[k].score - want[k]) for k in want) < 1e-5
    for (kind, i), r in got.items():
        own = rows[rows[f"{kind}_id"] == i].rating
        assert (r.n_ratings, round(r.avg_rating, 9)) == (len(own), round(own.mean(), 9))


def test_offsets_of_no_ratings(spark, scratch):
    assert offsets.rating_offsets(spark.createDataFrame([], RATING), scratch).count() == 0


def test_offsets_of_the_log_balance(spark, sf001):
    scores = ratings.rating_offsets(spark, sf001).toPandas()
    rows = ops.latest_rating_per_pair(read_table(spark, sf001, "user_ratings")).toPandas()
    mean = rows.rating.mean()
    part = {k: scores[scores.kind == k].set_index("id").score - mean for k in ("user", "movie")}
    rows["b"], rows["c"] = rows.user_id.map(part["user"]), rows.movie_id.map(part["movie"])
    for kind, own, other in (("movie", "c", "b"), ("user", "b", "c")):
        rest = (rows.rating - mean - rows[other]).groupby(rows[f"{kind}_id"]).mean()
        assert (rest - 1.1 * part[kind]).abs().max() < 5e-5


def test_repeated_movies_take_the_lowest_id(spark):
    rows = [(4, "Harbor (1995)"), (2, " Harbor (1995)  "), (9, "Harbor (1995)"), (3, "harbor (1995)"), (5, " "), (6, ""),
            (7, None), (8, "Harbor (1995)\t"), (9, "Harbor (1995)")]
    movies = spark.createDataFrame(rows, "movie_id bigint, title string")
    assert sorted(tuple(r) for r in catalog.repeated_movies(movies).collect()) == [(4, 2), (9, 2)]


def test_merging_movies_again_changes_nothing(spark, sf001, scratch):
    first = ratings.merge_duplicate_movies(spark, sf001)
    assert first.where("movie_id != old_movie_id").count() > 0
    out = first.inputFiles()[0].rsplit("/", 2)[0]
    movies = spark.read.parquet(f"{out}/movies")
    assert movies.count() + spark.read.parquet(f"{out}/replaced").count() == read_table(spark, sf001, "movies").count()
    movies.write.parquet(f"{scratch}/movies.parquet")
    first.drop("old_movie_id").write.parquet(f"{scratch}/user_ratings.parquet")
    again = ratings.merge_duplicate_movies(spark, scratch)
    assert again.count() == first.count() and again.where("movie_id != old_movie_id").count() == 0


def test_later_ratings_change_no_training_row(spark, sf001):
    log, movies = read_table(spark, sf001, "user_ratings"), read_table(spark, sf001, "movies")
    early = F.col("rated_at") < F.lit("2020-01-01").cast("timestamp_ntz")
    part = history.ranking_training_table(log.where(early), movies)
    whole = history.ranking_training_table(log, movies).where(early)
    assert part.count() == whole.count() > 0 and part.exceptAll(whole).count() == 0


def test_ratings_at_the_same_time_are_no_history(spark):
    rows = spark.sql(f"""SELECT * FROM VALUES
        (1L, 1L, 4D, TIMESTAMP_NTZ'2020-01-01 10:00:00'), (1L, 2L, 2D, TIMESTAMP_NTZ'2020-01-01 10:00:00'),
        (1L, 3L, 5D, TIMESTAMP_NTZ'2020-01-01 10:00:01'), (1L, 3L, 5D, TIMESTAMP_NTZ'2020-01-01 10:00:01'),
        (2L, 3L, 1D, TIMESTAMP_NTZ'2021-01-01 00:00:00') AS t(user_id, movie_id, rating, rated_at)""")
    movies = spark.createDataFrame([(1, "Drama|War"), (2, "War|"), (3, "War|Drama|War|Comedy")],
                                   "movie_id bigint, genres string")
    got = {(r.user_id, r.movie_id): tuple(r)[4:] for r in history.ranking_training_table(rows, movies).collect()}
    assert got == {(1, 1): (0, None, 0, None, None), (1, 2): (0, None, 0, None, None),
                   (1, 3): (2, 3.0, 0, None, 3.5), (2, 3): (0, None, 1, 5.0, None)}


def test_training_rows_are_dealt_twice(spark, sf001):
    log, movies = read_table(spark, sf001, "user_ratings"), read_table(spark, sf001, "movies")
    plan = history.ranking_training_table(log, movies)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_COL") == 3     # by user once, by movie and day for the rows and their totals
    assert "hashpartitioning(user_id" in plan and "rated_at" not in " ".join(
        line for line in plan.splitlines() if "hashpartitioning" in line)


def test_each_year_is_predicted_from_earlier_ones(spark, sf001):
    got = collaborative.backtest_by_year(spark, sf001).toPandas().set_index("year")
    log = ops.valid_ratings(read_table(spark, sf001, "user_ratings")).toPandas()
    years = log.rated_at.dt.year
    assert list(got.index) == sorted(years.unique())[1:]
    for year, row in got.iterrows():
        train, test = log[years < year], log[years == year]
        known = test[test.user_id.isin(train.user_id) & test.movie_id.isin(train.movie_id)]
        assert (row.n_train, row.n_scored, row.n_dropped) == (len(train), len(known), len(test) - len(known))
        if len(known):
            assert abs(row.mean_rmse - np.sqrt(((known.rating - train.rating.mean()) ** 2).mean())) < 1e-9
            assert row.rmse > 0
        else:
            assert np.isnan(row.rmse) and np.isnan(row.mean_rmse)
