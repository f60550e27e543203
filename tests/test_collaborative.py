"""ALS fitting, scoring, recommendation and model round trips."""

from __future__ import annotations

import datetime as dt
import time

import numpy as np
import pytest

from marquee.operators import collaborative as cf
from marquee.operators import ratings as ops
from marquee.plans import collaborative as jobs
from marquee.sources import sinks
from marquee.sources.tables import read_table

SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp"
T0 = dt.datetime(2020, 1, 1)


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    valid = ops.valid_ratings(read_table(spark, sf001, "user_ratings"))
    return valid, cf.fit(valid, 4)


def _shuffle_files(spark) -> set[str]:
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}


def test_earlier_fits_leave_no_shuffle_files(spark, sf001):
    valid = ops.valid_ratings(read_table(spark, sf001, "user_ratings"))
    before = _shuffle_files(spark)
    cf.fit(valid, 4, max_iter=5)
    first = _shuffle_files(spark) - before
    # Those of the ratings by user and by movie and of the last iteration, not of all five.
    assert 0 < len({f.split("/shuffle_")[1].split("_")[0] for f in first}) <= 8
    for _ in range(2):
        cf.fit(valid, 4, max_iter=1)
    deadline = time.time() + 20
    while first & _shuffle_files(spark) and time.time() < deadline:
        time.sleep(0.2)
    assert not first & _shuffle_files(spark)


def test_prediction_is_dot_product_of_factors(fitted):
    valid, model = fitted
    pred = cf.predict(model, valid.limit(50)).toPandas()
    users = {r["id"]: np.array(r["features"]) for r in model.userFactors.collect()}
    items = {r["id"]: np.array(r["features"]) for r in model.itemFactors.collect()}
    for r in pred.itertuples():
        assert r.prediction == pytest.approx(float(users[r.user_id] @ items[r.movie_id]), rel=1e-5)


def test_unknown_pairs_are_dropped_and_counted(spark, fitted):
    valid, model = fitted
    known = valid.select("user_id", "movie_id").first()
    pairs = spark.createDataFrame([(known[0], known[1], 1.0), (10**8, known[1], 1.0),
                                   (known[0], 10**8, 1.0)], "user_id bigint, movie_id bigint, rating double")
    res = cf.holdout(model, pairs).first()
    assert (res["n_scored"], res["n_dropped"]) == (1, 2)
    one = cf.predict(model, pairs.limit(1)).collect()
    assert [(r["user_id"], r["movie_id"]) for r in one] == [(known[0], known[1])]


def test_saved_model_predicts_the_same(spark, fitted, scratch):
    valid, model = fitted
    path = sinks.save_model(model, f"{scratch}/model")
    with pytest.raises(Exception):
        sinks.save_model(model, path)
    sinks.save_model(model, path, overwrite=True)
    loaded = sinks.load_model(path)
    pairs = valid.select("user_id", "movie_id").distinct()
    a = cf.predict(model, pairs).toPandas()
    b = cf.predict(loaded, pairs).toPandas()
    both = a.merge(b, on=["user_id", "movie_id"], suffixes=("_a", "_b"))
    assert loaded.rank == model.rank and len(both) == len(a) == len(b)
    assert np.allclose(both["prediction_a"], both["prediction_b"], rtol=1e-6)


def test_support_is_counted_before_new_ratings(spark):
    rows = []
    for item, n in ((24, 24), (25, 25), (26, 26)):
        rows += [(u, item, 1.0 + (u % 8) / 2, T0) for u in range(1, n + 1)]
    rows += [(u, 30 + u % 5, 3.0, T0) for u in range(1, 40)]
    ratings = spark.createDataFrame(rows, SCHEMA)
    new = spark.createDataFrame([(1000, 24, 5.0, T0), (1000, 31, 4.0, T0), (1000, 99, None, T0),
                                 (1001, 26, None, T0)], SCHEMA)
    movies = spark.createDataFrame([(m, f"m{m}") for m in (24, 25, 26, 30, 31, 32, 33, 34)],
                                   "movie_id bigint, title string")
    recs, _ = jobs.recommend_new_users(spark, ratings, new, movies, rank=2)
    got = {(r["user_id"], r["movie_id"]) for r in recs.collect()}
    assert got == {(1000, 25), (1000, 26)}
    cands = cf.unrated_candidates(new.where("rating is not null").select("user_id").distinct(),
                                  cf.support(ratings, movies),
                                  ratings.select("user_id", "movie_id").unionByName(
                                      new.select("user_id", "movie_id")))
    assert {(r["user_id"], r["movie_id"]) for r in cands.collect()} == {(1000, 25), (1000, 26)}


def test_rank_selection_marks_one_best(spark, sf001):
    table = jobs.rank_selection(spark, sf001).collect()
    assert [r["rank"] for r in table] == [4, 8, 12]
    assert sum(r["is_best"] for r in table) == 1
    best = min(table, key=lambda r: (r["rmse"], r["rank"]))
    assert best["is_best"]


def test_predict_one_scores_exactly_the_pair(spark, fitted):
    valid, model = fitted
    u, m = valid.select("user_id", "movie_id").first()
    rows = cf.predict_one(model, spark, u, m).collect()
    assert [(r["user_id"], r["movie_id"]) for r in rows] == [(u, m)]
    assert cf.predict_one(model, spark, u, 10 ** 9).count() == 0
    lit = cf.ratings_from_rows(spark, [(0, m, 4.0)])
    assert lit.columns == ["user_id", "movie_id", "rating"]


def test_user_factors_solve_the_regularised_normal_equations(fitted):
    valid, model = fitted
    rows = valid.select("user_id", "movie_id", "rating").toPandas()
    users = {r["id"]: np.array(r["features"], dtype=np.float64) for r in model.userFactors.collect()}
    items = {r["id"]: np.array(r["features"], dtype=np.float64) for r in model.itemFactors.collect()}
    worst = 0.0
    for u, grp in list(rows.groupby("user_id"))[:30]:
        y = np.vstack([items[m] for m in grp["movie_id"]])
        lhs = y.T @ y + 0.1 * len(grp) * np.eye(y.shape[1])
        x = np.linalg.solve(lhs, y.T @ grp["rating"].to_numpy())
        worst = max(worst, float(np.abs(x - users[u]).max()))
    assert worst < 1e-4
