"""Users placed in a fixed factor model, and their lists kept current while ratings arrive."""

from __future__ import annotations

import numpy as np
import pandas as pd

from marquee.functions.ratings import VALID_STARS
from marquee.operators import collaborative as cf
from marquee.operators import ratings as ops
from marquee.plans import streams
from marquee.sources.tables import read_table
from marquee.streaming import recommendations


def _plain_lists(log, new, movies, factors, k=25):
    """Every user's list by a loop over users: ``{(user, rank): (movie, prediction)}``."""
    valid = log[log.rating.isin(VALID_STARS)]
    counts = valid.groupby("movie_id").size()
    listed = sorted(m for m in set(movies.movie_id) & set(factors) if counts.get(m, 0) >= 25)
    lists = {}
    for user in new[new.rating.notna()].user_id.unique():
        own = pd.concat([new[(new.user_id == user) & new.rating.notna()], valid[valid.user_id == user]])
        own = own[own.movie_id.isin(factors.keys())]
        if own.empty:
            continue
        y = np.array([factors[m] for m in own.movie_id])
        x = np.linalg.solve(y.T @ y + 0.1 * len(own) * np.eye(y.shape[1]), y.T @ own.rating.to_numpy())
        seen = set(new[new.user_id == user].movie_id) | set(log[log.user_id == user].movie_id)
        scored = sorted((-np.float32(x @ factors[m]), m) for m in listed if m not in seen)[:k]
        lists |= {(user, i): (m, -p) for i, (p, m) in enumerate(scored, 1)}
    return lists


def _assert_lists(got, want):
    found = {(r.user_id, r["rank"]): (r.movie_id, r.prediction) for r in got.collect()}
    assert found.keys() == want.keys() and want
    assert all(abs(found[k][1] - want[k][1]) < 1e-4 for k in want)
    # Nearly equal predictions may change places.
    assert np.mean([found[k][0] == want[k][0] for k in want]) > 0.999


def test_lists_follow_arriving_ratings_across_restarts(spark, sf001, scratch):
    log, new = read_table(spark, sf001, "user_ratings"), read_table(spark, sf001, "new_ratings")
    movies = read_table(spark, sf001, "movies")
    model = cf.fit(ops.valid_ratings(log), 4)
    factors = {r.id: np.array(r.features, dtype=float) for r in model.itemFactors.collect()}
    args = (spark, model, log, cf.support(log, movies), f"{scratch}/landing/*", "*.parquet", f"{scratch}/out",
            f"{scratch}/checkpoint")
    # Users' ratings are spread over the files, so later batches change earlier lists.
    for landed in ((0, 1), (2,)):
        for part in landed:
            new.where(f"movie_id % 3 = {part}").coalesce(1).write.parquet(f"{scratch}/landing/{part}")
        recommendations.maintain_lists(*args, files_per_batch=1)
        arrived = new.where(f"movie_id % 3 <= {landed[-1]}").toPandas()
        _assert_lists(recommendations.current_lists(spark, f"{scratch}/out"),
                      _plain_lists(log.toPandas(), arrived, movies.toPandas(), factors))
    before = sorted(map(tuple, recommendations.current_lists(spark, f"{scratch}/out").collect()))
    recommendations.maintain_lists(*args)
    assert sorted(map(tuple, recommendations.current_lists(spark, f"{scratch}/out").collect())) == before


def test_running_the_job_again_gives_the_same_lists(spark, odd):
    first = streams.stream_recommendations(spark, odd)
    assert first.columns == ["user_id", "rank", "movie_id", "title", "prediction", "n_ratings"]
    assert first.count() == first.select("user_id", "rank").distinct().count()
    assert first.exceptAll(streams.stream_recommendations(spark, odd)).count() == 0
