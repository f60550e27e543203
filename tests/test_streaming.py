"""Streams over a landing folder: restarts neither lose nor repeat rows."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from marquee.functions.ratings import is_valid_rating
from marquee.operators import ratings as ops
from marquee.sources.tables import read_table
from marquee.streaming import ratings as rstream


def _land(spark, df, folder: str, parts: list[int], n: int) -> None:
    """Write slices ``parts`` of ``df`` (split into ``n``) as separate files into ``folder``."""
    tagged = df.withColumn("slice", (df["user_id"] + df["movie_id"]) % n)
    for p in parts:
        tagged.where(tagged["slice"] == p).drop("slice").coalesce(1).write.parquet(
            f"{folder}/batch-{p}")


def test_append_resumes_without_loss_or_duplicates(spark, sf001, scratch):
    new = read_table(spark, sf001, "new_ratings")
    landing = f"{scratch}/landing"
    out = {k: f"{scratch}/{k}" for k in ("table", "quarantine", "ckpt")}
    _land(spark, new, landing, [0, 1], 4)
    rstream.append_valid_ratings(spark, f"{landing}/*", "*.parquet", out["table"],
                                 out["quarantine"], out["ckpt"], files_per_batch=1)
    _land(spark, new, landing, [2, 3], 4)
    for _ in range(2):
        rstream.append_valid_ratings(spark, f"{landing}/*", "*.parquet", out["table"],
                                     out["quarantine"], out["ckpt"], files_per_batch=1)
    got = spark.read.parquet(out["table"]).toPandas()
    want = new.where(is_valid_rating("rating")).toPandas()
    key = list(ops.RATING_COLUMNS)
    assert len(got) == len(want)
    pd.testing.assert_frame_equal(got.sort_values(key).reset_index(drop=True)[key],
                                  want.sort_values(key).reset_index(drop=True)[key],
                                  check_dtype=False)
    bad = spark.read.parquet(out["quarantine"]).count()
    assert bad + len(got) == new.count()


def test_running_stats_equal_batch_aggregate(spark, sf001, scratch):
    new = read_table(spark, sf001, "new_ratings")
    landing = f"{scratch}/landing"
    _land(spark, new, landing, [0, 1], 3)
    rstream.maintain_movie_stats(spark, f"{landing}/*", "*.parquet", f"{scratch}/stats",
                                 f"{scratch}/ckpt")
    _land(spark, new, landing, [2], 3)
    rstream.maintain_movie_stats(spark, f"{landing}/*", "*.parquet", f"{scratch}/stats",
                                 f"{scratch}/ckpt")
    got = rstream.current_stats(spark, f"{scratch}/stats", "movie_id bigint, n_ratings bigint, "
                                "avg_rating double").toPandas().sort_values("movie_id")
    want = ops.movie_rating_stats(new).toPandas().sort_values("movie_id")
    assert got["movie_id"].tolist() == want["movie_id"].tolist()
    assert got["n_ratings"].tolist() == want["n_ratings"].tolist()
    assert (got["avg_rating"].to_numpy() - want["avg_rating"].to_numpy()).max() < 1e-9


def test_request_scoring_once_across_restarts(spark, sf001, scratch):
    from marquee.operators import collaborative as cf
    from marquee.streaming import requests as qstream
    ratings = ops.valid_ratings(read_table(spark, sf001, "user_ratings"))
    model = cf.fit(ratings, 4)
    reqs = read_table(spark, sf001, "score_requests")
    landing = f"{scratch}/landing"
    tagged = reqs.withColumn("slice", reqs["request_id"] % 3)
    for p in (0, 1):
        tagged.where(tagged["slice"] == p).drop("slice").coalesce(1).write.parquet(f"{landing}/b{p}")
    args = (spark, model, f"{landing}/*", "*.parquet", f"{scratch}/scored", f"{scratch}/bad",
            f"{scratch}/ckpt")
    qstream.score_stream(*args, files_per_batch=1)
    tagged.where(tagged["slice"] == 2).drop("slice").coalesce(1).write.parquet(f"{landing}/b2")
    qstream.score_stream(*args, files_per_batch=1)
    qstream.score_stream(*args, files_per_batch=1)
    scored = qstream.read_outputs(spark, f"{scratch}/scored", qstream.SCORED_SCHEMA)
    bad = qstream.read_outputs(spark, f"{scratch}/bad", qstream.UNSCORABLE_SCHEMA)
    assert scored.count() == scored.select("request_id").distinct().count()
    assert scored.count() + bad.count() == reqs.count()
    direct = cf.predict(model, reqs).select("request_id", F.col("prediction").alias("p"))
    joined = scored.join(direct, "request_id")
    assert joined.count() == scored.count()
    assert joined.where(F.abs(F.col("p") - F.col("prediction")) > 1e-6 * F.abs(F.col("p"))).count() == 0
