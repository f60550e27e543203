"""Rating hygiene and merges on hand-made rows."""

from __future__ import annotations

import datetime as dt

from marquee.functions.ratings import hash_bucket
from marquee.operators import ratings as ops

T0 = dt.datetime(2020, 1, 1)
SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp"


def _ts(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_latest_rating_per_pair_ignores_arrival_order(spark):
    rows = [(1, 1, 3.0, _ts(5)), (1, 1, 4.0, _ts(1)), (1, 1, 3.0, _ts(5)), (1, 1, 4.5, _ts(5)),
            (1, 1, None, _ts(9)), (2, 1, 7.0, _ts(1))]
    out = [tuple(r) for r in ops.latest_rating_per_pair(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert [(u, m, r, n) for u, m, r, _, n in out] == [(1, 1, 4.5, 4)]


def test_upsert_prefers_new_rows_at_equal_time_and_is_idempotent(spark):
    old = spark.createDataFrame([(1, 1, 3.0, _ts(5)), (1, 2, 2.0, _ts(9))], SCHEMA)
    new = spark.createDataFrame([(1, 1, 2.0, _ts(5)), (1, 2, 5.0, _ts(1)), (2, 3, 0.0, _ts(1))], SCHEMA)
    once = ops.upsert_ratings(old, new)
    twice = ops.upsert_ratings(once, new)
    expected = [(1, 1, 2.0), (1, 2, 2.0)]
    assert sorted((u, m, r) for u, m, r, _ in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_quarantine_and_valid_partition_the_log(spark):
    rows = [(1, 1, v, T0) for v in (None, 0.0, 0.5, 4.25, 5.0, 5.5, 6.0, 10.0, 3.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    bad = ops.quarantined_ratings(df).collect()
    assert len(bad) + ops.valid_ratings(df).count() == len(rows)
    assert sorted(r["rating"] for r in ops.valid_ratings(df).collect()) == [0.5, 3.0, 5.0]
    assert [r["reason"] for r in bad if r["rating"] is None] == ["null_rating"]


def test_profile_checks_in_order(spark):
    rows = [(1, "M", 25, 3, " 12345"), (2, "f", 99, None, None), (3, "F", 99, 3, ""),
            (4, "F", 1, 21, "x"), (5, None, 1, 0, "y")]
    df = spark.createDataFrame(rows, "user_id bigint, gender string, age int, occupation int, zip string")
    got = {r["user_id"]: (r["problem"], r["zip"]) for r in ops.profile_problems(df).collect()}
    assert got == {1: (None, " 12345"), 2: ("gender", None), 3: ("age", ""),
                   4: ("occupation", "x"), 5: ("gender", "y")}


def test_hash_bucket_matches_md5_prefix(spark):
    import hashlib
    df = spark.createDataFrame([(7, 12), (123456789, 5)], "user_id bigint, movie_id bigint")
    got = [r[0] for r in df.select(hash_bucket(2)).collect()]
    want = [int(hashlib.md5(f"2:{u}:{m}".encode()).hexdigest()[:8], 16) % 10 for u, m in [(7, 12), (123456789, 5)]]
    assert got == want


def test_users_below_minimum_count_distinct_movies(spark):
    rows = [(1, m, 3.0, T0) for m in range(19)] * 3 + [(2, m, 3.0, T0) for m in range(20)]
    out = ops.users_below_min_ratings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in out] == [(1, 19)]
