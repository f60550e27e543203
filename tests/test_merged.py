"""The stored rating table: merges, reruns and interruptions."""

from __future__ import annotations

import datetime as dt
import random

from marquee.operators import ratings as ops
from marquee.sources import files, merged

SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz"


def _batch(spark, rng: random.Random, users: range, n: int):
    rows = [(rng.choice(users), rng.randrange(8), rng.choice((None, 0.5, 3.0, 5.0, 9.0)),
             dt.datetime(2020, 1, 1, 0, rng.randrange(6))) for _ in range(n)]
    return spark.createDataFrame(rows, SCHEMA)


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.select("user_id", "movie_id", "rating", "rated_at").collect()))


def test_batches_merge_and_a_repeated_one_changes_nothing(spark, scratch):
    rng, table, want = random.Random(1), f"{scratch}/t", None
    assert not merged.exists(spark, table) and merged.read(spark, table).count() == 0
    for users in (range(60), range(60, 70), range(3)):
        batch = _batch(spark, rng, users, 200).cache()
        want = ops.upsert_ratings(want if want is not None else batch.where("false"), batch).cache()
        changed = merged.merge(batch, table, buckets=16)
        assert 0 < changed <= min(16, len(users))
        assert _rows(merged.read(spark, table)) == _rows(want)
        merged.merge(batch, table, buckets=16)
        assert _rows(merged.read(spark, table)) == _rows(want)
    assert merged.merge(batch.where("rating is null"), table, buckets=16) == 0


def test_an_unfinished_merge_leaves_the_table_as_it_was(spark, scratch, monkeypatch):
    rng, table = random.Random(2), f"{scratch}/t"
    merged.merge(_batch(spark, rng, range(20), 80), table, buckets=4)
    before, complete = _rows(merged.read(spark, table)), files.exists
    merged.merge(_batch(spark, rng, range(20), 80), table, buckets=4)
    last = max(files.list_dirs(spark, f"{table}/versions"))
    monkeypatch.setattr(files, "exists", lambda s, p: last not in p and complete(s, p))    # as if it had not ended
    assert _rows(merged.read(spark, table)) == before
