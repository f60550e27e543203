"""Second batches, large ids, tables stored as folders, and ranks over many partitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from marquee.operators import collaborative as cf
from marquee.operators import ratings as ops
from marquee.operators.ranking import global_rank, preview
from marquee.plans import ratings as jobs
from marquee.plans import streams

SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz"
NOON = dt.datetime(2020, 1, 1, 12)


def test_a_new_rating_beats_a_higher_old_one_of_the_same_time(spark):
    old = spark.createDataFrame([(1, 1, 5.0, NOON)], SCHEMA)
    new = spark.createDataFrame([(1, 1, 1.0, NOON)], SCHEMA)
    assert [r.rating for r in ops.upsert_ratings(old, new).collect()] == [1.0]


def test_ids_beyond_32_bits_are_unseen_by_a_plain_model(spark):
    rows = [(u, m, float(1 + (u + m) % 5)) for u in range(6) for m in range(6)]
    model = cf.fit(cf.ratings_from_rows(spark, rows), rank=2)
    pairs = spark.createDataFrame([(1, 1), (10**12, 1), (1, 10**12), (None, 1)], "user_id bigint, movie_id bigint")
    assert [(r.user_id, r.movie_id) for r in cf.predict(model, pairs).collect()] == [(1, 1)]


def test_ranks_have_no_gaps_over_many_rows(spark):
    n = 1_500_000
    df = spark.range(n).select("id", F.xxhash64("id").alias("v"), F.repeat(F.lit("wide "), 8).alias("text"))
    for coalesce in ("true", "false"):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
        ranked = global_rank(df, [F.col("v"), F.col("id")])
        got = ranked.agg(F.count("*"), F.countDistinct("id"), F.countDistinct("rank"), F.min("rank"),
                         F.max("rank")).first()
        assert tuple(got) == (n, n, n, 1, n)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _tables(spark, folder, new, parts):
    old = spark.createDataFrame([(1, m, 4.0, NOON) for m in range(1, 9)], SCHEMA)
    old.repartition(parts).write.parquet(f"{folder}/user_ratings.parquet")
    spark.createDataFrame(new, SCHEMA).repartition(parts).write.mode("overwrite").parquet(
        f"{folder}/new_ratings.parquet")


def test_appending_names_a_batch_by_its_content(spark, scratch):
    _tables(spark, scratch, [(2, 1, 3.0, NOON)], 1)
    assert jobs.append_new_ratings(spark, scratch).count() == 9
    assert jobs.append_new_ratings(spark, scratch).count() == 9
    spark.createDataFrame([(3, 1, 2.0, NOON), (3, 2, 2.0, NOON)], SCHEMA).write.mode("overwrite").parquet(
        f"{scratch}/new_ratings.parquet")
    rows = jobs.append_new_ratings(spark, scratch).collect()
    assert len(rows) == 10 and sum(r.user_id == 3 for r in rows) == 2 and not any(r.user_id == 2 for r in rows)


def test_streams_read_tables_stored_as_part_files(spark, scratch):
    _tables(spark, scratch, [(2, 1, 3.0, NOON), (2, 2, 9.0, NOON), (3, 1, 5.0, NOON)], 3)
    for _ in range(2):      # the second call resumes from the checkpoint
        stats = {r.movie_id: (r.n_ratings, r.avg_rating) for r in
                 streams.stream_movie_rating_stats(spark, scratch).collect()}
        assert stats[1] == (3, 4.0) and stats[2] == (1, 4.0) and len(stats) == 8
        assert streams.stream_append_new_ratings(spark, scratch).count() == 2


def test_preview_keeps_the_asked_order(spark):
    df = spark.range(100).repartition(5)
    assert [r.id for r in preview(df, 3, [F.col("id").desc()]).collect()] == [99, 98, 97]
    assert preview(df).count() == 5
