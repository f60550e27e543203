"""Recommendations by metadata, ordered by the factor model, against a plain version."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from marquee.operators import content, similarity
from marquee.plans import collaborative as jobs
from marquee.plans.content import load_items
from marquee.sources.tables import read_table

STARS = [i / 2 for i in range(1, 11)]


def test_hybrid_lists_equal_a_plain_version(spark, sf001):
    vectors = defaultdict(dict)
    for r in content.metadata_vectors(load_items(spark, sf001)).collect():
        vectors[r.tmdb_id][r.term] = r.weight
    ids = {r.tmdb_id for r in load_items(spark, sf001).select("tmdb_id").collect()}
    item = {r.movie_id: r.tmdb_id for r in read_table(spark, sf001, "movie_links").collect() if r.tmdb_id in ids}
    ratings = read_table(spark, sf001, "user_ratings").collect()
    new = read_table(spark, sf001, "new_ratings").collect()
    support = Counter(r.movie_id for r in ratings if r.rating in STARS)
    titles = {r.movie_id: r.title for r in read_table(spark, sf001, "movies").collect()}
    options = [m for m in titles if m in item and support[m] >= 25]
    seen = defaultdict(set)
    for r in ratings + new:
        seen[r.user_id].add(r.movie_id)
    trained = {r.user_id for r in ratings if r.rating in STARS} | {r.user_id for r in new if r.rating is not None}

    want = {}
    for r in read_table(spark, sf001, "score_requests").collect():
        if r.user_id in trained and r.movie_id in item:
            own = vectors[item[r.movie_id]]
            scored = sorted((-round(sum(w * own.get(t, 0) for t, w in vectors[item[m]].items()), 6), m)
                            for m in options if m not in seen[r.user_id] and item[m] != item[r.movie_id])
            want[r.request_id] = {m: -s for s, m in scored[:10]}
    got = jobs.hybrid_recommendations(spark, sf001, rank=4).toPandas()
    assert want and set(got.request_id) == {i for i, movies in want.items() if movies}
    for i, rows in got.groupby("request_id"):
        rows = rows.sort_values("rank")
        assert {m: round(s, 6) for m, s in zip(rows.movie_id, rows.similarity)} == want[i]
        assert rows["rank"].tolist() == list(range(1, len(rows) + 1)) and rows.prediction.is_monotonic_decreasing
        assert [titles[m] for m in rows.movie_id] == rows.title.tolist()


def test_barred_items_are_replaced_in_every_block(spark):
    vectors = spark.range(40).select("id", F.explode(F.array(F.lit("x"), F.concat(F.lit("t"), F.col("id") % 4))).alias("term"),
                                     F.lit(0.5).alias("weight"))
    ids = vectors.select("id").distinct()
    barred = ids.select("id", F.explode(F.expr("sequence(0L, 29L)")).alias("item"))
    got = similarity.nearest(vectors, ids, ids, 5, query_block=7, item_block=6, barred=barred)
    for i, rows in got.toPandas().groupby("query_item"):
        left = sorted((i % 4 != j % 4, j) for j in range(30, 40) if j != i)
        assert rows.sort_values("rank").item.tolist() == [j for _, j in left[:5]]
