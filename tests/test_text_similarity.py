"""Tokens, TF-IDF and neighbour search on small hand-made documents."""

from __future__ import annotations

import itertools
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marquee.functions.text import ENGLISH_STOP_WORDS, tokenize
from marquee.operators import content, similarity, text

DOCS = [(1, "The red ship"), (2, "red ship red"), (3, "blue ship"), (4, None), (5, "the red ship")]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(DOCS, "tmdb_id bigint, overview string").withColumn(
        "title", F.concat(F.lit("t"), F.col("tmdb_id").cast("string")))


def test_stop_list_is_sparks_default(spark):
    from pyspark.ml.feature import StopWordsRemover
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_tokens_split_on_punctuation_and_keep_repeats(spark):
    df = spark.createDataFrame([("Hero's café-owner, 2 x 42 a_b ÉTÉ hero",)], "t string")
    assert df.select(tokenize("t")).first()[0] == ["hero", "café", "owner", "42", "a_b", "été", "hero"]


def test_idf_values(spark, docs):
    counts = text.term_counts(docs, "overview", ("the",))
    vocab = {r["term"]: r["idf"] for r in text.vocabulary(counts, 5).collect()}
    assert vocab["red"] == pytest.approx(1.405465, abs=1e-6)
    assert vocab["ship"] == pytest.approx(1.182322, abs=1e-6)
    assert vocab["blue"] == pytest.approx(2.098612, abs=1e-6)


def _neighbours(vectors, docs, query):
    near = content.neighbours_of(vectors, docs, docs.where(F.col("tmdb_id") == query), k=10)
    return [(r["tmdb_id"], round(r["score"], 6)) for r in near.orderBy("rank").collect()]


def test_tfidf_cosine_neighbours(spark, docs):
    vectors = content.plot_vectors(docs, ("the",))
    assert _neighbours(vectors, docs, 5) == [(1, 1.0), (2, 0.954972), (3, 0.315979), (4, 0.0)]


def test_count_cosine_neighbours(spark, docs):
    counts = text.term_counts(docs, "overview", ("the",))
    vectors = text.unit_counts(counts)
    assert _neighbours(vectors, docs, 5) == [(1, 1.0), (2, 0.948683), (3, 0.5), (4, 0.0)]


def _brute_force(vecs: dict[int, dict[str, float]], ids: list[int], queries: list[int], k: int):
    out = {}
    for q in queries:
        scored = []
        for i in ids:
            if i == q:
                continue
            s = sum(w * vecs.get(i, {}).get(t, 0.0) for t, w in vecs.get(q, {}).items())
            scored.append((-round(s, 6), i, s))
        out[q] = [(i, s) for _, i, s in sorted(scored)[:k]]
    return out


def test_blocked_search_equals_brute_force_over_many_blocks(spark):
    rnd = random.Random(7)
    words = [f"w{j}" for j in range(40)] + ["hot"] * 30
    rows, vecs = [], {}
    ids = list(range(1, 301))
    for i in ids:
        if i % 17 == 0:
            continue
        terms = {rnd.choice(words): rnd.random() for _ in range(rnd.randint(1, 6))}
        norm = math.sqrt(sum(v * v for v in terms.values()))
        vecs[i] = {t: v / norm for t, v in terms.items()}
        rows += [(i, t, w) for t, w in vecs[i].items()]
    vectors = spark.createDataFrame(rows, "id bigint, term string, weight double")
    items = spark.createDataFrame([(i,) for i in ids], "id bigint")
    queries = ids[::3]
    got = similarity.nearest(vectors, items.where(F.col("id") % 3 == 1), items, k=10,
                             query_block=16, item_block=40).toPandas()
    expected = _brute_force(vecs, ids, queries, 10)
    for q in queries:
        g = got[got.query_item == q].sort_values("rank")
        assert list(g["item"]) == [i for i, _ in expected[q]], q
        assert list(g["score"]) == pytest.approx([s for _, s in expected[q]], abs=1e-9)


def test_approximate_search_reports_exact_scores(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(1, 120):
        terms = {f"t{rnd.randint(0, 60)}": rnd.random() for _ in range(5)}
        norm = math.sqrt(sum(v * v for v in terms.values()))
        rows += [(i, t, w / norm) for t, w in terms.items()]
    vectors = spark.createDataFrame(rows, "id bigint, term string, weight double")
    ids = spark.createDataFrame([(i,) for i in range(1, 120)], "id bigint")
    exact = similarity.nearest(vectors, ids, ids, k=10).where("score > 0").toPandas()
    approx = similarity.approx_nearest(vectors, ids, k=10, max_df=8).toPandas()
    merged = exact.merge(approx, on=["query_item", "item"], suffixes=("_e", "_a"))
    assert (merged.score_e - merged.score_a).abs().max() < 1e-9
    assert 0 < len(merged) <= len(approx) <= len(exact)
    exact_all = similarity.approx_nearest(vectors, ids, k=10, max_df=10**6).toPandas()
    assert len(exact_all.merge(exact, on=["query_item", "item"])) == len(exact)


def test_common_terms_pair_no_rows(spark):
    rnd = random.Random(4)
    rows = []
    for i in range(400):
        terms = {"common": 0.2 * rnd.random(), "usual": 0.3, f"rare{rnd.randint(0, 20)}": 1.0, f"odd{rnd.randint(0, 90)}": rnd.random()}
        norm = math.sqrt(sum(w * w for w in terms.values()))
        rows += [(i, t, w / norm) for t, w in terms.items()]
    vectors = spark.createDataFrame(rows, "id bigint, term string, weight double")
    approx = similarity.approx_nearest(vectors, vectors.select("id"), max_df=30)
    # Vectors meet by blocks; a join on terms would grow with the square of how many items have one.
    plan = approx._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "term#" in line.split("Join", 1)[1]]
    exact = similarity.nearest(vectors, vectors.select("id"), vectors.select("id")).where("score > 0")
    key = ["query_item", "rank", "item", F.round("score", 9).alias("score")]
    assert approx.count() == 4000 and approx.select(*key).exceptAll(exact.select(*key)).count() == 0


def test_tokens_match_python_regex_on_random_text(spark):
    import regex
    rnd = random.Random(11)
    alphabet = list("abcXYZ019_ -'.,;:!?\t\n") + ["é", "ß", "Ω", "ж", "日", "本", "ǅ", "İ", "ﬁ", "٣"]
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 60))) for _ in range(300)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    got = {r["id"]: r["tokens"] for r in df.select("id", tokenize("t").alias("tokens")).collect()}
    stop = set(ENGLISH_STOP_WORDS)
    for i, t in enumerate(texts):
        want = [w for w in regex.findall(r"[\p{L}\p{N}_]{2,}", t.lower()) if w not in stop]
        assert got[i] == want, (t, got[i], want)


def test_block_kernel_chunks_hot_terms(monkeypatch):
    rnd = random.Random(5)
    monkeypatch.setattr(similarity, "PAIR_CHUNK", 50)
    q_rows, i_rows, vecs = [], [], {}
    for i in range(1, 81):
        terms = {"hot": rnd.random(), f"r{rnd.randint(0, 9)}": rnd.random()}
        if i % 13 == 0:
            terms = {}
        vecs[i] = terms
        rows = [(i, t, w) for t, w in terms.items()] or [(i, None, 0.0)]
        i_rows += rows
        if i % 2:
            q_rows += rows
    q = pd.DataFrame(q_rows, columns=["id", "term", "w"])
    it = pd.DataFrame(i_rows, columns=["id", "term", "w"])
    got = similarity._block_scores(q, it, 7)
    want = _brute_force(vecs, list(range(1, 81)), sorted(q["id"].unique()), 7)
    for qid, expected in want.items():
        g = got[got.query_item == qid]
        assert list(g["item"]) == [i for i, _ in expected]
        assert list(g["score"]) == pytest.approx([s for _, s in expected], abs=1e-12)
