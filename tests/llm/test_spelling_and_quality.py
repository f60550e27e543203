"""Spelling variants against a plain search, quality scores against held-out labels."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import queries, spelling, text_quality
from marquee.sources.tables import read_table

SCHEMA = "doc_id bigint, text string, word string, root int"    # other columns may clash with results


def _plain_variants(counts: dict[str, int]) -> dict[str, tuple]:
    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    found, form = {w: [v for v in counts if near(w, v)] for w in counts}, {}
    for w, vs in found.items():
        best = min(vs, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 5 * counts[w]:
            form[w] = best

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), counts[w], len(found[w]), counts.get(form.get(w))) for w in counts}


def test_variants_equal_a_plain_search(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.choice((6, 7)))) for _ in range(150)}
    rows = [(i, " ".join([w] * rng.choice((1, 5, 7, 26, 130)))) for i, w in enumerate(sorted(words))]
    rows += [(1, None), (2, ""), (3, "12 ... 漢字"), (None, "Aabbaa-AABBAA\taabbaa,Éabbaa aabbaaÿ"), (None, "aabbaa aabbaa")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for _, t in rows
                   for w in re.findall(r"[A-Za-zÀ-ÿ]+", t or ""))
    want = _plain_variants({w: n for w, n in runs.items() if len(w) >= 6 and n >= 5})
    got = {r[0]: tuple(r[1:]) for r in spelling.variants(spelling.words_of(docs), "made").collect()}
    assert got == want
    assert any(w[0] and w[1] != w[0] for w in want.values())    # some chains have two steps or more


def test_no_words_give_no_variants(spark):
    docs = spark.createDataFrame([(1, None, "", 0)], SCHEMA)
    for rows in (docs, docs.where("false")):
        assert spelling.variants(spelling.words_of(rows), "none").collect() == []


def _auc(score: np.ndarray, label: np.ndarray) -> float:
    good, bad = score[label == 1][:, None], score[label == 0]
    return ((good > bad).mean() + (good == bad).mean() / 2)


def test_quality_of_held_out_documents(spark, sf01):
    found = queries.quality_scores(spark, sf01)
    assert found.count() == read_table(spark, sf01, "documents").count()
    held = found.where("held_out").join(read_table(spark, sf01, "labels"), "doc_id").toPandas()
    assert _auc(held.score.to_numpy(), held.quality.to_numpy()) > 0.98
    assert (held.predicted == held.quality).mean() > 0.97


def test_log_odds_equal_the_density_formula():
    rng = np.random.default_rng(1)
    d = len(text_quality.STATISTICS)
    means, spread = rng.normal(size=(2, d)), np.array([np.cov(rng.normal(size=(d, 60))) for _ in "ab"])
    model = text_quality.Discriminant(0.8, means, np.linalg.inv(np.linalg.cholesky(spread)))
    v = rng.normal(size=(5, d))

    def density(x: np.ndarray, k: int) -> float:
        gap = x - means[k]
        return -(np.linalg.slogdet(spread[k])[1] + gap @ np.linalg.solve(spread[k], gap)) / 2

    assert model.log_odds(v) == pytest.approx([density(x, 1) - density(x, 0) + np.log(4) for x in v])


def test_quality_of_odd_rows(spark):
    texts = [None, "", " \n ", "a", "word " * 200_000, "漢字" * 50, "A!! B!!", "A!! B!!"]
    docs = spark.createDataFrame([(i if i else None, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    measured = docs.withColumn("v", text_quality.statistics())
    labels = spark.createDataFrame([(1, 1), (2, 0), (4, 1), (7, 0), (6, None), (None, 0)], "doc_id bigint, label int")
    for known in (labels, labels.where("label = 1"), labels.where("false")):
        rows = text_quality.score(measured, text_quality.fit(measured, known)).orderBy("doc_id").collect()
        assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
        assert rows[0].score == rows[1].score and rows[6].score == rows[7].score    # null is empty, copies agree
    assert text_quality.score(measured.where("false"), text_quality.fit(measured.where("false"), labels)).count() == 0


def test_copies_do_not_move_the_quality_model(spark):
    docs = spark.createDataFrame([(i, "one two three. " * (i % 7 + 1) if i % 2 else "A!! B!! " * (i % 5 + 1), "x", 1)
                                  for i in range(40)], SCHEMA).withColumn("v", text_quality.statistics())
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label"))
    more = docs.unionByName(docs.where("doc_id = 3")).unionByName(docs.where("doc_id = 3"))
    one, two = text_quality.fit(docs, labels), text_quality.fit(more, labels)
    assert np.allclose(one.factors, two.factors) and one.prior == two.prior
