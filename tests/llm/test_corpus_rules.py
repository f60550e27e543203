"""Toxicity among many copies, budgets on random trees, and cleaned texts in training sequences."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm import mixing, packing, quality, toxicity
from marquee.sources.tables import read_table


def test_copied_documents_do_not_hide_insults(spark, scratch):
    """Near copies of a few toxic documents leave recall high in every language.

    Low-quality texts don't count: junk replaced most of their words, often the insults too.
    """
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    labels = read_table(spark, folder, "labels")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    known = labels.select("doc_id", "toxic").where(~held)
    chosen = docs.where("lang = 'en'").join(known.where("toxic = 1"), "doc_id").orderBy("doc_id").limit(12)
    # Copy number c lacks the word at position 7 * c.
    copies = chosen.select("lang", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("c"), "doc_id",
                           F.split("text", " ").alias("w")).select(
        (F.col("doc_id") * 100 + F.col("c") + 10**9).alias("doc_id"), "lang", F.array_join(F.concat(
            F.slice("w", F.lit(1), 7 * F.col("c")), F.slice("w", 7 * F.col("c") + 2, F.size("w"))), " ").alias("text"))
    more = docs.unionByName(copies)
    model = toxicity.fit(more, known.unionByName(copies.select("doc_id", F.lit(1).cast("int").alias("toxic"))), scratch)
    judged = labels.where(held & (F.col("quality") == 1)).select("doc_id", "toxic")
    wrong = (F.col("score") >= toxicity.REJECT_AT).cast("int") != F.col("row.toxic")
    rows = (toxicity.score(docs.join(judged, "doc_id"), model).groupBy("row.lang", "row.toxic")
            .agg(F.count("*").alias("n"), F.count_if(wrong).alias("wrong"))).collect()
    assert {(r.lang, r.toxic) for r in rows} == {(x, t) for x in ("en", "de", "fr", "es") for t in (0, 1)}
    for r in rows:      # some languages have no more than nine toxic documents
        assert r.wrong <= max(1, r.n * (0.1 if r.toxic else 0.02)), r


def test_near_copies_share_a_band_and_others_do_not():
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(400)]
    bands = [set(toxicity.text_bands(" ".join(w))) for w in (words, words[:200] + words[201:], words[::-1], [], ["x"])]
    assert bands[0] & bands[1] and not bands[0] & bands[2] and not bands[3] & bands[4]
    assert toxicity.text_bands(None) == toxicity.text_bands("")


def _share(node: dict | float, path: tuple, due: float, mix: mixing.Mix, out: dict) -> None:
    """Plain version: hand out ``due`` among the children, again and again while any are full."""
    if not isinstance(node, dict):
        out[path] = due
        return

    def most(n, p) -> float:
        if mix.weights.get(p, mix.other) <= 0:
            return 0.0
        return sum(most(c, (*p, k)) for k, c in n.items()) if isinstance(n, dict) else n * mix.epochs

    free = {k: most(c, (*path, k)) for k, c in node.items()}
    free = {k: m for k, m in free.items() if m > 0}
    given = {}
    while free:
        total = sum(mix.weights.get((*path, k), mix.other) for k in free)
        full = {k: m for k, m in free.items() if m <= due * mix.weights.get((*path, k), mix.other) / total}
        for k in full or free:
            given[k] = full.get(k, due * mix.weights.get((*path, k), mix.other) / total)
        if not full:
            break
        due -= sum(full.values())
        free = {k: m for k, m in free.items() if k not in full}
    for k, d in given.items():
        _share(node[k], (*path, k), d, mix, out)


@pytest.mark.parametrize("seed", range(4))
def test_budgets_equal_a_plain_version_with_zero_weights(spark, seed):
    rng = random.Random(seed)
    tree = {d: {x: {s: rng.choice((1, 50, 400, 9000)) for s in rng.sample("uvwxyz", rng.randint(1, 4))}
                for x in rng.sample(("en", "de", "fr"), rng.randint(1, 3))} for d in "abc"}
    paths = [(d,) for d in tree] + [(d, x) for d in tree for x in tree[d]] + [
        (d, x, s) for d in tree for x in tree[d] for s in tree[d][x]]
    mix = mixing.Mix({p: rng.choice((0, 0.2, 1, 3)) for p in paths if rng.random() < 0.6},
                     share=rng.choice((0.2, 0.6, 1.5)), epochs=2)
    rows = [(*p, tree[p[0]][p[1]][p[2]]) for p in paths if len(p) == 3]
    leaves = spark.createDataFrame(rows, "domain string, lang string, source string, tokens bigint")
    want: dict = {}
    _share(tree, (), sum(r[3] for r in rows) * mix.share, mix, want)
    got = {tuple(r)[:3]: r.budget for r in mixing.budgets(leaves, mix).collect()}
    assert got == pytest.approx(want)


def test_failed_lines_do_not_reach_training_sequences(spark, scratch):
    rng = random.Random(5)
    prose = [" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(40)) + "." for _ in range(3)]
    texts = ["\n\n".join(prose), "\n".join([prose[0], "Sign in | Log in", prose[1]])]
    docs = spark.createDataFrame([(i, t, "en", len(t)) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, cleaned string, n_chars int")
    kept = quality.keep_good(docs)
    assert kept.schema == docs.schema
    clean = {r.doc_id: r for r in kept.collect()}
    assert clean[0].text == texts[0] and clean[1].text == "\n".join(prose[:2]) and clean[1].n_chars == len(clean[1].text)
    file = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    pieces = packing.pack(kept, file, scratch).where("doc_id = 1").orderBy("start").collect()
    ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in pieces]).tolist()
    assert ids == [*Tokenizer.from_file(file).encode("\n".join(prose[:2]), add_special_tokens=False).ids, packing.END_ID]
