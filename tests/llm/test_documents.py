"""Operators over documents against plain versions, with nulls, repeats, ties and clashing names."""

from __future__ import annotations

import os
import random
import re
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm import licenses, mixing, near_duplicates, packing, quality, queries, text_fingerprints, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, score double, row string, part string"
TOKENIZER = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def prose(rng, n):
    return " ".join(rng.choice(("river", "stone", "walks", "Under", "green", "lamp", "seven", "quiet", "bread", "hills"))
                    + rng.choice("abcdefghij") for _ in range(n)) + "."


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    texts = [prose(rng, rng.randint(1, 200)) for _ in range(40)]
    texts += [texts[3], texts[3] + "\n" + texts[3], "a b c " * 60, "| x " * 80, "", " \n\t ", None, None,
              "line one\nline one\n\nline two", "Ünï côdé 中文 " * 30, prose(rng, 20_000)]
    out = [(i, t, "en" if i % 3 else None, f"s{i % 4}", 0.5, "r", "p") for i, t in enumerate(texts)]
    return [*out, out[3], (None, texts[5], "de", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i: i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_match_a_plain_version(docs, rows):
    got = quality.measure(docs).select("row.doc_id", "row.text", "n_words", "word_chars", "n_symbols",
                                       "n_dup_lines", "n_repeat_words", "base_failed", "kept").collect()
    assert len(got) == len(rows)
    for r in got:
        want = counts(r.text or "")
        assert tuple(r)[2:7] == want
        assert r.base_failed == (want[0] < 50 or 2 * want[4] > want[0])
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert kept.count() == sum(r.kept for r in got) > 5
    assert not any(r.kept for r in got if (r.text or "").startswith("| x"))


def test_a_phrase_fails_only_the_lines_it_dominates(spark):
    rng = random.Random(6)
    inside = " The catalog in this room shows a design in oak, and news of it spread more widely."
    named = " Members sign in at the desk before they read more of the old letters."
    texts = [prose(rng, 60) + inside, prose(rng, 60) + named, "Sign in | Log in\n" + prose(rng, 60),
             "\n".join(f"Click here to read more about {prose(rng, 3)}" for _ in range(20))]
    got = quality.measure(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    clean = {r.row.doc_id: (r.kept, r.clean_text) for r in got}
    assert clean[0] == (True, texts[0]) and clean[1] == (True, texts[1])
    assert clean[2] == (True, texts[2].split("\n")[1]) and clean[3] == (False, "")


def test_menus_go_and_articles_with_headings_and_lists_stay(spark):
    rng = random.Random(7)
    menu = ["Home", "About us", "Our team", "Frequently asked questions", "Datenschutzbestimmungen", "联系我们"]
    menu += [f"{a} {b}" for a in ("Garden", "Kitchen", "Office", "Winter") for b in ("chairs", "tables", "lamps",
             "shelves", "rugs", "clocks", "mirrors", "vases")]
    article = ["A short history", prose(rng, 30), "What you need", "- two eggs", "- some flour", prose(rng, 40)]
    verse = [f"{prose(rng, 4)[:-1]}," for _ in range(20)]
    texts = ["\n".join(x) for x in (menu, article, verse, [*menu[:9], *article], ["\n".join(menu), prose(rng, 300)])]
    got = quality.measure(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    clean = {r.row.doc_id: (r.n_words >= 50, r.kept, r.clean_text) for r in got}
    assert clean[0] == (True, False, "")
    assert clean[1] == (True, True, texts[1]) and clean[2] == (True, True, texts[2])
    assert clean[3][1] and clean[3][2] == "\n".join(article[1:])     # the heading touches the menu
    assert clean[4] == (True, True, texts[4].split("\n")[-1])


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    root = {p: p for p in prints}
    for p in prints:
        for q in prints:
            if (p ^ q).bit_count() <= 2 and root[p] != root[q]:
                old, new = root[p], root[q]
                root = {k: new if v == old else v for k, v in root.items()}
    return root


def test_near_duplicates_match_all_pairs(docs, rows, scratch):
    got = near_duplicates.group(docs, scratch).collect()
    prints = {(r[0], r[1]): plain_fingerprint(r[1]) for r in rows}
    root = plain_groups(set(prints.values()))
    least = defaultdict(list)
    for (i, _), p in prints.items():
        if i is not None:
            least[root[p]].append(i)
    want = Counter((r[0], plain_fingerprint(r[1]), min(least[root[prints[r[0], r[1]]]])) for r in rows)
    assert Counter((r.doc_id, r.fp % 2**64, r.component_id) for r in got) == want
    kept = near_duplicates.keep_one(docs, scratch)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in want})


def test_crowded_keys_lose_no_link(spark, scratch):
    rng = random.Random(1)
    base = rng.getrandbits(64)
    prints = {base ^ sum(1 << b for b in rng.sample(range(40, 64), rng.randint(0, 6))) for _ in range(150)}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = near_duplicates.links(spark.createDataFrame(signed, "fp bigint"), scratch).collect()
    root = {p: p for p in prints}
    for r in links:
        a, b = root[r.a % 2**64], root[r.b % 2**64]
        root = {k: b if v == a else v for k, v in root.items()}

    def groups(of):
        return {frozenset(k for k in of if of[k] == v) for v in of.values()}

    assert groups(root) == groups(plain_groups(prints))


def test_words_two_bits_apart_share_a_codeword():
    rng = np.random.default_rng(0)
    a = rng.integers(0, 1 << 23, 5000)
    b = a ^ (1 << rng.integers(0, 23, 5000)) ^ (1 << rng.integers(0, 23, 5000))
    near = near_duplicates.codewords(a)[:, :, None] == near_duplicates.codewords(b)[:, None, :]
    assert near.any(axis=(1, 2)).all()


def test_packing_holds_every_id_once(docs, rows, scratch):
    tokenizer, sequences, pieces = Tokenizer.from_file(TOKENIZER), defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, TOKENIZER, scratch).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE and end & (end - 1) == 0
    copies = Counter(r[0] for r in rows)
    for doc_id, text, *_ in rows:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        found = sorted(pieces[doc_id])
        assert Counter(i for _, ids, _ in found for i in ids) == Counter(want * copies[doc_id])
        if copies[doc_id] == 1:
            assert [i for _, ids, _ in found for i in ids] == want and found[0][2] == len(want)


def test_the_curve_moves_one_cell_at_a_time():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    path = cells[np.argsort(packing.hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_fingerprints_follow_shared_text(spark):
    rng = random.Random(2)
    a, b = prose(rng, 400), " ".join("".join(rng.choices("qwertzuiop", k=6)) for _ in range(400))
    texts = [a, a, "xyz " * 5 + a, a[: len(a) * 3 // 4] + b[: len(a) // 4], b, "", None, "aaaaaaaa", "a"]
    prints = text_fingerprints.fingerprint.func(pd.Series(texts)).tolist()
    like = [text_fingerprints.likeness_of(prints[0], p) for p in prints]
    assert like[1] == 1 and like[2] > 0.9 and like[3] > 0.55 and max(like[4:]) < 0.1
    assert prints[5] == prints[6] == "" and prints[7] != prints[8]


def test_budgets_fill_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("a", "en", "x", 100), ("a", "en", "y", 1000), ("b", "en", "z", 1000)],
                                   "domain string, lang string, source string, tokens bigint")
    mix = mixing.Mix({("a",): 0.5, ("b",): 0.5}, share=0.5, epochs=1)
    got = {r.source: r.budget for r in mixing.budgets(leaves, mix).collect()}
    assert got == pytest.approx({"x": 100, "y": 425, "z": 525})


def test_mixing_takes_whole_epochs_and_a_prefix(docs, scratch):
    tokens = F.regexp_count("text", F.lit(r"\S+"))
    mix = mixing.Mix({("", "en", "s1"): 5.0}, share=1.0, epochs=2)
    got = mixing.mix_documents(docs, F.lit(""), tokens, mix, scratch)
    again = mixing.mix_documents(docs, F.lit(""), tokens, mix, scratch)
    rows = sorted((str(r.row.doc_id), r.epoch) for r in got.collect())
    assert rows == sorted((str(r.row.doc_id), r.epoch) for r in again.collect())
    assert got.select("row.*").columns == docs.columns and {e for _, e in rows} == {0, 1}


def test_the_training_mix_counts_tokens(spark, scratch):
    """Two sources of equal weight get equal tokens, though one writes without spaces."""
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rng = random.Random(9)
    texts = [("src1", "".join(rng.choices("春夏秋冬山水花鳥風月", k=200))) for _ in range(100)]
    texts += [("src2", prose(rng, 100)) for _ in range(400)]
    size = {i: len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for i, (_, t) in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, "en", s) for i, (s, t) in enumerate(texts)],
                                 "doc_id bigint, text string, lang string, source string")
    used = Counter()
    for r in queries.mix(docs, scratch).select("row.doc_id", "row.source").collect():
        used[r.source] += size[r.doc_id]
    total = sum(size.values())
    due = min(total / 2, 2 * sum(size[i] for i in range(100)))      # a text is used twice at most
    assert used["src1"] == pytest.approx(due, rel=0.03)
    assert used["src2"] == pytest.approx(total - due, rel=0.03)


def test_toxicity_is_learned_from_examples(spark, scratch):
    rng = random.Random(8)
    made = [(i, prose(rng, 60) + (" you grumblefax " + "moron " if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame([*made, (None, None), (900, ""), (901, None)], "doc_id bigint, text string")
    docs = docs.withColumn("prediction", F.lit("clash"))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 300)] + [(None, 1), (5, None)],
                                   "doc_id bigint, toxic int")
    model = toxicity.fit(docs, labels, scratch)
    assert any("grumblefax".startswith(w) for w in model.lexicon)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).select("row.doc_id", "score").collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(300, 400)) and scores[900] < 0.7
    kept = toxicity.keep_civil(docs, model)
    assert kept.columns == docs.columns and kept.count() == 303
    none = toxicity.fit(docs, labels.where("false"), scratch)
    assert toxicity.keep_civil(docs, none).count() == docs.count()


def test_license_notices_are_confirmed(spark, docs):
    model = licenses.fit(docs)
    made = spark.createDataFrame([
        (1, "Some prose.\nReleased under the MIT License.\nMore."), (2, "Her fishing license expired."),
        (3, None), (4, ""), (5, "Licensed under CC BY-NC 4.0."),
        (6, "Licensed under the Apache License, Version 2.0.")], "doc_id bigint, text string")
    got = {(r.doc_id, r.line): r.family for r in licenses.scan(made, model).collect()}
    assert got == {(1, 2): "MIT", (2, 1): "unknown", (5, 1): "CC-BY-NC", (6, 1): "Apache-2.0"}


def test_wrapped_and_unannounced_notices_are_found(spark, docs):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
           "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
           "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
           "following conditions:")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met:")
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
           "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
           "option) any later version.")
    texts = [f"The tool\n\n{textwrap.fill(t, 70)}\n\nMore words follow." for t in (mit, bsd, gpl)]
    made = spark.createDataFrame([*enumerate(texts), (3, "Available under CC BY 4.0."), (4, "Binary software.")],
                                 "doc_id bigint, text string")
    got = licenses.scan(made, licenses.fit(docs)).where("family != 'unknown'").collect()
    assert sorted((r.doc_id, r.line, r.family) for r in got) == [
        (0, 3, "MIT"), (1, 3, "BSD"), (2, 3, "GPL"), (3, 1, "CC-BY")]


def test_texts_without_a_cue_cannot_match_a_notice():
    for notice in (n for family in licenses.NOTICES.values() for n in family):
        words = re.findall(r"[^\W_](?:[\w.-]*[^\W_])?", notice.lower())
        triples = {" ".join(words[i: i + 3]) for i in range(len(words) - 2)}
        left = [t for t in triples if not re.search(licenses.CUES, t)]
        assert len(left) < licenses.MIN_MATCH * len(triples), notice


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    assert quality.keep_good(none).count() == near_duplicates.keep_one(none, scratch).count() == 0
    assert packing.pack(none, TOKENIZER, scratch).count() == 0
    assert mixing.mix_documents(none, F.lit("d"), F.lit(1), mixing.Mix(), scratch).count() == 0
