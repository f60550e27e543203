"""Token alignment against a plain version that compares every pair of tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marquee.llm import alignment


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def _plain(texts: list[str | None], files: tuple[str, str]) -> list[tuple]:
    """Counts, groups and links of each text by direct comparison of the tokens' byte ranges."""
    a, b, letters = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1]), alignment.byte_letters()
    a.encode_special_tokens = True

    def spans(tokens: list[tuple[int, bytes]]) -> list[tuple[int, int, int]]:
        out, at = [], 0
        for i, raw in tokens:
            out.append((i, at, at + len(raw)))
            at += len(raw)
        return out

    rows, held = [], Counter()
    for text in texts:
        left = [(i, bytes(letters[c] for c in a.id_to_token(i)))
                for i in (a.encode(" " + text, add_special_tokens=False).ids if text else [])]
        right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else
                  b.id_to_piece(i).replace("▁", " ").encode()) for i in (b.encode(text) if text else [])]
        if any(b"".join(x for _, x in side) != (" " + (text or "")).encode() for side in (left, right)):
            left = right = []
        left, right = spans(left), spans(right)
        groups, at = [], 0
        for cut in sorted({e for *_, e in left} & {e for *_, e in right}):
            groups.append("|".join(",".join(str(i) for i, _, e in side if at < e <= cut) for side in (left, right)))
            at = cut
        links = [(i, j) for i, s, e in left for j, t, f in right if max(s, t) < min(e, f)]
        held.update(set(links))
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows.append((len(left), len(right), len(groups), links, digest))
    most = defaultdict(int)
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    return [(n, m, g, len(k), sum(held[p] == most[p[0]] for p in k), sum(held[p] for p in k), d)
            for n, m, g, k, d in rows]


# Made-up texts: control strings, characters that one vocabulary lacks, and all kinds of white space.
PIECES = [*"ab cdeT's.,\n\t  !éñ漢字😀\x1c\x85\xa0　\x00\r12 '", "'re", "the", " and", "<|endoftext|>", "<s>", "▁",
          "     ", "ing", "﻿", "é", "ﬁ"]


def test_alignment_equals_a_plain_version(spark, files, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_LINKS", 500)      # several blocks
    rng = random.Random(5)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.choice((1, 3, 8, 30, 90)))) for _ in range(300)]
    texts += [None, "", " ", "\n", "the same text", "the same text", "x" * 5000, "of the people, by the people " * 40]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, links string, block int").repartition(5)
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256)
           for r in alignment.align_corpus(docs, *files, "made").collect()}
    want = dict(enumerate(_plain(texts, files)))
    assert got == want
    assert 0 < sum(not w[0] for w in want.values()) < len(want) / 2


def test_rows_without_id_or_text_stay(spark, files):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], "doc_id bigint, text string")
    rows = alignment.align_corpus(docs, *files, "odd").collect()
    assert sorted((r.n_a, r.n_best, r.count_sum) for r in rows) == [(0, 0, 0), (2, 2, 4), (2, 2, 4)]
    for none in (docs.where("false"), docs.where("text is null")):
        assert alignment.align_corpus(none, *files, "none").count() == none.count()


def test_galloping_equals_binary_search():
    rng = np.random.default_rng(2)
    for size in (1, 2, 50, 3000):
        long = np.cumsum(rng.integers(1, 9, size))
        short = np.union1d(rng.integers(1, long[-1] + 1, size // 3), long[-1:])
        for start in (np.zeros(len(short), int), rng.integers(0, size, len(short))):
            assert (alignment.gallop(short, long, start) == np.searchsorted(long, short)).all()
