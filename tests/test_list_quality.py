"""Ranking measures of recommendation lists against a plain version."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict

import pytest
from marquee.plans import collaborative as jobs
from marquee.sources.tables import read_table


def _measures(lists: dict[int, list[int]], liked: dict[int, set[int]], k: int) -> tuple:
    sums = [0.0] * 3
    for u, wanted in liked.items():
        ranks = [r for r, m in enumerate(lists.get(u, []), 1) if m in wanted]
        best = sum(1 / math.log2(r + 1) for r in range(1, min(k, len(wanted)) + 1))
        for i, x in enumerate((len(ranks) / k, len(ranks) / len(wanted), sum(1 / math.log2(r + 1) for r in ranks) / best)):
            sums[i] += x / len(liked)
    return len(liked), *sums, len({m for u in liked for m in lists.get(u, [])})


def test_most_rated_lists_score_as_in_a_plain_version(spark, sf001):
    parts = defaultdict(list)
    for r in read_table(spark, sf001, "user_ratings").collect():
        if r.rating in [i / 2 for i in range(1, 11)]:
            bucket = int(hashlib.md5(f"0:{r.user_id}:{r.movie_id}".encode()).hexdigest()[:8], 16) % 10
            parts[bucket < 8].append(r)
    seen, liked = defaultdict(set), defaultdict(set)
    for r in parts[True]:
        seen[r.user_id].add(r.movie_id)
    for r in parts[False]:
        if r.rating >= 4 and r.user_id in seen:
            liked[r.user_id].add(r.movie_id)
    support = Counter(r.movie_id for r in parts[True])
    movies = {r.movie_id for r in read_table(spark, sf001, "movies").collect()}
    popular = sorted((-n, m) for m, n in support.items() if n >= 25 and m in movies)
    lists = {u: [m for _, m in popular if m not in seen[u]][:25] for u in liked}
    got = {r.method: tuple(r)[1:] for r in jobs.evaluate_recommendation_lists(spark, sf001, rank=4).collect()}
    assert got["most_rated"] == pytest.approx(_measures(lists, liked, 25))
    assert got["model"][0] == len(liked) and all(0 <= x <= 1 for x in got["model"][1:4])
