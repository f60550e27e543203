"""Every exact job against its SQL statement, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from marquee.plans import collaborative, content, ratings, answer_sql, answer_sql_names, streams
from tests.support import assert_same, duck

JOBS = {name: getattr(mod, name) for mod in (content, ratings, collaborative, streams)
        for name in answer_sql_names() if hasattr(mod, name)}


def test_every_statement_has_a_job():
    assert sorted(JOBS) == answer_sql_names()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql_on_small_tables(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), duck(sf001, answer_sql(name)))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql_on_odd_tables(spark, odd, name):
    assert_same(JOBS[name](spark, odd), duck(odd, answer_sql(name)))
