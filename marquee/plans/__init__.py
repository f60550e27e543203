"""Jobs over a folder of stored tables, and the SQL that states what several of them return.

A ``<job>.sql`` file beside a job's code is a plain SQL statement over the stored
tables (each registered as a view under its table name). It is the test oracle of
that job. ``{{STOP_WORDS}}`` in a file stands for the quoted stop-word list.
"""

from __future__ import annotations

from pathlib import Path

from marquee.functions.text import ENGLISH_STOP_WORDS

_HERE = Path(__file__).parent


def answer_sql(name: str) -> str:
    """The SQL statement stating what job ``name`` returns."""
    sql = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    words = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)
    return sql.replace("{{STOP_WORDS}}", words)


def answer_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
