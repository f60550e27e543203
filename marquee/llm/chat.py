"""Chat formatting: records of any known layout become canonical turns, then marked-up text.

A record's layout is recognised by a hash over its nested field paths. Each known hash
selects a declarative mapping (where the turns are, which fields hold role and text), so a
new layout is one more entry in a table. Everything is a column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

# Role names of other layouts and their canonical ones.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant",
         "model": "assistant"}


@dataclass(frozen=True)
class Mapping:
    """How to read one layout: its field paths, and SQL over the record ``r`` giving its turns."""

    paths: tuple[str, ...]
    turns: str


def _listed(name: str, role: str, text: str) -> Mapping:
    """Turns in a list of objects."""
    return Mapping((name, f"{name}[].{role}", f"{name}[].{text}"), (
        f"transform(coalesce(try_variant_get(r, '$.{name}', 'array<variant>'), array()), x -> struct("
        f"try_variant_get(x, '$.{role}', 'string') AS role, try_variant_get(x, '$.{text}', 'string') AS text))"))


def _fields(*pairs: tuple[str, str]) -> Mapping:
    """One turn per field, in order."""
    return Mapping(tuple(f for f, _ in pairs), "array(" + ", ".join(
        f"struct('{role}' AS role, try_variant_get(r, '$.{field}', 'string') AS text)"
        for field, role in pairs) + ")")


LAYOUTS = (
    _listed("messages", "role", "content"),
    _listed("conversations", "from", "value"),
    _listed("turns", "speaker", "text"),
    _fields(("prompt", "user"), ("completion", "assistant")),
    _fields(("prompt", "user"), ("response", "assistant")),
    _fields(("question", "user"), ("answer", "assistant")),
    _fields(("instruction", "user"), ("output", "assistant")),
    _fields(("system", "system"), ("instruction", "user"), ("output", "assistant")),
    Mapping(("input", "instruction", "output"), (
        "array(struct('user' AS role, concat_ws('\\n\\n', try_variant_get(r, '$.instruction', 'string'), "
        "nullif(try_variant_get(r, '$.input', 'string'), '')) AS text), "
        "struct('assistant' AS role, try_variant_get(r, '$.output', 'string') AS text))")),
)


def fingerprint(paths: Column) -> Column:
    """Hash of a sorted list of distinct field paths."""
    return F.xxhash64(F.array_join(F.array_sort(F.array_distinct(paths)), "\n"))


def field_paths(record: Column) -> Column:
    """The field paths of a parsed record down to the fields of listed objects; ids are not layout."""
    top = F.expr("map_keys(coalesce(try_variant_get(r, '$', 'map<string,variant>'), map()))")
    inner = F.expr("""flatten(transform(
        map_entries(coalesce(try_variant_get(r, '$', 'map<string,variant>'), map())), e ->
        flatten(transform(coalesce(try_variant_get(e.value, '$', 'array<map<string,variant>>'), array()),
                          x -> transform(map_keys(x), k -> concat(e.key, '[].', k))))))""")
    return F.filter(F.concat(top, inner), lambda p: p != "id")


def canonical(records: DataFrame, record: str = "record") -> DataFrame:
    """``row`` (the input row as a struct), ``layout`` (the hash) and ``turns`` (role and text).

    ``record`` holds JSON text. An unknown layout, broken JSON or null gives null turns; an
    empty list of turns gives none. A missing role or text counts as empty.
    """
    df = records.select(F.struct("*").alias("row"), F.try_parse_json(F.col(f"`{record}`")).alias("r"))
    df = df.withColumn("layout", fingerprint(field_paths(F.col("r"))))
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for m in LAYOUTS:
        turns = F.when(F.col("layout") == fingerprint(F.array(*map(F.lit, m.paths))), F.expr(m.turns)).otherwise(turns)
    names = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    return df.withColumn("found", turns).select("row", "layout", F.transform("found", lambda t: F.struct(
        F.coalesce(F.element_at(names, t.role), t.role, F.lit("")).alias("role"),
        F.coalesce(t.text, F.lit("")).alias("text"))).alias("turns"))


def escape(text: Column) -> Column:
    """Put one more backslash into every ``<|``, so that no text holds a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def render(turns: Column) -> Column:
    """The formatted conversation; a line break in a role becomes a control string."""
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(START), F.replace(escape(t.role), F.lit("\n"), F.lit("<|nl|>")), F.lit("\n"),
        escape(t.text), F.lit(END + "\n"))), "")


def loss_spans(turns: Column) -> Column:
    """Start and length, in code points of :func:`render`, of every assistant text."""
    def add(state: Column, t: Column) -> Column:
        role = F.length(F.replace(escape(t.role), F.lit("\n"), F.lit("<|nl|>")))
        start = state.at + len(START) + role + 1
        size = F.length(escape(t.text))
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        return F.struct((start + size + len(END) + 1).alias("at"),
                        F.when(t.role == "assistant", F.concat(state.spans, span)).otherwise(state.spans)
                        .alias("spans"))

    none = F.array().cast("array<struct<start:int,length:int>>")
    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s.spans)


def format_turns(conversations: DataFrame) -> DataFrame:
    """``row``, ``formatted`` and ``loss`` for rows with canonical ``turns`` (null without turns)."""
    return conversations.select("row", render(F.col("turns")).alias("formatted"),
                                loss_spans(F.col("turns")).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The role and text of every turn of a formatted conversation."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda p, i: i > 0)
    return F.transform(parts, lambda p: F.struct(
        unescape(F.replace(F.substring_index(p, "\n", 1), F.lit("<|nl|>"), F.lit("\n"))).alias("role"),
        unescape(F.regexp_extract(p, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text")))


def loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(loss, lambda s: unescape(
        F.substring(formatted, s.start + 1, s.length))), "")
