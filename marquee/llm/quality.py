"""Line-first cleaning: judge every line, drop the failing ones, reject hollowed-out documents.

Everything here is a column expression, so cleaning runs inside the scan's stage: no
shuffle, no Python, and a document's cost does not depend on any other document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.rows import keep_where

WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"

# Phrases of page furniture; a line that consists of them in large part is not prose.
BOILERPLATE = ("all rights reserved", "cookie policy", "privacy policy", "terms of use",
               "terms of service", "click here", "read more", "sign in", "log in", "subscribe",
               "enable javascript", "lorem ipsum", "skip to content", "share this", "back to top")
PHRASE = (r"(?i)(?<![\p{L}\p{N}])(?:" + "|".join(BOILERPLATE).replace(" ", r"[\x20\x09-\x0D]+")
          + r")(?![\p{L}\p{N}])")
# At most five words, none of them as long as an unspaced sentence, and no closing punctuation.
MENU_ITEM = (r"^[\x20\x09-\x0D]*(?:[^\x20\x09-\x0D]{1,30}[\x20\x09-\x0D]+){0,4}[^\x20\x09-\x0D]{0,29}"
             r"[^\x20\x09-\x0D.!?:;,…。！？：；，、\"'”’»][\x20\x09-\x0D]*$")
MENU_LINES = 5            # neighbouring lines of that kind that make a menu

MIN_WORDS = 50            # shorter documents fail
MAX_REPEAT = 0.5          # share of words inside repeated 3-word windows
MAX_BOILERPLATE = 0.3     # share of a line's words inside boilerplate phrases
MIN_TEXT_LEFT = 0.5       # share of a document's characters that must survive line cleaning


def failed_line(line: Column) -> Column:
    """Whether a line by itself fails the punctuation, link bar, boilerplate or stutter rule."""
    def count_words(text: Column) -> Column:
        return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))

    words = count_words(line)
    phrases = F.array_join(F.regexp_extract_all(line, F.lit(PHRASE), F.lit(0)), " ")
    marks = F.regexp_count(line, F.lit(r"[#*$%&|<>{}~^=\\»›•]"))
    shouts = F.regexp_count(line, F.lit(r"[!?]{2}"))
    return ((marks * 5 > words) | (shouts * 5 > words)
            | (line.rlike(PHRASE) & (count_words(phrases) > MAX_BOILERPLATE * words))
            | line.rlike(r"(?:^| )([^ ]+)(?: \1){3}(?: |$)"))


def good_lines(lines: Column) -> Column:
    """The lines that pass by themselves and are not part of a menu.

    A menu is a run of short lines without closing punctuation. Headings and short lists between
    sentences are shorter runs; a long list goes, but not the article around it.
    """
    flags = F.array_join(F.transform(lines, lambda x: F.when(x.rlike(MENU_ITEM), "m").otherwise("-")), "")
    # The first lines of a run see enough others ahead; each later one follows a line just marked.
    marked = F.regexp_replace(flags, rf"(?=m{{{MENU_LINES}}})m|(?!^)\Gm", "x")
    passed = F.zip_with(lines, F.split(marked, ""), lambda x, f: F.when((f != "x") & ~failed_line(x), x))
    return F.filter(passed, lambda x: x.isNotNull())


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (the input row as a struct) with the counts and verdicts of its whole text.

    Columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to an
    earlier one), ``n_repeat_words`` (words in 3-word windows found twice or more),
    ``clean_text`` (the lines that pass, joined), ``cleaned`` (whether any line failed),
    ``base_failed`` and ``kept``. A null text
    counts as empty and fails for its length. The input row travels in one struct, so its
    other columns may have any names.
    """
    df = (docs.select(F.struct("*").alias("row"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("t"))
          .withColumn("words", F.filter(F.split("t", WHITE), lambda w: w != ""))
          .withColumn("lines", F.filter(F.split("t", "\n"),
                                        lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
          .withColumn("n", F.size("words")))
    # A window's hash and its position share one number: the position takes the low bits that
    # the word count needs, the hash the rest. Sorting the numbers puts equal windows together.
    df = df.withColumn("bits", F.expr("length(bin(n))")).withColumn("windows", F.expr("""
        CASE WHEN n < 3 THEN array() ELSE sort_array(transform(sequence(0, n - 3), i ->
            shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), bits) | CAST(i AS BIGINT)))
        END"""))
    df = df.withColumn("at", F.expr("""
        sort_array(transform(filter(windows, (x, i) ->
            coalesce(shiftright(x, bits) = shiftright(get(windows, i - 1), bits), false)
            OR coalesce(shiftright(x, bits) = shiftright(get(windows, i + 1), bits), false)),
            x -> x & (shiftleft(1L, bits) - 1)))"""))
    df = df.select(
        "row", "lines", good_lines(F.col("lines")).alias("good"),
        F.col("n").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("t", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        # A repeated window adds the words that the repeated window before it doesn't cover.
        F.expr("""aggregate(transform(at, (p, i) -> least(3L, p - coalesce(get(at, i - 1), p - 3))),
                            0L, (a, x) -> a + x)""").alias("n_repeat_words"))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (F.col("n_repeat_words") > MAX_REPEAT * F.col("n_words")))
    left = F.length(F.array_join("good", "")) >= MIN_TEXT_LEFT * F.length(F.array_join("lines", ""))
    return df.select("row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                     F.array_join("good", "\n").alias("clean_text"),
                     (F.size("good") < F.size("lines")).alias("cleaned"),
                     failed.alias("base_failed"), (~failed & left).alias("kept"))


def keep_good(docs: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """The documents that pass, without their failed lines; their columns are unchanged.

    A text whose lines all pass stays as it is. Of others the good lines are joined, and a column
    named ``length`` is set to the new text's number of characters.
    """
    good = F.when(F.col("cleaned"), F.col("clean_text")).otherwise(F.col("row").getField(text))
    columns = [good.alias(c) if c == text else
               F.when(F.col("cleaned"), F.length("clean_text")).otherwise(F.col("row").getField(c))
               .cast(docs.schema[c].dataType).alias(c) if c == length else F.col("row").getField(c).alias(c)
               for c in docs.columns]
    return keep_where(measure(docs, text), F.col("kept")).select(*columns)
