"""Spelling variants: words one letter apart, found through permuterm rotations.

A word with a closing mark is rotated to every starting point. In the sorted rotations, words
that differ only in the letter that a rotation ends with share all of it but that letter, and a
word that lacks the letter has a rotation equal to what they share. Each rotation therefore
stands under its text without the last letter, each word also under its whole rotations, and
every group of equal texts holds neighbours alone: at most one word for each letter of the
alphabet and one shorter word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.sinks import write_table
from marquee.sources.tables import job_dir

WORD = r"[A-Za-z\u00C0-\u00FF]+"
MIN_LETTERS = 6
MIN_COUNT = 5
RATIO = 5                 # how many times more often a word's usual form occurs


def words_of(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters; only A to Z are lower-cased.

    A null or empty text has no words. Nothing is dropped: repeats stay repeated.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(F.col(f"`{text}`"), F.lit(WORD), F.lit(0)))
                       .alias("run"))
    # lower() would also change accented capitals; it is exact, and much faster, for plain ones.
    plain = F.octet_length("run") == F.char_length("run")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return runs.select("doc_id", F.when(plain, F.lower("run")).otherwise(
        F.translate("run", upper, upper.lower())).alias("word"))


def neighbours(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best``, a struct of the near word most used, for words that have any.

    ``words`` holds distinct words of letters with their counts ``n``. Two words are near if one
    inserted, deleted or replaced letter turns one into the other. Of equal counts the first in
    code-point order is best.
    """
    # At either of two equal letters in a row, the same shorter word is left: only the first counts.
    rotations = F.expr("""concat(
        transform(sequence(1, length(word)), i -> struct(
            concat(substring(word, i + 1), '$', substring(word, 1, i - 1)) AS key, false AS whole,
            i = 1 OR substring(word, i, 1) <> substring(word, i - 1, 1) AS first)),
        transform(sequence(0, length(word)), i -> struct(
            concat(substring(word, i + 1), '$', substring(word, 1, i)) AS key, true AS whole, true AS first)))""")
    groups = (words.where("word <> ''").select("word", "n", F.explode(rotations).alias("r"))
              .groupBy("r.key").agg(F.sort_array(F.collect_list(F.struct(
                  (-F.col("n")).alias("less"), "word", "r.whole", "r.first"))).alias("all"))
              .where(F.size("all") > 1))
    near = F.expr("""filter(all, y -> y.word <> x.word AND (y.first OR NOT x.whole) AND (x.first OR NOT y.whole))""")
    return (groups.select("all", F.explode("all").alias("x")).select("x.word", near.alias("near"))
            .where(F.size("near") > 0).groupBy("word")
            .agg(F.sum(F.size("near")).alias("n_near"), F.min(F.struct(
                F.col("near")[0].less.alias("less"), F.col("near")[0].word.alias("word"))).alias("b"))
            .select("word", "n_near", F.struct("b.word", (-F.col("b.less")).alias("n")).alias("best")))


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """``word`` and ``root``, the last of its chain of forms, for every word that has a form.

    Each pass doubles the steps taken. A form is several times as frequent as its word, so chains
    are short and a few passes settle them all.
    """
    table = write_table(forms.select("word", F.col("form").alias("root")), f"{folder}/roots-0")
    for i in range(1, 64):
        onward = table.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if table.join(onward, "root", "left_semi").isEmpty():
            return table
        table = write_table(table.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), f"{folder}/roots-{i}")
    raise RuntimeError("chains of forms did not settle")


def variants(words: DataFrame, source: str, min_letters: int = MIN_LETTERS,
             min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """The usual form of every word of ``words``, which has one row per occurrence.

    Words of at least ``min_letters`` that occur ``min_count`` times are compared. A word's
    ``form`` is its most frequent near word if that is ``ratio`` times as frequent, else null;
    ``root`` is where its forms lead in the end, the word itself if it has none. Returns
    ``word, form, root, n, n_near, form_n``.
    """
    folder = job_dir(words.sparkSession, "spelling", source)
    counts = write_table(words.where(F.length("word") >= min_letters).groupBy("word")
                         .agg(F.count("*").alias("n")).where(F.col("n") >= min_count), f"{folder}/counts")
    usual = F.col("best.n") >= ratio * F.col("n")
    table = write_table(counts.join(neighbours(counts), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, F.col("best.word")).alias("form"), F.when(usual, F.col("best.n")).alias("form_n")),
        f"{folder}/forms")
    return table.join(_roots(table.where("form is not null"), folder), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
