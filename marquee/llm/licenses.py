"""Finding licence notices: a paragraph classifier whose answers a template comparison confirms.

Sparse word and word-pair counts feed a multinomial logistic regression over licence
families and an unknown class. A prediction stands only if it is surer than nearly all held-out
ordinary paragraphs were, if the paragraph repeats most of one of the family's notices, and if it neither
names a near relative of that licence nor denies it.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"
SAMPLE_ROWS = 1500        # ordinary paragraphs that a fit reads at most
MIN_MATCH = 0.6           # share of a notice's word triples that a paragraph must repeat
MAX_FALSE = 0.005         # share of held-out ordinary paragraphs that may look like a licence

# The usual notices of each licence family.
NOTICES = {
    "MIT": ("Released under the MIT License.", "Licensed under the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without restriction"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "you may not use this file except in compliance with the License. You may obtain a "
                   "copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    "GPL": ("This work is licensed under the GNU General Public License, version 3.",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License "
            "as published by the Free Software Foundation"),
    "LGPL": ("licensed under the GNU Lesser General Public License, version 3.",
             "under the terms of the GNU Lesser General Public License as published by the Free "
             "Software Foundation"),
    "AGPL": ("This work is licensed under the GNU Affero General Public License, version 3.",
             "under the terms of the GNU Affero General Public License as published by the Free "
             "Software Foundation"),
    "BSD": ("Licensed under the BSD 3-Clause License.", "Released under the BSD license.",
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Licensed under the Mozilla Public License, version 2.0."),
    "CC-BY": ("Licensed under CC BY 4.0.", "licensed under a Creative Commons Attribution 4.0 "
              "International License"),
    "CC-BY-SA": ("Licensed under CC BY-SA 4.0.", "licensed under a Creative Commons "
                 "Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC": ("Licensed under CC BY-NC 4.0.", "licensed under a Creative Commons "
                 "Attribution-NonCommercial 4.0 International License"),
    "CC0": ("Released under CC0 1.0.", "This work is dedicated to the public domain.",
            "To the extent possible under law, the author has waived all copyright"),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted", "Licensed under the ISC license."),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.",),
    "EPL": ("under the terms of the Eclipse Public License", "Licensed under the Eclipse Public License, version 2.0."),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
}
# The words that set a family's notices apart from those of its relatives.
OWN = {"LGPL": r"\b(?:lesser|library)\b", "AGPL": r"\baffero\b", "EPL": r"\beclipse\b", "BSL-1.0": r"\bboost\b",
       "MPL-2.0": r"\bmozilla\b"}
# Words that a family's own notices never hold, but those of its nearest relatives do.
OTHERS = {
    "GPL": r"\b(?:affero|lesser|library)\b",
    "LGPL": r"\baffero\b",
    "Apache-2.0": r"\b(?:version|v\.?|license|licenses/license)[ -]*1\.[01]\b",
    "MPL-2.0": r"\b(?:version|v\.?|license) *1\.[01]\b",
    "CC-BY": r"\bby-(?:nc|sa|nd)|non-?commercial|share-?alike|no-?deriv",
    "CC-BY-SA": r"\bby-n[cd]|non-?commercial|no-?deriv",
    "CC-BY-NC": r"\bby-(?:nc-)?(?:sa|nd)|share-?alike|no-?deriv",
}
# A sentence that says which licence does not apply.
DENIED = (r"\b(?:not|never|no longer|isn't|wasn't|aren't)\s+(?:\w+\s+)?"
          r"(?:released|licensed|distributed|available|dedicated|covered|subject|under)\b")
# Sentences that speak of licences without granting one.
ORDINARY = ("You need a driving licence to rent a car.", "The council withdrew the pub's licence.",
            "All rights reserved.", "Copyright law protects authors and their heirs.",
            "Read the license terms before you install the program.",
            "Her fishing license expired last year.", "The software license costs ten dollars a month.",
            "The museum is open to the public and free of charge.")
# Lines that speak of licences are reported even if they grant none.
TERMS = (r"(?i)licen[sc]e|permission is hereby|redistribution and use|free software foundation|"
         r"public domain|waived all copyright|all rights reserved|copyright|\bCC0\b")
# Texts without any of these cannot repeat MIN_MATCH of a notice: too few of its word triples are left.
CUES = (r"(?i)licen[sc]e|copyright|all rights reserved|public domain|\bCC0\b|\bCC\b|hereby|software|documentation|\bmodify\b|\bfee\b|"
        r"\bthe\W+MIT\b|\bBSD\b|compliance|redistribut|binary|modification|permitted|dedicated|"
        r"waived|extent|source code|mozilla|eclipse|\bGNU\b|commons")
SPAN_WORDS = 40           # more than the longest notice has; a notice may run on so far after its first line


@dataclass
class LicenseModel:
    families: tuple[str, ...]
    classes: LogisticRegressionModel
    cutoff: float


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}][\p{L}\p{N}.-]*[\p{L}\p{N}]|[\p{L}\p{N}]"),
                                F.lit(0))


def _runs(words: Column, n: int) -> Column:
    """All runs of ``n`` neighbouring words; shorter texts are one run."""
    last = F.greatest(F.size(words) - n, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.array_join(F.slice(words, i + 1, n), " "))


def _vectors(df: DataFrame) -> DataFrame:
    grams = df.withColumn("words", _words(F.col("text"))).withColumn(
        "grams", F.concat("words", _runs(F.col("words"), 2)))
    return HashingTF(inputCol="grams", outputCol="v", numFeatures=1 << 12).transform(grams)


def fit(docs: DataFrame, seed: int = 3, rows: int = SAMPLE_ROWS) -> LicenseModel:
    """Fit on varied notices and on at most ``rows`` ordinary paragraphs of ``docs``.

    The paragraphs are chosen by a seeded hash of their text, so a rerun picks the same ones.
    A third of the rows is held out to set how sure a prediction has to be: between 0.5 and
    0.9, so that a few odd paragraphs in a small sample cannot rule out every notice.
    """
    place = F.xxhash64("p", F.lit(seed))
    # Only a few times as many rows as wanted are compared, however many documents there are.
    share = min(1.0, 8 * rows / max(1, docs.count()))
    plain = [r["p"] for r in docs.select(F.split("text", "\n")[0].alias("p"))
             .where((place <= int((share - 0.5) * (2 ** 64 - 2 ** 12)))
                    & F.length("p").between(1, 2000) & ~F.col("p").rlike(CUES))
             .distinct().orderBy(place, "p").limit(rows).collect()]
    rng = random.Random(seed)
    families = (UNKNOWN, *NOTICES)

    def varied(notice: str) -> str:
        """The notice between a few words of ordinary text, now and then without one of its words."""
        words = notice.split()
        if len(words) > 8 and rng.random() < 0.3:
            words.pop(rng.randrange(len(words)))
        around = rng.choice(plain or ORDINARY).split()[: rng.randrange(8)]
        return " ".join(words + around if rng.random() < 0.5 else around + words)

    made = [(i, varied(n)) for i, f in enumerate(families[1:], 1) for n in NOTICES[f] for _ in range(30)]
    made += [(0, p) for p in plain] + [(0, varied(p)) for p in ORDINARY for _ in range(30)]
    data = _vectors(docs.sparkSession.createDataFrame(
        [(float(y), t, rng.random() < 0.33) for y, t in made], "label double, text string, held boolean")
        .coalesce(2)).select("label", "v", "held").cache()
    classes = LogisticRegression(featuresCol="v", maxIter=40, regParam=0.001,
                                 family="multinomial").fit(data.where("not held"))
    wrong = classes.transform(data.where("held and label = 0")).select(
        F.array_max(F.slice(vector_to_array("probability"), 2, len(NOTICES))).alias("p"))
    cutoff = wrong.agg(F.percentile("p", F.lit(1 - MAX_FALSE))).first()[0]
    data.unpersist()
    return LicenseModel(families, classes, min(0.9, max(0.5, cutoff or 0.0)))


def _shares(text: Column) -> Column:
    """The share of each notice's word triples that ``text`` repeats."""
    notices = F.array(*(F.array_distinct(_runs(_words(F.lit(t)), 3)) for texts in NOTICES.values() for t in texts))
    # One element, so that the triples are made once and not for every notice.
    return F.transform(F.array(_runs(_words(text), 3)), lambda own: F.transform(
        notices, lambda n: F.size(F.array_intersect(n, own)) / F.size(n)))[0]


def _passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` (from 0) and ``text`` of all that may be a notice or speaks of licences.

    A notice that runs over several lines is one passage. It starts at the line without which
    less of the notice is left, and which no line before it adds to.
    """
    df = (docs.where(F.col("text").rlike(CUES))
          .withColumn("lines", F.filter(F.transform(F.split("text", "\n"), lambda x, i: F.struct(
              i.alias("line"), x.alias("text"))), lambda x: x["text"].rlike(r"[\p{L}\p{N}]"))))
    spans = F.transform("lines", lambda _, i: F.regexp_extract(
        F.array_join(F.slice(F.col("lines.text"), i + 1, SPAN_WORDS + 1), "\n"),
        rf"^[^\n]*(?:\s+\S+){{0,{SPAN_WORDS}}}", 0))
    df = df.select("doc_id", "lines", F.transform(spans, lambda x: F.struct(
        x.alias("text"), F.when(x.rlike(CUES), _shares(x)).alias("shares"))).alias("spans"))
    none = F.array_repeat(F.lit(0.0), sum(map(len, NOTICES.values())))
    around = F.transform("spans", lambda x, i: F.struct(
        x["text"].alias("span"), *(F.coalesce(F.get("spans", i + d)["shares"], none).alias(n)
                                   for n, d in (("before", -1), ("here", 0), ("after", 1)))))
    df = df.select("doc_id", F.explode(F.arrays_zip("lines", around.alias("around"))).alias("x")).select(
        "doc_id", "x.lines.*", "x.around.*")
    starts = F.exists(F.arrays_zip("before", "here", "after"), lambda s: (s["here"] >= MIN_MATCH)
                      & (s["here"] > s["after"]) & (s["here"] >= s["before"]))
    alone = F.col("text").rlike(CUES) & (F.array_max(_shares(F.col("text"))) >= MIN_MATCH)
    return (df.withColumn("text", F.when(alone, F.col("text")).when(starts, F.col("span"))
                          .when(F.col("text").rlike(TERMS), F.col("text")).otherwise(""))
            .where("text != ''").select("doc_id", "line", "text"))


def scan(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """One row per line that speaks of licences, copyright or permissions, or repeats a notice.

    Columns: ``doc_id``, ``line`` (from 1), ``paragraph``, ``family`` (``unknown`` unless
    confirmed), ``probability`` of the best family and ``match``, the share of the closest notice
    of that family that the paragraph repeats. A notice that runs over several lines is reported
    where it begins, with the words that follow. Null and empty texts give no rows.
    """
    lines = _passages(docs)
    scored = model.classes.transform(_vectors(lines)).withColumn(
        "p", F.slice(vector_to_array("probability"), 2, len(model.families))).withColumn(
        "probability", F.array_max("p"))
    names = F.array(*map(F.lit, model.families[1:]))
    notices = F.create_map(*(x for f, texts in NOTICES.items() for x in (
        F.lit(f), F.array(*(_runs(_words(F.lit(t)), 3) for t in texts)))))
    scored = (scored.withColumn("best", names[F.array_position("p", F.col("probability")).cast("int") - 1])
              .withColumn("triples", _runs(F.col("words"), 3)))
    match = F.array_max(F.transform(notices[F.col("best")], lambda n: F.size(
        F.array_intersect(n, F.col("triples"))) / F.size(F.array_distinct(n))))
    text = F.lower("text")

    def holds(patterns: dict[str, str], default: bool) -> Column:
        """Whether the text holds the pattern of the best family; ``default`` for families without one."""
        found = F.create_map(*(F.lit(x) for pair in patterns.items() for x in pair))[F.col("best")]
        return F.coalesce(F.regexp_like(text, found), F.lit(default))

    sure = ((F.col("probability") >= model.cutoff) & (F.col("match") >= MIN_MATCH) & ~text.rlike(DENIED)
            & holds(OWN, True) & ~holds(OTHERS, False))
    return scored.withColumn("match", match).select(
        "doc_id", (F.col("line") + 1).alias("line"), F.col("text").alias("paragraph"),
        F.when(sure, F.col("best")).otherwise(UNKNOWN).alias("family"), "probability", "match")
