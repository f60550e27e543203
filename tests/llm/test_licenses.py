"""Licences that look alike are told apart, and unknown ones are not taken for their nearest relative."""

from __future__ import annotations

from marquee.llm import licenses

# Made up for the test from the usual wording of each licence.
CASES = {
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
    "General Public License as published by the Free Software Foundation.": "AGPL",
    "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
    "the Free Software Foundation": "GPL",
    "Licensed under the Apache License, Version 1.1.": "unknown",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under the Mozilla Public License, version 1.1.": "unknown",
    "This is not released under the MIT License.": "unknown",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-ND 4.0.": "unknown",
    "Licensed under CC BY-NC-SA 4.0.": "unknown",
    "Licensed under CC BY-SA 4.0.": "CC-BY-SA",
    "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0",
    "This is free and unencumbered software released into the public domain.": "Unlicense",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice appears in all copies.": "ISC",
}


def test_relatives_are_told_apart(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    texts = list(CASES)
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {texts[r.doc_id]: r.family for r in licenses.scan(made, licenses.fit(docs)).collect()}
    assert {t: got.get(t) for t in texts} == CASES


def test_many_copies_leave_the_sample_varied(spark):
    rows = [(i, "the same few words again") for i in range(400)] + [(i, f"plain text number {i}") for i in range(400, 420)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    made = spark.createDataFrame([(1, "Released under the MIT License.")], "doc_id bigint, text string")
    assert licenses.scan(made, licenses.fit(docs)).first().family == "MIT"
