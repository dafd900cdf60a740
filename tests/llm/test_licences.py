"""Licence notices planted in ordinary documents are found, and only those."""

import pytest
from pyspark.sql import functions as F

from tributary.llm.licences import scan_licences, train_licences
from tributary.sources.tables import read_table


def test_notices_are_found_and_other_text_is_not(spark, small):
    docs = read_table(spark, small, "documents").select("doc_id", "text")
    model = train_licences(docs)
    lines = {"Apache": "Licensed under the Apache License, Version 2.0.", "MIT": "Released under the MIT License.",
             "GPL": "This work is licensed under the GNU General Public License, version 3.", "Creative Commons": "Licensed under CC BY-NC 4.0."}
    for row in scan_licences(docs, model).join(docs, "doc_id").collect():
        assert row.licences == sorted(f for f, line in lines.items() if line in row.text)


def test_odd_rows(spark, small):
    model = train_licences(read_table(spark, small, "documents").limit(0))
    rows = [(1, None), (2, ""), (3, "x\n\nYou may use it: licensed under the MIT license\nno licence here"), (None, "the license of the version is under this work")]
    found = {r.doc_id: r for r in scan_licences(spark.createDataFrame(rows, "doc_id int, text string"), model).collect()}
    assert {i: r.licences for i, r in found.items()} == {1: [], 2: [], 3: ["MIT"], None: []}
    assert [n.paragraph for n in found[3].notices] == [1]


#: Usual ways to state a licence, with names made up for the test.
STATED = {
    "MIT": ["MIT License", "The MIT License (MIT)", "// SPDX-License-Identifier: MIT", "License: MIT",
            "Permission is hereby granted, without charge, to any person who obtains a copy of this program and associated\n"
            "documentation files (the \"Program\"), to deal in the Program without restriction, including the rights to use,\n"
            "copy, modify, merge, publish or sell copies of the Program"],
    "BSD": ["BSD 3-Clause License", "# SPDX-License-Identifier: BSD-2-Clause",
            " * 1. Redistributions of source code must retain the copyright\n *    notice above, this list of conditions and the following disclaimer."],
    "GPL": ["GNU GENERAL PUBLIC LICENSE", "/* SPDX-License-Identifier: GPL-2.0-or-later */",
            "# Frobnicate is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
            "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version."],
    "Apache": ["Apache License\nVersion 2.0, January 2004", "SPDX-License-Identifier: Apache-2.0",
               "# Unless required by applicable law or agreed in writing, software\n# distributed under the License is distributed on an AS IS basis,\n# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND"],
    "MPL": ["Mozilla Public License Version 2.0", "If a copy of the MPL was not distributed with this\nfile, you can obtain one at https://mozilla.org/MPL/2.0/."],
}


def test_usual_statements_in_other_words_and_over_several_lines(spark, small):
    model = train_licences(read_table(spark, small, "documents"))
    rows = [(family, text, f"Some words before.\n{text}\nAnd words after it.") for family, texts in STATED.items() for text in texts]
    rows += [("", t, t) for t in ("You need a driver's license to study at MIT.", "SPDX-License-Identifier: Zlib", "The terms of the contract are subject to the following conditions.")]
    rows += [("Apache,MIT", "both", "SPDX-License-Identifier: MIT OR Apache-2.0")]
    docs = spark.createDataFrame([(i, text) for i, (_, _, text) in enumerate(rows)], "doc_id int, text string")
    found = {r.doc_id: ",".join(r.licences) for r in scan_licences(docs, model).collect()}
    assert [(found[i], text) for i, (_, text, _) in enumerate(rows)] == [(family, text) for family, text, _ in rows]


def test_sentences_that_only_mention_a_licence(spark, small):
    """Wordings that the model was not trained on; all are made up for the test."""
    mentions = ["We no longer use the MIT license", "Which is better, GPL license or BSD license?",
                "The MIT license is shorter than the GPL license", "Why was the BSD license changed?"]
    model = train_licences(read_table(spark, small, "documents"))
    docs = spark.createDataFrame(list(enumerate(mentions)), "doc_id int, text string")
    assert {mentions[r.doc_id]: r.licences for r in scan_licences(docs, model).collect()} == {text: [] for text in mentions}


@pytest.mark.xfail(reason="words that no training row has do not count against a licence's name")
def test_mention_in_words_that_the_model_has_never_seen(spark, small):
    docs = spark.createDataFrame([(1, "Nobody here likes the Apache license")], "doc_id int, text string")
    assert scan_licences(docs, train_licences(read_table(spark, small, "documents"))).first().licences == []
