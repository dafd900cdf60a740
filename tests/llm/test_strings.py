"""Removal of repeated byte strings against a direct search of every window, on texts made up for the test."""

import random

import numpy as np
import pytest

from tests.llm.test_passages import made_up_rows
from tributary.llm import strings
from tributary.llm.strings import remove_repeated_strings
from tributary.llm.transforms import equal_strings


def brute_force(rows, width):
    seen, want = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda r: r[0]):
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - width + 1):
            if data[i:i + width] in seen:
                gone.update(range(i, i + width))
            seen.add(data[i:i + width])
        runs = sum(i - 1 not in gone for i in gone)
        want[doc_id] = (len(data), len(gone), runs, bytes(b for i, b in enumerate(data) if i not in gone))
    return want


@pytest.mark.parametrize("width", [12, 25, 100])
def test_merged_transforms_number_equal_strings_alike(width):
    rng = random.Random(width)
    passage = bytes(rng.choices(b"ab c", k=300))
    shards = []
    for _ in range(7):
        a = rng.randrange(150)
        shards.append(bytes(rng.choices(b"ab", k=rng.randint(1, 90))) + passage[a:a + rng.randint(1, 300)] + b"a" * rng.choice([0, 200]))
    found = equal_strings([np.frombuffer(s, np.uint8) for s in shards], width)
    strings_at = [(s * (width // len(s) + 2))[i:i + width] for s in shards for i in range(len(s))]
    assert len(found) == len(strings_at)
    assert len(set(found.tolist())) == len(set(strings_at)) == len(set(zip(found.tolist(), strings_at)))


@pytest.mark.parametrize("width", [7, 25, 100])
def test_matches_a_search_of_every_window(spark, width):
    rows = made_up_rows(width, 150)
    found = remove_repeated_strings(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4), width).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_bytes, r.n_removed, len(r.removed), bytes(r.kept)) for r in found} == brute_force(rows, width)


def test_one_string_in_most_documents(spark):
    """More different surroundings of one string than are compared in one task."""
    rng = random.Random(3)
    shared = "a sentence that most of the documents have"
    word = lambda: "".join(rng.choices("abcdef", k=rng.randint(1, 12)))
    rows = [(k, f"{word()} {word()} {shared} {word()} {word()}") for k in range(strings.CROWD * 2)]
    found = remove_repeated_strings(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4), 45).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, len(r.removed), bytes(r.kept)) for r in found} == brute_force(rows, 45)


def test_null_ids_clashing_columns_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "abcdefgh"), (9, "abcdefgh"), (9, "abcdefgh")], "doc_id bigint, text string")
    docs = docs.selectExpr("*", "1 AS bucket", "2 AS part", "3 AS role", "4 AS digest")
    found = [(r.doc_id, bytes(r.kept)) for r in remove_repeated_strings(docs, 5).collect()]
    assert sorted(found, key=str) == [(9, b"abcdefgh"), (9, b"abcdefgh"), (None, b"")]
    assert remove_repeated_strings(docs.limit(0), 5).collect() == []
