"""Passage removal against a direct search of every window, on texts made up for the test."""

import random

from tributary.llm.passages import remove_repeated_passages


def brute_force(rows, width):
    """Words left per distinct (id, text), in the order of ids."""
    seen, left = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - width + 1):
            window = tuple(words[i:i + width])
            if window in seen:
                gone.update(range(i, i + width))
            seen.add(window)
        left[doc_id] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return left


def made_up_rows(seed, n=120):
    rng = random.Random(seed)
    vocabulary = ["a", "b", "éa", "the", "x y", "ß", "日本"]
    passages = [" ".join(rng.choices(vocabulary, k=rng.randint(4, 40))) for _ in range(12)]
    rows = []
    for doc_id in range(n):
        pieces = [rng.choice(passages) if rng.random() < 0.5 else " ".join(rng.choices(vocabulary, k=rng.randint(0, 30)))
                  for _ in range(rng.randint(0, 5))]
        rows.append((doc_id * 7 + 1, rng.choice([" ", "\n", "\t \r\n"]).join(pieces)))
    return rows + [(2, None), (3, ""), (4, " \n "), rows[5], rows[5], (5, "same " * 500), (6, "one")]


def result(df):
    return {r.doc_id: (r.n_words, r.n_removed, r.text) for r in df.collect()}


def test_matches_a_search_of_every_window(spark):
    rows = made_up_rows(1)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    for width in (3, 8):
        found = remove_repeated_passages(docs, width)
        assert found.count() == len(rows)
        assert result(found) == brute_force(rows, width)


def test_removed_runs_are_maximal(spark):
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "x a b c d y b c d e")], "doc_id int, text string")
    removed = {r.doc_id: [tuple(s) for s in r.removed] for r in remove_repeated_passages(docs, 3).collect()}
    assert removed == {1: [], 2: [(1, 5), (6, 10)]}


def test_null_ids_clashing_columns_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (9, "a b c")], "doc_id bigint, text string")
    docs = docs.selectExpr("*", "1 AS bucket", "2 AS part", "3 AS n_words", "4 AS digest")
    assert result(remove_repeated_passages(docs, 3)) == {9: (3, 0, "a b c"), None: (3, 3, "")}
    assert remove_repeated_passages(docs.limit(0), 3).collect() == []
