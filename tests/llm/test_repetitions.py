"""Runs of repeating words against a direct search of every period, on texts made up for the test."""

import random

from tributary.llm.repetitions import collapse_runs


def brute_force(text, shortest):
    """Runs (start, length, period) of a text and the words left without their repeats."""
    words = (text or "").encode().split()
    n, runs = len(words), {}
    for period in range(1, n // 3 + 1):
        start = 0
        while start + period < n:
            stop = start
            while stop + period < n and words[stop] == words[stop + period]:
                stop += 1
            length = stop + period - start
            if stop > start and length >= max(shortest, 3 * period):
                runs.setdefault((start, length), period)
            start = stop + 1
    gone = {i for (start, length), period in runs.items() for i in range(start + period, start + length)}
    found = sorted((start, length, period) for (start, length), period in runs.items())
    return found, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def made_up_texts(seed, n):
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        vocabulary = ["a", "b", "ß", "the", "日本"][:rng.choice([1, 2, 2, 3, 5])]
        words = []
        for _ in range(rng.randint(0, 5)):
            unit = rng.choices(vocabulary, k=rng.randint(1, 40))
            words += unit * rng.choice([1, 1, 2, 3, 4, 9]) + unit[:rng.randint(0, len(unit))]
        texts.append(rng.choice([" ", "\n", "\t \r\n"]).join(words))
    fibonacci = ["a", "b"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    return texts + [None, "", " \n ", "one", "same " * 700, " ".join(fibonacci[-1]), "x y " * 12, "x " * 23]


def test_matches_a_search_of_every_period(spark):
    texts = made_up_texts(3, 300)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    for shortest in (24, 3, 10):
        for row in collapse_runs(docs, shortest).collect():
            runs, left = brute_force(texts[row.doc_id], shortest)
            assert [tuple(r) for r in row.runs] == runs, (shortest, texts[row.doc_id])
            assert row.text == left
            assert row.n_words - row.n_removed == len(left.split())


def test_a_long_text_and_long_periods(spark):
    rng = random.Random(5)
    unit = [str(rng.random()) for _ in range(40_000)]
    text = " ".join(["start", *unit * 3, *unit[:7], "end"])
    row = collapse_runs(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert [tuple(r) for r in row.runs] == [(1, 120_007, 40_000)]
    assert row.text.split() == ["start", *unit, "end"]


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    rows = [("k", "go " * 30, 1, "r"), ("k", "go " * 30, 2, "r"), (None, "stop", 3, None)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, n_words int, runs string")
    found = sorted((r.doc_id or "", r.n_words, r.text) for r in collapse_runs(docs).collect())
    assert found == [("", 1, "stop"), ("k", 30, "go"), ("k", 30, "go")]
    assert collapse_runs(docs.limit(0)).count() == 0
