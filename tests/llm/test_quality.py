"""Quality counts against a plain recount, and both classifiers on documents they were not trained on."""

import random

import pytest
from pyspark.sql import functions as F

from tributary.llm.features import BITS, Levels
from tributary.llm.quality import COUNTS, good_documents, judge_quality, train_quality
from tributary.llm.ratings import rate, train_ratings
from tributary.sources.tables import read_table

import numpy as np

NO_MODEL = Levels(np.zeros(1 << BITS, np.float32), np.array([-5.0]), 1.0)


def recount(text):
    text = text or ""
    words = [w.decode() for w in text.encode().split()]
    lines, seen, copies = text.split("\n"), set(), 0
    for line in lines:
        copies += line in seen and bool(line.encode().split())
        seen.add(line)
    windows = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), copies, len(repeated)


def test_counts_match_a_recount(spark):
    rng = random.Random(11)
    pieces = ["a", "é*", "日本 <b>", "\n", " \n", "x y z", "#", "the end", "\t", "same line here\n"]
    rows = [(i, " ".join(rng.choices(pieces, k=rng.randint(0, 60))) + "x y " * rng.choice([0, 0, 30])) for i in range(200)]
    rows += [(900, None), (901, ""), (901, "\n\n"), (None, "word " * 40)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("kept", F.lit("old"))
    found = judge_quality(docs, NO_MODEL).collect()
    assert sorted(((r.doc_id, tuple(r[c] for c in COUNTS)) for r in found), key=repr) == sorted(((i, recount(t)) for i, t in rows), key=repr)
    for r in found:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.kept == (not r.base_failed)
    kept = good_documents(docs, NO_MODEL)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in found)
    assert judge_quality(docs.limit(0), NO_MODEL).collect() == []


@pytest.fixture(scope="module")
def labelled(spark, small):
    root = small.replace("sf0.001", "sf0.1")
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    half = F.xxhash64("doc_id") % 2 == 0
    return docs, labels.where(half), docs.join(labels.where(~half), "doc_id")


def test_good_and_bad_documents_are_told_apart(labelled):
    docs, labels, rest = labelled
    judged = judge_quality(rest, train_quality(docs, labels)).where("not base_failed")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    kept = {r.good: r.kept for r in judged.groupBy(good.alias("good")).agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[True] > 0.95 and kept[False] < 0.25


def test_grades_rise_with_ratings(labelled):
    docs, labels, rest = labelled
    grade = F.expr("quality * (2 - toxic)")
    rated = rate(rest, train_ratings(docs, labels.withColumn("grade", grade))).join(rest.select("doc_id", grade.alias("grade")), "doc_id")
    mean = {r.grade: r for r in rated.groupBy("grade").agg(F.avg("expected_grade").alias("expected"), F.avg(F.col("selected").cast("int")).alias("selected")).collect()}
    assert mean[0].expected < 0.3 < 0.8 < mean[1].expected < 1.4 < mean[2].expected
    assert mean[2].selected > 0.95 and mean[1].selected < 0.3 and mean[0].selected < 0.1


def test_without_labels_nothing_is_rejected_by_the_model(spark, labelled):
    docs, labels, _ = labelled
    model = train_quality(docs.limit(50), labels.limit(0))
    texts = spark.createDataFrame([(1, "one two three " * 3 + " ".join(map(str, range(40)))), (2, None)], "doc_id int, text string")
    assert [r.kept for r in judge_quality(texts, model).orderBy("doc_id").collect()] == [True, False]
    assert [r.doc_id for r in rate(texts, train_ratings(docs.limit(50), labels.limit(0).withColumn("grade", F.lit(1)))).where("selected").collect()] == [1]


def test_texts_without_words_are_never_selected(spark, labelled):
    docs, labels, _ = labelled
    model = train_ratings(docs, labels.withColumn("grade", F.expr("quality * (2 - toxic)")))
    texts = spark.createDataFrame([(1, None), (2, ""), (3, " \n\t"), (None, None)], "doc_id int, text string")
    assert {(r.expected_grade, r.top_probability, r.selected) for r in rate(texts, model).collect()} == {(0.0, 0.0, False)}
