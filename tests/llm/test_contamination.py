"""Phrase search against a direct comparison of all windows, on texts made up for the test."""

import random
import re

from tributary.llm.contamination import build_index, contaminated_documents, find_phrases, indexed_documents


def words(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())


def brute_force(docs, items, width):
    out = []
    for doc_id, text in docs:
        have, hit, found = words(text), set(), set()
        for item_id, item in items:
            want = words(item)
            for k in range(max(1, len(want) - width + 1) if want else 0):
                window = want[k:k + width]
                for i in range(len(have) - len(window) + 1):
                    if have[i:i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        found.add(str(item_id))
        out.append((doc_id, len(have), len(hit), sorted(found)))
    return sorted(out, key=repr)


def test_matches_a_comparison_of_all_windows(spark):
    rng = random.Random(3)
    vocabulary = ["A", "b", "Éa", "the-x", "y.", "ß", "7", "日本", "--"]
    text = lambda n: rng.choice([" ", "\n", ", "]).join(rng.choices(vocabulary, k=rng.randint(0, n)))
    items = [(i, text(9)) for i in range(12)] + [(12, None), (13, ""), (14, "b"), (14, "zz yy")]
    docs = [(i, " ".join([text(30), rng.choice(items)[1] or "", text(5)])) for i in range(150)] + [(7, None), (7, "zz yy b")]
    found = contaminated_documents(spark.createDataFrame(docs, "doc_id int, text string").repartition(4),
                                   spark.createDataFrame(items, "item_id int, text string"), width=4)
    assert sorted([(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()], key=repr) == brute_force(docs, items, 4)


def test_words_near_their_places(spark, tmp_path):
    docs = spark.createDataFrame([(1, "one big two three"), (2, "one two big old three"), (3, "one two"), (4, "one two a b c d three")], "doc_id int, text string")
    index = build_index(docs, str(tmp_path / "index"))
    items = spark.createDataFrame([("q", "one two three")], "item_id string, text string")
    names = {(r.shard, r.place): r.id for r in indexed_documents(index).collect()}
    near = lambda slop: sorted(names[r.shard, r.place] for r in find_phrases(index, items, slop=slop).collect())
    assert (near(0), near(1), near(2)) == ([], [1, 2], [1, 2, 4])


def test_nearness_does_not_depend_on_other_documents(spark, tmp_path):
    items = spark.createDataFrame([("q", "one two three")], "item_id string, text string")
    for frequent in ("one two", "two three", "one three"):
        docs = spark.createDataFrame([(1, "x one x two x three"), (2, frequent)], "doc_id int, text string").coalesce(1)
        found = find_phrases(build_index(docs, str(tmp_path / frequent)), items, slop=1).collect()
        assert [[(s.start, s.stop) for s in r.spans] for r in found] == [[(1, 6)]]


def test_no_documents_and_no_items(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id int, text string"), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert contaminated_documents(docs.limit(0), items).collect() == []
    assert [r.n_hit for r in contaminated_documents(docs, items.limit(0)).collect()] == [0]


def test_items_without_an_id_are_not_listed(spark):
    items = spark.createDataFrame([(None, "one two"), ("None", "three four"), ("", "five six")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "one two"), (2, "one two three four"), (3, "five six")], "doc_id int, text string")
    found = {r.doc_id: (r.n_hit, r["items"]) for r in contaminated_documents(docs, items, width=2).collect()}
    assert found == {1: (2, []), 2: (4, ["None"]), 3: (2, [""])}
