"""Line matching against a comparison of all pairs of lines, on texts made up for the test."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from tributary.llm import lines as ln


def shingles(line):
    words = line.encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def brute_force(rows):
    lines = [((i is None, i or 0), n, line.split(), shingles(line)) for i, text in rows for n, line in enumerate((text or "").split("\n")) if line.encode().split()]
    out = {(i is None, i or 0): [0, 0, [], []] for i, _ in rows}
    for i, n, words, own in lines:
        near = {(j, m): tuple(w) for j, m, w, other in lines if (j, m) != (i, n) and len(own & other) * 5 >= 4 * len(own | other)}
        got = out[i]
        got[0] += 1
        got[1] += len(set(near.values()) - {tuple(words)})
        if any(at < (i, n) for at in near):
            got[2].append(n)
            got[3].append(min(near))
    return out


def made_up_rows(n=60):
    rng = random.Random(8)
    vocabulary = [f"w{k}" for k in range(300)] + ["é", "日本"]
    base = [rng.choices(vocabulary, k=rng.randint(1, 60)) for _ in range(25)]
    rows = []
    for i in range(n):
        lines = []
        for _ in range(rng.randint(0, 6)):
            line = list(rng.choice(base)) if rng.random() < 0.7 else rng.choices(vocabulary, k=20)
            if rng.random() < 0.5:
                line[rng.choice([0, -1])] = rng.choice(vocabulary)
            lines.append(rng.choice([" ", "  "]).join(line))
        rows.append((5 * i + 1, rng.choice(["\n", "\n\n"]).join(lines)))
    short = ["w1", "w1 w2", "w2 w1", "w1  w2 ", "a a a a", "a a a", " \t", "w1 w2 w3 日本"]
    rows += [(5 * i + 2, "\n".join(rng.choices(short, k=3) + rng.choice(base)[:3])) for i in range(1, 12)]
    return rows + [(3, None), (4, ""), (None, " ".join(base[3])), (2, "a a a a a a a a\na a a a a a")]


def result(found):
    return {(r.doc_id is None, r.doc_id or 0): [r.n_lines, r.n_links, r.removed, [((e.doc_id is None, e.doc_id or 0), e.line) for e in r.earliest]] for r in found.collect()}


def test_matches_a_comparison_of_all_lines(spark, monkeypatch):
    docs = spark.createDataFrame(made_up_rows(), "doc_id int, text string").repartition(3)
    want = brute_force(made_up_rows())
    assert result(ln.repeated_lines(docs)) == want
    monkeypatch.setattr(ln, "CLUSTER_ROWS", 3)
    assert result(ln.repeated_lines(docs)) == want


def test_lines_are_cut_from_the_text(spark):
    line = "one two three four five six"
    docs = spark.createDataFrame([(1, f"x\n{line}\n\nx"), (2, f"{line}\nx\n{line} "), (3, None)], "doc_id int, text string").withColumn("cut", F.lit(7))
    left = ln.without_repeated_lines(docs)
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == {1: f"x\n{line}\n", 2: "", 3: None}


def test_no_lines(spark):
    docs = spark.createDataFrame([(1, " \n\t\n")], "doc_id int, text string")
    assert result(ln.repeated_lines(docs)) == {(False, 1): [0, 0, [], []]}
    assert ln.repeated_lines(docs.limit(0)).collect() == []


def test_only_linked_lines_leave_their_task(spark):
    texts = spark.createDataFrame([(f"one two three four five {k}\nalone among all of the others {k}",) for k in range(200)], "text string")
    lines = ln._line_shingles(pa.array([r.text for r in texts.collect()]))[2].view("int64").tolist()
    linked = set(lines[::40])
    marks = ln.line_marks(spark.createDataFrame([(line,) for line in linked], "line bigint"))
    found = texts.mapInArrow(ln._line_texts(spark.sparkContext.broadcast(marks)), "line bigint, shingles binary").collect()
    assert linked <= {r.line for r in found} and len(found) <= len(linked) + 2
