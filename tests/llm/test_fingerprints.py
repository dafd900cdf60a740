"""SimHash groups against a comparison of all pairs, on texts and fingerprints made up for the test."""

import random

import numpy as np
import xxhash

from tributary.llm import fingerprints as fp
from tributary.llm.graph import components


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def groups(values, radius):
    """The smallest key reachable over values that differ in few bits; values: key to value."""
    left, found = dict(values), {}
    for start in sorted(values):
        if start not in found:
            reach = [start]
            for at in reach:
                if at in left:
                    del left[at]
                found[at] = start
                near = [k for k, v in left.items() if (v ^ values[at]).bit_count() <= radius]
                for k in near:
                    del left[k]
                reach += near
    return found


def test_matches_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choices("ab Éa the x y ß 日本 Word".split(" "), k=rng.randint(1, 400))) for _ in range(40)]
    rows = []
    for i in range(300):
        words = rng.choice(base).split(" ")
        if rng.random() < 0.7:
            words[rng.randrange(len(words))] = "new"
        rows.append((3 * i + 2, " ".join(words)))
    rows += [(1, None), (5000, ""), (6000, " \n"), (7000, rows[0][1].upper())]
    found = fp.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(6)).collect()
    want = {i: simhash(t) for i, t in rows}
    assert {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in found} == want
    assert {r.doc_id: r.component_id for r in found} == groups(want, 2)


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(fp, "BUCKET_ROWS", 40)
    monkeypatch.setattr(fp, "ROWS_AT_ONCE", 64)
    rng = random.Random(7)
    values = {rng.getrandbits(10) << 22 | rng.getrandbits(3) for _ in range(600)} | {rng.getrandbits(64) for _ in range(200)}
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    links = fp.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), 2)
    reached = {r.node: r.root for r in components(links).collect()}
    want = groups({v: v & (1 << 64) - 1 for v in signed}, 2)
    assert {v: reached.get(v, v) for v in signed} == want


def test_far_pairs_are_not_linked():
    values = np.array([0, 7, 3, 1 << 63, (1 << 63) | 1], np.uint64)
    a, b = fp.near_forest(values, np.zeros(5, int), 1)
    assert {frozenset(p) for p in zip(a.tolist(), b.tolist())} == {frozenset({7, 3}), frozenset({0, 1 << 63}), frozenset({(1 << 63) | 1, 0})}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(90, 80), (70, 70)], "a bigint, b bigint")
    assert {r.node: r.root for r in components(links).collect()} == {**{i: 0 for i in range(21)}, 90: 80, 80: 80}


def test_repeated_null_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b")], "doc_id int, text string")
    assert [r.component_id for r in fp.near_duplicates(docs).collect()] == [4, 4, 4]
    assert fp.near_duplicates(docs.limit(0)).collect() == []
