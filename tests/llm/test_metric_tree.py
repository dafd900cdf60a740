"""Search through metric trees against all inner products, on vectors made up for the test."""

import math
import random

from tributary.llm.metric_tree import build_index, greatest_products


def brute_force(rows, queries, k):
    whole = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    number = lambda rows: [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and whole(v)]
    asking = {}
    for i, v in number(queries):
        asking[i] = max(v, asking.get(i, v))
    out = []
    for q, a in asking.items():
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in number(rows) if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def made_up_vectors(seed, n, dims):
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(dims)] for _ in range(6)]
    rows = [(i, [c * (1 + i % 3) + rng.gauss(0, 0.1) for c in rng.choice(centres)]) for i in range(n)]
    same = [1.5] * dims
    rows += [(10_000 - i, same) for i in range(n // 2)] + [rows[3], rows[3], (3, same)]
    return rows + [(-1, None), (None, same), (-2, []), (-3, [2.5]), (-4, [math.nan] * dims), (-5, [math.inf] + same[1:]),
                   (-6, [None] + same[1:]), (-7, [0.0] * dims)]


def test_matches_all_products(spark):
    rows = made_up_vectors(2, 3000, 6)
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").repartition(5)
    index = build_index(vectors)
    for k, step in ((5, 40), (1, 97), (70, 500)):
        asking = [r for r in rows if r[0] is not None and r[0] % step in (0, 3)]
        found = greatest_products(index, spark.createDataFrame(asking, vectors.schema), k)
        assert sorted(map(tuple, found.collect())) == brute_force(rows, asking, k)


def test_few_or_no_vectors_and_clashing_columns(spark):
    rows = [(1, [1.0, 2.0], 5, "x"), (2, [-1.0, 2.5], 7, None)]
    vectors = spark.createDataFrame(rows, "vec_id int, embedding array<float>, slot int, vector string")
    found = greatest_products(build_index(vectors), vectors)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 262144), (2, 1, 1, 262144)]
    assert greatest_products(build_index(vectors.limit(0)), vectors).count() == 0
    assert greatest_products(build_index(vectors), vectors.limit(0)).count() == 0


def test_large_components_stay_exact(spark):
    rows = [(i, [200_000.0 - i, -800.0 * i, 3.0]) for i in range(300)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    assert sorted(map(tuple, greatest_products(build_index(vectors), vectors).collect())) == brute_force(rows, rows, 5)
