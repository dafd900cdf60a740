"""Clusters against plain Python with whole numbers, on vectors made up for the test."""

import hashlib
import math
import random

from tributary.llm.clusters import cluster_vectors


def brute_force(rows, clusters, rounds, dims):
    kept = []
    for vec_id, vector in rows:
        if vector is not None and len(vector) == dims and all(x is not None and math.isfinite(x) for x in vector):
            kept.append((vec_id, [math.floor(256 * x) for x in vector]))
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    centroids = [v for _, v in start]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(c) // len(c) for c in zip(*groups[k])] if k in groups else c for k, c in enumerate(centroids)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), centroids


def made_up_vectors(seed, n, dims):
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(dims)] for _ in range(4)]
    rows = [(i, [c + rng.gauss(0, 0.3) for c in rng.choice(centres)]) for i in range(n)]
    same = [0.25] * dims
    rows += [(n + i, same) for i in range(n // 2)] + [rows[3], rows[3]]
    return rows + [(-1, None), (-2, []), (-3, [1.0] * (dims - 1)), (-4, [math.nan] * dims), (-5, [math.inf] + same[1:]), (-6, [None] + same[1:])]


def test_matches_plain_python(spark):
    rows = made_up_vectors(1, 300, 5)
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").repartition(4)
    for clusters, rounds in ((7, 5), (1, 2), (40, 0), (40, 3)):
        found = cluster_vectors(vectors, clusters, rounds, dims=5)
        assert (sorted(map(tuple, found.vectors.collect())), found.centroids) == brute_force(rows, clusters, rounds, 5)


def test_few_or_no_vectors_and_clashing_columns(spark):
    rows = [(1, [1.0, 2.0], 5, "x"), (None, [5.0, 2.0], 6, "y"), (2, [1.0, 2.5], 7, None)]
    vectors = spark.createDataFrame(rows, "vec_id int, embedding array<float>, cluster int, dots string")
    found = cluster_vectors(vectors, 10, dims=2)
    assert sorted((r.vec_id or 0, r.distance) for r in found.vectors.collect()) == [(0, 0), (1, 0), (2, 0)]
    assert len(found.centroids) == 3
    assert cluster_vectors(vectors, 10, dims=3).vectors.count() == 0


def test_large_components_stay_exact(spark):
    rows = [(i, [float(200_000 - i), -float(i) * 1000]) for i in range(60)]
    found = cluster_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), 3, dims=2)
    assert (sorted(map(tuple, found.vectors.collect())), found.centroids) == brute_force(rows, 3, 5, 2)
