"""Clusters of vectors around centroids, with inner products that are kept and updated from round to round."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.vectors import int_lists, integer_vectors, products
from tributary.session import ensure_python_package, run_folder


class Clusters(NamedTuple):
    """Vectors with their cluster and squared distance, and the centroid of each cluster."""

    vectors: DataFrame
    centroids: list[list[int]]


def _integers(dims: int, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, sizes, usable = integer_vectors(batch.column("vector"), scale)
            kept = usable & (sizes == dims)
            rows = values[np.repeat(kept, sizes)].reshape(-1, dims)
            yield pa.RecordBatch.from_pydict({"id": batch.column("id").filter(pa.array(kept)), "vector": int_lists(rows, pa.int32())})

    return run


def _assign(centroids: list[list[int]], before: list[list[int]], dims: int):
    """Adds to each kept product what the changed components of its centroid add, then takes the nearest centroid."""
    now, old = (np.array(c, dtype=np.int64).reshape(-1, dims) for c in (centroids, before))
    norms = (now * now).sum(axis=1)
    changed = [(k, np.flatnonzero(row)) for k, row in enumerate(now - old) if row.any()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
            dots = batch.column("dots").flatten().to_numpy().reshape(batch.num_rows, -1).copy()
            for k, places in changed:
                dots[:, k] += products(vectors[:, places], (now - old)[k:k + 1, places])[:, 0]
            distances = norms - 2 * dots
            cluster = distances.argmin(axis=1)
            distance = distances[np.arange(len(cluster)), cluster] + (vectors * vectors).sum(axis=1)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "vector": batch.column("vector"), "dots": int_lists(dots, pa.int64()),
                "cluster": pa.array(cluster.astype(np.int32)), "distance": pa.array(distance)})

    return run


def _remove_folder(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256, seed: str = "2",
                    id_column: str = "vec_id", vector_column: str = "embedding") -> Clusters:
    """Assign every vector to the nearest of ``clusters`` centroids, which move ``rounds`` times to the mean of their vectors.

    Components count as floor(scale * x), and all sums and distances (squared Euclidean) are exact integers, so the result
    does not depend on how the rows are spread.  The first centroids are the vectors whose ids have the smallest SHA-256
    of ``seed:id``.  Of equally near centroids the first wins; means are rounded down; a centroid without vectors stays.

    Only vectors of exactly ``dims`` components take part, none of them null, not finite or beyond 2^26 after scaling.
    With fewer vectors than ``clusters``, each starts a centroid.  Repeated rows are clustered each, and may
    start several equal centroids; rows without an id start one only if others run out.  Other columns are not read.

    The products of each vector with all centroids are stored next to it.  When centroids have moved, only their changed
    components are multiplied again.  Every round writes this table once and removes the one before, and the driver
    only sees the centroids and the sums of their clusters.
    """
    spark = vectors.sparkSession
    ensure_python_package(spark)
    chosen = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    kind = chosen.schema["id"].dataType.simpleString()
    rows = chosen.mapInArrow(_integers(dims, scale), f"id {kind}, vector array<int>")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    centroids = [list(r.vector) for r in rows.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()]
    schema = f"id {kind}, vector array<int>, dots array<bigint>, cluster int, distance bigint"
    state = rows.withColumn("dots", F.array_repeat(F.lit(0).cast("bigint"), len(centroids)))
    before, folder = [[0] * dims for _ in centroids], None
    for done in range(rounds + 1):
        path = run_folder(spark, "centroid-products")
        state.select("id", "vector", "dots").mapInArrow(_assign(centroids, before, dims), schema).write.parquet(path)
        if folder:
            _remove_folder(spark, folder)
        state, folder = spark.read.schema(schema).parquet(path), path
        if done == rounds:
            break
        sums = state.groupBy("cluster").agg(F.count("*").alias("n"), F.array(*[F.sum(F.col("vector")[j]) for j in range(dims)]).alias("sums"))
        before, centroids = centroids, list(centroids)
        for row in sums.collect():
            centroids[row.cluster] = [s // row.n for s in row.sums]
        if centroids == before:
            break
    return Clusters(state.select(F.col("id").alias(id_column), "cluster", "distance"), centroids)
