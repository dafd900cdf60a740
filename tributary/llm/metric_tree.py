"""Exact search for the greatest inner products through pages of a metric tree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.exchange import saved
from tributary.llm.vectors import exact_kind, integer_vectors, products
from tributary.llm.words import within
from tributary.session import ensure_python_package

#: Vectors of one tree, and of one page of it.
TREE_ROWS, PAGE_ROWS = 4096, 64
#: Vectors that route others to their trees, at most, and vectors for each of them while there are fewer.
ROUTERS, ROUTED = 1024, 1024
#: Bytes of vectors that one search task holds.
TASK_BYTES = 16 << 20
#: Queries that are searched together.
QUERY_ROWS = 512

#: What the row of a tree holds: vectors, ids, distances to the page's router, and how many equal vectors come before;
#: for each page its end, its router, its covering radius and the router's distance to the tree's root; the root.
_TREE = {"vectors": "i4", "ids": "i8", "away": "f8", "copies": "i4",
         "ends": "i4", "routers": "i4", "radius": "f8", "parent": "f8", "root": "i4"}


def _integers(scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, sizes, usable = integer_vectors(batch.column("vector"), scale)
            usable &= batch.column("id").is_valid().to_numpy(zero_copy_only=False)
            kept = values[np.repeat(usable, sizes)]
            ends = np.concatenate(([0], np.cumsum(sizes[usable])))
            squares = np.concatenate(([0], np.cumsum(kept * kept)))
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").filter(pa.array(usable)),
                "vector": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(kept, pa.int32())),
                "square": pa.array(squares[ends[1:]] - squares[ends[:-1]])})

    return run


def _whole_vectors(vectors: DataFrame, scale: int, id_column: str, vector_column: str) -> DataFrame:
    ensure_python_package(vectors.sparkSession)
    chosen = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).alias("vector"))
    return chosen.mapInArrow(_integers(scale), "id bigint, vector array<int>, square bigint")


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Vectors as rows of ``dims`` components; shorter ones end in zeros, longer ones are cut."""
    sizes = np.diff(column.offsets.to_numpy())
    kept = np.minimum(sizes, dims)
    rows = np.zeros((len(column), dims), dtype=np.int64)
    values = column.flatten().to_numpy()
    rows[np.repeat(np.arange(len(column)), kept), within(np.zeros(len(column), np.int64), kept)] = values[within(np.cumsum(sizes) - sizes, kept)]
    return rows


def _distances(a: np.ndarray, b: np.ndarray, ceiling: int) -> np.ndarray:
    """Distances between vectors that one more component lifts to the length of the longest, ``ceiling`` squared.

    Among vectors of equal length, those with greater inner products are nearer.
    """
    square_a, square_b = (a * a).sum(axis=1), (b * b).sum(axis=1)
    lift = np.sqrt((ceiling - square_a).astype(float))[:, None] - np.sqrt((ceiling - square_b).astype(float))
    return np.sqrt((square_a[:, None] + square_b - 2 * products(a, b)).astype(float) + lift * lift)


def _route(routers: np.ndarray, ceiling: int):
    """Sends each vector to the nearest router."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                far = _distances(_matrix(batch.column("vector"), routers.shape[1]), routers, ceiling)
                cell = far.argmin(axis=1)
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id"), "vector": batch.column("vector"), "cell": pa.array(cell.astype(np.int32)),
                    "far": pa.array(far[np.arange(len(cell)), cell])})

    return run


def _tree(ids: np.ndarray, rows: np.ndarray, copies: np.ndarray, ceiling: int) -> dict[str, np.ndarray]:
    """A tree of two levels: some vectors become routers, each vector joins the nearest, and large groups fill several pages."""
    routers = np.arange(0, len(rows), PAGE_ROWS * 3 // 4)
    far = _distances(rows, rows[routers], ceiling)
    nearest = far.argmin(axis=1)
    far = far[np.arange(len(rows)), nearest]
    order = np.lexsort((far, copies, nearest))
    group = nearest[order]
    first = np.flatnonzero((np.arange(len(order)) - np.searchsorted(group, group)) % PAGE_ROWS == 0)
    where = np.empty(len(order), np.int64)
    where[order] = np.arange(len(order))
    chosen = routers[group[first]]
    return {"vectors": rows[order], "ids": ids[order], "away": far[order], "copies": copies[order],
            "ends": np.append(first[1:], len(order)), "routers": where[chosen], "radius": np.maximum.reduceat(far[order], first),
            "parent": _distances(rows[chosen], rows[:1], ceiling)[:, 0], "root": where[:1]}


def _build(dims: int, ceiling: int):
    """Trees of vectors that share a router, from rows in the order of routers and distances."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, cell = batch.column("id").to_numpy(), batch.column("cell").to_numpy()
            rows = _matrix(batch.column("vector"), dims)
            fresh = np.concatenate(([True], (rows[1:] != rows[:-1]).any(axis=1)))
            passed = np.cumsum(np.concatenate(([True], ids[1:] != ids[:-1])) | fresh)
            copies = passed - passed[fresh][np.cumsum(fresh) - 1]
            place = np.arange(len(cell)) - np.searchsorted(cell, cell)
            cuts = np.append(np.flatnonzero(place % TREE_ROWS == 0), len(cell)).tolist()
            trees = [_tree(ids[a:b], rows[a:b], copies[a:b], ceiling) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_pydict(
                {name: pa.array([np.ascontiguousarray(t[name], kind).tobytes() for t in trees], pa.binary()) for name, kind in _TREE.items()}
                | {"dims": pa.array([dims] * len(trees), pa.int32()), "ceiling": pa.array([ceiling] * len(trees), pa.int64())})

    return run


def build_index(vectors: DataFrame, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Trees over all vectors for ``greatest_products``, written to the shared folder: one row per tree.

    Components count as floor(scale * x).  Vectors without an id, null ones, and those with a component that is null, not
    finite or beyond 2^26 after scaling take no part.  Shorter vectors count as if they ended in zeros.

    Up to ``ROUTERS`` vectors route all others, each to the nearest.  Vectors are then sorted by router and distance over
    all tasks, so those of one tree lie close together, and even a router that draws most rows fills many tasks evenly.
    """
    spark = vectors.sparkSession
    rows = _whole_vectors(vectors, scale, id_column, vector_column)
    n, ceiling, dims = rows.agg(F.count("*"), F.max("square"), F.max(F.size("vector"))).first()
    dims, ceiling = max(dims or 0, 1), ceiling or 0
    chosen = rows.orderBy(F.xxhash64("id"), "vector").limit(min(ROUTERS, n // ROUTED + 1)).select("vector").toArrow().column("vector").combine_chunks()
    tasks = max(spark.sparkContext.defaultParallelism, n * dims * 4 // TASK_BYTES)
    order = ["cell", "far", F.xxhash64("vector"), "id"]
    near = rows.mapInArrow(_route(_matrix(chosen, dims), ceiling), "id bigint, vector array<int>, cell int, far double")
    near = near.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    schema = ", ".join([*(f"{name} binary" for name in _TREE), "dims int", "ceiling bigint"])
    return saved(near.mapInArrow(_build(dims, ceiling), schema).withColumn("slot", F.spark_partition_id()), "metric-trees")


class _Forest:
    """The trees of one task as arrays over all their vectors and pages."""

    def __init__(self, rows: list[dict]):
        self.dims, self.ceiling = rows[0]["dims"], rows[0]["ceiling"]
        trees = [{name: np.frombuffer(row[name], kind) for name, kind in _TREE.items()} for row in rows]
        base = np.cumsum([0, *(len(t["ids"]) for t in trees)])
        joined = lambda name, *shift: np.concatenate([t[name] + (b if shift else 0) for t, b in zip(trees, base)])
        self.vectors = joined("vectors").reshape(-1, self.dims)
        self.largest = np.abs(self.vectors).max(initial=0)
        self.vectors = self.vectors.astype(exact_kind(self.dims, self.largest))
        self.ids, self.away, self.copies = joined("ids"), joined("away"), joined("copies")
        self.ends, self.routers, self.roots = joined("ends", 1), joined("routers", 1), joined("root", 1)
        self.starts = np.concatenate(([0], self.ends[:-1]))
        self.radius, self.parent = joined("radius"), joined("parent")
        self.tree = np.repeat(np.arange(len(trees)), [len(t["ends"]) for t in trees])

    def search(self, own: np.ndarray, asked: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, id and score of the ``k`` best vectors for each query, found by best-first search.

        Every query visits pages in the order of the highest score that their stored distances allow, until no page can
        still reach its k-th best.  Queries take one page, then two, then four at a time, so that those with a page
        in common read it together.
        """
        kind = exact_kind(self.dims, np.abs(asked).max(initial=0), self.largest)
        vectors, asked_as = self.vectors.astype(kind, copy=False), asked.astype(kind)
        total = (asked.astype(np.int64) ** 2).sum(axis=1).astype(float) + self.ceiling
        distance = lambda scores, total: np.sqrt(np.maximum(total - 2.0 * scores, 0))
        # The most that a vector at this distance or further can score; the margin covers rounding.
        highest = lambda away, total: (total - np.maximum(away, 0) ** 2) / 2 + total * 1e-12 + 0.5
        best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64))
        least = np.full(len(asked), -np.inf)

        def visit(query: np.ndarray, page: np.ndarray) -> None:
            nonlocal best
            found = [best]
            order = np.argsort(page, kind="stable")
            query, page = query[order], page[order]
            cuts = np.flatnonzero(np.concatenate(([True], page[1:] != page[:-1], [True])))
            for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
                q, p = query[a:b], int(page[a])
                span = np.arange(self.starts[p], self.ends[p])
                span = span[self.copies[span] <= k]
                near = distance(asked_as[q] @ vectors[self.routers[p]], total[q])
                able = highest(np.abs(near[:, None] - self.away[span]), total[q][:, None]) >= least[q][:, None]
                span = span[able.any(axis=0)]
                scores = asked_as[q] @ vectors[span].T
                row, column = np.nonzero((scores >= least[q][:, None]) & (self.ids[span] != own[q][:, None]))
                found.append((q[row], self.ids[span[column]], scores[row, column].astype(np.int64)))
            number, ids, scores = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((ids, -scores, number))
            number = number[order]
            rank = np.arange(len(number)) - np.searchsorted(number, number)
            kept = order[rank < k]
            best = number[rank < k], ids[kept], scores[kept]
            full = order[rank == k - 1]
            least[number[rank == k - 1]] = scores[full]

        roots = distance(asked_as @ vectors[self.roots].T, total[:, None])
        bound = highest(np.abs(roots[:, self.tree] - self.parent) - self.radius, total[:, None])
        everyone = np.arange(len(asked))
        visit(everyone, bound.argmax(axis=1))
        bound[everyone, bound.argmax(axis=1)] = -np.inf
        # Distances to routers are only computed where those between router and root leave a chance.
        for p in np.flatnonzero((open_ := bound >= least[:, None]).any(axis=0)).tolist():
            q = np.flatnonzero(open_[:, p])
            near = distance(asked_as[q] @ vectors[self.routers[p]], total[q])
            bound[q, p] = np.minimum(bound[q, p], highest(near - self.radius[p], total[q]))
        order = np.argsort(-bound, axis=1, kind="stable")
        bound = np.take_along_axis(bound, order, axis=1)
        at, step = 0, 1
        while at < bound.shape[1]:
            query, page = np.nonzero((bound[:, at:at + step] >= least[:, None]) & (bound[:, at:at + step] > -np.inf))
            if not len(query):
                break
            visit(query, order[query, at + page])
            at, step = at + step, step * 2
        return best


def _search(k: int):
    """Reads a task's trees, which come first, then answers block after block of queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, forest = [], None
        for batch in batches:
            for row in batch.to_pylist():
                if row["asked"] is None:
                    trees.append(row)
                    continue
                if not trees and not forest:
                    continue
                forest = forest or _Forest(trees)
                trees = []
                own = np.frombuffer(row["ids"], np.int64)
                number, ids, scores = forest.search(own, np.frombuffer(row["asked"], np.int32).reshape(len(own), -1), k)
                yield pa.RecordBatch.from_pydict({"query_id": pa.array(own[number]), "vec_id": pa.array(ids), "score": pa.array(scores)})

    return run


def _blocks(dims: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, QUERY_ROWS):
                block = batch.slice(at, QUERY_ROWS)
                rows = _matrix(block.column("vector"), dims).astype(np.int32)
                yield pa.RecordBatch.from_pydict({"ids": pa.array([block.column("id").to_numpy().tobytes()], pa.binary()), "asked": pa.array([rows.tobytes()], pa.binary())})

    return run


def greatest_products(index: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, id_column: str = "vec_id",
                      vector_column: str = "embedding") -> DataFrame:
    """The ``k`` indexed vectors with the greatest inner product with each query, as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Scores are exact integers; of equal scores the smaller id comes first.  Vectors with the query's own id are left out, and
    all others are given if there are fewer than ``k``.  Queries follow the rules of ``build_index``; of several with one id, the greatest
    vector asks.  Repeated rows of the index are ranked each.  Other columns are not read.

    Each task holds some trees and sees all queries in blocks.  It returns its best ``k`` for each, which are then ranked together.
    """
    spark = index.sparkSession
    slots, dims = index.agg(F.max("slot"), F.max("dims")).first()
    slots = 1 + (slots or 0)
    asking = _whole_vectors(queries, scale, id_column, vector_column).groupBy("id").agg(F.max("vector").alias("vector"))
    blocks = asking.mapInArrow(_blocks(dims or 1), "ids binary, asked binary").withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    both = index.unionByName(blocks, allowMissingColumns=True).repartitionById(slots, "slot").sortWithinPartitions(F.col("asked").isNotNull())
    found = both.mapInArrow(_search(k), "query_id bigint, vec_id bigint, score bigint")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
