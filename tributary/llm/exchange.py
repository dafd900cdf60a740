"""Moving packed arrays between tasks.

Values that number in the billions do not travel as one row each: a task groups
them by the part of the hash space they belong to and sends one row of packed
arrays for each part.  ``by_part`` brings the rows of a part together in one task,
and ``with_notes`` brings what was found about a document back to its text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.session import ensure_python_package, run_folder


#: Bytes of stored input for which a shuffle gets one part; a task holds all that one part receives.
PART_BYTES = 16 << 20


def part_count(docs: DataFrame) -> int:
    """As many parts as the session gives a shuffle partitions, or more where the files that ``docs`` reads are larger.

    Their sizes are those that the optimizer knows; no job runs.  Sources of unknown size do not count.
    """
    leaves = docs._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    stored = sum(size for size in sizes if size < 1 << 60)
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-stored // PART_BYTES))


def bucket_count(docs: DataFrame) -> int:
    """A prime number of document buckets, at least as many as parts, so that patterns in the ids do not fill a few."""
    n = part_count(docs) * 2 + 1
    while any(n % k == 0 for k in range(3, int(n**0.5) + 1, 2)):
        n += 2
    return n


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def packed_schema(*names: str) -> str:
    """DDL of rows with a part number and one packed array for each name."""
    return ", ".join(["part int", *(f"{n} binary" for n in names)])


def to_planes(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second bytes, and so on: small numbers leave runs of zeros, which compress."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.dtype.itemsize).T.tobytes()


def from_planes(data: pa.Scalar, kind: str) -> np.ndarray:
    """The values that ``to_planes`` stored."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data.as_buffer(), np.uint8).reshape(size, -1).T).view(kind).ravel()


def packed_rows(part: np.ndarray, values: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each part, with the values that belong to it; ``part`` is sorted."""
    starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1]))[:len(part)])
    cuts = np.append(starts, len(part)).tolist()
    columns = {name: pa.array([to_planes(value[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()) for name, value in values.items()}
    return pa.RecordBatch.from_pydict({"part": pa.array(part[starts].astype(np.int32))} | columns)


def by_part(packed: DataFrame, parts: int, fn: Callable, schema: str) -> DataFrame:
    """Run ``fn`` over tasks that each hold all rows of one part."""
    ensure_python_package(packed.sparkSession)
    return packed.repartitionById(parts, "part").mapInArrow(fn, schema)


def bucket_of(ids: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of documents that each id belongs to; ``with_notes`` uses the same rule."""
    return np.mod(ids, buckets).astype(np.int32)


def id_values(column: pa.Array) -> np.ndarray:
    """Integer ids as an array; a missing id counts as the largest."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)


def with_notes(docs: DataFrame, notes: DataFrame, buckets: int, fn: Callable, schema, id_column: str) -> DataFrame:
    """Hand ``fn`` each bucket of documents together with the notes (rows with ``part`` = the bucket) about them.

    Buckets split the documents by id, so each holds about one part in ``buckets`` of the text.
    """
    ensure_python_package(docs.sparkSession)
    bucket = spare_name(docs, "bucket")
    largest = F.lit(np.iinfo(np.int64).max)
    keyed = docs.withColumn(bucket, F.pmod(F.coalesce(F.col(id_column).cast("bigint"), largest), F.lit(buckets)).cast("int"))
    return keyed.groupBy(bucket).cogroup(notes.groupBy("part")).applyInArrow(fn, schema)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint root, and read from there.

    Later steps start from these files, which outlast lost executors.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
