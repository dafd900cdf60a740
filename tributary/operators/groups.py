"""A user's function over the rows that two tables have for each key."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.session import ensure_python_package


def _frame(rows: pa.StructArray) -> pd.DataFrame:
    return pa.RecordBatch.from_struct_array(rows).to_pandas()


def cogroup_apply(many: DataFrame, few: DataFrame, key: str, fn: Callable[[object, Iterator[pd.DataFrame], pd.DataFrame], Iterator[pd.DataFrame]],
                  schema: str, slices: int = 1) -> DataFrame:
    """Call ``fn(key, many_rows, few_rows)`` for every value of ``key`` found in either table; rows without a key are left out.

    ``few_rows`` is a frame with all rows of ``few`` for the key, ``many_rows`` an iterator of frames, so a long group is
    never in memory as a whole.  Either may be empty.  ``fn`` yields frames with the columns of ``schema``.

    With more than one of the ``slices``, the rows of ``many`` are dealt into that many groups for each key, each with
    all of the key's ``few`` rows.  That spreads a frequent key over tasks; the caller then puts the results together.
    """
    spark = many.sparkSession
    ensure_python_package(spark)
    types = spark.createDataFrame([], schema).toArrow().schema
    part = F.pmod(F.xxhash64(F.struct(*many.columns)), F.lit(slices)).cast("int")
    left = many.select(F.col(key).alias("key"), part.alias("slice"), F.lit(True).alias("long"), F.struct(*many.columns).alias("m"), F.lit(None).cast(few.schema).alias("f"))
    right = few.select(F.col(key).alias("key"), F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), F.lit(False).alias("long"),
                       F.lit(None).cast(many.schema).alias("m"), F.struct(*few.columns).alias("f"))
    rows = left.unionByName(right).where(F.col("key").isNotNull()).repartition("key", "slice").sortWithinPartitions("key", "slice", "long")
    no_few = few.limit(0).toPandas()

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, bool, pa.StructArray]]:
        """Neighbouring rows of one key, slice and table."""
        for batch in batches:
            marks = batch.select(["key", "slice", "long"]).to_pandas()
            starts = (marks != marks.shift()).any(axis=1).to_numpy().nonzero()[0].tolist()
            for a, b in zip(starts, [*starts[1:], batch.num_rows]):
                value, number, long = marks.iloc[a]
                yield (value, number), bool(long), batch.column("m" if long else "f").slice(a, b - a)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (value, _), group in groupby(runs(batches), key=lambda run: run[0]):
            found, first = [], []
            for _, long, part in group:
                if long:
                    first = [part]
                    break
                found.append(_frame(part))
            others = pd.concat(found, ignore_index=True) if found else no_few
            for out in fn(value, (_frame(part) for part in chain(first, (run[2] for run in group))), others):
                yield pa.RecordBatch.from_pandas(out, schema=types, preserve_index=False)

    return rows.mapInArrow(walk, schema)
