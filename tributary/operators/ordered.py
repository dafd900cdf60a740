"""Order-dependent aggregates per key that stay parallel under key skew.

A running count or running maximum per key is naturally a window
``partitionBy(key).orderBy(order)``, which sends each key to one task.  When
one key holds a large share of the rows that task becomes the whole job.  The
functions here cut the global order into ranges (buckets) of about equal size
first, aggregate inside each (key, bucket), carry the per-bucket totals forward
over the small (key, bucket) table, and join the carries back.  No task ever
sees more than one bucket of one key.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

BUCKET = "_range_bucket"


def _numeric(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.unix_micros(F.col(name).cast("timestamp")).cast("double")
    return F.col(name).cast("double")


TARGET_BUCKET_BYTES = 64 << 20
#: Bytes of the input tables whose rows one task sorts or hashes.
TASK_BYTES = 16 << 20


def default_buckets(df: DataFrame, target: int = TARGET_BUCKET_BYTES) -> int:
    """About one range per ``target`` bytes of the tables that ``df`` reads, by their sizes as the optimizer knows them (no job).

    A source of unknown size counts as one range for each shuffle partition.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    known = sum(size for size in sizes if size < 1 << 60)
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) if any(size >= 1 << 60 for size in sizes) else 1
    return max(least, -(-known // target))


def spread_by_size(df: DataFrame, keys: list[str], target: int | None = None) -> DataFrame:
    """``df`` dealt out by ``keys`` if the session's shuffle partitions would hold over ``target`` input bytes each.

    A following aggregation by at least ``keys`` needs no other shuffle, and the memory of its tasks does not grow
    with the input.  Smaller tables and streams are left as they are.
    """
    if df.isStreaming:
        return df
    parts = default_buckets(df, target or TASK_BYTES)
    if parts <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(parts, *keys)


def with_range_bucket(df: DataFrame, order_col: str, buckets: int | None = None,
                      bounds_from: DataFrame | None = None) -> DataFrame:
    """Add ``_range_bucket``: the quantile range of ``order_col`` a row falls in.

    Bucket boundaries come from ``percentile_approx`` over ``order_col`` of
    ``bounds_from`` (default ``df``) and are applied by a binary search on the
    JVM.  Any rising boundaries give correct results; good ones only balance
    the buckets, so a raw input table (one pruned column) can stand in for a
    derived ``df`` and spare a pass over its whole lineage.  Rows with equal
    ``order_col`` share a bucket, and buckets rise with ``order_col``.
    """
    n = buckets or default_buckets(df if bounds_from is None else bounds_from)
    cuts = []
    if n > 1:
        source = bounds_from if bounds_from is not None else df
        fractions = F.array(*[F.lit(i / n) for i in range(1, n)])
        row = source.select(F.percentile_approx(_numeric(source, order_col), fractions, max(10000, 40 * n)).alias("q")).first()
        cuts = [c for c in (row["q"] or []) if c is not None]
    splits = [float("-inf")] + sorted(set(cuts) or {0.0}) + [float("inf")]
    staged = df.withColumn("_q", F.coalesce(_numeric(df, order_col), F.lit(float("-inf"))))
    bucketizer = Bucketizer(splits=splits, inputCol="_q", outputCol=BUCKET, handleInvalid="keep")
    return bucketizer.transform(staged).withColumn(BUCKET, F.col(BUCKET).cast("int")).drop("_q")


def running_count(df: DataFrame, keys: list[str], order: list[str], out: str = "running_count",
                  buckets: int | None = None, bounds_from: DataFrame | None = None,
                  previous: dict[str, str] | None = None) -> DataFrame:
    """Number each row 1, 2, 3, ... within its key, in ``order`` (inclusive count).

    ``previous`` maps new columns to the columns whose value in the key's row
    before they take (null for the first row).  Key columns must not be null.
    The carry table is aggregated before its shuffle, so that whole rows are
    shuffled once.
    """
    previous = previous or {}
    staged = with_range_bucket(df, order[0], buckets, bounds_from)
    last = {f"_last_{name}": F.max_by(col, F.struct(*order)) for name, col in previous.items()}
    across = Window.partitionBy(*keys).orderBy(BUCKET)
    carry = staged.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_n"), *[c.alias(name) for name, c in last.items()]).select(
        *keys, BUCKET, F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        *[F.lag(name).over(across).alias(name) for name in last])

    local = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    windowed = staged.withColumn("_local", F.row_number().over(local))
    for name, col in previous.items():
        windowed = windowed.withColumn(name, F.lag(col).over(local))
    joined = windowed.join(carry, keys + [BUCKET], "left")
    for name in previous:
        joined = joined.withColumn(name, F.when(F.col("_local") == 1, F.col(f"_last_{name}")).otherwise(F.col(name)))
    return joined.withColumn(out, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local")).cast("bigint")).drop(
        "_before", "_local", BUCKET, *last)


def previous_max(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                 buckets: int | None = None, bounds_from: DataFrame | None = None) -> DataFrame:
    """For each row, the greatest ``value`` among earlier rows of its key (null for the first)."""
    return prefix_before(df, keys, order, [(out, F.col(value), "max")], buckets, bounds_from)


def prefix_before(df: DataFrame, keys: list[str], order: list[str], specs: list[tuple[str, Column, str]],
                  buckets: int | None = None, bounds_from: DataFrame | None = None) -> DataFrame:
    """Exclusive prefix aggregates per key: for each row, over the earlier rows of its key.

    ``specs`` lists (output name, column, 'max' | 'sum').  A 'max' over a
    ``struct(seq, value)`` that is null except on events gives the latest event
    before the row.  Computed over quantile ranges of ``order[0]`` like
    :func:`running_count`, so a hot key is spread over many tasks.  Key columns
    must not be null.
    """
    fns = {"max": F.max, "sum": F.sum}
    staged = df
    for out, col, _ in specs:
        staged = staged.withColumn(f"_v_{out}", col)
    staged = with_range_bucket(staged, order[0], buckets, bounds_from)
    local = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    before_row = local.rowsBetween(Window.unboundedPreceding, -1)
    whole = local.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    for out, _, fn in specs:
        staged = staged.withColumn(f"_l_{out}", fns[fn](f"_v_{out}").over(before_row))
        staged = staged.withColumn(f"_t_{out}", fns[fn](f"_v_{out}").over(whole))
    carry = staged.groupBy(*keys, BUCKET).agg(*[F.first(f"_t_{out}").alias(f"_b_{out}") for out, _, _ in specs])
    across = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    for out, _, fn in specs:
        carry = carry.withColumn(f"_c_{out}", fns[fn](f"_b_{out}").over(across)).drop(f"_b_{out}")
    joined = staged.join(carry, keys + [BUCKET], "left")
    for out, _, fn in specs:
        if fn == "max":
            value = F.greatest(f"_c_{out}", f"_l_{out}")
        else:
            value = F.coalesce(F.col(f"_c_{out}"), F.lit(0)) + F.coalesce(F.col(f"_l_{out}"), F.lit(0))
        joined = joined.withColumn(out, value).drop(f"_v_{out}", f"_l_{out}", f"_t_{out}", f"_c_{out}")
    return joined.drop(BUCKET)
