"""Partition-level operators: per-partition functions and exact rebalancing."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.session import ensure_python_package, ensure_rdd_checkpoint_dir


def map_partitions(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                   schema=None) -> DataFrame:
    """Apply ``fn`` to each partition as a stream of Arrow batches (pandas frames)."""
    ensure_python_package(df.sparkSession)
    return df.mapInPandas(fn, schema or df.schema)


def pass_through(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The identity partition function."""
    yield from batches


def rebalance(df: DataFrame, p: int) -> DataFrame:
    """Spread rows over ``p`` partitions whose sizes differ by at most one row.

    Each row gets a dense global index from (input partition, position within
    it): per-partition counts are summed into offsets on a table with one row
    per input partition.  Row i then goes to partition i mod p.  Rows are not
    changed, only moved.  The input is checkpointed first: numbering reads it
    twice, and a shuffle before it could be split differently each time.
    """
    ensure_rdd_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    keyed = df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    # Position within the input partition: ids are (partition << 33) + local index.
    keyed = keyed.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    sizes = keyed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_start", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_start")
    indexed = keyed.join(F.broadcast(offsets), "_pid")
    target = F.pmod(F.col("_start") + F.col("_local"), F.lit(p)).cast("int")
    return indexed.withColumn("_target", target).repartitionById(p, "_target").drop("_pid", "_mid", "_local", "_start", "_target")
