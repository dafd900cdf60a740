"""Time and count windows that keep the tallest record per key.

Ties go to the record later in record order, as a reducer that keeps the
accumulated value only when strictly greater does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.ordered import running_count, spread_by_size

KEEP = ["partition", "offset", "age", "height", "gender"]


def _tallest(order: list[str]):
    return F.max_by(F.struct(*KEEP), F.struct("height", *order))


def time_window_max(records: DataFrame, key: str, size: str, slide: str | None = None,
                    order: list[str] | None = None, ts: str = "ts") -> DataFrame:
    """Tallest record per ``key`` per epoch-aligned time window of ``ts``.

    With ``slide`` the windows overlap and a record counts in each of them.
    Columns: key, window_start, window_end, partition, offset, age, height, gender.
    """
    order = order or ["ts", "partition", "offset"]
    win = F.window(F.col(ts).cast("timestamp"), size, slide) if slide else F.window(F.col(ts).cast("timestamp"), size)
    placed = spread_by_size(records.withColumn("w", win), [key, "w"])
    agg = placed.groupBy(key, "w").agg(_tallest(order).alias("_r"))
    return agg.select(
        key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        *[F.col(f"_r.{c}").alias(c) for c in KEEP],
    )


def count_window_max(records: DataFrame, key: str, size: int, order: list[str],
                     bounds_from: DataFrame | None = None) -> DataFrame:
    """Tallest of each successive ``size`` records per key; an unfinished window emits nothing.

    Columns: key, window_index (from 1), partition, offset, age, height, gender.
    """
    numbered = running_count(records, [key], order, out="_n", bounds_from=bounds_from)
    numbered = numbered.withColumn("window_index", F.floor((F.col("_n") - 1) / size) + 1)
    agg = numbered.groupBy(key, "window_index").agg(
        _tallest(["_n"]).alias("_r"), F.count(F.lit(1)).alias("_size"))
    return agg.where(F.col("_size") == size).select(
        key, F.col("window_index").cast("bigint").alias("window_index"),
        *[F.col(f"_r.{c}").alias(c) for c in KEEP])


def sliding_count_window_max(records: DataFrame, key: str, size: int, slide: int, order: list[str],
                             bounds_from: DataFrame | None = None) -> DataFrame:
    """At every ``slide``-th record per key, the tallest of that key's last ``size`` records.

    Record ``m`` belongs to the windows ending at each multiple ``n`` of
    ``slide`` with ``m <= n < m + size``; a window exists when record ``n`` does.
    ``bounds_from`` optionally names a table whose ``order[0]`` column sets the
    range boundaries (see :func:`tributary.operators.ordered.with_range_bucket`).
    Columns: key, record_number, partition, offset, age, height, gender.
    """
    numbered = running_count(records, [key], order, out="_m", bounds_from=bounds_from)
    first_end = F.ceil(F.col("_m") / slide) * slide
    last_end = F.floor((F.col("_m") + size - 1) / slide) * slide
    ends = F.sequence(first_end.cast("bigint"), last_end.cast("bigint"), F.lit(slide).cast("bigint"))
    exploded = numbered.where(first_end <= last_end).withColumn("record_number", F.explode(ends))
    agg = exploded.groupBy(key, "record_number").agg(_tallest(["_m"]).alias("_r"), F.max("_m").alias("_top"))
    return agg.where(F.col("_top") == F.col("record_number")).select(
        key, "record_number", *[F.col(f"_r.{c}").alias(c) for c in KEEP])
