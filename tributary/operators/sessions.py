"""Sessions of activity: runs of events without a long silence between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Seconds of time that one task sees of one key.
STRETCH = 86_400


def _joined(spans: DataFrame, keys: list[str], gap: int, by: list[str]) -> DataFrame:
    """Spans (start_time, end_time, lines) of the same ``by``, joined where the next starts within ``gap`` of the one before."""
    order = Window.partitionBy(*by).orderBy("start_time")
    apart = F.col("start_time").cast("bigint") - F.lag("end_time").over(order) > gap
    numbered = spans.withColumn("_new", F.when(apart, 1).otherwise(0)).withColumn("_session", F.sum("_new").over(order))
    return numbered.groupBy(*keys, *[c for c in by if c not in keys], "_session").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.sum("lines").alias("lines")).select(
        *keys, "start_time", "end_time", "lines")


def activity_sessions(events: DataFrame, keys: list[str], time: str, gap: int = 1800) -> DataFrame:
    """Sessions per ``keys``: start_time, end_time and number of events (``lines``).

    An event belongs to the session before it if it comes at most ``gap`` seconds later.  Events are first counted per
    second, then joined within each day of a key, and the sessions of the days are joined last.  So even a key with most of
    the events gives no task more than the seconds of a day, or the sessions of all days.
    """
    seconds = events.groupBy(*keys, F.col(time).alias("start_time")).agg(F.count(F.lit(1)).alias("lines"))
    stretch = F.floor(F.col("start_time") / STRETCH)
    within = _joined(seconds.withColumn("end_time", F.col("start_time")).withColumn("_stretch", stretch), keys, gap, [*keys, "_stretch"])
    return _joined(within, keys, gap, keys)
