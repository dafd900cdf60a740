"""Per-key height alerts that compare each record with the key's previous one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.ordered import running_count

NOT_STANDARD = "your height is not standard,please be care of yourself"
CHANGE_BIG = "your height change big,over the range of threshold"


def with_previous(records: DataFrame, key: str, order: list[str], value: str, out: str,
                  bounds_from: DataFrame | None = None) -> DataFrame:
    """Attach the previous record's ``value`` within ``key`` (null for the first), and the record's number as ``_n``.

    The previous record is found within ranges of ``order``, so a hot key
    spreads over all tasks.  A record without a key has no previous one.
    """
    numbered = running_count(records, [key], order, out="_n", bounds_from=bounds_from, previous={out: value})
    return numbered.withColumn(out, F.when(F.col(key).isNotNull(), F.col(out)))


def height_alerts(records: DataFrame, low: int = 175, high: int = 180, threshold: int = 10,
                  order: list[str] | None = None, bounds_from: DataFrame | None = None) -> DataFrame:
    """Alert when height is outside [low, high], else when it jumps by more than
    ``threshold`` from the name's previous record whose height is positive."""
    order = order or ["ts", "partition", "offset"]
    staged = with_previous(records, "name", order, "height", "_prev", bounds_from)
    out_of_range = (F.col("height") < low) | (F.col("height") > high)
    jump = (F.col("_prev") > 0) & (F.abs(F.col("height").cast("bigint") - F.col("_prev")) > threshold)
    alert = F.when(out_of_range, F.lit(NOT_STANDARD)).when(jump, F.lit(CHANGE_BIG))
    return staged.select("partition", "offset", "name", "height", alert.alias("alert")).where(F.col("alert").isNotNull())


def height_alerts_named(records: DataFrame, low: int = 175, high: int = 180, threshold: int = 10,
                        order: list[str] | None = None, bounds_from: DataFrame | None = None) -> DataFrame:
    """Like :func:`height_alerts`, with a first-record case and the name in the message."""
    order = order or ["ts", "partition", "offset"]
    staged = with_previous(records, "name", order, "height", "_prev", bounds_from)
    out_of_range = (F.col("height") < low) | (F.col("height") > high)
    first = F.col("_n") == 1
    alert = (
        F.when(first & out_of_range, F.concat(F.col("name"), F.lit(", "), F.lit(NOT_STANDARD)))
        .when(first, F.lit(None))
        .when(out_of_range, F.concat(F.col("name"), F.lit(","), F.lit(NOT_STANDARD)))
        .when(F.abs(F.col("height").cast("bigint") - F.col("_prev")) > threshold, F.concat(F.col("name"), F.lit(","), F.lit(CHANGE_BIG)))
    )
    return staged.select("partition", "offset", "name", "height", alert.alias("alert")).where(F.col("alert").isNotNull())


def named_alert_step(row: dict, state):
    """Step function: alert on out-of-range heights and on jumps of more than 10 from the previous height."""
    h, name = row["height"], row["name"]
    out_of_range = h < 175 or h > 180
    alert = None
    if state is None:
        if out_of_range:
            alert = f"{name}, {NOT_STANDARD}"
    elif out_of_range:
        alert = f"{name},{NOT_STANDARD}"
    elif abs(h - state) > 10:
        alert = f"{name},{CHANGE_BIG}"
    outputs = [] if alert is None else [{"partition": row["partition"], "offset": row["offset"], "name": name,
                                         "height": h, "alert": alert}]
    return outputs, h
