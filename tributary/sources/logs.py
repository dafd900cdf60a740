"""Application log lines ``id,time,content`` parsed into typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.parsing import parse_int32, split_fields
from tributary.functions.render import render_log
from tributary.functions.rows import keep_rows
from tributary.operators.dedup import drop_copies


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct (file_name, line_no): id, time, content, rendered text and error.

    Fields are split on every comma (trailing empty fields dropped) and not
    trimmed; content is the third field only.  ``error`` is ``fields``, ``id``
    or ``time``; on error the parsed columns are null.
    """
    rows = drop_copies(lines.select("file_name", "line_no", "line"), ["file_name", "line_no"])
    staged = rows.withColumn("_f", split_fields(F.col("line"))).select(
        "file_name", "line_no", F.size("_f").alias("_n"),
        parse_int32(F.get("_f", 0)).alias("_id"), parse_int32(F.get("_f", 1)).alias("_time"),
        F.get("_f", 2).alias("_content"))
    error = (F.when(F.col("_n") < 3, F.lit("fields")).when(F.col("_id").isNull(), F.lit("id"))
             .when(F.col("_time").isNull(), F.lit("time")))
    staged = staged.withColumn("error", error)
    ok = F.col("error").isNull()
    return staged.select(
        "file_name", "line_no",
        F.when(ok, F.col("_id")).alias("id"), F.when(ok, F.col("_time")).alias("time"),
        F.when(ok, F.col("_content")).alias("content"),
        F.when(ok, render_log(F.col("_id"), F.col("_time"), F.col("_content"))).alias("text"),
        "error")


def hourly_activity(parsed: DataFrame) -> DataFrame:
    """Per (source id, hour of the week): line count and distinct messages."""
    good = keep_rows(parsed, F.col("error").isNull())
    return good.groupBy("id", F.floor(F.col("time") / 3600).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("content").alias("messages"))
