"""Streaming word counts: per-token running counts and windowed counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.tokens import whitespace_tokens
from tributary.streaming.running import running_count_stream
from tributary.streaming.runner import read_batches, run_until_drained, write_batch


def _token_stream(lines: DataFrame) -> DataFrame:
    return lines.select("line_id", "ts", F.posexplode(whitespace_tokens(F.col("line"))).alias("position", "word"))


def running_word_count(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """For every token, the count of its exact word so far (line ts, line_id, position order)."""
    toks = _token_stream(lines).withColumn("position", F.col("position").cast("int"))
    return running_count_stream(spark, toks, ["word"], ["ts", "line_id", "position"],
                                ["line_id", "position", "word", "count"], folder, out="count")


def windowed_word_count(spark: SparkSession, lines: DataFrame, folder: str, size: str = "10 seconds") -> DataFrame:
    """Token counts per word per tumbling window of line time.

    Each micro-batch appends its partial counts; the result sums them, so a
    window that spans batches is complete and nothing waits on a watermark.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        toks = _token_stream(batch)
        partial = toks.groupBy(F.window("ts", size).alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
        write_batch(partial.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                                   "word", "count"), f"{folder}/partials", batch_id)

    run_until_drained(lines, folder, handler=step)
    partials = read_batches(spark, f"{folder}/partials",
                            "window_start timestamp, window_end timestamp, word string, count bigint")
    return partials.groupBy("window_start", "window_end", "word").agg(F.sum("count").alias("count"))
