"""Counters that a stream keeps while it passes its rows on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.streaming.runner import read_batches, run_until_drained, write_batch


def counted_stream(spark: SparkSession, stream: DataFrame, conditions: dict[str, str], folder: str) -> DataFrame:
    """Drain ``stream`` into ``folder/passed``, counting the rows that meet each SQL condition; return the counters.

    Each micro-batch writes its rows and then its own counts, and a replayed batch overwrites both, so every row counts
    once across restarts.  :func:`read_counters` reads the counters at any time.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{folder}/passed", batch_id)
        passed = spark.read.schema(batch.schema).parquet(f"{folder}/passed/batch={batch_id}")
        write_batch(passed.agg(*[F.count_if(F.expr(c)).alias(name) for name, c in conditions.items()]), f"{folder}/counters", batch_id)

    run_until_drained(stream, folder, handler=handle)
    return read_counters(spark, folder, list(conditions))


def read_counters(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """One row with the counters of all micro-batches finished so far; zeros before the first."""
    counts = read_batches(spark, f"{folder}/counters", ", ".join(f"{n} bigint" for n in names))
    return counts.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names])
