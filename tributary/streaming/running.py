"""Exact running counts per key over a stream, one output row per input row.

Within a micro-batch rows are numbered per key in the given order by the
skew-safe :func:`tributary.operators.ordered.running_count`; the totals of
earlier batches are added from the state table of the previous batch.  Rows
of a later batch come after all rows of earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.ordered import running_count
from tributary.streaming.runner import latest_before, read_batches, run_until_drained, write_batch


def running_count_stream(spark: SparkSession, stream: DataFrame, keys: list[str], order: list[str],
                         columns: list[str], folder: str, out: str = "running_count") -> DataFrame:
    """Drain ``stream`` into exact running counts per ``keys``; return every output row so far.

    ``folder`` holds the checkpoint, the per-batch outputs and the per-batch
    totals; calling again with the same folder resumes where the last run
    stopped, with counts continuing from the saved totals.
    """
    out_dir, state_dir = f"{folder}/output", f"{folder}/totals"

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        prev = latest_before(spark, state_dir, batch_id)
        numbered = running_count(batch, keys, order, out="_local_count")
        totals = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("_total"))
        if prev:
            before = spark.read.parquet(prev).withColumnRenamed("_total", "_before")
            numbered = numbered.join(before, keys, "left")
            new_totals = (totals.join(before, keys, "full")
                          .select(*keys, (F.coalesce("_total", F.lit(0)) + F.coalesce("_before", F.lit(0))).alias("_total")))
        else:
            numbered = numbered.withColumn("_before", F.lit(0).cast("bigint"))
            new_totals = totals
        result = numbered.withColumn(out, F.col("_local_count") + F.coalesce(F.col("_before"), F.lit(0)))
        write_batch(result.select(*columns), out_dir, batch_id)
        write_batch(new_totals, state_dir, batch_id)
        batch.unpersist()

    run_until_drained(stream, folder, handler=step)
    return read_batches(spark, out_dir)
