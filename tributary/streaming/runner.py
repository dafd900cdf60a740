"""Running a streaming query to completion and keeping versioned state tables."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

PARTITIONS = "spark.sql.shuffle.partitions"
#: Tasks that share the state of a stream of small fetches.
FETCH_TASKS = 12


@contextmanager
def narrow_batches(spark: SparkSession) -> Iterator[None]:
    """Streams started inside handle each micro-batch with at most ``FETCH_TASKS`` tasks after a shuffle.

    A stateful stream runs all its shuffle partitions in every micro-batch.  Where each fetch is
    one micro-batch, a session with many partitions would spend a task, and its report to
    the driver, on next to no rows.  A restarted stream keeps the number it began with.
    """
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, str(min(int(before), FETCH_TASKS)))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS, before)


def run_until_drained(stream: DataFrame, folder: str, handler=None, sink_format: str | None = None,
                      output_mode: str = "append", partition_by: list[str] | None = None) -> None:
    """Process everything available now, then stop; progress is kept in ``folder/_checkpoint``.

    Re-running with the same ``folder`` resumes after the last committed batch.
    """
    writer = stream.writeStream.option("checkpointLocation", f"{folder}/_checkpoint").trigger(availableNow=True)
    if handler is not None:
        writer = writer.outputMode(output_mode).foreachBatch(handler)
    else:
        writer = writer.format(sink_format or "parquet").outputMode(output_mode).option("path", f"{folder}/data")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def committed_batches(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the ``batch=N`` sub-folders of ``folder`` that finished writing."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    ids = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def latest_before(spark: SparkSession, folder: str, batch_id: int) -> str | None:
    """The newest committed ``batch=N`` folder with N < ``batch_id``, if any."""
    earlier = [b for b in committed_batches(spark, folder) if b < batch_id]
    return f"{folder}/batch={earlier[-1]}" if earlier else None


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``folder/batch=N``, replacing a half-written replay."""
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """All committed micro-batch outputs of ``folder`` as one table (without the batch id)."""
    ids = committed_batches(spark, folder)
    if not ids:
        if schema is None:
            raise ValueError(f"no committed output in {folder}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*[f"{folder}/batch={b}" for b in ids])


def run_until_idle(stream: DataFrame, folder: str, handler, max_empty_polls: int = 120,
                   poll_seconds: float = 1.0) -> None:
    """Keep a consumer running, polling every ``poll_seconds``; stop after
    ``max_empty_polls`` consecutive polls that brought no rows.

    Only the query status is read on the driver, never data.
    """
    query = (stream.writeStream.option("checkpointLocation", f"{folder}/_checkpoint")
             .trigger(processingTime=f"{poll_seconds} seconds").foreachBatch(handler).start())
    empty = 0
    try:
        while query.isActive and empty < max_empty_polls:
            time.sleep(poll_seconds)
            status = query.status
            idle = not status["isTriggerActive"] and status["message"].startswith("Waiting for data")
            empty = empty + 1 if idle else 0
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
