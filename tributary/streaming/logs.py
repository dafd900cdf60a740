"""A stoppable log-line source: lines followed as a stream, parsed, bad lines quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sources.logs import parse_log_lines
from tributary.streaming.runner import read_batches, run_until_drained, run_until_idle, write_batch

PARSED = "file_name string, line_no bigint, id int, time int, content string, text string, error string"


def log_source(spark: SparkSession, lines: DataFrame, folder: str, idle_polls: int | None = None,
               poll_seconds: float = 1.0) -> DataFrame:
    """Parse a stream of (file_name, line_no, line) rows; return the good rows read so far.

    Bad lines go to ``folder/quarantine``.  With ``idle_polls`` the source keeps
    polling and stops cleanly after that many empty polls (a cancel); without it
    it reads what is there and stops.  Stopping and starting again on the same
    ``folder`` continues after the last committed batch.
    """
    deduped = lines.dropDuplicates(["file_name", "line_no"])

    def step(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_log_lines(batch).persist()
        write_batch(parsed.where(F.col("error").isNull()), f"{folder}/parsed", batch_id)
        write_batch(parsed.where(F.col("error").isNotNull()), f"{folder}/quarantine", batch_id)
        parsed.unpersist()

    if idle_polls is None:
        run_until_drained(deduped, folder, handler=step)
    else:
        run_until_idle(deduped, folder, step, max_empty_polls=idle_polls, poll_seconds=poll_seconds)
    return read_batches(spark, f"{folder}/parsed", PARSED)
