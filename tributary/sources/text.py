"""Text files read as one row per line, with the file and the line number.

Spark's text reader gives lines but not their numbers.  A file may be split
over several tasks, so each line is numbered within its split (split rows are
read in order, and ``monotonically_increasing_id`` rises within a task) and
the line counts of the earlier splits of the same file are added from a small
per-split table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINES = "file string, line_number bigint, line string"


def number_lines(raw: DataFrame) -> DataFrame:
    """Number the rows of a text scan that carries ``file_path`` and ``file_block_start``."""
    staged = raw.withColumn("_mid", F.monotonically_increasing_id())
    splits = staged.groupBy("file_path", "file_block_start").agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(
        Window.partitionBy("file_path").orderBy("file_block_start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = staged.join(splits.drop("_n"), ["file_path", "file_block_start"])
    return joined.select(F.col("file_path").alias("file"),
                         (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("bigint").alias("line_number"),
                         F.col("value").alias("line"))


def _scan(reader, path: str) -> DataFrame:
    return reader.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("file_block_start"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, line_number from 1, line) for every line of the text files under ``path``."""
    return number_lines(_scan(spark.read, path))


def stream_text_lines(spark: SparkSession, folder: str, work: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Follow ``folder`` for new text files; return every line read so far, numbered per file.

    Each micro-batch holds whole files; its numbered lines are written to
    ``work/lines/batch=N`` and committed with the checkpoint, so a restart on
    the same ``work`` folder resumes with the next unread file and no line is
    repeated or lost.
    """
    from tributary.streaming.runner import read_batches, run_until_drained, write_batch

    stream = _scan(spark.readStream.option("maxFilesPerTrigger", str(max_files_per_trigger)), folder)

    def step(batch: DataFrame, batch_id: int) -> None:
        write_batch(number_lines(batch), f"{work}/lines", batch_id)

    run_until_drained(stream, work, handler=step)
    return read_batches(spark, f"{work}/lines", LINES)
