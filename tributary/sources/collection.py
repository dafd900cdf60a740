"""Typed literal rows given in code, as a table or as a replayable stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def from_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of ``rows`` with the declared ``schema`` (DDL string)."""
    return spark.createDataFrame(rows, schema)


def as_replayable_stream(spark: SparkSession, df: DataFrame, folder: str, files: int = 1) -> DataFrame:
    """Stage ``df`` as Parquet files in ``folder`` and follow them as a stream, one file per trigger.

    Staged files can be read again from the start by a new checkpoint, which a
    stream built straight from driver-side rows cannot.
    """
    df.repartition(files).write.mode("overwrite").parquet(folder)
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", "1").parquet(folder)
