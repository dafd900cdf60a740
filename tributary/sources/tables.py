"""Loading the named Parquet tables of a folder, as batches or as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of table ``name`` (one Parquet file or folder) under ``root``."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of table ``name``.

    Followed are all files ``name*.parquet`` under ``root`` and the part files
    of folders of that name, also those that arrive later.
    """
    schema = read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")


def scan_select(spark: SparkSession, name: str, *columns: str) -> DataFrame:
    """Scan the registered table or view ``name`` and keep ``columns`` (pruned at the scan)."""
    return spark.table(name).select(*columns)
