"""Delimited text tables registered by name, for writing and for reading back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {
    "sep": "|",
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "escape": '"',
}


def _options_sql(options: dict) -> str:
    return ", ".join(f"'{k}' '{v}'" if v != '"' else f"'{k}' '\\\"'" for k, v in options.items())


def register_csv_table(spark: SparkSession, name: str, path: str, ddl: str, options: dict | None = None) -> None:
    """A catalog table ``name`` over CSV files at ``path`` with declared columns; insertable."""
    opts = dict(CSV_OPTIONS, **(options or {}), path=path)
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING csv OPTIONS ({_options_sql(opts)})")


def copy_through_csv(spark: SparkSession, df: DataFrame, folder: str, ddl: str) -> DataFrame:
    """Write ``df`` into one CSV file through a named sink, overwriting, and read it back by name."""
    suffix = uuid.uuid4().hex[:8]
    sink, source, data = f"csv_sink_{suffix}", f"csv_source_{suffix}", f"tmp_rows_{suffix}"
    register_csv_table(spark, sink, f"{folder}/table", ddl)
    df.createOrReplaceTempView(data)
    spark.sql(f"INSERT OVERWRITE TABLE {sink} SELECT /*+ REPARTITION(1) */ * FROM {data}")
    register_csv_table(spark, source, f"{folder}/table", ddl)
    return spark.table(source)
