"""Dictionary lookups and joins against a small, changing code dictionary.

A dictionary is broadcast only after its size has been checked against
``max_broadcast_rows``; a larger one is joined by shuffle, with adaptive
execution splitting skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.session import ensure_python_package


MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def latest_per_code(codes: DataFrame) -> DataFrame:
    """The dictionary as (code, gender): the write with the greatest seq wins per code."""
    return codes.groupBy("code").agg(F.max_by("gender", "seq").alias("gender"))


def decode(residents: DataFrame, codes: DataFrame, default: str = "o",
           max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Resident rows with ``gender`` looked up from the latest dictionary; a miss gives ``default``."""
    dictionary = bounded_broadcast(latest_per_code(codes), max_rows)
    joined = residents.join(dictionary, residents["gender_code"] == dictionary["code"], "left")
    return joined.select("id", "name", F.coalesce(dictionary["gender"], F.lit(default)).alias("gender"), "address")


def as_of_decode(residents: DataFrame, codes: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Each resident decoded by the dictionary as it stood at the resident's ``seq``.

    Every dictionary write gets a validity range [seq, next seq of its code);
    the range table is small (one row per write) and joined on code and range.
    """
    ranged = codes.select("code", "gender", F.col("seq").alias("_from"),
                          F.lead("seq").over(Window.partitionBy("code").orderBy("seq")).alias("_until"))
    ranged = bounded_broadcast(ranged, max_rows)
    cond = ((residents["gender_code"] == ranged["code"]) & (ranged["_from"] < residents["seq"])
            & (ranged["_until"].isNull() | (residents["seq"] <= ranged["_until"])))
    joined = residents.join(ranged, cond, "left")
    return joined.select("id", "name", ranged["gender"].alias("gender"), "address")


def dictionary_file_decoder(file_name: str, default: str = "o"):
    """A ``mapInPandas`` function that reads the ``code,label`` file once per task.

    Later lines win for a repeated code.  Names and addresses lose leading and
    trailing characters at or below U+0020; the label's first character (after
    the same trim) is the gender.
    """
    def strip(s):
        return s.strip("".join(chr(c) for c in range(0x21))) if isinstance(s, str) else s

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table: dict[int, str] = {}
        with open(SparkFiles.get(file_name), encoding="utf-8") as fh:
            for raw in fh:
                line = raw.rstrip("\n")
                code, sep, label = line.partition(",")
                if sep and code.strip().lstrip("+-").isdigit():
                    table[int(code.strip())] = strip(label)[:1]
        for pdf in batches:
            codes = pdf["gender_code"]
            gender = [table.get(int(c), default) if pd.notna(c) else default for c in codes]
            yield pd.DataFrame({
                "id": pdf["id"], "name": pdf["name"].map(strip), "gender": gender,
                "address": pdf["address"].map(strip),
            })

    return run


def decode_with_cached_file(spark: SparkSession, residents: DataFrame, path: str, default: str = "o") -> DataFrame:
    """Enrich residents from a dictionary text file shipped to every executor once."""
    ensure_python_package(spark)
    spark.sparkContext.addFile(path)
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return residents.select("id", "name", "gender_code", "address").mapInPandas(
        dictionary_file_decoder(name, default), "id bigint, name string, gender string, address string")
