"""Exact integer sets packed into 64-bit words: building and membership tests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_bitmap(ids: DataFrame, id_col: str = "id") -> DataFrame:
    """(word_index, bits): bit ``id mod 64`` of word ``floor(id / 64)`` set for every id.

    Aggregated with ``bit_or``, so partial words are merged map-side and a
    word never holds more than 64 ids.
    """
    ids = ids.select(F.col(id_col).cast("bigint").alias("_id")).where(F.col("_id").isNotNull())
    return ids.groupBy(F.floor(F.col("_id") / 64).cast("bigint").alias("word_index")).agg(
        F.bit_or(F.expr("shiftleft(CAST(1 AS BIGINT), CAST(pmod(_id, 64) AS INT))")).alias("bits"))


def contains(bitmap: DataFrame, probes: DataFrame, probe_col: str = "probe") -> DataFrame:
    """(probe, present) for every probe; ids outside the set, zero and negatives are absent."""
    keyed = probes.select(F.col(probe_col).cast("bigint").alias("probe")).withColumn(
        "word_index", F.floor(F.col("probe") / 64).cast("bigint"))
    joined = keyed.join(bitmap, "word_index", "left")
    bit = F.expr("shiftright(bits, CAST(pmod(probe, 64) AS INT)) & 1")
    return joined.select("probe", F.coalesce(bit == 1, F.lit(False)).alias("present"))
