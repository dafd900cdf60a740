"""Removing redelivered copies: rows equal in their key columns are whole-row copies."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tributary.operators.ordered import spread_by_size


def drop_copies(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` value, where rows sharing a key are identical copies.

    A batch uses a hash ``distinct`` over the selected columns (no aggregation
    buffers, so it stays a hash aggregate with map-side combining); a stream
    keeps only the keys in its deduplication state.  Large batches are dealt out
    in parts of bounded size.
    """
    return df.dropDuplicates(keys) if df.isStreaming else spread_by_size(df, keys).distinct()
