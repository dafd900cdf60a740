"""Tokens and word counts over lines of text."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.tokens import whitespace_tokens
from tributary.session import ensure_python_package

__all__ = ["tokens", "word_counts", "approx_top_words", "misra_gries_partition", "whitespace_tokens"]


def tokens(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token: ``keep`` columns, ``position`` (0-based) and ``token``."""
    return lines.select(*keep, F.posexplode(whitespace_tokens(F.col(line_col))).alias("position", "token"))


def word_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Case-sensitive count of every token (the empty token included)."""
    toks = lines.select(F.explode(whitespace_tokens(F.col(line_col))).alias("word"))
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def misra_gries_partition(k: int):
    """Per-partition Misra-Gries summary with at most ``k`` counters.

    Each Arrow batch is counted and merged into the summary; when more than
    ``k`` words are held, the (k+1)-th largest count is subtracted from all and
    non-positive ones dropped.  Memory is bounded by ``k`` plus one batch, and
    an estimate never exceeds the true count by construction and falls short
    of it by at most n/(k+1) for a partition of n tokens.
    """
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for batch in batches:
            counts = counts.add(batch["word"].value_counts(), fill_value=0)
            if len(counts) > k:
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts - cut
                counts = counts[counts > 0]
        yield pd.DataFrame({"word": counts.index.astype(object), "est": counts.values.astype("int64")})

    return summarise


def approx_top_words(lines: DataFrame, top: int = 100, k: int = 2000, line_col: str = "line") -> DataFrame:
    """The ``top`` most frequent words by mergeable Misra-Gries summaries.

    Partition summaries hold at most ``k`` words each; summing them per word
    gives estimates that undercount by at most N/(k+1) in total, N being the
    number of tokens.
    """
    ensure_python_package(lines.sparkSession)
    toks = lines.select(F.explode(whitespace_tokens(F.col(line_col))).alias("word"))
    summaries = toks.mapInPandas(misra_gries_partition(k), "word string, est bigint")
    merged = summaries.groupBy("word").agg(F.sum("est").alias("est_count"))
    return merged.orderBy(F.desc("est_count"), "word").limit(top)
