"""Row selection that does not re-run expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds.

    A ``where`` on a column computed by an expensive expression (a parse, a
    regular expression) is pushed below the projection that computes it, with
    the expression copied into the filter, so it runs twice per row.  Exploding
    a one-element array that is null when the condition fails selects the same
    rows without a filter to push down.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.explode(F.when(condition, F.array(row))).alias("_kept")).select("_kept.*")
