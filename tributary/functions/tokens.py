"""Whitespace tokenisation with Java ``split("\\s")`` semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
WS_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def whitespace_tokens(line: Column) -> Column:
    """Array of tokens of ``line``.

    An empty line gives one empty token, an all-whitespace line none; otherwise
    trailing whitespace is dropped and the line is split at every single
    whitespace character, so leading or doubled whitespace gives empty tokens.
    """
    trimmed = F.regexp_replace(line, WS_CLASS + "+\\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, WS_CLASS, -1))
    )
