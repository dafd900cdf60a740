"""Delimited-line parsing as Column expressions (JVM-side, no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by a Java-style trim: every code point at or below U+0020.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# A Java-style integer literal: optional sign, then ASCII digits.
INT_PATTERN = r"^[+-]?[0-9]+\z"


def split_fields(text: Column, sep: str = ",") -> Column:
    """Split on every ``sep`` and drop trailing empty fields, as Java's ``split`` does."""
    stripped = F.regexp_replace(text, f"(?:{_re_escape(sep)})+\\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, _re_escape(sep), -1))


def java_trim(col: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def parse_int32(text: Column) -> Column:
    """The 32-bit integer ``text`` spells (sign and digits only), else null."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def _re_escape(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in s)
