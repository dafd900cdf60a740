"""Text forms that the sinks write for records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def render_person(name: Column, age: Column, height: Column, gender: Column) -> Column:
    """``Person(name,age,height,gender)``: integers in decimal, text unchanged."""
    return F.concat(
        F.lit("Person("), name, F.lit(","), age.cast("string"), F.lit(","),
        height.cast("string"), F.lit(","), gender, F.lit(")"),
    )


def render_account(id_: Column, name: Column, gender: Column) -> Column:
    """``Person{id=1, name='tom', gender='male'}``; a null value is written ``null``."""
    return F.concat(
        F.lit("Person{id="), F.coalesce(id_.cast("string"), F.lit("null")),
        F.lit(", name='"), F.coalesce(name, F.lit("null")),
        F.lit("', gender='"), F.coalesce(gender.cast("string"), F.lit("null")), F.lit("'}"),
    )


def render_pair(word: Column, count: Column) -> Column:
    """``(word,count)``, the text form of a two-field tuple."""
    return F.concat(F.lit("("), word, F.lit(","), count.cast("string"), F.lit(")"))


def render_log(id_: Column, time: Column, content: Column) -> Column:
    """``id=1,time=5,content=start``."""
    return F.concat(
        F.lit("id="), id_.cast("string"), F.lit(",time="), time.cast("string"),
        F.lit(",content="), content,
    )
