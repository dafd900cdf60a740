"""Person lines from a topic: parsing, routing, classification and aggregates.

A person line is ``name,age,height,gender``.  Parsing never throws: a line that
does not parse keeps its position and gets an ``error`` code, so the bad rows
form a quarantine next to the good ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tributary.functions.parsing import java_trim, parse_int32, split_fields
from tributary.functions.render import render_person
from tributary.functions.rows import keep_rows
from tributary.operators.dedup import drop_copies
from tributary.session import ensure_python_package

RECORD_ORDER = ["ts", "partition", "offset"]
PERSON_FIELDS = ["name", "age", "height", "gender"]


def dedup_topic(topic: DataFrame) -> DataFrame:
    """One row per (partition, offset): redelivered copies removed."""
    return drop_copies(topic, ["partition", "offset"])


def parse_person_lines(topic: DataFrame, trim: bool = True, deduplicate: bool = True) -> DataFrame:
    """Parse each distinct non-empty topic value into typed person fields.

    Columns: partition, offset, ts, name, age, height, gender, error.  ``error``
    is ``fields`` (fewer than four fields), ``age`` or ``height`` (not a 32-bit
    integer), else null; on error the person fields are null.
    """
    rows = topic.select("partition", "offset", "ts", "value")
    if deduplicate:
        rows = dedup_topic(rows)
    rows = rows.where(F.col("value").isNotNull() & (F.col("value") != ""))
    parts = split_fields(F.col("value"))

    def field(i: int) -> Column:
        raw = F.get(F.col("_f"), i)
        return java_trim(raw) if trim else raw

    staged = rows.withColumn("_f", parts).select(
        "partition", "offset", "ts",
        F.size("_f").alias("_n"),
        field(0).alias("_name"), field(1).alias("_age_s"), field(2).alias("_height_s"), field(3).alias("_gender"),
    )
    staged = staged.withColumn("_age", parse_int32(F.col("_age_s"))).withColumn("_height", parse_int32(F.col("_height_s")))
    error = (
        F.when(F.col("_n") < 4, F.lit("fields"))
        .when(F.col("_age").isNull(), F.lit("age"))
        .when(F.col("_height").isNull(), F.lit("height"))
    )
    staged = staged.withColumn("error", error)
    ok = F.col("error").isNull()
    return staged.select(
        "partition", "offset", "ts",
        F.when(ok, F.col("_name")).alias("name"),
        F.when(ok, F.col("_age")).alias("age"),
        F.when(ok, F.col("_height")).alias("height"),
        F.when(ok, F.col("_gender")).alias("gender"),
        "error",
    )


def person_records(topic: DataFrame, trim: bool = True, deduplicate: bool = True) -> DataFrame:
    """The good rows of :func:`parse_person_lines` (quarantine excluded).

    The good rows are kept by exploding a one-element array (empty on error)
    rather than by a filter (see :func:`tributary.functions.rows.keep_rows`), so
    each line is parsed once.
    """
    parsed = parse_person_lines(topic, trim, deduplicate)
    return keep_rows(parsed, F.col("error").isNull()).drop("error")


def classify(records: DataFrame) -> DataFrame:
    """Label each record ``adult``/``young`` and ``pass``/``Intercept`` by age > 17."""
    adult = F.col("age") > 17
    return records.select(
        "partition", "offset", "name", "age",
        F.when(adult, "adult").otherwise("young").alias("label"),
        F.when(adult, "pass").otherwise("Intercept").alias("verdict"),
    )


def with_rendering(records: DataFrame, out: str = "text") -> DataFrame:
    return records.withColumn(out, render_person(F.col("name"), F.col("age"), F.col("height"), F.col("gender")))


def tag_branches(records: DataFrame, adult_from: int = 18) -> DataFrame:
    """Tag each record ``Adult`` (age >= ``adult_from``) or ``young``; the split step."""
    return records.withColumn("tags", F.array(F.when(F.col("age") >= adult_from, "Adult").otherwise("young")))


def select_branch(tagged: DataFrame, tag: str) -> DataFrame:
    """Rows whose tag list holds ``tag``; the select step after a split."""
    return tagged.where(F.array_contains("tags", tag)).drop("tags")


def connect_map(adult: DataFrame, young: DataFrame) -> DataFrame:
    """Merge two differently shaped branches, each mapped on its own, into one output."""
    left = adult.select("partition", "offset", F.lit("Adult").alias("side"), "name", "gender")
    right = young.select("partition", "offset", F.lit("young").alias("side"), "name", "gender", "height")
    return left.unionByName(right, allowMissingColumns=True)


def route_side_output(records: DataFrame, main_from: int = 18) -> DataFrame:
    """Route ``main`` (age >= ``main_from``) or the side output ``younger``."""
    return records.withColumn("route", F.when(F.col("age") >= main_from, "main").otherwise("younger"))


def first_by_key(records: DataFrame, key: str, order: list[str], fields: list[str]) -> DataFrame:
    """The whole record that is least in ``order`` for each ``key`` (partial aggregation)."""
    best = F.min_by(F.struct(*fields), F.struct(*order))
    return records.groupBy(key).agg(best.alias("_r")).select(key, *[F.col(f"_r.{f}").alias(f) for f in fields])


def last_by_key(records: DataFrame, key: str, order: list[str], fields: list[str]) -> DataFrame:
    """The whole record that is greatest in ``order`` for each ``key``."""
    best = F.max_by(F.struct(*fields), F.struct(*order))
    return records.groupBy(key).agg(best.alias("_r")).select(key, *[F.col(f"_r.{f}").alias(f) for f in fields])


def wrap_int32(total: Column) -> Column:
    """Two's-complement 32-bit wrap of a 64-bit sum, as integer addition on the JVM gives."""
    return ((total.cast("bigint") + F.lit(2 ** 31)).bitwiseAND(F.lit(2 ** 32 - 1)) - F.lit(2 ** 31)).cast("int")


def user_predicate_filter(records: DataFrame, predicate, columns: list[str]) -> DataFrame:
    """Filter with a user predicate over pandas Series (Arrow-batched, not row by row)."""
    ensure_python_package(records.sparkSession)
    udf = F.pandas_udf(predicate, BooleanType())
    return records.where(udf(*[F.col(c) for c in columns]))
