"""Jobs over resident records and the gender-code dictionary; log-line jobs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.render import render_account
from tributary.functions.rows import keep_rows
from tributary.operators import bitmap, lookups
from tributary.operators.groups import cogroup_apply
from tributary.operators.sessions import activity_sessions
from tributary.session import ensure_python_package, run_folder
from tributary.sources import logs
from tributary.sources.tables import read_table, stream_table

# Residents decoded by the latest label per code; unknown or null codes give 'o'.
DECODED_RESIDENTS_SQL = """
SELECT r.id, r.name, coalesce(d.gender, 'o') AS gender, r.address FROM residents r
LEFT JOIN (SELECT code, arg_max(gender, seq) AS gender FROM gender_codes GROUP BY code) d ON d.code = r.gender_code"""

# Residents decoded by the dictionary as written before each resident's seq.
AS_OF_DECODED_RESIDENTS_SQL = """
SELECT r.id, r.name,
       (SELECT arg_max(g.gender, g.seq) FROM gender_codes g WHERE g.code = r.gender_code AND g.seq < r.seq) AS gender,
       r.address
FROM residents r"""

# Every (resident, dictionary row) pair with equal code.
RESIDENT_CODE_PAIRS_SQL = """
SELECT r.id, g.code, g.seq, g.gender FROM residents r JOIN gender_codes g ON r.gender_code = g.code"""

CODE_RESIDENT_PAIRS_SQL = """
SELECT g.seq, g.code, g.gender, r.id FROM gender_codes g JOIN residents r ON r.gender_code = g.code"""

# Per code on both sides: the earliest resident paired with every dictionary row.
FIRST_RESIDENT_PER_CODE_SQL = """
SELECT g.code, f.first_id, g.seq, g.gender FROM gender_codes g
JOIN (SELECT gender_code, arg_min(id, seq) AS first_id FROM residents WHERE gender_code IS NOT NULL GROUP BY gender_code) f
  ON f.gender_code = g.code"""

# Residents per dictionary row: those of its code that came after it and not after the code's next row.
RESIDENTS_PER_ENTRY_SQL = """
SELECT g.code, g.seq, g.gender, count(r.id) AS residents
FROM (SELECT *, lead(seq) OVER (PARTITION BY code ORDER BY seq) AS following FROM gender_codes WHERE code IS NOT NULL) g
LEFT JOIN residents r ON r.gender_code = g.code AND r.seq > g.seq AND (g.following IS NULL OR r.seq <= g.following)
GROUP BY g.code, g.seq, g.gender"""

# Residents named exactly 'root' diverted with a keyed message; the rest passed.
DIVERTED_RESIDENTS_SQL = """
SELECT id, CASE WHEN name = 'root' THEN 'diverted' ELSE 'passed' END AS route,
       CASE WHEN name = 'root' THEN CAST(id AS VARCHAR) END AS message_key,
       CASE WHEN name = 'root' THEN 'Person{id=' || id || ', name=''' || name || ''', gender=''' ||
            coalesce(CAST(gender_code AS VARCHAR), 'null') || '''}' END AS message_value
FROM residents"""

# Resident ids packed into 64-bit words (bit 63 gives a negative word).
RESIDENT_ID_BITMAP_SQL = """
SELECT word_index, CAST(bit_or(CASE WHEN b = 63 THEN -9223372036854775808 ELSE (1::BIGINT << b) END) AS BIGINT) AS bits
FROM (SELECT DISTINCT id // 64 AS word_index, CAST(id % 64 AS INTEGER) AS b FROM residents WHERE id IS NOT NULL)
GROUP BY word_index"""

_LOG_PARSED = r"""
SELECT file_name, line_no,
       CASE WHEN err IS NULL THEN id_i END AS id, CASE WHEN err IS NULL THEN time_i END AS time,
       CASE WHEN err IS NULL THEN parts[3] END AS content,
       CASE WHEN err IS NULL THEN 'id=' || id_i || ',time=' || time_i || ',content=' || parts[3] END AS text,
       err AS error
FROM (
  SELECT *, CASE WHEN len(parts) < 3 THEN 'fields' WHEN id_i IS NULL THEN 'id' WHEN time_i IS NULL THEN 'time' END AS err
  FROM (
    SELECT *, CASE WHEN regexp_full_match(parts[1], '[+-]?[0-9]+') THEN TRY_CAST(parts[1] AS INTEGER) END AS id_i,
              CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS INTEGER) END AS time_i
    FROM (
      SELECT file_name, line_no,
             CASE WHEN regexp_replace(line, ',+\z', '') = '' THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(line, ',+\z', ''), ',') END AS parts
      FROM (SELECT DISTINCT file_name, line_no, line FROM log_lines))))"""

# Every distinct log line parsed into (id, time, content) and rendered; errors kept.
PARSED_LOG_LINES_SQL = _LOG_PARSED

# Membership of every distinct parsed log source id in the resident-id set.
LOG_IDS_IN_RESIDENTS_SQL = f"""
SELECT p.id AS probe, EXISTS (SELECT 1 FROM residents r WHERE r.id = p.id) AS present
FROM (SELECT DISTINCT CAST(id AS BIGINT) AS id FROM ({_LOG_PARSED}) WHERE id IS NOT NULL) p"""

# Lines and distinct messages per source id and hour of the week.
HOURLY_LOG_ACTIVITY_SQL = f"""
SELECT id, CAST(floor(time / 3600) AS INTEGER) AS hour, count(*) AS lines, count(DISTINCT content) AS messages
FROM ({_LOG_PARSED}) WHERE error IS NULL GROUP BY id, floor(time / 3600)"""

# Runs of lines per source id with at most 1,800 seconds from one to the next.
LOG_SESSIONS_SQL = f"""
SELECT id, CAST(min(time) AS INTEGER) AS start_time, CAST(max(time) AS INTEGER) AS end_time, count(*) AS lines
FROM (SELECT id, time, sum(CASE WHEN time - before > 1800 THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY time) AS session
      FROM (SELECT id, CAST(time AS BIGINT) AS time, lag(CAST(time AS BIGINT)) OVER (PARTITION BY id ORDER BY time) AS before
            FROM ({_LOG_PARSED}) WHERE error IS NULL))
GROUP BY id, session"""

# The resident table itself, as the CSV round trip must return it.
RESIDENT_ROWS_SQL = "SELECT id, seq, name, gender_code, address FROM residents"


def _residents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "residents")


def _codes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gender_codes")


def broadcast_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Decode each resident's gender code through the broadcast dictionary; a miss gives 'o'."""
    return lookups.decode(_residents(spark, root), _codes(spark, root))


def broadcast_state_lookup(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Residents decoded by a dictionary that a second stream keeps updating (as of each seq).

    Both tables are read as streams; each micro-batch adds its dictionary
    writes to the saved dictionary history and decodes its residents as of
    their seq, so emitted rows are never revised.
    """
    from tributary.streaming.lookups import as_of_decode_streams

    return as_of_decode_streams(spark, stream_table(spark, root, "residents"),
                                stream_table(spark, root, "gender_codes"),
                                folder or run_folder(spark, "as_of_lookup"))


def join_with_tiny(spark: SparkSession, root: str) -> DataFrame:
    """Residents joined with the dictionary, the dictionary hinted (and checked) as small."""
    res, codes = _residents(spark, root), _codes(spark, root)
    small = lookups.bounded_broadcast(codes)
    return res.join(small, res["gender_code"] == small["code"]).select(
        res["id"], small["code"], small["seq"], small["gender"])


def join_with_huge(spark: SparkSession, root: str) -> DataFrame:
    """The dictionary joined with the huge resident table; the left (dictionary) side is broadcast."""
    res, codes = _residents(spark, root), _codes(spark, root)
    small = lookups.bounded_broadcast(codes)
    return small.join(res, res["gender_code"] == small["code"]).select(
        small["seq"], small["code"], small["gender"], res["id"])


def cogroup(spark: SparkSession, root: str) -> DataFrame:
    """Per code on both sides, the first resident (least seq) paired with every dictionary row.

    The first resident per code is a ``min_by`` aggregate (combined map-side),
    so no code's residents are gathered in one place.
    """
    res, codes = _residents(spark, root), _codes(spark, root)
    first = res.where(F.col("gender_code").isNotNull()).groupBy("gender_code").agg(
        F.min_by("id", "seq").alias("first_id"))
    return codes.join(first, codes["code"] == first["gender_code"]).select("code", "first_id", "seq", "gender")


def residents_per_entry(code: int, residents: Iterator[pd.DataFrame], entries: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Each dictionary row of a code with the number of residents that arrived while it was the code's latest."""
    entries = entries.sort_values("seq")
    counts = np.zeros(len(entries) + 1, np.int64)
    for part in residents:
        counts += np.bincount(np.searchsorted(entries["seq"], part["seq"], side="left"), minlength=len(counts))
    yield entries[["code", "seq", "gender"]].assign(residents=counts[1:])


def add_residents(parts: DataFrame) -> DataFrame:
    """Sums of what :func:`residents_per_entry` counted in slices of a code's residents."""
    return parts.groupBy("code", "seq", "gender").agg(F.sum("residents").alias("residents"))


def cogroup_udf(spark: SparkSession, root: str, fn=residents_per_entry, combine=add_residents,
                schema: str = "code int, seq bigint, gender string, residents bigint", slices: int = 16) -> DataFrame:
    """A user's function over the residents and dictionary rows of each code; here, residents per dictionary row.

    ``combine`` puts together the results for ``slices`` of a code's residents.  Where it is None, ``fn`` gets all
    residents of a code in one call.
    """
    res = _residents(spark, root).withColumn("code", F.col("gender_code"))
    found = cogroup_apply(res, _codes(spark, root), "code", fn, schema, slices if combine else 1)
    return combine(found) if combine else found


def divert_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Route residents named exactly ``root`` to a separate topic keyed by id; pass the rest.

    Diverted messages are written as topic records (key, value) under ``out``.
    """
    res = _residents(spark, root)
    hit = F.col("name").eqNullSafe(F.lit("root"))
    routed = res.select(
        "id", F.when(hit, "diverted").otherwise("passed").alias("route"),
        F.when(hit, F.col("id").cast("string")).alias("message_key"),
        F.when(hit, render_account(F.col("id"), F.col("name"), F.col("gender_code"))).alias("message_value"))
    target = out or run_folder(spark, "diverted_topic")
    routed.where(F.col("route") == "diverted").select(
        F.col("message_key").alias("key"), F.col("message_value").alias("value")).write.mode("overwrite").parquet(target)
    return routed


def bitmap_build(spark: SparkSession, root: str) -> DataFrame:
    """The resident-id set as 64-bit words."""
    return bitmap.build_bitmap(_residents(spark, root).select("id").distinct())


def source_log(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct log line parsed into (id, time, content) and rendered; bad lines keep an error."""
    return logs.parse_log_lines(read_table(spark, root, "log_lines"))


def bitmap_contains(spark: SparkSession, root: str) -> DataFrame:
    """Membership of every distinct parsed log source id in the resident-id bitmap."""
    probes = keep_rows(source_log(spark, root), F.col("id").isNotNull()).select(F.col("id").alias("probe")).distinct()
    return bitmap.contains(bitmap_build(spark, root), probes)


def log_source_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per source id and hour of the week: lines and distinct messages."""
    return logs.hourly_activity(source_log(spark, root))


def log_sessions(spark: SparkSession, root: str, gap: int = 1800) -> DataFrame:
    """Sessions of activity per source id: runs of lines with at most ``gap`` seconds from one to the next."""
    good = keep_rows(source_log(spark, root), F.col("error").isNull())
    return activity_sessions(good, ["id"], "time", gap)


def csv_table_copy(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Residents through a named '|'-delimited CSV sink (one file, overwrite) and back.

    The sink and the source are registered by name; the source declares the
    column types, so the rows come back typed, untrimmed and with nulls.
    """
    from tributary.sources.csv import copy_through_csv

    return copy_through_csv(spark, _residents(spark, root).select("id", "seq", "name", "gender_code", "address"),
                            folder or run_folder(spark, "csv_copy"),
                            "id BIGINT, seq BIGINT, name STRING, gender_code INT, address STRING")


class DivertingFlatMap:
    """Per-task function: set-up opens a tally, each row yields zero or one output, tear-down closes it."""

    def open(self) -> None:
        self.seen = 0

    def flat_map(self, pdf: pd.DataFrame) -> pd.DataFrame:
        self.seen += len(pdf)
        keep = pdf["name"].notna() & (pdf["name"] != "root")
        return pd.DataFrame({"id": pdf.loc[keep, "id"], "name": pdf.loc[keep, "name"]})

    def close(self) -> None:
        self.seen = 0


def rich_flat_map(spark: SparkSession, root: str, factory=DivertingFlatMap) -> DataFrame:
    """Residents through a user flat-map with per-task set-up and tear-down (here: drop ``root``)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fn = factory()
        fn.open()
        try:
            for pdf in batches:
                yield fn.flat_map(pdf)
        finally:
            fn.close()

    ensure_python_package(spark)
    return _residents(spark, root).select("id", "name").mapInPandas(run, "id bigint, name string")
