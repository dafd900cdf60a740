"""Jobs over lines of free text (table ``text_lines``): tokens and word counts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.render import render_pair
from tributary.operators import words
from tributary.session import run_folder
from tributary.sources import sinks
from tributary.sources.tables import read_table, scan_select, stream_table
from tributary.streaming.text import windowed_word_count

_TOKENS = r"""
SELECT line_id, unnest(range(len(toks)))::INTEGER AS position, unnest(toks) AS token FROM (
  SELECT line_id, ts, CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '[ \t\n\x0B\f\r]+\z', '') = '' THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+\z', ''), '[ \t\n\x0B\f\r]') END AS toks
  FROM text_lines)"""

# One row per whitespace token of every line, with its position in the line.
LINE_TOKENS_SQL = _TOKENS
# One row per token occurrence.
ALL_WORDS_SQL = f"SELECT token AS word FROM ({_TOKENS})"
# Case-sensitive token counts over all lines.
WORD_COUNTS_SQL = f"SELECT token AS word, count(*) AS count FROM ({_TOKENS}) GROUP BY token"
# Words whose total frequency is exactly 2.
WORDS_SEEN_TWICE_SQL = f"SELECT token AS word, count(*) AS frequency FROM ({_TOKENS}) GROUP BY token HAVING count(*) = 2"
# Running count of each word over tokens in (ts, line_id, position) order.
RUNNING_WORD_COUNT_SQL = f"""
SELECT t.line_id, t.position, t.token AS word,
       row_number() OVER (PARTITION BY t.token ORDER BY l.ts, t.line_id, t.position) AS count
FROM ({_TOKENS}) t JOIN text_lines l USING (line_id)"""
# Token counts per word per 10-second window of line time.
WINDOWED_WORD_COUNTS_SQL = f"""
SELECT to_timestamp(b * 10) AS window_start, to_timestamp(b * 10 + 10) AS window_end, t.token AS word, count(*) AS count
FROM ({_TOKENS}) t JOIN (SELECT line_id, epoch_us(ts) // 10000000 AS b FROM text_lines) l USING (line_id)
GROUP BY b, t.token"""

# Per hour, the ten words whose count rose most against the clock hour before.
TRENDING_WORDS_SQL = f"""
WITH counts AS (
  SELECT date_trunc('hour', l.ts) AS hour, t.token AS word, count(*) AS n
  FROM ({_TOKENS}) t JOIN (SELECT line_id, ts FROM text_lines) l USING (line_id) WHERE t.token <> '' GROUP BY ALL)
SELECT hour, CAST(rank AS INTEGER) AS rank, word, n AS count, previous FROM (
  SELECT c.*, coalesce(p.n, 0) AS previous,
         row_number() OVER (PARTITION BY c.hour ORDER BY c.n - coalesce(p.n, 0) DESC, c.word) AS rank
  FROM counts c LEFT JOIN counts p ON p.word = c.word AND p.hour = c.hour - INTERVAL 1 HOUR
  WHERE c.n > coalesce(p.n, 0)) WHERE rank <= 10"""


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_lines")


def flat_map_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per token of every line: line_id, position, token."""
    toks = words.tokens(_lines(spark, root), keep=("line_id",))
    return toks.select("line_id", F.col("position").cast("int"), "token")


def word_count_to_text(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Token counts, also written as one overwritten text file of ``(word,count)`` lines."""
    counts = words.word_counts(_lines(spark, root))
    target = out or run_folder(spark, "word_counts")
    sinks.write_single_text_file(counts.select(render_pair(F.col("word"), F.col("count")).alias("line")), "line", target)
    return counts


def _frequencies(spark: SparkSession, root: str) -> DataFrame:
    """One row (word, 1) per token occurrence."""
    return _lines(spark, root).select(F.explode(words.whitespace_tokens(F.col("line"))).alias("word"),
                                     F.lit(1).cast("bigint").alias("frequency"))


def table_scan_select(spark: SparkSession, root: str) -> DataFrame:
    """All words, selected from a table of words and frequencies that is registered and found by name."""
    name = f"word_frequencies_{uuid.uuid4().hex[:8]}"
    _frequencies(spark, root).createOrReplaceTempView(name)
    return scan_select(spark, name, "word")


def group_having(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Words whose summed frequency equals ``n``."""
    return _frequencies(spark, root).groupBy("word").agg(F.sum("frequency").alias("frequency")).where(F.col("frequency") == n)


def approx_top_words(spark: SparkSession, root: str, top: int = 100) -> DataFrame:
    """The ``top`` heavy hitters with estimated counts, from bounded-size summaries."""
    return words.approx_top_words(_lines(spark, root), top=top)


def rising_words(counts: DataFrame, top: int = 10) -> DataFrame:
    """Per hour, the ``top`` words of hourly ``counts`` (window_start, word, count) that rose most against the clock hour before.

    Every count is also added, as ``previous``, to the hour after it, so no join is needed.  Ties go by word.
    """
    hour = F.col("window_start")
    now = counts.select(hour.alias("hour"), "word", "count", F.lit(0).cast("bigint").alias("previous"))
    before = counts.select((hour + F.expr("INTERVAL 1 HOUR")).alias("hour"), "word", F.lit(0).cast("bigint").alias("count"), F.col("count").alias("previous"))
    both = now.unionByName(before).groupBy("hour", "word").agg(F.sum("count").alias("count"), F.sum("previous").alias("previous"))
    order = Window.partitionBy("hour").orderBy((F.col("count") - F.col("previous")).desc(), "word")
    ranked = both.where(F.col("count") > F.col("previous")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("hour", "rank", "word", "count", "previous")


def trending_words(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The ten words of each hour whose count rose most, from lines read as a stream."""
    counts = windowed_word_count(spark, stream_table(spark, root, "text_lines"), folder or run_folder(spark, "trending_words"), "1 hour")
    return rising_words(counts.where(F.col("word") != ""))
