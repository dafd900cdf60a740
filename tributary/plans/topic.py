"""Jobs over the raw topic dump: redelivery removal, offsets, lateness, partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.rows import keep_rows
from tributary.operators import consumers, partitions, records
from tributary.operators.ordered import previous_max
from tributary.sources.tables import read_table

TOPIC_COLUMNS = ["partition", "offset", "key", "value", "ts"]


def _topic(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_records").select(*TOPIC_COLUMNS)


def topic_offset_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: offset range, distinct record count, gaps and time span."""
    rows = records.dedup_topic(_topic(spark, root).select("partition", "offset", "ts"))
    agg = rows.groupBy("partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"), F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"))
    return agg.select("partition", "min_offset", "max_offset", "records",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("gaps"),
                      "min_ts", "max_ts")


def late_record_audit(spark: SparkSession, root: str, delay_seconds: int = 600) -> DataFrame:
    """Records whose ts trails the newest ts seen earlier in their partition by more than the delay.

    The running maximum per topic partition is computed over offset ranges
    (:func:`tributary.operators.ordered.previous_max`), so one large partition
    is still spread over many tasks.
    """
    rows = records.dedup_topic(_topic(spark, root).select("partition", "offset", "ts"))
    rows = rows.withColumn("_us", F.unix_micros("ts"))
    marked = previous_max(rows, ["partition"], ["offset"], "_us", "_high_us", bounds_from=_topic(spark, root))
    late = marked.where(F.col("_us") < F.col("_high_us") - F.lit(delay_seconds * 1_000_000))
    return late.select("partition", "offset", "ts", F.timestamp_micros("_high_us").alias("high_ts"),
                       ((F.col("_high_us") - F.col("_us")) / 1e6).alias("lag_seconds"))


def map_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Every topic row through a per-partition function (here the identity)."""
    return partitions.map_partitions(_topic(spark, root), partitions.pass_through)


def rebalance(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Every topic row, spread evenly over ``p`` partitions (default: shuffle partitions)."""
    n = p or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return partitions.rebalance(_topic(spark, root), n)


def approx_distinct_names(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct exact names per UTC day, by HyperLogLog++ (bounded memory per day)."""
    recs = records.person_records(read_table(spark, root, "topic_records"), trim=True)
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / F.lit(86_400_000_000)).cast("int"))
    return recs.groupBy(day.alias("day")).agg(F.approx_count_distinct("name", rsd).cast("bigint").alias("est_names"))


def topic_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Good person records whose producer key is not their parsed name.

    status: ``unkeyed`` (no key), ``case`` (equal ignoring case), ``mismatch``
    (anything else).  Records keyed by their exact name give no row.
    """
    topic = read_table(spark, root, "topic_records")
    recs = records.parse_person_lines(topic.select("partition", "offset", "ts", "value"), trim=True)
    keys = records.dedup_topic(topic.select("partition", "offset", "key"))
    good = keep_rows(recs, F.col("error").isNull()).join(keys, ["partition", "offset"])
    status = (F.when(F.col("key").isNull(), "unkeyed").when(F.col("key") == F.col("name"), None)
              .when(F.lower("key") == F.lower("name"), "case").otherwise("mismatch"))
    audited = good.select("partition", "offset", "key", "name", status.alias("status"))
    return audited.where(F.col("status").isNotNull())


# Each commit with the partition's end at its time, and at the time of the group's next commit.
CONSUMER_LAG_SQL = """
WITH r AS (SELECT DISTINCT partition, "offset", ts FROM topic_records),
     e AS (SELECT partition, max("offset") + 1 AS last_end FROM r GROUP BY partition),
     c AS (SELECT *, lead(committed_at) OVER (PARTITION BY group_id, partition ORDER BY committed_at, commit_id) AS next_at FROM consumer_offsets),
     x AS (SELECT c.*, e.last_end,
                  coalesce((SELECT min(r."offset") FROM r WHERE r.partition = c.partition AND r.ts > c.committed_at), e.last_end) AS end_offset,
                  coalesce((SELECT min(r."offset") FROM r WHERE r.partition = c.partition AND r.ts > c.next_at), e.last_end) AS next_end
           FROM c LEFT JOIN e USING (partition))
SELECT commit_id, group_id, partition, committed_at, committed_offset, end_offset, end_offset - committed_offset AS lag,
       next_end - committed_offset AS peak_lag
FROM x"""

# Where every group resumes on every partition, and what it would read or skip.
RESUME_POINTS_SQL = """
WITH r AS (SELECT DISTINCT partition, "offset" FROM topic_records),
     e AS (SELECT partition, min("offset") AS first_offset, max("offset") + 1 AS last_end FROM r GROUP BY partition),
     c AS (SELECT group_id, partition, arg_max(committed_offset, (committed_at, commit_id)) AS last_commit FROM consumer_offsets GROUP BY ALL),
     g AS (SELECT *, NOT coalesce(last_commit BETWEEN first_offset AND last_end, false) AS reset
           FROM (SELECT DISTINCT group_id FROM consumer_offsets) CROSS JOIN e LEFT JOIN c USING (group_id, partition))
SELECT group_id, partition, last_commit, reset, CASE WHEN reset THEN last_end ELSE last_commit END AS resume_offset,
       CASE WHEN reset THEN 0 ELSE (SELECT count(*) FROM r WHERE r.partition = g.partition AND r."offset" >= g.last_commit) END AS pending,
       CASE WHEN reset THEN (SELECT count(*) FROM r WHERE r.partition = g.partition AND r."offset" >= coalesce(g.last_commit, 0)) ELSE 0 END AS skipped
FROM g"""


def topic_consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far each commit of a consumer group trails the newest offset, when it is made and just before the next."""
    return consumers.consumer_lag(read_table(spark, root, "consumer_offsets"), read_table(spark, root, "topic_records"))


def topic_resume_check(spark: SparkSession, root: str) -> DataFrame:
    """Where each consumer group would resume on each topic partition, and how many records it would read or skip."""
    return consumers.resume_points(read_table(spark, root, "consumer_offsets"), read_table(spark, root, "topic_records"))
