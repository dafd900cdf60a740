"""Progress of consumer groups on a topic: how far they lag, and where they would resume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators.records import dedup_topic

#: Offsets that are counted together.
OFFSET_BLOCK = 1 << 16


def _partition_ends(records: DataFrame) -> DataFrame:
    return records.groupBy("partition").agg(F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("last_end"))


def ends_at(records: DataFrame, moments: DataFrame) -> DataFrame:
    """``moments`` (``partition``, ``at``, others) with ``end_offset``: the partition's smallest offset later than ``at``.

    Null if nothing comes later.  Offsets are reduced to their minimum per microsecond.  Each minute of a partition is then sorted by itself,
    and the minima of later minutes are carried over a table with one row a minute.
    """
    minute = lambda at: F.floor(F.unix_micros(at) / 60_000_000)
    least = records.groupBy("partition", F.col("ts").alias("at")).agg(F.min("offset").alias("_offset"))
    least = least.withColumn("_minute", minute(F.col("at")))
    rows = moments.withColumn("_asks", F.lit(True)).withColumn("_minute", minute(F.col("at"))).unionByName(least, allowMissingColumns=True)
    later = Window.partitionBy("partition", "_minute").orderBy(-F.unix_micros("at")).rangeBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("_later", F.min("_offset").over(later)).where("_asks").drop("_asks", "_offset")
    after = Window.partitionBy("partition").orderBy(F.desc("_minute")).rowsBetween(Window.unboundedPreceding, -1)
    # Minutes in which only a moment lies take part too, so that each finds the minima after it.
    minutes = rows.groupBy("partition", "_minute").agg(F.min("_offset").alias("_least"))
    carried = minutes.withColumn("_carried", F.min("_least").over(after)).drop("_least")
    return within.join(carried, ["partition", "_minute"]).withColumn("end_offset", F.least("_later", "_carried")).drop("_later", "_carried", "_minute")


def consumer_lag(commits: DataFrame, topic: DataFrame) -> DataFrame:
    """Each commit with the partition's end at its time, its ``lag``, and ``peak_lag`` just before the group's next commit.

    The end at a time is the smallest offset of a later record, or one past the greatest offset.  Partitions without records
    give nulls; negative lags stay.
    """
    records = topic.select("partition", "offset", "ts")
    following = Window.partitionBy("group_id", "partition").orderBy("committed_at", "commit_id")
    columns = ["commit_id", "group_id", "partition", "committed_at", "committed_offset"]
    timed = commits.select(*columns).withColumn("_next", F.lead("committed_at").over(following))
    moments = timed.select("partition", "commit_id", F.posexplode(F.array("committed_at", "_next")).alias("_which", "at")).where("at IS NOT NULL")
    found = ends_at(records, moments).groupBy("commit_id").agg(
        F.max(F.when(F.col("_which") == 0, F.col("end_offset"))).alias("_now"), F.max(F.when(F.col("_which") == 1, F.col("end_offset"))).alias("_then"))
    ends = _partition_ends(records)
    joined = timed.join(found, "commit_id", "left").join(ends, "partition", "left")
    end = F.coalesce("_now", "last_end")
    return joined.select(*columns, end.alias("end_offset"), (end - F.col("committed_offset")).alias("lag"),
                         (F.coalesce("_then", "last_end") - F.col("committed_offset")).alias("peak_lag"))


def resume_points(commits: DataFrame, topic: DataFrame) -> DataFrame:
    """Where each consumer group resumes on each topic partition, with the records that await it and those it would skip.

    A group resumes at its latest commit if that lies within the partition's offsets.  Otherwise, and without a commit, it
    is reset to the end and skips what it has not read.  The number of records from an offset on is taken from counts per
    block of offsets, and only the block that the offset lies in is counted record by record.
    """
    records = dedup_topic(topic.select("partition", "offset"))
    blocks = records.groupBy("partition", F.floor(F.col("offset") / OFFSET_BLOCK).alias("block")).agg(
        F.count(F.lit(1)).alias("n"), F.min("offset").alias("low"), F.max("offset").alias("high"))
    partitions = blocks.groupBy("partition").agg(
        F.min("low").alias("first_offset"), (F.max("high") + 1).alias("last_end"), F.sum("n").alias("records"))
    latest = commits.groupBy("group_id", "partition").agg(F.max_by("committed_offset", F.struct("committed_at", "commit_id")).alias("last_commit"))
    # A topic has few partitions, so their numbers can stand in the query.
    numbers = [r.partition for r in partitions.select("partition").collect()]
    pairs = commits.select("group_id").distinct().withColumn("partition", F.explode(F.lit(numbers).cast("array<int>")))
    asked = pairs.join(latest, ["group_id", "partition"], "left").join(partitions, "partition")
    block = F.floor(F.col("last_commit") / OFFSET_BLOCK)
    offsets = asked.where("last_commit IS NOT NULL").select("partition", "last_commit", block.alias("block")).distinct()
    inside = records.withColumn("block", F.floor(F.col("offset") / OFFSET_BLOCK)).join(F.broadcast(offsets), ["partition", "block"]).where(
        "offset >= last_commit").groupBy("partition", "last_commit").agg(F.count(F.lit(1)).alias("n"))
    beyond = offsets.withColumnRenamed("block", "from").join(blocks, "partition").where(F.col("block") > F.col("from")).select("partition", "last_commit", "n")
    counted = inside.unionByName(beyond).groupBy("partition", "last_commit").agg(F.sum("n").alias("unread"))
    reset = ~F.coalesce(F.col("last_commit").between(F.col("first_offset"), F.col("last_end")), F.lit(False))
    unread = F.when(F.col("last_commit").isNull(), F.col("records")).otherwise(F.coalesce("unread", F.lit(0)))
    return asked.join(counted, ["partition", "last_commit"], "left").select(
        "group_id", "partition", "last_commit", reset.alias("reset"), F.when(reset, F.col("last_end")).otherwise(F.col("last_commit")).alias("resume_offset"),
        F.when(reset, 0).otherwise(unread).cast("bigint").alias("pending"), F.when(reset, unread).otherwise(0).cast("bigint").alias("skipped"))
