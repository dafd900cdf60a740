"""Streaming jobs over a topic: decoding, redelivery removal, relays and windows.

The topic is read through :func:`topic_stream`: from a broker with the Kafka
source when servers are given, otherwise by following a folder of topic dump
files that have Kafka's columns (partition, offset, key, value, ts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.render import render_person
from tributary.operators import records
from tributary.operators.windows import KEEP, time_window_max
from tributary.sources.tables import stream_table
from tributary.streaming.runner import committed_batches, read_batches, run_until_drained, write_batch

TOPIC_COLUMNS = ["partition", "offset", "key", "value", "ts"]


def topic_stream(spark: SparkSession, root: str | None = None, table: str = "topic_records",
                 servers: str | None = None, topic: str | None = None, starting: str = "latest",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records as strings: partition, offset, key, value, ts.

    With ``servers`` the Kafka source is used; a new consumer (no checkpoint
    yet) starts at ``starting`` ("latest" by default) and later runs resume from
    the offsets kept in the checkpoint.  Without it the dump files of ``table``
    under ``root`` are followed, the checkpoint recording which were read.
    """
    if servers:
        raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
               .option("subscribe", topic).option("startingOffsets", starting).load())
        return raw.select("partition", "offset", F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"), F.col("timestamp").alias("ts"))
    return stream_table(spark, root, table, max_files_per_trigger).select(*TOPIC_COLUMNS)


def deduplicated_topic(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    """Drain ``stream`` with redelivered (partition, offset) copies removed, exactly once.

    The deduplication keys live in the stream's state store and the file sink
    commits each batch with the checkpoint, so stopping and restarting on the
    same ``folder`` never writes a record twice.
    """
    run_until_drained(records.dedup_topic(stream), folder)
    return spark.read.parquet(f"{folder}/data").select(*TOPIC_COLUMNS)


def relay_persons(spark: SparkSession, stream: DataFrame, folder: str, servers: str | None = None,
                  target_topic: str = "persons") -> DataFrame:
    """Parse person lines from ``stream`` and publish each good record's rendering once.

    Each micro-batch writes the rendered messages (no key) to
    ``folder/target/batch=N`` and unparsable lines to ``folder/quarantine``;
    a replayed batch overwrites its own folder, so the target holds each message
    exactly once across restarts.  With ``servers`` the messages also go to a
    broker topic, which Kafka delivers at least once.
    """
    parsed = records.parse_person_lines(stream, trim=False)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good = batch.where(F.col("error").isNull()).select(
            F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
            F.lit(None).cast("string").alias("key"),
            render_person(F.col("name"), F.col("age"), F.col("height"), F.col("gender")).alias("value"))
        write_batch(good, f"{folder}/target", batch_id)
        write_batch(batch.where(F.col("error").isNotNull()), f"{folder}/quarantine", batch_id)
        if servers:
            (good.select("key", "value").write.format("kafka")
             .option("kafka.bootstrap.servers", servers).option("topic", target_topic).save())
        batch.unpersist()

    run_until_drained(parsed, folder, handler=step)
    return read_batches(spark, f"{folder}/target", "source_partition int, source_offset bigint, key string, value string") \
        .select("source_partition", "source_offset", "value")


def watermarked_window_max(spark: SparkSession, stream: DataFrame, folder: str, size: str = "10 seconds",
                           delay: str = "1 minute") -> DataFrame:
    """Tallest record per name per event-time window, windows emitted once the watermark closes them.

    Records later than ``delay`` behind the newest event time are dropped.
    Redelivered copies are removed within the watermark, keeping state bounded.
    """
    deduped = stream.withWatermark("ts", delay).dropDuplicatesWithinWatermark(["partition", "offset"])
    recs = records.person_records(deduped, trim=True, deduplicate=False)
    best = F.max_by(F.struct(*KEEP), F.struct("height", "ts", "partition", "offset"))
    agg = recs.groupBy("name", F.window("ts", size).alias("w")).agg(best.alias("r"))
    out = agg.select("name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     *[F.col(f"r.{c}").alias(c) for c in KEEP])
    run_until_drained(out, folder, output_mode="append")
    return spark.read.parquet(f"{folder}/data")


def revised_window_max(spark: SparkSession, recs: DataFrame, size: str, slide: str, folder: str) -> DataFrame:
    """Tallest record per name and event-time window, kept up to date however late records come.

    Every micro-batch appends the windows that it changed to ``folder``; the latest row of a window is its result.  Copies of a
    record change nothing, so they need no removal.  Without a watermark, state grows with the number of windows.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("revision", F.lit(batch_id)), f"{folder}/revisions", batch_id)

    run_until_drained(time_window_max(recs, "name", size, slide), folder, handler=handle, output_mode="update")
    columns = ["window_end", *KEEP]
    rows = read_batches(spark, f"{folder}/revisions", "name string, window_start timestamp, window_end timestamp, partition int, "
                        "offset bigint, age int, height int, gender string, revision int")
    if len(committed_batches(spark, f"{folder}/revisions")) < 2:
        # A micro-batch holds each of its windows once, so a single one has nothing to replace.
        return rows.drop("revision")
    latest = rows.groupBy("name", "window_start").agg(F.max_by(F.struct(*columns), "revision").alias("last"))
    return latest.select("name", "window_start", "last.*")
