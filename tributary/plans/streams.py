"""Streaming jobs, each drained to completion over the tables of ``root``.

Each call keeps its checkpoint and outputs in a new folder under the session's
checkpoint root, unless ``folder`` is given: passing the folder of an earlier
run resumes that run from its checkpoint and saved state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import records
from tributary.session import run_folder
from tributary.sources.tables import stream_table
from tributary.operators.alerts import named_alert_step
from tributary.streaming import counters, keyed
from tributary.streaming import text as text_streams
from tributary.streaming import topic as topic_streams
from tributary.streaming.running import running_count_stream
from tributary.streaming.steps import keyed_steps_stream

#: Counters of person records: name and SQL condition.
PERSON_COUNTERS = {"total": "true", "adult": "age > 17", "young": "age <= 17"}
ORDER = records.RECORD_ORDER


def running_keyed_sum(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """For every record read from the topic stream, the running count of its class so far."""
    stream = topic_streams.topic_stream(spark, root)
    recs = records.person_records(stream, trim=True).withColumn(
        "class", F.when(F.col("age") > 17, "adult").otherwise("young"))
    return running_count_stream(spark, recs, ["class"], ORDER, ["partition", "offset", "class", "running_count"],
                                folder or run_folder(spark, "running_keyed_sum"))


def resumable_keyed_count(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """``running_keyed_sum`` as a restartable job: counts continue from the saved totals."""
    return running_keyed_sum(spark, root, folder or run_folder(spark, "resumable_keyed_count"))


def topic_source_decode(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Topic records as strings, each (partition, offset) once, resuming from committed progress."""
    stream = topic_streams.topic_stream(spark, root)
    return topic_streams.deduplicated_topic(spark, stream, folder or run_folder(spark, "topic_source"))


def topic_dedup_exactly_once(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The topic with redelivered records removed, written exactly once across restarts."""
    stream = topic_streams.topic_stream(spark, root)
    return topic_streams.deduplicated_topic(spark, stream, folder or run_folder(spark, "topic_dedup"))


def person_topic_relay(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Topic-to-topic relay of rendered person records, exactly once into the target."""
    stream = topic_streams.topic_stream(spark, root)
    return topic_streams.relay_persons(spark, stream, folder or run_folder(spark, "person_relay"))


def watermark_window_max(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Event-time tallest record per name per 10-second window, late records dropped."""
    stream = topic_streams.topic_stream(spark, root)
    return topic_streams.watermarked_window_max(spark, stream, folder or run_folder(spark, "watermark_max"))


def running_word_count(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """For every token of the text stream, its word's count so far."""
    lines = stream_table(spark, root, "text_lines")
    return text_streams.running_word_count(spark, lines, folder or run_folder(spark, "running_word_count"))


def windowed_word_count(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Token counts per word in 10-second tumbling windows of line time, from the text stream."""
    lines = stream_table(spark, root, "text_lines")
    return text_streams.windowed_word_count(spark, lines, folder or run_folder(spark, "windowed_word_count"))


def _keyed_person_stream(spark: SparkSession, root: str, step, schema: str, folder: str) -> DataFrame:
    recs = records.person_records(topic_streams.topic_stream(spark, root), trim=True)
    return keyed_steps_stream(spark, recs, "name", ORDER, step, schema, folder)


def keyed_state_udf_stream(spark: SparkSession, root: str, step=named_alert_step, folder: str | None = None) -> DataFrame:
    """A user step function over the state of each name on each topic partition, in offset order; state outlasts restarts."""
    recs = records.person_records(topic_streams.topic_stream(spark, root), trim=True)
    return keyed_steps_stream(spark, recs.select("partition", "offset", "name", "height"), ["partition", "name"], ["offset"], step,
                              keyed.ALERT_SCHEMA, folder or run_folder(spark, "keyed_state_udf_stream"))


def job_counters_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Total, adult and young person records after the stream has passed all of them on, labelled.

    ``tributary.streaming.counters.read_counters`` gives the same row for ``folder`` while the stream runs.
    """
    recs = records.classify(records.person_records(topic_streams.topic_stream(spark, root), trim=True))
    return counters.counted_stream(spark, recs, PERSON_COUNTERS, folder or run_folder(spark, "job_counters_stream"))


def sliding_time_max_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Tallest record per name in 10-second windows starting every 5 seconds, revised by every later record."""
    recs = records.person_records(topic_streams.topic_stream(spark, root), trim=True, deduplicate=False)
    return topic_streams.revised_window_max(spark, recs, "10 seconds", "5 seconds", folder or run_folder(spark, "sliding_time_stream"))


def tumbling_count_max_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Tallest of each full group of three records per name, from the topic read as a stream."""
    return _keyed_person_stream(spark, root, keyed.tumbling_count_step(3), keyed.COUNT_WINDOW_SCHEMA,
                                folder or run_folder(spark, "tumbling_count_stream"))


def sliding_count_max_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """At every second record per name, the tallest of the last five, from the topic read as a stream."""
    return _keyed_person_stream(spark, root, keyed.sliding_count_step(5, 2), keyed.SLIDING_WINDOW_SCHEMA,
                                folder or run_folder(spark, "sliding_count_stream"))


def keyed_state_alerts_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Height alerts per name with the previous height kept as stream state."""
    return _keyed_person_stream(spark, root, keyed.height_alert_step(), keyed.ALERT_SCHEMA,
                                folder or run_folder(spark, "alerts_stream"))
