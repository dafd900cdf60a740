"""Stream jobs stopped and restarted on the same folder continue without loss or repeats."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tributary.plans import person_sql as q
from tributary.plans import residents
from tributary.sources.tables import read_table
from tributary.streaming import logs, text as text_streams
from tributary.streaming.running import running_count_stream
from tributary.operators import records
from tests.oracle import assert_same, rows_of


def _split_table(spark, root, name, folder, parts, order):
    """Write ``name`` as ``parts`` files in ``folder``, cut by ``order`` into consecutive ranges."""
    df = read_table(spark, root, name)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/{name}-{i:03d}.parquet"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_running_count_resumes_after_restart(spark, small, tmp_path):
    staged = tmp_path / "topic"
    staged.mkdir()
    _split_table(spark, small, "topic_records", str(tmp_path / "parts"), 3, ["ts", "partition", "offset"])
    import shutil
    parts = sorted((tmp_path / "parts").iterdir())
    work = str(tmp_path / "work")

    def run():
        stream = spark.readStream.schema(read_table(spark, small, "topic_records").schema).option(
            "maxFilesPerTrigger", "1").parquet(str(staged) + "/*")
        recs = records.person_records(stream.select("partition", "offset", "key", "value", "ts"), trim=True)
        recs = recs.withColumn("class", F.when(F.col("age") > 17, "adult").otherwise("young"))
        return running_count_stream(spark, recs, ["class"], records.RECORD_ORDER,
                                    ["partition", "offset", "class", "running_count"], work)

    shutil.copytree(parts[0], staged / parts[0].name)
    first = rows_of(run())
    for p in parts[1:]:
        shutil.copytree(p, staged / p.name)
    final = run()
    assert sum(rows_of(final).values()) > sum(first.values())
    assert_same(final, small, q.RUNNING_CLASS_COUNT_SQL)


def test_log_source_stops_after_idle_polls(spark, odd, tmp_path):
    lines = spark.readStream.schema(read_table(spark, odd, "log_lines").schema).option(
        "pathGlobFilter", "log_lines*.parquet").parquet(odd)
    got = logs.log_source(spark, lines, str(tmp_path / "logs"), idle_polls=2, poll_seconds=0.5)
    want = residents.source_log(spark, odd).where(F.col("error").isNull())
    assert rows_of(got) == rows_of(want)


def test_windowed_word_count_over_several_batches(spark, small, tmp_path):
    _split_table(spark, small, "text_lines", str(tmp_path / "parts"), 4, ["ts", "line_id"])
    stream = spark.readStream.schema(read_table(spark, small, "text_lines").schema).option(
        "maxFilesPerTrigger", "1").parquet(str(tmp_path / "parts") + "/*")
    from tributary.plans import text
    got = text_streams.windowed_word_count(spark, stream, str(tmp_path / "w"))
    assert_same(got, small, text.WINDOWED_WORD_COUNTS_SQL)


def test_keyed_step_function_stream_resumes_state(spark, small, tmp_path):
    import shutil

    from tributary.operators import alerts
    from tributary.streaming.steps import keyed_steps_stream

    _split_table(spark, small, "topic_records", str(tmp_path / "parts"), 3, ["ts", "partition", "offset"])
    parts = sorted((tmp_path / "parts").iterdir())
    staged = tmp_path / "topic"
    staged.mkdir()
    work = str(tmp_path / "work")
    schema = "partition int, offset bigint, name string, height int, alert string"

    def run():
        stream = spark.readStream.schema(read_table(spark, small, "topic_records").schema).option(
            "maxFilesPerTrigger", "1").parquet(str(staged) + "/*")
        recs = records.person_records(stream, trim=True).select("partition", "offset", "name", "height", "ts")
        return keyed_steps_stream(spark, recs, "name", ["ts", "partition", "offset"], alerts.named_alert_step, schema, work)

    shutil.copytree(parts[0], staged / parts[0].name)
    run()
    for p in parts[1:]:
        shutil.copytree(p, staged / p.name)
    assert_same(run(), small, q.NAMED_HEIGHT_ALERTS_SQL)


@pytest.mark.parametrize("case", ["tumbling", "sliding", "alerts"])
def test_keyed_stream_forms_match_batch_sql(spark, small, tmp_path, case):
    import shutil

    from tributary.streaming import keyed
    from tributary.streaming.steps import keyed_steps_stream

    step, schema, sql = {
        "tumbling": (keyed.tumbling_count_step(3), keyed.COUNT_WINDOW_SCHEMA, q.TALLEST_PER_TUMBLING_COUNT_WINDOW_SQL),
        "sliding": (keyed.sliding_count_step(5, 2), keyed.SLIDING_WINDOW_SCHEMA, q.TALLEST_PER_SLIDING_COUNT_WINDOW_SQL),
        "alerts": (keyed.height_alert_step(), keyed.ALERT_SCHEMA, q.HEIGHT_ALERTS_SQL),
    }[case]
    _split_table(spark, small, "topic_records", str(tmp_path / "parts"), 2, ["ts", "partition", "offset"])
    parts = sorted((tmp_path / "parts").iterdir())
    staged = tmp_path / "topic"
    staged.mkdir()
    work = str(tmp_path / "work")

    def run():
        stream = spark.readStream.schema(read_table(spark, small, "topic_records").schema).option(
            "maxFilesPerTrigger", "1").parquet(str(staged) + "/*")
        recs = records.person_records(stream, trim=True)
        return keyed_steps_stream(spark, recs, "name", ["ts", "partition", "offset"], step, schema, work)

    shutil.copytree(parts[0], staged / parts[0].name)
    run()
    shutil.copytree(parts[1], staged / parts[1].name)
    assert_same(run(), small, sql)
