"""Inputs that only large or foreign tables have: folders of part files, very long words, odd payloads, shuffled rows."""

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tributary.operators import ordered
from tributary.operators.ordered import default_buckets
from tributary.operators.partitions import rebalance
from tributary.plans import person_sql, persons, streams
from tributary.sources.tables import read_table


def test_streams_read_tables_stored_as_folders(spark, small, tmp_path):
    read_table(spark, small, "topic_records").repartition(5).write.parquet(str(tmp_path / "topic_records.parquet"))
    rows = lambda root: sorted(map(repr, streams.topic_dedup_exactly_once(spark, root).collect()))
    found = rows(str(tmp_path))
    assert found and found == rows(small)


def test_rebalance_keeps_rows_that_come_out_of_a_shuffle(spark):
    rows = spark.range(40_000).withColumn("k", F.col("id") % 10)
    for df in (rows.repartition("id"), rows.groupBy("id").agg(F.max("k").alias("k"))):
        sizes = [r.n for r in rebalance(df, 7).groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
        assert sum(sizes) == 40_000 and len(sizes) == 7 and max(sizes) - min(sizes) <= 1


def test_ranges_follow_the_size_of_the_input(spark):
    assert default_buckets(spark.range(10)) == 1
    assert default_buckets(spark.range(100_000_000)) > default_buckets(spark.range(20_000_000)) > 1


def test_time_windows_of_large_tables_use_parts_of_bounded_size(spark, small, monkeypatch):
    monkeypatch.setattr(ordered, "TASK_BYTES", os.path.getsize(f"{small}/topic_records.parquet") // 30)
    got = persons.sliding_time_max(spark, small)
    assert got.rdd.getNumPartitions() > 29
    assert_same(got, small, person_sql.TALLEST_PER_SLIDING_TIME_WINDOW_SQL)
