"""Jobs over the person lines of a topic dump (table ``topic_records``).

Every job reads ``topic_records`` from ``root``, parses the person lines once
(:func:`tributary.operators.records.parse_person_lines`) and works on the good
records; unparsable lines stay in the quarantine of ``parse_records``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tributary.functions.render import render_person
from tributary.operators import alerts, records, windows
from tributary.operators.ordered import running_count
from tributary.session import run_folder
from tributary.sources import sinks
from tributary.sources.tables import read_table

ORDER = records.RECORD_ORDER
PERSON = ["partition", "offset", "name", "age", "height", "gender"]


def _topic(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_records")


def _persons(spark: SparkSession, root: str, trim: bool) -> DataFrame:
    return records.person_records(_topic(spark, root), trim=trim)


def parse_records(spark: SparkSession, root: str, trim: bool = True) -> DataFrame:
    """Every distinct non-empty line, typed, with an ``error`` code on the quarantined ones."""
    return records.parse_person_lines(_topic(spark, root), trim=trim)


def classify_rows(spark: SparkSession, root: str) -> DataFrame:
    """Label every record adult/young and pass/Intercept by age."""
    return records.classify(_persons(spark, root, True))


def connect_comap(spark: SparkSession, root: str) -> DataFrame:
    """Adult branch as (name, gender) merged with the young branch as (name, gender, height)."""
    tagged = records.tag_branches(_persons(spark, root, False))
    return records.connect_map(records.select_branch(tagged, "Adult"), records.select_branch(tagged, "young"))


def distinct_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The first record of each name in record order."""
    return records.first_by_key(_persons(spark, root, True), "name", ORDER,
                                ["partition", "offset", "age", "height", "gender"])


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (name, age, height, gender) tuples."""
    return _persons(spark, root, True).select("name", "age", "height", "gender").distinct()


def filter_rows(spark: SparkSession, root: str) -> DataFrame:
    """Records of persons under 18."""
    return _persons(spark, root, True).where(F.col("age") < 18).select(*PERSON)


def first_n(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Any ``n`` records: the first ``n`` by (partition, offset), a bounded top-k."""
    return _persons(spark, root, True).select(*PERSON).orderBy("partition", "offset").limit(n)


def group_combine_count(spark: SparkSession, root: str) -> DataFrame:
    """Final record counts per (name, gender); partial counts are combined map-side."""
    return _persons(spark, root, True).groupBy("name", "gender").agg(F.count(F.lit(1)).alias("count"))


def group_max(spark: SparkSession, root: str) -> DataFrame:
    """Greatest height per age, from untrimmed lines."""
    return _persons(spark, root, False).groupBy("age").agg(F.max("height").alias("max_height"))


def group_min_by(spark: SparkSession, root: str) -> DataFrame:
    """Per gender, the record least by age, then height, then record order."""
    recs = _persons(spark, root, True)
    best = F.min_by(F.struct("partition", "offset", "name", "age", "height"),
                    F.struct("age", "height", *ORDER))
    return recs.groupBy("gender").agg(best.alias("r")).select(
        "gender", "r.partition", "r.offset", "r.name", "r.age", "r.height")


def group_multi_agg(spark: SparkSession, root: str) -> DataFrame:
    """Per gender, the sum of ages and the least height, in one pass."""
    return _persons(spark, root, True).groupBy("gender").agg(
        F.sum(F.col("age").cast("bigint")).alias("sum_age"), F.min("height").alias("min_height"))


def group_reduce_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sum of heights and record count per (name, gender)."""
    return _persons(spark, root, True).groupBy("name", "gender").agg(
        F.sum(F.col("height").cast("bigint")).alias("total_height"), F.count(F.lit(1)).alias("records"))


def job_counters(spark: SparkSession, root: str) -> DataFrame:
    """Total, adult and young counts, gathered as job metrics while the records pass through."""
    recs = _persons(spark, root, True)
    obs = Observation("person_counters")
    passed = recs.observe(
        obs,
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("age") > 17).alias("adult"),
        F.count_if(F.col("age") <= 17).alias("young"),
    )
    passed.write.format("noop").mode("overwrite").save()
    m = obs.get
    return spark.createDataFrame([(m["total"], m["adult"], m["young"])], "total bigint, adult bigint, young bigint")


def keyed_state_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Height alerts per name: out of range, or a jump from a positive previous height."""
    return alerts.height_alerts(_persons(spark, root, True), order=ORDER, bounds_from=_topic(spark, root))


def optional_state_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Height alerts per name with a first-record case and the name in the message."""
    return alerts.height_alerts_named(_persons(spark, root, True), order=ORDER, bounds_from=_topic(spark, root))


def project_map(spark: SparkSession, root: str) -> DataFrame:
    """age + height per record, as 32-bit integer arithmetic gives it."""
    recs = _persons(spark, root, True)
    return recs.select("partition", "offset", "name",
                       records.wrap_int32(F.col("age").cast("bigint") + F.col("height")).alias("total"))


def render_records(spark: SparkSession, root: str) -> DataFrame:
    """The ``Person(name,age,height,gender)`` text of every record."""
    return records.with_rendering(_persons(spark, root, False)).select("partition", "offset", "text")


def side_output(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Route records to ``main`` or the side output ``younger`` and write each route on its own."""
    routed = records.route_side_output(_persons(spark, root, False)).select(
        "partition", "offset", "name", "age", "route")
    target = out or run_folder(spark, "side_output")
    routed.write.mode("overwrite").partitionBy("route").parquet(target)
    return spark.read.parquet(target).select("partition", "offset", "name", "age", "route")


def sink_console(spark: SparkSession, root: str, label: str = "adult->") -> DataFrame:
    """Print every record, labelled, from the tasks that hold them; return the printed lines."""
    recs = _persons(spark, root, True)
    lines = recs.select("partition", "offset",
                        F.concat(F.lit(label), render_person(F.col("name"), F.col("age"),
                                                             F.col("height"), F.col("gender"))).alias("line"))
    sinks.print_lines(lines, "line")
    return lines


def latest_minors(spark: SparkSession, root: str) -> DataFrame:
    """(hash, field, value) rows: the last rendered record of each person under 18."""
    recs = _persons(spark, root, False).where(F.col("age") < 18)
    last = records.last_by_key(recs, "name", ORDER, ["age", "height", "gender"])
    return last.select(F.lit("persons").alias("hash"), F.col("name").alias("field"),
                       render_person(F.col("name"), F.col("age"), F.col("height"), F.col("gender")).alias("value"))


def sink_hash_upsert(spark: SparkSession, root: str, store: str | None = None, out: str | None = None) -> DataFrame:
    """Upsert the latest record of each minor into hash ``persons`` of a keyed store."""
    target = out or run_folder(spark, "hash_store")
    return sinks.upsert_hash(spark, latest_minors(spark, root), store, target)


def kv_get_set(spark: SparkSession, root: str) -> DataFrame:
    """Bulk read of hash ``persons`` for every (trimmed) resident name; missing gives null."""
    store = sink_hash_upsert(spark, root)
    probes = read_table(spark, root, "residents").select(F.trim("name").alias("name")).distinct()
    return sinks.hash_get(store, "persons", probes, "name").select("name", "value")


def tumbling_time_max(spark: SparkSession, root: str) -> DataFrame:
    """Tallest record per name in each 10-second window."""
    return windows.time_window_max(_persons(spark, root, True), "name", "10 seconds", order=ORDER)


def sliding_time_max(spark: SparkSession, root: str) -> DataFrame:
    """Tallest record per name in 10-second windows starting every 5 seconds."""
    return windows.time_window_max(_persons(spark, root, True), "name", "10 seconds", "5 seconds", order=ORDER)


def tumbling_count_max(spark: SparkSession, root: str) -> DataFrame:
    """Tallest of each full group of three records per name."""
    return windows.count_window_max(_persons(spark, root, True), "name", 3, ORDER, bounds_from=_topic(spark, root))


def sliding_count_max(spark: SparkSession, root: str) -> DataFrame:
    """At every second record per name, the tallest of the last five."""
    return windows.sliding_count_window_max(_persons(spark, root, True), "name", 5, 2, ORDER,
                                            bounds_from=_topic(spark, root))


def sorted_group_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Per (name, gender) sorted by height then age, records equal to their predecessor dropped.

    Dropping a record equal to the one before it in a sorted group leaves each
    distinct tuple once, so this is a distinct with map-side combining rather
    than a per-group sort.
    """
    return _persons(spark, root, True).select("name", "gender", "height", "age").distinct()


def split_select(spark: SparkSession, root: str) -> DataFrame:
    """The Adult branch of the split, as (partition, offset, name, gender)."""
    tagged = records.tag_branches(_persons(spark, root, False))
    return records.select_branch(tagged, "Adult").select("partition", "offset", "name", "gender")


def _adult_predicate(age: pd.Series) -> pd.Series:
    return age > 17


def udf_filter(spark: SparkSession, root: str, predicate=_adult_predicate, columns=("age",)) -> DataFrame:
    """Records kept by a user predicate (vectorised over Arrow batches), labelled ``adult=>``."""
    recs = _persons(spark, root, False).select(*PERSON)
    kept = records.user_predicate_filter(recs, predicate, list(columns))
    return kept.withColumn("label", F.lit("adult=>"))


def union_all(spark: SparkSession, root: str) -> DataFrame:
    """Union of the young and Adult branches, duplicates kept."""
    recs = _persons(spark, root, False)
    young = recs.where(F.col("age") < 18).withColumn("branch", F.lit("young"))
    adult = recs.where(F.col("age") >= 18).withColumn("branch", F.lit("Adult"))
    return young.unionByName(adult).select("partition", "offset", "branch", "name", "age", "height", "gender")


def running_keyed_sum_batch(spark: SparkSession, root: str) -> DataFrame:
    """Running count per class (adult/young) in record order, over the whole table at once."""
    recs = _persons(spark, root, True).withColumn(
        "class", F.when(F.col("age") > 17, "adult").otherwise("young"))
    return running_count(recs, ["class"], ORDER, out="running_count", bounds_from=_topic(spark, root)).select(
        "partition", "offset", "class", "running_count")


def sink_table_append(spark: SparkSession, root: str, url: str | None = None, table: str = "person") -> DataFrame:
    """Append every record, by position, to relational table ``person``; return the appended rows.

    Without ``url`` an embedded Derby database is created in a new folder
    under the checkpoint root.
    """
    rows = _persons(spark, root, False).select("name", "age", "height", "gender")
    props = {}
    if url is None:
        url = sinks.derby_url(run_folder(spark, "person_db"))
        props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
        sinks.derby_create_table(spark, url, f"CREATE TABLE {table} (name CLOB, age INT, height INT, gender CLOB)")
    sinks.jdbc_append(rows, url, table, props)
    return spark.read.jdbc(url, table, properties=props).select(
        F.col("NAME").alias("name"), F.col("AGE").alias("age"), F.col("HEIGHT").alias("height"),
        F.col("GENDER").alias("gender"))
