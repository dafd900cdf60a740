import pytest

from tributary.plans import person_sql as q
from tributary.plans import persons, topic
from tests.oracle import assert_same, rows_of

CASES = [
    (persons.parse_records, q.PARSED_PERSON_LINES_SQL),
    (persons.classify_rows, q.CLASSIFIED_PERSONS_SQL),
    (persons.connect_comap, q.CONNECTED_BRANCHES_SQL),
    (persons.distinct_by_key, q.FIRST_RECORD_PER_NAME_SQL),
    (persons.distinct_rows, q.DISTINCT_PERSONS_SQL),
    (persons.filter_rows, q.MINOR_RECORDS_SQL),
    (persons.group_combine_count, q.COUNT_PER_NAME_GENDER_SQL),
    (persons.group_max, q.MAX_HEIGHT_PER_AGE_SQL),
    (persons.group_min_by, q.LEAST_RECORD_PER_GENDER_SQL),
    (persons.group_multi_agg, q.AGE_SUM_MIN_HEIGHT_PER_GENDER_SQL),
    (persons.group_reduce_sum, q.HEIGHT_SUM_PER_NAME_GENDER_SQL),
    (persons.job_counters, q.PERSON_COUNTERS_SQL),
    (persons.keyed_state_alerts, q.HEIGHT_ALERTS_SQL),
    (persons.optional_state_alerts, q.NAMED_HEIGHT_ALERTS_SQL),
    (persons.project_map, q.AGE_PLUS_HEIGHT_SQL),
    (persons.render_records, q.RENDERED_PERSONS_SQL),
    (persons.side_output, q.ROUTED_PERSONS_SQL),
    (persons.sink_console, q.CONSOLE_LINES_SQL),
    (persons.sink_hash_upsert, q.LATEST_MINOR_PER_NAME_SQL),
    (persons.kv_get_set, q.HASH_LOOKUP_SQL),
    (persons.tumbling_time_max, q.TALLEST_PER_TUMBLING_TIME_WINDOW_SQL),
    (persons.sliding_time_max, q.TALLEST_PER_SLIDING_TIME_WINDOW_SQL),
    (persons.tumbling_count_max, q.TALLEST_PER_TUMBLING_COUNT_WINDOW_SQL),
    (persons.sliding_count_max, q.TALLEST_PER_SLIDING_COUNT_WINDOW_SQL),
    (persons.sorted_group_dedup, q.DISTINCT_SORTED_GROUP_SQL),
    (persons.split_select, q.ADULT_BRANCH_SQL),
    (persons.udf_filter, q.ADULTS_LABELLED_SQL),
    (persons.union_all, q.BRANCH_UNION_SQL),
    (persons.running_keyed_sum_batch, q.RUNNING_CLASS_COUNT_SQL),
    (persons.sink_table_append, q.APPENDED_PERSON_ROWS_SQL),
    (topic.topic_offset_ranges, q.TOPIC_OFFSET_RANGES_SQL),
    (topic.late_record_audit, q.LATE_RECORDS_SQL),
    (topic.map_partitions, q.ALL_TOPIC_RECORDS_SQL),
    (topic.rebalance, q.ALL_TOPIC_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_first_n_is_n_true_records(spark, small):
    got = persons.first_n(spark, small, 10)
    rows = rows_of(got)
    assert sum(rows.values()) == 10
    every = rows_of(persons._persons(spark, small, True).select(*persons.PERSON))
    assert all(every[r] >= 1 for r in rows)


def test_rebalance_sizes_differ_by_at_most_one(spark, small):
    from pyspark.sql import functions as F
    df = topic.rebalance(spark, small, 7)
    sizes = [r[1] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 1


def test_approx_distinct_names_within_two_percent(spark, small):
    from tests.oracle import sql_rows
    exact = dict(sql_rows(small, f"SELECT CAST(ts AS DATE) d, count(DISTINCT name) FROM ({q.PERSONS_TRIMMED_SQL}) GROUP BY d").keys())
    est = {r["day"]: r["est_names"] for r in topic.approx_distinct_names(spark, small).collect()}
    assert est.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.02 * n


@pytest.mark.parametrize("which", ["small", "odd"])
def test_key_audit(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(topic.topic_key_audit(spark, root), root, q.KEY_AUDIT_SQL)
