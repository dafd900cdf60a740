"""Physical plans: broadcast sides, pruned scans and no Python in built-in operators."""

from tributary.plans import persons, residents


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hinted_joins_broadcast_the_dictionary(spark, small):
    tiny = _plan(residents.join_with_tiny(spark, small))
    huge = _plan(residents.join_with_huge(spark, small))
    assert "BroadcastHashJoin" in tiny and "BuildRight" in tiny
    assert "BroadcastHashJoin" in huge and "BuildLeft" in huge
    assert "BroadcastHashJoin" in _plan(residents.broadcast_lookup(spark, small))


def test_builtin_jobs_have_no_python_stage(spark, small):
    for job in (persons.keyed_state_alerts, persons.tumbling_time_max, persons.group_reduce_sum,
                persons.sliding_count_max, residents.bitmap_contains):
        plan = _plan(job(spark, small))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_scan_reads_only_needed_columns(spark, small):
    df = persons.group_max(spark, small)
    formatted = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    schemas = [line for line in formatted.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("key" not in s for s in schemas)


def test_height_alerts_join_records_only_with_carried_totals(spark, small):
    for job in (persons.keyed_state_alerts, persons.optional_state_alerts):
        assert _plan(job(spark, small)).count("LeftOuter") == 1, job.__name__
