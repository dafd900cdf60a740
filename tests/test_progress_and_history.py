"""Consumer progress, log sessions, row history and stream forms against SQL over the same tables."""

import datetime as dt

import pytest

from tributary.operators.consumers import consumer_lag, resume_points
from tributary.operators.sessions import STRETCH, activity_sessions
from tributary.plans import  residents, streams, text
from tests.oracle import assert_same


def test_sessions_join_across_days_at_exactly_the_gap(spark):
    times = [0, 1800, STRETCH - 900, STRETCH + 900, STRETCH + 2701, 5 * STRETCH, 5 * STRETCH, -1800]
    events = spark.createDataFrame([(7, t) for t in times] + [(8, 3)], "id int, time int")
    found = sorted(tuple(r) for r in activity_sessions(events, ["id"], "time").collect())
    assert found == [(7, -1800, 1800, 3), (7, STRETCH - 900, STRETCH + 900, 2), (7, STRETCH + 2701, STRETCH + 2701, 1),
                     (7, 5 * STRETCH, 5 * STRETCH, 2), (8, 3, 3, 1)]


def test_lag_and_resume_without_records_or_commits(spark):
    at = dt.datetime(2026, 3, 2)
    later = at + dt.timedelta(hours=3)
    commits = spark.createDataFrame([(1, "g", 0, 5, at), (2, "g", 9, 5, at), (3, "h", 0, 99, at)],
                                    "commit_id bigint, group_id string, partition int, committed_offset bigint, committed_at timestamp")
    records = spark.createDataFrame([(0, 3, at), (0, 7, later), (0, 8, later), (0, 200_000, later), (1, 4, at)], "partition int, offset bigint, ts timestamp")
    lag = {r.commit_id: (r.end_offset, r.lag, r.peak_lag) for r in consumer_lag(commits, records).collect()}
    assert lag == {1: (7, 2, 199_996), 2: (None, None, None), 3: (7, -92, 199_902)}
    resumed = sorted(tuple(r)[:2] + tuple(r)[3:] for r in resume_points(commits, records).collect())
    assert resumed == [("g", 0, False, 5, 3, 0), ("g", 1, True, 5, 0, 1), ("h", 0, False, 99, 1, 0), ("h", 1, True, 5, 0, 1)]
    assert resume_points(commits, records.limit(0)).count() == 0


def test_user_function_gets_both_groups_whole(spark, small):
    def sizes(code, residents_of, entries):
        yield entries.iloc[:0].assign(residents=0)[["code", "residents"]]
        yield type(entries)({"code": [code], "residents": [sum(map(len, residents_of)) * 1000 + len(entries)]})

    found = residents.cogroup_udf(spark, small, sizes, None, "code int, residents bigint")
    assert_same(found, small, """
        SELECT coalesce(a.code, b.code), coalesce(a.n, 0) * 1000 + coalesce(b.n, 0)
        FROM (SELECT gender_code AS code, count(*) AS n FROM residents WHERE gender_code IS NOT NULL GROUP BY 1) a
        FULL JOIN (SELECT code, count(*) AS n FROM gender_codes GROUP BY 1) b ON a.code = b.code""")


def test_sliding_windows_are_merged_only_after_a_second_micro_batch(spark, tmp_path):
    def arrive(part, rows):
        columns = "partition int, offset bigint, key string, value string, ts timestamp"
        spark.createDataFrame([(0, k, None, value, dt.datetime(2026, 3, 2, 0, 0, second)) for k, value, second in rows], columns).coalesce(1) \
            .write.parquet(f"{tmp_path}/topic_records{part}.parquet")

    def run():
        return streams.sliding_time_max_stream(spark, str(tmp_path), str(tmp_path / "work"))

    def tallest(found):
        return {(r.name, r.window_start.second): (r.window_end.second, r.offset, r.height) for r in found.collect()}

    arrive("", [(1, "ann,30,170,f", 12), (1, "ann,30,170,f", 12), (2, "ann,30,165,f", 16), (3, "bob,40,180,m", 12), (4, "bob,40", 13)])
    first = run()
    assert "Exchange" not in first._jdf.queryExecution().executedPlan().toString()
    assert first.count() == 5
    assert tallest(first) == {("ann", 5): (15, 1, 170), ("ann", 10): (20, 1, 170), ("ann", 15): (25, 2, 165),
                              ("bob", 5): (15, 3, 180), ("bob", 10): (20, 3, 180)}
    arrive("_late", [(5, "ann,30,175,f", 17), (6, "bob,40,170,m", 12)])
    second = run()
    assert second.count() == 5
    assert tallest(second) == tallest(first) | {("ann", 10): (20, 5, 175), ("ann", 15): (25, 5, 175)}
