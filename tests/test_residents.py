import pytest

from tributary.plans import residents as r
from tests.oracle import assert_same, rows_of, sql_rows

CASES = [
    (r.broadcast_lookup, r.DECODED_RESIDENTS_SQL),
    (r.broadcast_state_lookup, r.AS_OF_DECODED_RESIDENTS_SQL),
    (r.join_with_tiny, r.RESIDENT_CODE_PAIRS_SQL),
    (r.join_with_huge, r.CODE_RESIDENT_PAIRS_SQL),
    (r.cogroup, r.FIRST_RESIDENT_PER_CODE_SQL),
    (r.divert_rows, r.DIVERTED_RESIDENTS_SQL),
    (r.bitmap_build, r.RESIDENT_ID_BITMAP_SQL),
    (r.bitmap_contains, r.LOG_IDS_IN_RESIDENTS_SQL),
    (r.source_log, r.PARSED_LOG_LINES_SQL),
    (r.log_source_activity, r.HOURLY_LOG_ACTIVITY_SQL),
    (r.csv_table_copy, r.RESIDENT_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_rich_flat_map_drops_root_only(spark, odd):
    got = rows_of(r.rich_flat_map(spark, odd))
    want = sql_rows(odd, "SELECT id, name FROM residents WHERE name IS NOT NULL AND name <> 'root'")
    assert got == want
