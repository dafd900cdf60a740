import pytest

from tributary.plans import search
from tributary.plans import search_sql as q
from tests.oracle import assert_same

CASES = [
    (search.search_postings, q.POSTINGS_SQL),
    (search.search_match_all, q.MATCH_ALL_SQL),
    (search.search_match, q.MATCH_SQL),
    (search.search_multi_match, q.MULTI_MATCH_SQL),
    (search.search_all_fields, q.ALL_FIELDS_SQL),
    (search.search_term, q.TERM_SQL),
    (search.search_bool, q.BOOL_SQL),
    (search.search_prefix, q.PREFIX_SQL),
    (search.search_wildcard, q.WILDCARD_SQL),
    (search.search_fuzzy, q.FUZZY_SQL),
    (search.search_range, q.RANGE_SQL),
    (search.search_agg_max, q.MAX_VIEWS_SQL),
    (search.search_agg_filters, q.FILTER_BUCKET_COUNTS_SQL),
    (search.search_top_hits, q.TOP_HITS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_jobs_read_a_saved_postings_index(spark, small, tmp_path):
    index = str(tmp_path / "postings")
    assert_same(search.search_postings(spark, small, out=index), small, q.POSTINGS_SQL)
    for job, sql in CASES[1:]:
        if job is search.search_match_all or job is search.search_agg_max:
            continue
        assert_same(job(spark, small, postings_path=index), small, sql)


def test_search_sees_every_applied_write(spark, small, tmp_path):
    import json
    import shutil

    from tests.docmodel import apply_in_order
    from tests.oracle import rows_of, sql_rows

    read = lambda name: spark.read.parquet(f"{small}/{name}.parquet")
    store = {tuple(r) for r in read("doc_store").select("index_name", "doc_id", "version", "source").collect()}
    results, state = apply_in_order(store, [r.asDict() for r in read("doc_writes").collect()])
    rows = [(*key, version, left if isinstance(left, str) else json.dumps(left, ensure_ascii=False)) for key, (version, left) in state.items()]
    final = tmp_path / "final"
    final.mkdir()
    spark.createDataFrame(rows, "index_name string, doc_id string, version bigint, source string").toPandas().to_parquet(final / "doc_store.parquet")
    shutil.copy(f"{small}/search_requests.parquet", final)
    hits = set()
    for sql in (q.MATCH_ALL_SQL, q.MATCH_SQL, q.MULTI_MATCH_SQL, q.ALL_FIELDS_SQL, q.TERM_SQL, q.BOOL_SQL, q.PREFIX_SQL, q.WILDCARD_SQL, q.FUZZY_SQL, q.RANGE_SQL):
        hits |= set(sql_rows(str(final), sql))
    changed = {r[:2] for r in results.values() if r[2] in ("created", "updated")}
    expected = {}
    for r in read("search_requests").collect():
        found = [d for i, d in hits if i == r.request_id]
        expected[(r.request_id, len(found), sum((r.index_name, d) in changed for d in found))] = 1
    assert rows_of(search.search_after_writes(spark, small, str(tmp_path / "service"))) == expected


def test_range_compares_number_fields_by_value(spark):
    from tributary.operators import documents

    stored = [("blog", "1", 1, '{"views": 9, "title": "9"}'), ("blog", "2", 1, '{"views": 10.5, "title": "10"}'), ("blog", "3", 1, '{"views": null}')]
    docs = documents.stored_documents(spark.createDataFrame(stored, "index_name string, doc_id string, version int, source string"))
    reqs = spark.createDataFrame([(1, "blog", ["views"], None, "9", "20"), (2, "blog", ["title"], None, "1", "2"), (3, "blog", ["views"], None, None, "10")],
                                 "request_id int, index_name string, fields array<string>, query_text string, range_from string, range_to string")
    found = search.range_hits(reqs, docs, documents.term_occurrences(docs))
    assert sorted(tuple(r) for r in found.collect()) == [(1, "1"), (1, "2"), (2, "2"), (3, "1")]
