import json

import pytest

from tributary.plans import docs
from tests.docmodel import apply_in_order
from tests.oracle import assert_same, duck, rows_of

CASES = [
    (docs.join_inner, docs.WRITES_WITH_STORED_SQL),
    (docs.join_right_outer, docs.WRITES_RIGHT_OUTER_SQL),
    (docs.sql_over_view, docs.ALL_WRITES_SQL),
    (docs.doc_get, docs.ADDRESSED_DOCUMENTS_SQL),
    (docs.doc_multi_get, docs.UPDATE_LIST_DOCUMENTS_SQL),
    (docs.doc_bulk, docs.BULK_STATUS_SQL),
    (docs.doc_mapping, docs.LOG_MAPPING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def _model(root, ops):
    con = duck(root)
    store = con.execute("SELECT DISTINCT index_name, doc_id, version, source FROM doc_store").fetchall()
    cols = ["req_id", "seq", "index_name", "op", "doc_id", "body", "upsert_body"]
    writes = [dict(zip(cols, r)) for r in con.execute(f"SELECT {', '.join(cols)} FROM doc_writes").fetchall()]
    return apply_in_order(store, writes, ops)


WRITE_JOBS = [
    (docs.doc_apply_writes, None),
    (docs.doc_index, {"index"}),
    (docs.doc_update, {"update"}),
    (docs.doc_upsert, {"upsert"}),
    (docs.doc_delete, {"delete"}),
]


@pytest.mark.parametrize("job,ops", WRITE_JOBS, ids=[j[0].__name__ for j in WRITE_JOBS])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_writes_match_sequential_model(spark, request, tmp_path, which, job, ops):
    root = request.getfixturevalue(which)
    out = str(tmp_path / "collections")
    got = {r["req_id"]: (r["index_name"], r["doc_id"], r["result"], r["version"]) for r in job(spark, root, out).collect()}
    want, final = _model(root, ops)
    assert got == want
    saved = {(r["index_name"], r["doc_id"]): (r["version"], r["source"]) for r in spark.read.parquet(out).collect()}
    assert saved.keys() == final.keys()
    for key, (version, content) in final.items():
        assert saved[key][0] == version
        if isinstance(content, dict):
            assert json.loads(saved[key][1]) == content
        else:
            assert saved[key][1] == content


def test_json_documents_round_trip(spark, small):
    rows = docs.json_documents(spark, small).collect()
    assert rows
    for r in rows:
        back = json.loads(r["json"])
        assert back.get("title") == r["title"] and back.get("content") == r["content"]
        idv = back.get("id")
        assert (None if idv is None else str(idv)) == r["id"]
        views = back.get("views")
        integral = isinstance(views, (int, float)) and not isinstance(views, bool) and float(views).is_integer()
        assert r["views"] == (int(views) if integral else None)


def test_collection_create_and_drop(spark, small, tmp_path):
    table = docs.create_collection(spark, "test_collection", str(tmp_path / "c"),
                                   docs._store(spark, small).dropDuplicates(["index_name", "doc_id"]))
    assert table.count() > 0
    docs.drop_collection(spark, "test_collection")
    assert not spark.catalog.tableExists("test_collection")
    assert sum(rows_of(docs.doc_collection(spark, small)).values()) > 0


def test_mapping_id_rules(spark, tmp_path):
    # Made-up documents for the test: integral, fractional, text, null, absent, non-object and overflowing ids.
    rows = [("a", '{"id": 12.0, "title": "t"}'), ("b", '{"id": 1.5}'), ("c", '{"id": "7"}'), ("d", '{"id": null}'),
            ("e", '{"title": "x"}'), ("f", "[1]"), ("g", '{"id": 99999999999999999999}'), ("h", '{"id": 42}')]
    folder = str(tmp_path / "tables")
    spark.createDataFrame([(d, "log", 1, src) for d, src in rows],
                          "doc_id string, index_name string, version bigint, source string").write.parquet(f"{folder}/doc_store.parquet")
    got = {r["doc_id"]: (r["id"], r["error"]) for r in docs.doc_mapping(spark, folder).collect()}
    assert got == {"a": (12, None), "b": (None, "id"), "c": (None, "id"), "d": (None, None), "e": (None, None),
                   "f": (None, "json"), "g": (None, "id"), "h": (42, None)}
    assert_same(docs.doc_mapping(spark, folder), folder, docs.LOG_MAPPING_SQL)
