"""Document-collection jobs over ``doc_store`` (snapshot) and ``doc_writes`` (requests).

A collection is a table of (index_name, doc_id, version, source) rows.  Write
jobs return one result row per applied request and save the new collection
table in a new folder under the checkpoint root.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.rows import keep_rows
from tributary.operators import docwrites, documents
from tributary.operators.ordered import running_count
from tributary.session import run_folder
from tributary.sources.tables import read_table

KEY = ["index_name", "doc_id"]

# Every write request joined with its stored document (one row per write that finds one).
WRITES_WITH_STORED_SQL = """
SELECT w.req_id, w.index_name, w.doc_id, w.op, s.version FROM doc_writes w
JOIN (SELECT DISTINCT index_name, doc_id, version FROM doc_store) s USING (index_name, doc_id)"""

# Every write request, with the stored id or 'other' when nothing is stored under it.
WRITES_RIGHT_OUTER_SQL = """
SELECT w.req_id, w.index_name, w.doc_id, coalesce(s.doc_id, 'other') AS matched, s.version
FROM (SELECT DISTINCT index_name, doc_id, version FROM doc_store) s
RIGHT JOIN doc_writes w ON s.index_name = w.index_name AND s.doc_id = w.doc_id"""

# The write-request table itself, as a select-all over a named view returns it.
ALL_WRITES_SQL = "SELECT req_id, seq, index_name, op, doc_id, body, upsert_body FROM doc_writes"

# Stored documents for every address the write requests name.
ADDRESSED_DOCUMENTS_SQL = """
SELECT p.index_name, p.doc_id, s.doc_id IS NOT NULL AS found, s.version, s.source
FROM (SELECT DISTINCT index_name, doc_id FROM doc_writes) p
LEFT JOIN (SELECT DISTINCT index_name, doc_id, version, source FROM doc_store) s USING (index_name, doc_id)"""

# Update requests numbered by seq, each with its stored document when there is one.
UPDATE_LIST_DOCUMENTS_SQL = """
SELECT l.position, l.index_name, l.doc_id, s.version, s.source
FROM (SELECT row_number() OVER (ORDER BY seq) AS position, index_name, doc_id FROM doc_writes WHERE op = 'update') l
JOIN (SELECT DISTINCT index_name, doc_id, version, source FROM doc_store) s USING (index_name, doc_id)"""

# Bulk of index requests: failed when the body is not a JSON object.
BULK_STATUS_SQL = """
SELECT req_id, CASE WHEN ok THEN 'ok' ELSE 'failed' END AS status, bool_or(NOT ok) OVER () AS has_failures
FROM (SELECT req_id, coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS ok
      FROM doc_writes WHERE op = 'index')"""

# Documents of collection 'log' typed by its mapping (id long, title and content text).
LOG_MAPPING_SQL = f"""
SELECT doc_id,
       CASE WHEN err IS NULL AND json_type(source, '$.id') = 'DOUBLE' THEN TRY_CAST(TRY_CAST(source ->> '$.id' AS DOUBLE) AS BIGINT)
            WHEN err IS NULL THEN TRY_CAST(source ->> '$.id' AS BIGINT) END AS id,
       CASE WHEN err IS NULL THEN source ->> '$.title' END AS title,
       CASE WHEN err IS NULL THEN source ->> '$.content' END AS content, err AS error
FROM (
  SELECT *, CASE WHEN NOT coalesce(json_valid(source) AND json_type(source) = 'OBJECT', false) THEN 'json'
                 WHEN json_type(source, '$.id') IS NULL OR json_type(source, '$.id') = 'NULL' THEN NULL
                 WHEN json_type(source, '$.id') IN ('BIGINT', 'UBIGINT', 'HUGEINT')
                      AND TRY_CAST(source ->> '$.id' AS BIGINT) IS NOT NULL THEN NULL
                 WHEN json_type(source, '$.id') = 'DOUBLE'
                      AND TRY_CAST(source ->> '$.id' AS DOUBLE) = floor(TRY_CAST(source ->> '$.id' AS DOUBLE))
                      AND TRY_CAST(TRY_CAST(source ->> '$.id' AS DOUBLE) AS BIGINT) IS NOT NULL THEN NULL
                 ELSE 'id' END AS err
  FROM (SELECT DISTINCT doc_id, source FROM doc_store WHERE index_name = 'log'))"""


def _store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "doc_store")


def _writes(spark: SparkSession, root: str, op: str | None = None) -> DataFrame:
    w = read_table(spark, root, "doc_writes")
    return w.where(F.col("op") == op) if op else w


def _apply(spark: SparkSession, root: str, op: str | None, out: str | None) -> DataFrame:
    results, collection = docwrites.apply_writes(_store(spark, root), _writes(spark, root, op))
    target = out or run_folder(spark, "collections")
    collection.write.mode("overwrite").partitionBy("index_name").parquet(target)
    return results


def doc_apply_writes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply every write request in seq order; report each result and version; save the collections."""
    return _apply(spark, root, None, out)


def doc_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply only the index requests (insert or wholly replace)."""
    return _apply(spark, root, "index", out)


def doc_update(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply only the update requests (merge given fields; a missing document is not_found)."""
    return _apply(spark, root, "update", out)


def doc_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply only the upsert requests (patch if present, else store the upsert document)."""
    return _apply(spark, root, "upsert", out)


def doc_delete(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply only the delete requests."""
    return _apply(spark, root, "delete", out)


def doc_bulk(spark: SparkSession, root: str) -> DataFrame:
    """Index requests as one bulk: a status per item and whether any item failed."""
    items = _writes(spark, root, "index").select(
        "req_id", F.when(documents.is_json_object(F.col("body")), "ok").otherwise("failed").alias("status"))
    any_failed = items.agg(F.coalesce(F.bool_or(F.col("status") == "failed"), F.lit(False))).first()[0]
    return items.withColumn("has_failures", F.lit(bool(any_failed)))


def doc_get(spark: SparkSession, root: str) -> DataFrame:
    """Stored document (found, version, source) for every address named by a write request."""
    probes = _writes(spark, root).select(*KEY).distinct()
    stored = _store(spark, root).select(*KEY, "version", "source").distinct().withColumn("_hit", F.lit(True))
    joined = probes.join(stored, KEY, "left")
    return joined.select(*KEY, F.coalesce("_hit", F.lit(False)).alias("found"), "version", "source")


def doc_multi_get(spark: SparkSession, root: str) -> DataFrame:
    """The update requests' ids as one list (position by seq); stored ones returned, repeats kept."""
    listed = running_count(_writes(spark, root, "update").select("seq", *KEY), [], ["seq"], out="position")
    stored = _store(spark, root).select(*KEY, "version", "source").distinct()
    return listed.join(stored, KEY).select("position", *KEY, "version", "source")


def doc_mapping(spark: SparkSession, root: str, collection: str = "log") -> DataFrame:
    """Documents of ``collection`` loaded by its mapping: id long, title and content text."""
    docs = _store(spark, root).where(F.col("index_name") == collection).select(*KEY, "version", "source").distinct()
    v = F.try_parse_json("source")
    docs = docs.withColumn("_v", v)
    kind = documents.field_type(F.col("_v"), "id")
    is_obj = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    as_double = F.try_variant_get("_v", "$.id", "double")
    integral = kind.rlike("^(BIGINT|INT|SMALLINT|TINYINT)$") | (
        kind.rlike("^(DECIMAL|DOUBLE|FLOAT)") & (as_double == F.floor(as_double)))
    id_long = F.when(integral, F.try_variant_get("_v", "$.id", "decimal(38,0)").try_cast("bigint"))
    error = (F.when(~is_obj, "json").when(kind.isNull() | kind.isin("NULL", "VOID"), None)
             .when(id_long.isNotNull(), None).otherwise("id"))
    docs = docs.withColumn("error", error)
    ok = F.col("error").isNull()
    return docs.select("doc_id", F.when(ok, id_long).alias("id"),
                       F.when(ok, F.try_variant_get("_v", "$.title", "string")).alias("title"),
                       F.when(ok, F.try_variant_get("_v", "$.content", "string")).alias("content"), "error")


def json_documents(spark: SparkSession, root: str) -> DataFrame:
    """JSON-object sources as typed columns (id as text, title, content, views) and back to JSON."""
    docs = _store(spark, root).select(*KEY, "version", "source").distinct().withColumn("_v", F.try_parse_json("source"))
    docs = keep_rows(docs, F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False)))
    id_kind = documents.field_type(F.col("_v"), "id")
    id_text = (F.when(id_kind == "STRING", F.try_variant_get("_v", "$.id", "string"))
               .when(id_kind.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"),
                     F.to_json(F.try_variant_get("_v", "$.id", "variant"))))
    views_kind = documents.field_type(F.col("_v"), "views")
    views_double = F.try_variant_get("_v", "$.views", "double")
    integral = views_kind.rlike("^(BIGINT|INT|SMALLINT|TINYINT)") | (
        views_kind.rlike("^(DECIMAL|DOUBLE|FLOAT)") & (views_double == F.floor(views_double)))
    views = F.when(integral, F.try_variant_get("_v", "$.views", "decimal(38,0)").try_cast("bigint"))
    return docs.select(*KEY, id_text.alias("id"),
                       F.try_variant_get("_v", "$.title", "string").alias("title"),
                       F.try_variant_get("_v", "$.content", "string").alias("content"),
                       views.alias("views"), F.to_json("_v").alias("json"))


def join_inner(spark: SparkSession, root: str) -> DataFrame:
    """Write requests joined with their stored documents on (collection, id)."""
    stored = _store(spark, root).select(*KEY, "version").distinct()
    return _writes(spark, root).join(stored, KEY).select("req_id", *KEY, "op", "version")


def join_right_outer(spark: SparkSession, root: str) -> DataFrame:
    """Every write request with the stored id it matches, or 'other'."""
    stored = _store(spark, root).select(*KEY, "version").distinct()
    w = _writes(spark, root)
    joined = stored.join(w, (stored["index_name"] == w["index_name"]) & (stored["doc_id"] == w["doc_id"]), "right")
    return joined.select("req_id", w["index_name"], w["doc_id"],
                         F.coalesce(stored["doc_id"], F.lit("other")).alias("matched"), stored["version"])


def sql_over_view(spark: SparkSession, root: str) -> DataFrame:
    """The write requests registered as a named view and read back with SQL select-all."""
    name = f"doc_writes_{uuid.uuid4().hex[:8]}"
    _writes(spark, root).createOrReplaceTempView(name)
    return spark.sql(f"SELECT * FROM {name}").select("req_id", "seq", "index_name", "op", "doc_id", "body", "upsert_body")


def create_collection(spark: SparkSession, name: str, location: str, rows: DataFrame | None = None) -> DataFrame:
    """Create collection table ``name`` (Parquet at ``location``), optionally filled with ``rows``."""
    spark.sql(f"CREATE TABLE {name} (index_name STRING, doc_id STRING, version BIGINT, source STRING) "
              f"USING parquet LOCATION '{location}'")
    if rows is not None:
        rows.select("index_name", "doc_id", "version", "source").write.insertInto(name, overwrite=True)
    return spark.table(name)


def drop_collection(spark: SparkSession, name: str) -> None:
    """Drop collection table ``name`` from the catalog (its files stay where they were written)."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def doc_collection(spark: SparkSession, root: str) -> DataFrame:
    """Create a collection table from the stored snapshot and return it."""
    name = f"collection_{uuid.uuid4().hex[:8]}"
    return create_collection(spark, name, run_folder(spark, name), _store(spark, root).select(*KEY, "version", "source").distinct())
