"""Stored JSON documents: decoding sources into typed fields and text postings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.analysis import analyze
from tributary.functions.rows import keep_rows
from tributary.operators.dedup import drop_copies

TEXT_FIELDS = ["id", "title", "content"]


def is_json_object(text: Column) -> Column:
    """True when ``text`` parses as a JSON object."""
    return F.coalesce(F.schema_of_variant(F.try_parse_json(text)).startswith("OBJECT"), F.lit(False))


def field_type(v: Column, field: str) -> Column:
    """JSON type of a top-level field of variant ``v`` (e.g. STRING, BIGINT, NULL), null if absent."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))


def stored_documents(store: DataFrame) -> DataFrame:
    """Distinct stored documents whose source is a JSON object, with their text fields.

    Columns: index_name, doc_id, version, source, v (the parsed variant), and
    one string column per text field: ``id`` only when it is a JSON string.
    """
    docs = drop_copies(store.select("index_name", "doc_id", "version", "source"), ["index_name", "doc_id"])
    docs = docs.withColumn("v", F.try_parse_json("source"))
    docs = keep_rows(docs, F.coalesce(F.schema_of_variant("v").startswith("OBJECT"), F.lit(False)))
    return docs.select(
        "index_name", "doc_id", "version", "source", "v",
        F.when(field_type(F.col("v"), "id") == "STRING", F.try_variant_get("v", "$.id", "string")).alias("id"),
        F.when(field_type(F.col("v"), "title") == "STRING", F.try_variant_get("v", "$.title", "string")).alias("title"),
        F.when(field_type(F.col("v"), "content") == "STRING", F.try_variant_get("v", "$.content", "string")).alias("content"),
    )


def field_terms(docs: DataFrame, fields: list[str] = TEXT_FIELDS) -> DataFrame:
    """One row per (index_name, doc_id, field) with a non-null value: its ``terms`` array."""
    stacked = docs.select("index_name", "doc_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in fields])).alias("f"))
    stacked = stacked.where(F.col("f.text").isNotNull())
    return stacked.select("index_name", "doc_id", F.col("f.field").alias("field"), analyze(F.col("f.text")).alias("terms"))


def postings(docs: DataFrame, fields: list[str] = TEXT_FIELDS) -> DataFrame:
    """(index_name, doc_id, field, term, tf, field_len) for every term occurring in a field."""
    ft = field_terms(docs, fields).withColumn("field_len", F.size("terms"))
    terms = ft.select("index_name", "doc_id", "field", "field_len", F.explode("terms").alias("term"))
    return terms.groupBy("index_name", "doc_id", "field", "term").agg(
        F.count(F.lit(1)).cast("int").alias("tf"), F.first("field_len").cast("int").alias("field_len"))


def term_occurrences(docs: DataFrame, fields: list[str] = TEXT_FIELDS) -> DataFrame:
    """(index_name, doc_id, field, term) for every term occurrence, not aggregated.

    Enough to find which documents hold a term: joined map-side with a small
    table of query terms, only the matching occurrences are shuffled.
    """
    return field_terms(docs, fields).select("index_name", "doc_id", "field", F.explode("terms").alias("term"))


def write_postings_index(post: DataFrame, out: str, partitions: int | None = None) -> None:
    """Save postings range-partitioned and sorted by (index_name, field, term).

    Sorted files keep tight min/max statistics per row group, so scans that
    filter on terms skip most of the index.
    """
    n = partitions or int(post.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (post.repartitionByRange(n, "index_name", "field", "term")
     .sortWithinPartitions("index_name", "field", "term", "doc_id")
     .write.mode("overwrite").parquet(out))
