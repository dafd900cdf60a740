"""Search jobs: every request of table ``search_requests`` answered against ``doc_store``.

Documents are analysed into term occurrences and postings; each request kind
becomes a join of the (small, size-checked, broadcast) request table with the
occurrences or with the distinct terms of a field, so the work is one scan,
not a loop over requests.  Every job takes ``postings_path``: the folder of a
postings index saved by :func:`search_postings` (sorted by collection, field
and term), read instead of analysing the stored documents again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.analysis import analyze, fuzzy_distance, wildcard_to_like
from tributary.operators import documents, matching
from tributary.operators.lookups import bounded_broadcast
from tributary.plans import docs
from tributary.session import run_folder
from tributary.sources.tables import read_table

NUMBER = "^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"


def _docs(spark: SparkSession, root: str, store: DataFrame | None = None) -> DataFrame:
    return documents.stored_documents(read_table(spark, root, "doc_store") if store is None else store)


def _requests(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return read_table(spark, root, "search_requests").where(F.col("kind") == kind)


def postings_table(spark: SparkSession, root: str, postings_path: str | None = None) -> DataFrame:
    if postings_path:
        return spark.read.parquet(postings_path)
    return documents.postings(_docs(spark, root))


def _occurrences(spark: SparkSession, root: str, postings_path: str | None = None) -> DataFrame:
    if postings_path:
        return spark.read.parquet(postings_path).select("index_name", "doc_id", "field", "term")
    return documents.term_occurrences(_docs(spark, root))


def _request_terms(reqs: DataFrame, field: Column, text: Column, analysed: bool = True) -> DataFrame:
    """(request_id, index_name, field, term) for each distinct query term of each request field."""
    terms = F.array_distinct(analyze(text)) if analysed else F.array(text)
    return reqs.select("request_id", "index_name", field.alias("field"), F.explode(terms).alias("term"))


def _term_hits(occ: DataFrame, req_terms: DataFrame) -> DataFrame:
    rt = bounded_broadcast(req_terms)
    return occ.join(rt, ["index_name", "field", "term"]).select("request_id", "doc_id").distinct()


def _matching_terms(post: DataFrame, reqs: DataFrame, predicate) -> DataFrame:
    """(request_id, index_name, field, term) for each distinct term of the request's field that satisfies ``predicate(term, request)``."""
    r = bounded_broadcast(reqs.select("request_id", "index_name", F.col("fields")[0].alias("field"),
                                      "query_text", "range_from", "range_to"))
    terms = post.select("index_name", "field", "term").distinct()
    matched = terms.join(r, ["index_name", "field"]).where(predicate(F.col("term"), r))
    return matched.select("request_id", "index_name", "field", "term")


def _term_predicate_hits(post: DataFrame, reqs: DataFrame, predicate) -> DataFrame:
    """Hits where some term of the request's field satisfies ``predicate(term, request)``.

    The predicate is tested once per distinct term of the field, then the
    matching terms are joined back to the postings.
    """
    return _term_hits(post, _matching_terms(post, reqs, predicate))


def _like_pattern(term: Column, request: DataFrame) -> Column:
    return F.like(term, wildcard_to_like(request["query_text"]))


def _within_distance(term: Column, request: DataFrame) -> Column:
    text = request["query_text"]
    return (F.abs(F.char_length(term) - F.char_length(text)) <= fuzzy_distance(text)) & (F.levenshtein(term, text) <= fuzzy_distance(text))


def search_postings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The postings table: (index_name, doc_id, field, term, tf, field_len).

    With ``out`` the table is also saved there as a term-sorted index that the
    other search jobs can read through ``postings_path``.
    """
    post = postings_table(spark, root)
    if out:
        documents.write_postings_index(post, out)
        return spark.read.parquet(out)
    return post


def search_match_all(spark: SparkSession, root: str, store: DataFrame | None = None) -> DataFrame:
    """Every document of each match-all request's collection."""
    reqs = bounded_broadcast(_requests(spark, root, "match_all").select("request_id", "index_name"))
    return _docs(spark, root, store).join(reqs, "index_name").select("request_id", "doc_id")


def _match_hits(spark: SparkSession, root: str, postings_path: str | None = None) -> DataFrame:
    reqs = _requests(spark, root, "match")
    return _term_hits(_occurrences(spark, root, postings_path),
                      _request_terms(reqs, F.col("fields")[0], F.col("query_text")))


def search_match(spark: SparkSession, root: str, postings_path: str | None = None) -> DataFrame:
    """Documents whose first requested field holds any analysed query term."""
    return _match_hits(spark, root, postings_path)


def search_multi_match(spark: SparkSession, root: str, postings_path: str | None = None) -> DataFrame:
    """Documents where any requested field holds any analysed query term."""
    reqs = _requests(spark, root, "multi_match").withColumn("field", F.explode("fields"))
    return _term_hits(_occurrences(spark, root, postings_path), _request_terms(reqs, F.col("field"), F.col("query_text")))


def search_all_fields(spark: SparkSession, root: str, postings_path: str | None = None) -> DataFrame:
    """Documents where any text field holds any analysed query term (no query syntax)."""
    reqs = _requests(spark, root, "query_string").withColumn(
        "field", F.explode(F.array(*[F.lit(f) for f in documents.TEXT_FIELDS])))
    return _term_hits(_occurrences(spark, root, postings_path), _request_terms(reqs, F.col("field"), F.col("query_text")))


def search_term(spark: SparkSession, root: str, postings_path: str | None = None) -> DataFrame:
    """Documents whose first requested field holds the query text exactly as a term."""
    reqs = _requests(spark, root, "term")
    return _term_hits(_occurrences(spark, root, postings_path),
                      _request_terms(reqs, F.col("fields")[0], F.col("query_text"), analysed=False))


def search_bool(spark: SparkSession, root: str, postings_path: str | None = None) -> DataFrame:
    """Must: fields[0] matches the query text; must not: exclude_field matches exclude_text."""
    post = _occurrences(spark, root, postings_path)
    reqs = _requests(spark, root, "bool")
    must = _term_hits(post, _request_terms(reqs, F.col("fields")[0], F.col("query_text")))
    excl_reqs = reqs.where(F.col("exclude_field").isNotNull() & F.col("exclude_text").isNotNull())
    must_not = _term_hits(post, _request_terms(excl_reqs, F.col("exclude_field"), F.col("exclude_text")))
    return must.join(must_not, ["request_id", "doc_id"], "left_anti")


def search_prefix(spark: SparkSession, root: str, postings_path: str | None = None) -> DataFrame:
    """Documents where some term of fields[0] starts with the prefix (as given)."""
    return _term_predicate_hits(_occurrences(spark, root, postings_path), _requests(spark, root, "prefix"),
                                lambda t, r: t.startswith(r["query_text"]))


def search_wildcard(spark: SparkSession, root: str, postings_path: str | None = None) -> DataFrame:
    """Documents where some whole term of fields[0] matches the ``*``/``?`` pattern."""
    return _term_predicate_hits(_occurrences(spark, root, postings_path), _requests(spark, root, "wildcard"), _like_pattern)


def search_fuzzy(spark: SparkSession, root: str, postings_path: str | None = None) -> DataFrame:
    """Documents where some term of fields[0] is within the allowed edit distance of the query."""
    return _term_predicate_hits(_occurrences(spark, root, postings_path), _requests(spark, root, "fuzzy"), _within_distance)


def _number_ranges(reqs: DataFrame, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The range requests on text fields, with their ``field``, and the request_id and document of each hit on number fields.

    A field is a number field of a collection if some document there holds a number in it and none a text.
    """
    asked = reqs.select("request_id", "index_name", F.col("fields")[0].alias("field"), "range_from", "range_to")
    values = docs.withColumn("_fields", F.from_json("source", "map<string,variant>")).join(
        bounded_broadcast(asked.select("index_name", "field").distinct()), "index_name").select(
        *docs.columns, "field", F.element_at("_fields", F.col("field")).alias("_value"))
    values = values.withColumn("_type", F.schema_of_variant("_value"))
    numeric = values.groupBy("index_name", "field").agg(
        (F.bool_or(F.col("_type").rlike(NUMBER)) & ~F.bool_or(F.col("_type") == "STRING")).alias("_numeric")).where("_numeric").drop("_numeric")
    on_text = reqs.withColumn("field", F.col("fields")[0]).join(numeric, ["index_name", "field"], "left_anti")
    value = F.try_variant_get("_value", "$", "double")
    inside = (F.col("range_from").isNull() | (value >= F.col("range_from").try_cast("double"))) & \
        (F.col("range_to").isNull() | (value <= F.col("range_to").try_cast("double")))
    number_hits = values.where(F.col("_type").rlike(NUMBER)).join(
        bounded_broadcast(asked.join(numeric, ["index_name", "field"])), ["index_name", "field"]).where(inside)
    return on_text, number_hits.select("request_id", *docs.columns)


def range_hits(reqs: DataFrame, docs: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Hits of range requests on ``fields[0]``: inclusive, by value on number fields and term by term on text."""
    on_text, number_hits = _number_ranges(reqs, docs.select("index_name", "doc_id", "source"))
    text_hits = _term_predicate_hits(
        occurrences, on_text,
        lambda t, r: (r["range_from"].isNull() | (t >= r["range_from"])) & (r["range_to"].isNull() | (t <= r["range_to"])))
    return text_hits.unionByName(number_hits.select("request_id", "doc_id")).distinct()


def search_range(spark: SparkSession, root: str, postings_path: str | None = None, store: DataFrame | None = None) -> DataFrame:
    """Inclusive range on fields[0]: numeric fields by value, text fields term by term."""
    return range_hits(_requests(spark, root, "range"), _docs(spark, root, store), _occurrences(spark, root, postings_path))


def search_after_writes(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Apply all write requests, index the resulting collections, and answer every search request against them.

    Returns per request the documents hit, and how many of these a write created or changed.  ``folder`` receives the new
    ``collections``, their ``postings`` and the addresses of the ``changed`` documents.  Hits are counted where they are
    found: by :func:`tributary.operators.matching.answers` for terms, else per collection or number field.
    """
    folder = folder or run_folder(spark, "document_service")
    collections, index = f"{folder}/collections", f"{folder}/postings"
    results = docs.doc_apply_writes(spark, root, collections)
    results.where(F.col("result").isin("created", "updated")).select(*docs.KEY).distinct().write.mode("overwrite").parquet(f"{folder}/changed")
    changed = spark.read.parquet(f"{folder}/changed").withColumn("_changed", F.lit(True))
    store = documents.stored_documents(spark.read.parquet(collections))
    documents.write_postings_index(documents.postings(store), index)

    def marked(rows: DataFrame) -> DataFrame:
        return rows.join(changed, docs.KEY, "left").withColumn("marked", F.col("_changed").isNotNull()).drop("_changed")

    def counted(hits: DataFrame, key: str) -> DataFrame:
        return hits.groupBy(key).agg(F.count(F.lit(1)).alias("hits"), F.count_if("marked").alias("marked_hits"))

    post, stored = spark.read.parquet(index), marked(store.select(*docs.KEY, "source"))
    on_text, number_hits = _number_ranges(_requests(spark, root, "range"), stored)
    terms, excluded_terms = _scored_terms(spark, root)
    for kind, predicate in (("wildcard", _like_pattern), ("fuzzy", _within_distance)):
        terms = terms.unionByName(_matching_terms(post, _requests(spark, root, kind), predicate))
    prefixes = _requests(spark, root, "prefix").withColumns({
        "field": F.col("fields")[0], "first_term": F.col("query_text"), "last_term": F.concat("query_text", F.lit(matching.LAST))})
    ranges = on_text.withColumns({"first_term": F.coalesce("range_from", F.lit("")), "last_term": F.coalesce("range_to", F.lit(matching.LAST))})
    clauses = _clauses(terms).unionByName(_clauses(excluded_terms, excluded=True)).unionByName(_clauses(prefixes)).unionByName(_clauses(ranges))
    everything = _requests(spark, root, "match_all").join(counted(stored, "index_name"), "index_name")
    found = matching.answers(marked(post), clauses, 1)
    for part in (everything, counted(number_hits, "request_id")):
        found = found.select("request_id", "hits", "marked_hits").unionByName(part.select("request_id", "hits", "marked_hits"))
    found = found.groupBy("request_id").agg(F.sum("hits").alias("total_hits"), F.sum("marked_hits").alias("changed_hits"))
    return read_table(spark, root, "search_requests").select("request_id").join(found, "request_id", "left").select(
        "request_id", F.coalesce("total_hits", F.lit(0)).cast("bigint").alias("total_hits"),
        F.coalesce("changed_hits", F.lit(0)).cast("bigint").alias("changed_hits"))


def search_agg_max(spark: SparkSession, root: str) -> DataFrame:
    """Per collection, the greatest numeric ``views`` as a double (null when none)."""
    docs = _docs(spark, root)
    numeric = documents.field_type(F.col("v"), "views").rlike(NUMBER)
    views = F.when(numeric, F.try_variant_get("v", "$.views", "double"))
    per = docs.groupBy("index_name").agg(F.max(views).alias("max_views"))
    names = read_table(spark, root, "doc_store").select("index_name").distinct()
    return names.join(per, "index_name", "left").select("index_name", F.col("max_views").cast("double"))


def search_agg_filters(spark: SparkSession, root: str, postings_path: str | None = None) -> DataFrame:
    """Document count per match request (a named filter bucket), zero included."""
    hits = _match_hits(spark, root, postings_path).groupBy("request_id").agg(F.count(F.lit(1)).alias("doc_count"))
    reqs = _requests(spark, root, "match").select("request_id")
    return reqs.join(hits, "request_id", "left").select("request_id", F.coalesce("doc_count", F.lit(0)).cast("bigint").alias("doc_count"))


def _scored_terms(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(request_id, index_name, field, term) of every scored request's must terms,
    and the (request_id, index_name, field, term) of its must-not clauses."""
    all_reqs = read_table(spark, root, "search_requests")

    def of(kind):
        return all_reqs.where(F.col("kind") == kind)

    parts = [
        _request_terms(of("match"), F.col("fields")[0], F.col("query_text")),
        _request_terms(of("multi_match").withColumn("f", F.explode("fields")), F.col("f"), F.col("query_text")),
        _request_terms(of("bool"), F.col("fields")[0], F.col("query_text")),
        _request_terms(of("query_string").withColumn("f", F.explode(F.array(*[F.lit(x) for x in documents.TEXT_FIELDS]))),
                       F.col("f"), F.col("query_text")),
        _request_terms(of("term"), F.col("fields")[0], F.col("query_text"), analysed=False),
    ]
    terms = parts[0]
    for part in parts[1:]:
        terms = terms.unionByName(part)
    excl = of("bool").where(F.col("exclude_field").isNotNull() & F.col("exclude_text").isNotNull())
    return terms.distinct(), _request_terms(excl, F.col("exclude_field"), F.col("exclude_text"))


def _clauses(terms: DataFrame, excluded: bool = False) -> DataFrame:
    """Clauses for :func:`tributary.operators.matching.answers` that match one ``term`` each, or those from ``first_term`` to ``last_term``.

    ``idf`` and ``avgdl`` are 1 if not given, which is enough to count hits.
    """
    given = {"first_term": F.col("term"), "last_term": F.col("term")} if "term" in terms.columns else {}
    given |= {"excluded": F.lit(excluded)} | {c: F.lit(1.0) for c in ("idf", "avgdl") if c not in terms.columns}
    return terms.withColumns(given).select(*matching.CLAUSE).dropna(subset=["index_name", "field", "first_term", "last_term"])


def search_top_hits(spark: SparkSession, root: str, size: int = 10, postings_path: str | None = None) -> DataFrame:
    """First page of hits by BM25 relevance per scored request, with the total hit count.

    Field score: sum over distinct query terms of idf*tf*(k1+1)/(tf + k1*(1-b+b*dl/avgdl)),
    idf = ln(1 + (N - df + 0.5)/(df + 0.5)); the document takes its best field.
    Hits are the documents the must terms reach, less the must-not matches.
    The postings table is built once and saved, since scoring, the field
    statistics and the exclusions all read it.  Each block of documents passes
    on only its best ``size`` hits per request and their number.
    """
    if not postings_path:
        postings_path = run_folder(spark, "postings")
        postings_table(spark, root).write.parquet(postings_path)
    post = postings_table(spark, root, postings_path)
    terms, excluded_terms = _scored_terms(spark, root)
    stats = (post.select("index_name", "field", "doc_id", "field_len").distinct()
             .groupBy("index_name", "field").agg(F.count(F.lit(1)).alias("N"), F.avg("field_len").alias("avgdl")))
    asked = terms.unionByName(excluded_terms).select(*matching.TERM).distinct()
    matched = post.join(bounded_broadcast(asked), matching.TERM, "left_semi")
    df_ = matched.groupBy(*matching.TERM).agg(F.count(F.lit(1)).alias("df"))
    idf = F.log(1 + (F.col("N") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weighted = terms.join(df_, matching.TERM).join(stats, ["index_name", "field"]).withColumn("idf", idf)
    clauses = _clauses(weighted).unionByName(_clauses(excluded_terms.distinct(), excluded=True))
    found = matching.answers(matched.withColumn("marked", F.lit(False)), clauses, size)
    request = Window.partitionBy("request_id")
    ranked = found.withColumn("total_hits", F.sum("hits").over(request)).withColumn(
        "rank", F.row_number().over(request.orderBy(F.desc("score"), "doc_id")))
    return ranked.where(F.col("rank") <= size).select("request_id", F.col("rank").cast("int"), "doc_id", "score", "total_hits")
