"""SQL statements of the search results over ``doc_store`` and ``search_requests`` (DuckDB)."""

# Terms: one Han character, or a run of letters/digits that are not Han (on lower-cased text).
_PAT = r"'\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+'"

_DOCS = """
SELECT index_name, doc_id, version, source,
       CASE WHEN json_type(source, '$.id') = 'VARCHAR' THEN source ->> '$.id' END AS id,
       CASE WHEN json_type(source, '$.title') = 'VARCHAR' THEN source ->> '$.title' END AS title,
       CASE WHEN json_type(source, '$.content') = 'VARCHAR' THEN source ->> '$.content' END AS content
FROM (SELECT DISTINCT index_name, doc_id, version, source FROM doc_store)
WHERE json_valid(source) AND json_type(source) = 'OBJECT'"""

_FIELD_TERMS = f"""
SELECT index_name, doc_id, field, regexp_extract_all(lower(text), {_PAT}) AS terms FROM (
  SELECT index_name, doc_id, 'id' AS field, id AS text FROM ({_DOCS}) WHERE id IS NOT NULL
  UNION ALL SELECT index_name, doc_id, 'title', title FROM ({_DOCS}) WHERE title IS NOT NULL
  UNION ALL SELECT index_name, doc_id, 'content', content FROM ({_DOCS}) WHERE content IS NOT NULL)"""

# The postings table: term frequency and field length per document field and term.
POSTINGS_SQL = f"""
SELECT index_name, doc_id, field, term, CAST(count(*) AS INTEGER) AS tf, CAST(any_value(n) AS INTEGER) AS field_len
FROM (SELECT index_name, doc_id, field, len(terms) AS n, unnest(terms) AS term FROM ({_FIELD_TERMS}))
GROUP BY index_name, doc_id, field, term"""


def _terms(kind: str, field: str = "fields[1]", text: str = "query_text", analysed: bool = True) -> str:
    term = f"unnest(list_distinct(regexp_extract_all(lower({text}), {_PAT})))" if analysed else text
    return f"SELECT request_id, index_name, {field} AS field, {term} AS term FROM search_requests WHERE kind = '{kind}'"


def _hits(terms: str) -> str:
    return f"""SELECT DISTINCT t.request_id, p.doc_id FROM ({POSTINGS_SQL}) p
JOIN ({terms}) t ON t.index_name = p.index_name AND t.field = p.field AND t.term = p.term"""


MATCH_ALL_SQL = f"""
SELECT r.request_id, d.doc_id FROM search_requests r JOIN ({_DOCS}) d ON d.index_name = r.index_name
WHERE r.kind = 'match_all'"""

MATCH_SQL = _hits(_terms("match"))

_MULTI_TERMS = f"""
SELECT request_id, index_name, field, unnest(list_distinct(regexp_extract_all(lower(query_text), {_PAT}))) AS term
FROM (SELECT *, unnest(fields) AS field FROM search_requests WHERE kind = 'multi_match')"""
MULTI_MATCH_SQL = _hits(_MULTI_TERMS)

_ALL_FIELD_TERMS = f"""
SELECT request_id, index_name, field, unnest(list_distinct(regexp_extract_all(lower(query_text), {_PAT}))) AS term
FROM (SELECT *, unnest(['id', 'title', 'content']) AS field FROM search_requests WHERE kind = 'query_string')"""
ALL_FIELDS_SQL = _hits(_ALL_FIELD_TERMS)

TERM_SQL = _hits(_terms("term", analysed=False))

_BOOL_MUST = _hits(_terms("bool"))
_BOOL_NOT = _hits(f"""
SELECT request_id, index_name, exclude_field AS field,
       unnest(list_distinct(regexp_extract_all(lower(exclude_text), {_PAT}))) AS term
FROM search_requests WHERE kind = 'bool' AND exclude_field IS NOT NULL AND exclude_text IS NOT NULL""")
BOOL_SQL = f"SELECT * FROM ({_BOOL_MUST}) EXCEPT SELECT * FROM ({_BOOL_NOT})"


def _term_predicate(kind: str, predicate: str) -> str:
    return f"""SELECT DISTINCT r.request_id, p.doc_id FROM ({POSTINGS_SQL}) p
JOIN search_requests r ON r.kind = '{kind}' AND r.index_name = p.index_name AND r.fields[1] = p.field
WHERE {predicate}"""


PREFIX_SQL = _term_predicate("prefix", "starts_with(p.term, r.query_text)")

WILDCARD_SQL = _term_predicate(
    "wildcard",
    r"""p.term LIKE replace(replace(regexp_replace(r.query_text, '([\\%_])', '\\\1', 'g'), '*', '%'), '?', '_') ESCAPE '\'""")

FUZZY_SQL = _term_predicate(
    "fuzzy", "levenshtein(p.term, r.query_text) <= CASE WHEN length(r.query_text) <= 2 THEN 0 "
             "WHEN length(r.query_text) <= 5 THEN 1 ELSE 2 END")

RANGE_SQL = _term_predicate(
    "range", "NOT (r.index_name = 'log' AND r.fields[1] = 'id') AND (r.range_from IS NULL OR p.term >= r.range_from) "
             "AND (r.range_to IS NULL OR p.term <= r.range_to)") + f"""
UNION
SELECT r.request_id, d.doc_id FROM search_requests r
JOIN (SELECT * FROM (SELECT DISTINCT index_name, doc_id, source FROM doc_store)
      WHERE json_valid(source) AND json_type(source) = 'OBJECT') d ON d.index_name = r.index_name
WHERE r.kind = 'range' AND r.index_name = 'log' AND r.fields[1] = 'id'
  AND json_type(d.source, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
  AND (r.range_from IS NULL OR CAST(d.source ->> '$.id' AS DOUBLE) >= TRY_CAST(r.range_from AS DOUBLE))
  AND (r.range_to IS NULL OR CAST(d.source ->> '$.id' AS DOUBLE) <= TRY_CAST(r.range_to AS DOUBLE))"""

MAX_VIEWS_SQL = f"""
SELECT n.index_name, m.max_views FROM (SELECT DISTINCT index_name FROM doc_store) n LEFT JOIN (
  SELECT index_name, max(CASE WHEN json_type(source, '$.views') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                              THEN CAST(source ->> '$.views' AS DOUBLE) END) AS max_views
  FROM ({_DOCS}) GROUP BY index_name) m USING (index_name)"""

FILTER_BUCKET_COUNTS_SQL = f"""
SELECT r.request_id, count(h.doc_id) AS doc_count FROM search_requests r
LEFT JOIN ({MATCH_SQL}) h USING (request_id) WHERE r.kind = 'match' GROUP BY r.request_id"""

_SCORED_TERMS = f"""
{_terms("match")} UNION ALL {_MULTI_TERMS} UNION ALL {_terms("bool")} UNION ALL {_ALL_FIELD_TERMS}
UNION ALL {_terms("term", analysed=False)}"""

_HITS = f"""
SELECT * FROM ({MATCH_SQL}) UNION SELECT * FROM ({MULTI_MATCH_SQL}) UNION SELECT * FROM ({BOOL_SQL})
UNION SELECT * FROM ({ALL_FIELDS_SQL}) UNION SELECT * FROM ({TERM_SQL})"""

TOP_HITS_SQL = f"""
WITH p AS ({POSTINGS_SQL}),
stats AS (SELECT index_name, field, count(DISTINCT doc_id) AS n, avg(field_len) AS avgdl
          FROM (SELECT DISTINCT index_name, field, doc_id, field_len FROM p) GROUP BY index_name, field),
t AS ({_SCORED_TERMS}),
m AS (SELECT t.request_id, p.* FROM p JOIN t USING (index_name, field, term)),
df AS (SELECT request_id, index_name, field, term, count(DISTINCT doc_id) AS df FROM m GROUP BY ALL),
fs AS (SELECT m.request_id, m.doc_id, m.field,
              sum(ln(1 + (s.n - df.df + 0.5) / (df.df + 0.5)) * m.tf * 2.2
                  / (m.tf + 1.2 * (0.25 + 0.75 * m.field_len / s.avgdl))) AS s
       FROM m JOIN df USING (request_id, index_name, field, term) JOIN stats s USING (index_name, field)
       GROUP BY ALL),
ds AS (SELECT request_id, doc_id, round(max(s), 6) AS score FROM fs GROUP BY ALL),
h AS ({_HITS}),
ranked AS (SELECT h.request_id, h.doc_id, coalesce(ds.score, 0.0) AS score,
                  count(*) OVER (PARTITION BY h.request_id) AS total_hits
           FROM h LEFT JOIN ds USING (request_id, doc_id))
SELECT request_id, CAST(rank AS INTEGER) AS rank, doc_id, score, total_hits FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, doc_id) AS rank FROM ranked)
WHERE rank <= 10"""
