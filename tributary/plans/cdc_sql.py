"""SQL statements of the change-capture results over table ``change_entries`` (DuckDB)."""

_PAYLOAD_TYPE = ('{"event_type":"VARCHAR","sql":"VARCHAR","rows":[{"before":[{"name":"VARCHAR","value":"VARCHAR",'
                 '"updated":"BOOLEAN"}],"after":[{"name":"VARCHAR","value":"VARCHAR","updated":"BOOLEAN"}]}]}')

# Entries once each: refetched copies under later batch ids removed.
DISTINCT_ENTRIES_SQL = """
SELECT DISTINCT logfile, log_offset, entry_type, schema_name, table_name, execute_time, payload FROM change_entries"""

_OK = """(json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.event_type') = 'VARCHAR'
     AND json_type(payload, '$.rows') = 'ARRAY')"""

_SUBSCRIBED = f"""SELECT * FROM ({DISTINCT_ENTRIES_SQL}) WHERE regexp_full_match(schema_name || '.' || table_name, 'test\\..*')"""

_KEPT = f"""SELECT * FROM ({_SUBSCRIBED}) WHERE entry_type NOT IN ('TRANSACTIONBEGIN', 'TRANSACTIONEND')"""

SUBSCRIBED_ENTRIES_SQL = f"SELECT logfile, log_offset, entry_type, schema_name, table_name FROM ({_SUBSCRIBED})"

ENTRIES_WITHOUT_MARKERS_SQL = f"""
SELECT logfile, log_offset, entry_type, schema_name, table_name FROM ({DISTINCT_ENTRIES_SQL})
WHERE entry_type NOT IN ('TRANSACTIONBEGIN', 'TRANSACTIONEND')"""

_DECODED = f"""
SELECT logfile, log_offset, schema_name, table_name, execute_time, p.event_type AS event_type, coalesce(p.rows, []) AS rows
FROM (SELECT *, from_json(payload, '{_PAYLOAD_TYPE}') AS p FROM ({_KEPT}) WHERE {_OK})"""

ENTRY_HEADERS_SQL = f"""
SELECT logfile, log_offset, schema_name, table_name, event_type,
       '================> binlog[' || logfile || ':' || log_offset || '] ,name[' || schema_name || ',' || table_name
       || '] , eventType : ' || event_type AS header
FROM ({_DECODED})"""

_IMAGES = f"""
SELECT logfile, log_offset, CAST(ri AS INTEGER) AS row_index, image, event_type,
       CASE WHEN image = 'before' THEN rows[ri + 1].before ELSE rows[ri + 1].after END AS cols
FROM (SELECT *, unnest(range(len(rows))) AS ri FROM ({_DECODED})),
     (SELECT unnest(['before', 'after']) AS image)
WHERE (event_type = 'DELETE' AND image = 'before') OR (event_type = 'INSERT' AND image = 'after')
   OR event_type NOT IN ('DELETE', 'INSERT')"""

ROW_IMAGES_SQL = f"""
SELECT logfile, log_offset, row_index, image, event_type, CAST(coalesce(len(cols), 0) AS INTEGER) AS n_columns
FROM ({_IMAGES})"""

COLUMN_CHANGES_SQL = f"""
SELECT logfile, log_offset, row_index, image, CAST(ci AS INTEGER) AS column_index, cols[ci + 1].name AS name,
       cols[ci + 1].value AS value, coalesce(cols[ci + 1].updated, false) AS updated
FROM (SELECT *, unnest(range(coalesce(len(cols), 0))) AS ci FROM ({_IMAGES}))"""

_COL_LINES = """list_transform(coalesce({c}, []), lambda x: x.name || ' : ' || coalesce(x.value, '') || '    update=' ||
                CASE WHEN coalesce(x.updated, false) THEN 'true' ELSE 'false' END)"""

CHANGE_REPORT_SQL = f"""
SELECT logfile, log_offset, CAST(ln AS INTEGER) AS line_no, lines[ln + 1] AS text FROM (
  SELECT *, unnest(range(len(lines))) AS ln FROM (
    SELECT logfile, log_offset,
      list_concat(['================> binlog[' || logfile || ':' || log_offset || '] ,name[' || schema_name || ',' ||
                   table_name || '] , eventType : ' || event_type],
                  flatten(list_transform(rows, lambda r:
                    CASE WHEN event_type = 'DELETE' THEN {_COL_LINES.format(c='r.before')}
                         WHEN event_type = 'INSERT' THEN {_COL_LINES.format(c='r.after')}
                         ELSE list_concat(['-------> before'], {_COL_LINES.format(c='r.before')},
                                          ['-------> after'], {_COL_LINES.format(c='r.after')}) END))) AS lines
    FROM ({_DECODED})))"""

SOURCE_ENTRIES_SQL = DISTINCT_ENTRIES_SQL

CHANGE_COUNTS_SQL = f"""
SELECT schema_name, table_name, p.event_type AS event_type,
       to_timestamp((epoch_us(execute_time) // 3600000000) * 3600) AS hour,
       count(*) AS entries, CAST(sum(coalesce(len(p.rows), 0)) AS BIGINT) AS changed_rows
FROM (SELECT *, from_json(payload, '{_PAYLOAD_TYPE}') AS p FROM ({DISTINCT_ENTRIES_SQL})
      WHERE entry_type = 'ROWDATA' AND {_OK})
GROUP BY ALL"""

_PERSON_ROWS = f"""
SELECT logfile, log_offset, ri, p.event_type AS event_type, p.rows[ri + 1] AS r FROM (
  SELECT *, unnest(range(len(p.rows))) AS ri FROM (
    SELECT *, from_json(payload, '{_PAYLOAD_TYPE}') AS p FROM ({DISTINCT_ENTRIES_SQL})
    WHERE entry_type = 'ROWDATA' AND schema_name = 'test' AND table_name = 'person' AND {_OK}))"""

_ID = "list_filter(coalesce({img}, []), lambda c: c.name = 'id')[1].value"

MIRROR_TABLE_SQL = f"""
WITH ops AS (
  SELECT {_ID.format(img='r.after')} AS id, logfile, log_offset, ri, 'set' AS op, r.after AS image
  FROM ({_PERSON_ROWS}) WHERE event_type IN ('INSERT', 'UPDATE')
  UNION ALL
  SELECT {_ID.format(img='r.before')}, logfile, log_offset, ri, 'remove', NULL
  FROM ({_PERSON_ROWS}) WHERE event_type IN ('INSERT', 'UPDATE')
    AND {_ID.format(img='r.before')} IS DISTINCT FROM {_ID.format(img='r.after')} AND {_ID.format(img='r.before')} IS NOT NULL
  UNION ALL
  SELECT {_ID.format(img='r.before')}, logfile, log_offset, ri, 'remove', NULL
  FROM ({_PERSON_ROWS}) WHERE event_type = 'DELETE'
), last AS (
  SELECT * FROM ops WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY logfile DESC, log_offset DESC, ri DESC) = 1
)
SELECT id,
       list_filter(image, lambda c: c.name = 'name')[1].value AS name,
       list_filter(image, lambda c: c.name = 'age')[1].value AS age,
       list_filter(image, lambda c: c.name = 'height')[1].value AS height,
       list_filter(image, lambda c: c.name = 'gender')[1].value AS gender
FROM last WHERE op = 'set'"""

_ALL_ROWS = f"""
SELECT schema_name, table_name, execute_time, logfile, log_offset, ri, p.event_type AS event_type, p.rows[ri + 1] AS r FROM (
  SELECT *, unnest(range(len(p.rows))) AS ri FROM (
    SELECT *, from_json(payload, '{_PAYLOAD_TYPE}') AS p FROM ({DISTINCT_ENTRIES_SQL})
    WHERE entry_type = 'ROWDATA' AND {_OK}))"""

# Every table's rows at the end of the log, one row per (table, id, column) of the last image.
MIRRORED_TABLE_CELLS_SQL = f"""
WITH ops AS (
  SELECT schema_name, table_name, {_ID.format(img='r.after')} AS id, logfile, log_offset, ri, 'set' AS op, r.after AS image
  FROM ({_ALL_ROWS}) WHERE event_type IN ('INSERT', 'UPDATE')
  UNION ALL
  SELECT schema_name, table_name, {_ID.format(img='r.before')}, logfile, log_offset, ri, 'remove', NULL
  FROM ({_ALL_ROWS}) WHERE event_type IN ('INSERT', 'UPDATE')
    AND {_ID.format(img='r.before')} IS DISTINCT FROM {_ID.format(img='r.after')} AND {_ID.format(img='r.before')} IS NOT NULL
  UNION ALL
  SELECT schema_name, table_name, {_ID.format(img='r.before')}, logfile, log_offset, ri, 'remove', NULL
  FROM ({_ALL_ROWS}) WHERE event_type = 'DELETE'
), last AS (
  SELECT * FROM ops WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY schema_name, table_name, id ORDER BY logfile DESC, log_offset DESC, ri DESC) = 1
)
SELECT schema_name, table_name, id, CAST(ci AS INTEGER) AS column_index, image[ci + 1].name AS column_name,
       image[ci + 1].value AS value
FROM (SELECT *, unnest(range(len(image))) AS ci FROM last WHERE op = 'set')"""

# Every version of every captured row and column, with the times between which it held.
ROW_HISTORY_SQL = f"""
WITH ops AS (
  SELECT schema_name, table_name, {_ID.format(img='r.after')} AS id, execute_time, logfile, log_offset, ri, 1 AS starts, r.after AS image
  FROM ({_ALL_ROWS}) WHERE event_type IN ('INSERT', 'UPDATE')
  UNION ALL
  SELECT schema_name, table_name, {_ID.format(img='r.before')}, execute_time, logfile, log_offset, ri, 0, NULL
  FROM ({_ALL_ROWS}) WHERE event_type = 'DELETE' OR (event_type IN ('INSERT', 'UPDATE')
    AND {_ID.format(img='r.before')} IS DISTINCT FROM {_ID.format(img='r.after')})
), placed AS (
  SELECT *, sum(starts) OVER w AS version, lead(execute_time) OVER w AS valid_to FROM ops WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY schema_name, table_name, id ORDER BY logfile, log_offset, ri)
)
SELECT schema_name, table_name, id, CAST(version AS INTEGER) AS version, c.name AS column_name, c.value AS value, execute_time AS valid_from, valid_to
FROM (SELECT *, unnest(image) AS c FROM placed WHERE starts = 1)"""

# Transactions of each log file: the entries between a begin marker and the next marker.
TRANSACTIONS_SQL = f"""
WITH entries AS ({DISTINCT_ENTRIES_SQL}), data AS (
  SELECT logfile, log_offset, json_array_length(payload, '$.rows') AS n, 0 AS bad FROM entries WHERE entry_type = 'ROWDATA' AND {_OK}
  UNION ALL SELECT logfile, log_offset, 0, 1 FROM entries WHERE entry_type = 'ROWDATA' AND NOT coalesce({_OK}, false)
), markers AS (
  SELECT logfile, log_offset, entry_type, execute_time, lead(log_offset) OVER w AS next_offset, lead(entry_type) OVER w AS next_type
  FROM entries WHERE entry_type <> 'ROWDATA' WINDOW w AS (PARTITION BY logfile ORDER BY log_offset))
SELECT m.logfile, m.log_offset AS begin_offset, CASE WHEN next_type = 'TRANSACTIONEND' THEN next_offset END AS end_offset, execute_time,
       count(d.log_offset) AS entries, CAST(coalesce(sum(d.n), 0) AS BIGINT) AS changed_rows, CAST(coalesce(sum(d.bad), 0) AS BIGINT) AS bad_entries
FROM markers m LEFT JOIN data d ON d.logfile = m.logfile AND d.log_offset > m.log_offset AND (next_offset IS NULL OR d.log_offset < next_offset)
WHERE entry_type = 'TRANSACTIONBEGIN' GROUP BY ALL"""

_AMOUNT = r"CASE WHEN regexp_full_match({0}, '[+-]?[0-9]{{1,16}}([.][0-9]{{1,2}})?') THEN CAST({0} AS DECIMAL(18,2)) END"

# Orders with the sum of their payments, from the last image of every row.
ORDER_BALANCES_SQL = f"""
WITH cells AS (SELECT * FROM ({MIRRORED_TABLE_CELLS_SQL}) WHERE schema_name = 'shop'), orders AS (
  SELECT id, max(value) FILTER (column_name = 'cust_id') AS cust_id, max(value) FILTER (column_name = 'status') AS status,
         max(value) FILTER (column_name = 'amount') AS amount FROM cells WHERE table_name = 'orders' GROUP BY id
), payment AS (
  SELECT id, max(value) FILTER (column_name = 'order_id') AS order_id, max(value) FILTER (column_name = 'amount') AS amount
  FROM cells WHERE table_name = 'payment' GROUP BY id
), paid AS (SELECT order_id, count(*) AS n, coalesce(sum({_AMOUNT.format('amount')}), 0) AS total FROM payment GROUP BY order_id)
SELECT o.id, cust_id, status, {_AMOUNT.format('o.amount')} AS amount, coalesce(n, 0) AS payments, coalesce(total, 0) AS paid,
       {_AMOUNT.format('o.amount')} - coalesce(total, 0) AS due
FROM orders o LEFT JOIN paid p ON p.order_id = o.id"""
