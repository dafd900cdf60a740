"""SQL statements of the person-record results, for cross-checking in DuckDB.

Each constant reads the raw table ``topic_records`` and states the result of the
job of the same name in :mod:`tributary.plans.persons`.
"""


def _person_lines_sql(trim: bool) -> str:
    def fld(i: int) -> str:
        raw = f"parts[{i}]"
        return f"regexp_replace({raw}, '^[\\x00-\\x20]+|[\\x00-\\x20]+\\z', '', 'g')" if trim else raw

    return f"""
SELECT partition, "offset", ts,
       CASE WHEN err IS NULL THEN f_name END AS name,
       CASE WHEN err IS NULL THEN age_i END AS age,
       CASE WHEN err IS NULL THEN height_i END AS height,
       CASE WHEN err IS NULL THEN f_gender END AS gender,
       err AS error
FROM (
  SELECT *, CASE WHEN n < 4 THEN 'fields' WHEN age_i IS NULL THEN 'age'
                 WHEN height_i IS NULL THEN 'height' END AS err
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(f_age, '[+-]?[0-9]+') THEN TRY_CAST(f_age AS INTEGER) END AS age_i,
      CASE WHEN regexp_full_match(f_height, '[+-]?[0-9]+') THEN TRY_CAST(f_height AS INTEGER) END AS height_i
    FROM (
      SELECT partition, "offset", ts, len(parts) AS n,
             {fld(1)} AS f_name, {fld(2)} AS f_age, {fld(3)} AS f_height, {fld(4)} AS f_gender
      FROM (
        SELECT partition, "offset", ts,
               CASE WHEN regexp_replace(value, ',+\\z', '') = '' THEN []::VARCHAR[]
                    ELSE string_split(regexp_replace(value, ',+\\z', ''), ',') END AS parts
        FROM (SELECT DISTINCT partition, "offset", ts, value FROM topic_records)
        WHERE value IS NOT NULL AND value <> ''
      )
    )
  )
)"""


# Every distinct non-empty topic line parsed, fields trimmed; errors kept.
PARSED_PERSON_LINES_SQL = _person_lines_sql(True)
# The good person records, fields trimmed.
PERSONS_TRIMMED_SQL = f"SELECT * EXCLUDE (error) FROM ({PARSED_PERSON_LINES_SQL}) WHERE error IS NULL"
# The good person records, fields as written.
PERSONS_RAW_SQL = f"SELECT * EXCLUDE (error) FROM ({_person_lines_sql(False)}) WHERE error IS NULL"

CLASSIFIED_PERSONS_SQL = f"""
SELECT partition, "offset", name, age,
       CASE WHEN age > 17 THEN 'adult' ELSE 'young' END AS label,
       CASE WHEN age > 17 THEN 'pass' ELSE 'Intercept' END AS verdict
FROM ({PERSONS_TRIMMED_SQL})"""

CONNECTED_BRANCHES_SQL = f"""
SELECT partition, "offset", CASE WHEN age >= 18 THEN 'Adult' ELSE 'young' END AS side, name, gender,
       CASE WHEN age >= 18 THEN NULL ELSE height END AS height
FROM ({PERSONS_RAW_SQL})"""

FIRST_RECORD_PER_NAME_SQL = f"""
SELECT name, partition, "offset", age, height, gender FROM ({PERSONS_TRIMMED_SQL})
QUALIFY row_number() OVER (PARTITION BY name ORDER BY ts, partition, "offset") = 1"""

DISTINCT_PERSONS_SQL = f"SELECT DISTINCT name, age, height, gender FROM ({PERSONS_TRIMMED_SQL})"

MINOR_RECORDS_SQL = f"""
SELECT partition, "offset", name, age, height, gender FROM ({PERSONS_TRIMMED_SQL}) WHERE age < 18"""

COUNT_PER_NAME_GENDER_SQL = f"""
SELECT name, gender, count(*) AS count FROM ({PERSONS_TRIMMED_SQL}) GROUP BY name, gender"""

MAX_HEIGHT_PER_AGE_SQL = f"SELECT age, max(height) AS max_height FROM ({PERSONS_RAW_SQL}) GROUP BY age"

LEAST_RECORD_PER_GENDER_SQL = f"""
SELECT gender, partition, "offset", name, age, height FROM ({PERSONS_TRIMMED_SQL})
QUALIFY row_number() OVER (PARTITION BY gender ORDER BY age, height, ts, partition, "offset") = 1"""

AGE_SUM_MIN_HEIGHT_PER_GENDER_SQL = f"""
SELECT gender, CAST(sum(age) AS BIGINT) AS sum_age, min(height) AS min_height
FROM ({PERSONS_TRIMMED_SQL}) GROUP BY gender"""

HEIGHT_SUM_PER_NAME_GENDER_SQL = f"""
SELECT name, gender, CAST(sum(height) AS BIGINT) AS total_height, count(*) AS records
FROM ({PERSONS_TRIMMED_SQL}) GROUP BY name, gender"""

PERSON_COUNTERS_SQL = f"""
SELECT count(*) AS total, count(*) FILTER (WHERE age > 17) AS adult, count(*) FILTER (WHERE age <= 17) AS young
FROM ({PERSONS_TRIMMED_SQL})"""

_NUMBERED = f"""
SELECT *, row_number() OVER (PARTITION BY name ORDER BY ts, partition, "offset") AS n,
       lag(height) OVER (PARTITION BY name ORDER BY ts, partition, "offset") AS prev
FROM ({PERSONS_TRIMMED_SQL})"""

HEIGHT_ALERTS_SQL = f"""
SELECT partition, "offset", name, height, alert FROM (
  SELECT *, CASE WHEN height < 175 OR height > 180
                 THEN 'your height is not standard,please be care of yourself'
                 WHEN prev > 0 AND abs(CAST(height AS BIGINT) - prev) > 10
                 THEN 'your height change big,over the range of threshold' END AS alert
  FROM ({_NUMBERED})) WHERE alert IS NOT NULL"""

NAMED_HEIGHT_ALERTS_SQL = f"""
SELECT partition, "offset", name, height, alert FROM (
  SELECT *, CASE WHEN n = 1 AND (height < 175 OR height > 180)
                 THEN name || ', ' || 'your height is not standard,please be care of yourself'
                 WHEN n = 1 THEN NULL
                 WHEN height < 175 OR height > 180
                 THEN name || ',' || 'your height is not standard,please be care of yourself'
                 WHEN abs(CAST(height AS BIGINT) - prev) > 10
                 THEN name || ',' || 'your height change big,over the range of threshold' END AS alert
  FROM ({_NUMBERED})) WHERE alert IS NOT NULL"""

AGE_PLUS_HEIGHT_SQL = f"""
SELECT partition, "offset", name,
       CAST(((CAST(age AS BIGINT) + height + 2147483648) & 4294967295) - 2147483648 AS INTEGER) AS total
FROM ({PERSONS_TRIMMED_SQL})"""

RENDERED_PERSONS_SQL = f"""
SELECT partition, "offset", 'Person(' || name || ',' || age || ',' || height || ',' || gender || ')' AS text
FROM ({PERSONS_RAW_SQL})"""

ROUTED_PERSONS_SQL = f"""
SELECT partition, "offset", name, age, CASE WHEN age >= 18 THEN 'main' ELSE 'younger' END AS route
FROM ({PERSONS_RAW_SQL})"""

CONSOLE_LINES_SQL = f"""
SELECT partition, "offset", 'adult->' || 'Person(' || name || ',' || age || ',' || height || ',' || gender || ')' AS line
FROM ({PERSONS_TRIMMED_SQL})"""

LATEST_MINOR_PER_NAME_SQL = f"""
SELECT 'persons' AS hash, name AS field,
       'Person(' || name || ',' || age || ',' || height || ',' || gender || ')' AS value
FROM ({PERSONS_RAW_SQL}) WHERE age < 18
QUALIFY row_number() OVER (PARTITION BY name ORDER BY ts DESC, partition DESC, "offset" DESC) = 1"""

HASH_LOOKUP_SQL = f"""
SELECT p.name, s.value FROM (SELECT DISTINCT trim(name) AS name FROM residents) p
LEFT JOIN ({LATEST_MINOR_PER_NAME_SQL}) s ON s.field = p.name"""

_TALLEST = """row_number() OVER (PARTITION BY name, b
                                  ORDER BY height DESC, ts DESC, partition DESC, "offset" DESC) = 1"""

TALLEST_PER_TUMBLING_TIME_WINDOW_SQL = f"""
SELECT name, to_timestamp(b * 10) AS window_start, to_timestamp(b * 10 + 10) AS window_end,
       partition, "offset", age, height, gender
FROM (SELECT *, epoch_us(ts) // 10000000 AS b FROM ({PERSONS_TRIMMED_SQL}))
QUALIFY {_TALLEST}"""

TALLEST_PER_SLIDING_TIME_WINDOW_SQL = f"""
SELECT name, to_timestamp(b * 5) AS window_start, to_timestamp(b * 5 + 10) AS window_end,
       partition, "offset", age, height, gender
FROM (SELECT *, unnest([epoch_us(ts) // 5000000 - 1, epoch_us(ts) // 5000000]) AS b
      FROM ({PERSONS_TRIMMED_SQL}))
QUALIFY {_TALLEST}"""

_NUMBERED_ONLY = f"""
SELECT *, row_number() OVER (PARTITION BY name ORDER BY ts, partition, "offset") AS n
FROM ({PERSONS_TRIMMED_SQL})"""

TALLEST_PER_TUMBLING_COUNT_WINDOW_SQL = f"""
SELECT name, window_index, partition, "offset", age, height, gender FROM (
  SELECT *, count(*) OVER (PARTITION BY name, window_index) AS size,
         row_number() OVER (PARTITION BY name, window_index ORDER BY height DESC, n DESC) AS pick
  FROM (SELECT *, CAST((n - 1) // 3 + 1 AS BIGINT) AS window_index FROM ({_NUMBERED_ONLY})))
WHERE size = 3 AND pick = 1"""

TALLEST_PER_SLIDING_COUNT_WINDOW_SQL = f"""
SELECT e.name, e.n AS record_number, m.partition, m."offset", m.age, m.height, m.gender
FROM ({_NUMBERED_ONLY}) e JOIN ({_NUMBERED_ONLY}) m
  ON m.name = e.name AND m.n BETWEEN greatest(1, e.n - 4) AND e.n
WHERE e.n % 2 = 0
QUALIFY row_number() OVER (PARTITION BY e.name, e.n ORDER BY m.height DESC, m.n DESC) = 1"""

DISTINCT_SORTED_GROUP_SQL = f"SELECT DISTINCT name, gender, height, age FROM ({PERSONS_TRIMMED_SQL})"

ADULT_BRANCH_SQL = f"""SELECT partition, "offset", name, gender FROM ({PERSONS_RAW_SQL}) WHERE age >= 18"""

ADULTS_LABELLED_SQL = f"""
SELECT partition, "offset", name, age, height, gender, 'adult=>' AS label FROM ({PERSONS_RAW_SQL}) WHERE age > 17"""

BRANCH_UNION_SQL = f"""
SELECT partition, "offset", CASE WHEN age < 18 THEN 'young' ELSE 'Adult' END AS branch, name, age, height, gender
FROM ({PERSONS_RAW_SQL})"""

RUNNING_CLASS_COUNT_SQL = f"""
SELECT partition, "offset", class,
       row_number() OVER (PARTITION BY class ORDER BY ts, partition, "offset") AS running_count
FROM (SELECT *, CASE WHEN age > 17 THEN 'adult' ELSE 'young' END AS class FROM ({PERSONS_TRIMMED_SQL}))"""

APPENDED_PERSON_ROWS_SQL = f"SELECT name, age, height, gender FROM ({PERSONS_RAW_SQL})"

RELAYED_MESSAGES_SQL = f"""
SELECT partition AS source_partition, "offset" AS source_offset,
       'Person(' || name || ',' || age || ',' || height || ',' || gender || ')' AS value
FROM ({PERSONS_RAW_SQL})"""

DISTINCT_TOPIC_RECORDS_SQL = """
SELECT DISTINCT partition, "offset", key, value, ts FROM topic_records"""

ALL_TOPIC_RECORDS_SQL = """SELECT partition, "offset", key, value, ts FROM topic_records"""

TOPIC_OFFSET_RANGES_SQL = """
SELECT partition, min("offset") AS min_offset, max("offset") AS max_offset, count(*) AS records,
       max("offset") - min("offset") + 1 - count(*) AS gaps, min(ts) AS min_ts, max(ts) AS max_ts
FROM (SELECT DISTINCT partition, "offset", ts FROM topic_records) GROUP BY partition"""

LATE_RECORDS_SQL = """
SELECT partition, "offset", ts, high_ts, (epoch_us(high_ts) - epoch_us(ts)) / 1e6 AS lag_seconds FROM (
  SELECT *, max(ts) OVER (PARTITION BY partition ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_ts
  FROM (SELECT DISTINCT partition, "offset", ts FROM topic_records))
WHERE ts < high_ts - INTERVAL 10 MINUTE"""

# Good records whose producer key is missing or differs from the parsed name.
KEY_AUDIT_SQL = f"""
SELECT p.partition, p."offset", k.key, p.name,
       CASE WHEN k.key IS NULL THEN 'unkeyed' WHEN lower(k.key) = lower(p.name) THEN 'case' ELSE 'mismatch' END AS status
FROM ({PERSONS_TRIMMED_SQL}) p
JOIN (SELECT DISTINCT partition, "offset", key FROM topic_records) k USING (partition, "offset")
WHERE k.key IS DISTINCT FROM p.name"""

# Alerts by the state of each name on each topic partition, in offset order.
PARTITION_ALERTS_SQL = f"""
SELECT * FROM (
  SELECT partition, "offset", name, height,
         CASE WHEN (height < 175 OR height > 180) AND prev IS NULL THEN name || ', your height is not standard,please be care of yourself'
              WHEN height < 175 OR height > 180 THEN name || ',your height is not standard,please be care of yourself'
              WHEN abs(CAST(height AS BIGINT) - prev) > 10 THEN name || ',your height change big,over the range of threshold' END AS alert
  FROM (SELECT *, lag(height) OVER (PARTITION BY partition, name ORDER BY "offset") AS prev FROM ({PERSONS_TRIMMED_SQL})))
WHERE alert IS NOT NULL"""
