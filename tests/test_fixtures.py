"""Edge cases on small rows built in the test (all values are made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from tributary.functions.tokens import whitespace_tokens
from tributary.operators import bitmap, lookups, records, windows
from tributary.operators.ordered import prefix_before, running_count
from tributary.sources.logs import parse_log_lines


def _topic(spark, values):
    rows = [(0, i, None, v, dt.datetime(2026, 3, 2) + dt.timedelta(seconds=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset bigint, key string, value string, ts timestamp")


def test_person_line_parsing_edges(spark):
    values = ["amy, 17,170,f", "amy,17,170,f,extra", "amy,17", "amy,x,170,f", "amy,17,170,", "amy,17,170,,",
              "bo,1,2,,x", "cy,+5,007,m", "dee,99999999999,1,f", "eve,1,1e3,f", "\tfay\r,2,3, g "]
    got = {r["offset"]: (r["name"], r["age"], r["height"], r["gender"], r["error"])
           for r in records.parse_person_lines(_topic(spark, values), trim=True).collect()}
    assert got[0] == ("amy", 17, 170, "f", None)
    assert got[1] == ("amy", 17, 170, "f", None)
    assert got[2][4] == "fields" and got[3][4] == "age" and got[4][4] == "fields" and got[5][4] == "fields"
    assert got[6] == ("bo", 1, 2, "", None)
    assert got[7] == ("cy", 5, 7, "m", None)
    assert got[8][4] == "age" and got[9][4] == "height"
    assert got[10] == ("fay", 2, 3, "g", None)
    raw = {r["offset"]: r["error"] for r in records.parse_person_lines(_topic(spark, values), trim=False).collect()}
    assert raw[0] == "age"


def test_whitespace_tokens(spark):
    df = spark.createDataFrame([(" a  b ",), ("",), ("   ",), ("x\ty\n",)], "line string")
    got = [r[0] for r in df.select(whitespace_tokens(F.col("line"))).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["x", "y"]]


def test_bitmap_membership(spark):
    ids = spark.createDataFrame([(1,), (63,), (64,), (4_000_000_000,)], "id bigint")
    bm = bitmap.build_bitmap(ids)
    words = {r["word_index"]: r["bits"] for r in bm.collect()}
    assert words[0] == -(1 << 63) + 2
    probes = spark.createDataFrame([(p,) for p in [1, 63, 64, 4_000_000_000, -1, 0, 2, 4_000_000_001]], "probe bigint")
    present = {r["probe"]: r["present"] for r in bitmap.contains(bm, probes).collect()}
    assert sorted(p for p, v in present.items() if v) == [1, 63, 64, 4_000_000_000]
    assert not any(present[p] for p in [-1, 0, 2, 4_000_000_001])


def test_dictionary_decode_last_write_wins_and_misses(spark):
    residents = spark.createDataFrame([(102, 1, "lisa", 2, "beijing"), (101, 2, "peter", 1, "shanghai"),
                                       (103, 3, "john", 2, "chengdu"), (104, 4, "ann", 9, None),
                                       (105, 5, "bob", None, "x")], "id bigint, seq bigint, name string, gender_code int, address string")
    codes = spark.createDataFrame([(0, 1, "f"), (1, 2, "m"), (2, 2, "male")], "seq bigint, code int, gender string")
    got = {r["id"]: r["gender"] for r in lookups.decode(residents, codes).collect()}
    assert got == {102: "male", 101: "f", 103: "male", 104: "o", 105: "o"}
    as_of = spark.createDataFrame([(10, 1, "a", 2, "x"), (1, 1, "b", 2, "x")], "id bigint, seq bigint, name string, gender_code int, address string")
    codes2 = spark.createDataFrame([(0, 2, "m"), (5, 2, "male")], "seq bigint, code int, gender string")
    assert {r["id"]: r["gender"] for r in lookups.as_of_decode(as_of, codes2).collect()} == {10: "m", 1: "m"}


def test_log_line_content_stops_at_third_comma(spark):
    lines = spark.createDataFrame([("f", 1, "1,5,a,b"), ("f", 2, "#c"), ("f", 3, "1,t123,x"), ("f", 3, "1,t123,x")],
                                  "file_name string, line_no bigint, line string")
    got = {r["line_no"]: (r["content"], r["text"], r["error"]) for r in parse_log_lines(lines).collect()}
    assert got == {1: ("a", "id=1,time=5,content=a", None), 2: (None, None, "fields"), 3: (None, None, "time")}


def test_window_winner_later_record_wins_ties(spark):
    rows = [(0, i, "n", 20, h, "f", dt.datetime(2026, 3, 2) + dt.timedelta(seconds=i)) for i, h in enumerate([170, 180, 180, 150])]
    recs = spark.createDataFrame(rows, "partition int, offset bigint, name string, age int, height int, gender string, ts timestamp")
    tumbling = windows.time_window_max(recs, "name", "10 seconds").collect()
    assert [r["offset"] for r in tumbling] == [2]
    counted = windows.count_window_max(recs, "name", 3, ["ts", "partition", "offset"]).collect()
    assert [(r["window_index"], r["offset"]) for r in counted] == [(1, 2)]
    sliding = windows.sliding_count_window_max(recs, "name", 5, 2, ["ts", "partition", "offset"]).collect()
    assert sorted((r["record_number"], r["offset"]) for r in sliding) == [(2, 1), (4, 2)]


def test_running_count_and_prefix_across_buckets(spark):
    # Made-up rows: one hot key spread over many order values, and a cold key.
    rows = [("hot", i, i % 7) for i in range(300)] + [("cold", i, 1) for i in range(0, 300, 50)]
    df = spark.createDataFrame(rows, "k string, o bigint, v bigint")
    numbered = running_count(df, ["k"], ["o"], out="n", buckets=5)
    assert {(r["k"], r["o"]): r["n"] for r in numbered.collect()} == \
        {**{("hot", i): i + 1 for i in range(300)}, **{("cold", o): j + 1 for j, o in enumerate(range(0, 300, 50))}}
    pref = prefix_before(df, ["k"], ["o"], [("s", F.col("v"), "sum"), ("m", F.col("v"), "max")], buckets=5)
    got = {(r["k"], r["o"]): (r["s"], r["m"]) for r in pref.collect()}
    assert got[("hot", 0)] == (0, None)
    assert got[("hot", 299)] == (sum(i % 7 for i in range(299)), 6)
    assert got[("cold", 250)] == (5, 1)


def test_scan_select_by_name(spark, small):
    from tributary.sources.tables import read_table, scan_select
    read_table(spark, small, "text_lines").createOrReplaceTempView("lines_by_name")
    got = scan_select(spark, "lines_by_name", "line")
    assert got.columns == ["line"] and got.count() == read_table(spark, small, "text_lines").count()


def test_previous_record_across_ranges_with_null_values_and_keys(spark):
    from tributary.operators.alerts import with_previous

    rows = [("a", -5, 1), ("a", -3, None), ("a", -1, 3), ("a", 2, 4), ("a", 6, None), ("a", 7, 5), ("b", 4, 8), ("c", -9, None), ("c", 9, 6),
            (None, 1, 9), (None, 2, 9)]
    df = spark.createDataFrame(rows, "k string, o int, v int").repartition(3)
    # Rows without a key are kept, but their numbers mean nothing.
    found = {(r.k, r.o): (r.v, r.k and r._n, r.before) for r in with_previous(df, "k", ["o"], "v", "before").collect()}
    assert found == {("a", -5): (1, 1, None), ("a", -3): (None, 2, 1), ("a", -1): (3, 3, None), ("a", 2): (4, 4, 3), ("a", 6): (None, 5, 4),
                     ("a", 7): (5, 6, None), ("b", 4): (8, 1, None), ("c", -9): (None, 1, None), ("c", 9): (6, 2, None),
                     (None, 1): (9, None, None), (None, 2): (9, None, None)}
    assert with_previous(df.limit(0), "k", ["o"], "v", "before").count() == 0
