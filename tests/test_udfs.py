import random

import pandas as pd
import pytest

from tributary.plans import person_sql as q
from tributary.plans import udfs
from tributary.streaming import steps
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["small", "odd"])
def test_group_fold_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(udfs.group_reduce_udf(spark, root), root,
                udfs.NAME_HEIGHT_FOLD_SQL)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_keyed_steps_match_alert_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(udfs.keyed_state_udf(spark, root), root, q.NAMED_HEIGHT_ALERTS_SQL)


def test_unordered_fold_combines_per_task(spark):
    from tributary.operators.folds import fold_groups
    # Made-up rows for the test: one hot key and a few cold ones.
    rows = [("hot", i) for i in range(500)] + [("a", 1), ("b", 2), ("b", 3)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(7)
    def add(rows, by, col):
        return rows.groupby(by, sort=False)[col].sum().rename("s").reset_index()

    total = fold_groups(df, ["k"], lambda r, by: add(r, by, "v"), lambda p, by: add(p, by, "s"), "s bigint")
    assert {r["k"]: r["s"] for r in total.collect()} == {"hot": sum(range(500)), "a": 1, "b": 5}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_source_collection_bands(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(udfs.source_collection(spark, root), root,
                udfs.AGE_BAND_COUNTS_SQL)


def test_group_fold_with_groups_spanning_batches(spark, small):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert_same(udfs.group_reduce_udf(spark, small), small, udfs.NAME_HEIGHT_FOLD_SQL)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")


def test_rows_of_a_frequent_key_are_sorted_in_runs():
    rng = random.Random(3)
    rows = [{"ts": pd.Timestamp(rng.randrange(40), unit="s", tz="UTC"), "offset": k, "name": rng.choice(["a", None])} for k in range(3000)]
    frames = (pd.DataFrame(rows[at:at + 70]) for at in range(0, len(rows), 70))
    found = steps.in_order(frames, ["ts", "offset"], limit=200)
    assert list(found) == sorted(rows, key=lambda row: (row["ts"], row["offset"]))
    assert list(steps.in_order(iter([]), ["ts"])) == []


def test_few_rows_of_a_key_are_sorted_with_nulls_last():
    rows = [{"ts": ts, "offset": offset} for ts, offset in [(None, 2.0), (3.0, None), (3.0, 5.0), (None, 1.0), (1.0, 9.0)]]
    frames = [pd.DataFrame(rows[:2]), pd.DataFrame(rows[2:])]
    found = [row["offset"] for row in steps.in_order(iter(frames), ["ts", "offset"])]
    assert found[:2] == [9.0, 5.0] and pd.isna(found[2]) and found[3:] == [1.0, 2.0]


def test_keys_without_outputs_send_no_frames():
    class Saved:
        value = None

        def getValueState(self, name, schema):
            return self

        def get(self):
            return self.value

        def update(self, value):
            self.value = value

    def step(row, state):
        count = (state or 0) + 1
        return ([{"count": count}] if count % 3 == 0 else []), count

    saved = Saved()
    keyed = steps.KeyedSteps(step, ["n"], ["count", "note"])
    keyed.init(saved)

    def outputs(rows):
        frames = keyed.handleInputRows(("a",), iter([pd.DataFrame({"n": range(rows)})]), None)
        return [frame.to_dict("records") for frame in frames]

    assert outputs(2) == []
    assert outputs(4) == [[{"count": 3, "note": None}, {"count": 6, "note": None}]]
    assert saved.get() == ("6",)
