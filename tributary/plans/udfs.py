"""Jobs that run user functions: group folds, keyed step functions and literal rows."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import folds, records
from tributary.operators.alerts import named_alert_step
from tributary.operators.lookups import bounded_broadcast
from tributary.plans.person_sql import PERSONS_TRIMMED_SQL
from tributary.sources.collection import from_rows
from tributary.sources.tables import read_table

ORDER = records.RECORD_ORDER

# Per name: record count, summed height and the height of the last record in record order.
NAME_HEIGHT_FOLD_SQL = f"""
SELECT name, count(*) AS records, CAST(sum(height) AS BIGINT) AS total_height,
       arg_max(height, (ts, partition, "offset")) AS last_height
FROM ({PERSONS_TRIMMED_SQL}) GROUP BY name"""

# Record counts per age band of the literal band table.
AGE_BAND_COUNTS_SQL = f"""
SELECT b.band, count(*) AS records FROM ({PERSONS_TRIMMED_SQL}) r
JOIN (VALUES ('child', -2147483648, 12), ('teen', 13, 17), ('adult', 18, 64), ('senior', 65, 2147483647))
     b(band, low, high) ON r.age BETWEEN b.low AND b.high
GROUP BY b.band"""


def _persons(spark: SparkSession, root: str) -> DataFrame:
    return records.person_records(read_table(spark, root, "topic_records"), trim=True)


def _fold_heights(rows: pd.DataFrame, by: list[str]) -> pd.DataFrame:
    """Per group: record count, summed height and the last height (rows arrive in record order)."""
    g = rows.groupby(by, sort=False, dropna=False)["height"]
    return pd.DataFrame({"records": g.size(), "total_height": g.sum().astype("int64"),
                         "last_height": g.last()}).reset_index()


def _merge_heights(parts: pd.DataFrame, by: list[str]) -> pd.DataFrame:
    g = parts.groupby(by, sort=False, dropna=False)
    return pd.DataFrame({"records": g["records"].sum(), "total_height": g["total_height"].sum(),
                         "last_height": g["last_height"].last()}).reset_index()


def group_reduce_udf(spark: SparkSession, root: str) -> DataFrame:
    """A user fold per name, in record order: count, summed height and the last height."""
    recs = _persons(spark, root).select("name", "height", *ORDER)
    return folds.fold_groups(recs, ["name"], _fold_heights, _merge_heights,
                             "records bigint, total_height bigint, last_height int", order=ORDER,
                             bounds_from=read_table(spark, root, "topic_records"))


def keyed_state_udf(spark: SparkSession, root: str, step=named_alert_step) -> DataFrame:
    """A user step function over per-name state, called once per record in record order."""
    recs = _persons(spark, root).select("partition", "offset", "name", "height", *[c for c in ORDER if c not in ("partition", "offset")])
    return folds.keyed_steps(recs, "name", ORDER, step,
                             "partition int, offset bigint, name string, height int, alert string")


AGE_BANDS = [("child", -2147483648, 12), ("teen", 13, 17), ("adult", 18, 64), ("senior", 65, 2147483647)]


def source_collection(spark: SparkSession, root: str) -> DataFrame:
    """A typed literal table (age bands, given in code) joined with the person records: count per band."""
    bands = bounded_broadcast(from_rows(spark, AGE_BANDS, "band string, low int, high int"))
    recs = _persons(spark, root)
    joined = recs.join(bands, (recs["age"] >= bands["low"]) & (recs["age"] <= bands["high"]))
    return joined.groupBy("band").agg(F.count(F.lit(1)).alias("records"))
