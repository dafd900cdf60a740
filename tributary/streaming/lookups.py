"""Stream-stream lookup: residents decoded by a dictionary stream as of their seq."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.lookups import as_of_decode
from tributary.streaming.runner import latest_before, read_batches, run_until_drained, write_batch

OUTPUT = "id bigint, name string, gender string, address string"


def as_of_decode_streams(spark: SparkSession, residents: DataFrame, codes: DataFrame, folder: str) -> DataFrame:
    """Drain both streams; every resident is decoded once, by the dictionary writes seen so far."""
    merged = residents.select(F.lit("r").alias("kind"), "seq", "id", "name", "gender_code", "address").unionByName(
        codes.select(F.lit("d").alias("kind"), "seq", "code", "gender"), allowMissingColumns=True)
    history_dir, out_dir = f"{folder}/dictionary", f"{folder}/output"

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        writes = batch.where(F.col("kind") == "d").select("seq", "code", "gender")
        prev = latest_before(spark, history_dir, batch_id)
        history = spark.read.parquet(prev).unionByName(writes) if prev else writes
        write_batch(history, history_dir, batch_id)
        history = spark.read.parquet(f"{history_dir}/batch={batch_id}")
        people = batch.where(F.col("kind") == "r").select("id", "seq", "name", "gender_code", "address")
        write_batch(as_of_decode(people, history), out_dir, batch_id)
        batch.unpersist()

    run_until_drained(merged, folder, handler=step)
    return read_batches(spark, out_dir, OUTPUT)
