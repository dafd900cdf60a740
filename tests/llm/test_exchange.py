"""The number of parts that a shuffle of packed arrays has."""

from tributary.llm import exchange
from tributary.sources.tables import read_table


def test_larger_inputs_get_more_parts(spark, small, monkeypatch):
    docs = read_table(spark, small, "documents")
    assert exchange.part_count(docs) == 8
    monkeypatch.setattr(exchange, "PART_BYTES", 10_000)
    few = exchange.part_count(docs)
    assert few > 8 and exchange.part_count(docs.union(docs)) >= 2 * few - 1
    assert exchange.bucket_count(docs) > 2 * few


def test_sources_of_unknown_size_get_a_part_for_each_shuffle_partition(spark):
    rows = spark.createDataFrame(spark.sparkContext.parallelize([(1, "a")]), "doc_id bigint, text string")
    assert exchange.part_count(rows) == 8
