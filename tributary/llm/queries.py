"""Jobs over the tables ``documents``, ``benchmark`` and ``labels`` of a folder, each giving one row per document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.byte_pairs import encode, read_ranks
from tributary.llm.clusters import cluster_vectors
from tributary.llm.contamination import contaminated_documents
from tributary.llm.fingerprints import near_duplicates
from tributary.llm.licences import scan_licences, train_licences
from tributary.llm.lines import repeated_lines
from tributary.llm.metric_tree import build_index, greatest_products
from tributary.llm.passages import remove_repeated_passages
from tributary.llm.piece_counts import count_pieces, read_vocabulary
from tributary.llm.quality import COUNTS, judge_quality, train_quality
from tributary.llm.ratings import rate, train_ratings
from tributary.llm.repetitions import collapse_runs
from tributary.llm.strings import remove_repeated_strings
from tributary.sources.tables import read_table


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 20 words that occur earlier in the corpus."""
    found = remove_repeated_passages(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold runs of 10 words of the benchmark's items, and how many of their words these cover."""
    found = contaminated_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by at most 2 differing bits."""
    found = near_duplicates(read_table(spark, root, "documents"), shingle=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of each document, and whether the rules and the classifier trained on ``labels`` keep it."""
    docs = read_table(spark, root, "documents")
    judged = judge_quality(docs, train_quality(docs, read_table(spark, root, "labels")))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "good_probability")


def quality_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of each document (0 poor, 1 toxic, 2 good), learned from ``labels``, and whether it is selected."""
    docs = read_table(spark, root, "documents")
    grades = read_table(spark, root, "labels").withColumn("grade", F.col("quality") * (2 - F.col("toxic")))
    return rate(docs, train_ratings(docs, grades))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Each document as byte-level BPE tokens and back: the number of ids, and digests of the ids and of the decoded bytes."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    found = encode(read_table(spark, root, "documents"), ranks, decode=True)
    return found.select("doc_id", F.size("tokens").cast("bigint").alias("n_tokens"), F.sha2("packed", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def line_matches(spark: SparkSession, root: str) -> DataFrame:
    """For each document, how many of its lines match others, which repeat an earlier one, and where the earliest match of each is."""
    return repeated_lines(read_table(spark, root, "documents")).drop("digest")


def piece_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many pieces a unigram tokenizer makes of each document."""
    return count_pieces(read_table(spark, root, "documents"), read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence families that each document carries a notice of."""
    docs = read_table(spark, root, "documents")
    return scan_licences(docs, train_licences(docs))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur earlier in the corpus."""
    found = remove_repeated_strings(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeating_runs(docs: DataFrame) -> DataFrame:
    """How many runs of repeating words each document has, the one that repeats most often, and digests of all runs and of the text without repeats."""
    found = collapse_runs(docs)
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    most = F.array_min(F.transform("runs", lambda r: F.struct((-r.length / r.period).alias("order"), r.start.alias("start"), r.period.alias("period"), r.length.alias("length"))))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The nearest of 40 centroids for each vector of ``embeddings``, with squared distances summed by cluster and over all."""
    found = cluster_vectors(read_table(spark, root, "embeddings"))
    digests = spark.createDataFrame([(k, ",".join(map(str, c))) for k, c in enumerate(found.centroids)], "cluster int, centroid string")
    sums = found.vectors.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy())).join(digests, "cluster")
    return found.vectors.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))


def most_similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 vectors of ``embeddings`` with the greatest inner product with each one whose id is divisible by 50."""
    vectors = read_table(spark, root, "embeddings")
    return greatest_products(build_index(vectors), vectors.where("vec_id % 50 = 0"), k=5)
