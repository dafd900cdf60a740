"""Graded quality: an ordinal regression that gives each text an expected grade and its chance of the top grade."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.features import TRAINING_ROWS, Levels, fit_levels, scores, training_sample
from tributary.llm.words import find_words, text_bytes, text_slices
from tributary.session import ensure_python_package

#: Grades: 0 poor, 1 well written but toxic, 2 good.
GRADES = 3


def train_ratings(docs: DataFrame, ratings: DataFrame, grades: int = GRADES, rows: int = TRAINING_ROWS, id_column: str = "doc_id",
                  grade_column: str = "grade", text_column: str = "text") -> Levels:
    """A cumulative-link model of grades 0 to ``grades`` - 1, trained on at most ``rows`` rated texts; rows with a null are not used."""
    rated = ratings.select(F.col(id_column).cast("bigint").alias("id"), F.col(grade_column).cast("int").alias("level")).dropna()
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    return fit_levels(training_sample(texts, rated, grades, rows), grades)


def rate(docs: DataFrame, model: Levels, select_from: float = 0.5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's id, ``expected_grade``, ``top_probability`` (of the highest grade) and ``selected``.

    A document is selected from ``select_from`` of top probability.  A text without words, null ones included, gets the lowest
    grade for certain and is never selected.
    """
    ensure_python_package(docs.sparkSession)
    weights = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_slices(batches, "text"):
            data, offsets = text_bytes(block.column("text"))
            words = find_words(data, offsets)
            above = weights.value.above(scores(data, offsets, words, weights.value.weights)) * (words.counts > 0)[:, None]
            top = np.ascontiguousarray(above[:, -1])
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(above.sum(axis=1)), pa.array(top), pa.array((top >= select_from) & (words.counts > 0))],
                ["id", "expected_grade", "top_probability", "selected"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, expected_grade double, top_probability double, selected boolean").withColumnRenamed("id", id_column)
