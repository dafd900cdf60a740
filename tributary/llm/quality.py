"""Quality rules: counts that any text must pass, then a calibrated classifier of hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructType

from tributary.llm.features import TRAINING_ROWS, Levels, fit_levels, scores, training_sample
from tributary.llm.words import (NOT_BLANK, Words, byte_class, covered, find_words, mix, span_hashes, sums_by_text, text_bytes,
                                 text_slices, window_hashes, window_starts)
from tributary.session import ensure_python_package

_SYMBOL = ~byte_class(b"#*$%&|<>")
_LINE = byte_class(b"\n")
#: Words in a window that counts as repeated when a text has it twice.
REPEAT_WORDS = 8
#: Text that a task judges at once; its features take some fifty times as much memory.
BLOCK_BYTES = 1 << 20
#: A text is kept from this probability of being good.
KEEP_FROM = 0.5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags values that their text has at an earlier place, and values that it has more than once."""
    keys = mix(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_[order[1:]] |= same
    any_[order[:-1]] |= same
    return later, any_


def text_counts(data: np.ndarray, offsets: np.ndarray, words: Words) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for each text."""
    in_words = NOT_BLANK[data]
    lines = find_words(data, offsets, _LINE)
    filled = np.concatenate(([0], np.cumsum(in_words)))
    with_word = filled[lines.stop] > filled[lines.start]
    later, _ = _repeated(span_hashes(data, lines.start, lines.stop), lines.text)
    at = np.flatnonzero(window_starts(words.first, REPEAT_WORDS))
    _, repeated = _repeated(window_hashes(span_hashes(data, words.start, words.stop), REPEAT_WORDS)[at], words.text[at])
    return {
        "n_words": words.counts.astype(np.int64), "word_chars": sums_by_text(in_words & (data & 0xC0 != 0x80), offsets),
        "n_symbols": sums_by_text(_SYMBOL[data], offsets), "n_dup_lines": sums_by_text(later & with_word, lines.first),
        "n_repeat_words": sums_by_text(covered(at[repeated], REPEAT_WORDS, len(words.start)), words.first)}


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, id_column: str = "doc_id", text_column: str = "text") -> Levels:
    """A classifier of good texts, trained on at most ``rows`` labelled ones.

    ``labels`` has ``quality`` and ``toxic`` (0 or 1) by document id; good is quality 1 and not toxic.  Rows with a null are not used.
    """
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    ratings = labels.select(F.col(id_column).cast("bigint").alias("id"), good.cast("int").alias("level")).dropna()
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    model = fit_levels(training_sample(texts, ratings, 2, rows), 2)
    pa.default_memory_pool().release_unused()
    return model


def _verdicts(model: Broadcast, texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts and verdicts of some texts, by column name."""
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets)
    found = text_counts(data, offsets, words)
    failed = (found["n_words"] < 20) | (100 * found["n_repeat_words"] > 30 * found["n_words"])
    chance = model.value.above(scores(data, offsets, words, model.value.weights))[:, 0]
    return found | {"base_failed": failed, "good_probability": chance, "kept": ~failed & (chance >= KEEP_FROM)}


def judge_quality(docs: DataFrame, model: Levels, text_column: str = "text") -> DataFrame:
    """``docs`` with the counts of each text, ``base_failed``, ``good_probability`` and ``kept``; columns of those names are replaced.

    ``base_failed`` is set for texts of under 20 words and for those with over 30 % of their words in repeated windows of
    ``REPEAT_WORDS`` words.  Others are kept if the model finds them good with a probability of at least
    ``KEEP_FROM``.  A null text has no words, and fails.
    """
    ensure_python_package(docs.sparkSession)
    names = (*COUNTS, "base_failed", "good_probability", "kept")
    docs = docs.select([c for c in docs.columns if c not in names or c == text_column])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_slices(batches, text_column, BLOCK_BYTES):
            found = _verdicts(shared, block.column(text_column))
            yield pa.RecordBatch.from_arrays(block.columns + [pa.array(found[n]) for n in names], block.schema.names + list(names))

    schema = StructType(list(docs.schema.fields))
    for name in names:
        schema = schema.add(name, LongType() if name in COUNTS else DoubleType() if name == "good_probability" else BooleanType())
    return docs.mapInArrow(run, schema)


def good_documents(docs: DataFrame, model: Levels, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules keep, unchanged."""
    ensure_python_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_slices(batches, text_column, BLOCK_BYTES):
            yield block.filter(pa.array(_verdicts(shared, block.column(text_column))["kept"]))

    return docs.mapInArrow(run, docs.schema)
