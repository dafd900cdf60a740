"""Hashed word and character n-grams, and regression on them over ordered levels."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.exchange import saved
from tributary.llm.words import LOWER, Words, find_words, mix, span_hashes, text_bytes, text_slices
from tributary.session import ensure_python_package

#: Features are numbers of this many bits.
BITS = 20
#: Labelled texts that a model is trained on at most, as many of each level.
TRAINING_ROWS = 3000


def _character_ngrams(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every run of ``n`` bytes, and where each text's begin and end."""
    value = np.zeros(max(0, len(data) - n + 1), np.uint64)
    for k in range(n):
        value = (value << np.uint64(8)) | data[k:k + len(value)]
    features = (value * np.uint64(0x9E3779B97F4A7C15 + 2 * n)) >> np.uint64(64 - BITS)
    first = np.minimum(offsets[:-1], len(features))
    return features.astype(np.int32), first, np.maximum(first, offsets[1:] - n + 1)


def text_features(data: np.ndarray, offsets: np.ndarray, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Kinds of features, each as the features of all texts in a row and where each text's begin and end.

    These are runs of 3 and 5 bytes, words in lower case, and pairs of words; six equal words in a row give a feature of their own.
    """
    yield _character_ngrams(data, offsets, 3)
    yield _character_ngrams(data, offsets, 5)
    hashes = span_hashes(LOWER[data], words.start, words.stop)
    number = lambda h: (h >> np.uint64(64 - BITS)).astype(np.int32)
    yield number(hashes), words.first[:-1], words.first[1:]
    pairs = mix(hashes[1:] ^ (hashes[:-1] << np.uint64(1)))
    again = hashes[1:] == hashes[:-1]
    for _ in range(4):
        again = again[1:] & again[:-1]
    pairs[:len(again)][again] = 0
    first = np.minimum(words.first[:-1], len(pairs))
    yield number(pairs), first, np.maximum(first, words.first[1:] - 1)


def scores(data: np.ndarray, offsets: np.ndarray, words: Words, weights: np.ndarray) -> np.ndarray:
    """The sum of the weights of each text's features, repeats included."""
    total = np.zeros(len(offsets) - 1)
    for features, first, last in text_features(data, offsets, words):
        sums = np.concatenate(([0.0], np.cumsum(weights[features], dtype=np.float64)))
        total += sums[last] - sums[first]
    return total


class Levels(NamedTuple):
    """A text of score s is above level k with probability 1 / (1 + exp(thresholds[k] - scale * s))."""

    weights: np.ndarray
    thresholds: np.ndarray
    scale: float

    def above(self, score: np.ndarray) -> np.ndarray:
        """For each text and level, the probability of being above it."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - self.scale * score[:, None], -500, 500)))


def training_sample(docs: DataFrame, ratings: DataFrame, levels: int, rows: int = TRAINING_ROWS) -> DataFrame:
    """``place``, ``level``, ``features`` and ``counts`` of a bounded sample of the rated documents, spread over the levels.

    ``docs`` has (id, text) and ``ratings`` (id, level).  The sample is the same on every run, and kept in the shared folder.
    """
    ensure_python_package(docs.sparkSession)
    chosen = None
    for level in range(levels):
        part = ratings.where(F.col("level") == level).dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(rows // levels)
        chosen = part if chosen is None else chosen.unionByName(part)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_slices(batches, "text", 1 << 20):
            data, offsets = text_bytes(block.column("text"))
            kinds = list(text_features(data, offsets, find_words(data, offsets)))
            found = [np.unique(np.concatenate([f[a[i]:b[i]] for f, a, b in kinds]), return_counts=True) for i in range(block.num_rows)]
            yield pa.RecordBatch.from_pydict({
                "id": block.column("id"), "level": block.column("level"), "features": [f.astype(np.int32).tobytes() for f, _ in found],
                "counts": [np.minimum(c, 65535).astype(np.uint16).tobytes() for _, c in found]})

    rated = docs.join(F.broadcast(chosen), "id").select("id", "level", "text")
    found = rated.mapInArrow(run, "id bigint, level int, features binary, counts binary")
    placed = found.repartition(1).sortWithinPartitions("id", "features").withColumn("place", F.monotonically_increasing_id())
    return saved(placed.select("place", "level", "features", "counts"), "training-sample")


def _held(place: np.ndarray) -> np.ndarray:
    """A fifth of the sample is held back for calibration."""
    return place % 5 == 4


def _marking_features(levels: int, least_z: float):
    """The features that mark a lower level; a text lists a feature once, so memory does not grow with the sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros((levels, 1 << BITS), np.int32), np.zeros(levels, np.int64)
        for batch in batches:
            used = ~_held(batch.column("place").to_numpy())
            for row in np.flatnonzero(used).tolist():
                level = batch.column("level")[row].as_py()
                texts[level] += 1
                seen[level][np.frombuffer(batch.column("features")[row].as_buffer(), np.int32)] += 1
        texts = np.maximum(texts, 1)
        good, n_good = seen[-1], texts[-1]
        marks = np.zeros(1 << BITS, bool)
        for bad, n_bad in zip(seen[:-1], texts[:-1]):
            both = (good + bad) / (n_good + n_bad)
            z = (bad / n_bad - good / n_good) / np.sqrt(np.maximum(both * (1 - both), 1e-9) * (1 / n_good + 1 / n_bad))
            marks |= (z > least_z) & (good < 0.02 * n_good)
        yield pa.RecordBatch.from_pydict({"feature": pa.array(np.flatnonzero(marks).astype(np.int32))})

    return run


def _only(marks: np.ndarray):
    """Numbers the features in ``marks`` and leaves out the others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [np.frombuffer(f.as_buffer(), np.int32) for f in batch.column("features")]
            counts = [np.frombuffer(c.as_buffer(), np.uint16) for c in batch.column("counts")]
            kept = [np.isin(f, marks) for f in texts]
            yield pa.RecordBatch.from_pydict({
                "place": batch.column("place"), "level": batch.column("level"),
                "columns": pa.array([np.searchsorted(marks, f[k]) for f, k in zip(texts, kept)], pa.list_(pa.int32())),
                "counts": pa.array([c[k] for c, k in zip(counts, kept)], pa.list_(pa.int32()))})

    return run


def _fit(x: tuple[np.ndarray, np.ndarray, np.ndarray], level: np.ndarray, thresholds: int, size: int, steps: int = 400,
         penalty: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds of a cumulative-link (proportional odds) model, by gradient steps of adaptive size."""
    row, column, value = x
    share = 1 / np.maximum(np.bincount(level, minlength=thresholds + 1), 1)[level] / (thresholds + 1)
    theta = np.concatenate((np.zeros(size), np.linspace(-1, 1, thresholds) if thresholds > 1 else [0.0]))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    places = np.arange(len(level))
    for step in range(1, steps + 1):
        score = np.bincount(row, weights=theta[column] * value, minlength=len(level))
        over = 1 / (1 + np.exp(np.clip(theta[size:] - score[:, None], -30, 30)))
        over = np.hstack((np.ones((len(level), 1)), over, np.zeros((len(level), 1))))
        high, low = over[places, level], over[places, level + 1]
        chance = np.maximum(high - low, 1e-9)
        change = np.zeros_like(theta)
        change[:size] = np.bincount(column, weights=(share * (high + low - 1))[row] * value, minlength=size) + penalty * theta[:size]
        cuts = np.bincount(level, weights=share * high * (1 - high) / chance, minlength=thresholds + 1)[1:]
        change[size:] = cuts - np.bincount(level, weights=share * low * (1 - low) / chance, minlength=thresholds + 1)[:-1]
        mean, square = 0.9 * mean + 0.1 * change, 0.99 * square + 0.01 * change**2
        theta -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        theta[size:] = np.maximum.accumulate(theta[size:])
    return theta[:size], theta[size:]


def fit_levels(sample: DataFrame, levels: int, least_z: float = 4.5) -> Levels:
    """Fit ordered levels to a sample; the highest level is the one that most texts should reach.

    Only features that mark a lower level are used: clearly more frequent there than at the top, and rare at the top.  A
    text without any of them stays at the top however long it is.  They are chosen in a Spark task, and only their counts
    come to the driver.  Weights are fitted on four fifths of the sample, thresholds and the scale of scores on the rest,
    which calibrates the probabilities.
    """
    weights = np.zeros(1 << BITS, np.float32)
    if sample.select("level").distinct().count() < levels:
        return Levels(weights, np.full(levels - 1, -50.0), 1.0)
    marks = sample.select("place", "level", "features").coalesce(1).mapInArrow(_marking_features(levels, least_z), "feature int")
    marks = marks.toArrow().column("feature").to_numpy()
    texts = sample.mapInArrow(_only(marks), "place bigint, level int, columns array<int>, counts array<int>").toArrow().sort_by("place").combine_chunks()
    level, held = texts.column("level").to_numpy().astype(np.int64), _held(texts.column("place").to_numpy())
    columns, counts = texts.column("columns").combine_chunks(), texts.column("counts").combine_chunks()
    row = np.repeat(np.arange(len(level)), columns.value_lengths().to_numpy())
    column, value = columns.flatten().to_numpy(), counts.flatten().to_numpy().astype(float)
    train = ~held[row]
    place = np.cumsum(~held) - 1
    fitted, _ = _fit((place[row[train]], column[train], value[train]), level[~held], levels - 1, len(marks))
    weights[marks] = np.minimum(fitted, 0)
    score = np.bincount(row, weights=weights[marks][column] * value, minlength=len(level))[held]
    scale, thresholds = _fit((np.arange(len(score)), np.zeros(len(score), int), np.maximum(score, -20)), level[held], levels - 1, 1, steps=1500, penalty=0)
    return Levels(weights, thresholds, float(scale[0]))
