"""Stretches of words that repeat with a period, caught by blocks of power-of-two length while a text is appended."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.passages import joined_words
from tributary.llm.words import find_words, span_hashes, sums_by_text, text_bytes, text_slices, window_hashes
from tributary.session import ensure_python_package

#: A run holds its period at least so often.
LEAST_REPEATS = 3


def _stretch(words: np.ndarray, at: int, period: int, low: int, high: int) -> tuple[int, int]:
    """The longest stretch around ``at``, within ``low`` and ``high``, in which words ``period`` apart are equal."""
    stop, step = at, 64
    while stop + period < high:
        end = min(stop + step, high - period)
        differ = words[stop:end] != words[stop + period:end + period]
        if differ.any():
            stop += int(differ.argmax())
            break
        stop, step = end, step * 2
    start, step = at, 64
    while start > low:
        begin = max(start - step, low)
        differ = words[begin:start] != words[begin + period:start + period]
        if differ.any():
            start -= int(differ[::-1].argmax())
            break
        start, step = begin, step * 2
    return start, stop + period


def find_runs(words: np.ndarray, first: np.ndarray, shortest: int) -> np.ndarray:
    """Rows (start, stop, period) of the runs in texts given as word hashes; text d has the words first[d] to first[d + 1].

    Every text is cut into blocks of 2^k words, for each k.  A completed block becomes a catcher for the periods of 2^k to
    2^(k+1) - 1 words: as words are appended, the newest 2^k of them are compared with the one block that many words
    back.  So each word costs one comparison of hashes for each k, and every square that repeats a third time holds a
    block that catches it.  A caught square is extended to both sides until its period breaks, which merges it with
    all squares of the same run.  The smallest blocks also catch periods shorter than they are.
    """
    counts = np.diff(first)
    place = np.arange(len(words)) - np.repeat(first[:-1], counts)
    origin = np.arange(len(words))
    # For each word: where the run ends that covers it and reaches furthest, and that run's length less its period.
    reach, slack = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    # Texts of fewer words than `shortest` hold no run, so blocks of a third of it catch all shorter periods.
    smallest = size = 1 << ((shortest + 2) // 3).bit_length() - 1
    found: list[tuple[int, int, int]] = []
    while (long := counts >= max(shortest, LEAST_REPEATS * size if size > smallest else 0)).any():
        if not long.all():
            stay = np.repeat(long, counts)
            words, place, origin, reach, slack = words[stay], place[stay], origin[stay], reach[stay], slack[stay]
            counts = counts[long]
        ends = np.cumsum(counts)
        hashes = window_hashes(words, size)
        here = place[:len(hashes)]
        inside = np.repeat(ends, counts)[:len(hashes)] - np.arange(len(hashes)) >= size
        for back in (0, size) if size == smallest else (size,):
            period = here % size + back
            caught = inside & (here >= period) & (period > 0)
            caught &= hashes[np.maximum(np.arange(len(hashes)) - period, 0)] == hashes
            # Neighbouring blocks that catch the same period are in one run: the first stands for all.
            again = np.zeros(len(hashes), bool)
            again[size:] = caught[:-size] & (here[size:] >= size)
            new = np.flatnonzero(caught & ~again)
            block = new - period[new]
            known = (reach[block] >= origin[new] + size) & (slack[block] >= period[new])
            new = new[~known]
            for at in new[np.argsort(period[new], kind="stable")].tolist():
                p = int(period[at])
                block = at - p
                if reach[block] >= origin[at] + size and slack[block] >= p:
                    continue
                low = at - int(here[at])
                start, stop = _stretch(words, block, p, low, int(ends[np.searchsorted(ends, at, side="right")]))
                if stop - start >= max(shortest, LEAST_REPEATS * p):
                    begin = int(origin[start])
                    end = begin + stop - start
                    found.append((begin, end, p))
                    less = np.flatnonzero(reach[start:stop] < end) + start
                    reach[less], slack[less] = end, stop - start - p
        size *= 2
    runs = np.array(sorted(found), dtype=np.int64).reshape(-1, 3)
    # A run also repeats with the multiples of its period; only the smallest counts.
    same = np.zeros(len(runs), bool)
    same[1:] = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[~same]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_slices(batches, "text"):
            data, offsets = text_bytes(block.column("text"))
            words = find_words(data, offsets)
            runs = find_runs(span_hashes(data, words.start, words.stop), words.first, shortest)
            start, stop, period = runs.T
            n = len(words.start)
            change = np.bincount(start + period, minlength=n + 1) - np.bincount(stop, minlength=n + 1)
            kept = np.cumsum(change[:n]) == 0
            bounds = np.searchsorted(start, words.first)
            spans = pa.StructArray.from_arrays(
                [pa.array(start - np.repeat(words.first[:-1], np.diff(bounds))), pa.array(stop - start), pa.array(period)],
                ["start", "length", "period"])
            yield pa.RecordBatch.from_pydict({
                "id": block.column("id"), "n_words": pa.array(words.counts.astype(np.int64)),
                "n_removed": pa.array(sums_by_text(~kept, words.first)),
                "runs": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), spans),
                "text": joined_words(data, offsets, words.start[kept], words.stop[kept], words.text[kept])})

    return run


def collapse_runs(docs: DataFrame, shortest: int = 24, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find every run of words that repeats with a period, and keep only its first period.

    A run is a stretch of at least ``shortest`` words that holds its smallest period three times or more and that
    no neighbouring word extends.  Returns one row per document: the id, ``n_words``, ``n_removed``, ``runs``
    (start, length and period in words, by start, then period) and ``text`` (the words left, with one space between
    them).  A word is removed if any run contains it after that run's first period.

    Null and empty texts have no words.  Each row is judged by itself, so repeated rows and ids, also null ones,
    give a row each.  Other columns are not read.  A text is held whole by one task, at some 100 bytes a word.
    """
    ensure_python_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    schema = (f"id {kind}, n_words bigint, n_removed bigint, "
              "runs array<struct<start:bigint,length:bigint,period:bigint>>, text string")
    return texts.mapInArrow(_collapse(shortest), schema).withColumnRenamed("id", id_column)
