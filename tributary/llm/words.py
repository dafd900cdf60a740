"""Words of a batch of texts as flat numpy arrays, and their hashes.

Texts arrive as Arrow columns.  A batch is cut into slices of bounded size, each
slice's words are found with array operations over its bytes, and every word gets
a 64-bit hash, so that no Python code runs per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one slice holds, unless a single text is longer.
SLICE_BYTES = 4 << 20
#: Bytes hashed at once; a longer word is hashed by itself.
HASH_BYTES = 1 << 20


def byte_class(pattern_bytes: bytes) -> np.ndarray:
    """A table of 256 flags: True for every byte value not in ``pattern_bytes``."""
    inside = np.ones(256, dtype=bool)
    inside[np.frombuffer(pattern_bytes, dtype=np.uint8)] = False
    return inside


#: Words are runs of anything but a space and the characters U+0009 to U+000D.
NOT_BLANK = byte_class(b" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters, ASCII digits and characters beyond ASCII.
ALPHANUMERIC = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))
#: Maps A-Z to a-z and leaves other bytes alone.
LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)


def release_memory() -> None:
    """Give memory that is no longer used back to the system; Spark's Python workers keep that of earlier stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, or one row where it is longer."""
    release_memory()
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    # The worker may stay idle while others need the memory.
    release_memory()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets where each starts (one more than texts); null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words(NamedTuple):
    """Word i covers bytes start[i] to stop[i]; text d has the words first[d] to first[d + 1]."""

    start: np.ndarray
    stop: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_BLANK) -> Words:
    """Maximal runs of bytes flagged by ``inside``; no run crosses from one text to the next."""
    flags = inside[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    opens = flags.copy()
    opens[1:] &= ~flags[:-1] | edge[1:-1]
    closes = flags.copy()
    closes[:-1] &= ~flags[1:] | edge[1:-1]
    start, stop = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(start, stop, np.searchsorted(start, offsets))


_BASE = {"bytes": 0x9E3779B97F4A7C15 | 1, "words": 0xD6E8FEB86659FD93, "other": 0xA0761D6478BD642F}
_POWERS: dict[str, tuple[np.ndarray, np.ndarray]] = {}


def _powers(kind: str, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a fixed odd base and of its inverse, modulo 2**64."""
    have = _POWERS.get(kind)
    if have is None or len(have[0]) < n:
        size = max(n, 1 << 16)
        tables = []
        for base in (_BASE[kind], pow(_BASE[kind], -1, 1 << 64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        have = _POWERS[kind] = (tables[0], tables[1])
    return have[0][:n], have[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def span_hashes(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and do not overlap."""
    out = np.empty(len(start), dtype=np.uint64)
    at = 0
    while at < len(start):
        end = max(at + 1, int(np.searchsorted(stop, start[at] + HASH_BYTES, side="right")))
        low = start[at]
        part = data[low:stop[end - 1]]
        power, inverse = _powers("bytes", len(part) + 1)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * power[:-1], out=sums[1:])
        a, b = start[at:end] - low, stop[at:end] - low
        out[at:end] = (sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64) * np.uint64(0xE7037ED1A0B428DB)
        at = end
    return mix(out)


def window_hashes(hashes: np.ndarray, width: int, kind: str = "words") -> np.ndarray:
    """Rabin-Karp hash of every run of ``width`` consecutive word hashes, whatever text they are in."""
    n = len(hashes)
    if n < width:
        return np.empty(0, dtype=np.uint64)
    power, inverse = _powers(kind, n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(hashes * power, out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * inverse[:n - width + 1])


def window_starts(first: np.ndarray, width: int) -> np.ndarray:
    """Flags, for each word but the last ``width`` - 1, whether a window that starts there stays inside its text."""
    n = int(first[-1])
    if n < width:
        return np.zeros(0, dtype=bool)
    counts = np.diff(first)
    left = np.repeat(first[1:], counts) - np.arange(n)
    return left[:n - width + 1] >= width


def covered(starts: np.ndarray, width: int | np.ndarray, n: int) -> np.ndarray:
    """Flags for the ``n`` places covered by at least one run of ``width`` places from ``starts``."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + width, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def within(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places starts[i], starts[i] + 1, ... of counts[i] each, one run after the other."""
    total = int(counts.sum())
    if not total:
        return np.empty(0, dtype=np.int64)
    return np.arange(total) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def sums_by_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text, the sum of a value that every word (or byte) has."""
    totals = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return totals[first[1:]] - totals[first[:-1]]
