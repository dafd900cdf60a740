"""Removal of passages that occur earlier in the corpus, found by Rabin-Karp hashes of every window of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.exchange import (bucket_count, bucket_of, by_part, from_planes, id_values, packed_rows, packed_schema,
                                    part_count, with_notes)
from tributary.llm.words import (covered, find_words, mix, span_hashes, sums_by_text, text_bytes, text_slices,
                                 window_hashes, window_starts, within)
from tributary.session import ensure_python_package

#: Text that a task hashes at once.
BLOCK_BYTES = 8 << 20

MARKS = ("ids", "digests", "counts", "starts")
KINDS = {"ids": "i8", "digests": "i4", "counts": "i4", "starts": "i4", "hashes": "u8",
         "sizes": "i4", "anchors": "u4"}


def packed_windows(part: np.ndarray, doc: np.ndarray, ids: np.ndarray, digests: np.ndarray, starts: np.ndarray,
                   **values: np.ndarray) -> pa.RecordBatch:
    """Rows for each part: its documents, how many windows each has there, and those windows in order.

    Starts are stored as steps from one to the next.
    """
    order = np.argsort(part, kind="stable")
    part, doc, starts = part[order], doc[order], starts[order]
    fresh = np.concatenate(([True], part[1:] != part[:-1]))[:len(part)]
    head = np.flatnonzero(fresh | np.concatenate(([True], doc[1:] != doc[:-1]))[:len(part)])
    steps = np.where(fresh, starts, np.diff(starts, prepend=0)).astype(np.int32)
    documents = packed_rows(part[head], {
        "ids": ids[doc[head]], "digests": digests[doc[head]],
        "counts": np.diff(np.append(head, len(part))).astype(np.int32)})
    windows = packed_rows(part, {"starts": steps, **{name: value[order] for name, value in values.items()}})
    return pa.RecordBatch.from_arrays(documents.columns + windows.columns[1:], documents.schema.names + windows.schema.names[1:])


def unpacked(batches: Iterator[pa.RecordBatch], names: tuple[str, ...]) -> dict[str, np.ndarray]:
    found: dict[str, list[np.ndarray]] = {name: [np.empty(0, KINDS[name])] for name in names}
    for batch in batches:
        for row in range(batch.num_rows):
            for name in names:
                values = from_planes(batch.column(name)[row], KINDS[name])
                found[name].append(np.cumsum(values, dtype=np.int64) if name == "starts" else values)
    return {name: np.concatenate(values) for name, values in found.items()}


def repeats(hashes: np.ndarray) -> np.ndarray:
    """Flags every value that also stands earlier in the array."""
    order = np.argsort(hashes, kind="stable")
    found = hashes[order]
    later = np.zeros(len(hashes), dtype=bool)
    later[order[1:]] = found[1:] == found[:-1]
    return later


def first_of_key(ids: np.ndarray, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of documents by id, then digest, and which of them in that order do not repeat the one before."""
    order = np.lexsort((digests, ids))
    i, d = ids[order], digests[order]
    return order, np.concatenate(([True], (i[1:] != i[:-1]) | (d[1:] != d[:-1])))[:len(ids)]


def _hash_windows(width: int, parts: int, buckets: int):
    """Sends each window's hash to its part; windows that repeat within the block are marked at once and not sent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_slices(batches, "text", BLOCK_BYTES):
            order, fresh = first_of_key(id_values(block.column("id")), block.column("digest").to_numpy())
            block = block.take(pa.array(order[fresh]))
            ids, digests = id_values(block.column("id")), block.column("digest").to_numpy()
            data, offsets = text_bytes(block.column("text"))
            words = find_words(data, offsets)
            hashes = span_hashes(data, words.start, words.stop)
            at = np.flatnonzero(window_starts(words.first, width))
            if not len(at):
                continue
            doc = words.text[at]
            starts = at - words.first[doc]
            found, place = window_hashes(hashes, width)[at], window_hashes(hashes, width, "other")[at]
            later = repeats(found)
            sent = ~later
            batch = packed_windows((place[sent] % np.uint64(parts)).astype(np.int32), doc[sent], ids, digests, starts[sent],
                            hashes=found[sent])
            yield batch.append_column("marks", pa.array(np.zeros(batch.num_rows, dtype=bool)))
            if later.any():
                batch = packed_windows(bucket_of(ids, buckets)[doc[later]], doc[later], ids, digests, starts[later])
                batch = batch.append_column("hashes", pa.nulls(batch.num_rows, pa.binary()))
                yield batch.append_column("marks", pa.array(np.ones(batch.num_rows, dtype=bool)))

    return run


def _find_repeats(buckets: int):
    """Marks, in one part of the hashes, each window whose hash an earlier document or place also has.

    Marks made earlier pass through.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = []
        for batch in batches:
            marks = batch.column("marks")
            hashed.append(batch.filter(pc.invert(marks)))
            yield batch.filter(marks).select(["part", *MARKS])
        got = unpacked(hashed, (*MARKS, "hashes"))
        order, fresh = first_of_key(got["ids"], got["digests"])
        order = order[fresh]
        ids, digests, counts = got["ids"][order], got["digests"][order], got["counts"][order].astype(np.int64)
        take = within((np.cumsum(got["counts"], dtype=np.int64) - got["counts"])[order], counts)
        starts = got["starts"][take]
        later = repeats(got["hashes"][take])
        doc = np.repeat(np.arange(len(ids)), counts)[later]
        if len(doc):
            yield packed_windows(bucket_of(ids, buckets)[doc], doc, ids, digests, starts[later])

    return run


def flagged_runs(flags: np.ndarray, first: np.ndarray) -> pa.Array:
    """For each text, the maximal runs of flagged places as [start, stop) counted from the text's start."""
    edge = np.zeros(len(flags) + 1, dtype=bool)
    edge[first] = True
    opens, closes = flags.copy(), flags.copy()
    opens[1:] &= ~flags[:-1] | edge[1:-1]
    closes[:-1] &= ~flags[1:] | edge[1:-1]
    start, stop = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    offsets = np.searchsorted(start, first)
    base = np.repeat(first[:-1], np.diff(offsets))
    runs = pa.StructArray.from_arrays([pa.array(start - base), pa.array(stop - base)], ["start", "stop"])
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), runs)


def joined_words(data: np.ndarray, offsets: np.ndarray, start: np.ndarray, stop: np.ndarray, text: np.ndarray) -> pa.Array:
    """Each text's words, given by their bytes in order, with one space between them."""
    last = np.concatenate((text[1:] != text[:-1], [True]))[:len(text)]
    lengths = stop - start + ~last
    take = within(start, lengths)
    out = np.append(data, np.uint8(32))[take]
    out[(np.cumsum(lengths) - 1)[~last]] = 32
    sizes = np.bincount(text, weights=lengths, minlength=len(offsets) - 1).astype(np.int64)
    ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, [None, pa.py_buffer(ends), pa.py_buffer(out)])


def marked_windows(ids: np.ndarray, digests: np.ndarray, marks: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For documents by position, and marks about them: the document and the number of every mark that is about it."""
    key = lambda i, d: mix(mix(i.astype(np.uint64)) + d.astype(np.uint64))
    about = key(marks["ids"], marks["digests"])
    order = np.argsort(about, kind="stable")
    own = key(ids, digests)
    low, high = np.searchsorted(about[order], own, "left"), np.searchsorted(about[order], own, "right")
    head = order[within(low, high - low)]
    counts = marks["counts"].astype(np.int64)
    take = within((np.cumsum(counts) - counts)[head], counts[head])
    return np.repeat(np.repeat(np.arange(len(ids)), high - low), counts[head]), take


def _remove(width: int):
    def run(docs: pa.Table, notes: pa.Table) -> pa.Table:
        marks = unpacked(notes.to_batches(), MARKS)
        done = []
        for block in text_slices(docs.to_batches(), "text", BLOCK_BYTES):
            data, offsets = text_bytes(block.column("text"))
            words = find_words(data, offsets)
            doc, mark = marked_windows(id_values(block.column("id")), block.column("digest").to_numpy(), marks)
            removed = covered(words.first[doc] + marks["starts"][mark], width, len(words.start))
            kept = ~removed
            done.append(pa.RecordBatch.from_pydict({
                "id": block.column("id"), "n_words": pa.array(words.counts.astype(np.int64)),
                "n_removed": pa.array(sums_by_text(removed, words.first)), "removed": flagged_runs(removed, words.first),
                "text": joined_words(data, offsets, words.start[kept], words.stop[kept], words.text[kept])}))
        return pa.Table.from_batches(done)

    return run


def remove_repeated_passages(docs: DataFrame, width: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every word inside a run of ``width`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or further ahead in the same document; runs are compared in
    the texts as they came, not in what is left of them.  Returns one row per document: the id, ``n_words``,
    ``n_removed``, ``removed`` (maximal runs of removed words, as [start, stop) word numbers) and ``text`` (the
    words that are left, with one space between them).

    A null text has no words and a shorter text no windows.  Documents that share an id are ordered by a digest
    of their text; rows equal in both are one document, and all get its result.  Null ids come last.  Other
    columns are not read.

    Each task hashes all windows of its texts and marks those that repeat there.  The first of each kind goes to
    the part of the hash space it belongs to, where one task sees all that are left of it; a passage in a third
    of all documents thus costs one hash for each block of text.  Windows count as equal when 64 bits of one hash and the
    part number, taken from another, agree.
    """
    spark = docs.sparkSession
    ensure_python_package(spark)
    parts, buckets = part_count(docs), bucket_count(docs)
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"),
                        F.hash(text_column).alias("digest"))
    hashed = texts.mapInArrow(_hash_windows(width, parts, buckets), packed_schema(*MARKS, "hashes") + ", marks boolean")
    marks = by_part(hashed, parts, _find_repeats(buckets), packed_schema(*MARKS))
    schema = "id bigint, n_words bigint, n_removed bigint, removed array<struct<start:bigint,stop:bigint>>, text string"
    return with_notes(texts, marks, buckets, _remove(width), schema, "id").withColumnRenamed("id", id_column)
