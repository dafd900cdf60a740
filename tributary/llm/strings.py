"""Removal of byte strings that occur earlier in the corpus, found by merging Burrows-Wheeler transforms."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.exchange import bucket_count, bucket_of, by_part, id_values, part_count, with_notes
from tributary.llm.passages import MARKS, first_of_key, flagged_runs, marked_windows, packed_windows, repeats, unpacked
from tributary.llm.transforms import equal_strings
from tributary.llm.words import covered, mix, sums_by_text, text_bytes, text_slices, window_hashes, window_starts, within
from tributary.session import ensure_python_package

#: Text that a task hashes at once.
BLOCK_BYTES = 2 << 20
#: Text whose transforms are merged at once, and the size of its shards.
MERGE_BYTES, SHARD_BYTES = 1 << 19, 1 << 16
#: Different runs around one anchor that are merged in one task; windows of more are spread by their hashes.
CROWD = 2000

# What a row says of its runs of windows: to be removed; hashed; to be compared as text, or by window as too many share an
# anchor; sent as text; sent as hashes of windows.
REMOVED, HASHED, UNSURE, CROWDED, TEXT, WINDOWS = range(6)

_VALUES = (*MARKS, "sizes", "anchors", "hashes", "strings")
_ROWS = ", ".join(["part int, role int", *(f"{name} binary" for name in _VALUES)])
_BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64))


def _rows(role: int, batch: pa.RecordBatch, strings: pa.Array | None = None) -> pa.RecordBatch:
    have = dict(zip(batch.schema.names, batch.columns)) | ({"strings": strings} if strings is not None else {})
    empty = pa.nulls(batch.num_rows, pa.binary())
    return pa.RecordBatch.from_pydict({"part": have["part"], "role": pa.array(np.full(batch.num_rows, role, np.int32))}
                                      | {name: have.get(name, empty) for name in _VALUES})


def _with_role(batches: list[pa.RecordBatch], role: int) -> list[pa.RecordBatch]:
    return [batch.filter(pc.equal(batch.column("role"), role)) for batch in batches]


def _leftmost_least(values: np.ndarray, n: int) -> np.ndarray:
    """For every run of ``n`` values, the place of the first of those with the least upper half."""
    keys = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(values), dtype=np.uint64)
    span = 1
    while span < n:
        step = min(span, n - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span += step
    return (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _hash_runs(width: int, parts: int, buckets: int):
    """Sends each run of windows with a common anchor to the anchor's part; runs that repeat within the block are removed at once."""
    gram = max(1, width * 3 // 5)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_slices(batches, "text", BLOCK_BYTES):
            order, fresh = first_of_key(id_values(block.column("id")), block.column("digest").to_numpy())
            block = block.take(pa.array(order[fresh]))
            ids, digests = id_values(block.column("id")), block.column("digest").to_numpy()
            data, offsets = text_bytes(block.column("text"))
            at = np.flatnonzero(window_starts(offsets, width))
            if not len(at):
                continue
            hashes = _BYTE_HASHES[data]
            grams = window_hashes(hashes, gram)
            anchor = _leftmost_least(grams, width - gram + 1)[at]
            head = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1))))
            start, sizes, grams = at[head], np.diff(np.append(head, len(at))), grams[anchor[head]]
            whole = window_hashes(hashes, width)
            found = mix(mix(whole[start] + sizes.astype(np.uint64)) + whole[start + sizes - 1])
            doc = np.searchsorted(offsets, start, side="right") - 1
            start, sizes = start - offsets[doc], sizes.astype(np.int32)
            later = repeats(found)
            sent = ~later
            yield _rows(HASHED, packed_windows(
                (grams[sent] % np.uint64(parts)).astype(np.int32), doc[sent], ids, digests, start[sent], sizes=sizes[sent],
                anchors=(grams[sent] >> np.uint64(16)).astype(np.uint32), hashes=found[sent]))
            if later.any():
                yield _rows(REMOVED, packed_windows(bucket_of(ids, buckets)[doc[later]], doc[later], ids, digests, start[later], sizes=sizes[later]))

    return run


def _in_order(got: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids and digests of the documents in order, without repeated ones; the document of each run; and the runs' numbers."""
    order, fresh = first_of_key(got["ids"], got["digests"])
    order = order[fresh]
    counts = got["counts"].astype(np.int64)
    runs = within((np.cumsum(counts) - counts)[order], counts[order])
    return got["ids"][order], got["digests"][order], np.repeat(np.arange(len(order)), counts[order]), runs


def _compare_runs(buckets: int):
    """Removes runs that an earlier one equals.  Others with a common anchor may still share windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = []
        for batch in batches:
            hashed += _with_role([batch], HASHED)
            yield from _with_role([batch], REMOVED)
        got = unpacked(hashed, (*MARKS, "sizes", "anchors", "hashes"))
        del hashed
        ids, digests, doc, runs = _in_order(got)
        starts, sizes, anchors = got["starts"][runs], got["sizes"][runs], got["anchors"][runs]
        later = repeats(got["hashes"][runs])
        _, kind, count = np.unique(anchors[~later], return_inverse=True, return_counts=True)
        role = np.full(len(runs), REMOVED)
        role[~later] = np.where(count[kind] > CROWD, CROWDED, np.where(count[kind] > 1, UNSURE, HASHED))
        for wanted in (REMOVED, UNSURE, CROWDED):
            some = role == wanted
            if some.any():
                yield _rows(wanted, packed_windows(bucket_of(ids, buckets)[doc[some]], doc[some], ids, digests, starts[some],
                                                   sizes=sizes[some], anchors=anchors[some]))

    return run


def _fetch_text(width: int, parts: int, buckets: int):
    """Adds the text of runs to be compared, and the hashes of windows where too many runs share an anchor."""

    def run(docs: pa.Table, notes: pa.Table) -> pa.Table:
        notes = notes.to_batches()
        done = _with_role(notes, REMOVED)
        asked = {role: unpacked(_with_role(notes, role), (*MARKS, "sizes", "anchors")) for role in (UNSURE, CROWDED)}
        if any(len(marks["ids"]) for marks in asked.values()):
            order, fresh = first_of_key(id_values(docs.column("id")), docs.column("digest").to_numpy())
            docs = docs.take(pa.array(order[fresh]))
            for block in text_slices(docs.to_batches(), "text", BLOCK_BYTES):
                ids, digests = id_values(block.column("id")), block.column("digest").to_numpy()
                data, offsets = text_bytes(block.column("text"))
                for role, marks in asked.items():
                    doc, mark = marked_windows(ids, digests, marks)
                    if not len(doc):
                        continue
                    order = np.lexsort((marks["starts"][mark], doc))
                    doc, mark = doc[order], mark[order]
                    start, size, anchor = marks["starts"][mark], marks["sizes"][mark], marks["anchors"][mark]
                    if role == UNSURE:
                        part = (mix(anchor.astype(np.uint64)) % np.uint64(parts)).astype(np.int32)
                        order = np.argsort(part, kind="stable")
                        lengths = size[order] + width - 1
                        text = data[within((offsets[doc] + start)[order], lengths)]
                        ends = np.append(0, np.cumsum(lengths)[np.append(np.flatnonzero(np.diff(part[order])), len(part) - 1)]).astype(np.int32)
                        strings = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(text)])
                        done.append(_rows(TEXT, packed_windows(part, doc, ids, digests, start, sizes=size, anchors=anchor), strings))
                    else:
                        at, doc = within(offsets[doc] + start, size), np.repeat(doc, size)
                        hashes = _BYTE_HASHES[data]
                        found, place = window_hashes(hashes, width)[at], window_hashes(hashes, width, "other")[at]
                        later, start = repeats(found), at - offsets[doc]
                        sent = ~later
                        done.append(_rows(WINDOWS, packed_windows(
                            (place[sent] % np.uint64(parts)).astype(np.int32), doc[sent], ids, digests, start[sent], hashes=found[sent])))
                        done.append(_rows(REMOVED, packed_windows(
                            bucket_of(ids, buckets)[doc[later]], doc[later], ids, digests, start[later], sizes=np.ones(later.sum(), np.int32))))
        return pa.Table.from_batches(done, pa.schema([("part", pa.int32()), ("role", pa.int32()), *((name, pa.binary()) for name in _VALUES)]))

    return run


def _blocks(anchors: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs sorted by anchor in blocks of about ``MERGE_BYTES``, each with all runs of its anchors."""
    borders = np.append(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, len(anchors))
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < len(anchors):
        limit = MERGE_BYTES + (ends[start - 1] if start else 0)
        k = max(np.searchsorted(ends[borders - 1], limit, side="right") - 1, np.searchsorted(borders, start, side="right"))
        yield start, int(borders[k])
        start = int(borders[k])


def _merge_text(width: int, buckets: int):
    """Removes windows that also start earlier, from merged transforms of the runs' text or from hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, windows = [], []
        for batch in batches:
            texts += _with_role([batch], TEXT)
            windows += _with_role([batch], WINDOWS)
            yield from _with_role([batch], REMOVED)

        def removed(ids: np.ndarray, digests: np.ndarray, doc: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
            return _rows(REMOVED, packed_windows(bucket_of(ids, buckets)[doc], doc, ids, digests, starts, sizes=np.ones(len(doc), np.int32)))

        got = unpacked(windows, (*MARKS, "hashes"))
        ids, digests, doc, runs = _in_order(got)
        later = repeats(got["hashes"][runs])
        if later.any():
            yield removed(ids, digests, doc[later], got["starts"][runs][later])

        got = unpacked(texts, (*MARKS, "sizes", "anchors"))
        data = np.concatenate([np.empty(0, np.uint8), *(np.frombuffer(s.as_buffer(), np.uint8) for batch in texts for s in batch.column("strings"))])
        lengths = got["sizes"].astype(np.int64) + width - 1
        begin = np.cumsum(lengths) - lengths
        ids, digests, doc, runs = _in_order(got)
        order = np.argsort(got["anchors"][runs], kind="stable")
        doc, runs = doc[order], runs[order]
        for a, b in _blocks(got["anchors"][runs], lengths[runs]):
            some = runs[a:b]
            text, ends = data[within(begin[some], lengths[some])], np.cumsum(lengths[some])
            cuts = np.unique(np.append(ends[np.searchsorted(ends, np.arange(SHARD_BYTES, ends[-1], SHARD_BYTES))], ends[-1]))
            found = equal_strings(np.split(text, cuts[:-1]), width)
            sizes = got["sizes"][some].astype(np.int64)
            later = repeats(found[within(ends - lengths[some], sizes)])
            if later.any():
                starts = within(got["starts"][some], sizes)
                where = np.repeat(doc[a:b], sizes)[later]
                by_doc = np.argsort(where, kind="stable")
                yield removed(ids, digests, where[by_doc], starts[later][by_doc])

    return run


def _remove(width: int):
    def run(docs: pa.Table, notes: pa.Table) -> pa.Table:
        marks = unpacked(notes.to_batches(), (*MARKS, "sizes"))
        done = []
        for block in text_slices(docs.to_batches(), "text", BLOCK_BYTES):
            data, offsets = text_bytes(block.column("text"))
            doc, mark = marked_windows(id_values(block.column("id")), block.column("digest").to_numpy(), marks)
            removed = covered(offsets[doc] + marks["starts"][mark], marks["sizes"][mark] + width - 1, len(data))
            left = np.concatenate(([0], np.cumsum(~removed)))[offsets].astype(np.int32)
            done.append(pa.RecordBatch.from_pydict({
                "id": block.column("id"), "n_bytes": pa.array(np.diff(offsets)), "n_removed": pa.array(sums_by_text(removed, offsets)),
                "removed": flagged_runs(removed, offsets),
                "kept": pa.Array.from_buffers(pa.binary(), block.num_rows, [None, pa.py_buffer(left), pa.py_buffer(data[~removed])])}))
        return pa.Table.from_batches(done)

    return run


def remove_repeated_strings(docs: DataFrame, width: int = 100, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every byte inside a string of ``width`` UTF-8 bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or further ahead in the same document; strings are compared in
    the texts as they came.  Returns one row per document: the id, ``n_bytes``, ``n_removed``, ``removed`` (maximal runs of
    removed bytes, as [start, stop)) and ``kept``, the bytes that are left, which may end inside a character.

    A null text is empty and a shorter text has no strings.  Documents that share an id are ordered by a digest
    of their text; rows equal in both are one document, and all get its result.  Null ids come last.  Other columns are not read.

    Every window of ``width`` bytes has an anchor, a shorter string inside it chosen by its hash, so equal windows have equal
    anchors.  Neighbouring windows with the same anchor form a run.  Runs that equal an earlier one go whole; a run whose anchor
    occurs nowhere else stays.  The others, mostly the ends of repeated passages, meet by anchor, and merged
    Burrows-Wheeler transforms of their text show which windows repeat.  Where more than ``CROWD`` different runs share an
    anchor, hashes of their windows are spread over all tasks instead.
    """
    spark = docs.sparkSession
    ensure_python_package(spark)
    parts, buckets = part_count(docs), bucket_count(docs)
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"), F.hash(text_column).alias("digest"))
    runs = by_part(texts.mapInArrow(_hash_runs(width, parts, buckets), _ROWS), parts, _compare_runs(buckets), _ROWS)
    fetched = with_notes(texts, runs, buckets, _fetch_text(width, parts, buckets), _ROWS, "id")
    marks = by_part(fetched, parts, _merge_text(width, buckets), _ROWS)
    schema = "id bigint, n_bytes bigint, n_removed bigint, removed array<struct<start:bigint,stop:bigint>>, kept binary"
    return with_notes(texts, marks, buckets, _remove(width), schema, "id").withColumnRenamed("id", id_column)
