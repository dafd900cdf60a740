"""Removal of lines that nearly repeat an earlier line, by an exact set-similarity join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.exchange import by_part, from_planes, id_values, packed_rows, packed_schema, part_count, saved, spare_name
from tributary.llm.graph import components
from tributary.llm.words import (byte_class, find_words, mix, span_hashes, text_bytes, text_slices, window_hashes,
                                 window_starts, within, NOT_BLANK, Words)
from tributary.session import ensure_python_package

#: Words in a shingle, the tokens that lines are compared by.  A shorter line has one token, all its words in order.
SHINGLE_WORDS = 5
#: Jaccard similarity, as a fraction, from which two lines match.
SIMILARITY = (4, 5)
#: Counters that stand for how often shingles occur; a shingle's count only orders the tokens of a line.
COUNTERS = 1 << 20
#: Lines that share a token are paired one by one up to this many, and linked in a chain by size beyond.
PAIRED_ROWS = 16
#: Shingles that are put in order at once, unless a single line has more.
SORTED_SHINGLES = 1 << 17
#: Bits of the marks that tell which lines are linked to another, 8 MB in all; a line may have another's mark, but none lacks its own.
MARKS = 1 << 26
#: Lines of a cluster that one task compares with as many others.
CLUSTER_ROWS = 4000

_NEW_LINE = byte_class(b"\n")


def _line_shingles(texts: pa.Array, least: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, tuple[np.ndarray, Words]]:
    """For lines of at least ``least`` words: their text, their number in it, a hash, the first shingle of each, all shingles; and the lines' bytes."""
    data, offsets = text_bytes(texts)
    lines = find_words(data, offsets, _NEW_LINE)
    # Empty lines hold no words but count when lines are numbered.
    breaks = np.flatnonzero(data == 10)
    number = np.searchsorted(breaks, lines.start) - np.searchsorted(breaks, offsets[lines.text])
    words = find_words(data, np.append(lines.start, len(data)) if len(lines.start) else np.array([0, len(data)]))
    counts = words.counts[:len(lines.start)]
    hashes = span_hashes(data, words.start, words.stop)
    shingles = window_hashes(hashes, SHINGLE_WORDS)[window_starts(words.first, SHINGLE_WORDS)]
    used = counts >= least
    first = np.concatenate(([0], np.cumsum(np.maximum(counts - SHINGLE_WORDS + 1, 0)[used])))
    # A line's hash takes in all its words in order.
    place = np.arange(len(hashes)) - np.repeat(words.first[:-1], words.counts)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), dtype=np.uint64)))
    whole = mix(sums[words.first[1:]] - sums[words.first[:-1]])[:len(lines.start)]
    return lines.text[used], number[used], whole[used], first, shingles, (data, Words(lines.start[used], lines.stop[used], lines.first))


def _count_shingles(parts: int):
    """Adds up how often the shingles of each counter occur in the task's texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for block in text_slices(batches, "text", 1 << 20):
            counts += np.bincount(_line_shingles(block.column("text"))[4] % np.uint64(COUNTERS), minlength=COUNTERS)
        yield packed_rows(np.arange(COUNTERS) * parts // COUNTERS, {"counts": counts})

    return run


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, total = None, 0
    for batch in batches:
        for row in range(batch.num_rows):
            part = batch.column("part")[row].as_py()
            total = total + from_planes(batch.column("counts")[row], "i8")
    if part is not None:
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": [np.minimum(total, 65535).astype(np.uint16).tobytes()]})


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """A fixed number of counters (two bytes each) over the shingles of all lines."""
    parts = min(part_count(texts), 256)
    counted = by_part(texts.select("text").mapInArrow(_count_shingles(parts), packed_schema("counts")), parts, _add_counts, packed_schema("counts"))
    found = sorted((row.part, bytes(row.counts)) for row in counted.collect())
    return np.concatenate([np.frombuffer(counts, np.uint16) for _, counts in found]) if found else np.zeros(COUNTERS, np.uint16)


def _rarest(shingles: np.ndarray, sizes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of lines with ``sizes`` shingles each, one line after the other: the tokens of all prefixes, their line, its number of tokens, their place in it."""
    top, bottom = SIMILARITY
    line = np.repeat(np.arange(len(sizes)), sizes)
    token = (counts[shingles % np.uint64(COUNTERS)].astype(np.uint64) << np.uint64(48)) | (shingles >> np.uint64(16))
    order = np.lexsort((token, line))
    token = token[order]
    fresh = np.concatenate(([True], (token[1:] != token[:-1]) | (line[1:] != line[:-1])))
    token, line = token[fresh], line[fresh]
    size = np.bincount(line, minlength=len(sizes))
    place = np.arange(len(line)) - np.repeat(np.cumsum(size) - size, size)
    used = place <= (size - -(-size * top // bottom))[line]
    return token[used], line[used], size[line[used]].astype(np.int32), place[used].astype(np.int32)


def _prefixes(parts: int, counts):
    """The rarest shingles of each line, as many as any match must share one of."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_slices(batches, "text", 8 << 20):
            _, _, whole, first, shingles, _ = _line_shingles(block.column("text"))
            if not len(whole):
                continue
            whole, lines = np.unique(whole, return_index=True)
            first, sizes = first[lines], np.diff(first)[lines]
            ends = np.cumsum(sizes)
            cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1], SORTED_SHINGLES))).tolist() + [len(lines)]
            found = []
            for a, b in zip(cuts, cuts[1:]):
                token, line, size, place = _rarest(shingles[within(first[a:b], sizes[a:b])], sizes[a:b], counts.value)
                found.append((token, whole[a:b][line], size, place))
            token, line, size, place = (np.concatenate(values) for values in zip(*found))
            part = (mix(token) % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            yield packed_rows(part[order], {"tokens": token[order], "lines": line[order], "sizes": size[order], "places": place[order]})

    return run


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect all lines which share a token of their prefixes and pass the length and positional filters."""
    top, bottom = SIMILARITY
    kinds = {"tokens": "u8", "lines": "u8", "sizes": "i4", "places": "i4"}
    got: dict[str, list[np.ndarray]] = {name: [np.empty(0, kind)] for name, kind in kinds.items()}
    for batch in batches:
        for name, kind in kinds.items():
            got[name].extend(from_planes(value, kind) for value in batch.column(name))
    token, line, size, place = (np.concatenate(values) for values in got.values())
    order = np.lexsort((line, size, token))
    token, line, size, place = token[order], line[order], size[order].astype(np.int64), place[order]
    fresh = np.concatenate(([True], (token[1:] != token[:-1]) | (line[1:] != line[:-1])))[:len(token)]
    token, line, size, place = token[fresh], line[fresh], size[fresh], place[fresh]
    heads = np.flatnonzero(np.concatenate(([True], token[1:] != token[:-1]))[:len(token)])
    group = np.repeat(np.diff(np.append(heads, len(token))), np.diff(np.append(heads, len(token))))
    for step in range(1, PAIRED_ROWS):
        a = np.flatnonzero((token[step:] == token[:-step]) & ((group[step:] <= PAIRED_ROWS) | (step == 1)))
        b = a + step
        long = group[a] > PAIRED_ROWS
        needed = -(-top * (size[a] + size[b]) // (top + bottom))
        keep = (bottom * size[a] >= top * size[b]) & (long | (np.minimum(size[a] - place[a], size[b] - place[b]) >= needed))
        yield pa.RecordBatch.from_pydict({"a": line[a[keep]].view(np.int64), "b": line[b[keep]].view(np.int64)})


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All lines that have words.  Those too short for a shingle match only their copies, which have the same hash."""
    for block in text_slices(batches, "text"):
        text, number, whole, _, _, _ = _line_shingles(block.column("text"), 1)
        yield pa.RecordBatch.from_pydict({
            "id": block.column("id").take(pa.array(text)), "digest": block.column("digest").take(pa.array(text)),
            "number": number.astype(np.int32), "line": whole.view(np.int64)})


def line_marks(lines: DataFrame) -> np.ndarray:
    """A mark for each ``line``, as packed bits; their room does not grow with the number of lines."""
    place = F.pmod("line", F.lit(MARKS)) + 1
    found = lines.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    marks = np.zeros(MARKS // 8, np.uint8)
    for row in found.toLocalIterator():
        bits = np.frombuffer(row.bits, np.uint8)
        marks[(row.bucket - 1) * len(bits):row.bucket * len(bits)] = bits
    return marks


def _line_texts(marks):
    """Each distinct line of a slice that has a mark, with its distinct shingles; other lines stay where they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_slices(batches, "text"):
            _, _, whole, first, shingles, _ = _line_shingles(block.column("text"))
            _, lines = np.unique(whole, return_index=True)
            place = whole[lines] % np.uint64(MARKS)
            lines = lines[(marks.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1]
            yield pa.RecordBatch.from_pydict({
                "line": whole[lines].view(np.int64), "shingles": pa.array([shingles[first[k]:first[k + 1]].tobytes() for k in lines], pa.binary())})

    return run


def _matches(sets: list[np.ndarray], own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets that match; of two blocks (``own`` true and false) only pairs across, of one block all.

    Tokens that several sets have are bits of a row for each set, and rows are compared by counting common bits.
    """
    top, bottom = SIMILARITY
    size = np.array([len(s) for s in sets])
    tokens, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(count > 1) - 1
    row = np.repeat(np.arange(len(sets)), size)
    used = count[number] > 1
    width = -(-max(1, int((count > 1).sum())) // 64)
    bits = np.zeros((len(sets), width), np.uint64)
    place = shared[number[used]]
    np.bitwise_or.at(bits, (row[used], place // 64), np.uint64(1) << (place % 64).astype(np.uint64))
    one_block = own.all()
    found = []
    step = max(1, (4 << 20) // (len(sets) * width))
    for at in range(0, len(sets), step):
        common = np.bitwise_count(bits[at:at + step, None, :] & bits[None, :, :]).sum(axis=2, dtype=np.int64)
        union = size[at:at + step, None] + size[None, :] - common
        x, y = np.nonzero(bottom * common >= top * union)
        x += at
        keep = x < y if one_block else own[x] & ~own[y]
        found.append(np.stack((x[keep], y[keep])))
    x, y = np.concatenate(found, axis=1)
    return x, y


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every line of a cluster, how many others match it and the earliest place of those; rows come sorted by cluster."""

    def found(rows: list[dict]) -> pa.RecordBatch:
        sets = [np.unique(np.frombuffer(r["shingles"], np.uint64)) for r in rows]
        x, y = _matches(sets, np.array([r["own"] for r in rows]))
        rank = {p: k for k, p in enumerate(sorted({(r["id"] is None, r["id"] or 0, r["digest"], r["number"]) for r in rows}))}
        places = np.array([rank[(r["id"] is None, r["id"] or 0, r["digest"], r["number"])] for r in rows])
        links, least = np.zeros(len(rows), np.int64), places.copy()
        for a, b in ((x, y), (y, x)):
            links += np.bincount(a, minlength=len(rows))
            np.minimum.at(least, a, places[b])
        first = {k: p for p, k in rank.items()}
        firsts = [first[k] for k in least.tolist()]
        return pa.RecordBatch.from_pydict({
            "line": pa.array([r["line"] for r in rows], pa.int64()), "links": links,
            "first": pa.array([{"last": p[0], "id": None if p[0] else p[1], "digest": p[2], "number": p[3]} for p in firsts],
                              pa.struct([("last", pa.bool_()), ("id", pa.int64()), ("digest", pa.int32()), ("number", pa.int32())]))})

    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and (row["root"], row["x"], row["y"]) != (rows[0]["root"], rows[0]["x"], rows[0]["y"]):
                yield found(rows)
                rows = []
            rows.append(row)
    if rows:
        yield found(rows)


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Lines that match an earlier one: a row per document with ``n_lines`` compared, ``n_links``, ``removed`` and ``earliest``.

    Lines are split at line feeds and compared if they have any words.  Two match if the Jaccard similarity of their sets of
    shingles is at least ``SIMILARITY``; lines of fewer than ``SHINGLE_WORDS`` words match if all their words are equal.  ``removed`` lists the numbers (from 0) of lines with a match, or a copy, in a
    document with a smaller id or further up; null ids come last.  ``earliest`` has, for each
    of these, the document's id and the line's number of the earliest match.  ``n_links`` adds up, over the document's lines,
    how many different lines match.  ``digest`` (of the text) tells rows with equal ids apart; equal rows are one document
    and all get its result.  A null text has no lines.

    Copies of a line are one class.  Classes that share one of their rarest shingles, and pass the filters by length and position, are
    linked; only connected classes are brought together and verified, large clusters in blocks.
    """
    spark = docs.sparkSession
    ensure_python_package(spark)
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.hash(text_column).alias("digest"), F.col(text_column).alias("text"))
    parts = part_count(docs)
    counts = spark.sparkContext.broadcast(shingle_counts(texts))
    prefixes = texts.select("text").mapInArrow(_prefixes(parts, counts), packed_schema("tokens", "lines", "sizes", "places"))
    roots = components(by_part(prefixes, parts, _candidates, "a bigint, b bigint"))

    lines = saved(texts.mapInArrow(_lines, "id bigint, digest int, number int, line bigint"), "lines")
    place = F.struct(F.col("id").isNull().alias("last"), "id", "digest", "number")
    classes = lines.groupBy("line").agg(F.min(place).alias("first"))
    blocks = F.ceil(F.col("n") / CLUSTER_ROWS).cast("int")
    members = roots.join(roots.groupBy("root").agg(F.count("*").alias("n")), "root").select(F.col("node").alias("line"), "root", blocks.alias("blocks"))
    members = members.withColumn("block", F.pmod(F.xxhash64("line"), F.col("blocks")).cast("int"))
    members = members.select("line", "root", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    members = members.join(classes, "line").select(
        "line", "root", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), (F.col("block") <= F.col("other")).alias("own"), "first.*")
    linked = roots.select(F.col("node").alias("line"))
    sets = texts.select("text").mapInArrow(_line_texts(spark.sparkContext.broadcast(line_marks(linked))), "line bigint, shingles binary")
    sets = sets.join(linked, "line", "left_semi").dropDuplicates(["line"])
    groups = members.join(sets, "line").repartition("root", "x", "y").sortWithinPartitions("root", "x", "y")
    matched = groups.mapInArrow(_verify, "line bigint, links bigint, first struct<last:boolean,id:bigint,digest:int,number:int>")
    matched = matched.groupBy("line").agg(F.sum("links").alias("links"), F.min("first").alias("near"))
    known = classes.join(matched, "line", "left").select("line", F.coalesce("links", F.lit(0)).alias("links"), F.least("first", "near").alias("first"))
    repeats = F.col("first") < place
    match = F.struct(F.col("first.id").alias(id_column), F.col("first.number").alias("line"))
    judged = lines.distinct().join(known, "line").groupBy("id", "digest").agg(
        F.count("*").alias("n_lines"), F.sum("links").alias("n_links"),
        F.array_sort(F.collect_list(F.when(repeats, F.col("number")))).alias("removed"),
        F.array_sort(F.collect_list(F.when(repeats, F.struct("number", match.alias("match"))))).getField("match").alias("earliest"))
    own = texts.select(F.col("id").alias(id_column), F.col("digest").alias("of"))
    same = own[id_column].eqNullSafe(judged.id) & (own.of == judged.digest)
    return own.join(judged, same, "left").select(
        id_column, F.col("of").alias("digest"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_lines", "n_links")),
        *(F.coalesce(c, F.array().cast(judged.schema[c].dataType)).alias(c) for c in ("removed", "earliest")))


def without_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with the lines cut that ``repeated_lines`` finds; other columns stay as they are."""
    found = repeated_lines(docs, id_column, text_column).where(F.size("removed") > 0).select(
        F.struct(F.col(id_column).alias("id"), "digest", "removed").alias("cut")).distinct()
    cut = spare_name(docs, "cut")
    found = found.withColumnRenamed("cut", cut)
    same = docs[id_column].cast("bigint").eqNullSafe(found[f"{cut}.id"]) & (F.hash(docs[text_column]) == found[f"{cut}.digest"])
    left = F.array_join(F.filter(F.split(text_column, "\n", -1), lambda line, k: ~F.array_contains(F.col(f"{cut}.removed"), k)), "\n")
    return docs.join(found, same, "left").withColumn(text_column, F.when(F.col(cut).isNull(), F.col(text_column)).otherwise(left)).drop(cut)
