"""Near-duplicate documents by SimHash fingerprints, compared many at a time over vertical bit planes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.exchange import saved, spare_name
from tributary.llm.graph import components, local_components
from tributary.llm.words import text_slices, within
from tributary.session import ensure_python_package

#: Fingerprints that may share a bucket before it is split by further bits.
BUCKET_ROWS = 20_000
#: Pairs of a fingerprint and a block of 64 that a task compares at once.
ROWS_AT_ONCE = 1 << 16

_ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def text_fingerprint(text: bytes, shingle: int, seed: int) -> int:
    """The SimHash of a text's word shingles, in lower case for A-Z; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())], np.uint64)
    # Bits as bytes, 255 rows added up eight bytes at a time before a byte can overflow.
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").view(np.uint64)
    sums = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0).view(np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * sums > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's id, ``digest`` (of its text) and 64-bit ``fingerprint``.

    A bit is set if it is set in over half of the XXH64 hashes of the text's shingles of ``shingle`` words,
    repeats included.  A shorter text is one shingle; a null or blank text has the fingerprint 0.
    """
    ensure_python_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_slices(batches, "text"):
            found = [text_fingerprint(text.as_buffer().to_pybytes() if text.is_valid else b"", shingle, seed) for text in block.column("text")]
            values = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([block.column("id"), block.column("digest"), values], ["id", "digest", "fingerprint"])

    return docs.select(F.col(id_column).cast("bigint").alias("id"), F.xxhash64(text_column).alias("digest"), F.col(text_column).alias("text")
                       ).mapInArrow(run, "id bigint, digest bigint, fingerprint bigint")


def _planes(values: np.ndarray) -> np.ndarray:
    """Bit planes: word w of plane k holds bit k of values 64 w to 64 w + 63."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[:len(values)] = values
    bits = np.unpackbits(padded.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def _near(values: np.ndarray, planes: np.ndarray, row: np.ndarray, block: np.ndarray, end: np.ndarray, radius: int):
    """Pairs (i, j) with row i and j in its block, i < j < end, whose values differ in at most ``radius`` bits.

    One word compares a row with 64 others.  Distances are counted in carry-save form: a word for each binary
    digit, started so that the top digit overflows with the first difference too many.  A row's block is given up
    once all 64 have overflowed.
    """
    low = np.clip(row + 1 - block * 64, 0, 64)
    high = np.clip(end - block * 64, 0, 64)
    below = lambda n: np.where(n >= 64, _ONES, (np.uint64(1) << np.minimum(n, 63).astype(np.uint64)) - np.uint64(1))
    over = ~(below(high) & ~below(low))
    digits = radius.bit_length()
    start = (1 << digits) - 1 - radius
    counters = [np.full(len(row), _ONES if start >> k & 1 else np.uint64(0)) for k in range(digits)]
    for bit in range(64):
        carry = planes[bit][block] ^ (np.uint64(0) - ((values[row] >> np.uint64(bit)) & np.uint64(1)))
        for k, digit in enumerate(counters):
            counters[k], carry = digit ^ carry, digit & carry
        over |= carry
        if bit % 8 == 7:
            left = over != _ONES
            row, block, over = row[left], block[left], over[left]
            counters = [digit[left] for digit in counters]
            if not len(row):
                break
    near = np.unpackbits((~over).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, place = np.nonzero(near)
    return row[at], block[at] * 64 + place


def near_forest(values: np.ndarray, bucket: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all values of a bucket which chains of near pairs connect; ``bucket`` is sorted."""
    heads = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1]))[:len(bucket)])
    ends = np.append(heads[1:], len(bucket))
    end = np.repeat(ends, ends - heads)
    row = np.flatnonzero(end > np.arange(len(bucket)) + 1)
    planes, labels = _planes(values), np.arange(len(values))
    blocks = (end[row] - 1) // 64 - (row + 1) // 64 + 1
    done = np.concatenate(([0], np.cumsum(blocks)))
    at = 0
    while at < len(row):
        stop = max(at + 1, int(np.searchsorted(done, done[at] + ROWS_AT_ONCE, side="right")) - 1)
        part, n = row[at:stop], blocks[at:stop]
        rows = np.repeat(part, n)
        labels = local_components(labels, *_near(values, planes, rows, within((part + 1) // 64, n), end[rows], radius))
        at = stop
    linked = np.flatnonzero(labels != np.arange(len(values)))
    return values[linked], values[labels[linked]]


def _compare(radius: int):
    """Near links within buckets; rows come sorted by bucket, and a bucket may run on into the next batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[np.ndarray] = [np.empty(0, np.int64)] * 3

        def found(mask, key, value):
            change = (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])
            a, b = near_forest(value.view(np.uint64), np.concatenate(([0], np.cumsum(change)))[:len(mask)], radius)
            return pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

        for batch in batches:
            rest = [np.concatenate((old, batch.column(k).to_numpy())) for k, old in enumerate(rest)]
            if len(rest[0]) >= ROWS_AT_ONCE:
                whole = int(np.flatnonzero((rest[0] != rest[0][-1]) | (rest[1] != rest[1][-1]))[-1:].sum()) + 1
                if whole > 1:
                    yield found(*(column[:whole] for column in rest))
                    rest = [column[whole:] for column in rest]
        yield found(*rest)

    return run


def _thirds(mask: int, radius: int) -> list[int]:
    """``mask`` together with each of ``radius`` + 1 equal shares of the other bits."""
    free = [k for k in range(64) if not mask >> k & 1]
    shares = radius + 1
    cut = [len(free) * k // shares for k in range(shares + 1)]
    return [mask | sum(1 << k for k in free[cut[s]:cut[s + 1]]) for s in range(shares)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_links(values: DataFrame, radius: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct fingerprints of ``values`` connected by near pairs.

    Of two fingerprints that differ in at most ``radius`` bits, one of ``radius`` + 1 shares of the bits is equal,
    so only those with an equal share are compared.  Buckets of more than ``BUCKET_ROWS`` fingerprints are split
    in the same way by the bits that are left.
    """
    ensure_python_package(values.sparkSession)
    shares = {0: _thirds(0, radius)}

    def keyed(rows: DataFrame, masks: list[int]) -> DataFrame:
        choice = F.array(*[F.lit(_signed(m)).cast("bigint") for m in masks])
        return rows.select("fingerprint", F.explode(choice).alias("mask")).withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))

    buckets = keyed(values.select("fingerprint").distinct(), shares[0])
    done = None
    while True:
        hot = saved(buckets.groupBy("mask", "key").count().where(F.col("count") > BUCKET_ROWS).select("mask", "key"), "buckets")
        masks = [row["mask"] & (1 << 64) - 1 for row in hot.select("mask").distinct().collect()]
        part = buckets.join(hot, ["mask", "key"], "left_anti") if masks else buckets
        done = part if done is None else done.unionByName(part)
        if not masks:
            break
        crowded = buckets.join(hot, ["mask", "key"], "left_semi")
        finer = [keyed(crowded.where(F.col("mask") == _signed(m)), _thirds(m, radius)) for m in masks]
        buckets = finer[0]
        for more in finer[1:]:
            buckets = buckets.unionByName(more)
    ordered = done.select("mask", "key", "fingerprint").repartition("mask", "key").sortWithinPartitions("mask", "key")
    return ordered.mapInArrow(_compare(radius), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document with its ``fingerprint`` and ``component_id``, the smallest id that links reach from it.

    Documents link if their fingerprints differ in at most ``radius`` bits.  Copies share a fingerprint, which is
    compared once.  Null ids count as larger than all others.  ``digest`` (of the text) and ``first_digest``, the
    least digest of the component's smallest id, tell rows with equal ids apart.
    """
    marked = saved(fingerprints(docs, shingle, id_column=id_column, text_column=text_column), "fingerprints")
    order = F.struct(F.col("id").isNull().alias("last"), "id", "digest")
    classes = marked.groupBy("fingerprint").agg(F.min(order).alias("first"))
    roots = components(near_links(classes, radius))
    classes = classes.join(roots, classes.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    firsts = classes.groupBy("root").agg(F.min("first").alias("least"))
    classes = classes.join(firsts, "root").select("fingerprint", "least")
    return marked.join(classes, "fingerprint").select(
        F.col("id").alias(id_column), "digest", "fingerprint", F.col("least.id").alias("component_id"), F.col("least.digest").alias("first_digest"))


def one_of_each_group(docs: DataFrame, shingle: int = 3, radius: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id, then the least digest."""
    found = near_duplicates(docs, shingle, radius, id_column, text_column)
    kept = found.where(F.col(id_column).eqNullSafe(F.col("component_id")) & (F.col("digest") == F.col("first_digest")))
    id_, digest = spare_name(docs, "kept_id"), spare_name(docs, "kept_digest")
    kept = kept.select(F.col(id_column).alias(id_), F.col("digest").alias(digest)).distinct()
    same = docs[id_column].cast("bigint").eqNullSafe(kept[id_]) & (F.xxhash64(docs[text_column]) == kept[digest])
    return docs.join(kept, same).dropDuplicates([id_, digest]).drop(id_, digest)
