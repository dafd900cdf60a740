"""Byte-level BPE: encoding whole texts to token ids, and decoding them."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.exchange import from_planes, saved, to_planes
from tributary.llm.words import release_memory, text_bytes, within
from tributary.session import ensure_python_package

#: The split pattern of the rank files, for regular expressions in Java with Unicode character classes.
SPLIT_PATTERN = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Stands for a pair that is no token; greater than every rank.
NO_TOKEN = np.int32(2**31 - 1)
#: Words of more bytes are merged one by one with a heap: merging all words in steps takes as many steps as the longest has merges.
STEPPED_BYTES = 200
#: Words whose distinct ones are encoded together.
BLOCK_WORDS = 1_000_000
#: Texts that go to Python at once; their lists of words take several times the room of the texts.
BATCH_ROWS = 1000
#: Texts whose tokens are put together at once.
SPELLED_ROWS = 200


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (a token in base 64 and its rank on each line) with their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _merges(ranks: dict[bytes, int]) -> dict[tuple[int, int], int]:
    """Every pair of tokens that together make a token, with the rank of the result."""
    return {(ranks[token[:k]], ranks[token[k:]]): rank for token, rank in ranks.items()
            for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks}


class Merges(NamedTuple):
    """What a task needs to merge words: the tokens by their bytes and by id, and the sorted pairs (left * 2**20 + right) with their results."""

    ranks: dict[bytes, int]
    pieces: pa.Array
    pairs: np.ndarray
    results: np.ndarray

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair makes, or ``NO_TOKEN``."""
        pair = (left.astype(np.int64) << 20) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.results[at], NO_TOKEN)


def merge_table(ranks: dict[bytes, int]) -> Merges:
    """The merges that ``ranks`` allow."""
    found = _merges(ranks)
    pairs = np.fromiter(((left << 20) + right for left, right in found), np.int64, len(found))
    order = np.argsort(pairs)
    return Merges(ranks, _piece_table(ranks), pairs[order], np.fromiter(found.values(), np.int32, len(found))[order])


def merge_all(token: np.ndarray, size: np.ndarray, merges: Merges) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Merge words of ``size`` byte tokens each: a step joins, in every word, the first pair of the lowest rank, until no pair is a token.

    Yields words as they are done: their numbers, their sizes and their tokens.
    """
    word, start = np.arange(len(size)), np.cumsum(size) - size
    rank = np.append(merges.rank(token[:-1], token[1:]), NO_TOKEN)[:len(token)]
    rank[start + size - 1] = NO_TOKEN
    while len(word):
        least = np.minimum.reduceat(rank, start)
        done = least == NO_TOKEN
        if done.any():
            ended = np.repeat(done, size)
            yield word[done], size[done], token[ended]
            word, size, least, token, rank = word[~done], size[~done], least[~done], token[~ended], rank[~ended]
            start = np.cumsum(size) - size
            if not len(word):
                return
        lowest = np.flatnonzero(rank == np.repeat(least, size))
        at = lowest[np.searchsorted(lowest, start)]
        token[at] = least
        left = np.ones(len(token), bool)
        left[at + 1] = False
        token, rank = token[left], rank[left]
        # Every word has lost one token, so places move by the number of words before.
        before = np.arange(len(word))
        at, start, size = at - before, start - before, size - 1
        rank[at] = NO_TOKEN
        for first in (at[at < start + size - 1], at[at > start] - 1):
            rank[first] = merges.rank(token[first], token[first + 1])


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges for one long word, with a heap of pairs."""
    ends, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
    heap = [(ranks[word[i:i + 2]], i, i + 2) for i in range(len(word) - 1) if word[i:i + 2] in ranks]
    heapq.heapify(heap)

    def offer(start: int) -> None:
        if start >= 0 and ends[start] < len(word):
            stop = ends[ends[start]]
            if word[start:stop] in ranks:
                heapq.heappush(heap, (ranks[word[start:stop]], start, stop))

    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = ends[start]
        if 0 < middle < stop and middle < len(word) and ends[middle] == stop:
            ends[start], ends[middle] = stop, 0
            if stop < len(word):
                before[stop] = start
            offer(start)
            offer(before[start])
    out, at = [], 0
    while at < len(word):
        out.append(ranks[word[at:ends[at]]])
        at = ends[at]
    return out


def word_ids(words: pa.Array, merges: Merges) -> pa.ListArray:
    """The token ids of each word; words are not empty."""
    if not len(words):
        return pa.array([], pa.list_(pa.int32()))
    words = words.cast(pa.large_binary())
    byte_token = np.array([merges.ranks[bytes([b])] for b in range(256)], np.int32)
    data, offsets = text_bytes(words)
    start, size = offsets[:-1], np.diff(offsets)
    whole = pc.fill_null(pc.index_in(words, value_set=merges.pieces), -1).to_numpy()
    # A word has at most as many tokens as bytes, so each is written where its bytes begin.
    ids = np.full(len(data), -1, np.int32)
    ids[start[whole >= 0]] = whole[whole >= 0]
    for k in np.flatnonzero((whole < 0) & (size > STEPPED_BYTES)).tolist():
        found = merge_long(words[k].as_py(), merges.ranks)
        ids[start[k]:start[k] + len(found)] = found
    rest = np.flatnonzero((whole < 0) & (size <= STEPPED_BYTES))
    for word, sizes, token in merge_all(byte_token[data[within(start[rest], size[rest])]], size[rest], merges):
        ids[within(start[rest[word]], sizes)] = token
    used = ids >= 0
    ends = np.concatenate(([0], np.cumsum(used)))[offsets]
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids[used]))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Ids and lists of words, joined until a block has ``BLOCK_WORDS`` words."""
    release_memory()
    ids, texts, size = [], [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            ids.append(part.column("id"))
            texts.append(part.column("found"))
            size += len(texts[-1].flatten())
            if size >= BLOCK_WORDS:
                yield pa.concat_arrays(ids), pa.concat_arrays(texts)
                ids, texts, size = [], [], 0
                release_memory()
    if ids:
        yield pa.concat_arrays(ids), pa.concat_arrays(texts)


def _encode_words(merges: Broadcast):
    """Blocks of texts as numbers of distinct words, and the token ids of each of these words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _blocks(batches):
            found = texts.flatten().dictionary_encode()
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            yield pa.RecordBatch.from_pydict({
                "ids": one(ids), "counts": one(pc.fill_null(pc.list_value_length(texts), 0)),
                "codes": [to_planes(found.indices.to_numpy(zero_copy_only=False).astype(np.int32))],
                "words": one(word_ids(found.dictionary, merges.value))})

    return run


def _piece_table(ranks: dict[bytes, int]) -> pa.Array:
    """The bytes of every token, by id."""
    pieces = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token
    return pa.array(pieces, pa.large_binary())


def _joined(tokens: pa.ListArray, table: pa.Array) -> pa.Array:
    """The pieces of each list of tokens, joined."""
    data, ends = text_bytes(table.take(tokens.flatten()))
    sizes = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy()
    offsets = ends[np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))]
    texts = pa.Array.from_buffers(pa.large_binary(), len(tokens), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pc.if_else(tokens.is_valid(), texts, None).cast(pa.binary())


def _spell_out(table: pa.Array | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The token ids of each text, from the numbers of its words and the ids of each word; decoded again if there is a ``table``."""
    release_memory()
    for batch in batches:
        for row in range(batch.num_rows):
            words = batch.column("words")[row].values
            codes = from_planes(batch.column("codes")[row], "i4")
            ids, counts = batch.column("ids")[row].values, batch.column("counts")[row].values.to_numpy()
            ends = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
            for at in range(0, len(ids), SPELLED_ROWS):
                part = ends[at:at + SPELLED_ROWS + 1]
                found = words.take(pa.array(codes[part[0]:part[-1]]))
                sizes = np.concatenate(([0], np.cumsum(pc.list_value_length(found).to_numpy(), dtype=np.int64)))
                offsets = sizes[part - part[0]].astype(np.int32)
                tokens = found.flatten()
                packed = pa.Array.from_buffers(pa.binary(), len(part) - 1, [
                    None, pa.py_buffer(offsets * 4), pa.py_buffer(np.ascontiguousarray(tokens.to_numpy(), "<i4"))])
                lists = pa.ListArray.from_arrays(pa.array(offsets), tokens)
                back = {} if table is None else {"decoded": _joined(lists, table)}
                yield pa.RecordBatch.from_pydict({"id": ids[at:at + SPELLED_ROWS], "tokens": lists, "packed": packed} | back)
            release_memory()


def encode(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text", decode: bool = False) -> DataFrame:
    """Each document's id, its ``tokens`` and the same ids ``packed`` as little-endian unsigned 32-bit integers.

    A text is split by ``SPLIT_PATTERN``, and the bytes of every match are merged by rank.  Texts are taken in blocks: the
    distinct words of a block are encoded once and then stand for all their occurrences, so texts are split once and no
    words travel between tasks.  The blocks are written to the shared folder, and their texts are put together when the
    result is read.  Null and empty texts have no tokens.
    With ``decode``, a column ``decoded`` has the bytes that the tokens stand for, found in the same tasks.
    """
    spark = docs.sparkSession
    ensure_python_package(spark)
    split = docs.select(F.col(id_column).cast("bigint").alias("id"),
                        F.regexp_extract_all(text_column, F.lit(SPLIT_PATTERN), F.lit(0)).alias("found"))
    merges = spark.sparkContext.broadcast(merge_table(ranks))
    limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    rows = spark.conf.get(limit)
    # The job over lists of words runs here, so the session's own limit is back before any other query starts.
    spark.conf.set(limit, str(min(int(rows), BATCH_ROWS) if int(rows) > 0 else BATCH_ROWS))
    try:
        encoded = saved(split.mapInArrow(_encode_words(merges), "ids array<bigint>, counts array<int>, codes binary, words array<array<int>>"), "encoded-words")
    finally:
        spark.conf.set(limit, rows)
    schema = "id bigint, tokens array<int>, packed binary" + (", decoded binary" if decode else "")
    return encoded.mapInArrow(partial(_spell_out, _piece_table(ranks) if decode else None), schema).withColumnRenamed("id", id_column)


def decoded(tokens: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes of an array of token ids: their binary pieces, one after the other.  Null stays null."""
    table = _piece_table(ranks)
    return F.arrow_udf(lambda ids: _joined(ids, table), "binary")(tokens)
