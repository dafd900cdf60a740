"""Finding benchmark text in a corpus through a positional inverted index of its words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.exchange import spare_name
from tributary.llm.words import (ALPHANUMERIC, LOWER, find_words, span_hashes, text_bytes, text_slices, window_starts,
                                 within)
from tributary.session import ensure_python_package, run_folder

#: Phrases searched in one pass over the index.
PHRASES_PER_PASS = 200_000

_INDEX = "shard bigint, ids binary, present binary, first binary, terms binary, counts binary, places binary"
_FOUND = "shard bigint, place int, item_id string, spans array<struct<start:int,stop:int>>"


def _hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case, and where each text's words start."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    words = find_words(data, offsets, ALPHANUMERIC)
    return span_hashes(data, words.start, words.stop), words.first


def _index_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each few megabytes of text: its documents, its distinct words and the sorted places of each word."""
    made = TaskContext.get().partitionId() << 32
    for block in text_slices(batches, "text"):
        hashes, first = _hashed_words(block.column("text"))
        order = np.argsort(hashes, kind="stable").astype(np.int32)
        found = hashes[order]
        heads = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1]))[:len(found)])
        ids = block.column("id")
        packed = {
            "ids": ids.fill_null(0).to_numpy(zero_copy_only=False), "present": ids.is_valid().to_numpy(zero_copy_only=False),
            "first": first.astype(np.int32), "terms": found[heads],
            "counts": np.diff(np.append(heads, len(found))).astype(np.int32), "places": np.diff(order, prepend=np.int32(0))}
        yield pa.RecordBatch.from_pydict({"shard": [made]} | {name: [value.tobytes()] for name, value in packed.items()})
        made += 1


def build_index(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write a positional inverted index of ``docs`` to the new folder ``path`` and return it.

    Each row covers a few megabytes of text and holds the postings of all its words, so a search reads rows in
    parallel and moves no postings.  Words are runs of ASCII letters, digits and characters beyond ASCII, in lower
    case for A-Z.  A null text has no words.
    """
    ensure_python_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    texts.mapInArrow(_index_words, _INDEX).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(_INDEX).parquet(path)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Every indexed document: its row's ``shard`` and ``place``, its id and ``n_words``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, counts = np.frombuffer(row["ids"], "i8"), np.diff(np.frombuffer(row["first"], "i4"))
                yield pa.RecordBatch.from_pydict({
                    "shard": np.full(len(ids), row["shard"]), "place": np.arange(len(ids), dtype=np.int32),
                    "id": pa.array(ids, mask=~np.frombuffer(row["present"], "?")), "n_words": counts.astype(np.int64)})

    return index.select("shard", "ids", "present", "first").mapInArrow(run, "shard bigint, place int, id bigint, n_words bigint")


class Phrases:
    """Phrases as rows of term numbers: ``terms[row, k]`` is word k of a phrase, or -1 after its end."""

    def __init__(self, hashes: list[np.ndarray], items: list[str | None]):
        self.items = np.array(items, dtype=object)
        self.lengths = np.array([len(h) for h in hashes])
        self.vocabulary, numbers = np.unique(np.concatenate(hashes), return_inverse=True)
        self.terms = np.full((len(hashes), self.lengths.max()), -1)
        self.terms[np.arange(self.terms.shape[1]) < self.lengths[:, None]] = numbers


def _phrases(items: DataFrame, width: int) -> Iterator[Phrases]:
    """The windows of ``width`` words of every item, in blocks; a shorter item is one window."""
    hashes, owners = [], []
    for row in items.toLocalIterator():
        words, _ = _hashed_words(pa.array([row.text], pa.string()))
        if len(words) > width:
            windows = np.unique(np.lib.stride_tricks.sliding_window_view(words, width), axis=0)
        else:
            windows = [words] if len(words) else []
        hashes.extend(windows)
        owners.extend([row.item_id] * len(windows))
        if len(hashes) >= PHRASES_PER_PASS:
            yield Phrases(hashes, owners)
            hashes, owners = [], []
    if hashes:
        yield Phrases(hashes, owners)


def _search_shard(row: dict, phrases: Phrases, slop: int) -> tuple[np.ndarray, ...]:
    """Matches in one index row: phrase, document, first and last word (as places in the row)."""
    first, terms = np.frombuffer(row["first"], "i4").astype(np.int64), np.frombuffer(row["terms"], "u8")
    counts, places = np.frombuffer(row["counts"], "i4"), np.cumsum(np.frombuffer(row["places"], "i4"), dtype=np.int64)
    if not len(terms):
        return (np.empty(0, np.int64),) * 4
    at = np.minimum(np.searchsorted(terms, phrases.vocabulary), len(terms) - 1)
    have = np.where(terms[at] == phrases.vocabulary, counts[at], 0).astype(np.int64)
    begin = (np.cumsum(counts, dtype=np.int64) - counts)[at]
    # Postings of the phrases' words alone, in one sorted array: the word's number above, the place below.
    postings = places[within(begin, have)] + (np.repeat(np.arange(len(have)), have) << 32)
    begin = np.cumsum(have, dtype=np.int64) - have

    rarity = np.where(phrases.terms >= 0, have[phrases.terms], np.iinfo(np.int64).max)
    phrase = np.flatnonzero(rarity.min(axis=1) > 0)
    order = np.argsort(rarity[phrase], axis=1, kind="stable")
    rarest = phrases.terms[phrase, order[:, 0]]
    row_of = np.repeat(np.arange(len(phrase)), have[rarest])
    place = postings[within(begin[rarest], have[rarest])] & 0xFFFFFFFF
    start = place - order[row_of, 0]
    document = np.searchsorted(first, place, side="right") - 1
    if slop:
        # Every start that the rarest word allows is tried, so that it does not matter which word that is.
        shifts = np.arange(-slop, slop + 1)
        start = (start[:, None] + shifts).ravel()
        row_of, place, document = (np.repeat(values, len(shifts)) for values in (row_of, place, document))
    low, high = place.copy(), place.copy()
    for k in range(0 if slop else 1, order.shape[1]):
        offset = order[row_of, k]
        term = phrases.terms[phrase[row_of], offset]
        wanted = start + offset
        least = np.maximum(wanted - slop, first[document])
        most = np.minimum(wanted + slop, first[document + 1] - 1)
        found = postings[np.minimum(np.searchsorted(postings, (term << 32) + least), len(postings) - 1)]
        inside = (found >= (term << 32) + least) & (found <= (term << 32) + most)
        keep = (term < 0) | inside
        found = np.where(term < 0, low, found & 0xFFFFFFFF)
        low, high = (np.minimum(low, found)[keep], np.maximum(high, found)[keep]) if k else (found[keep], found[keep])
        row_of, place, start, document = row_of[keep], place[keep], start[keep], document[keep]
    return phrase[row_of], document, low, high + 1


def find_phrases(index: DataFrame, items: DataFrame, width: int = 10, slop: int = 0, id_column: str = "item_id",
                 text_column: str = "text") -> DataFrame:
    """Where windows of ``width`` words of ``items`` occur in the indexed documents.

    A search starts from the word of the window that is rarest in an index row, and keeps the places at which the
    next rarest words also stand where the window has them.  With ``slop`` 0 these are exact phrases; otherwise
    each word may stand up to ``slop`` words from its place, counted from any one start that suits all words.  An item of fewer words is one window, one of no words
    is never found.  Returns a row for each document and item: ``shard`` and ``place`` as in
    ``indexed_documents``, ``item_id`` as a string and ``spans``, the runs of words found.

    The items are the query set: blocks of ``PHRASES_PER_PASS`` windows go to all tasks, one pass over the index each.
    """
    found = index.sparkSession.createDataFrame([], _FOUND)
    queries = items.select(F.col(id_column).cast("string").alias("item_id"), F.col(text_column).alias("text"))

    def search(phrases: Phrases):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    phrase, document, start, stop = _search_shard(row, phrases, slop)
                    if not len(phrase):
                        continue
                    # A leading letter keeps items without an id apart from those called "None" or "".
                    names, item = np.unique(np.array(["" if i is None else f"i{i}" for i in phrases.items[phrase]]), return_inverse=True)
                    order = np.lexsort((stop, start, item, document))
                    item, document, start, stop = item[order], document[order], start[order], stop[order]
                    new = np.concatenate(([True], (item[1:] != item[:-1]) | (document[1:] != document[:-1])))
                    reach = np.maximum.accumulate(stop + (np.cumsum(new) << 32)) & 0xFFFFFFFF
                    opens = new | np.concatenate(([True], start[1:] > reach[:-1]))
                    heads = np.flatnonzero(opens)
                    ends = reach[np.append(heads[1:], len(new)) - 1]
                    base = np.frombuffer(row["first"], "i4")[document[heads]]
                    spans = pa.StructArray.from_arrays(
                        [pa.array((start[heads] - base).astype(np.int32)), pa.array((ends - base).astype(np.int32))], ["start", "stop"])
                    rows = np.flatnonzero(new)
                    offsets = np.append(np.searchsorted(heads, rows), len(heads)).astype(np.int32)
                    yield pa.RecordBatch.from_pydict({
                        "shard": np.full(len(rows), row["shard"]), "place": document[rows].astype(np.int32),
                        "item_id": pa.array([name[1:] if name else None for name in names[item[rows]].tolist()], pa.string()), "spans": pa.ListArray.from_arrays(pa.array(offsets), spans)})

        return run

    for phrases in _phrases(queries, width):
        found = found.unionByName(index.select("shard", "first", "terms", "counts", "places").mapInArrow(search(phrases), _FOUND))
    return found


def contaminated_documents(docs: DataFrame, items: DataFrame, width: int = 10, slop: int = 0, id_column: str = "doc_id",
                           text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row per document: the id, ``n_words``, ``n_hit`` (words inside a found window), and ``items`` found in it.

    ``spans`` lists the runs of words found, one list for each item.  ``items`` holds item ids as strings, sorted; an item without
    an id counts for the words it hits, but is not listed.
    Rows that share an id are separate documents.
    """
    spark: SparkSession = docs.sparkSession
    index = build_index(docs, run_folder(spark, "postings"), id_column, text_column)
    found = find_phrases(index, items, width, slop, item_id_column, item_text_column)
    words = F.flatten(F.transform(F.flatten("spans"), lambda s: F.sequence(s.start, s.stop - 1)))
    by_document = found.groupBy("shard", "place").agg(
        F.collect_list("spans").alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items"))
    by_document = by_document.withColumn("n_hit", F.size(F.array_distinct(words)).cast("bigint"))
    return (indexed_documents(index).join(by_document, ["shard", "place"], "left")
            .select(F.col("id").alias(id_column), "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"), "spans"))


def clean_documents(docs: DataFrame, items: DataFrame, width: int = 10, text_column: str = "text", item_id_column: str = "item_id",
                    item_text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no window of ``width`` words of an item, unchanged."""
    digest = spare_name(docs, "digest")
    keyed = docs.withColumn(digest, F.xxhash64(text_column))
    found = contaminated_documents(keyed, items, width, 0, digest, text_column, item_id_column, item_text_column)
    return keyed.join(found.where("n_hit > 0").select(digest).distinct(), digest, "left_anti").select(docs.columns)
