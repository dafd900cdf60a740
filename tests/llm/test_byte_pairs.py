"""Byte-level BPE against tiktoken, and back to the text, on texts made up for the test."""

import os
import random

import pyarrow as pa
import pytest
import tiktoken

from tributary.llm import byte_pairs as bp

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks():
    return bp.read_ranks(RANKS)


def texts():
    rng = random.Random(2)
    signs = "aeiou bcdst   \n\t'sRE!!?..,0123éüßñ日本語  \u0085\x1c\U0001F600<|endoftext|>the and tion"
    rows = [(i, "".join(rng.choices(signs, k=rng.randint(0, 300)))) for i in range(300)]
    return rows + [(400, None), (401, ""), (402, "a" * 5000 + " " * 700 + "!?" * 300), (402, "  x  "), (None, "it's they'll \r\n end ")]


def test_same_ids_as_tiktoken_and_back(spark, ranks, monkeypatch):
    monkeypatch.setattr(bp, "BLOCK_WORDS", 3000)
    known = tiktoken.Encoding("known", pat_str=bp.SPLIT_PATTERN.removeprefix("(?U)"), mergeable_ranks=ranks, special_tokens={})
    rows = texts()
    found = bp.encode(spark.createDataFrame(rows, "doc_id int, text string").repartition(3), ranks, decode=True)
    found = found.withColumn("text", bp.decoded(found.tokens, ranks)).collect()
    want = [(i, known.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows]
    assert sorted(((r.doc_id, r.tokens, bytes(r.text)) for r in found), key=repr) == sorted(want, key=repr)
    assert all(bytes(r.packed) == b"".join(t.to_bytes(4, "little") for t in r.tokens) for r in found)
    assert all(r.decoded == r.text for r in found)


def test_heap_and_empty_table(spark, ranks):
    known = tiktoken.Encoding("known", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    for n in (1, 2, 5, 60, 900):
        word = "".join(rng.choices("etaoin shrdlué", k=n))
        assert bp.merge_long(word.encode(), ranks) == known.encode_ordinary(word)
    assert bp.encode(spark.createDataFrame([], "doc_id int, text string"), ranks).collect() == []


def test_distinct_words_are_merged_in_steps(ranks):
    known = tiktoken.Encoding("known", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    words = sorted({"".join(rng.choices("etaoin shrdlué日", k=rng.randint(1, 70))) for _ in range(500)} | {"the", " the", "x" * 201})
    assert bp.word_ids(pa.array(words), bp.merge_table(ranks)).to_pylist() == [known.encode_ordinary(w) for w in words]
    assert bp.word_ids(pa.array([], pa.string()), bp.merge_table(ranks)).to_pylist() == []


def test_texts_are_split_once(spark, ranks):
    # A second pass over all texts would double the work of splitting them.
    split = spark.sparkContext.accumulator(0)

    def passed(batches):
        for batch in batches:
            split.add(batch.num_rows)
            yield batch

    docs = spark.createDataFrame([(1, "one two"), (2, "two three")], "doc_id int, text string").mapInArrow(passed, "doc_id int, text string")
    assert len(bp.encode(docs, ranks).collect()) == 2
    assert split.value == 2
