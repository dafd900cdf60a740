"""Token counts against sentencepiece, on texts made up for the test."""

import os
import random

import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from tributary.llm.piece_counts import count_pieces, read_vocabulary

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def unigram_tokenizer():
    """The same vocabulary and scores, searched for the best path."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(MODEL, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1
    return sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())


def best_path(known, text):
    """The tokenizer's pieces.  Its quick search misses a few better paths (▁t he for ▁the), which its search of all paths finds."""
    score = lambda pieces: sum(known.get_score(known.piece_to_id(p)) for p in pieces)
    return max(known.encode(text, out_type=str), known.nbest_encode_as_pieces(text, 2)[0], key=score)


def test_counts_equal_those_of_the_tokenizer(spark):
    rng = random.Random(6)
    signs = "etaoinshrdlu  ETA.,\n\t'éüß日本語語\U0001F600the ing"
    rows = [(i, "".join(rng.choices(signs, k=rng.randint(0, 120)))) for i in range(400)]
    rows += [(500, None), (501, ""), (502, "   "), (503, "a" * 300), (None, "the end"), (503, "▁x")]
    known = unigram_tokenizer()
    found = count_pieces(spark.createDataFrame(rows, "doc_id int, text string"), read_vocabulary(MODEL))
    want = [(i, len(best_path(known, t)) if t else 0) for i, t in rows]
    assert sorted(((r.doc_id, r.n_tokens) for r in found.collect()), key=repr) == sorted(want, key=repr)
    assert count_pieces(spark.createDataFrame([], "doc_id int, text string"), read_vocabulary(MODEL)).collect() == []
