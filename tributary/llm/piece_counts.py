"""Token counts of a unigram tokenizer, without making the tokens."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.words import text_slices
from tributary.session import ensure_python_package

#: Distinct words whose counts a task remembers.
REMEMBERED = 300_000
#: What an unknown character costs more than the least likely piece.
UNKNOWN_PENALTY = 10.0

# Pieces hold spaces only at their start, so the best path of a text joins those of its words with the spaces before them.
_WORD = re.compile(r" *[^ ]+| +")


class Vocabulary(NamedTuple):
    """Pieces with their scores (log probabilities)."""

    scores: dict[str, float]
    unknown: float


def read_vocabulary(path: str) -> Vocabulary:
    """The pieces of a sentencepiece model file, with spaces as spaces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {model.id_to_piece(i).replace("▁", " "): model.get_score(i) for i in plain}
    return Vocabulary(scores, min(scores.values()) - UNKNOWN_PENALTY)


class PieceCounter(dict):
    """Word to number of pieces on its best path, found when first asked for.

    An Aho-Corasick automaton lists the pieces that end at each character, longest first.  A path replaces another only
    if its score is higher, so of equal ones that with the longest last piece wins, as in the tokenizer.  A character that is no
    piece is spelled in bytes.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.unknown = vocabulary.unknown
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def __missing__(self, word: str) -> int:
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for last, piece in self.automaton.iter(word):
            ending[last].append(piece)
        best, count = [0.0], [0]
        for end, pieces in enumerate(ending, 1):
            top, n = None, 0
            for length, score in pieces:
                score += best[end - length]
                if top is None or score > top:
                    top, n = score, count[end - length] + 1
            if not pieces or pieces[-1][0] > 1:
                score = best[end - 1] + self.unknown
                if top is None or score > top:
                    top, n = score, count[end - 1] + len(word[end - 1].encode())
            best.append(top)
            count.append(n)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = count[-1]
        return count[-1]


def count_pieces(docs: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's id and ``n_tokens``, the number of pieces on the best path through its whole text.

    As in the tokenizer, a non-empty text gets a space before it, and its signs U+2581 count as spaces.  Null and empty texts have no tokens.
    """
    ensure_python_package(docs.sparkSession)
    pieces = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(pieces.value)
        for block in text_slices(batches, "text"):
            found = [sum(map(counter.__getitem__, _WORD.findall(" " + text.replace("▁", " ")))) if text else 0 for text in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(found, pa.int64())], ["id", "n_tokens"])

    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(run, "id bigint, n_tokens bigint").withColumnRenamed("id", id_column)
