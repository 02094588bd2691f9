"""Token counts under a unigram piece model, without writing the tokens.

The pieces of a vocabulary and their scores are read as a unigram model: a text
is cut into the pieces with the largest total score. Each task inserts its
distinct words into a trie; every node holds the best score of its path and how
many pieces reach it, computed once for all words that share the prefix. A word's
count is read off its last node, a text's count is the sum over its words.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2 as piece_model

from paylens.llm.columns import keyed_text, slices

PIECE_FILE = "piece_bpe_32k.model"
SPACE = "▁"
NORMAL, USER_DEFINED = 1, 4
REMEMBERED_WORDS = 400_000
TRIE_LETTERS = 400_000


class PieceCounter:
    """Counts the pieces of texts for a model file (its bytes)."""

    def __init__(self, definition: bytes):
        model = piece_model.ModelProto()
        model.ParseFromString(definition)
        self.scores = {p.piece: p.score for p in model.pieces if p.type in (NORMAL, USER_DEFINED)}
        # Pieces of spaces only never win against single spaces; without them no piece crosses words.
        self.scores = {p: s for p, s in self.scores.items() if SPACE not in p[1:]}
        self.longest = max(map(len, self.scores))
        self.unknown = min(self.scores.values()) - 10
        self.known: dict[str, int] = {}

    def count_words(self, words: Iterable[str]) -> Iterator[tuple[str, int]]:
        """Insert distinct words into a trie and read their piece counts off it."""
        root: dict = {}
        for word in words:
            node = root
            for letter in word:
                below = node.get(letter)
                if below is None:
                    below = node[letter] = {}
                node = below
            node[""] = word
        best = [(0.0, 0)]  # score and pieces of each prefix of the path
        todo = [(0, "", root)]
        while todo:
            depth, tail, node = todo.pop()
            if depth:
                del best[depth:]
                state = None
                for cut in range(len(tail)):
                    score = self.scores.get(tail[cut:])
                    if score is not None:
                        before, pieces = best[cut - len(tail)]
                        if state is None or before + score > state[0]:
                            state = before + score, pieces + 1
                if state is None:  # a letter without a piece is written as its bytes
                    before, pieces = best[-1]
                    state = before + self.unknown, pieces + len(tail[-1].encode("utf-8", "surrogatepass"))
                best.append(state)
                word = node.pop("", None)
                if word is not None:
                    yield word, state[1]
            for letter, below in node.items():
                todo.append((depth + 1, (tail + letter)[-self.longest :], below))

    def count(self, texts: list[str]) -> list[int]:
        # A space opens the word after it; the text begins with one.
        split = [[SPACE + w for w in t.replace(SPACE, " ").split(" ")] if t else [] for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        new, letters = [], 0
        for word in set(chain.from_iterable(split)).difference(self.known):
            new.append(word)
            letters += len(word)
            if letters > TRIE_LETTERS:
                self.known.update(self.count_words(new))
                new, letters = [], 0
        self.known.update(self.count_words(new))
        return [sum(map(self.known.__getitem__, words)) for words in split]


def count_tokens(docs: DataFrame, model_file: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id and ``n_tokens``. A null or empty text has
    none; other columns are ignored. The model file defaults to the one in the
    folder that TOKENIZER_DIR names."""
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(definition.value)
        for batch in batches:
            for part in slices(batch, "text"):
                counts = pa.array(counter.count(part.column("text").to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("key"), counts], names=["key", "n_tokens"])

    kind = docs.schema[id_column].dataType.simpleString()
    return keyed_text(docs, id_column, text_column).mapInArrow(run, f"key {kind}, n_tokens long").withColumnRenamed("key", id_column)


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """The token count of every document."""
    return count_tokens(spark.read.parquet(f"{tables}/documents.parquet"))
