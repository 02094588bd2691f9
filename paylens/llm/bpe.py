"""Byte-pair encoding and decoding of documents with a word vocabulary.

Each task inserts the distinct words it has not seen yet into a trie and walks
the trie depth-first. Every node gets one state: the last token of the encoding
of the letters on the path to it. Words with a common beginning share those
nodes, so the encoding of a shared prefix is computed once.

One state per node is enough because of two properties of byte-pair encoding:
the encoding of a word, cut between two tokens, gives the encodings of both
parts; and a chain of tokens is the encoding of its text exactly when every two
neighbours stay apart when their joined text is encoded. So the last token at a
node is the one that ends there and stays apart from the last token of the node
where it begins.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.columns import keyed_text, slices

WORD_FILE = "word_bpe_49k.json"
# Words and token pairs that a task remembers, and letters in one trie: these bound its memory.
REMEMBERED_WORDS = 200_000
REMEMBERED_PAIRS = 1_000_000
TRIE_LETTERS = 400_000
WORD_END = "</w>"


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level
    vocabularies: printable Latin-1 stands for itself, the other bytes take the
    letters from U+0100 on, in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordEncoder:
    """Encodes texts with the vocabulary of a tokenizer file (its JSON text)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.find_words = regex.compile(pattern).findall
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.text_of = {token: text for text, token in model["vocab"].items()}
        self.inner = {t: i for t, i in model["vocab"].items() if not t.endswith(WORD_END)}
        self.final = {t.removesuffix(WORD_END): i for t, i in model["vocab"].items() if t.endswith(WORD_END)}
        self.longest = max(map(len, [*self.inner, *self.final]))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.text_of |= {i: t for t, i in self.special.items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.letters = dict(enumerate(byte_letters()))
        self.apart: dict[int, bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    # --- words -------------------------------------------------------------

    def merge(self, symbols: list[str]) -> list[str]:
        """Plain byte-pair merging: the earliest learned pair first, leftmost first."""
        while len(symbols) > 1:
            ranked = [(self.ranks.get(pair, len(self.ranks)), at) for at, pair in enumerate(zip(symbols, symbols[1:]))]
            rank, at = min(ranked)
            if rank == len(self.ranks):
                break
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether the joined text of two tokens is encoded as these two tokens
        (``left`` -1: whether the text of ``right`` is encoded as that token)."""
        if len(self.apart) >= REMEMBERED_PAIRS:
            self.apart.clear()
        parts = [self.text_of[t] for t in (left, right) if t >= 0]
        joined = "".join(parts)
        symbols = list(joined.removesuffix(WORD_END))
        if joined.endswith(WORD_END):
            symbols[-1] += WORD_END
        found = self.apart[left << 32 | right] = self.merge(symbols) == parts
        return found

    def last_token(self, tail: str, last: list[tuple[int, int]], vocabulary: dict[str, int]) -> tuple[int, int]:
        """The last token of the path that ends in ``tail``, and where it begins.
        ``last`` holds the states of all shorter prefixes of the path.

        Exactly one token fits. Most often it begins where the last token of
        the prefix one letter shorter began, or later, so those go first."""
        first = len(last) - len(tail)
        cut = likely = max(0, last[-1][0] - first)
        while True:
            token = vocabulary.get(tail[cut:])
            if token is not None:
                left = last[first + cut][1]
                fits = self.apart.get(left << 32 | token)
                if fits or fits is None and self.stay_apart(left, token):
                    return first + cut, token
            cut = (cut + 1) % len(tail)
            if cut == likely:
                raise ValueError(f"the vocabulary cannot spell {tail!r}")

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, tuple[int, ...]]]:
        """Insert distinct words into a trie and read their tokens off it."""
        root: dict = {}
        for word in words:
            node = root
            for letter in word.encode("utf-8").decode("latin-1").translate(self.letters):
                below = node.get(letter)
                if below is None:
                    below = node[letter] = {}
                node = below
            node[""] = word
        last = [(0, -1)]
        todo = [(0, "", root)]
        while todo:
            depth, tail, node = todo.pop()
            if depth:
                del last[depth:]
                word = node.pop("", None)
                if word is not None:
                    begin, token = self.last_token(tail, last, self.final)
                    tokens = [token]
                    while begin:
                        begin, token = last[begin]
                        tokens.append(token)
                    yield word, tuple(reversed(tokens))
                if node:
                    last.append(self.last_token(tail, last, self.inner))
            for letter, below in node.items():
                todo.append((depth + 1, (tail + letter)[-self.longest :], below))

    # --- texts -------------------------------------------------------------

    def split(self, text: str) -> list[str]:
        """Words of a text; special tokens in the text stay whole."""
        if "<|" in text:
            parts = self.split_special(text)
            if len(parts) > 1:
                return [w for p in parts for w in ([p] if p in self.special else self.split(p))]
        # Lower-casing goes letter by letter: a final capital sigma is no exception.
        return self.find_words(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, texts: list[str]) -> list[list[int]]:
        split = [self.split(text) for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        known.update((text, (token,)) for text, token in self.special.items())
        new, letters = [], 0
        for word in set(chain.from_iterable(split)).difference(known):
            if word in older:
                known[word] = older[word]
                continue
            new.append(word)
            letters += len(word)
            if letters > TRIE_LETTERS:
                known.update(self.encode_words(new))
                new, letters = [], 0
        known.update(self.encode_words(new))
        return [list(chain.from_iterable(map(known.__getitem__, words))) for words in split]


def tokenizer_file(folder: str | None = None, name: str = WORD_FILE) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _definition(spark: SparkSession, path: str | None):
    """The tokenizer file as a broadcast: one vocabulary of fixed size."""
    with open(path or tokenizer_file(), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(
    docs: DataFrame, tokenizer: str | None = None, id_column: str = "doc_id", text_column: str = "text", decoded: bool = False
) -> DataFrame:
    """Tokens of every whole text: ``id_column``, ``token_ids`` (array of int) and,
    if asked for, ``decoded``: the text that they are decoded to.

    Equal to the tokenizers library without special tokens added, truncation or
    padding. One row per input row, repeated rows included; a null or empty text
    has no tokens; other columns are ignored."""
    definition = _definition(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, texts_of = WordEncoder(definition.value), TokenTexts(definition.value)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = encoder.encode(part.column("text").to_pylist())
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                tokens = pa.ListArray.from_arrays(ends, np.fromiter(chain.from_iterable(ids), np.int32, ends[-1]))
                columns = {"key": part.column("key"), "token_ids": tokens}
                if decoded:
                    columns["decoded"] = texts_of.decode(tokens)
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"key {kind}, token_ids array<int>" + (", decoded string" if decoded else "")
    return keyed_text(docs, id_column, text_column).mapInArrow(run, schema).withColumnRenamed("key", id_column)


class TokenTexts:
    """Decodes lists of tokens: their texts joined by one space, special tokens
    kept, as the tokenizers library decodes with a vocabulary that names no decoder."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        texts = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.vocabulary = pa.array([texts.get(i) for i in range(max(texts) + 1)])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        ends = pa.array(np.cumsum([0, *pc.list_value_length(ids).to_pylist()], dtype=np.int32))
        return pc.binary_join(pa.ListArray.from_arrays(ends, self.vocabulary.take(ids.flatten())), " ")


def decode(tokens: DataFrame, tokenizer: str | None = None, ids_column: str = "token_ids") -> DataFrame:
    """``tokens`` with the column ``decoded``: the text of each list of tokens. A
    null or empty list gives an empty text; an existing column ``decoded`` is replaced."""
    definition = _definition(tokens.sparkSession, tokenizer)
    tokens = tokens.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts_of = TokenTexts(definition.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = texts_of.decode(part.column(ids_column).fill_null([]))
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*part.schema.names, "decoded"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema]
    return tokens.mapInArrow(run, ", ".join([*fields, "decoded string"]))


def tokenized(docs: DataFrame) -> DataFrame:
    """Per document the token count, digests of the ids (decimal, joined by one
    space) and of the decoded text, and the tokens. One Python worker encodes and decodes."""
    return encode(docs, decoded=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document, decode it again and return digests of both."""
    return tokenized(spark.read.parquet(f"{tables}/documents.parquet")).drop("token_ids")
