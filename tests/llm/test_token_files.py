"""Files of token ids: exact round trips, and the same ids as the library."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paylens.llm import token_files
from paylens.llm.bpe import tokenizer_file

TEXTS = [None, "", " \n ", "It's THE end", "<|endoftext|>x y<|endoftext|>", "ΟΔΟΣ é é", "a\x1cb c d", "😂 12345", "word " * 40_000, "x" * 50_000]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=700), st.data())
def test_ids_return_from_a_file(ids, data):
    ids = np.array(ids, np.uint32)
    documents = pa.table({"key": pa.array(["only"]), "n_tokens": pa.array([len(ids)])})
    file = token_files.TokenFile(token_files.file_content(3, 1, ids, documents) + b"\n")
    assert (file.partition, file.number, file.size, file.documents) == (3, 1, len(ids), documents)
    assert (file.ids() == ids).all()
    first = data.draw(st.integers(0, len(ids)))
    last = data.draw(st.integers(first, len(ids)))
    assert (file.ids(first, last) == ids[first:last]).all()


def test_usual_ids_take_less_than_half():
    ids = np.random.default_rng(1).zipf(1.3, 100_000).clip(0, 49_000).astype(np.uint32)
    _, data = token_files.pack(ids)
    assert len(data) < 2 * len(ids)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_documents_return_in_order(spark, documents, tmp_path, name):
    library = Tokenizer.from_file(tokenizer_file(name=name))
    rows = [(7 * n % 40, t) for n, t in enumerate(TEXTS * 2)] + [(5, "repeated"), (5, "repeated"), (None, "no id")]
    folder = str(tmp_path / "ids")
    token_files.write_tokens(documents(rows), folder, tokenizer_file(name=name), ids_per_file=10_000)
    got = sorted((tuple(r) for r in token_files.read_tokens(spark, folder).collect()), key=lambda r: r[1])
    assert [r[0] for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    start = 0
    for _, found, tokens in got:
        assert found == start
        start += len(tokens) // 4
    expected = [(i, np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for i, t in rows]
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r[0], bytes(r[2])) for r in got), key=order) == sorted(expected, key=order)


def test_empty_table(spark, documents, tmp_path):
    token_files.write_tokens(documents([]), str(tmp_path / "ids"))
    assert token_files.read_tokens(spark, str(tmp_path / "ids")).count() == 0


def test_new_words_are_encoded_together(monkeypatch):
    """The library takes longer for many short texts than for one long text."""
    with open(tokenizer_file(), encoding="utf-8") as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    words = [a + b + c for a in ("é", "The", "ß", "s", "ǅ", "re") for b in ("", "tion", "ÖÜ", "x" * 90) for c in ("ll", "D", "ing")]
    expected = [np.array(library.encode(word, add_special_tokens=False).ids, "<u4").tobytes() for word in words]
    encoder = token_files.TextEncoder(definition)
    monkeypatch.setattr(encoder, "encode_whole", None)
    assert encoder.encode_words(words) == expected
