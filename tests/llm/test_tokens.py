"""Encoding, decoding and counting against the tokenizers library and brute force."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paylens.llm import bpe, token_counts

ODD = [None, "", " \n\t", "a" * 3000, "It's THE end", "<|endoftext|>x <|startoftext|", "ΟΔΟΣ İstanbul", "é é", "😂😂 ½ 12345", "the the the"]
# Letters of many scripts that all Unicode versions in use know.
LETTERS = st.text(st.sampled_from("abcTHE inger'sß Éé中文ΣσςЖ09½!?<|>\n\t ́😂"), max_size=40)


def test_encoding_equals_the_library(documents):
    library = Tokenizer.from_file(bpe.tokenizer_file())
    rows = [(n, t) for n, t in enumerate(ODD)] + [(0, None)]
    table = bpe.decode(bpe.encode(documents(rows)))
    got = sorted((r.doc_id, r.token_ids, r.decoded) for r in table.collect())
    ids = [(n, library.encode(t or "", add_special_tokens=False).ids) for n, t in rows]
    assert got == sorted((n, i, library.decode(i, skip_special_tokens=False)) for n, i in ids)
    assert got == sorted((r.doc_id, r.token_ids, r.decoded) for r in bpe.encode(documents(rows), decoded=True).collect())


@settings(max_examples=300, deadline=None)
@given(LETTERS)
def test_any_text_is_encoded_alike(text):
    assert ENCODER.encode([text])[0] == LIBRARY.encode(text, add_special_tokens=False).ids


LIBRARY = Tokenizer.from_file(bpe.tokenizer_file())
ENCODER = bpe.WordEncoder(open(bpe.tokenizer_file(), encoding="utf-8").read())


def best_pieces(word, scores, unknown):
    """The best cut of a word, trying every last piece."""
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        ways = [(best[s][0] + scores[word[s:end]], best[s][1] + 1) for s in range(end) if word[s:end] in scores]
        if not ways:
            ways = [(best[-1][0] + unknown, best[-1][1] + len(word[end - 1].encode()))]
        best.append(max(ways, key=lambda w: w[0]))
    return best[-1][1]


def test_counts_equal_the_best_cut(documents):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.PIECE_FILE), "rb") as file:
        counter = token_counts.PieceCounter(file.read())
    rows = [(n, t) for n, t in enumerate([*ODD, "international relations internationally", "𓀀x ✓"])]
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents(rows)).collect()}
    for n, text in rows:
        words = ["▁" + w for w in text.split(" ")] if text else []
        assert got[n] == sum(best_pieces(w, counter.scores, counter.unknown) for w in words), text


def test_empty_table(documents):
    assert bpe.decode(bpe.encode(documents([]))).count() == 0
    assert token_counts.count_tokens(documents([])).count() == 0
