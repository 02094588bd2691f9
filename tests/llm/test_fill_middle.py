"""Rearranged texts against a plain reading of the rules."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paylens.llm import fill_middle
from paylens.llm.fill_middle import RankIndex

TEXTS = [
    None, "", "\n", "one line", "a\nb\nc\n", "é\n中文\n😂 x", "\n\n\n", "a <P> mark\nb\n", "ends with <\nS>\n", "\r\n\r\n",
    "".join(f"line {n}\n" * (n % 3) + "x" * n for n in range(3000)), "z" * 500_000 + "\n" + "short\n" * 20_000,
]


def plain_reading(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, _, turn = (int(digest[at : at + 8], 16) for at in (0, 8, 16, 24))
    if not text or any(mark in text for mark in fill_middle.MARKS):
        return len(lines), "plain", None, None, text, text
    a, b = sorted((first % (len(lines) + 1), second % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if turn % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text


def test_equals_a_plain_reading(documents):
    rows = [(n + 100 * k, t) for k in range(8) for n, t in enumerate(TEXTS)] + [(4, TEXTS[4]), (None, "a\nb\n")]
    found = fill_middle.fill_in_middle(documents(rows))
    found = found.withColumn("restored", fill_middle.original_text(F.col("output"), F.col("form")))
    key = lambda row: (row[0] is None, row[0] or 0)
    got = sorted((tuple(r) for r in found.collect()), key=key)
    assert got == sorted(((i, *plain_reading(i, t)) for i, t in rows), key=key)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_shares_are_parameters(documents):
    table = documents([(n, "a\nb\n") for n in range(400)])
    counts = dict(fill_middle.fill_in_middle(table, rate=50, suffix_first=0).groupBy("form").count().collect())
    assert set(counts) == {"plain", "psm"} and 150 < counts["plain"] < 250


def test_empty_table(documents):
    assert fill_middle.fill_in_middle(documents([])).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 10**6), min_size=1, max_size=300), st.integers(0, 2000))
def test_every_boundary_is_found(steps, error):
    offsets = np.cumsum(steps)
    index = RankIndex(offsets, error)
    ranks = np.arange(len(offsets))
    assert (index.offsets(ranks) == offsets).all()
    assert np.abs(index.residuals).max() <= error + 1
