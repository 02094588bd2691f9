"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from paylens.llm import spelling


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def by_all_pairs(texts):
    counts = Counter()
    for text in texts:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        counts.update(re.findall("[a-zÀ-ÿ]+", lower))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if v != w and one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best is not None and counts[best] >= 2 * counts[word] else None
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return rows


def made_up_texts(seed):
    """Random words of few letters, so that many are near each other; made up for this test."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abÀé", [4, 3, 1, 1], k=draw.randint(4, 9))) for _ in range(700)]
    words += [w[:k] + w[k + 1 :] for w in words[:200] for k in (0, len(w) // 2, len(w) - 1)]
    return [" ".join(draw.choices(words, [1 / (k + 1) for k in range(len(words))], k=900)) for _ in range(25)]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_all_pairs(documents, seed):
    texts = [None, "", "123 ... 中文", "COLOUR colour Colour! colours, colours; colours", "w" * 20_000 + " " + "w" * 19_999, *made_up_texts(seed)]
    texts += 2 * texts[-3:] + 3 * texts[4:5]
    got = spelling.spelling_variants(documents(list(enumerate(texts)))).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == by_all_pairs(texts)


def test_a_common_half_is_split(spark):
    """Very many words with one ending: several small indexes find the same pairs."""
    words = sorted({f"{a}{b}{c}ing" for a in "abcdefgh" for b in "aeiou" for c in ("", *"lmnrst")} | {"aaing", "aging"})
    table = spark.createDataFrame([(w, 3 + len(w)) for w in words], "word string, n long")
    got = [tuple(r) for r in spelling.near_words(table, per_index=20).collect()]
    expected = [(a, b, 3 + len(b)) for a in words for b in words if a != b and min(len(a), len(b)) >= 5 and one_edit(a, b)]
    assert sorted(got) == sorted(expected)


def test_empty_table(documents):
    assert spelling.spelling_variants(documents([])).count() == 0
