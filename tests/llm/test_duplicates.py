"""Copies, near copies, repeated lines and leaked items against brute force."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

import corpus_pipeline
from paylens.llm import decontaminate, exact_dedup, ngram_join
from paylens.operators import components


def test_exact_copies(documents):
    rows = [(1, "a"), (5, "a"), (3, "A"), (2, None), (4, ""), (6, "a "), (7, "long " * 9000), (8, "long " * 9000), (None, "a")]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.find_copies(documents(rows)).collect()}
    assert got == {
        1: (5, 3, False), 5: (5, 3, True), None: (5, 3, False), 3: (3, 1, True), 2: (4, 2, False), 4: (4, 2, True),
        6: (6, 1, True), 7: (8, 2, False), 8: (8, 2, True),
    }
    assert exact_dedup.find_copies(documents([])).count() == 0


def linked_groups(rows):
    """Shingle counts and smallest linked ids, comparing every pair."""
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[key] = {tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


def test_near_copies(documents):
    draw = random.Random(4)
    rows = [(900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "One  two\n"), (905, "one two three")]
    passage = " ".join(draw.choice("abcdefgh") * 2 + str(n) for n in range(30))
    for family in range(12):
        base = [f"w{draw.randrange(500)}" for _ in range(draw.choice([6, 25, 60, 150]))]
        for copy in range(draw.choice([1, 3, 9])):
            words = list(base)
            for _ in range(draw.randrange(1 + len(words) // 25)):
                words[draw.randrange(len(words))] = f"x{draw.randrange(10**6)}"
            rows.append((family * 20 + copy, " ".join(words) + (" " + passage if family % 3 == 0 else "")))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(documents(rows)).collect()}
    assert got == linked_groups(rows)
    assert ngram_join.similar_groups(documents([])).count() == 0


def test_pipeline_keeps_one_row_of_each_text(spark, documents):
    near = " ".join(f"w{n}" for n in range(60))
    rows = [(1, "a b"), (1, "a b"), (2, "c d"), (2, "e f"), (3, "c d"), (None, "g h"), (None, "g h"), (None, "a b")]
    rows += [(7, near), (7, near + " x"), (None, near + " y"), (7, "i j")]
    table = documents(rows)
    exact = corpus_pipeline.drop_copies(spark, table, "")
    assert sorted(r.text for r in exact.collect()) == sorted({t for _, t in rows})
    left = corpus_pipeline.drop_near_copies(spark, table, "")
    assert left.columns == exact.columns == table.columns
    # Columns whose names clash with working columns keep their values.
    for kept in (left, exact):
        assert {(r.key, r.line, r._row) for r in kept.collect()} == {("k", 1, 2)}
    clash = table.withColumn("row_key", F.lit("mine")).withColumn("part", F.lit("p")).withColumn("bits", F.lit("b"))
    assert {(r.row_key, r.part, r.bits) for r in corpus_pipeline.drop_near_copies(spark, clash, "").collect()} == {("mine", "p", "b")}
    got = [(r.doc_id, r.text[:5]) for r in left.collect()]
    assert sorted(got, key=str) == sorted([(1, "a b"), (2, "c d"), (2, "e f"), (None, "g h"), (7, near[:5]), (7, "i j")], key=str)


def test_components_of_a_long_chain(spark, tmp_path):
    links = spark.createDataFrame([(n, n + 1) for n in range(1, 40)] + [(60, 50), (60, 55)], "a long, b long")
    got = {r.node: r.component for r in components.components(links, str(tmp_path / "steps")).collect()}
    assert got == {n: 1 for n in range(2, 41)} | {55: 50, 60: 50}


def edits(item, text):
    """Fewest edits of the item to some part of the text, by the full table."""
    row = [0] * (len(text) + 1)
    for n, letter in enumerate(item, 1):
        new = [n]
        for at, other in enumerate(text):
            new.append(min(row[at + 1] + 1, new[-1] + 1, row[at] + (letter != other)))
        row = new
    return min(row)


def test_leaks_within_the_budget(spark, documents):
    draw = random.Random(8)
    item = "the quick brown fox jumps over the lazy dog near the old river bank at noon"
    rows = [(1, None), (2, ""), (3, f"So. {item.upper()}\nEnd"), (4, item.replace(" ", " \n "))]
    for n in range(10, 60):
        letters = list(item)
        for _ in range(draw.randrange(14)):
            at = draw.randrange(len(letters))
            letters[at : at + 1] = draw.choice([[], ["x"], [letters[at], "y"]])
        rows.append((n, "before it " + "".join(letters) + " after it"))
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "the old")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in decontaminate.find_leaks(documents(rows), benchmark).collect()}
    distances = {n: edits(item, decontaminate.normalized(t)) for n, t in rows}
    want = {(n, 7): d for n, d in distances.items() if d <= int(len(item) * decontaminate.ERROR_RATE)}
    assert got == want | {(n, 9): 0 for n, t in rows if re.search(r"\bthe old\b", decontaminate.normalized(t))}
    kept = decontaminate.remove_leaks(documents(rows), benchmark)
    assert {r.doc_id for r in kept.collect()} == {n for n, _ in rows} - {n for n, _ in got}
    assert kept.columns == documents(rows).columns
    assert decontaminate.find_leaks(documents(rows), benchmark.limit(0)).count() == 0


def test_leaks_of_short_items_and_without_spaces(spark, documents):
    items = [(1, "植物的光合作用在细胞的哪个部分进行以及需要什么条件才能完成"), (2, "光合作用"), (3, "Mount Fuji"), (4, " ?! "), (5, "ต้นไม้ใช้แสงแดดทำอะไร")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(1, f"问题：{items[0][1]}？"), (2, "Is mount  FUJI high?"), (3, "Mount Fujiyama ?!"), (4, f"ถาม{items[4][1]}ครับ"), (5, items[0][1].replace("哪个", "那个"))]
    got = {(r.doc_id, r.item_id, r.edits) for r in decontaminate.find_leaks(documents(rows), benchmark).collect()}
    assert got == {(1, 1, 0), (1, 2, 0), (2, 3, 0), (4, 5, 0), (5, 1, 1), (5, 2, 0)}
    assert [r.doc_id for r in decontaminate.remove_leaks(documents(rows), benchmark).collect()] == [3]
