"""Find benchmark items in documents, also with small edits.

An item with an error budget of k edits is split into k + 1 pieces. Wherever the
item occurs within its budget, at least one piece occurs unchanged (k edits
cannot touch k + 1 pieces). All pieces are searched in one pass over each text;
around every hit Myers' bit-parallel algorithm measures the edit distance.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.columns import keyed_text, small_batches

# Edits allowed per letter of an item.
ERROR_RATE = 0.08
# Items with fewer letters and digits are found only as they are and as whole
# words: parts of them, or of longer words, occur in ordinary texts by chance.
LEAST_LETTERS = 12
# Scripts that put no spaces between words: Thai, Lao, Myanmar, Khmer, kana and ideographs.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
# Letters of benchmark text searched in one pass; a larger benchmark takes several passes.
LETTERS_PER_PASS = 1_000_000


def normalized(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


def whole_words(text: str, begin: int, end: int) -> bool:
    """Whether no word of ``text`` goes on across ``begin`` or ``end``."""
    return not any(
        0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum() and not UNSPACED.search(text[at - 1 : at + 1])
        for at in (begin, end)
    )


class Item:
    """A benchmark item as a pattern for approximate search."""

    def __init__(self, key, text: str, error_rate: float):
        self.short = sum(map(str.isalnum, text)) < LEAST_LETTERS
        self.key, self.text, self.budget = key, text, 0 if self.short else int(len(text) * error_rate)
        self.places: dict[str, int] = defaultdict(int)
        for at, letter in enumerate(text):
            self.places[letter] |= 1 << at

    def pieces(self) -> Iterator[tuple[str, int]]:
        """Each of the budget + 1 pieces with its place in the item."""
        count = self.budget + 1
        for n in range(count):
            begin = len(self.text) * n // count
            yield self.text[begin : len(self.text) * (n + 1) // count], begin

    def distance(self, window: str) -> int:
        """The fewest edits that turn the item into some part of ``window``.

        One column of the edit table is held as two bit vectors: where it rises
        by one and where it falls by one from one row to the next."""
        size = len(self.text)
        every, top = (1 << size) - 1, 1 << (size - 1)
        rises, falls, edits = every, 0, size
        best = size
        for letter in window:
            same = self.places.get(letter, 0)
            diagonal = (((same & rises) + rises) ^ rises) | same | falls
            right_rises = falls | (every & ~(diagonal | rises))
            right_falls = rises & diagonal
            if right_rises & top:
                edits += 1
            elif right_falls & top:
                edits -= 1
                best = min(best, edits)
            # The item may begin anywhere, so the first row stays at zero.
            right_rises, right_falls = right_rises << 1, right_falls << 1
            rises = (right_falls | ~(diagonal | right_rises)) & every
            falls = right_rises & diagonal & every
        return best


class LeakFinder:
    """Finds the items of one pass in texts."""

    def __init__(self, items: list[tuple], error_rate: float):
        pieces: dict[str, list[tuple[Item, int]]] = defaultdict(list)
        for key, text in items:
            item = Item(key, text, error_rate)
            for piece, begin in item.pieces():
                pieces[piece].append((item, begin))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.automaton.add_word(piece, (len(piece), owners))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> dict:
        """Items that occur in ``text`` within their budget, with their edits."""
        if not len(self.automaton):
            return {}
        text = normalized(text)
        begins: dict[Item, set[int]] = defaultdict(set)
        for last, (length, owners) in self.automaton.iter(text):
            for item, begin in owners:
                if not item.short or whole_words(text, last + 1 - length, last + 1):
                    begins[item].add(last + 1 - length - begin)
        found = {}
        for item, starts in begins.items():
            best, done = item.budget + 1, -1
            for start in sorted(starts):
                if start > done or done < 0:
                    # Windows of close starts are measured together.
                    done = start + item.budget
                    window = text[max(0, start - item.budget) : done + len(item.text) + item.budget]
                    best = min(best, item.distance(window))
                    if not best:
                        break
            if best <= item.budget:
                found[item.key] = min(best, found.get(item.key, best))
        return found


def _passes(benchmark: DataFrame, item_column: str, text_column: str) -> Iterator[Broadcast]:
    """The benchmark in broadcasts of about ``LETTERS_PER_PASS`` letters each."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.col(item_column).alias("item"), F.col(text_column).alias("text")).dropna()
    letters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + letters // LETTERS_PER_PASS
    for n in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == n).distinct().collect()
        texts = [(r.item, normalized(r.text)) for r in rows]
        yield spark.sparkContext.broadcast([x for x in texts if any(map(str.isalnum, x[1]))])


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE, id_column: str = "doc_id",
    text_column: str = "text", item_column: str = "item_id",
) -> DataFrame:
    """One row per document and benchmark item found in it: ``id_column``,
    ``item_id`` and ``edits`` (0: the item occurs unchanged but for case and
    white space).

    Items under ``LEAST_LETTERS`` letters and digits match only unchanged and as
    whole words. Null texts, null items and items without a letter or digit match
    nothing; an empty benchmark gives an empty result. Repeated documents each get their
    rows; other columns are ignored."""
    kinds = [docs.schema[id_column].dataType.simpleString(), benchmark.schema[item_column].dataType.simpleString()]
    arrow = pa.string()

    def search(items: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = LeakFinder(items.value, error_rate)
            for batch in batches:
                rows, keys, edits = [], [], []
                for row, text in enumerate(batch.column("text")):
                    for key, distance in finder.find(text.as_py()).items():
                        rows.append(row), keys.append(key), edits.append(distance)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(rows, pa.int64())), pa.array([str(k) for k in keys], arrow), pa.array(edits, pa.int32())],
                    names=["key", "item", "edits"],
                )

        return run

    found = None
    for items in _passes(benchmark, item_column, "text"):
        part = keyed_text(docs, id_column, text_column).mapInArrow(search(items), f"key {kinds[0]}, item string, edits int")
        found = part if found is None else found.unionAll(part)
    return found.select(F.col("key").alias(id_column), F.col("item").cast(kinds[1]).alias("item_id"), "edits")


def remove_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE, text_column: str = "text") -> DataFrame:
    """``docs`` without the documents in which a benchmark item occurs within
    its budget; all columns stay. Follows the rules of :func:`find_leaks`."""

    def keep(items: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = LeakFinder(items.value, error_rate)
            for batch in batches:
                yield batch.filter(pa.array([not finder.find(t.as_py()) for t in batch.column(text_column)], pa.bool_()))

        return run

    for items in _passes(benchmark, "item_id", "text"):
        docs = small_batches(docs).mapInArrow(keep(items), docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold benchmark items, with the item and its edits."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return find_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
