"""Group the spelling variants of words.

Two words are near if one inserted, deleted or replaced letter makes them equal.
One edit leaves the first or the last half of the shorter word as it is. So
words are dealt out by their last half, and once more, written backwards, by
their first half; near words meet in one task at least. A task holds its words
in an FM-index: every step of a search narrows the interval of ranks that its
letters have among all sorted suffixes. A search matches one half exactly and
goes on through the other half with one error allowed. Its cost follows what it
finds, not the number of word pairs, and a half that very many words share is
split over several tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.columns import keyed_text, slices
from paylens.session import new_run_folder

# Latin letters as UTF-8; lower-casing bytes changes A-Z only.
find_runs = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+").findall
LEAST_LETTERS = 5
LEAST_COUNT = 3
# A word is a variant of a near word that occurs this many times as often.
TIMES = 2
# Distinct words that a counting task holds, and words in one index, about.
WORDS_HELD = 300_000
WORDS_PER_INDEX = 100_000


def word_counts(docs: DataFrame, text_column: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``: how often each run of Latin letters of at least
    ``least_letters`` occurs in all whole texts, A-Z taken as a-z."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            found = {w: n for b, n in counts.items() if len(w := b.decode()) >= least_letters}
            return pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for part in slices(batch, "text"):
                for text in part.column("text").cast(pa.binary()).to_pylist():
                    counts.update(find_runs(text.lower()))
                if len(counts) > WORDS_HELD:
                    yield rows()
                    counts.clear()
        yield rows()

    found = keyed_text(docs, text_column, text_column).select("text").mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


# --- search in one task -------------------------------------------------------


class SuffixRanks:
    """FM-index of distinct words, each between two delimiters in one ring."""

    def __init__(self, words: list[str], queries: list[str]):
        joined = "\0" + "\0".join([*words, *queries])
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        alphabet, codes = np.unique(points, return_inverse=True)
        self.letters = len(alphabet)
        size = sum(map(len, words)) + len(words)
        self.queries, codes = codes[size + 1 :], codes[:size]

        # Sort all suffixes by ever longer beginnings, doubled until all differ.
        rank, width, base = codes, 1, max(size, self.letters)
        while True:
            pairs = rank * base + np.roll(rank, -width)
            order = np.argsort(pairs, kind="stable")
            ordered = pairs[order]
            rank = np.empty(size, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
            if rank.max() == size - 1 or width > size:
                break
            width *= 2
        # The letter before each suffix, and for each letter the ranks it stands before.
        self.before = codes[order - 1]
        ranks = np.argsort(self.before, kind="stable")
        self.size, self.steps = size, self.before[ranks] * size + ranks
        self.word_at = (np.cumsum(codes == 0) - 1)[order[: len(words)]]

    def extend(self, letter: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """Where an interval's bound moves when ``letter`` is put before its suffixes."""
        return np.searchsorted(self.steps, letter * self.size + bound)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every interval (by place) with each letter that may come before it."""
        narrow = np.flatnonzero(high - low <= self.letters)
        spans = (high - low)[narrow]
        ranks = np.arange(spans.sum()) + np.repeat(low[narrow] - np.cumsum(spans) + spans, spans)
        found = np.unique(np.repeat(narrow, spans) * self.letters + self.before[ranks])
        wide = np.flatnonzero(high - low > self.letters)
        every = (wide[:, None] * self.letters + np.arange(self.letters)).reshape(-1)
        place, letter = np.divmod(np.concatenate([found, every]), self.letters)
        return place[letter > 0], letter[letter > 0]

    def search(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and word: words that are the query with one letter
        replaced or inserted before its last half. ``sizes`` are the queries' lengths."""
        ends = np.cumsum(sizes + 1) - 1

        def next_letter(query: np.ndarray, done: np.ndarray) -> np.ndarray:
            """The letter left of the ``done`` last ones; the delimiter when none is left."""
            return np.where(done < sizes[query], self.queries[ends[query] - np.minimum(done, sizes[query] - 1) - 1], 0)

        def narrowed(letter, low, high, *others):
            low, high = self.extend(letter, low), self.extend(letter, high)
            kept = high > low
            return [a[kept] for a in (low, high, *others)]

        query = np.arange(len(sizes))
        low, high = np.zeros(len(sizes), np.int64), np.full(len(sizes), len(self.word_at))
        edited = [np.zeros(0, np.int64)] * 4
        found: list[tuple[np.ndarray, np.ndarray]] = []
        done = 0
        while len(query) or len(edited[0]):
            # One error was made: only exact steps follow, the last one to the delimiter.
            e_low, e_high, e_query, e_done = edited
            e_low, e_high, e_query, e_done = narrowed(next_letter(e_query, e_done), e_low, e_high, e_query, e_done + 1)
            over = e_done > sizes[e_query]
            found.append((e_query[over], self.word_at[e_low[over]]))
            edited = [a[~over] for a in (e_low, e_high, e_query, e_done)]

            # No error yet: past the exact half, any other letter may stand here.
            open_ = np.flatnonzero(done >= sizes[query] // 2)
            place, letter = self.branches(low[open_], high[open_])
            place = open_[place]
            other = letter != next_letter(query[place], np.full(len(place), done))
            place, letter = place[other], letter[other]
            new = narrowed(letter, low[place], high[place], query[place])
            replaced = done < sizes[new[2]]
            for kept, steps in ((slice(None), done), (replaced, done + 1)):
                more = [a[kept] for a in new]
                edited = [np.concatenate(p) for p in zip(edited, [*more, np.full(len(more[0]), steps)])]

            left = done < sizes[query]
            query, low, high = query[left], low[left], high[left]
            low, high, query = narrowed(next_letter(query, np.full(len(query), done)), low, high, query)
            done += 1
        return tuple(np.concatenate(p) for p in zip(*found)) if found else (np.zeros(0, int),) * 2


def _near_in_group(table: pa.Table) -> pa.Table:
    """Pairs of near words from one task's words, in both directions."""
    columns = [table.column(c).to_pylist() for c in ("text", "n", "size", "stored", "asked")]
    words = {text: n for text, n, _, stored, _ in zip(*columns) if stored}
    queries = {text: n for text, n, _, _, asked in zip(*columns) if asked}
    # A word is stored for queries of one size in one index only, so no pair is found twice.
    meant = {(text, size) for text, _, size, stored, _ in zip(*columns) if stored}
    backwards = table.column("backwards")[0].as_py()
    rows = []
    if words and queries:
        texts, asked = list(words), list(queries)
        found = SuffixRanks(texts, asked).search(np.fromiter(map(len, asked), np.int64, len(asked)))
        for q, w in zip(*(f.tolist() for f in found)):
            query, word = asked[q], texts[w]
            half = len(query) // 2
            # Words that share both halves are found by their last half.
            if (word, len(query)) not in meant or backwards and query[:half] == word[:half]:
                continue
            one, other = (query[::-1], word[::-1]) if backwards else (query, word)
            rows.append((one, other, words[word]))
            if len(word) > len(query):
                rows.append((other, one, queries[query]))
    return pa.table([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.string(), pa.string(), pa.int64()))],
                    names=["word", "near", "near_n"])


# --- all tasks ----------------------------------------------------------------


def near_words(words: DataFrame, per_index: int = WORDS_PER_INDEX, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all near words of ``words`` (stored
    columns ``word``, distinct, and ``n``), each pair in both directions."""
    # A word looks for words of its own length and those one letter longer.
    length = F.length("word")
    turned = words.withColumn("backwards", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn(
        "size", F.explode(F.array(length, length - 1))
    )
    text = F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word"))
    half = F.expr("right(text, size div 2)")
    dealt = turned.where(F.col("size") >= least_letters).select(
        "backwards", "n", text.alias("text"), (F.col("size") == length).alias("asks"), "size"
    ).withColumn("half", F.xxhash64("size", half))

    # A half that more words share than one index takes is split; each part gets all its queries.
    large = dealt.groupBy("backwards", "half").agg(F.ceil(F.count("*") / per_index).cast("int").alias("parts")).where("parts > 1")
    own = F.pmod(F.xxhash64("text"), F.col("parts")).cast("int")
    split = dealt.join(large, ["backwards", "half"], "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("own", own)
    split = split.withColumn("part", F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("own"))))
    indexes = 1 + words.count() * 2 // per_index
    return (
        split.select(
            "backwards", F.pmod(F.xxhash64("half", "part"), F.lit(indexes)).alias("index"), "text", "n", "size",
            (F.col("part") == F.col("own")).alias("stored"), F.col("asks").alias("asked"),
        )
        .groupBy("backwards", "index").applyInArrow(_near_in_group, "word string, near string, near_n long")
    )


def spelling_variants(docs: DataFrame, text_column: str = "text", times: int = TIMES) -> DataFrame:
    """One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Words are runs of Latin letters of at least ``LEAST_LETTERS`` that occur
    ``LEAST_COUNT`` times or more, in lower case. ``form`` is the most frequent
    near word (ties: the first in code-point order), if it occurs ``times`` as
    often as the word; else null. ``root`` is where the forms lead to in the
    end. Null and empty texts hold no words, repeated rows count again, an
    empty table gives an empty result; other columns are ignored."""
    spark = docs.sparkSession
    folder = new_run_folder(spark, "spelling")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = stored(word_counts(docs, text_column), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best")
    )
    often = -F.col("best.n") >= times * F.col("n")
    forms = stored(
        words.join(best, "word", "left").select(
            "word", F.when(often, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(often, -F.col("best.n")).alias("form_n"),
        ),
        "forms",
    )
    # Follow two steps at once, then four, and so on: forms grow more frequent, so no way is long.
    roots, turn, moved = stored(forms.where("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots"), 0, 1
    while moved:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        roots, turn = stored(further, f"roots-{turn}"), turn + 1
        moved = roots.where("moved").count()
    return forms.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
