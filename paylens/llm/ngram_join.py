"""Exact similarity join of documents on their word n-grams.

Two documents link when the Jaccard similarity of their shingle sets is at least
``SIMILARITY``. No link is lost, and no group of similar documents is expanded
into its pairs:

1. Equal sets are one set from here on. A linked set shares at least a tenth of
   its few smallest hashes with its partner, so counting in how many sets those
   hashes occur leaves only the sets that may have a partner at all.
2. The remaining sets are indexed by their rarest shingles. Each set is compared
   with one leader, the set that it shares most index lists with. Sets that link
   with a leader take over the leader's answers: they are in its component, and
   need no comparison with each other.
3. What is left are sets in one list but in different components. Lists are cut
   into blocks by set size; blocks whose sizes can't link are skipped, as are
   places in a list after which too few shingles are left to reach the
   similarity. The pairs that remain are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.columns import keyed_text, likely_members, slices
from paylens.llm.words import SLICE, HashedWords
from paylens.operators.components import components
from paylens.session import new_run_folder

WORDS = 5
# Linked when 100 * intersection >= PERCENT * union.
PERCENT = 80
# Turns in which sets are compared with a leader. More turns leave fewer pairs to
# compare one by one; the result is the same.
LEADER_TURNS = 2
# Hashes that one task of the counting step holds, about.
HASHES_PER_GROUP = 1_000_000
# Hashes that a task gathers before it deals them into groups, about.
HASHES_HELD = 500_000


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Of each text the sorted distinct 64-bit hashes of its shingles: every
    ``WORDS`` words in a row, or all words of a text that has fewer."""
    words = HashedWords(texts)
    found = []
    for begin, end in zip(words.first, words.last):
        width = min(WORDS, end - begin)
        low, high = words.at[begin : end - width + 1], words.at[begin + width : end + 1]
        found.append(np.unique(words.hashes(low, high)) if width else np.zeros(0, np.uint64))
    return found


def least_shared(size):
    """Shingles that a set of this size shares with any partner, at least."""
    return -(-size * PERCENT // 100)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray], np.ndarray]]:
    """Keys, sets and set ids (0: empty), a bounded amount of text at a time."""
    for batch in batches:
        for part in slices(batch, "text", SLICE):
            sets = shingle_sets(part.column("text").to_pylist())
            ids = [hashlib.blake2b(s.tobytes(), digest_size=8).digest() if len(s) else bytes(8) for s in sets]
            yield part.column("key"), sets, np.frombuffer(b"".join(ids), dtype=np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for keys, sets, ids in _sets(batches):
        yield pa.RecordBatch.from_arrays([keys, pa.array([len(s) for s in sets], pa.int64()), pa.array(ids)], names=["key", "n", "set_id"])


def _smallest_hashes(groups: int):
    """Rows of (group, hashes, set ids): the smallest hashes of each set, as
    many as must hold a tenth of what it shares with a partner, dealt into
    groups by hash."""

    def deal(hashes: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
        every, owner = np.concatenate(hashes), np.concatenate(ids)
        group = (every % np.uint64(groups)).astype(np.int32)
        order = np.argsort(group, kind="stable")
        cuts = np.searchsorted(group[order], np.arange(groups + 1))
        rows = [(g, order[a:b]) for g, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return pa.RecordBatch.from_arrays(
            [pa.array([g for g, _ in rows], pa.int32()), *(pa.array([v[r].tobytes() for _, r in rows], pa.binary()) for v in (every, owner))],
            names=["part", "hashes", "ids"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, ids, held, seen = [], [], 0, set()
        for _, sets, set_ids in _sets(batches):
            for one, set_id in zip(sets, set_ids.tolist()):
                if len(one) and set_id not in seen:
                    seen.add(set_id)
                    first = one[: len(one) - least_shared(len(one)) + -(-len(one) // 10)]
                    hashes.append(first), ids.append(np.full(len(first), set_id))
                    held += len(first)
            if held > HASHES_HELD:
                yield deal(hashes, ids)
                hashes, ids, held, seen = [], [], 0, set()
        if held:
            yield deal(hashes, ids)

    return run


def _count_shared(table: pa.Table) -> pa.Table:
    """Of each set, how many hashes of this group occur in another set too."""
    hashes, ids = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.int64) for c in ("hashes", "ids"))
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (ids[1:] != ids[:-1])])
    hashes, ids = hashes[new], ids[new]
    same = hashes[1:] == hashes[:-1]
    shared = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    found, counts = np.unique(ids[shared], return_counts=True)
    return pa.table({"set_id": found, "shared": counts})


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for keys, sets, _ in _sets(batches):
        ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
        flat = pa.array(np.concatenate(sets).view(np.int64))
        yield pa.RecordBatch.from_arrays([keys, pa.ListArray.from_arrays(ends, flat)], names=["key", "hashes"])


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets reach the similarity."""
    side = {c: sets.select(F.col("key").alias(c), F.col("hashes").alias(f"{c}_hashes")) for c in "ab"}
    both = F.size(F.array_intersect("a_hashes", "b_hashes"))
    union = F.size("a_hashes") + F.size("b_hashes") - both
    return pairs.join(side["a"], "a").join(side["b"], "b").where(100 * both >= PERCENT * union).select("a", "b")


def _rare_index(sets: DataFrame) -> DataFrame:
    """Index entries (``hash``, ``key``, ``n``, ``place``) of each set's rarest
    shingles: of two linked sets at least one entry has the same hash. Shingles
    that no other set has come first and need no entry."""
    items = sets.select("key", F.size("hashes").alias("n"), F.explode("hashes").alias("hash"))
    common = items.groupBy("hash").agg(F.count("*").alias("sets")).where("sets > 1")
    ordered = items.join(common, "hash").groupBy("key", "n").agg(F.array_sort(F.collect_list(F.struct("sets", "hash"))).alias("shared"))
    least = F.ceil(F.col("n") * PERCENT / 100)
    rare = F.expr("slice(shared, 1, cast(size(shared) - least + 1 as int))")
    return (
        ordered.withColumn("least", least).where("size(shared) >= least")
        .select("key", "n", (F.col("n") - F.size("shared")).alias("alone"), F.posexplode(rare).alias("at", "item"))
        .select(F.col("item.hash").alias("hash"), "key", "n", "alone", (F.col("alone") + F.col("at")).alias("place"))
    )


def _contested(index: DataFrame, labels: DataFrame | None) -> DataFrame:
    """The entries of lists with sets of more than one component, with their
    component (``label``) and the one that has most sets in the list (``largest``)."""
    if labels is None:
        index = index.withColumn("label", F.col("key"))
    else:
        index = index.join(labels, F.col("key") == F.col("node"), "left").withColumn("label", F.coalesce("component", "key"))
    largest = (
        index.groupBy("hash", "label").agg(F.count("*").alias("sets"), (-F.min("alone")).alias("central")).groupBy("hash")
        .agg(F.max_by("label", F.struct("sets", "central", "label")).alias("largest"), F.count("*").alias("labels"))
        .where("labels > 1").drop("labels")
    )
    return index.select("hash", "key", "n", "alone", "place", "label").join(largest, "hash")


def _leaders(index: DataFrame, turn: int) -> DataFrame:
    """For each set outside a list's largest component the leader it shares most
    lists with: one set of that component, first the one with the fewest
    shingles of its own, as the others differ least from it, then any."""
    order = F.col("alone") if turn == 0 else F.xxhash64("key", F.lit(turn))
    inside = index.where("label = largest")
    lead = inside.groupBy("hash").agg(F.min_by(F.struct("key", "n"), F.struct(order, "key")).alias("lead"))
    near = 100 * F.least("n", F.col("lead.n")) >= PERCENT * F.greatest("n", F.col("lead.n"))
    shared = index.where("label != largest").join(lead, "hash").where(near).groupBy("key", F.col("lead.key").alias("leader")).count()
    return shared.groupBy(F.col("key").alias("a")).agg(F.max_by("leader", F.struct("count", "leader")).alias("b"))


def _open_pairs(index: DataFrame) -> DataFrame:
    """Pairs in one list that may link and are in different components.

    Of such a pair at least one is outside the list's largest component, so
    only those outside look for partners."""
    index = index.withColumn("block", F.floor(F.log("n") / F.log(F.lit(100 / PERCENT)) + 1e-9))
    outside = index.where("label != largest").select(
        "hash", F.explode(F.array(*(F.col("block") + d for d in (-1, 0, 1)))).alias("block"),
        *(F.col(c).alias(f"a_{c}") for c in ("key", "n", "place", "label")),
    )
    # The overlap that the similarity asks for, against what is left after this place.
    needed = PERCENT * (F.col("a_n") + F.col("n")) / (100 + PERCENT) - 1e-6
    left = F.least(F.col("a_n") - F.col("a_place"), F.col("n") - F.col("place"))
    once = (F.col("label") == F.col("largest")) | (F.col("a_key") < F.col("key"))
    return (
        outside.join(index, ["hash", "block"]).where((F.col("a_label") != F.col("label")) & once & (left >= needed))
        .select(F.col("a_key").alias("a"), F.col("key").alias("b")).distinct()
    )


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_shingles`` and ``component_id``, the
    smallest id that links lead to, itself included.

    A null text, or one without words, has no shingles and links with nothing.
    Repeated rows link with each other. An empty table gives an empty result;
    other columns are ignored."""
    spark = docs.sparkSession
    folder = new_run_folder(spark, "ngram-join")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = keyed_text(docs, id_column, text_column)
    kind = docs.schema[id_column].dataType.simpleString()
    described = stored(rows.mapInArrow(_describe, f"key {kind}, n long, set_id long"), "described")
    groups = 1 + (described.agg(F.sum("n")).first()[0] or 0) * 3 // 10 // HASHES_PER_GROUP

    shared = (
        rows.mapInArrow(_smallest_hashes(groups), "part int, hashes binary, ids binary")
        .groupBy("part").applyInArrow(_count_shared, "set_id long, shared long")
        .groupBy("set_id").agg(F.sum("shared").alias("shared"))
    )
    firsts = described.where("n > 0").groupBy("set_id").agg(F.min("key").alias("first"), F.first("n").alias("n"))
    enough = F.ceil(F.ceil(F.col("n") * PERCENT / 100) / 10)
    partnered = stored(firsts.join(shared, "set_id").where(F.col("shared") >= enough).select(F.col("first").alias("key")), "partnered")
    texts = likely_members(rows, partnered, "key").join(partnered, "key", "left_semi")
    sets = stored(texts.mapInArrow(_full_sets, f"key {kind}, hashes array<long>").dropDuplicates(["key"]), "sets")

    index = stored(_rare_index(sets), "index")
    links, labels = None, None
    for turn in range(LEADER_TURNS):
        led = stored(_linked(_leaders(_contested(index, labels), turn), sets), f"led-{turn}")
        links = led if links is None else links.unionAll(led)
        labels = components(links, f"{folder}/components-{turn}")
    rest = stored(_linked(_open_pairs(_contested(index, labels)), sets), "rest")
    labels = components(links.unionAll(rest), f"{folder}/components")

    answers = stored(
        firsts.join(labels, F.col("first") == F.col("node"), "left").select("set_id", F.coalesce("component", "first").alias("component")),
        "answers",
    )
    return described.join(answers, "set_id", "left").select(
        F.col("key").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "key").alias("component_id")
    )


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group the documents that are nearly equal."""
    return similar_groups(spark.read.parquet(f"{tables}/documents.parquet"))
