"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. An n-gram's vector binds
(multiplies) the vectors of its letters, each permuted by its place, so that
order counts. A text's vector bundles (adds) the vectors of its n-grams, a
language's prototype those of its labelled texts. A text takes the language of
the prototype with the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.columns import keyed_text, slices, small_batches

DIMENSIONS = 1024
NGRAM = 3
SEED = 20
# Unicode keeps letters in its first four planes only.
LETTERS_END = 0x40000
# Labelled texts taken from each language at most, on average: the prototypes
# change little beyond this many.
TEXTS_PER_LANGUAGE = 2_000
UNDETERMINED = "und"
# Letters and distinct n-grams that are worked on at once.
PIECE = 250_000
GRAMS = 4096


@cache
def letter_symbols() -> np.ndarray:
    """Symbol of each code point: its lower-case letter, or 0 for what is no
    letter. The last entry stands for all code points above it, which hold none."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(LETTERS_END + 1)], dtype=np.uint32)


@cache
def letter_vectors() -> np.ndarray:
    """A random vector for each of 4096 letters; letters further apart than
    that in Unicode share them."""
    return np.random.default_rng(SEED).choice(np.array([-1, 1], dtype=np.int8), (4096, DIMENSIONS))


def text_vectors(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bundled vector of each text, and whether the text has a letter.

    Runs of other characters count as one gap between words; each text is
    enclosed in gaps. Vectors add up, so a long text is taken in pieces, and so
    are the n-grams: memory depends neither on a text's length nor on its script."""
    vectors, has_letter = np.zeros((len(texts), DIMENSIONS), np.float32), np.zeros(len(texts), bool)
    pieces, owners, held = [], [], 0
    for owner, text in enumerate(texts):
        for at in range(0, len(text), PIECE):
            pieces.append(text[at : at + PIECE])
            owners.append(owner)
            held += len(pieces[-1])
            if held >= PIECE:
                _bundle(pieces, np.array(owners), vectors, has_letter)
                pieces, owners, held = [], [], 0
    if pieces:
        _bundle(pieces, np.array(owners), vectors, has_letter)
    return vectors, has_letter


def _bundle(pieces: list[str], owners: np.ndarray, vectors: np.ndarray, has_letter: np.ndarray) -> None:
    """Add the n-grams of ``pieces`` to the vectors of the texts they belong to."""
    points = np.frombuffer("\0".join(["", *pieces, ""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    owner = np.repeat(owners, np.fromiter((len(t) + 1 for t in pieces), np.int64, len(pieces)))
    symbols = letter_symbols()[np.minimum(points[1:], LETTERS_END)]
    has_letter[owner[symbols > 0]] = True
    # The first of several gaps in a row stays; each piece ends with one, which also opens the next piece.
    kept = (symbols > 0) | np.concatenate([[False], symbols[:-1] > 0])
    symbols, owner = np.concatenate([[0], symbols[kept]]), owner[kept]
    alphabet, codes = np.unique(symbols, return_inverse=True)
    size = len(alphabet)
    grams = np.zeros(max(0, len(codes) - NGRAM + 1), dtype=np.int64)
    for place in range(NGRAM):
        grams = grams * size + codes[place : place + len(grams)]
    # An n-gram belongs to the text of its middle letter, so a gap may be shared.
    middle = symbols[1 : 1 + len(grams)] > 0
    grams, owner = grams[middle], owner[: len(grams)][middle]
    first, rows = owners[0], owners[-1] - owners[0] + 1
    distinct, column = np.unique(grams, return_inverse=True)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for at in range(0, len(distinct), GRAMS):
        some = distinct[at : at + GRAMS]
        begin, end = np.searchsorted(column, (at, at + len(some)))
        bound = np.ones((len(some), DIMENSIONS), dtype=np.int8)
        rest = some
        for place in range(NGRAM):
            rest, code = np.divmod(rest, size)
            bound *= np.roll(letter_vectors(), place, axis=1)[alphabet[code] % 4096]
        places = (owner[begin:end] - first) * len(some) + column[begin:end] - at
        counts = np.bincount(places, minlength=rows * len(some)).reshape(rows, -1)
        vectors[first : first + rows] += counts.astype(np.float32) @ bound.astype(np.float32)


def _in_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for part in slices(batch, "text", 500_000):
        yield from (part.slice(at, 500) for at in range(0, len(part), 500))


def learn(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> dict[str, np.ndarray]:
    """The prototype of each language in ``labelled``, from about
    ``TEXTS_PER_LANGUAGE`` texts of each, chosen by a hash of the text. Rows
    without a language or text are left out."""
    rows = small_batches(labelled).select(F.col(language_column).cast("string").alias("lang"), F.col(text_column).alias("text")).dropna()
    # One row per language, far smaller than the prototypes that the driver gets: no text is moved for it.
    shares = rows.groupBy("lang").agg((TEXTS_PER_LANGUAGE / F.count("*")).alias("share"))
    chosen = rows.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < F.col("share") * 1_000_003)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in _in_runs(batch):
                vectors, _ = text_vectors(part.column("text").to_pylist())
                languages = np.array(part.column("lang").to_pylist(), dtype=object)
                for language in set(languages):
                    sums[language] = sums.get(language, 0) + vectors[languages == language].sum(axis=0, dtype=np.float64)
        for language, vector in sums.items():
            place = pa.array(np.arange(DIMENSIONS, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([pa.array([language] * DIMENSIONS), place, pa.array(vector)], names=["lang", "place", "value"])

    parts = chosen.select("lang", "text").mapInArrow(bundle, "lang string, place int, value double")
    prototypes: dict[str, np.ndarray] = {}
    for lang, place, value in parts.groupBy("lang", "place").agg(F.sum("value")).collect():
        prototypes.setdefault(lang, np.zeros(DIMENSIONS))[place] = value
    return prototypes


def _classifier(prototypes: dict[str, np.ndarray]):
    """A function from texts to their languages, their scores and whether they have a letter."""
    languages = sorted(prototypes)
    profile = np.array([prototypes[k] / (np.linalg.norm(prototypes[k]) or 1) for k in languages], dtype=np.float32)

    def classify(texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        if not texts:
            return [], np.zeros(0), np.zeros(0, dtype=bool)
        vectors, has_letter = text_vectors([t or "" for t in texts])
        if not languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), has_letter
        cosines = vectors @ profile.T / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
        found = [languages[b] if ok else UNDETERMINED for b, ok in zip(cosines.argmax(axis=1), has_letter)]
        return found, np.where(has_letter, np.clip(cosines.max(axis=1), 0, 1), 0.0), has_letter

    return classify


def predict(docs: DataFrame, prototypes: dict[str, np.ndarray], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, ``lang_pred`` and ``score`` (the cosine, 0 to 1).

    A text that is null or has no letter gets ``und`` and 0, as does every text
    when no language was learned; of equal cosines the first language in
    alphabetical order wins. Other columns are ignored."""
    classify = _classifier(prototypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _in_runs(batch):
                found, scores, _ = classify(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                    names=["key", "lang_pred", "score"],
                )

    kind = docs.schema[id_column].dataType.simpleString()
    rows = keyed_text(docs, id_column, text_column).mapInArrow(run, f"key {kind}, lang_pred string, score double")
    return rows.withColumnRenamed("key", id_column)


def keep_identified(docs: DataFrame, prototypes: dict[str, np.ndarray], language_column: str = "lang") -> DataFrame:
    """``docs``, all columns, without the rows whose ``text`` is null or has no
    letter. Where there is a column for the language, a missing one is filled in
    with the predicted one. A text in a language that was not learned stays, also
    when none was."""
    classify = _classifier(prototypes)
    place = docs.columns.index(language_column) if language_column in docs.columns else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _in_runs(batch):
                found, _, has_letter = classify(part.column("text").to_pylist())
                if place is not None:
                    known = part.column(place)
                    found = pa.array([None if k == UNDETERMINED else k for k in found], pa.string()).cast(known.type)
                    columns = [*part.columns[:place], pc.coalesce(known, found), *part.columns[place + 1 :]]
                    part = pa.RecordBatch.from_arrays(columns, schema=part.schema)
                yield part.filter(pa.array(has_letter, pa.bool_()))

    return small_batches(docs).mapInArrow(run, docs.schema)


def held_out(id_column: str = "doc_id"):
    """The quarter of the documents that no prototype is learned from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the language of every document; learn from three quarters of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    prototypes = learn(docs.where(~held_out()))
    return predict(docs, prototypes).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
