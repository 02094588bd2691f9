"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two line boundaries into prefix, middle and suffix, and the
middle moves to the end. Where a boundary lies is looked up in a learned rank
index: straight segments, each within a fixed error, predict the offset of a
boundary from its rank, and a stored residual of two bytes corrects it exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.columns import keyed_text, slices

# What begins the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
SEED = 7
# Most bytes between a predicted and a true boundary; residuals of 16 bits hold it.
MAX_ERROR = 2**15 - 2
SEGMENT_RANKS = 4096
NEW_LINE = 10


class RankIndex:
    """The offset of the boundary of any rank, from ascending ``offsets``."""

    def __init__(self, offsets: np.ndarray, error: int = MAX_ERROR):
        firsts, slopes, at = [], [], 0
        while at < len(offsets):
            rise = offsets[at + 1 : at + SEGMENT_RANKS] - offsets[at]
            steps = np.arange(1, len(rise) + 1)
            # The slopes that keep every boundary up to here within the error.
            low = np.maximum.accumulate((rise - error) / steps)
            high = np.minimum.accumulate((rise + error) / steps)
            reach = int(np.count_nonzero(low <= high))
            firsts.append(at)
            slopes.append((low[reach - 1] + high[reach - 1]) / 2 if reach else 0.0)
            at += reach + 1
        self.firsts, self.slopes = np.array(firsts, np.int64), np.array(slopes)
        self.bases = offsets[self.firsts]
        self.residuals = (offsets - self.predict(np.arange(len(offsets)))).astype(np.int16)

    def predict(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.firsts, ranks, side="right") - 1
        return self.bases[segment] + np.rint(self.slopes[segment] * (ranks - self.firsts[segment])).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        return self.predict(ranks) + self.residuals[ranks]


def line_boundaries(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of texts laid end to end: the offset of every boundary - where a text
    begins and where each of its lines ends -, the rank of each text's first
    boundary, and its number of lines. A line ends after its line feed."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    feeds = np.flatnonzero(data == NEW_LINE) + 1
    unfinished = np.flatnonzero(sizes > 0)
    unfinished = unfinished[data[ends[unfinished] - 1] != NEW_LINE]
    owner = np.concatenate([np.arange(len(texts)), np.searchsorted(ends, feeds), unfinished])
    offsets = np.concatenate([ends - sizes, feeds, ends[unfinished]])
    counts = np.bincount(owner, minlength=len(texts))
    return offsets[np.lexsort((offsets, owner))], np.cumsum(counts) - counts, counts - 1


def letters(piece: bytes) -> int:
    """Code points of a piece of UTF-8."""
    return len(piece) - int(np.count_nonzero((np.frombuffer(piece, np.uint8) & 0xC0) == 0x80))


def fill_in_middle(
    docs: DataFrame, rate: int = 100, suffix_first: int = 50, seed: int = SEED, marks: tuple[str, str, str] = MARKS,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per input row: its id, ``n`` (lines of the text), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output`` (the rearranged text).

    ``rate`` percent of the texts are rearranged; of these ``suffix_first``
    percent have the form ``spm`` (suffix, prefix, middle), the others ``psm``.
    Cuts and forms are drawn from a digest of ``seed`` and the id, so repeated
    rows give equal rows; a null id counts as empty. A text that is null or
    empty, or that holds one of ``marks``, stays as it is: its form is
    ``plain`` and it has no cuts. An empty table gives an empty result; other
    columns are ignored."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    first, second, third = (mark.encode() for mark in marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                marked = np.zeros(len(part), bool)
                for mark in marks:
                    marked |= pc.match_substring(part.column("text"), mark).to_numpy(zero_copy_only=False)
                texts = part.column("text").cast(pa.binary()).to_pylist()
                boundaries, begin, lines = line_boundaries(texts)
                index = RankIndex(boundaries)
                draws = np.array([[int(d[at : at + 8], 16) for at in (0, 8, 16, 24)] for d in part.column("draw").to_pylist()])
                ranks = np.sort(draws[:, :2] % (lines + 1)[:, None], axis=1) + begin[:, None]
                cuts = index.offsets(ranks) - boundaries[begin][:, None]
                plain = marked | (lines == 0) | (draws[:, 2] % 100 >= rate)
                forms, sizes, outputs = [], [], []
                for text, (a, b), stays, turned in zip(texts, cuts.tolist(), plain, draws[:, 3] % 100 < suffix_first):
                    prefix, middle, suffix = text[:a], text[a:b], text[b:]
                    forms.append("plain" if stays else "spm" if turned else "psm")
                    sizes.append((None, None) if stays else (letters(prefix), letters(middle)))
                    if stays:
                        outputs.append(text)
                    elif turned:
                        outputs.append(b"".join((second, suffix, first, prefix, third, middle)))
                    else:
                        outputs.append(b"".join((first, prefix, second, suffix, third, middle)))
                columns = [
                    part.column("key"), pa.array(lines, pa.int64()), pa.array(forms, pa.string()),
                    *(pa.array([s[k] for s in sizes], pa.int64()) for k in (0, 1)), pa.array(outputs, pa.binary()).cast(pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"key {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    rows = keyed_text(docs, id_column, text_column).withColumn("draw", draw)
    return rows.mapInArrow(run, schema).withColumnRenamed("key", id_column)


def original_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that was rearranged into ``output``."""
    parts = F.split(output, "|".join(rf"\Q{mark}\E" for mark in marks))
    one, two, middle = (parts[n] for n in (1, 2, 3))
    return F.when(form == "psm", F.concat(one, middle, two)).when(form == "spm", F.concat(two, middle, one)).otherwise(output)


def rearranged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Rearrange every document, put it together again and return digests of both."""
    rows = fill_in_middle(spark.read.parquet(f"{tables}/documents.parquet"))
    return rows.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
