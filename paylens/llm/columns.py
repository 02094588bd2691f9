"""Small helpers the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Bytes of rows that Spark hands to a Python worker at once, about.
BATCH_BYTES = 8_000_000


def small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, in a session that limits Arrow batches by size: how much a
    worker holds must not depend on how long the texts are."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return docs


def keyed_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The two columns an operator reads, as ``key`` and ``text`` (null: empty).

    Any other column is left behind, so extra columns never clash with the
    names an operator returns.
    """
    return small_batches(docs).select(
        F.col(id_column).alias("key"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")
    )


def slices(batch: pa.RecordBatch, column: str, max_chars: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut an Arrow batch into runs of rows whose texts hold at most about
    ``max_chars`` bytes together (one longer text makes a run of its own), so
    the working memory of a task does not depend on how long texts are."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
    start = held = 0
    for row, size in enumerate(sizes):
        if row > start and held + size > max_chars:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


# A set of keys as a bitmap: 2**26 bits (8 MB at most), in rows of 2**15 bits as
# Spark's bitmap functions build them.
BITMAP_BITS, ROW_BITS = 26, 15


def _flagged(rows: DataFrame, members: DataFrame, column: str) -> DataFrame:
    """``rows`` packed as ``row``, with ``likely``: whether ``column`` may occur in ``members``.

    No row is moved: a bitmap of fixed size is sent to every executor."""
    place = F.shiftrightunsigned(F.xxhash64(column), 64 - BITMAP_BITS)
    bit = (place % 2**ROW_BITS).cast("int")
    bitmap = members.groupBy(F.shiftright(place, ROW_BITS).alias("part")).agg(
        F.bitmap_construct_agg(bit.cast("long")).alias("bits")
    )
    byte = F.expr("conv(hex(substring(bits, bit div 8 + 1, 1)), 16, 10)").cast("int")
    likely = byte.bitwiseAND(F.expr("shiftleft(1, bit % 8)")) != 0
    return (
        rows.select(F.struct("*").alias("row"), F.shiftright(place, ROW_BITS).alias("part"), bit.alias("bit"))
        .join(F.broadcast(bitmap), "part", "left")
        .select("row", F.coalesce(likely, F.lit(False)).alias("likely"))
    )


def likely_members(rows: DataFrame, members: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` may occur in ``members``: all that do, and few
    others, so that an exact join after it has few rows to move."""
    return _flagged(rows, members, column).where("likely").select("row.*")


def without_members(rows: DataFrame, members: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` does not occur in ``members`` (nulls stay);
    only likely members are moved to find out."""
    flagged = _flagged(rows, members, column)
    doubtful = flagged.where("likely").select("row.*").join(members.select(column), column, "left_anti")
    return flagged.where("not likely").select("row.*").unionByName(doubtful)
