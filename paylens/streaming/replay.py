"""Replay a stored feed as a stream of delivery files in arrival order.

The feed is range-partitioned on ``received_at`` and written as one file per
range; file modification times are then set in range order, so a file stream
source that takes the oldest files first (one per micro-batch) sees the
deliveries in the order they arrived. Equal arrival times always share a
file. Used for backfills through the streaming path and for restart drills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.sources import store

BASE_MTIME_MS = 1_000_000_000_000
ROWS_PER_FILE = 2_000_000
# A small feed still makes several micro-batches, a large one no larger ones than this.
LEAST_FILES = 8
MOST_FILES_PER_BATCH = 64


def file_counts(feed: DataFrame) -> tuple[int, int]:
    """Delivery files to write for ``feed``, and how many a micro-batch takes."""
    files = max(LEAST_FILES, -(-feed.count() // ROWS_PER_FILE))
    return files, min(MOST_FILES_PER_BATCH, -(-files // LEAST_FILES))


def write_deliveries(feed: DataFrame, folder: str, files: int, first_mtime_ms: int = BASE_MTIME_MS) -> int:
    """Append ``feed`` to ``folder`` as ``files`` delivery files in arrival
    order, newer than any file written before with a smaller
    ``first_mtime_ms``. Returns the number of files written."""
    spark = feed.sparkSession
    before = set(store.list_names(spark, folder))
    (
        feed.repartitionByRange(files, "received_at")
        .sortWithinPartitions("received_at")
        .write.mode("append")
        .format(store.FORMAT)
        .save(folder)
    )
    new = sorted(n for n in store.list_names(spark, folder) if n not in before and n.endswith(f".{store.FORMAT}"))
    for i, name in enumerate(new):
        store.set_mtime(spark, f"{folder}/{name}", first_mtime_ms + 1000 * i)
    return len(new)
