"""Global positions (1..N) of rows in a total order, computed without sending
every row to one task.

Rows are range-partitioned on the order and sorted inside each range; a row's
index inside its range comes from ``monotonically_increasing_id`` (the sorted
row order makes it deterministic). The result is stored once (a reliable
checkpoint in the shared folder), so range sizes and in-range indexes come from
the same partitioning; the per-range sizes (one row per range, a bounded
broadcast) give each range's starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.session import shared_root

INDEX_BITS = 33


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                    ranges: int | None = None) -> DataFrame:
    """Attach the 1-based position of every row under ``order``, which must be
    a total order (end it with a unique key)."""
    spark = df.sparkSession
    shared_root(spark)
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    local = ranged.select(
        "*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_mono")
    ).checkpoint(eager=True)
    sizes = local.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    inside = F.col("_mono") - F.shiftleft(F.col("_range").cast("long"), INDEX_BITS)
    return (
        local.join(F.broadcast(offsets), on="_range", how="inner")
        .withColumn(name, (F.col("_offset") + inside + 1).cast("bigint"))
        .drop("_range", "_mono", "_offset")
    )
