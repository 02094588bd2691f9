"""Connected components of a graph that may be far larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node
    of ``links`` (columns ``a`` and ``b``) but the smallest of each component.

    Every step hangs neighbours on the smallest node near them, first those
    larger than a node, then those smaller, until all hang on one node. Each
    step is written to ``folder``, so a lost executor costs one step only."""
    spark = links.sparkSession
    edges, before, step = links.select("a", "b"), None, 0
    while True:
        both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller.unionAll(least).where("a != b").distinct().write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.toDF("node", "component")
        before, step = now, step + 1
