"""Approximate aggregates and sampling for large extracts.

Sketch-based aggregates keep a bounded buffer per group (HyperLogLog++ for
distinct counts, a quantile summary for percentiles) and merge on the map
side, so their memory does not grow with the group's size. Sampling is a
deterministic hash of the row key with the seed, so the same seed picks the
same rows however the data is partitioned.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions import measures as M

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000
QUANTILES = (0.25, 0.5, 0.75, 0.99)


def approx_daily_unique_customers(gold: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact daily volume and a HyperLogLog++ estimate of daily distinct
    customers (capped at the day's volume)."""
    per = gold.filter(F.col("transaction_date").isNotNull()).groupBy("transaction_date").agg(
        M.rows().alias("transactions"),
        F.approx_count_distinct("customer_id", rsd).alias("estimate"),
    )
    return per.select(
        "transaction_date", "transactions", F.least("estimate", "transactions").cast("bigint").alias("approx_customers")
    )


def approx_amount_quantiles(gold: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Amount quartiles and 99th percentile per merchant category from a
    quantile summary (rank error about 1 / accuracy); each value is an amount
    of the category."""
    qs = F.percentile_approx("amount", list(QUANTILES), accuracy)
    per = gold.groupBy("merchant_category").agg(M.rows().alias("transactions"), qs.alias("q"))
    return per.select(
        "merchant_category", "transactions",
        *[F.col("q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75", "p99"))],
    )


def unit_hash(key: Column, seed: int) -> Column:
    """A deterministic value in [0, 1) from a key and a seed."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 53)).cast("double") / float(1 << 53)


def sample_by(df: DataFrame, stratum: str, key: str, fractions: Mapping[str, float] | None = None,
              default: float = 0.0, seed: int = 0) -> DataFrame:
    """Keep each row independently with its stratum's probability (or
    ``default`` for strata not listed), decided by a hash of ``key``."""
    fraction: Column = F.lit(default)
    if fractions:
        expr = None
        for value, p in fractions.items():
            cond = F.col(stratum) == F.lit(value)
            expr = F.when(cond, F.lit(p)) if expr is None else expr.when(cond, F.lit(p))
        fraction = expr.otherwise(F.lit(default))
    return df.filter(unit_hash(F.col(key), seed) < fraction)


def stratified_sample_by_method(gold: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A one-percent sample of clean transactions, drawn within each payment
    method, for analysts' extracts."""
    sample = sample_by(gold, "payment_method", "transaction_id", default=fraction, seed=seed)
    return sample.select("transaction_id", "payment_method", "amount", "transaction_status", "transaction_date")
