"""The gold fact: clean transactions enriched with merchant attributes and
calendar, time-of-day and amount features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions import features as FT
from paylens.functions import rules as R
from paylens.functions import sql_text as Q
from paylens.operators.cleaning import CLEAN_LAYERS_SQL_CTES, run_time

MERCHANT_FILLS = {
    "merchant_name": R.UNKNOWN_MERCHANT,
    "merchant_category": R.UNKNOWN_CATEGORY,
    "merchant_city": R.UNKNOWN_CITY,
    "merchant_tier": R.UNKNOWN_TIER,
}


def attach_merchants(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Many-to-one left join on the exact merchant id; every transaction is kept
    and an unmatched one gets the four merchant sentinels.

    No broadcast is forced: the dimension grows with the feed (about one
    merchant per 120 transactions), so Spark broadcasts it only when its size
    is under the broadcast threshold - statically from statistics or at run
    time through AQE - and otherwise plans a sort-merge join whose partition
    for a hot merchant AQE splits across tasks.
    """
    dim = merchants.select(*R.MERCHANT_BUSINESS_COLUMNS)
    joined = transactions.join(dim, on="merchant_id", how="left")
    return joined.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v)) for c, v in MERCHANT_FILLS.items()}
    )


def gold_fact(
    silver_tx: DataFrame, silver_merchants: DataFrame, enriched_at: Column | None = None
) -> DataFrame:
    """The 30-column gold fact, one row per silver transaction."""
    joined = attach_merchants(silver_tx, silver_merchants)
    ts = F.col("transaction_timestamp")
    derived = dict(FT.calendar_columns(ts))
    derived["amount_bucket"] = FT.amount_bucket(F.col("amount"))
    derived["layer"] = F.lit("gold")
    derived["enriched_at"] = run_time(enriched_at)
    cols = [derived[c].alias(c) if c in derived else F.col(c) for c in R.GOLD_COLUMNS]
    return joined.select(*cols)


# Reference SQL (DuckDB dialect) of the gold fact's business and feature
# columns, continuing the clean-layer CTEs.
GOLD_SQL_CTES = f"""{CLEAN_LAYERS_SQL_CTES},
gold AS (
  SELECT t.transaction_id, t.customer_id, t.merchant_id,
         coalesce(m.merchant_name, {Q.quote(R.UNKNOWN_MERCHANT)}) AS merchant_name,
         t.amount, t.transaction_currency, t.transaction_timestamp, t.payment_method,
         t.transaction_status, t.customer_city, t.device_type,
         coalesce(m.merchant_category, {Q.quote(R.UNKNOWN_CATEGORY)}) AS merchant_category,
         coalesce(m.merchant_city, {Q.quote(R.UNKNOWN_CITY)}) AS merchant_city,
         coalesce(m.merchant_tier, {Q.quote(R.UNKNOWN_TIER)}) AS merchant_tier,
         CAST(t.transaction_timestamp AS DATE) AS transaction_date,
         CAST(hour(t.transaction_timestamp) AS INTEGER) AS transaction_hour,
         dayname(t.transaction_timestamp) AS transaction_day_name,
         CAST(month(t.transaction_timestamp) AS INTEGER) AS transaction_month,
         CAST(quarter(t.transaction_timestamp) AS INTEGER) AS transaction_quarter,
         CAST(year(t.transaction_timestamp) AS INTEGER) AS transaction_year,
         CAST(weekofyear(t.transaction_timestamp) AS INTEGER) AS transaction_week_of_year,
         isodow(t.transaction_timestamp) IN (6, 7) AS is_weekend,
         {Q.time_segment('hour(t.transaction_timestamp)')} AS time_segment,
         {Q.time_segment('hour(t.transaction_timestamp)')} IN {Q.in_list(R.PEAK_SEGMENTS)} AS is_peak_hour,
         {Q.amount_bucket('t.amount')} AS amount_bucket
  FROM clean_transactions t LEFT JOIN clean_merchants m ON t.merchant_id = m.merchant_id
)"""

GOLD_FACT_SQL = f"WITH {GOLD_SQL_CTES} SELECT * FROM gold"
