"""The five marts built from the gold fact.

Each is a grouped aggregation with partial aggregation on the map side.
Exact distinct counts and most frequent values come from aggregations of their
own: first on (group, value) - shuffled on all these columns, so a hot merchant's
customers spread over many tasks - then a small one per group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions import measures as M
from paylens.functions import rules as R
from paylens.functions import sql_text as Q
from paylens.operators.enrich import GOLD_SQL_CTES

MERCHANT_KEYS = ["merchant_id", "merchant_name", "merchant_category", "merchant_city", "merchant_tier"]


def mart_order(name: str) -> list:
    """The columns that a mart of several rows is sorted by."""
    return {
        "merchants_mart": MERCHANT_KEYS,
        "customers_mart": [F.col("customer_id").asc_nulls_first()],
        "payment_behavior_mart": ["payment_method", "time_segment"],
        "transaction_trend_mart": [F.col("transaction_date").desc_nulls_last()],
    }[name]


def summarize(gold: DataFrame, keys: list[str], measures: dict[str, Column], distinct: dict[str, str] | None = None,
              frequent: dict[str, str] | None = None) -> DataFrame:
    """One row per group of ``keys`` (one row in all without keys): the ``measures``,
    and for named columns how many ``distinct`` values they have and which value is the
    most ``frequent`` one (ties: the smallest). NULL values don't count.

    A single aggregation of all would keep every measure for each value, and a
    table of values for each group: buffers that outgrow memory."""
    parts = [gold.groupBy(*keys).agg(*(measure.alias(name) for name, measure in measures.items()))]
    for name, column in (distinct or {}).items():
        values = gold.select(*keys, F.col(column).alias("_value")).distinct()
        parts.append(values.groupBy(*keys).agg(F.count("_value").alias(name)))
    for name, column in (frequent or {}).items():
        counts = gold.where(F.col(column).isNotNull()).groupBy(*keys, F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(counts.groupBy(*keys).agg(F.min_by("_value", F.struct(-F.col("_n"), "_value")).alias(name)))
    # Every measure is in one part only, so its largest value is its value.
    every = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), parts)
    return every.groupBy(*keys).agg(*(F.max(c).alias(c) for c in every.columns if c not in keys))


def merchants_mart(gold: DataFrame) -> DataFrame:
    """Per-merchant performance."""
    n = M.n()
    measures = {
        "total_transactions": n,
        "successful_transactions": M.count_where(M.status_is(R.SUCCESS)),
        "failed_transactions": M.count_where(M.status_is(R.FAILED)),
        "refunded_transactions": M.count_where(M.status_is(R.REFUNDED)),
        "transaction_success_rate": M.pct(M.count_where(M.status_is(R.SUCCESS)), n),
        "total_gross_merchandise_value": M.gmv(),
        "total_refunded_amount": M.money_sum("amount", M.status_is(R.REFUNDED)),
        "avg_transaction_value": M.mean("amount"),
    }
    mart = summarize(gold, MERCHANT_KEYS, measures, {"unique_customers": "customer_id"}, {"peak_transaction_hour": "transaction_hour"})
    return mart.select(*MART_COLUMNS["merchants_mart"]).orderBy(*mart_order("merchants_mart"))


def customers_mart(gold: DataFrame) -> DataFrame:
    """Per-customer behaviour; a NULL customer is its own row, sorted first."""
    n = M.n()
    measures = {
        "total_transactions": n,
        "total_spend": M.gmv(),
        "avg_transaction_value": M.mean("amount"),
        "weekend_transaction_ratio": M.pct(M.count_where(F.col("is_weekend")), n),
        "high_value_transaction_count": M.count_where(F.col("amount_bucket") == R.HIGH_VALUE_BUCKET),
    }
    favourites = {
        "favorite_payment_method": "payment_method",
        "favorite_transaction_time_bucket": "time_segment",
        "merchant_category_preference": "merchant_category",
    }
    mart = summarize(gold, ["customer_id"], measures, frequent=favourites)
    return mart.select(*MART_COLUMNS["customers_mart"]).orderBy(*mart_order("customers_mart"))


def payment_behavior_mart(gold: DataFrame) -> DataFrame:
    """Outcome rates and average amount per payment method and time segment."""
    n = M.n()
    return (
        gold.groupBy("payment_method", "time_segment")
        .agg(
            n.alias("transaction_count"),
            M.pct(M.count_where(M.status_is(R.SUCCESS)), n).alias("success_rate"),
            M.pct(M.count_where(M.status_is(R.FAILED)), n).alias("failure_rate"),
            M.mean("amount").alias("avg_transaction_amount"),
        )
        .orderBy(*mart_order("payment_behavior_mart"))
    )


def transaction_trend_mart(gold: DataFrame) -> DataFrame:
    """Daily trend; rows without a timestamp form one NULL-date row, sorted last."""
    n = M.n()
    measures = {
        "daily_transactions": n,
        "daily_gmv": M.gmv(),
        "daily_success_rate": M.pct(M.count_where(M.status_is(R.SUCCESS)), n),
        "avg_transaction_value": M.mean("amount"),
        "peak_hour_volume": M.count_where(F.col("is_peak_hour")),
    }
    days = ["transaction_date", "transaction_month", "transaction_year"]
    mart = summarize(gold, days, measures, {"unique_customers": "customer_id", "unique_merchants": "merchant_id"})
    return mart.select(*MART_COLUMNS["transaction_trend_mart"]).orderBy(*mart_order("transaction_trend_mart"))


def executive_kpi_mart(gold: DataFrame) -> DataFrame:
    """One-row summary (also on empty input: zero counts, other measures NULL)."""
    n = M.n()
    measures = {
        "total_transactions": n,
        "total_gmv": _total_gmv(),
        "overall_success_rate": M.pct(M.count_where(M.status_is(R.SUCCESS)), n),
        "avg_transaction_size": M.mean("amount"),
    }
    mart = summarize(
        gold, [], measures, {"active_customers": "customer_id", "active_merchants": "merchant_id"},
        {"top_payment_method": "payment_method", "peak_transaction_hour": "transaction_hour"},
    )
    return mart.select(*MART_COLUMNS["executive_kpi_mart"])


def _total_gmv():
    # On empty input the total is NULL rather than 0.0; otherwise successful
    # amounts summed exactly (0.0 when no payment succeeded).
    return F.when(F.count(F.lit(1)) > 0, M.gmv())


# Column layouts of the marts, in order.
MART_COLUMNS = {
    "merchants_mart": (
        "merchant_id", "merchant_name", "merchant_category", "merchant_city", "merchant_tier",
        "total_transactions", "successful_transactions", "failed_transactions", "refunded_transactions",
        "transaction_success_rate", "total_gross_merchandise_value", "total_refunded_amount",
        "avg_transaction_value", "unique_customers", "peak_transaction_hour",
    ),
    "customers_mart": (
        "customer_id", "total_transactions", "total_spend", "avg_transaction_value", "favorite_payment_method",
        "favorite_transaction_time_bucket", "weekend_transaction_ratio", "high_value_transaction_count",
        "merchant_category_preference",
    ),
    "payment_behavior_mart": (
        "payment_method", "time_segment", "transaction_count", "success_rate", "failure_rate",
        "avg_transaction_amount",
    ),
    "transaction_trend_mart": (
        "transaction_date", "transaction_month", "transaction_year", "daily_transactions", "daily_gmv",
        "daily_success_rate", "avg_transaction_value", "unique_customers", "unique_merchants", "peak_hour_volume",
    ),
    "executive_kpi_mart": (
        "total_transactions", "total_gmv", "overall_success_rate", "avg_transaction_size", "active_customers",
        "active_merchants", "top_payment_method", "peak_transaction_hour",
    ),
}

MARTS = {
    "merchants_mart": merchants_mart,
    "customers_mart": customers_mart,
    "payment_behavior_mart": payment_behavior_mart,
    "transaction_trend_mart": transaction_trend_mart,
    "executive_kpi_mart": executive_kpi_mart,
}


# Reference SQL (DuckDB dialect) of each mart over the raw feeds.
_n = "count(transaction_id)"
MERCHANTS_MART_SQL = f"""WITH {GOLD_SQL_CTES}
SELECT merchant_id, merchant_name, merchant_category, merchant_city, merchant_tier,
       {_n} AS total_transactions,
       {Q.count_where(Q.SUCCESS)} AS successful_transactions,
       {Q.count_where(Q.FAILED)} AS failed_transactions,
       {Q.count_where(Q.REFUNDED)} AS refunded_transactions,
       {Q.pct(Q.count_where(Q.SUCCESS), _n)} AS transaction_success_rate,
       {Q.GMV} AS total_gross_merchandise_value,
       {Q.money('amount', Q.REFUNDED)} AS total_refunded_amount,
       {Q.mean()} AS avg_transaction_value,
       count(DISTINCT customer_id) AS unique_customers,
       {Q.mode('transaction_hour')} AS peak_transaction_hour
FROM gold GROUP BY ALL
ORDER BY merchant_id, merchant_name, merchant_category, merchant_city, merchant_tier"""

CUSTOMERS_MART_SQL = f"""WITH {GOLD_SQL_CTES}
SELECT customer_id,
       {_n} AS total_transactions,
       {Q.GMV} AS total_spend,
       {Q.mean()} AS avg_transaction_value,
       {Q.mode('payment_method')} AS favorite_payment_method,
       {Q.mode('time_segment')} AS favorite_transaction_time_bucket,
       {Q.pct(Q.count_where('is_weekend'), _n)} AS weekend_transaction_ratio,
       {Q.count_where("amount_bucket = " + Q.quote(R.HIGH_VALUE_BUCKET))} AS high_value_transaction_count,
       {Q.mode('merchant_category')} AS merchant_category_preference
FROM gold GROUP BY customer_id ORDER BY customer_id NULLS FIRST"""

PAYMENT_BEHAVIOR_MART_SQL = f"""WITH {GOLD_SQL_CTES}
SELECT payment_method, time_segment,
       {_n} AS transaction_count,
       {Q.pct(Q.count_where(Q.SUCCESS), _n)} AS success_rate,
       {Q.pct(Q.count_where(Q.FAILED), _n)} AS failure_rate,
       {Q.mean()} AS avg_transaction_amount
FROM gold GROUP BY payment_method, time_segment ORDER BY payment_method, time_segment"""

TRANSACTION_TREND_MART_SQL = f"""WITH {GOLD_SQL_CTES}
SELECT transaction_date, transaction_month, transaction_year,
       {_n} AS daily_transactions,
       {Q.GMV} AS daily_gmv,
       {Q.pct(Q.count_where(Q.SUCCESS), _n)} AS daily_success_rate,
       {Q.mean()} AS avg_transaction_value,
       count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT merchant_id) AS unique_merchants,
       {Q.count_where('is_peak_hour')} AS peak_hour_volume
FROM gold GROUP BY ALL ORDER BY transaction_date DESC NULLS LAST"""

EXECUTIVE_KPI_MART_SQL = f"""WITH {GOLD_SQL_CTES}
SELECT {_n} AS total_transactions,
       CASE WHEN count(*) > 0 THEN {Q.GMV} END AS total_gmv,
       {Q.pct(Q.count_where(Q.SUCCESS), _n)} AS overall_success_rate,
       {Q.mean()} AS avg_transaction_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT merchant_id) AS active_merchants,
       {Q.mode('payment_method')} AS top_payment_method,
       {Q.mode('transaction_hour')} AS peak_transaction_hour
FROM gold"""
