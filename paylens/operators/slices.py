"""Analytic slices of the gold fact: volume, value and outcome rates by band,
hour, weekday, currency, city, device, tier, category and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions import features as FT
from paylens.functions import measures as M
from paylens.functions import rules as R
from paylens.functions import sql_text as Q
from paylens.operators.enrich import GOLD_SQL_CTES
from paylens.operators.marts import MERCHANTS_MART_SQL

def _success():
    return M.status_is(R.SUCCESS)


def _failed():
    return M.status_is(R.FAILED)


def _share_by_window(df: DataFrame, column: str, out: str) -> DataFrame:
    # The grouped result has at most a few thousand rows (bands, currencies),
    # so a window over all of it runs on a small input.
    return df.withColumn(out, M.pct(F.col(column), F.sum(column).over(Window.partitionBy())))


def amount_bucket_distribution(gold: DataFrame) -> DataFrame:
    """Clean transactions per amount band with success value, share and mean."""
    per = gold.groupBy("amount_bucket").agg(
        M.rows().alias("transactions"), M.gmv().alias("gmv"), M.mean("amount").alias("avg_amount")
    )
    out = _share_by_window(per, "transactions", "share_pct")
    return out.select("amount_bucket", "transactions", "gmv", "share_pct", "avg_amount")


def hourly_profile(gold: DataFrame) -> DataFrame:
    """Volume, outcome rates and value per hour of day (NULL hour one row)."""
    rows = M.rows()
    return gold.groupBy("transaction_hour").agg(
        rows.alias("transactions"),
        M.pct(M.count_where(_success()), rows).alias("success_rate"),
        M.pct(M.count_where(_failed()), rows).alias("failure_rate"),
        M.gmv().alias("gmv"),
    ).orderBy("transaction_hour")


def weekday_hour_heatmap(gold: DataFrame) -> DataFrame:
    """Transaction counts per weekday and hour, for rows with an event time."""
    rows = M.rows()
    return (
        gold.filter(F.col("transaction_timestamp").isNotNull())
        .groupBy("transaction_day_name", "transaction_hour")
        .agg(
            F.first(FT.iso_day_of_week(F.col("transaction_date"))).alias("day_of_week"),
            rows.alias("transactions"),
            M.pct(M.count_where(_success()), rows).alias("success_rate"),
        )
        .select("transaction_day_name", F.col("day_of_week").cast("int"), "transaction_hour", "transactions", "success_rate")
        .orderBy("day_of_week", "transaction_hour")
    )


def currency_mix(gold: DataFrame) -> DataFrame:
    """Volume and value per standardized currency, in its own units, with its
    share of the mixed-currency headline total."""
    per = gold.groupBy("transaction_currency").agg(
        M.rows().alias("transactions"), M.gmv().alias("gmv"), M.mean("amount").alias("avg_amount")
    )
    return _share_by_window(per, "gmv", "share_of_gmv_pct").orderBy(F.desc("transactions"))


def city_performance(gold: DataFrame) -> DataFrame:
    """Volume, customers, value and success rate per customer city."""
    rows = M.rows()
    return gold.groupBy("customer_city").agg(
        rows.alias("transactions"),
        M.uniq("customer_id").alias("unique_customers"),
        M.gmv().alias("gmv"),
        M.pct(M.count_where(_success()), rows).alias("success_rate"),
    )


def device_performance(gold: DataFrame) -> DataFrame:
    """Outcome rates and average amount per device type."""
    rows = M.rows()
    return gold.groupBy("device_type").agg(
        rows.alias("transactions"),
        M.pct(M.count_where(_success()), rows).alias("success_rate"),
        M.pct(M.count_where(_failed()), rows).alias("failure_rate"),
        M.mean("amount").alias("avg_amount"),
    )


def merchant_tier_summary(gold: DataFrame) -> DataFrame:
    """Merchants, volume, value and success rate per merchant tier."""
    rows = M.rows()
    return gold.groupBy("merchant_tier").agg(
        M.uniq("merchant_id").alias("merchants"),
        rows.alias("transactions"),
        M.gmv().alias("gmv"),
        M.pct(M.count_where(_success()), rows).alias("success_rate"),
    )


def top_merchants_per_category(merchants_mart: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` merchants by gross merchandise value in each category.

    The ranking window has a small limit, so Spark keeps only the top rows of
    each category on the map side (WindowGroupLimit) before shuffling.
    """
    w = Window.partitionBy("merchant_category").orderBy(
        F.desc("total_gross_merchandise_value"), *[F.col(c).asc() for c in
        ("merchant_id", "merchant_name", "merchant_city", "merchant_tier")]
    )
    return (
        merchants_mart.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select(
            "merchant_category",
            F.col("rank").cast("int"),
            "merchant_id",
            "merchant_name",
            F.col("total_gross_merchandise_value").alias("gmv"),
            F.col("total_transactions").alias("transactions"),
        )
    )


def amount_percentiles_by_method(gold: DataFrame) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of amount per method.

    Amounts are first counted per (method, amount) - map-side combined, so a
    method holding most rows shrinks to its distinct amounts - then a running
    count over each method's distinct amounts finds the value at rank
    ceil(q x n). The sort per method covers distinct amounts only, which the
    validity rule bounds (two-decimal amounts up to 100000).
    """
    hist = gold.filter(F.col("amount").isNotNull()).groupBy("payment_method", "amount").agg(M.rows().alias("c"))
    by_amount = Window.partitionBy("payment_method").orderBy("amount")
    whole = Window.partitionBy("payment_method")
    ranked = hist.select(
        "payment_method",
        "amount",
        F.sum("c").over(by_amount.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum"),
        F.sum("c").over(whole).alias("n"),
    )

    def at(q: float) -> F.Column:
        rank = F.ceil(F.lit(q) * F.col("n"))
        return F.min(F.when(F.col("cum") >= rank, F.col("amount")))

    return ranked.groupBy("payment_method").agg(
        F.max("n").cast("bigint").alias("transactions"),
        F.min("amount").alias("min_amount"),
        at(0.5).alias("p50"),
        at(0.9).alias("p90"),
        at(0.99).alias("p99"),
        F.max("amount").alias("max_amount"),
    )


def gmv_rollup_category_city(gold: DataFrame) -> DataFrame:
    """Successful value by category and city, with category subtotals and a
    grand total (ROLLUP)."""
    return (
        gold.filter(_success())
        .rollup("merchant_category", "merchant_city")
        .agg(
            (F.lit(2) - F.grouping("merchant_category") - F.grouping("merchant_city")).cast("int").alias("level"),
            M.rows().alias("transactions"),
            M.money_sum("amount").alias("gmv"),
        )
        .select("merchant_category", "merchant_city", "level", "transactions", "gmv")
    )


METHOD_COLUMNS = {
    "upi": "UPI",
    "credit_card": "Credit Card",
    "debit_card": "Debit Card",
    "e_wallet": "E-Wallet",
    "net_banking": "Net Banking",
    "other_method": R.OTHER_METHOD,
}


def method_share_by_month(gold: DataFrame) -> DataFrame:
    """Monthly counts per payment method, pivoted to one row per month."""
    counts = [M.count_where(F.col("payment_method") == label).alias(name) for name, label in METHOD_COLUMNS.items()]
    per = (
        gold.filter(F.col("transaction_date").isNotNull())
        .groupBy(F.trunc("transaction_date", "month").alias("month_start"))
        .agg(*counts, M.rows().alias("total"))
    )
    return per.withColumn("upi_share_pct", M.pct(F.col("upi"), F.col("total"))).orderBy("month_start")


# Reference SQL (DuckDB dialect) over the raw tables.
_G = f"WITH {GOLD_SQL_CTES}"

AMOUNT_BUCKET_DISTRIBUTION_SQL = f"""{_G}
SELECT amount_bucket, transactions, gmv,
       CAST(transactions AS DOUBLE) / sum(transactions) OVER () * 100 AS share_pct, avg_amount
FROM (SELECT amount_bucket, count(*) AS transactions, {Q.GMV} AS gmv, {Q.mean()} AS avg_amount
      FROM gold GROUP BY 1)"""

HOURLY_PROFILE_SQL = f"""{_G}
SELECT transaction_hour, count(*) AS transactions,
       {Q.pct(Q.count_where(Q.SUCCESS), 'count(*)')} AS success_rate,
       {Q.pct(Q.count_where(Q.FAILED), 'count(*)')} AS failure_rate, {Q.GMV} AS gmv
FROM gold GROUP BY 1"""

WEEKDAY_HOUR_HEATMAP_SQL = f"""{_G}
SELECT transaction_day_name, CAST(isodow(transaction_date) AS INTEGER) AS day_of_week, transaction_hour,
       count(*) AS transactions, {Q.pct(Q.count_where(Q.SUCCESS), 'count(*)')} AS success_rate
FROM gold WHERE transaction_timestamp IS NOT NULL GROUP BY 1, 2, 3"""

CURRENCY_MIX_SQL = f"""{_G}
SELECT transaction_currency, transactions, gmv, avg_amount,
       gmv / NULLIF(sum(gmv) OVER (), 0) * 100 AS share_of_gmv_pct
FROM (SELECT transaction_currency, count(*) AS transactions, {Q.GMV} AS gmv, {Q.mean()} AS avg_amount
      FROM gold GROUP BY 1)"""

CITY_PERFORMANCE_SQL = f"""{_G}
SELECT customer_city, count(*) AS transactions, count(DISTINCT customer_id) AS unique_customers,
       {Q.GMV} AS gmv, {Q.pct(Q.count_where(Q.SUCCESS), 'count(*)')} AS success_rate
FROM gold GROUP BY 1"""

DEVICE_PERFORMANCE_SQL = f"""{_G}
SELECT device_type, count(*) AS transactions,
       {Q.pct(Q.count_where(Q.SUCCESS), 'count(*)')} AS success_rate,
       {Q.pct(Q.count_where(Q.FAILED), 'count(*)')} AS failure_rate, {Q.mean()} AS avg_amount
FROM gold GROUP BY 1"""

MERCHANT_TIER_SUMMARY_SQL = f"""{_G}
SELECT merchant_tier, count(DISTINCT merchant_id) AS merchants, count(*) AS transactions,
       {Q.GMV} AS gmv, {Q.pct(Q.count_where(Q.SUCCESS), 'count(*)')} AS success_rate
FROM gold GROUP BY 1"""

AMOUNT_PERCENTILES_BY_METHOD_SQL = f"""{_G}
SELECT payment_method, count(amount) AS transactions, min(amount) AS min_amount,
       quantile_disc(amount, 0.5) AS p50, quantile_disc(amount, 0.9) AS p90,
       quantile_disc(amount, 0.99) AS p99, max(amount) AS max_amount
FROM gold GROUP BY 1"""

GMV_ROLLUP_CATEGORY_CITY_SQL = f"""{_G}
SELECT merchant_category, merchant_city,
       CAST(2 - grouping(merchant_category) - grouping(merchant_city) AS INTEGER) AS level,
       count(*) AS transactions, {Q.money('amount')} AS gmv
FROM gold WHERE {Q.SUCCESS} GROUP BY ROLLUP (merchant_category, merchant_city)"""

METHOD_SHARE_BY_MONTH_SQL = f"""{_G}
SELECT month_start, {', '.join(METHOD_COLUMNS)}, total, CAST(upi AS DOUBLE) / total * 100 AS upi_share_pct
FROM (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
             {', '.join(f"count(*) FILTER (WHERE payment_method = {Q.quote(v)}) AS {k}" for k, v in METHOD_COLUMNS.items())},
             count(*) AS total
      FROM gold WHERE transaction_date IS NOT NULL GROUP BY 1)"""

TOP_MERCHANTS_PER_CATEGORY_SQL = f"""WITH merchants AS ({MERCHANTS_MART_SQL})
SELECT merchant_category, CAST(rank AS INTEGER) AS rank, merchant_id, merchant_name, gmv, transactions FROM (
  SELECT merchant_category, row_number() OVER (
           PARTITION BY merchant_category
           ORDER BY total_gross_merchandise_value DESC, merchant_id, merchant_name, merchant_city, merchant_tier) AS rank,
         merchant_id, merchant_name, total_gross_merchandise_value AS gmv, total_transactions AS transactions
  FROM merchants) WHERE rank <= 10"""


def method_device_failure_matrix(gold: DataFrame) -> DataFrame:
    """Failure rate for every (payment method, device) pair present, beside the
    method's overall rate: where a method fails on one channel only."""
    rows = M.rows()
    per = gold.groupBy("payment_method", "device_type").agg(
        rows.alias("transactions"), M.pct(M.count_where(_failed()), rows).alias("failure_rate")
    )
    method = gold.groupBy("payment_method").agg(
        M.pct(M.count_where(_failed()), M.rows()).alias("method_failure_rate")
    )
    # One row per method on the right side: a handful of labels.
    return per.join(method, "payment_method").withColumn(
        "excess_failure_pts", F.col("failure_rate") - F.col("method_failure_rate")
    )


def merchant_concentration(gold: DataFrame, tops: tuple[int, ...] = (1, 10, 100)) -> DataFrame:
    """How concentrated successful value is across merchants: merchant count,
    the Herfindahl-Hirschman index of value shares (0..10000), and the share
    of value held by the largest 1, 10 and 100 merchants.

    The index is a plain aggregate over all merchants; the largest merchants
    come from a top-k, which keeps the top rows of each task before merging,
    so no task sorts every merchant.
    """
    per = gold.filter(_success()).groupBy("merchant_id").agg(M.money_sum("amount").alias("gmv"))
    total = per.select(F.sum("gmv")).scalar()
    largest = per.orderBy(F.desc("gmv"), F.asc("merchant_id")).limit(max(tops))
    # At most max(tops) rows, so one window over them is small.
    ranked = largest.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("gmv"), F.asc("merchant_id"))))
    shares = [
        (ranked.select(F.sum(F.when(F.col("rank") <= k, F.col("gmv"))) / total * 100).scalar()).alias(f"top{k}_share_pct")
        for k in tops
    ]
    overall = per.agg(F.count(F.lit(1)).alias("merchants"), (F.sum((F.col("gmv") / total) ** 2) * 10000).alias("hhi"))
    return overall.select("merchants", "hhi", *shares)


METHOD_DEVICE_FAILURE_MATRIX_SQL = f"""{_G},
per AS (SELECT payment_method, device_type, count(*) AS transactions,
               {Q.pct(Q.count_where(Q.FAILED), 'count(*)')} AS failure_rate FROM gold GROUP BY 1, 2),
m AS (SELECT payment_method, {Q.pct(Q.count_where(Q.FAILED), 'count(*)')} AS method_failure_rate FROM gold GROUP BY 1)
SELECT per.payment_method, device_type, transactions, failure_rate, method_failure_rate,
       failure_rate - method_failure_rate AS excess_failure_pts
FROM per JOIN m USING (payment_method)"""

MERCHANT_CONCENTRATION_SQL = f"""{_G},
per AS (SELECT merchant_id, {Q.money('amount')} AS gmv FROM gold WHERE {Q.SUCCESS} GROUP BY 1),
t AS (SELECT sum(gmv) AS total FROM per),
r AS (SELECT gmv, row_number() OVER (ORDER BY gmv DESC, merchant_id) AS rank FROM per)
SELECT (SELECT count(*) FROM per) AS merchants,
       (SELECT sum((gmv / total) * (gmv / total)) * 10000 FROM per, t) AS hhi,
       (SELECT sum(gmv) FILTER (WHERE rank <= 1) / (SELECT total FROM t) * 100 FROM r) AS top1_share_pct,
       (SELECT sum(gmv) FILTER (WHERE rank <= 10) / (SELECT total FROM t) * 100 FROM r) AS top10_share_pct,
       (SELECT sum(gmv) FILTER (WHERE rank <= 100) / (SELECT total FROM t) * 100 FROM r) AS top100_share_pct"""
