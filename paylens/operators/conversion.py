"""Gross merchandise value in one currency, by the rate known on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions import measures as M
from paylens.functions import rules as R
from paylens.functions import sql_text as Q
from paylens.operators.enrich import GOLD_SQL_CTES

HOME_CURRENCY = "INR"


def daily_rates(rates: DataFrame) -> DataFrame:
    """One rate per currency and day: the one published last, of equal times that
    with the largest id. Missing, infinite and non-positive rates don't count."""
    rate = F.col("inr_per_unit")
    valid = rate.isNotNull() & ~F.isnan(rate) & (rate > 0) & (rate < float("inf"))
    return (
        rates.where(valid).groupBy(F.col("currency_code").alias("currency"), F.col("rate_date").alias("day"))
        .agg(F.max_by("inr_per_unit", F.struct("published_at", "rate_id")).alias("rate"))
    )


def rates_as_of(days: DataFrame, rates: DataFrame) -> DataFrame:
    """``days`` (with ``currency`` and ``day``) with the latest ``rate`` of that
    day or an earlier one, null if there is none.

    Rates and days are lined up per currency, so each row is read once. Both hold
    a row per currency and day at most: one currency is a calendar, not the feed."""
    lined_up = days.withColumn("rate", F.lit(None).cast("double")).withColumn("asks", F.lit(True)).unionByName(
        rates.withColumn("asks", F.lit(False)), allowMissingColumns=True
    )
    until = Window.partitionBy("currency").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return lined_up.withColumn("rate", F.last("rate", ignorenulls=True).over(until)).where("asks").drop("asks")


def fx_normalized_gmv(gold: DataFrame, rates: DataFrame) -> DataFrame:
    """Per transaction date (a missing date is a row) the successful payments, their
    value in rupees, how many had no rate, and their sum with currencies mixed.

    Payments are added up per day and currency before any rate is looked up."""
    sums = (
        gold.where(M.status_is(R.SUCCESS)).groupBy(F.col("transaction_currency").alias("currency"), F.col("transaction_date").alias("day"))
        .agg(F.count("*").alias("payments"), F.sum(F.col("amount").cast(M.MONEY)).alias("amount"))
    )
    dated = sums.where("day is not null and currency is not null")
    undated = sums.where("day is null or currency is null").withColumn("rate", F.lit(None).cast("double"))
    rated = rates_as_of(dated, daily_rates(rates)).unionByName(undated)
    rate = F.when(F.col("currency") == HOME_CURRENCY, F.lit(1.0)).otherwise(F.col("rate"))
    return (
        rated.withColumn("rate", rate).groupBy(F.col("day").alias("transaction_date")).agg(
            F.sum("payments").alias("payments"),
            M.money_sum(F.col("amount").cast("double") * F.col("rate")).alias("gmv_inr"),
            F.sum(F.when(F.col("rate").isNull(), F.col("payments")).otherwise(0)).alias("unconverted_payments"),
            M.money_sum("amount").alias("mixed_gmv"),
        )
    )


# Reference SQL (DuckDB dialect): each payment looks up its own rate.
FX_NORMALIZED_GMV_SQL = f"""WITH {GOLD_SQL_CTES},
rates AS (
  SELECT currency_code, rate_date, arg_max(inr_per_unit, (published_at, rate_id)) AS rate
  FROM fx_rates WHERE isfinite(inr_per_unit) AND inr_per_unit > 0 GROUP BY ALL
),
rated AS (
  SELECT g.transaction_date, g.amount, CASE WHEN g.transaction_currency = {Q.quote(HOME_CURRENCY)} THEN 1.0 ELSE r.rate END AS rate
  FROM gold g ASOF LEFT JOIN rates r ON g.transaction_currency = r.currency_code AND g.transaction_date >= r.rate_date
  WHERE g.transaction_status = {Q.quote(R.SUCCESS)}
)
SELECT transaction_date, count(*) AS payments, coalesce(sum(amount * rate), 0.0) AS gmv_inr,
       count(*) - count(rate) AS unconverted_payments, sum(amount) AS mixed_gmv
FROM rated GROUP BY 1"""
