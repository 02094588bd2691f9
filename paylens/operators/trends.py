"""Calendar trends over the gold fact: merchant churn, rolling seven-day
value and month-over-month growth.

Each first reduces the fact to one row per (merchant, month), per day or per
month, so the ordered windows that follow run over calendar-sized inputs.
Calendar spines (every day or month between the first and the last) come from
``sequence`` over the one-row date range, not from a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions import measures as M
from paylens.functions import rules as R
from paylens.functions import sql_text as Q
from paylens.operators.enrich import GOLD_SQL_CTES


def _success():
    return M.status_is(R.SUCCESS)


def _spine(df: DataFrame, column: str, step: str, name: str) -> DataFrame:
    """Every date from the smallest to the largest value of ``column``."""
    return df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL 1 {step}"))).alias(name)
    )


def merchant_churn_monthly(gold: DataFrame) -> DataFrame:
    """Per calendar month: active merchants, merchants active the month
    before but not this one, and merchants active for the first time."""
    active = (
        gold.filter(_success() & F.col("transaction_date").isNotNull() & (F.col("merchant_id") != R.UNKNOWN_MERCHANT))
        .select("merchant_id", F.trunc("transaction_date", "month").alias("month_start"))
        .distinct()
    )
    # One row per (merchant, active month): at most the months of history.
    w = Window.partitionBy("merchant_id").orderBy("month_start")
    marked = active.select(
        "month_start",
        (F.row_number().over(w) == 1).alias("is_new"),
        F.lead("month_start").over(w).alias("next_active"),
    )
    counts = marked.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("active_merchants"), M.count_where(F.col("is_new")).alias("new_merchants")
    )
    # A merchant active in month m and not in m + 1 churns in m + 1.
    churn = (
        marked.filter(F.col("next_active").isNull() | (F.col("next_active") != F.add_months("month_start", 1)))
        .groupBy(F.add_months("month_start", 1).alias("month_start"))
        .agg(F.count(F.lit(1)).alias("churned_merchants"))
    )
    spine = _spine(active, "month_start", "MONTH", "month_start")
    return (
        spine.join(counts, "month_start", "left")
        .join(churn, "month_start", "left")
        .select(
            "month_start",
            F.coalesce("active_merchants", F.lit(0)).cast("bigint").alias("active_merchants"),
            F.coalesce("churned_merchants", F.lit(0)).cast("bigint").alias("churned_merchants"),
            F.coalesce("new_merchants", F.lit(0)).cast("bigint").alias("new_merchants"),
        )
        .orderBy("month_start")
    )


def rolling_7day_gmv(gold: DataFrame) -> DataFrame:
    """Daily value and trailing seven-calendar-day value and volume, with days
    without payments included."""
    daily = gold.filter(F.col("transaction_date").isNotNull()).groupBy("transaction_date").agg(
        M.money_sum("amount", _success()).alias("daily_gmv"),
        M.rows().alias("transactions"),
        F.sum(F.when(_success(), F.col("amount").cast(M.MONEY))).alias("gmv_exact"),
    )
    spine = _spine(daily, "transaction_date", "DAY", "transaction_date")
    full = spine.join(daily, "transaction_date", "left")
    # One row per calendar day, so the trailing window covers a small input.
    week = Window.orderBy("transaction_date").rowsBetween(-6, 0)
    return full.select(
        "transaction_date",
        F.coalesce("daily_gmv", F.lit(0.0)).alias("daily_gmv"),
        F.coalesce(F.sum("gmv_exact").over(week), F.lit(0).cast(M.MONEY)).cast("double").alias("gmv_7d"),
        F.coalesce(F.sum("transactions").over(week), F.lit(0)).cast("bigint").alias("transactions_7d"),
    ).orderBy("transaction_date")


def month_over_month_growth(gold: DataFrame) -> DataFrame:
    """Monthly volume and value with growth against the previous calendar month."""
    monthly = (
        gold.filter(F.col("transaction_date").isNotNull())
        .groupBy(F.trunc("transaction_date", "month").alias("month_start"))
        .agg(M.rows().alias("transactions"), M.gmv().alias("gmv"))
    )
    w = Window.orderBy("month_start")
    prev_month = F.lag("month_start").over(w)
    adjacent = prev_month == F.add_months("month_start", -1)
    prev_gmv = F.when(adjacent, F.lag("gmv").over(w))
    prev_tx = F.when(adjacent, F.lag("transactions").over(w))

    def growth(cur: str, prev):
        return F.when(prev != 0, F.lit(100) * (F.col(cur) - prev) / prev)

    return monthly.select(
        "month_start", "transactions", "gmv",
        growth("gmv", prev_gmv).alias("gmv_growth_pct"),
        growth("transactions", prev_tx).alias("transactions_growth_pct"),
    ).orderBy("month_start")


# Reference SQL (DuckDB dialect).
_G = f"WITH {GOLD_SQL_CTES}"

MERCHANT_CHURN_MONTHLY_SQL = f"""{_G},
a AS (SELECT DISTINCT merchant_id, CAST(date_trunc('month', transaction_date) AS DATE) AS m FROM gold
      WHERE {Q.SUCCESS} AND transaction_date IS NOT NULL AND merchant_id <> 'Unknown Merchant'),
spine AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM a)
SELECT s.m AS month_start,
       (SELECT count(*) FROM a WHERE a.m = s.m) AS active_merchants,
       (SELECT count(*) FROM a p WHERE p.m = CAST(s.m - INTERVAL 1 MONTH AS DATE)
          AND NOT EXISTS (SELECT 1 FROM a c WHERE c.merchant_id = p.merchant_id AND c.m = s.m)) AS churned_merchants,
       (SELECT count(*) FROM a n WHERE n.m = s.m
          AND NOT EXISTS (SELECT 1 FROM a e WHERE e.merchant_id = n.merchant_id AND e.m < s.m)) AS new_merchants
FROM spine s ORDER BY 1"""

ROLLING_7DAY_GMV_SQL = f"""{_G},
d AS (SELECT transaction_date, sum(CASE WHEN {Q.SUCCESS} THEN CAST(amount AS DECIMAL(38,10)) END) AS g,
             count(*) AS n FROM gold WHERE transaction_date IS NOT NULL GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY)) AS DATE)
            AS transaction_date FROM d)
SELECT s.transaction_date, CAST(coalesce(d.g, 0) AS DOUBLE) AS daily_gmv,
       CAST(coalesce(sum(d.g) OVER w, 0) AS DOUBLE) AS gmv_7d,
       CAST(coalesce(sum(d.n) OVER w, 0) AS BIGINT) AS transactions_7d
FROM spine s LEFT JOIN d USING (transaction_date)
WINDOW w AS (ORDER BY s.transaction_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
ORDER BY 1"""

MONTH_OVER_MONTH_GROWTH_SQL = f"""{_G},
m AS (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, count(*) AS transactions,
             {Q.GMV} AS gmv FROM gold WHERE transaction_date IS NOT NULL GROUP BY 1)
SELECT c.month_start, c.transactions, c.gmv,
       CASE WHEN p.gmv <> 0 THEN 100 * (c.gmv - p.gmv) / p.gmv END AS gmv_growth_pct,
       CASE WHEN p.transactions <> 0 THEN 100 * (c.transactions - p.transactions) / p.transactions END
         AS transactions_growth_pct
FROM m c LEFT JOIN m p ON p.month_start = CAST(c.month_start - INTERVAL 1 MONTH AS DATE)
ORDER BY 1"""
