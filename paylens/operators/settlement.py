"""Compare what merchants were paid out with what their customers paid, and keep their balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions import measures as M
from paylens.functions import rules as R
from paylens.functions import sql_text as Q
from paylens.operators.enrich import GOLD_SQL_CTES


def settlement_reconciliation(gold: DataFrame, settlements: DataFrame) -> DataFrame:
    """Per merchant and payment day: payments, paid and settled amount, their
    difference to the cent, and whether the day is matched, short, over,
    unsettled (no payout) or unexpected (a payout without payments).

    Payments and payouts are stacked and added up together: rows of a busy
    merchant combine before the one shuffle, and no join is needed."""
    paid = gold.where(M.status_is(R.SUCCESS) & F.col("transaction_date").isNotNull()).select(
        "merchant_id", F.col("transaction_date").alias("payment_date"), F.col("amount").alias("paid"), F.lit(0.0).alias("settled"),
        F.lit(1).alias("payment"), F.lit(0).alias("payout"),
    )
    settled = settlements.where("merchant_id is not null").select(
        "merchant_id", "payment_date", F.lit(0.0).alias("paid"),
        F.nanvl(F.coalesce("settled_amount", F.lit(0.0)), F.lit(0.0)).alias("settled"), F.lit(0).alias("payment"), F.lit(1).alias("payout"),
    )
    sums = paid.unionByName(settled).groupBy("merchant_id", "payment_date").agg(
        F.sum("payment").alias("payments"), F.sum(F.col("paid").cast(M.MONEY)).alias("paid"),
        F.sum(F.col("settled").cast(M.MONEY)).alias("settled"), F.sum("payout").alias("payouts"),
    )
    difference = F.round(F.col("settled") - F.col("paid"), 2)
    status = (
        F.when(F.col("payouts") == 0, "unsettled").when(F.col("payments") == 0, "unexpected")
        .when(difference == 0, "matched").when(difference < 0, "short").otherwise("over")
    )
    return sums.select(
        "merchant_id", "payment_date", "payments", F.col("paid").cast("double").alias("paid_amount"),
        F.col("settled").cast("double").alias("settled_amount"), difference.cast("double").alias("difference"), status.alias("status"),
    )


# Reference SQL (DuckDB dialect): both sides added up, then joined.
SETTLEMENT_RECONCILIATION_SQL = f"""WITH {GOLD_SQL_CTES},
paid AS (
  SELECT merchant_id, transaction_date AS payment_date, count(*) AS payments, sum(CAST(amount AS DECIMAL(30, 6))) AS amount
  FROM gold WHERE transaction_status = {Q.quote(R.SUCCESS)} AND transaction_date IS NOT NULL GROUP BY 1, 2
),
settled AS (
  SELECT merchant_id, payment_date,
         sum(CASE WHEN settled_amount IS NULL OR isnan(settled_amount) THEN 0 ELSE CAST(settled_amount AS DECIMAL(30, 6)) END) AS amount
  FROM settlements WHERE merchant_id IS NOT NULL GROUP BY 1, 2
),
sides AS (
  SELECT merchant_id, payment_date, p.payments, p.amount AS paid, s.amount AS settled,
         round(coalesce(s.amount, 0) - coalesce(p.amount, 0), 2) AS difference
  FROM paid p FULL JOIN settled s USING (merchant_id, payment_date)
)
SELECT merchant_id, payment_date, coalesce(payments, 0) AS payments, CAST(coalesce(paid, 0) AS DOUBLE) AS paid_amount,
       CAST(coalesce(settled, 0) AS DOUBLE) AS settled_amount, CAST(difference AS DOUBLE) AS difference,
       CASE WHEN settled IS NULL THEN 'unsettled' WHEN paid IS NULL THEN 'unexpected' WHEN difference = 0 THEN 'matched'
            WHEN difference < 0 THEN 'short' ELSE 'over' END AS status
FROM sides"""


def merchant_balance_ledger(gold: DataFrame, settlements: DataFrame) -> DataFrame:
    """What each merchant is owed at the end of every month from its first to its
    last entry: sales less refunds and payouts, carried forward.

    Entries add up per merchant and month before the shuffle, so a window holds
    one row a month, however busy the merchant. Months without entries are filled in after it."""
    zero = F.lit(0).cast(M.MONEY)

    def amount_of(status: str):
        return F.when(M.status_is(status), F.col("amount").cast(M.MONEY)).otherwise(zero)

    sold = gold.where((M.status_is(R.SUCCESS) | M.status_is(R.REFUNDED)) & F.col("transaction_date").isNotNull()).select(
        "merchant_id", F.trunc("transaction_date", "month").alias("month_start"),
        amount_of(R.SUCCESS).alias("sales"), amount_of(R.REFUNDED).alias("refunds"), zero.alias("payouts"),
    )
    finite = F.abs("settled_amount") < float("inf")
    paid_out = settlements.where("merchant_id is not null and settled_on is not null").select(
        "merchant_id", F.trunc("settled_on", "month").alias("month_start"), zero.alias("sales"), zero.alias("refunds"),
        F.when(finite, F.col("settled_amount").cast(M.MONEY)).otherwise(zero).alias("payouts"),
    )
    months = sold.unionByName(paid_out).groupBy("merchant_id", "month_start").agg(
        *(F.sum(c).cast(M.MONEY).alias(c) for c in ("sales", "refunds", "payouts"))
    )
    by_month = Window.partitionBy("merchant_id").orderBy("month_start")
    change = F.col("sales") - F.col("refunds") - F.col("payouts")
    carried = months.withColumns({
        "closing": F.sum(change).over(by_month.rowsBetween(Window.unboundedPreceding, 0)),
        "until": F.coalesce(F.add_months(F.lead("month_start").over(by_month), -1), F.col("month_start")),
        "change": change,
    })
    every = carried.withColumn("month", F.explode(F.expr("sequence(month_start, until, interval 1 month)")))
    own = F.col("month") == F.col("month_start")

    def money(column):
        return F.round(column, 2).cast("double")

    return every.select(
        "merchant_id", F.col("month").alias("month_start"),
        money(F.when(own, F.col("closing") - F.col("change")).otherwise(F.col("closing"))).alias("opening_balance"),
        *(F.when(own, F.col(c)).otherwise(zero).cast("double").alias(c) for c in ("sales", "refunds", "payouts")),
        money(F.col("closing")).alias("closing_balance"),
    )


# Reference SQL (DuckDB dialect): a calendar of months for each merchant, summed up.
MERCHANT_BALANCE_LEDGER_SQL = f"""WITH {GOLD_SQL_CTES},
entries AS (
  SELECT merchant_id, CAST(date_trunc('month', transaction_date) AS DATE) AS m, transaction_status AS kind, CAST(amount AS DECIMAL(30, 6)) AS amount
  FROM gold WHERE transaction_status IN ({Q.quote(R.SUCCESS)}, {Q.quote(R.REFUNDED)}) AND transaction_date IS NOT NULL
  UNION ALL
  SELECT merchant_id, CAST(date_trunc('month', settled_on) AS DATE), 'payout',
         CASE WHEN isfinite(settled_amount) THEN CAST(settled_amount AS DECIMAL(30, 6)) ELSE 0 END
  FROM settlements WHERE merchant_id IS NOT NULL
),
calendar AS (
  SELECT merchant_id, CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM entries GROUP BY merchant_id
),
months AS (
  SELECT c.merchant_id, c.m, coalesce(sum(amount) FILTER (kind = {Q.quote(R.SUCCESS)}), 0) AS sales,
         coalesce(sum(amount) FILTER (kind = {Q.quote(R.REFUNDED)}), 0) AS refunds, coalesce(sum(amount) FILTER (kind = 'payout'), 0) AS payouts
  FROM calendar c LEFT JOIN entries e ON e.merchant_id = c.merchant_id AND e.m = c.m GROUP BY 1, 2
),
balances AS (SELECT *, sum(sales - refunds - payouts) OVER (PARTITION BY merchant_id ORDER BY m) AS closing FROM months)
SELECT merchant_id, m AS month_start, CAST(round(closing - (sales - refunds - payouts), 2) AS DOUBLE) AS opening_balance,
       CAST(sales AS DOUBLE) AS sales, CAST(refunds AS DOUBLE) AS refunds, CAST(payouts AS DOUBLE) AS payouts,
       CAST(round(closing, 2) AS DOUBLE) AS closing_balance
FROM balances"""
