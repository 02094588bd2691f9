"""Customer analytics over the gold fact: RFM scores, cohort retention,
gaps between payments, loyalty per merchant, multi-currency customers and
top spenders per city.

Per-customer work is split so that a hot customer never lands whole in one
task: aggregations combine on the map side, and ordered work is cut into
(customer, day) pieces whose results are stitched per customer afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions import measures as M
from paylens.functions import rules as R
from paylens.functions import sql_text as Q
from paylens.operators.enrich import GOLD_SQL_CTES
from paylens.operators.ranking import global_position

MICROS_PER_HOUR = 3_600_000_000.0


def _success():
    return M.status_is(R.SUCCESS)


def customer_rfm(gold: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintile scores from successful payments.

    Scores come from each customer's position in three global orders; the
    positions are computed range by range (see ``global_position``), never by
    sorting every customer in one task.
    """
    paid = gold.filter(_success() & F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    per = paid.groupBy("customer_id").agg(
        F.max("transaction_date").alias("last_date"),
        M.rows().alias("frequency"),
        M.money_sum("amount").alias("monetary"),
    )
    # The reference date and the customer count are scalar subqueries,
    # evaluated once and inlined as values.
    as_of = per.select(F.max("last_date")).scalar()
    customers = per.select(F.count(F.lit(1))).scalar()
    base = per.withColumns(
        {"recency_days": F.datediff(as_of, F.col("last_date")).cast("int"), "customers": customers}
    )
    base = global_position(base, [F.desc("recency_days"), F.asc("customer_id")], "r_pos")
    base = global_position(base, [F.asc("frequency"), F.asc("customer_id")], "f_pos")
    base = global_position(base, [F.asc("monetary"), F.asc("customer_id")], "m_pos")

    def score(pos: str):
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(pos) - 1) / F.col("customers"))).cast("int")

    return base.select(
        "customer_id", "recency_days", "frequency", "monetary",
        score("r_pos").alias("r_score"), score("f_pos").alias("f_score"), score("m_pos").alias("m_score"),
    ).withColumn("rfm", F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score"))


def customer_cohort_retention(gold: DataFrame) -> DataFrame:
    """Of the customers first seen in a month, how many are active in each
    later month. Works on distinct (customer, month) pairs, at most one per
    month of history per customer."""
    active = (
        gold.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
        .select("customer_id", F.trunc("transaction_date", "month").alias("month"))
        .distinct()
    )
    with_cohort = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    per = with_cohort.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = per.filter(F.col("month") == F.col("cohort_month")).select(
        "cohort_month", F.col("active_customers").alias("cohort_size")
    )
    # Both sides hold one row per (cohort, month) at most: months of history squared.
    return per.join(sizes, "cohort_month").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("month_offset"),
        "cohort_size",
        "active_customers",
        M.pct(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct"),
    )


def customer_transaction_gaps(gold: DataFrame) -> DataFrame:
    """Count, average and longest gap between a customer's consecutive payments.

    Gaps inside a (customer, day) piece come from a window over that piece;
    gaps between pieces from a window over per-piece first/last times, which
    hold one row per active day. The average needs only first, last and count.
    """
    ts = gold.filter(F.col("customer_id").isNotNull() & F.col("transaction_timestamp").isNotNull()).select(
        "customer_id", F.unix_micros("transaction_timestamp").alias("t"), F.to_date("transaction_timestamp").alias("day")
    )
    piece = Window.partitionBy("customer_id", "day").orderBy("t")
    inside = ts.withColumn("gap", F.col("t") - F.lag("t").over(piece))
    days = inside.groupBy("customer_id", "day").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.count(F.lit(1)).alias("n"),
        F.max("gap").alias("inner_gap"),
    )
    by_day = Window.partitionBy("customer_id").orderBy("day")
    stitched = days.withColumn("cross_gap", F.col("first_t") - F.lag("last_t").over(by_day))
    per = stitched.groupBy("customer_id").agg(
        F.sum("n").alias("n"),
        F.min("first_t").alias("first_t"),
        F.max("last_t").alias("last_t"),
        F.greatest(F.max("inner_gap"), F.max("cross_gap")).alias("max_gap"),
    ).filter(F.col("n") >= 2)
    gaps = F.col("n") - 1
    return per.select(
        "customer_id",
        gaps.cast("bigint").alias("gaps"),
        ((F.col("last_t") - F.col("first_t")) / F.lit(MICROS_PER_HOUR) / gaps).alias("avg_gap_hours"),
        (F.col("max_gap") / F.lit(MICROS_PER_HOUR)).alias("max_gap_hours"),
        F.timestamp_micros("first_t").alias("first_seen"),
        F.timestamp_micros("last_t").alias("last_seen"),
    )


def repeat_customer_rate_by_merchant(gold: DataFrame) -> DataFrame:
    """Per merchant: customers, customers with two or more payments, and the rate."""
    pairs = gold.filter(F.col("customer_id").isNotNull()).groupBy("merchant_id", "customer_id").agg(
        M.rows().alias("c")
    )
    per = pairs.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("customers"), M.count_where(F.col("c") >= 2).alias("repeat_customers")
    )
    return per.withColumn("repeat_rate_pct", M.pct(F.col("repeat_customers"), F.col("customers")))


def cross_currency_customers(gold: DataFrame) -> DataFrame:
    """Customers who paid in two or more standardized currencies."""
    pairs = (
        gold.filter(F.col("customer_id").isNotNull() & F.col("transaction_currency").isNotNull())
        .groupBy("customer_id", "transaction_currency")
        .agg(M.rows().alias("c"))
    )
    per = pairs.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("currencies"),
        F.sort_array(F.collect_list("transaction_currency")).alias("currency_list"),
        F.sum("c").alias("transactions"),
    )
    return per.filter(F.col("currencies") >= 2).select(
        "customer_id", "currencies", "currency_list", F.col("transactions").cast("bigint")
    )


def customer_city_spend_rank(gold: DataFrame, top: int = 5) -> DataFrame:
    """The biggest-spending customers in each customer city (successful payments).
    The small rank limit is applied on the map side before the shuffle."""
    spend = (
        gold.filter(_success() & F.col("customer_id").isNotNull())
        .groupBy("customer_city", "customer_id")
        .agg(M.money_sum("amount").alias("spend"), M.rows().alias("transactions"))
    )
    w = Window.partitionBy("customer_city").orderBy(F.desc("spend"), F.asc("customer_id"))
    return (
        spend.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("customer_city", F.col("rank").cast("int"), "customer_id", "spend", "transactions")
    )


# Reference SQL (DuckDB dialect).
_G = f"WITH {GOLD_SQL_CTES}"

CUSTOMER_RFM_SQL = f"""{_G},
per AS (
  SELECT customer_id, max(transaction_date) AS last_date, count(*) AS frequency, {Q.money('amount')} AS monetary
  FROM gold WHERE {Q.SUCCESS} AND customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1),
base AS (
  SELECT *, CAST(date_diff('day', last_date, max(last_date) OVER ()) AS INTEGER) AS recency_days,
         count(*) OVER () AS n FROM per),
pos AS (
  SELECT *, row_number() OVER (ORDER BY recency_days DESC, customer_id) AS rp,
            row_number() OVER (ORDER BY frequency, customer_id) AS fp,
            row_number() OVER (ORDER BY monetary, customer_id) AS mp FROM base)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rp - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (fp - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (mp - 1) / n) AS INTEGER) AS m_score,
       CAST(100 * (1 + floor(5 * (rp - 1) / n)) + 10 * (1 + floor(5 * (fp - 1) / n)) + (1 + floor(5 * (mp - 1) / n)) AS INTEGER) AS rfm
FROM pos"""

CUSTOMER_COHORT_RETENTION_SQL = f"""{_G},
act AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month
        FROM gold WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
coh AS (SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM act),
per AS (SELECT cohort_month, month, count(*) AS active_customers FROM coh GROUP BY 1, 2)
SELECT p.cohort_month, CAST(date_diff('month', p.cohort_month, p.month) AS INTEGER) AS month_offset,
       s.active_customers AS cohort_size, p.active_customers,
       CAST(p.active_customers AS DOUBLE) / s.active_customers * 100 AS retention_pct
FROM per p JOIN per s ON s.cohort_month = p.cohort_month AND s.month = s.cohort_month"""

CUSTOMER_TRANSACTION_GAPS_SQL = f"""{_G},
t AS (SELECT customer_id, epoch_us(transaction_timestamp) AS t FROM gold
      WHERE customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL),
g AS (SELECT customer_id, t, t - lag(t) OVER (PARTITION BY customer_id ORDER BY t) AS gap FROM t)
SELECT customer_id, count(*) - 1 AS gaps,
       (max(t) - min(t)) / {MICROS_PER_HOUR} / (count(*) - 1) AS avg_gap_hours,
       max(gap) / {MICROS_PER_HOUR} AS max_gap_hours,
       make_timestamp(min(t)) AS first_seen, make_timestamp(max(t)) AS last_seen
FROM g GROUP BY 1 HAVING count(*) >= 2"""

REPEAT_CUSTOMER_RATE_BY_MERCHANT_SQL = f"""{_G}
SELECT merchant_id, count(*) AS customers, count(*) FILTER (WHERE c >= 2) AS repeat_customers,
       CAST(count(*) FILTER (WHERE c >= 2) AS DOUBLE) / count(*) * 100 AS repeat_rate_pct
FROM (SELECT merchant_id, customer_id, count(*) AS c FROM gold WHERE customer_id IS NOT NULL GROUP BY 1, 2)
GROUP BY 1"""

CROSS_CURRENCY_CUSTOMERS_SQL = f"""{_G}
SELECT customer_id, count(DISTINCT transaction_currency) AS currencies,
       list_sort(list(DISTINCT transaction_currency)) AS currency_list, count(*) AS transactions
FROM gold WHERE customer_id IS NOT NULL AND transaction_currency IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT transaction_currency) >= 2"""

CUSTOMER_CITY_SPEND_RANK_SQL = f"""{_G}
SELECT customer_city, CAST(rank AS INTEGER) AS rank, customer_id, spend, transactions FROM (
  SELECT customer_city, customer_id, spend, transactions,
         row_number() OVER (PARTITION BY customer_city ORDER BY spend DESC, customer_id) AS rank
  FROM (SELECT customer_city, customer_id, {Q.money('amount')} AS spend, count(*) AS transactions
        FROM gold WHERE {Q.SUCCESS} AND customer_id IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 5"""
