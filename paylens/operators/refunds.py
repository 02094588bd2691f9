"""How long successful payments wait for their refund."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions import measures as M
from paylens.functions import rules as R
from paylens.functions import sql_text as Q
from paylens.operators.enrich import GOLD_SQL_CTES

KEYS = ["merchant_id", "payment_method"]
HOUR = 3_600_000_000  # microseconds


def refund_lags(gold: DataFrame, links: DataFrame) -> DataFrame:
    """Per merchant and method of the original payment, each lag in microseconds
    and how many refunds (``pairs``) had it. A refund without a usable lag - a
    time is missing or it came first - counts under a null lag.

    Only linked payments are moved: the links, about one for 30 payments, are joined twice."""
    pairs = links.select("refund_transaction_id", "original_transaction_id").dropna().distinct()
    refunds = gold.where(M.status_is(R.REFUNDED)).select(
        F.col("transaction_id").alias("refund_transaction_id"), F.unix_micros("transaction_timestamp").alias("refunded")
    )
    originals = gold.where(M.status_is(R.SUCCESS)).select(
        F.col("transaction_id").alias("original_transaction_id"), F.unix_micros("transaction_timestamp").alias("paid"), *KEYS
    )
    lag = F.col("refunded") - F.col("paid")
    found = pairs.join(refunds, "refund_transaction_id").join(originals, "original_transaction_id")
    return found.groupBy(*KEYS, F.when(lag >= 0, lag).alias("lag")).agg(F.count("*").alias("pairs"))


def median_lags(lags: DataFrame) -> DataFrame:
    """The median lag of each group: of n lags in order the one at n / 2, rounded up.

    First the hour that holds it is found from counts per hour, then its place
    within that hour. So no task sorts all lags of one busy merchant."""
    timed = lags.where("lag is not null").withColumn("hour", F.floor(F.col("lag") / HOUR))
    in_order = Window.partitionBy(*KEYS)
    hours = (
        timed.groupBy(*KEYS, "hour").agg(F.sum("pairs").alias("pairs"))
        .withColumn("until", F.sum("pairs").over(in_order.orderBy("hour")))
        .withColumn("middle", F.ceil(F.sum("pairs").over(in_order) / 2))
        .where("until >= middle and until - pairs < middle")
        .select(*KEYS, "hour", (F.col("middle") - F.col("until") + F.col("pairs")).alias("nth"))
    )
    within = timed.join(hours, [*KEYS, "hour"]).withColumn("until", F.sum("pairs").over(in_order.orderBy("lag")))
    return within.where("until >= nth").groupBy(*KEYS).agg(F.min("lag").alias("median"))


def refund_lag_report(gold: DataFrame, links: DataFrame) -> DataFrame:
    """Refunds per merchant and payment method, and their average, median and longest lag in hours."""
    lags = refund_lags(gold, links)
    timed = F.sum(F.when(F.col("lag").isNotNull(), F.col("pairs")).otherwise(0))
    total = F.sum(F.col("lag").cast("decimal(38,0)") * F.col("pairs")).cast("double")
    groups = lags.groupBy(*KEYS).agg(
        F.sum("pairs").alias("refunds"), timed.alias("timed_refunds"),
        F.try_divide(total, timed * F.lit(float(HOUR))).alias("avg_lag_hours"), (F.max("lag") / HOUR).alias("max_lag_hours"),
    )
    return groups.join(median_lags(lags), KEYS, "left").select(
        *KEYS, "refunds", "timed_refunds", "avg_lag_hours", (F.col("median") / HOUR).alias("median_lag_hours"), "max_lag_hours"
    )


# Reference SQL (DuckDB dialect): the median by position among all lags.
REFUND_LAG_REPORT_SQL = f"""WITH {GOLD_SQL_CTES},
pairs AS (SELECT DISTINCT refund_transaction_id, original_transaction_id FROM refund_links),
lags AS (
  SELECT o.merchant_id, o.payment_method,
         CASE WHEN r.transaction_timestamp >= o.transaction_timestamp
              THEN date_diff('microsecond', o.transaction_timestamp, r.transaction_timestamp) / 3.6e9 END AS lag
  FROM pairs p JOIN gold r ON r.transaction_id = p.refund_transaction_id AND r.transaction_status = {Q.quote(R.REFUNDED)}
       JOIN gold o ON o.transaction_id = p.original_transaction_id AND o.transaction_status = {Q.quote(R.SUCCESS)}
)
SELECT merchant_id, payment_method, count(*) AS refunds, count(lag) AS timed_refunds, avg(lag) AS avg_lag_hours,
       list_sort(list(lag) FILTER (lag IS NOT NULL))[CAST(ceil(count(lag) / 2) AS INTEGER)] AS median_lag_hours,
       max(lag) AS max_lag_hours
FROM lags GROUP BY 1, 2"""
