"""Payment-risk rules over the gold fact: retried failures, velocity bursts,
amount outliers and days with failure-rate spikes.

Time-bounded rules are evaluated inside time buckets as long as the rule's
horizon, with each row also copied into the neighbouring bucket it can reach.
Candidates are then limited to rows minutes apart, so a customer or merchant
holding a large share of all rows is spread over many (key, bucket) tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions import measures as M
from paylens.functions import rules as R
from paylens.functions import sql_text as Q
from paylens.operators.enrich import GOLD_SQL_CTES

MICROS = 1_000_000
RETRY_WINDOW_SECONDS = 600
VELOCITY_WINDOW_SECONDS = 3600
VELOCITY_MIN_BURST = 5
OUTLIER_MIN_ROWS = 5
OUTLIER_SIGMAS = 3
ANOMALY_LOOKBACK_DAYS = 28
ANOMALY_MIN_DAYS = 14
ANOMALY_SIGMAS = 3


def payment_retry_sequences(gold: DataFrame, window_seconds: int = RETRY_WINDOW_SECONDS) -> DataFrame:
    """Failed payments retried successfully by the same customer at the same
    merchant for the same amount within ``window_seconds``; the earliest
    success (then the smallest id) answers each failure.

    Failures are bucketed by ``window_seconds`` and copied into the next
    bucket, successes are bucketed once, and the equi-join on (customer,
    merchant, amount, bucket) only pairs rows at most two buckets apart.
    """
    span = window_seconds * MICROS
    base = gold.filter(F.col("customer_id").isNotNull() & F.col("transaction_timestamp").isNotNull()).select(
        "transaction_id", "customer_id", "merchant_id", "amount", "transaction_status",
        F.unix_micros("transaction_timestamp").alias("t"),
    )
    bucket = F.floor(F.col("t") / F.lit(span))
    failed = base.filter(F.col("transaction_status") == R.FAILED).select(
        F.col("transaction_id").alias("failed_id"), "customer_id", "merchant_id", "amount",
        F.col("t").alias("failed_t"),
        F.explode(F.array(bucket, bucket + 1)).alias("bucket"),
    )
    succeeded = base.filter(F.col("transaction_status") == R.SUCCESS).select(
        F.col("transaction_id").alias("success_id"), "customer_id", "merchant_id", "amount",
        F.col("t").alias("success_t"), bucket.alias("bucket"),
    )
    pairs = failed.join(succeeded, ["customer_id", "merchant_id", "amount", "bucket"]).filter(
        (F.col("success_t") > F.col("failed_t")) & (F.col("success_t") <= F.col("failed_t") + F.lit(span))
    )
    best = pairs.groupBy("failed_id", "customer_id", "merchant_id", "amount", "failed_t").agg(
        F.min(F.struct("success_t", "success_id")).alias("s")
    )
    return best.select(
        "failed_id",
        F.col("s.success_id").alias("success_id"),
        "customer_id",
        "merchant_id",
        "amount",
        ((F.col("s.success_t") - F.col("failed_t")) / F.lit(MICROS)).cast("bigint").alias("seconds_between"),
    )


def velocity_alerts(gold: DataFrame, window_seconds: int = VELOCITY_WINDOW_SECONDS,
                    min_burst: int = VELOCITY_MIN_BURST) -> DataFrame:
    """Customers with at least ``min_burst`` payments inside some
    ``window_seconds`` window starting at one of their payments.

    A row's burst spans its own time bucket and the next, so each row is an
    anchor in its own (customer, bucket) piece and a look-ahead row in the
    previous bucket's piece; a range window counts the rows ahead of each
    anchor within the piece.
    """
    span = window_seconds * MICROS
    base = gold.filter(F.col("customer_id").isNotNull() & F.col("transaction_timestamp").isNotNull()).select(
        "customer_id", F.unix_micros("transaction_timestamp").alias("t")
    )
    bucket = F.floor(F.col("t") / F.lit(span))
    pieces = base.select(
        "customer_id", "t",
        F.explode(F.array(
            F.struct(bucket.alias("bucket"), F.lit(True).alias("anchor")),
            F.struct((bucket - 1).alias("bucket"), F.lit(False).alias("anchor")),
        )).alias("p"),
    ).select("customer_id", "t", "p.bucket", "p.anchor")
    ahead = Window.partitionBy("customer_id", "bucket").orderBy("t").rangeBetween(0, span - 1)
    bursts = pieces.withColumn("burst", F.count(F.lit(1)).over(ahead)).filter("anchor")
    per = bursts.groupBy("customer_id").agg(
        F.max("burst").alias("max_in_hour"),
        F.min(F.struct(-F.col("burst"), F.col("t"))).alias("first_max"),
        M.count_where(F.col("burst") >= min_burst).alias("bursts"),
    )
    return per.filter(F.col("max_in_hour") >= min_burst).select(
        "customer_id",
        F.col("max_in_hour").cast("bigint"),
        F.timestamp_micros(F.col("first_max.t")).alias("window_start"),
        "bursts",
    )


def amount_outliers_by_customer(gold: DataFrame, sigmas: int = OUTLIER_SIGMAS,
                                min_rows: int = OUTLIER_MIN_ROWS) -> DataFrame:
    """Payments more than ``sigmas`` population standard deviations above the
    customer's mean amount, for customers with at least ``min_rows`` payments.

    Per-customer statistics are an aggregate joined back on the customer id:
    a sort-merge join whose hot-customer partition AQE splits, or a broadcast
    when the statistics are small.
    """
    rows = gold.filter(F.col("customer_id").isNotNull()).select("transaction_id", "customer_id", "amount")
    stats = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        M.mean("amount").alias("customer_mean"),
        F.stddev_pop("amount").alias("customer_std"),
    ).filter((F.col("n") >= min_rows) & (F.col("customer_std") > 0))
    joined = rows.join(stats.drop("n"), "customer_id")
    return joined.filter(
        F.col("amount") > F.col("customer_mean") + F.lit(sigmas) * F.col("customer_std")
    ).select(
        "transaction_id", "customer_id", "amount", "customer_mean", "customer_std",
        ((F.col("amount") - F.col("customer_mean")) / F.col("customer_std")).alias("z_score"),
    )


def daily_failure_anomalies(gold: DataFrame, lookback_days: int = ANOMALY_LOOKBACK_DAYS,
                            min_days: int = ANOMALY_MIN_DAYS, sigmas: int = ANOMALY_SIGMAS) -> DataFrame:
    """Days whose failure rate exceeds the mean of the previous ``lookback_days``
    days' rates by more than ``sigmas`` standard deviations.

    The day-level table has one row per calendar day with payments, so the
    trailing window over it runs on a small input.
    """
    days = gold.filter(F.col("transaction_date").isNotNull()).groupBy("transaction_date").agg(
        M.rows().alias("transactions"),
        M.pct(M.count_where(F.col("transaction_status") == R.FAILED), M.rows()).alias("failure_rate"),
    )
    day_no = F.datediff("transaction_date", F.lit("1970-01-01"))
    trailing = Window.orderBy(day_no).rangeBetween(-lookback_days, -1)
    scored = days.select(
        "transaction_date", "transactions", "failure_rate",
        F.avg("failure_rate").over(trailing).alias("baseline_mean"),
        F.stddev_pop("failure_rate").over(trailing).alias("baseline_std"),
        F.count("failure_rate").over(trailing).alias("baseline_days"),
    )
    return scored.filter(
        (F.col("baseline_days") >= min_days)
        & (F.col("failure_rate") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_std"))
    ).drop("baseline_days")


# Reference SQL (DuckDB dialect).
_G = f"WITH {GOLD_SQL_CTES}"

PAYMENT_RETRY_SEQUENCES_SQL = f"""{_G},
b AS (SELECT transaction_id, customer_id, merchant_id, amount, transaction_status,
             epoch_us(transaction_timestamp) AS t
      FROM gold WHERE customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL),
p AS (SELECT f.transaction_id AS failed_id, s.transaction_id AS success_id, f.customer_id, f.merchant_id,
             f.amount, (s.t - f.t) // {MICROS} AS seconds_between,
             row_number() OVER (PARTITION BY f.transaction_id ORDER BY s.t, s.transaction_id) AS rn
      FROM b f JOIN b s ON f.customer_id = s.customer_id AND f.merchant_id = s.merchant_id
       AND f.amount = s.amount AND s.t > f.t AND s.t <= f.t + {RETRY_WINDOW_SECONDS * MICROS}
      WHERE f.transaction_status = 'Failed' AND s.transaction_status = 'Success')
SELECT failed_id, success_id, customer_id, merchant_id, amount, CAST(seconds_between AS BIGINT) AS seconds_between
FROM p WHERE rn = 1"""

VELOCITY_ALERTS_SQL = f"""{_G},
b AS (SELECT customer_id, epoch_us(transaction_timestamp) AS t FROM gold
      WHERE customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL),
w AS (SELECT customer_id, t, count(*) OVER (PARTITION BY customer_id ORDER BY t
        RANGE BETWEEN CURRENT ROW AND {VELOCITY_WINDOW_SECONDS * MICROS - 1} FOLLOWING) AS burst FROM b)
SELECT customer_id, max(burst) AS max_in_hour,
       make_timestamp(arg_min(t, (-burst, t))) AS window_start,
       count(*) FILTER (WHERE burst >= {VELOCITY_MIN_BURST}) AS bursts
FROM w GROUP BY 1 HAVING max(burst) >= {VELOCITY_MIN_BURST}"""

AMOUNT_OUTLIERS_BY_CUSTOMER_SQL = f"""{_G},
r AS (SELECT transaction_id, customer_id, amount FROM gold WHERE customer_id IS NOT NULL),
s AS (SELECT customer_id, count(*) AS n, {Q.mean()} AS customer_mean, stddev_pop(amount) AS customer_std
      FROM r GROUP BY 1)
SELECT r.transaction_id, r.customer_id, r.amount, s.customer_mean, s.customer_std,
       (r.amount - s.customer_mean) / s.customer_std AS z_score
FROM r JOIN s USING (customer_id)
WHERE s.n >= {OUTLIER_MIN_ROWS} AND s.customer_std > 0
  AND r.amount > s.customer_mean + {OUTLIER_SIGMAS} * s.customer_std"""

DAILY_FAILURE_ANOMALIES_SQL = f"""{_G},
d AS (SELECT transaction_date, count(*) AS transactions,
             CAST(count(*) FILTER (WHERE transaction_status = 'Failed') AS DOUBLE) / count(*) * 100 AS failure_rate
      FROM gold WHERE transaction_date IS NOT NULL GROUP BY 1),
s AS (SELECT d.*, avg(failure_rate) OVER w AS baseline_mean, stddev_pop(failure_rate) OVER w AS baseline_std,
             count(failure_rate) OVER w AS baseline_days
      FROM d WINDOW w AS (ORDER BY transaction_date RANGE BETWEEN INTERVAL {ANOMALY_LOOKBACK_DAYS} DAYS PRECEDING
                                                  AND INTERVAL 1 DAY PRECEDING))
SELECT transaction_date, transactions, failure_rate, baseline_mean, baseline_std FROM s
WHERE baseline_days >= {ANOMALY_MIN_DAYS} AND failure_rate > baseline_mean + {ANOMALY_SIGMAS} * baseline_std"""
