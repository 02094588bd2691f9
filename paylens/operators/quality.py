"""Data-quality reports over the raw feeds and the clean layers.

Reports on raw text values aggregate by the raw value first (partial
aggregation on the map side, so a value held by a third of the rows costs one
row per task) and apply the standardization rule once per distinct value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions import measures as M
from paylens.functions import rules as R
from paylens.functions import sql_text as Q
from paylens.functions import standardize as S
from paylens.operators.cleaning import CLEAN_LAYERS_SQL_CTES


def _value_report(raw: DataFrame, column: str, raw_name: str, mapped: dict[str, Column]) -> DataFrame:
    counts = raw.groupBy(F.col(column).alias(raw_name)).agg(M.rows().alias("rows"))
    return counts.select(raw_name, *[e.alias(k) for k, e in mapped.items()], "rows")


def city_normalization(raw: DataFrame) -> DataFrame:
    """How each raw customer city text is standardized, with row counts."""
    return _value_report(raw, "city", "raw_city", {"customer_city": S.customer_city("raw_city")})


def currency_normalization(raw: DataFrame) -> DataFrame:
    """How each raw currency text maps to a code, with row counts."""
    return _value_report(raw, "currency", "raw_currency", {"currency_code": S.currency_code("raw_currency")})


def payment_method_normalization(raw: DataFrame) -> DataFrame:
    """How each raw payment method maps to a standard label, with row counts."""
    return _value_report(
        raw, "payment_method", "raw_payment_method", {"payment_method": S.payment_method("raw_payment_method")}
    )


def device_type_normalization(raw: DataFrame) -> DataFrame:
    """How each raw device text maps to a standard label, with row counts."""
    return _value_report(raw, "device_type", "raw_device_type", {"device_type": S.device_type("raw_device_type")})


def status_normalization(raw: DataFrame) -> DataFrame:
    """How each raw status is standardized, flagging values beyond the three
    known outcomes."""
    status = S.transaction_status("raw_status")
    return _value_report(
        raw,
        "transaction_status",
        "raw_status",
        {"transaction_status": status, "is_known": status.isin(R.SUCCESS, R.FAILED, R.REFUNDED)},
    )


def column_profile(feed: DataFrame) -> DataFrame:
    """Missing, blank and distinct values of every feed column.

    The columns are unpivoted to (column, value) and counted per distinct pair
    first, so each column's distinct count needs no per-column Expand of the
    whole table, and hot values are combined before the shuffle.
    """
    columns = feed.columns
    text_columns = [c for c in columns if dict(feed.dtypes)[c] == "string"]
    cells = feed.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("pos"),
                        F.lit(c).alias("column_name"),
                        F.col(c).cast("string").alias("value"),
                        F.lit(c in text_columns).alias("is_text"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("cell")
    ).select("cell.*")
    per_value = cells.groupBy("pos", "column_name", "value", "is_text").agg(M.rows().alias("n"))
    # Every column has a row, also when the feed has none.
    named = feed.sparkSession.createDataFrame([(i, c, None, False, 0) for i, c in enumerate(columns)], per_value.schema)
    per_value = per_value.unionByName(named)
    blank = F.col("is_text") & F.col("value").isNotNull() & (F.trim(F.col("value")) == "")
    profile = per_value.groupBy("pos", "column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
        F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).alias("blank_rows"),
        F.count("value").alias("distinct_values"),
    )
    return profile.select(
        "column_name",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("null_rows").cast("bigint").alias("null_rows"),
        F.col("blank_rows").cast("bigint").alias("blank_rows"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        M.pct(F.col("null_rows"), F.col("rows")).alias("null_pct"),
    ).orderBy("pos")


def amount_rejects(feed: DataFrame) -> DataFrame:
    """Raw transactions whose amount fails validation, each with its reason;
    repeats are kept."""
    reason = S.amount_reject_reason("amount")
    return feed.select("transaction_id", "amount", reason.alias("reason"), "received_at").filter(
        F.col("reason").isNotNull()
    )


def timestamp_format_profile(raw: DataFrame) -> DataFrame:
    """Raw event-time texts by recognized format, and how many of each parse."""
    return raw.groupBy(S.event_time_format("transaction_timestamp").alias("format")).agg(
        M.rows().alias("rows"),
        M.count_where(S.event_time("transaction_timestamp").isNotNull()).alias("parsed_rows"),
    )


def duplicate_transaction_report(feed: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once and whether their copies agree.

    Counted in three small aggregations - distinct whole rows, distinct
    versions (ignoring received_at), then per id - each combining on the map
    side, so a hot id (every NULL id is one) is never gathered whole.
    """
    raw_cols = list(R.RAW_TRANSACTION_COLUMNS)
    rows = feed.groupBy(*raw_cols, "received_at").agg(M.rows().alias("n"))
    versions = rows.groupBy(*raw_cols).agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("full_rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    per_id = versions.groupBy("transaction_id").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.sum("full_rows").alias("distinct_rows"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )
    return per_id.filter(F.col("copies") > 1).select(
        "transaction_id",
        F.col("copies").cast("bigint").alias("copies"),
        F.col("distinct_versions").cast("bigint").alias("distinct_versions"),
        (F.col("copies") - F.col("distinct_rows")).cast("bigint").alias("exact_repeats"),
        "first_received",
        "last_received",
    )


def merchant_dedup_report(merchants: DataFrame) -> DataFrame:
    """Merchant ids delivered more than once and whether the copies disagree."""
    versions = merchants.groupBy(*R.RAW_MERCHANT_COLUMNS).agg(M.rows().alias("n"))
    per_id = versions.groupBy("merchant_id").agg(
        F.sum("n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("distinct_versions"),
    )
    return per_id.filter(F.col("copies") > 1).withColumn("conflicting", F.col("distinct_versions") > 1)


def dq_audit_counts(raw_tx: DataFrame, silver_tx: DataFrame, raw_merchants: DataFrame) -> DataFrame:
    """Rows removed by transaction validation and deduplication, by merchant
    deduplication, and by the missing-merchant-id filter, as one row.

    The three inputs are reduced to one-row aggregates and stacked, so no join
    is needed to put the figures side by side.
    """
    zero = F.lit(0).cast("bigint")
    parts = [
        raw_tx.agg(F.count(F.lit(1)).alias("raw_tx"), zero.alias("silver_tx"), zero.alias("raw_m"),
                   zero.alias("ids_m"), zero.alias("null_m")),
        silver_tx.agg(zero.alias("raw_tx"), F.count(F.lit(1)).alias("silver_tx"), zero.alias("raw_m"),
                      zero.alias("ids_m"), zero.alias("null_m")),
        raw_merchants.agg(
            zero.alias("raw_tx"),
            zero.alias("silver_tx"),
            F.count(F.lit(1)).alias("raw_m"),
            F.count_distinct("merchant_id").alias("ids_m"),
            F.max(F.col("merchant_id").isNull().cast("bigint")).alias("null_m"),
        ),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    totals = stacked.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("raw_tx", "silver_tx", "raw_m", "ids_m", "null_m")])
    return totals.select(
        (F.col("raw_tx") - F.col("silver_tx")).cast("bigint").alias("transactions_removed"),
        (F.col("raw_m") - F.col("ids_m") - F.col("null_m")).cast("bigint").alias("duplicate_merchants_removed"),
        F.col("null_m").cast("bigint").alias("null_id_merchants_removed"),
    )


def orphan_merchant_ids(silver_tx: DataFrame, silver_merchants: DataFrame) -> DataFrame:
    """Merchant ids of clean transactions with no clean merchant record.

    Transactions are aggregated per merchant first, so the anti-join compares
    one row per merchant id rather than every transaction.
    """
    per_merchant = (
        silver_tx.filter(F.col("merchant_id") != R.UNKNOWN_MERCHANT)
        .groupBy("merchant_id")
        .agg(
            M.rows().alias("transactions"),
            M.gmv().alias("gmv"),
            F.min("transaction_timestamp").alias("first_seen"),
            F.max("transaction_timestamp").alias("last_seen"),
        )
    )
    known = silver_merchants.select("merchant_id")
    return per_merchant.join(known, on="merchant_id", how="left_anti")


def late_arrival_report(feed: DataFrame) -> DataFrame:
    """Per delivery day (UTC): rows delivered, rows without an event time, rows
    more than a day late, and the largest delay in hours."""
    event = S.event_time("transaction_timestamp")
    delay_us = F.unix_micros("received_at") - F.unix_micros(event)
    return (
        feed.select(F.to_date("received_at").alias("received_date"), event.alias("event"), delay_us.alias("delay_us"))
        .groupBy("received_date")
        .agg(
            M.rows().alias("rows"),
            M.count_where(F.col("event").isNull()).alias("unparsed_rows"),
            M.count_where(F.col("delay_us") > 24 * 3600 * 1_000_000).alias("late_rows"),
            (F.max("delay_us") / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
        )
    )


# Reference SQL (DuckDB dialect) of the reports over the raw tables.

def _value_report_sql(column: str, raw_name: str, mapped: dict[str, str]) -> str:
    exprs = ", ".join(f"{e} AS {k}" for k, e in mapped.items())
    return (
        f"SELECT {raw_name}, {exprs}, rows FROM "
        f"(SELECT {column} AS {raw_name}, count(*) AS rows FROM payment_feed GROUP BY 1)"
    )


CITY_NORMALIZATION_SQL = _value_report_sql("city", "raw_city", {"customer_city": Q.customer_city("raw_city")})
CURRENCY_NORMALIZATION_SQL = _value_report_sql(
    "currency", "raw_currency", {"currency_code": Q.currency_code("raw_currency")}
)
PAYMENT_METHOD_NORMALIZATION_SQL = _value_report_sql(
    "payment_method", "raw_payment_method", {"payment_method": Q.payment_method("raw_payment_method")}
)
DEVICE_TYPE_NORMALIZATION_SQL = _value_report_sql(
    "device_type", "raw_device_type", {"device_type": Q.device_type("raw_device_type")}
)
STATUS_NORMALIZATION_SQL = _value_report_sql(
    "transaction_status",
    "raw_status",
    {
        "transaction_status": Q.transaction_status("raw_status"),
        "is_known": f"{Q.transaction_status('raw_status')} IN ('Success', 'Failed', 'Refunded')",
    },
)

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS null_rows, "
    + (f"count(*) FILTER (WHERE trim({c}, ' ') = '') AS blank_rows, " if c != "received_at" else "CAST(0 AS BIGINT) AS blank_rows, ")
    + f"count(DISTINCT {c}) AS distinct_values, "
    + f"CAST(count(*) - count({c}) AS DOUBLE) / NULLIF(count(*), 0) * 100 AS null_pct FROM payment_feed"
    for c in R.RAW_TRANSACTION_COLUMNS + ("received_at",)
)

_AMOUNT = Q.amount_number("amount")
AMOUNT_REJECTS_SQL = f"""
SELECT transaction_id, amount, reason, received_at FROM (
  SELECT transaction_id, amount, received_at,
         CASE WHEN amount IS NULL THEN 'missing'
              WHEN {_AMOUNT} IS NULL THEN 'not a number'
              WHEN {_AMOUNT} <= 0 THEN 'not positive'
              WHEN {_AMOUNT} > {R.AMOUNT_LIMIT} THEN 'above limit' END AS reason
  FROM payment_feed) WHERE reason IS NOT NULL"""

TIMESTAMP_FORMAT_PROFILE_SQL = f"""
SELECT {Q.event_time_format('transaction_timestamp')} AS format, count(*) AS rows,
       count({Q.event_time('transaction_timestamp')}) AS parsed_rows
FROM payment_feed GROUP BY 1"""

DUPLICATE_TRANSACTION_REPORT_SQL = f"""
SELECT transaction_id, count(*) AS copies,
       count(DISTINCT ({', '.join(R.RAW_TRANSACTION_COLUMNS)})) AS distinct_versions,
       count(*) - count(DISTINCT ({', '.join(R.RAW_TRANSACTION_COLUMNS)}, received_at)) AS exact_repeats,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM payment_feed GROUP BY transaction_id HAVING count(*) > 1"""

MERCHANT_DEDUP_REPORT_SQL = f"""
SELECT merchant_id, count(*) AS copies,
       count(DISTINCT ({', '.join(R.RAW_MERCHANT_COLUMNS)})) AS distinct_versions,
       count(DISTINCT ({', '.join(R.RAW_MERCHANT_COLUMNS)})) > 1 AS conflicting
FROM merchant_feed GROUP BY merchant_id HAVING count(*) > 1"""

DQ_AUDIT_COUNTS_SQL = f"""WITH {CLEAN_LAYERS_SQL_CTES}
SELECT (SELECT count(*) FROM payment_feed) - (SELECT count(*) FROM clean_transactions) AS transactions_removed,
       (SELECT count(*) - count(DISTINCT merchant_id) - max(CASE WHEN merchant_id IS NULL THEN 1 ELSE 0 END)
          FROM merchant_feed) AS duplicate_merchants_removed,
       (SELECT coalesce(max(CASE WHEN merchant_id IS NULL THEN 1 ELSE 0 END), 0) FROM merchant_feed)
         AS null_id_merchants_removed"""

ORPHAN_MERCHANT_IDS_SQL = f"""WITH {CLEAN_LAYERS_SQL_CTES}
SELECT merchant_id, count(*) AS transactions, {Q.GMV} AS gmv,
       min(transaction_timestamp) AS first_seen, max(transaction_timestamp) AS last_seen
FROM clean_transactions
WHERE merchant_id <> {Q.quote(R.UNKNOWN_MERCHANT)}
  AND merchant_id NOT IN (SELECT merchant_id FROM clean_merchants)
GROUP BY merchant_id"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT received_date, count(*) AS rows, count(*) FILTER (WHERE event IS NULL) AS unparsed_rows,
       count(*) FILTER (WHERE delay_us > {24 * 3600 * 1_000_000}) AS late_rows,
       max(delay_us) / 3600000000.0 AS max_delay_hours
FROM (SELECT CAST(received_at AS DATE) AS received_date, {Q.event_time('transaction_timestamp')} AS event,
             epoch_us(received_at) - epoch_us(CAST({Q.event_time('transaction_timestamp')} AS TIMESTAMPTZ)) AS delay_us
      FROM payment_feed) GROUP BY 1"""
