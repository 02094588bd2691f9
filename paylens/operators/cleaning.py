"""Bronze stamping and the silver cleaning of transactions and merchants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions import rules as R
from paylens.functions import sql_text as Q
from paylens.functions import standardize as S


def run_time(value: Column | None) -> Column:
    """A lineage time: the given value, else the query's start time (one value
    for every row of a run)."""
    return value if value is not None else F.current_timestamp()


def stamp_bronze(raw: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Land raw rows unchanged, stamped with source, layer and ingest time."""
    return raw.withColumns(
        {
            "data_source": F.lit(R.DATA_SOURCE),
            "layer": F.lit("bronze"),
            "ingested_at": run_time(ingested_at),
        }
    )


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key (NULL keys form one group): the first row by ``order``.

    Planned as a ranking window whose limit Spark applies on the map side too
    (WindowGroupLimit), so a hot key - such as every NULL id - is cut to one
    row per task before the shuffle instead of being sorted whole in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


PASS_THROUGH = ("data_source", "ingested_at", "received_at")


def standardize_transactions(bronze: DataFrame, keep: Sequence[str] = PASS_THROUGH) -> DataFrame:
    """Rename and standardize raw transaction text into the business columns
    (amount parsed but not yet validated); the ``keep`` columns present in the
    input (lineage, delivery position) pass through unchanged.

    Text is normalized in one projection and mapped to labels in the next, so
    each normalization runs once per row although every alias test reads it.
    """
    extra = [c for c in keep if c in bronze.columns]
    normalized = bronze.select(
        F.col("transaction_id").cast("string").alias("transaction_id"),
        F.col("customer_id").cast("string").alias("customer_id"),
        S.merchant_id("merchant_id").alias("merchant_id"),
        S.amount_number("amount").alias("amount"),
        S.currency_text("currency").alias("_currency"),
        S.event_time("transaction_timestamp").alias("transaction_timestamp"),
        S.method_text("payment_method").alias("_method"),
        S.transaction_status("transaction_status").alias("transaction_status"),
        S.customer_city("city").alias("customer_city"),
        S.device_text("device_type").alias("_device"),
        *extra,
    )
    return normalized.select(
        "transaction_id",
        "customer_id",
        "merchant_id",
        "amount",
        S.currency_from_text("_currency").alias("transaction_currency"),
        "transaction_timestamp",
        S.method_from_text("_method").alias("payment_method"),
        "transaction_status",
        "customer_city",
        S.device_from_text("_device").alias("device_type"),
        *extra,
    )


def valid_amounts(df: DataFrame) -> DataFrame:
    """Keep rows whose amount lies in (0, 100000]."""
    return df.filter(S.is_valid_amount(F.col("amount")))


def survivor_order() -> list[Column]:
    """Tie-break among copies of one transaction id: the other nine business
    columns in output order, ascending, NULLs last."""
    return [F.col(c).asc_nulls_last() for c in R.TRANSACTION_BUSINESS_COLUMNS[1:]]


def clean_transactions(bronze: DataFrame) -> DataFrame:
    """Standardize, validate amounts, then keep one row per transaction id.
    Validation runs first, so an invalid copy never displaces a valid one."""
    return keep_first(valid_amounts(standardize_transactions(bronze)), ["transaction_id"], survivor_order())


def silver_transactions(bronze: DataFrame, transformed_at: Column | None = None) -> DataFrame:
    """The 14-column clean transaction table."""
    return clean_transactions(bronze).select(
        *R.TRANSACTION_BUSINESS_COLUMNS,
        "data_source",
        F.lit("silver").alias("layer"),
        "ingested_at",
        run_time(transformed_at).alias("transformed_at"),
    )


def standardize_merchants(df: DataFrame) -> DataFrame:
    """Trim and title-case merchant text (the name keeps its case) and fill
    NULLs with sentinels; blank text stays blank."""
    city = "merchant_city" if "merchant_city" in df.columns else "city"
    return df.withColumns(
        {
            "merchant_name": F.coalesce(F.trim("merchant_name"), F.lit(R.UNKNOWN_MERCHANT)),
            "merchant_category": F.coalesce(S.title_case("merchant_category"), F.lit(R.UNKNOWN_CATEGORY)),
            "merchant_city": F.coalesce(S.title_case(city), F.lit(R.UNKNOWN_CITY)),
            "merchant_tier": F.coalesce(S.title_case("merchant_tier"), F.lit(R.UNKNOWN_TIER)),
        }
    )


def dedup_raw_merchants(bronze: DataFrame) -> DataFrame:
    """One row per raw merchant id (exact text, NULL one group): the copy
    smallest by name, category, city, tier on raw text, NULLs last.

    An aggregate rather than a window: Spark then knows that ids are unique and
    leaves out the merchant join where no merchant column is used."""
    ordered = [x for c in ("merchant_name", "merchant_category", "city", "merchant_tier") for x in (F.col(c).isNull(), F.col(c))]
    others = [c for c in bronze.columns if c != "merchant_id"]
    first = F.min_by(F.struct(*others), F.struct(*(x.alias(f"o{n}") for n, x in enumerate(ordered))))
    return bronze.groupBy("merchant_id").agg(first.alias("first")).select(
        *(F.col("merchant_id") if c == "merchant_id" else F.col(f"first.{c}") for c in bronze.columns)
    )


def silver_merchants(bronze: DataFrame, transformed_at: Column | None = None) -> DataFrame:
    """The 9-column clean merchant table. Copies are removed before the
    missing-id filter, so that filter drops at most one row."""
    cleaned = standardize_merchants(dedup_raw_merchants(bronze))
    return cleaned.filter(F.col("merchant_id").isNotNull()).select(
        *R.MERCHANT_BUSINESS_COLUMNS,
        "data_source",
        F.lit("silver").alias("layer"),
        "ingested_at",
        run_time(transformed_at).alias("transformed_at"),
    )


# Reference SQL (DuckDB dialect) of the clean layers, as common table
# expressions over the raw feeds; tests compare the Spark results with it.
# ``clean_transactions`` and ``clean_merchants`` carry the business columns.
def standardized_transactions_sql(source: str, keep: Sequence[str] = ()) -> str:
    """Reference SQL (DuckDB dialect) standardizing raw transaction text read
    from ``source``, passing the ``keep`` columns through."""
    extra = "".join(f", {c}" for c in keep)
    return f"""SELECT transaction_id, customer_id,
         coalesce(merchant_id, {Q.quote(R.UNKNOWN_MERCHANT)}) AS merchant_id,
         {Q.amount_number('amount')} AS amount,
         {Q.currency_code('currency')} AS transaction_currency,
         {Q.event_time('transaction_timestamp')} AS transaction_timestamp,
         {Q.payment_method('payment_method')} AS payment_method,
         {Q.transaction_status('transaction_status')} AS transaction_status,
         {Q.customer_city('city')} AS customer_city,
         {Q.device_type('device_type')} AS device_type{extra}
  FROM {source}"""


def standardized_merchants_sql(source: str, keep: Sequence[str] = ()) -> str:
    """Reference SQL (DuckDB dialect) standardizing raw merchant text."""
    extra = "".join(f", {c}" for c in keep)
    return f"""SELECT merchant_id,
         coalesce({Q.trim_spaces('merchant_name')}, {Q.quote(R.UNKNOWN_MERCHANT)}) AS merchant_name,
         coalesce({Q.title_case('merchant_category')}, {Q.quote(R.UNKNOWN_CATEGORY)}) AS merchant_category,
         coalesce({Q.title_case('city')}, {Q.quote(R.UNKNOWN_CITY)}) AS merchant_city,
         coalesce({Q.title_case('merchant_tier')}, {Q.quote(R.UNKNOWN_TIER)}) AS merchant_tier{extra}
  FROM {source}"""


CLEAN_LAYERS_SQL_CTES = f"""
std_tx AS ({standardized_transactions_sql('payment_feed')}),
clean_transactions AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY {', '.join(c + ' ASC NULLS LAST' for c in R.TRANSACTION_BUSINESS_COLUMNS[1:])}) AS rn
    FROM std_tx WHERE amount > 0 AND amount <= {R.AMOUNT_LIMIT}
  ) WHERE rn = 1
),
dedup_merchants AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY merchant_id
      ORDER BY merchant_name ASC NULLS LAST, merchant_category ASC NULLS LAST,
               city ASC NULLS LAST, merchant_tier ASC NULLS LAST) AS rn
    FROM merchant_feed
  ) WHERE rn = 1
),
clean_merchants AS (
  SELECT * FROM ({standardized_merchants_sql('dedup_merchants')}) WHERE merchant_id IS NOT NULL
)"""

CLEAN_TRANSACTIONS_SQL = f"WITH {CLEAN_LAYERS_SQL_CTES} SELECT * FROM clean_transactions"
CLEAN_MERCHANTS_SQL = f"WITH {CLEAN_LAYERS_SQL_CTES} SELECT * FROM clean_merchants"
