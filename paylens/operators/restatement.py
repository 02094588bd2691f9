"""How much a day's reported value moves while records still arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions import measures as M
from paylens.functions import rules as R
from paylens.functions import sql_text as Q
from paylens.operators import cleaning

AFTER_DAYS = (1, 7, 30)


def surviving_copies(feed: DataFrame) -> DataFrame:
    """The copies of each transaction that were in the clean table at some time:
    the business columns, ``since`` (the delivery day that brought the copy) and
    ``until`` (the later day that brought one preferred to it; null: none has).

    Only the best copy of a delivery day can matter, so copies are reduced to one
    per id and day before anything is lined up: an id that very many rows
    share, such as the missing one, leaves a row per day."""
    clean = cleaning.valid_amounts(cleaning.standardize_transactions(feed, keep=["received_at"]))
    others = R.TRANSACTION_BUSINESS_COLUMNS[1:]
    # Ascending order with nulls last, as the clean table prefers its copies.
    preferred = F.struct(*(x for c in others for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))))
    daily = clean.groupBy("transaction_id", F.to_date("received_at").alias("since")).agg(F.min(preferred).alias("copy"))
    by_day = Window.partitionBy("transaction_id").orderBy("since")
    best_before = F.min("copy").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    improved = daily.withColumn("before", best_before).where("before is null or copy < before")
    return improved.withColumn("until", F.lead("since").over(by_day)).select(
        "transaction_id", *(F.col(f"copy.{c}").alias(c) for c in others), "since", "until"
    )


def gmv_restatement(feed: DataFrame) -> DataFrame:
    """Value of each transaction date as reported one, seven and thirty days after
    its start, as it is now, and by how many percent it moved since the first."""
    day = F.to_date("transaction_timestamp")

    def known(after: int):
        """Delivered before the report, and not yet replaced then."""
        report = F.date_add(day, after)
        return (F.col("since") < report) & (F.col("until").isNull() | (F.col("until") >= report))

    success = M.status_is(R.SUCCESS)
    values = surviving_copies(feed).where(day.isNotNull()).groupBy(day.alias("transaction_date")).agg(
        *(M.money_sum("amount", success & known(after)).alias(f"gmv_{after}d") for after in AFTER_DAYS),
        M.money_sum("amount", success & F.col("until").isNull()).alias("gmv_final"),
        F.count_if(F.col("until").isNull()).alias("rows_now"),
    )
    moved = F.try_divide(100 * (F.col("gmv_final") - F.col("gmv_1d")), F.col("gmv_1d"))
    return values.where("rows_now > 0").drop("rows_now").withColumn("restated_pct", F.round(moved, 4))


# Reference SQL (DuckDB dialect): a copy is out from the time a preferred one arrives.
GMV_RESTATEMENT_SQL = f"""WITH std AS (
  SELECT *, CAST(transaction_timestamp AS DATE) AS d,
         row_number() OVER (PARTITION BY transaction_id ORDER BY
           {', '.join(c + ' ASC NULLS LAST' for c in R.TRANSACTION_BUSINESS_COLUMNS[1:])}, received_at) AS place
  FROM ({cleaning.standardized_transactions_sql('payment_feed', ['received_at'])})
  WHERE amount > 0 AND amount <= {R.AMOUNT_LIMIT}
),
copies AS (
  SELECT *, min(received_at) OVER (PARTITION BY transaction_id ORDER BY place
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS beaten_at
  FROM std
),
sums AS (
  SELECT d AS transaction_date, {', '.join(f'''coalesce(sum(CAST(amount AS DECIMAL(30, 6))) FILTER (
           transaction_status = {Q.quote(R.SUCCESS)} AND received_at < CAST(d + {k} AS TIMESTAMPTZ)
           AND (beaten_at IS NULL OR beaten_at >= CAST(d + {k} AS TIMESTAMPTZ))), 0)::DOUBLE AS gmv_{k}d''' for k in AFTER_DAYS)},
         coalesce(sum(CAST(amount AS DECIMAL(30, 6))) FILTER (transaction_status = {Q.quote(R.SUCCESS)} AND place = 1), 0)::DOUBLE AS gmv_final
  FROM copies WHERE d IS NOT NULL GROUP BY 1 HAVING count(*) FILTER (place = 1) > 0
)
SELECT *, round(CASE WHEN gmv_1d > 0 THEN 100 * (gmv_final - gmv_1d) / gmv_1d END, 4) AS restated_pct FROM sums"""
