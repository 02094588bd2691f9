"""The earlier names, categories, cities and tiers of every merchant.

Deliveries are kept as what each merchant's record said at the end of each
delivery day, in one partition per day. A delivery rewrites its own days only,
and delivering it again changes nothing. The table of versions, each with the
period it holds for, follows from those days.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.functions import measures as M
from paylens.functions import rules as R
from paylens.operators import cleaning
from paylens.sources import jsonl, store

DAYS = "days"
POSITION = ("file_name", "line_no")
ATTRIBUTES = [c for c in R.MERCHANT_BUSINESS_COLUMNS if c != "merchant_id"]


def day_records(decoded: DataFrame) -> DataFrame:
    """The last record of each merchant on each delivery day. Malformed lines,
    rows without an id and files without a delivery day are left out."""
    rows = jsonl.well_formed(decoded, R.RAW_MERCHANT_COLUMNS).where("merchant_id is not null")
    clean = cleaning.standardize_merchants(rows).withColumn("delivery_day", jsonl.delivery_day(F.col("file_name")))
    return _last_of_day(clean.where("delivery_day is not null").select(*R.MERCHANT_BUSINESS_COLUMNS, *POSITION, "delivery_day"))


def _last_of_day(rows: DataFrame) -> DataFrame:
    return cleaning.keep_first(rows, ["merchant_id", "delivery_day"], [F.desc(c) for c in POSITION])


def record_deliveries(spark: SparkSession, root: str, decoded: DataFrame) -> None:
    """Add decoded merchant lines to the days stored at ``root``."""
    staged = f"{root}/staging/{uuid.uuid4().hex[:12]}"
    store.write_table(day_records(decoded), f"{staged}/delivered")
    delivered = store.read_table(spark, f"{staged}/delivered")
    if store.exists(spark, f"{root}/{DAYS}"):
        stored = store.read_table(spark, f"{root}/{DAYS}").join(delivered.select("delivery_day").distinct(), "delivery_day", "left_semi")
        store.write_table(_last_of_day(stored.unionByName(delivered)), f"{staged}/merged")
        store.replace_partitions(store.read_table(spark, f"{staged}/merged"), f"{root}/{DAYS}", "delivery_day")
    else:
        store.write_table(delivered, f"{root}/{DAYS}", partition_by=["delivery_day"])


def versions(first: DataFrame, days: DataFrame) -> DataFrame:
    """One row per merchant and version: its attributes, ``valid_from`` and
    ``valid_to`` (the day after its last). A merchant's first version holds for
    all earlier dates, its last has no end; a record that repeats the version
    before it starts none."""
    order = Window.partitionBy("merchant_id").orderBy(F.col("delivery_day").asc_nulls_first())
    attributes = F.struct(*ATTRIBUTES)
    known = first.select(*R.MERCHANT_BUSINESS_COLUMNS, F.lit(None).cast("date").alias("delivery_day"))
    rows = known.unionByName(days.select(*known.columns)).withColumn("before", F.lag(attributes).over(order))
    changed = rows.where(F.col("before").isNull() | (attributes != F.col("before"))).withColumn("nth", F.row_number().over(order))
    return changed.select(
        "merchant_id", F.when(F.col("nth") > 1, F.col("delivery_day")).alias("valid_from"), F.lead("delivery_day").over(order).alias("valid_to"),
        *ATTRIBUTES,
    )


def credited(history: DataFrame, gold: DataFrame) -> DataFrame:
    """``history`` with the successful payments of each version's period and
    their value. Payments are first added up per merchant and day."""
    daily = gold.where(M.status_is(R.SUCCESS) & F.col("transaction_date").isNotNull()).groupBy("merchant_id", "transaction_date").agg(
        F.count("*").alias("paid"), F.sum(F.col("amount").cast(M.MONEY)).alias("value")
    )
    date = F.col("transaction_date")
    within = (F.col("valid_from").isNull() | (date >= F.col("valid_from"))) & (F.col("valid_to").isNull() | (date < F.col("valid_to")))
    keys = ["merchant_id", "valid_from"]
    periods = history.select(*keys, "valid_to")
    sums = periods.join(daily, "merchant_id").where(within).groupBy(*keys).agg(F.sum("paid").alias("payments"), M.money_sum("value").alias("gmv"))
    matched = (history["merchant_id"] == sums["merchant_id"]) & history["valid_from"].eqNullSafe(sums["valid_from"])
    return history.join(sums, matched, "left").select(
        history["*"], F.coalesce("payments", F.lit(0)).cast("long").alias("payments"), F.coalesce("gmv", F.lit(0.0)).alias("gmv")
    )
