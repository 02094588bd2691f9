"""Readers of the delivered raw feeds.

The feeds arrive as Parquet tables named ``payment_feed``, ``merchant_feed``
and ``feed_lines`` inside one folder. Only the columns a plan uses are read:
Spark prunes the Parquet scan to them and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.functions import rules as R

PAYMENT_FEED = "payment_feed"
MERCHANT_FEED = "merchant_feed"
FEED_LINES = "feed_lines"

RAW_TRANSACTION_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in R.RAW_TRANSACTION_COLUMNS]
)
RAW_MERCHANT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in R.RAW_MERCHANT_COLUMNS]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spread(spark.read.parquet(table_path(tables_dir, name)))


def spread(df: DataFrame) -> DataFrame:
    """Spread a table that reads as fewer splits than the session has cores.

    A large feed arrives as many files and row groups, so its scan already
    runs as many tasks and this changes nothing. A feed stored as a single
    row group would otherwise be cleaned, and pre-sorted for deduplication,
    by one task; one round-robin shuffle of the raw rows lets every core take
    a share (measured 25-35% faster per job on a single-row-group feed).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def feeds_state(spark: SparkSession, tables_dir: str) -> str:
    """A text that changes when a file of the payment or merchant feed is added,
    removed or replaced. Spark lists the files; it does not read them."""
    paths = [table_path(tables_dir, name) for name in (PAYMENT_FEED, MERCHANT_FEED)]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    found = files.agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes"),
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("mark"),
    ).first()
    return f"{found.files} files, {found.bytes} bytes, {found.mark}"


def payment_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw transactions: ten text columns plus the delivery time ``received_at``."""
    return read_table(spark, tables_dir, PAYMENT_FEED)


def raw_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten raw transaction text columns, as the cleaning reads them."""
    return payment_feed(spark, tables_dir).select(*R.RAW_TRANSACTION_COLUMNS)


def merchant_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw merchant records: five text columns."""
    return read_table(spark, tables_dir, MERCHANT_FEED).select(*R.RAW_MERCHANT_COLUMNS)


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of delivered JSON Lines files: line_id, file_name, line_no, line."""
    return read_table(spark, tables_dir, FEED_LINES)


def fx_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published conversion rates: rate_id, rate_date, currency_code, inr_per_unit, published_at."""
    return spark.read.parquet(table_path(tables_dir, "fx_rates"))


def refund_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported links: link_id, refund_transaction_id, original_transaction_id."""
    return spark.read.parquet(table_path(tables_dir, "refund_links"))


def settlements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payouts: settlement_id, merchant_id, payment_date, settled_amount, settled_on."""
    return spark.read.parquet(table_path(tables_dir, "settlements"))
