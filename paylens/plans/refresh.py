"""The full refresh: raw feeds -> bronze -> silver -> gold -> five marts.

Each stage reads the stored output of the stage before and replaces its own
table. A stage is recorded as done (with its row and column counts) only
after its table's write committed, so a refresh that stopped - between
stages or in the middle of a write - is resumed by running it again on the
same root: recorded stages are reused, an unfinished stage is redone from its
stored input, and no stage ever reads a table whose write did not commit.
Lineage times are fixed per run and kept across a resume. A run ends when the
feeds change: the next one redoes every stage and replaces its table.

Jobs that need one layer or mart read it with ``stored_layer``, which keeps one
such root per feed folder and builds only the stages that are missing.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.operators import cleaning, enrich, marts
from paylens.session import prepare, shared_root
from paylens.sources import csv_export, feeds, store

STAGE_LOG = "_stages"
RUN_RECORD = "_run.json"
MART_NAMES = tuple(marts.MARTS)
# The stored tables that each stage after the first reads.
STAGE_INPUTS = {
    "silver_transactions": ["bronze_transactions"],
    "silver_merchants": ["bronze_merchants"],
    "gold_transactions": ["silver_transactions", "silver_merchants"],
} | {name: ["gold_transactions"] for name in MART_NAMES}
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("column_count", T.IntegerType()),
    ]
)
PUBLISH_SCHEMA = T.StructType(
    [
        T.StructField("mart_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("column_count", T.IntegerType()),
        T.StructField("written", T.BooleanType()),
    ]
)


class StoppedEarly(RuntimeError):
    """Raised when a refresh is asked to stop after a given stage."""


class PublishFailed(RuntimeError):
    """Raised after every mart was tried and at least one write failed."""

    def __init__(self, report: list[tuple], failures: dict[str, str]):
        super().__init__(f"marts failed to publish: {sorted(failures)}")
        self.report = report
        self.failures = failures


def run_time(spark: SparkSession, tables_dir: str, root: str) -> str:
    """When the run at ``root`` began: its lineage time, and what its stages are
    recorded under. A new run begins if there is none or the feeds have changed."""
    path, feeds_now = f"{root}/{RUN_RECORD}", feeds.feeds_state(spark, tables_dir)
    record = store.read_json(spark, path)
    if record is None or record["feeds"] != feeds_now:
        began = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
        record = {"began": began, "feeds": feeds_now}
        store.write_json(spark, path, record)
    return record["began"]


def stage_record(spark: SparkSession, root: str, name: str, began: str) -> dict | None:
    """What the run that began then recorded of a stage, if it was completed."""
    record = store.read_json(spark, f"{root}/{STAGE_LOG}/{name}.json")
    if record is None or record["run"] != began or not store.is_complete(spark, f"{root}/{name}"):
        return None
    return record


def run_stage(spark: SparkSession, root: str, name: str, build: Callable[[], DataFrame], began: str) -> dict:
    """Write one stage's table unless this run has completed it."""
    done = stage_record(spark, root, name, began)
    if done is not None:
        return done
    df = build()
    path = f"{root}/{name}"
    store.write_table(df, path)
    written = store.read_table(spark, path)
    record = {"run": began, "table_name": name, "row_count": written.count(), "column_count": len(written.columns)}
    store.write_json(spark, f"{root}/{STAGE_LOG}/{name}.json", record)
    return record


def refresh_stages(
    spark: SparkSession, tables_dir: str, root: str, began: str
) -> list[tuple[str, Callable[[], DataFrame]]]:
    """The ordered stages of a refresh and how each builds its table."""
    time = F.lit(began).cast("timestamp")

    def table(name: str) -> DataFrame:
        return store.read_table(spark, f"{root}/{name}")

    stages: list[tuple[str, Callable[[], DataFrame]]] = [
        ("bronze_transactions",
         lambda: cleaning.stamp_bronze(feeds.raw_transactions(spark, tables_dir), time)),
        ("bronze_merchants",
         lambda: cleaning.stamp_bronze(feeds.merchant_feed(spark, tables_dir), time)),
        ("silver_transactions",
         lambda: cleaning.silver_transactions(table("bronze_transactions"), time)),
        ("silver_merchants",
         lambda: cleaning.silver_merchants(table("bronze_merchants"), time)),
        ("gold_transactions",
         lambda: enrich.gold_fact(table("silver_transactions"), table("silver_merchants"), time)),
    ]
    for mart_name, build in marts.MARTS.items():
        stages.append((mart_name, lambda build=build: build(table("gold_transactions"))))
    return stages


def full_refresh(spark: SparkSession, tables_dir: str, root: str, stop_after: str | None = None) -> DataFrame:
    """Run (or resume) every stage in order and report each table's shape.
    ``stop_after`` ends the run after the named stage, leaving it resumable."""
    prepare(spark)
    report = []
    began = run_time(spark, tables_dir, root)
    for name, build in refresh_stages(spark, tables_dir, root, began):
        record = run_stage(spark, root, name, build, began)
        report.append((record["table_name"], int(record["row_count"]), int(record["column_count"])))
        if name == stop_after:
            raise StoppedEarly(name)
    return spark.createDataFrame(report, REPORT_SCHEMA)


def layers_root(spark: SparkSession, tables_dir: str) -> str:
    """The folder that holds the layers and marts of one feed folder."""
    return f"{shared_root(spark)}/paylens/layers/{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"


def stages_for(name: str) -> set[str]:
    """A stage and all stages before it that its table is built from."""
    return {name}.union(*(stages_for(source) for source in STAGE_INPUTS.get(name, [])))


def stored_layer(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The stored table of one layer or mart, as of the feeds' present files.

    Stages that are missing, or older than the feeds, are run first and replace
    their tables; a table read before then has to be read again."""
    prepare(spark)
    root = layers_root(spark, tables_dir)
    began = run_time(spark, tables_dir, root)
    for stage, build in refresh_stages(spark, tables_dir, root, began):
        if stage in stages_for(name):
            run_stage(spark, root, stage, build, began)
    return store.read_table(spark, f"{root}/{name}")


def publish_marts(spark: SparkSession, gold: DataFrame, root: str,
                  builders: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> DataFrame:
    """Write each mart under ``root``; try every mart, then report. Raises
    ``PublishFailed`` (carrying the report) if any write failed."""
    builders = builders or marts.MARTS
    report, failures = [], {}
    for name, build in builders.items():
        path = f"{root}/{name}"
        try:
            store.write_table(build(gold), path)
            written = store.read_table(spark, path)
            report.append((name, written.count(), len(written.columns), True))
        except Exception as exc:  # every mart is attempted; failures are reported together
            failures[name] = str(exc)
            report.append((name, None, None, False))
    if failures:
        raise PublishFailed(report, failures)
    return spark.createDataFrame(report, PUBLISH_SCHEMA)


def export_marts_csv(spark: SparkSession, gold: DataFrame, root: str) -> DataFrame:
    """Write the five marts as CSV folders under ``root`` and report each
    mart's data rows and header line."""
    out = []
    for name, build in marts.MARTS.items():
        mart = build(gold)
        path = f"{root}/{name}"
        csv_export.write_csv(mart, path)
        rows = csv_export.read_csv(spark, path, mart.schema).count()
        out.append((name, rows, csv_export.header_line(mart)))
    schema = "mart_name string, rows bigint, header string"
    return spark.createDataFrame(out, schema)


def write_partitioned_gold(gold: DataFrame, path: str, partitions: int | None = None) -> None:
    """Store the gold fact partitioned by transaction date (NULL dates get
    their own partition), so date-bounded reads skip other partitions.

    Rows are range-partitioned on (date, id) first: each write task covers a
    contiguous slice of dates, so a date is written as a few large files and
    no task has to hold a whole day of a large feed.
    """
    n = partitions or int(gold.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = gold.repartitionByRange(n, "transaction_date", "transaction_id")
    store.write_table(laid_out, path, partition_by=["transaction_date"])


def read_gold_between(spark: SparkSession, path: str, first: str, last: str) -> DataFrame:
    """Gold rows with a transaction date in [first, last]. Only the partition
    folders of those dates are listed and read."""
    start, end = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    folders = [f"{path}/transaction_date={d.isoformat()}" for d in days]
    present = [f for f in folders if store.exists(spark, f)]
    schema = store.read_table(spark, path).schema if not present else None
    if not present:
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", path).format(store.FORMAT).load(present).filter(
        F.col("transaction_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    )


# Reference SQL (DuckDB dialect) of the refresh and publish reports: the
# row count each stored table must have, from the layers' reference SQL.
def _count_sql(name: str, sql: str, columns: int) -> str:
    return f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS row_count, CAST({columns} AS INTEGER) AS column_count"


_LAYER_SQL = {
    "bronze_transactions": ("SELECT * FROM payment_feed", 13),
    "bronze_merchants": ("SELECT * FROM merchant_feed", 8),
    "silver_transactions": (cleaning.CLEAN_TRANSACTIONS_SQL, 14),
    "silver_merchants": (cleaning.CLEAN_MERCHANTS_SQL, 9),
    "gold_transactions": (enrich.GOLD_FACT_SQL, 30),
    "merchants_mart": (marts.MERCHANTS_MART_SQL, 15),
    "customers_mart": (marts.CUSTOMERS_MART_SQL, 9),
    "payment_behavior_mart": (marts.PAYMENT_BEHAVIOR_MART_SQL, 6),
    "transaction_trend_mart": (marts.TRANSACTION_TREND_MART_SQL, 10),
    "executive_kpi_mart": (marts.EXECUTIVE_KPI_MART_SQL, 8),
}

FULL_REFRESH_SQL = " UNION ALL ".join(_count_sql(n, q, c) for n, (q, c) in _LAYER_SQL.items())

MARTS_PUBLISH_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS mart_name, (SELECT count(*) FROM ({q})) AS row_count, "
    f"CAST({c} AS INTEGER) AS column_count, true AS written"
    for n, (q, c) in _LAYER_SQL.items() if n in MART_NAMES
)

MART_CSV_EXPORT_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS mart_name, (SELECT count(*) FROM ({q})) AS rows, "
    f"'{','.join(marts.MART_COLUMNS[n])}' AS header"
    for n, (q, c) in _LAYER_SQL.items() if n in MART_NAMES
)

PARTITIONED_GOLD_SQL = (
    "SELECT transaction_id, transaction_date, amount, transaction_status, merchant_id "
    f"FROM ({enrich.GOLD_FACT_SQL}) WHERE transaction_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'"
)
