"""Bronze landing, the staged refresh and its resume, mart publishing, the
CSV hand-off and the date-partitioned gold table."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, duck, tables_dir
from paylens.functions import rules as R
from paylens.operators import marts
from paylens.operators.cleaning import CLEAN_MERCHANTS_SQL, CLEAN_TRANSACTIONS_SQL
from paylens.operators.enrich import GOLD_FACT_SQL
from paylens.plans import jobs, refresh
from paylens.sources import csv_export, store

SCALE = "sf0.001"

EXPECTED_COLUMNS = {
    "bronze_transactions": 13, "bronze_merchants": 8, "silver_transactions": 14, "silver_merchants": 9,
    "gold_transactions": 30, "merchants_mart": 15, "customers_mart": 9, "payment_behavior_mart": 6,
    "transaction_trend_mart": 10, "executive_kpi_mart": 8,
}


def expected_counts(con):
    counts = {
        "bronze_transactions": "SELECT count(*) FROM payment_feed",
        "bronze_merchants": "SELECT count(*) FROM merchant_feed",
        "silver_transactions": f"SELECT count(*) FROM ({CLEAN_TRANSACTIONS_SQL})",
        "silver_merchants": f"SELECT count(*) FROM ({CLEAN_MERCHANTS_SQL})",
        "gold_transactions": f"SELECT count(*) FROM ({GOLD_FACT_SQL})",
        "merchants_mart": f"SELECT count(*) FROM ({marts.MERCHANTS_MART_SQL})",
        "customers_mart": f"SELECT count(*) FROM ({marts.CUSTOMERS_MART_SQL})",
        "payment_behavior_mart": f"SELECT count(*) FROM ({marts.PAYMENT_BEHAVIOR_MART_SQL})",
        "transaction_trend_mart": f"SELECT count(*) FROM ({marts.TRANSACTION_TREND_MART_SQL})",
        "executive_kpi_mart": "SELECT 1",
    }
    return {k: con.sql(v).fetchall()[0][0] for k, v in counts.items()}


def fresh_root():
    return tempfile.mkdtemp(prefix="paylens-refresh-")


def test_bronze_keeps_raw_rows_unchanged(spark):
    df = jobs.bronze_ingest(spark, tables_dir(SCALE))
    assert df.columns == list(R.RAW_TRANSACTION_COLUMNS) + ["data_source", "layer", "ingested_at"]
    assert df.select("ingested_at").distinct().count() == 1
    assert {r.layer for r in df.select("layer").distinct().collect()} == {"bronze"}
    assert_same_rows(df, duck(SCALE), "SELECT * FROM payment_feed", list(R.RAW_TRANSACTION_COLUMNS))


def test_full_refresh_reports_every_table(spark):
    report = {r.table_name: r for r in jobs.full_refresh(spark, tables_dir(SCALE)).collect()}
    counts = expected_counts(duck(SCALE))
    assert list(report) == list(EXPECTED_COLUMNS)
    for name, columns in EXPECTED_COLUMNS.items():
        assert report[name].column_count == columns
        assert report[name].row_count == counts[name], name


def test_second_refresh_gives_same_tables(spark):
    first, second = fresh_root(), fresh_root()
    refresh.full_refresh(spark, tables_dir(SCALE), first)
    refresh.full_refresh(spark, tables_dir(SCALE), second)
    lineage = {"ingested_at", "transformed_at", "enriched_at"}
    for name in EXPECTED_COLUMNS:
        a = store.read_table(spark, f"{first}/{name}")
        b = store.read_table(spark, f"{second}/{name}")
        cols = [c for c in a.columns if c not in lineage]
        assert a.select(cols).exceptAll(b.select(cols)).count() == 0, name
        assert b.select(cols).exceptAll(a.select(cols)).count() == 0, name


def test_resume_after_stop_and_interrupted_write(spark):
    root = fresh_root()
    with pytest.raises(refresh.StoppedEarly):
        refresh.full_refresh(spark, tables_dir(SCALE), root, stop_after="silver_merchants")
    # Emulate a gold write cut short: files present, no commit marker.
    partial = f"{root}/gold_transactions"
    spark.range(3).write.parquet(partial)
    os.remove(os.path.join(partial, "_SUCCESS"))
    with pytest.raises(FileNotFoundError):
        store.read_table(spark, partial)
    resumed = {r.table_name: r.row_count for r in refresh.full_refresh(spark, tables_dir(SCALE), root).collect()}
    counts = expected_counts(duck(SCALE))
    assert resumed == counts
    gold = store.read_table(spark, partial)
    assert len(gold.columns) == 30


def test_refresh_restart_job_matches_full_refresh(spark):
    a = {tuple(r) for r in jobs.refresh_restart(spark, tables_dir(SCALE)).collect()}
    b = {tuple(r) for r in jobs.full_refresh(spark, tables_dir(SCALE)).collect()}
    assert a == b


def test_publish_tries_every_mart_and_reports_failures(spark):
    gold = jobs.gold_fact(spark, tables_dir(SCALE))

    def broken(_gold):
        raise RuntimeError("made-up failure for the test")

    builders = dict(marts.MARTS)
    builders["customers_mart"] = broken
    root = fresh_root()
    with pytest.raises(refresh.PublishFailed) as err:
        refresh.publish_marts(spark, gold, root, builders)
    report = {r[0]: r for r in err.value.report}
    assert report["customers_mart"][3] is False and report["customers_mart"][1] is None
    for name in ("merchants_mart", "payment_behavior_mart", "transaction_trend_mart", "executive_kpi_mart"):
        assert report[name][3] is True
        assert store.is_complete(spark, f"{root}/{name}")


def test_marts_publish_job(spark):
    report = {r.mart_name: r for r in jobs.marts_publish(spark, tables_dir(SCALE)).collect()}
    counts = expected_counts(duck(SCALE))
    for name in marts.MARTS:
        assert report[name].written
        assert report[name].row_count == counts[name]
        assert report[name].column_count == EXPECTED_COLUMNS[name]


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up merchant names with the characters the CSV hand-off must survive.
    rows = [
        ("m1", 'Tea, "Chai" & Co', 1.0 / 3.0, None),
        ("m2", "Café\xa0₹ Corner", 1e-7, "2025-01-02"),
        ("m3", "two\nlines", 123456789.123456789, ""),
        ("m4", None, -0.0, "x"),
    ]
    df = spark.createDataFrame(rows, "id string, name string, value double, note string").withColumn(
        "day", F.to_date(F.lit("2024-12-30"))
    )
    path = fresh_root() + "/mart"
    csv_export.write_csv(df.repartition(3), path)
    files = [store.read_text(spark, f"{path}/{name}") for name in store.list_names(spark, path) if name.endswith(".csv")]
    assert len(files) > 2 and files[0] == "id,name,value,note,day\n"
    assert "".join(files).count("id,name,value") == 1
    back = csv_export.read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_mart_csv_export_and_roundtrip_jobs(spark):
    exported = {r.mart_name: r for r in jobs.mart_csv_export(spark, tables_dir(SCALE)).collect()}
    counts = expected_counts(duck(SCALE))
    for name in marts.MARTS:
        assert exported[name].rows == counts[name]
    assert exported["payment_behavior_mart"].header.startswith("payment_method,time_segment,")
    back = jobs.mart_csv_roundtrip(spark, tables_dir(SCALE))
    assert_same_rows(back, duck(SCALE), marts.MERCHANTS_MART_SQL)


def test_partitioned_gold_reads_only_the_range(spark):
    df = jobs.partitioned_gold_write(spark, tables_dir(SCALE))
    sql = (
        f"SELECT transaction_id, transaction_date, amount, transaction_status, merchant_id FROM ({GOLD_FACT_SQL}) "
        "WHERE transaction_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'"
    )
    assert_same_rows(df, duck(SCALE), sql)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_partitioned_gold_whole_table_equals_gold(spark):
    path = fresh_root() + "/gold"
    gold = jobs.gold_fact(spark, tables_dir(SCALE))
    refresh.write_partitioned_gold(gold, path)
    back = store.read_table(spark, path).select(*R.GOLD_COLUMNS)
    cols = [c for c in R.GOLD_COLUMNS if c not in ("data_source", "layer", "ingested_at", "transformed_at", "enriched_at")]
    assert_same_rows(back, duck(SCALE), GOLD_FACT_SQL, cols)


def test_mart_column_layouts(spark):
    gold = jobs.gold_fact(spark, tables_dir(SCALE))
    for name, build in marts.MARTS.items():
        assert tuple(build(gold).columns) == marts.MART_COLUMNS[name]


@pytest.mark.parametrize(
    "name, sql",
    [("full_refresh", refresh.FULL_REFRESH_SQL), ("marts_publish", refresh.MARTS_PUBLISH_SQL),
     ("mart_csv_export", refresh.MART_CSV_EXPORT_SQL)],
)
def test_reports_against_sql(spark, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, tables_dir(SCALE)), duck(SCALE), sql)
