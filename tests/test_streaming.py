"""The streaming clean-up, its hourly windows and a stop/restart from the
checkpoint, checked against the final tables their rules define."""

from __future__ import annotations

import tempfile

from support import assert_same_rows, duck, tables_dir
from paylens.plans import jobs
from paylens.sources import feeds
from paylens.streaming import dedup, hourly, replay

SCALE = "sf0.001"


def test_streaming_dedup_keeps_first_valid_delivery(spark):
    assert_same_rows(jobs.streaming_transaction_dedup(spark, tables_dir(SCALE)), duck(SCALE), dedup.STREAMING_DEDUP_SQL)


def test_streaming_hourly_volume(spark):
    assert_same_rows(jobs.streaming_hourly_volume(spark, tables_dir(SCALE)), duck(SCALE),
                     hourly.STREAMING_HOURLY_VOLUME_SQL)


def test_restart_from_checkpoint_loses_and_doubles_nothing(spark):
    assert_same_rows(jobs.streaming_restart_from_checkpoint(spark, tables_dir("odd")), duck("odd"),
                     dedup.STREAMING_DEDUP_SQL)


def test_rerun_with_no_new_files_adds_nothing(spark):
    run = tempfile.mkdtemp(prefix="paylens-stream-")
    replay.write_deliveries(feeds.payment_feed(spark, tables_dir(SCALE)), f"{run}/landing", 3)
    dedup.run_dedup(spark, f"{run}/landing", f"{run}/clean", f"{run}/cp")
    first = dedup.read_sink(spark, f"{run}/clean").count()
    dedup.run_dedup(spark, f"{run}/landing", f"{run}/clean", f"{run}/cp")
    assert dedup.read_sink(spark, f"{run}/clean").count() == first


def test_best_copy_per_id_orders_by_arrival_then_content():
    import datetime as dt

    import pyarrow as pa

    t0, t1 = dt.datetime(2025, 1, 1, 10), dt.datetime(2025, 1, 1, 11)
    rows = [
        ("T1", "C2", "M1", 5.0, "INR", t0, "UPI", "Success", "Pune", "Android", t1),
        ("T1", "C1", "M1", 9.0, "INR", t0, "UPI", "Failed", "Pune", "Android", t1),
        ("T1", "C9", "M1", 1.0, "INR", t0, "UPI", "Success", "Pune", "Android", t0),
        (None, "C3", "M1", 2.0, "INR", None, "UPI", "Success", "Pune", "Android", t1),
        (None, None, "M1", 3.0, "INR", None, "UPI", "Success", "Pune", "Android", t1),
    ]
    for cut in (1, 3, 5):  # whatever batches the rows come in
        parts = [pa.RecordBatch.from_pylist([dict(zip(dedup.OUTPUT_COLUMNS, r)) for r in part], pa.schema(
            [(c, pa.float64() if c == "amount" else pa.timestamp("us") if c in ("transaction_timestamp", "received_at") else pa.string())
             for c in dedup.OUTPUT_COLUMNS])) for part in (rows[:cut], rows[cut:])]
        got = [(r["transaction_id"], r["customer_id"]) for b in dedup.best_copy_per_id(iter(parts)) for r in b.to_pylist()]
        assert len(got) == 2 and set(got) == {("T1", "C9"), (None, "C3")}


def test_far_event_years_pass_the_stream(spark):
    import datetime as dt

    now = dt.datetime(2025, 6, 1)
    # Made-up deliveries with event years outside the range of nanosecond clocks, and many without an id.
    rows = [(i, "C1", "M1", "10", "inr", f"{year}-06-01 10:15:00", "upi", "success", "pune", "android", now)
            for i, year in [("T1", 1066), ("T2", 9999), *[(None, 2025)] * 500]]
    folder = tempfile.mkdtemp(prefix="paylens-years-")
    spark.createDataFrame(rows, dedup.FEED_SCHEMA).write.parquet(f"{folder}/payment_feed.parquet")
    clean = jobs.streaming_restart_from_checkpoint(spark, folder)
    got = clean.selectExpr("transaction_id", "year(transaction_timestamp)").collect()
    assert {tuple(r) for r in got} == {("T1", 1066), ("T2", 9999), (None, 2025)} and len(got) == 3


def test_lateness_bound_is_inclusive_to_the_microsecond(spark):
    import datetime as dt

    import duckdb

    ev = dt.datetime(2025, 6, 1, 10, 15, 0)
    bound = dt.datetime(2025, 6, 1, 11, 0, 0) + dt.timedelta(days=7)
    # Made-up deliveries: on time, exactly at the bound, just past it, and a
    # later copy of an id already delivered.
    rows = [
        ("T1", "C1", "M1", "10", "inr", "2025-06-01 10:15:00", "upi", "success", "pune", "android", ev),
        ("T2", "C1", "M1", "20", "inr", "2025-06-01 10:15:00", "upi", "failed", "pune", "android", bound),
        ("T3", "C1", "M1", "30", "inr", "2025-06-01 10:15:00", "upi", "success", "pune", "android",
         bound + dt.timedelta(microseconds=1)),
        ("T1", "C9", "M1", "99", "inr", "2025-06-01 10:20:00", "upi", "success", "pune", "android",
         ev + dt.timedelta(hours=1)),
    ]
    schema = ("transaction_id string, customer_id string, merchant_id string, amount string, currency string, "
              "transaction_timestamp string, payment_method string, transaction_status string, city string, "
              "device_type string, received_at timestamp")
    folder = tempfile.mkdtemp(prefix="paylens-late-")
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/payment_feed.parquet")
    got = {tuple(r) for r in jobs.streaming_hourly_volume(spark, folder).collect()}
    assert got == {(dt.datetime(2025, 6, 1, 10, 0), 2, 10.0, 1)}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW payment_feed AS SELECT * FROM read_parquet('{folder}/payment_feed.parquet/*.parquet')")
    assert_same_rows(jobs.streaming_hourly_volume(spark, folder), con, hourly.STREAMING_HOURLY_VOLUME_SQL)
