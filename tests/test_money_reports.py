"""Conversion, refunds, payouts and restated days: against reference SQL, and
against small tables worked out by hand (made up for these tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from support import  tables_dir
from paylens.functions import rules as R
from paylens.operators import conversion, refunds, restatement, settlement


def day(text):
    return dt.date.fromisoformat(text) if text else None


def time(text):
    return dt.datetime.fromisoformat(text) if text else None


def gold(spark, rows):
    """Rows of (id, merchant, amount, currency, time, status)."""
    schema = ("transaction_id string, merchant_id string, amount double, transaction_currency string, "
              "transaction_timestamp timestamp, transaction_status string, transaction_date date, payment_method string")
    return spark.createDataFrame([(*r[:4], time(r[4]), r[5], time(r[4]) and time(r[4]).date(), "UPI") for r in rows], schema)


def test_rates_of_weekends_corrections_and_missing_days(spark):
    rates = [
        (1, "2025-01-03", "USD", 80.0, "2025-01-03 09:00"), (2, "2025-01-03", "USD", 82.0, "2025-01-03 18:00"),
        (3, "2025-01-03", "USD", 83.0, "2025-01-03 18:00"), (4, "2025-01-06", "USD", None, "2025-01-06 09:00"),
        (5, "2025-01-07", "USD", 90.0, "2025-01-07 09:00"), (6, "2025-01-07", "EUR", float("nan"), "2025-01-07 09:00"),
        (7, "2025-01-07", "EUR", -1.0, "2025-01-07 09:00"),
    ]
    table = spark.createDataFrame([(i, day(d), c, r, time(p)) for i, d, c, r, p in rates],
                                  "rate_id long, rate_date date, currency_code string, inr_per_unit double, published_at timestamp")
    payments = gold(spark, [
        ("a", "m", 1.0, "USD", "2025-01-02 10:00", "Success"),   # before the first rate
        ("b", "m", 2.0, "USD", "2025-01-05 10:00", "Success"),   # Sunday: Friday's last rate
        ("c", "m", 3.0, "USD", "2025-01-06 10:00", "Success"),   # rate missing: Friday's
        ("d", "m", 4.0, "USD", "2025-01-07 10:00", "Success"), ("e", "m", 5.0, "EUR", "2025-01-07 10:00", "Success"),
        ("f", "m", 6.0, "INR", None, "Success"), ("g", "m", 7.0, None, None, "Success"), ("h", "m", 8.0, "USD", None, "Success"),
        ("i", "m", 9.0, "INR", "2025-01-07 10:00", "Failed"),
    ])
    got = {r[0]: tuple(r)[1:] for r in conversion.fx_normalized_gmv(payments, table).collect()}
    assert got == {
        day("2025-01-02"): (1, 0.0, 1, 1.0), day("2025-01-05"): (1, 166.0, 0, 2.0), day("2025-01-06"): (1, 249.0, 0, 3.0),
        day("2025-01-07"): (2, 360.0, 1, 9.0), None: (3, 6.0, 2, 21.0),
    }


def test_refund_lags(spark):
    payments = gold(spark, [
        ("p1", "m", 5.0, "INR", "2025-01-01 10:00", "Success"), ("p2", "m", 5.0, "INR", None, "Success"),
        ("p3", "n", 5.0, "INR", "2025-01-05 10:00", "Success"), ("r1", "m", 5.0, "INR", "2025-01-01 11:30", "Refunded"),
        ("r2", "m", 5.0, "INR", "2025-01-01 10:10", "Refunded"), ("r3", "m", 5.0, "INR", "2025-01-01 11:50", "Refunded"),
        ("r4", "m", 5.0, "INR", "2025-01-09 10:00", "Refunded"), ("r5", "n", 5.0, "INR", "2025-01-04 10:00", "Refunded"),
        ("f", "m", 5.0, "INR", "2025-01-02 10:00", "Failed"),
    ])
    links = [("r1", "p1"), ("r1", "p1"), ("r2", "p1"), ("r3", "p1"), ("r4", "p1"), ("r4", "p2"), ("r5", "p3"), ("r5", "gone"), ("r5", None), ("f", "p1"), ("r1", "r2")]
    table = spark.createDataFrame([(n, *pair) for n, pair in enumerate(links)], "link_id long, refund_transaction_id string, original_transaction_id string")
    got = sorted(tuple(r) for r in refunds.refund_lag_report(payments, table).collect())
    # Lags at m: 10 minutes, 90, 110 and eight days; the second of four is the median.
    assert got == [
        ("m", "UPI", 5, 4, pytest.approx((1 / 6 + 1.5 + 11 / 6 + 192) / 4), 1.5, 192.0),
        ("n", "UPI", 1, 0, None, None, None),
    ]


def test_every_settlement_status(spark):
    payments = gold(spark, [
        ("a", "m", 0.1, "INR", "2025-01-01 10:00", "Success"), ("b", "m", 0.2, "INR", "2025-01-01 11:00", "Success"),
        ("c", "m", 5.0, "INR", "2025-01-02 10:00", "Success"), ("d", "m", 5.0, "INR", "2025-01-03 10:00", "Success"),
        ("e", "m", 5.0, "INR", "2025-01-04 10:00", "Success"), ("f", "m", 9.0, "INR", "2025-01-05 10:00", "Failed"),
        ("g", "m", 9.0, "INR", None, "Success"),
    ])
    payouts = [("m", "2025-01-01", 0.3), ("m", "2025-01-02", 9.0), ("m", "2025-01-02", -5.0), ("m", "2025-01-03", 5.01),
               ("m", "2025-01-05", None), ("m", "2025-01-05", float("nan")), (None, "2025-01-04", 5.0)]
    table = spark.createDataFrame([(m, day(d), a) for m, d, a in payouts], "merchant_id string, payment_date date, settled_amount double")
    got = sorted(tuple(r) for r in settlement.settlement_reconciliation(payments, table).collect())
    assert got == [
        ("m", day("2025-01-01"), 2, 0.3, 0.3, 0.0, "matched"), ("m", day("2025-01-02"), 1, 5.0, 4.0, -1.0, "short"),
        ("m", day("2025-01-03"), 1, 5.0, 5.01, 0.01, "over"), ("m", day("2025-01-04"), 1, 5.0, 0.0, -5.0, "unsettled"),
        ("m", day("2025-01-05"), 0, 0.0, 0.0, 0.0, "unexpected"),
    ]


def test_balance_carried_over_a_quiet_month(spark):
    payments = gold(spark, [
        ("a", "m", 10.0, "INR", "2025-01-05 10:00", "Success"), ("b", "m", 4.0, "INR", "2025-01-31 23:00", "Refunded"),
        ("c", "m", 9.0, "INR", "2025-01-06 10:00", "Failed"), ("d", "m", 9.0, "INR", None, "Success"), ("e", "n", 1.0, "INR", "2025-02-01 00:00", "Success"),
    ])
    payouts = [("m", "2025-03-02", 7.5), ("m", "2025-03-30", -0.5), ("m", "2025-03-30", None), ("m", "2025-03-30", float("inf")), (None, "2025-04-01", 3.0)]
    table = spark.createDataFrame([(m, day(d), a) for m, d, a in payouts], "merchant_id string, settled_on date, settled_amount double")
    assert sorted(tuple(r) for r in settlement.merchant_balance_ledger(payments, table).collect()) == [
        ("m", day("2025-01-01"), 0.0, 10.0, 4.0, 0.0, 6.0), ("m", day("2025-02-01"), 6.0, 0.0, 0.0, 0.0, 6.0),
        ("m", day("2025-03-01"), 6.0, 0.0, 0.0, 7.0, -1.0), ("n", day("2025-02-01"), 0.0, 1.0, 0.0, 0.0, 1.0),
    ]


def test_restated_days_equal_separate_builds(spark):
    """Each value equals that of a clean table built from what had arrived by then."""
    from paylens.operators import cleaning
    from paylens.sources import feeds

    feed = feeds.payment_feed(spark, tables_dir("odd")).cache()
    got = {r.transaction_date: r for r in restatement.gmv_restatement(feed).collect()}
    final = cleaning.clean_transactions(feed).select(F.to_date("transaction_timestamp").alias("d")).distinct().dropna()
    assert set(got) == {r.d for r in final.collect()}
    for date in sorted(got)[5::150]:
        for after in restatement.AFTER_DAYS:
            arrived = feed.where(F.col("received_at") < F.date_add(F.lit(date), after).cast("timestamp"))
            rows = cleaning.clean_transactions(arrived).where((F.to_date("transaction_timestamp") == F.lit(date)) & (F.col("transaction_status") == R.SUCCESS))
            assert got[date][f"gmv_{after}d"] == pytest.approx(rows.agg(F.coalesce(F.sum("amount"), F.lit(0.0))).first()[0]), (date, after)
    feed.unpersist()
