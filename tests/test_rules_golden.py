"""Hand-checked rows through the clean layers, the gold fact and the marts,
and the edge cases of every rule. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paylens.functions import features as FT
from paylens.functions import rules as R
from paylens.functions import standardize as S
from paylens.operators import cleaning, enrich, marts, quality
from paylens.sources.feeds import RAW_MERCHANT_SCHEMA, RAW_TRANSACTION_SCHEMA

MERCHANTS = [
    ("m1", " Tea Stall ", "food & dining", " mumbai", "GOLD"),
    ("m1", " Tea Stall ", "food & dining", " mumbai", "GOLD"),
    ("m2", "bookNook", "RETAIL", None, "silver"),
    ("m3", None, None, "new delhi", None),
    (None, "Ghost A", "retail", "pune", "gold"),
    (None, "Ghost B", "retail", "pune", "gold"),
]
TRANSACTIONS = [
    ("t1", "c1", "m1", "500", "inr", "2024-12-28 06:00:00", "upi", "success", " mumbai", "android"),
    ("t1", "c1", "m1", "500", "inr", "2024-12-28 06:00:00", "upi", "success", " mumbai", "android"),
    ("t2", "c1", "m1", "500.01", "INR ₹", "30-12-2024 11:59:59", "UPI_payment", "SUCCESS", "MUMBAI", "iOS"),
    ("t3", "c1", "m2", "5000", "₹", "30-12-2024 17:00", "CC", "failed", None, "web portal"),
    ("t4", "c2", "m2", "100000", "usd", "2025-01-05 21:59:59", "credit-card", "Success", "new delhi", None),
    ("t5", "c2", None, "20000", None, "2025-01-05 22:00:00", None, "refunded", "pune", "ussd"),
    ("t6", "c3", "m9", "50000", "jpy", "2025/01/05 12:00", "online wallet", None, "pune", "tablet"),
    ("t7", "c3", "m1", "0", "inr", "2024-12-30 12:00:00", "upi", "success", "pune", "android"),
    ("t8", "c3", "m1", "100000.01", "inr", "2024-12-30 12:00:00", "upi", "success", "pune", "android"),
    ("t9", "c3", "m1", None, "inr", "2024-12-30 12:00:00", "upi", "success", "pune", "android"),
    ("t10", "c3", "m1", "-5", "inr", "2024-12-30 12:00:00", "upi", "failed", "pune", "android"),
    ("t10", "c3", "m1", "250", "inr", "2024-12-30 12:00:00", "upi", "failed", "pune", "android"),
]


@pytest.fixture(scope="module")
def layers(spark):
    run = F.lit("2025-02-01 00:00:00").cast("timestamp")
    raw_tx = spark.createDataFrame(TRANSACTIONS, RAW_TRANSACTION_SCHEMA)
    raw_m = spark.createDataFrame(MERCHANTS, RAW_MERCHANT_SCHEMA)
    silver_tx = cleaning.silver_transactions(cleaning.stamp_bronze(raw_tx, run), run)
    silver_m = cleaning.silver_merchants(cleaning.stamp_bronze(raw_m, run), run)
    gold = enrich.gold_fact(silver_tx, silver_m, run)
    return raw_tx, raw_m, silver_tx, silver_m, gold


def r4(x):
    return None if x is None else round(x, 4)


def test_audits(spark, layers):
    raw_tx, raw_m, silver_tx, _, _ = layers
    row = quality.dq_audit_counts(raw_tx, silver_tx, raw_m).first()
    assert tuple(row) == (5, 2, 1)


def test_silver_merchants(layers):
    rows = {tuple(r)[:5] for r in layers[3].collect()}
    assert rows == {
        ("m1", "Tea Stall", "Food & Dining", "Mumbai", "Gold"),
        ("m2", "bookNook", "Retail", "Unknown City", "Silver"),
        ("m3", "Unknown Merchant", "Unknown Category", "New Delhi", "Unknown Tier"),
    }


def test_gold_rows(layers):
    cols = ["transaction_id", "merchant_id", "transaction_currency", "payment_method", "transaction_status",
            "customer_city", "device_type", "transaction_date", "transaction_hour", "transaction_day_name",
            "transaction_week_of_year", "is_weekend", "time_segment", "is_peak_hour", "amount_bucket"]
    got = {r[0]: tuple(r) for r in layers[4].select(*cols).collect()}
    d = dt.date
    want = [
        ("t1", "m1", "INR", "UPI", "Success", "Mumbai", "Android", d(2024, 12, 28), 6, "Saturday", 52, True, "Morning", True, "Micro (0-500)"),
        ("t2", "m1", "INR", "UPI", "Success", "Mumbai", "IOS", d(2024, 12, 30), 11, "Monday", 1, False, "Morning", True, "Small (501-5000)"),
        ("t3", "m2", "INR", "Credit Card", "Failed", "Unknown City", "Website", d(2024, 12, 30), 17, "Monday", 1, False, "Evening", True, "Small (501-5000)"),
        ("t4", "m2", "USD", "Credit Card", "Success", "New Delhi", "Unknown Device", d(2025, 1, 5), 21, "Sunday", 1, True, "Evening", True, "High Value (50001-100000)"),
        ("t5", "Unknown Merchant", None, "Other Method", "Refunded", "Pune", "USSD", d(2025, 1, 5), 22, "Sunday", 1, True, "Night", False, "Medium (5001-20000)"),
        ("t6", "m9", "YEN", "Other Method", "Unknown Status", "Pune", "Unknown Device", None, None, None, None, None, "Night", False, "Large (20001-50000)"),
        ("t10", "m1", "INR", "UPI", "Failed", "Pune", "Android", d(2024, 12, 30), 12, "Monday", 1, False, "Afternoon", False, "Micro (0-500)"),
    ]
    assert got == {w[0]: w for w in want}
    sentinel = layers[4].filter("transaction_id IN ('t5', 't6')").select(
        "merchant_name", "merchant_category", "merchant_city", "merchant_tier").distinct().collect()
    assert [tuple(r) for r in sentinel] == [("Unknown Merchant", "Unknown Category", "Unknown City", "Unknown Tier")]


def test_merchants_mart(layers):
    rows = marts.merchants_mart(layers[4]).collect()
    got = [(r.merchant_id, r.total_transactions, r.successful_transactions, r.failed_transactions,
            r.refunded_transactions, r4(r.transaction_success_rate), r4(r.total_gross_merchandise_value),
            r4(r.total_refunded_amount), r4(r.avg_transaction_value), r.unique_customers, r.peak_transaction_hour)
           for r in rows]
    assert got == [
        ("Unknown Merchant", 1, 0, 0, 1, 0.0, 0.0, 20000.0, 20000.0, 1, 22),
        ("m1", 3, 2, 1, 0, 66.6667, 1000.01, 0.0, 416.67, 2, 6),
        ("m2", 2, 1, 1, 0, 50.0, 100000.0, 0.0, 52500.0, 2, 17),
        ("m9", 1, 0, 0, 0, 0.0, 0.0, 0.0, 50000.0, 1, None),
    ]


def test_customers_mart(layers):
    got = [(r.customer_id, r.total_transactions, r4(r.total_spend), r4(r.avg_transaction_value),
            r.favorite_payment_method, r.favorite_transaction_time_bucket, r4(r.weekend_transaction_ratio),
            r.high_value_transaction_count, r.merchant_category_preference)
           for r in marts.customers_mart(layers[4]).collect()]
    assert got == [
        ("c1", 3, 1000.01, 2000.0033, "UPI", "Morning", 33.3333, 0, "Food & Dining"),
        ("c2", 2, 100000.0, 60000.0, "Credit Card", "Evening", 100.0, 1, "Retail"),
        ("c3", 2, 0.0, 25125.0, "Other Method", "Afternoon", 0.0, 0, "Food & Dining"),
    ]


def test_payment_behavior_mart(layers):
    got = [(r.payment_method, r.time_segment, r.transaction_count, r4(r.success_rate), r4(r.failure_rate),
            r4(r.avg_transaction_amount)) for r in marts.payment_behavior_mart(layers[4]).collect()]
    assert got == [
        ("Credit Card", "Evening", 2, 50.0, 50.0, 52500.0),
        ("Other Method", "Night", 2, 0.0, 0.0, 35000.0),
        ("UPI", "Afternoon", 1, 0.0, 100.0, 250.0),
        ("UPI", "Morning", 2, 100.0, 0.0, 500.005),
    ]


def test_transaction_trend_mart(layers):
    got = [(r.transaction_date, r.daily_transactions, r4(r.daily_gmv), r4(r.daily_success_rate),
            r4(r.avg_transaction_value), r.unique_customers, r.unique_merchants, r.peak_hour_volume)
           for r in marts.transaction_trend_mart(layers[4]).collect()]
    d = dt.date
    assert got == [
        (d(2025, 1, 5), 2, 100000.0, 50.0, 60000.0, 1, 2, 1),
        (d(2024, 12, 30), 3, 500.01, 33.3333, 1916.67, 2, 2, 2),
        (d(2024, 12, 28), 1, 500.0, 100.0, 500.0, 1, 1, 1),
        (None, 1, 0.0, 0.0, 50000.0, 1, 1, 0),
    ]


def test_executive_kpi_mart(layers):
    r = marts.executive_kpi_mart(layers[4]).first()
    assert (r.total_transactions, r4(r.total_gmv), r4(r.overall_success_rate), r4(r.avg_transaction_size),
            r.active_customers, r.active_merchants, r.top_payment_method, r.peak_transaction_hour) == (
        7, 101000.01, 42.8571, 25178.5729, 3, 4, "UPI", 6)


def test_empty_input(spark, layers):
    gold = layers[4].limit(0)
    for name in ("merchants_mart", "customers_mart", "payment_behavior_mart", "transaction_trend_mart"):
        assert marts.MARTS[name](gold).count() == 0
    r = marts.executive_kpi_mart(gold).collect()
    assert len(r) == 1
    assert (r[0].total_transactions, r[0].active_customers, r[0].active_merchants) == (0, 0, 0)
    assert r[0].total_gmv is None and r[0].overall_success_rate is None and r[0].top_payment_method is None


def test_same_survivor_under_any_partitioning(spark):
    rows = [("d1", c, "m1", a, "inr", "2025-01-01 10:00:00", m, "success", "pune", "android")
            for c, a, m in [("c9", "10", "upi"), ("c1", "99", "cc"), ("c1", "98", "upi"), ("c1", "98", "db")]]
    rows += [(None, "c5", "m1", "5", "inr", None, "upi", "success", "pune", "android"),
             (None, "c4", "m2", "7", "inr", None, "upi", "failed", "pune", "android")]
    df = spark.createDataFrame(rows, RAW_TRANSACTION_SCHEMA)
    results = set()
    for parts in (1, 3, 7):
        shuffled = df.repartition(parts).orderBy(F.rand(parts))
        results.add(tuple(sorted((tuple(r) for r in cleaning.clean_transactions(shuffled).collect()), key=str)))
    assert len(results) == 1
    (rows_out,) = results
    by_id = {r[0]: r for r in rows_out}
    assert by_id["d1"][1:4] == ("c1", "m1", 98.0) and by_id["d1"][6] == "Debit Card"
    assert by_id[None][1] == "c4"


def test_null_id_group_counts_in_numerators_only(spark, layers):
    gold = layers[4].limit(0).unionByName(
        layers[4].filter("transaction_id = 't4'").withColumn("transaction_id", F.lit(None).cast("string"))
    )
    r = marts.merchants_mart(gold).first()
    assert r.total_transactions == 0 and r.successful_transactions == 1 and r.transaction_success_rate is None


@pytest.mark.parametrize(
    "text, number",
    [("abc", None), ("1,200", None), ("NaN", None), ("INF", None), ("₹499", None), ("", None), ("  ", None),
     ("12.5.1", None), ("1e3", 1000.0), (" 250.00", 250.0), ("-5", -5.0), ("500.01", 500.01)],
)
def test_amount_numbers(spark, text, number):
    got = spark.createDataFrame([(text,)], "a string").select(S.amount_number("a")).first()[0]
    assert got == number


@pytest.mark.parametrize(
    "text, parsed",
    [("2025-03-04", None), ("2025-03-04T05:06:07", None), ("2025-03-04 05:06:07.123", None),
     ("2025-02-30 05:06:07", None), ("12-25-2025 05:06", None), ("2025-03-04 5:06:07", None),
     (" 2025-03-04 05:06:07", None), ("N/A", None), ("1746000000", None),
     ("2025-03-04 05:06:07", dt.datetime(2025, 3, 4, 5, 6, 7)),
     ("04-03-2025 05:06:07", dt.datetime(2025, 3, 4, 5, 6, 7)),
     ("04-03-2025 05:06", dt.datetime(2025, 3, 4, 5, 6))],
)
def test_event_times(spark, text, parsed):
    got = spark.createDataFrame([(text,)], "t string").select(S.event_time("t")).first()[0]
    assert got == parsed


def test_event_times_are_read_without_a_pattern_parser(spark):
    """Parsing by pattern took most of the time that event times cost."""
    plan = spark.createDataFrame([("04-03-2025 05:06",)], "t string").select(S.event_time("t"))._jdf.queryExecution().optimizedPlan().toString()
    assert "cast(" in plan and "gettimestamp" not in plan


def test_aliases_and_text_rules(spark):
    df = spark.createDataFrame(
        [(" cad", "onilne wallet", "", "I Phone", " SUCCESS "), ("₹ INR", "online wallet", "navi-mumbai", "tablet", "succes"),
         ("JPY", "Net_Banking", "new  delhi", " web portal", None)],
        "c string, m string, city string, d string, s string",
    )
    got = [tuple(r) for r in df.select(S.currency_code("c"), S.payment_method("m"), S.customer_city("city"),
                                       S.device_type("d"), S.transaction_status("s")).collect()]
    assert got == [("CAD", "E-Wallet", "", "IOS", "Success"),
                   ("INR", "Other Method", "Navi-mumbai", "Unknown Device", "Succes"),
                   ("YEN", "Net Banking", "New  Delhi", "Website", "Unknown Status")]


def test_segments_and_bands(spark):
    hours = spark.createDataFrame([(h,) for h in (5, 6, 11, 12, 16, 17, 21, 22, None)], "h int")
    got = [r[0] for r in hours.select(FT.time_segment(F.col("h"))).collect()]
    assert got == ["Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Night", "Night"]
    amounts = spark.createDataFrame([(a,) for a in (500.0, 500.01, 5000.0, 100000.0, 100000.01, None)], "a double")
    got = [r[0] for r in amounts.select(FT.amount_bucket(F.col("a"))).collect()]
    assert got == ["Micro (0-500)", "Small (501-5000)", "Small (501-5000)", "High Value (50001-100000)",
                   R.OVERFLOW_BUCKET, R.OVERFLOW_BUCKET]
