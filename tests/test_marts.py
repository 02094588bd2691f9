"""The marts' aggregations on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest

from paylens.operators import marts

GOLD = (
    "transaction_id string, customer_id string, merchant_id string, merchant_name string, merchant_category string,"
    "merchant_city string, merchant_tier string, amount double, transaction_status string, payment_method string,"
    "time_segment string, amount_bucket string, is_weekend boolean, is_peak_hour boolean, transaction_hour int,"
    "transaction_date date, transaction_month int, transaction_year int"
)


def _gold(spark, rows):
    day = dt.date(2025, 3, 1)
    return spark.createDataFrame(
        [(str(n), c, m, m, "Food", "Pune", "Gold", 10.0, "Success", method, "Night", "Low", True, False, hour, day, 3, 2025)
         for n, (c, m, method, hour) in enumerate(rows)], GOLD,
    )


def test_ties_nulls_and_repeats_in_counts_and_favourites(spark):
    gold = _gold(spark, [("a", "m", "UPI", 9), ("a", "m", "Card", 8), (None, "m", "UPI", None), (None, "n", "Card", None), ("b", "n", "Card", None)])
    kpi = marts.executive_kpi_mart(gold).first()
    assert (kpi.total_transactions, kpi.active_customers, kpi.active_merchants) == (5, 2, 2)
    assert (kpi.top_payment_method, kpi.peak_transaction_hour) == ("Card", 8)
    customers = {r.customer_id: (r.total_transactions, r.favorite_payment_method) for r in marts.customers_mart(gold).collect()}
    assert customers == {"a": (2, "Card"), None: (2, "Card"), "b": (1, "Card")}
    merchants = {r.merchant_id: (r.unique_customers, r.peak_transaction_hour) for r in marts.merchants_mart(gold).collect()}
    assert merchants == {"m": (1, 8), "n": (1, None)}


@pytest.mark.parametrize("name", list(marts.MARTS))
def test_no_aggregation_keeps_a_table_of_values_or_repeats_rows(spark, name):
    plan = marts.MARTS[name](_gold(spark, [("a", "m", "UPI", 9)]))._jdf.queryExecution().executedPlan().toString()
    assert "mode(" not in plan and "ObjectHashAggregate" not in plan and "Expand" not in plan
