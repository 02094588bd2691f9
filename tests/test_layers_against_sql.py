"""The clean layers, gold fact, marts and dashboard queries agree with their
reference SQL run by DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from support import assert_same_rows, duck, tables_dir
from paylens.functions import rules as R
from paylens.operators import cleaning, enrich, marts
from paylens.plans import jobs

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param


def test_clean_transactions(spark, scale):
    df = jobs.silver_transactions(spark, tables_dir(scale))
    assert df.columns == list(R.SILVER_TRANSACTION_COLUMNS)
    assert_same_rows(df, duck(scale), cleaning.CLEAN_TRANSACTIONS_SQL, list(R.TRANSACTION_BUSINESS_COLUMNS))


def test_clean_merchants(spark, scale):
    df = jobs.silver_merchants(spark, tables_dir(scale))
    assert df.columns == list(R.SILVER_MERCHANT_COLUMNS)
    assert_same_rows(df, duck(scale), cleaning.CLEAN_MERCHANTS_SQL, list(R.MERCHANT_BUSINESS_COLUMNS))


def test_gold_fact(spark, scale):
    df = jobs.gold_fact(spark, tables_dir(scale))
    assert df.columns == list(R.GOLD_COLUMNS)
    business = [c for c in R.GOLD_COLUMNS if c not in ("data_source", "layer", "ingested_at", "transformed_at", "enriched_at")]
    assert_same_rows(df, duck(scale), enrich.GOLD_FACT_SQL, business)


@pytest.mark.parametrize(
    "name, sql",
    [
        ("merchants_mart", marts.MERCHANTS_MART_SQL),
        ("customers_mart", marts.CUSTOMERS_MART_SQL),
        ("payment_behavior_mart", marts.PAYMENT_BEHAVIOR_MART_SQL),
        ("transaction_trend_mart", marts.TRANSACTION_TREND_MART_SQL),
        ("executive_kpi_mart", marts.EXECUTIVE_KPI_MART_SQL),
    ],
)
def test_marts_and_dashboard(spark, scale, name, sql):
    df = getattr(jobs, name)(spark, tables_dir(scale))
    assert_same_rows(df, duck(scale), sql)
