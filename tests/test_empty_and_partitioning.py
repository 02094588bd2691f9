"""Jobs survive an empty delivery, and results do not depend on how the
data is partitioned."""

from __future__ import annotations

import tempfile

import pytest

from support import tables_dir
from paylens.plans import jobs

LAZY_JOBS = [
    "silver_transactions", "silver_merchants", "gold_fact", "merchants_mart", "customers_mart",
    "payment_behavior_mart", "transaction_trend_mart", "executive_kpi_mart", "kpi_cards", "monthly_trend",
    "payment_method_ranking", "failure_rate_by_segment", "merchant_category_ranking", "volume_by_segment",
    "city_normalization", "column_profile", "timestamp_format_profile", "duplicate_transaction_report",
    "merchant_dedup_report", "dq_audit_counts", "orphan_merchant_ids", "late_arrival_report",
    "amount_bucket_distribution", "hourly_profile", "weekday_hour_heatmap", "currency_mix",
    "top_merchants_per_category", "amount_percentiles_by_method", "gmv_rollup_category_city",
    "method_share_by_month", "customer_rfm", "customer_cohort_retention", "customer_transaction_gaps",
    "cross_currency_customers", "customer_city_spend_rank", "payment_retry_sequences", "velocity_alerts",
    "amount_outliers_by_customer", "daily_failure_anomalies", "merchant_churn_monthly", "rolling_7day_gmv",
    "month_over_month_growth", "merchant_affinity_pairs", "approx_daily_unique_customers",
    "approx_amount_quantiles", "stratified_sample_by_method", "merchant_gmv_forecast", "schema_drift_report",
    "merchant_concentration", "method_device_failure_matrix",
]


@pytest.fixture(scope="module")
def empty_tables(spark):
    folder = tempfile.mkdtemp(prefix="paylens-empty-")
    for name in ("payment_feed", "merchant_feed", "feed_lines"):
        spark.read.parquet(f"{tables_dir('sf0.001')}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_job_on_empty_delivery(spark, empty_tables, name):
    rows = getattr(jobs, name)(spark, empty_tables).collect()
    if name in ("executive_kpi_mart", "kpi_cards", "dq_audit_counts", "merchant_concentration"):
        assert len(rows) == 1
    elif name == "column_profile":
        assert len(rows) == 11 and all(tuple(r)[1:] == (0, 0, 0, 0, None) for r in rows)
    else:
        assert rows == []


def test_marts_do_not_depend_on_partitioning(spark):
    results = []
    for parts in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append(sorted(map(tuple, jobs.merchants_mart(spark, tables_dir("sf0.01")).collect()), key=str))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
