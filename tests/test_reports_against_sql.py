"""Data-quality reports and analytic slices agree with their reference SQL."""

from __future__ import annotations

import pytest

from support import assert_same_rows, duck, tables_dir
from paylens.operators import quality, slices
from paylens.plans import jobs

CASES = [
    ("city_normalization", quality.CITY_NORMALIZATION_SQL),
    ("currency_normalization", quality.CURRENCY_NORMALIZATION_SQL),
    ("payment_method_normalization", quality.PAYMENT_METHOD_NORMALIZATION_SQL),
    ("device_type_normalization", quality.DEVICE_TYPE_NORMALIZATION_SQL),
    ("status_normalization", quality.STATUS_NORMALIZATION_SQL),
    ("column_profile", quality.COLUMN_PROFILE_SQL),
    ("amount_validation", quality.AMOUNT_REJECTS_SQL),
    ("timestamp_format_profile", quality.TIMESTAMP_FORMAT_PROFILE_SQL),
    ("duplicate_transaction_report", quality.DUPLICATE_TRANSACTION_REPORT_SQL),
    ("merchant_dedup_report", quality.MERCHANT_DEDUP_REPORT_SQL),
    ("dq_audit_counts", quality.DQ_AUDIT_COUNTS_SQL),
    ("orphan_merchant_ids", quality.ORPHAN_MERCHANT_IDS_SQL),
    ("late_arrival_report", quality.LATE_ARRIVAL_REPORT_SQL),
    ("amount_bucket_distribution", slices.AMOUNT_BUCKET_DISTRIBUTION_SQL),
    ("hourly_profile", slices.HOURLY_PROFILE_SQL),
    ("weekday_hour_heatmap", slices.WEEKDAY_HOUR_HEATMAP_SQL),
    ("currency_mix", slices.CURRENCY_MIX_SQL),
    ("city_performance", slices.CITY_PERFORMANCE_SQL),
    ("device_performance", slices.DEVICE_PERFORMANCE_SQL),
    ("merchant_tier_summary", slices.MERCHANT_TIER_SUMMARY_SQL),
    ("top_merchants_per_category", slices.TOP_MERCHANTS_PER_CATEGORY_SQL),
    ("amount_percentiles_by_method", slices.AMOUNT_PERCENTILES_BY_METHOD_SQL),
    ("gmv_rollup_category_city", slices.GMV_ROLLUP_CATEGORY_CITY_SQL),
    ("method_share_by_month", slices.METHOD_SHARE_BY_MONTH_SQL),
    ("method_device_failure_matrix", slices.METHOD_DEVICE_FAILURE_MATRIX_SQL),
    ("merchant_concentration", slices.MERCHANT_CONCENTRATION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name, sql", CASES)
def test_report(spark, scale, name, sql):
    df = getattr(jobs, name)(spark, tables_dir(scale))
    assert_same_rows(df, duck(scale), sql)
