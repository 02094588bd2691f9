"""Job entry points: each takes a SparkSession and the folder holding the raw
feed tables, and returns the job's result as a lazy DataFrame.

The clean and enriched layers and the marts are stored once for each state of
the feeds; jobs read the layer they need and build it first where it is missing.
All tables lie below the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions import measures as M
from paylens.functions import rules as R
from paylens.operators import (
    affinity,
    approx,
    components,
    conversion,
    customers,
    dashboard,
    enrich,
    history as payment_history,
    marts,
    models,
    quality,
    refunds,
    registrations,
    restatement,
    risk,
    settlement,
    slices,
    trends,
)
from paylens.plans import daily, incremental, merchant_history as history, refresh
from paylens.session import new_run_folder, prepare
from paylens.sources import csv_export, feeds, jsonl, store
from paylens.streaming import dedup, hourly, replay


# --- layers -----------------------------------------------------------------

def silver_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean transactions: standardized, validated, one row per transaction id."""
    return refresh.stored_layer(spark, tables_dir, "silver_transactions")


def silver_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean merchants: deduplicated by raw id, standardized, missing id dropped."""
    return refresh.stored_layer(spark, tables_dir, "silver_merchants")


def gold_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30-column enriched transaction fact."""
    return refresh.stored_layer(spark, tables_dir, "gold_transactions")


# --- marts ------------------------------------------------------------------

def _sorted_mart(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return refresh.stored_layer(spark, tables_dir, name).orderBy(*marts.mart_order(name))


def merchants_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sorted_mart(spark, tables_dir, "merchants_mart")


def customers_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sorted_mart(spark, tables_dir, "customers_mart")


def payment_behavior_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sorted_mart(spark, tables_dir, "payment_behavior_mart")


def transaction_trend_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sorted_mart(spark, tables_dir, "transaction_trend_mart")


def executive_kpi_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.stored_layer(spark, tables_dir, "executive_kpi_mart")


# --- dashboard --------------------------------------------------------------

def kpi_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.kpi_cards(refresh.stored_layer(spark, tables_dir, "executive_kpi_mart"))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.monthly_trend(refresh.stored_layer(spark, tables_dir, "transaction_trend_mart"))


def payment_method_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.payment_method_ranking(refresh.stored_layer(spark, tables_dir, "payment_behavior_mart"))


def failure_rate_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.failure_rate_by_segment(refresh.stored_layer(spark, tables_dir, "payment_behavior_mart"))


def merchant_category_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.merchant_category_ranking(refresh.stored_layer(spark, tables_dir, "merchants_mart"))


def volume_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.volume_by_segment(refresh.stored_layer(spark, tables_dir, "payment_behavior_mart"))


# --- data quality -------------------------------------------------------------

def city_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return quality.city_normalization(feeds.raw_transactions(spark, tables_dir))


def currency_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return quality.currency_normalization(feeds.raw_transactions(spark, tables_dir))


def payment_method_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return quality.payment_method_normalization(feeds.raw_transactions(spark, tables_dir))


def device_type_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return quality.device_type_normalization(feeds.raw_transactions(spark, tables_dir))


def status_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return quality.status_normalization(feeds.raw_transactions(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return quality.column_profile(feeds.payment_feed(spark, tables_dir))


def amount_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine raw transactions with an invalid amount, with the reason:
    the rejects are written to a quarantine table and read back."""
    prepare(spark)
    path = new_run_folder(spark, "amount-quarantine")
    store.write_table(quality.amount_rejects(feeds.payment_feed(spark, tables_dir)), path)
    return store.read_table(spark, path)


def timestamp_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return quality.timestamp_format_profile(feeds.raw_transactions(spark, tables_dir))


def duplicate_transaction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return quality.duplicate_transaction_report(feeds.payment_feed(spark, tables_dir))


def merchant_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return quality.merchant_dedup_report(feeds.merchant_feed(spark, tables_dir))


def dq_audit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return quality.dq_audit_counts(
        feeds.raw_transactions(spark, tables_dir),
        silver_transactions(spark, tables_dir),
        feeds.merchant_feed(spark, tables_dir),
    )


def orphan_merchant_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_merchant_ids(silver_transactions(spark, tables_dir), silver_merchants(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return quality.late_arrival_report(feeds.payment_feed(spark, tables_dir))


# --- analytic slices ----------------------------------------------------------

def amount_bucket_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.amount_bucket_distribution(gold_fact(spark, tables_dir))


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.hourly_profile(gold_fact(spark, tables_dir))


def weekday_hour_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.weekday_hour_heatmap(gold_fact(spark, tables_dir))


def currency_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.currency_mix(gold_fact(spark, tables_dir))


def city_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.city_performance(gold_fact(spark, tables_dir))


def device_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.device_performance(gold_fact(spark, tables_dir))


def merchant_tier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.merchant_tier_summary(gold_fact(spark, tables_dir))


def top_merchants_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.top_merchants_per_category(refresh.stored_layer(spark, tables_dir, "merchants_mart"))


def amount_percentiles_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.amount_percentiles_by_method(gold_fact(spark, tables_dir))


def gmv_rollup_category_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.gmv_rollup_category_city(gold_fact(spark, tables_dir))


def method_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.method_share_by_month(gold_fact(spark, tables_dir))


def method_device_failure_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.method_device_failure_matrix(gold_fact(spark, tables_dir))


def merchant_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.merchant_concentration(gold_fact(spark, tables_dir))


# --- customers, risk, trends ------------------------------------------------------

def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_rfm(gold_fact(spark, tables_dir))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_cohort_retention(gold_fact(spark, tables_dir))


def customer_transaction_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_transaction_gaps(gold_fact(spark, tables_dir))


def repeat_customer_rate_by_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.repeat_customer_rate_by_merchant(gold_fact(spark, tables_dir))


def cross_currency_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.cross_currency_customers(gold_fact(spark, tables_dir))


def customer_city_spend_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_city_spend_rank(gold_fact(spark, tables_dir))


def payment_retry_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.payment_retry_sequences(gold_fact(spark, tables_dir))


def velocity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.velocity_alerts(gold_fact(spark, tables_dir))


def amount_outliers_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.amount_outliers_by_customer(gold_fact(spark, tables_dir))


def daily_failure_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.daily_failure_anomalies(gold_fact(spark, tables_dir))


def merchant_churn_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.merchant_churn_monthly(gold_fact(spark, tables_dir))


def rolling_7day_gmv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.rolling_7day_gmv(gold_fact(spark, tables_dir))


def month_over_month_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.month_over_month_growth(gold_fact(spark, tables_dir))


def merchant_affinity_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return affinity.merchant_affinity_pairs(gold_fact(spark, tables_dir))


# --- money: conversion, refunds, payouts, restated days --------------------------

def fx_normalized_gmv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversion.fx_normalized_gmv(gold_fact(spark, tables_dir), feeds.fx_rates(spark, tables_dir))


def refund_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refunds.refund_lag_report(gold_fact(spark, tables_dir), feeds.refund_links(spark, tables_dir))


def settlement_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settlement.settlement_reconciliation(gold_fact(spark, tables_dir), feeds.settlements(spark, tables_dir))


def merchant_balance_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settlement.merchant_balance_ledger(gold_fact(spark, tables_dir), feeds.settlements(spark, tables_dir))


def gmv_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return restatement.gmv_restatement(feeds.payment_feed(spark, tables_dir))


def payment_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the features of every payment for risk models, and return them."""
    path = f"{new_run_folder(spark, 'features')}/payment_history"
    store.write_table(payment_history.payment_history_features(gold_fact(spark, tables_dir)), path)
    return store.read_table(spark, path)


# --- approximate aggregates and sampling ---------------------------------------

def approx_daily_unique_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_unique_customers(gold_fact(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_amount_quantiles(gold_fact(spark, tables_dir))


def stratified_sample_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.stratified_sample_by_method(gold_fact(spark, tables_dir))


# --- landing, refresh and hand-off ------------------------------------------------

def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land both raw feeds unchanged as bronze tables, under one ingest time, and
    return the stored bronze transactions."""
    refresh.stored_layer(spark, tables_dir, "bronze_merchants")
    return refresh.stored_layer(spark, tables_dir, "bronze_transactions")


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole refresh as one job and report every table's shape."""
    return refresh.full_refresh(spark, tables_dir, new_run_folder(spark, "refresh"))


def refresh_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop a refresh after the gold stage, then resume it on the same root:
    completed stages are reused and the rest are built."""
    root = new_run_folder(spark, "refresh")
    try:
        refresh.full_refresh(spark, tables_dir, root, stop_after="gold_transactions")
    except refresh.StoppedEarly:
        pass
    return refresh.full_refresh(spark, tables_dir, root)


def marts_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the five marts from the stored gold fact under one root, each in
    place of what was published before."""
    root = f"{refresh.layers_root(spark, tables_dir)}/published"
    return refresh.publish_marts(spark, gold_fact(spark, tables_dir), root)


def mart_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the five marts as headed CSV folders for the BI tool."""
    return refresh.export_marts_csv(spark, gold_fact(spark, tables_dir), new_run_folder(spark, "marts-csv"))


def mart_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the exported merchants mart CSV back with its declared types."""
    prepare(spark)
    root = new_run_folder(spark, "marts-csv")
    mart = merchants_mart(spark, tables_dir)
    csv_export.write_csv(mart, f"{root}/merchants_mart")
    return csv_export.read_csv(spark, f"{root}/merchants_mart", mart.schema)


def partitioned_gold_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store gold partitioned by transaction date and read January 2025 back."""
    prepare(spark)
    path = f"{new_run_folder(spark, 'gold')}/gold_transactions"
    refresh.write_partitioned_gold(gold_fact(spark, tables_dir), path)
    return refresh.read_gold_between(spark, path, "2025-01-01", "2025-01-31").select(
        "transaction_id", "transaction_date", "amount", "transaction_status", "merchant_id"
    )


# --- delivered JSON Lines files ---------------------------------------------------

def jsonl_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load delivered transaction files into typed raw rows; malformed lines go
    to a quarantine partition of the same landing table."""
    prepare(spark)
    path = f"{new_run_folder(spark, 'landing')}/transaction_lines"
    decoded = jsonl.transaction_lines(feeds.feed_lines(spark, tables_dir))
    store.write_table(decoded.drop("keys"), path, partition_by=["state"])
    landed = store.read_table(spark, path)
    return jsonl.well_formed(landed, R.RAW_TRANSACTION_COLUMNS)


def jsonl_merchant_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load delivered merchant files into typed raw merchant rows; malformed
    lines go to a quarantine partition."""
    prepare(spark)
    path = f"{new_run_folder(spark, 'landing')}/merchant_lines"
    decoded = jsonl.merchant_lines(feeds.feed_lines(spark, tables_dir))
    store.write_table(decoded.drop("keys"), path, partition_by=["state"])
    landed = store.read_table(spark, path)
    return jsonl.well_formed(landed, R.RAW_MERCHANT_COLUMNS)


def jsonl_strict_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every delivered file for the all-or-nothing load; the load
    itself (written beside the report) takes only accepted files."""
    prepare(spark)
    root = new_run_folder(spark, "strict-load")
    decoded = jsonl.decode_lines(feeds.feed_lines(spark, tables_dir), R.RAW_TRANSACTION_COLUMNS)
    store.write_table(decoded.drop("keys"), f"{root}/decoded_lines")
    landed = store.read_table(spark, f"{root}/decoded_lines")
    tx_lines = landed.filter(F.col("file_name").startswith(jsonl.TRANSACTION_PREFIX))
    store.write_table(jsonl.strict_load(tx_lines, R.RAW_TRANSACTION_COLUMNS), f"{root}/transactions")
    return jsonl.file_validation(landed)


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered transaction file, fields added to or missing from the
    declared ten-field schema."""
    prepare(spark)
    return jsonl.schema_drift(jsonl.transaction_lines(feeds.feed_lines(spark, tables_dir)))


def merchant_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record the delivered merchant files twice (the second time changes nothing),
    store each merchant's versions and credit payments to the version of their date."""
    prepare(spark)
    root = new_run_folder(spark, "merchant-history")
    merchants = silver_merchants(spark, tables_dir)
    decoded = jsonl.merchant_lines(feeds.feed_lines(spark, tables_dir))
    history.record_deliveries(spark, root, decoded)
    history.record_deliveries(spark, root, decoded)
    store.write_table(history.versions(merchants, store.read_table(spark, f"{root}/{history.DAYS}")), f"{root}/versions")
    return history.credited(store.read_table(spark, f"{root}/versions"), gold_fact(spark, tables_dir)).select(
        "merchant_id", "valid_from", "valid_to", *history.ATTRIBUTES, "payments", "gmv"
    )


def merchant_registration_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group merchants of one city whose names differ by at most one character."""
    root = new_run_folder(spark, "registrations")
    merchants, mart = silver_merchants(spark, tables_dir), refresh.stored_layer(spark, tables_dir, "merchants_mart")
    store.write_table(registrations.registration_names(merchants), f"{root}/names")
    names = store.read_table(spark, f"{root}/names")
    connected = components.components(registrations.similar_names(names), f"{root}/components")
    return registrations.registration_groups(merchants, mart, names, connected)


# --- incremental maintenance --------------------------------------------------

def incremental_transaction_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the delivered transaction files into the keyed clean table, then
    apply them again (a re-run changes nothing); returns the clean business
    columns."""
    prepare(spark)
    root = f"{new_run_folder(spark, 'incremental')}/silver_transactions"
    incremental.create_table(spark, root, silver_transactions(spark, tables_dir), "transaction_id")
    lines = feeds.feed_lines(spark, tables_dir)
    incremental.merge_transactions(spark, root, lines)
    incremental.merge_transactions(spark, root, lines)
    return incremental.read_keyed(spark, root).select(*R.TRANSACTION_BUSINESS_COLUMNS)


def incremental_merchant_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the delivered merchant files into the keyed clean merchant table,
    then apply them again (a no-op); returns the merchant business columns."""
    prepare(spark)
    root = f"{new_run_folder(spark, 'incremental')}/silver_merchants"
    incremental.create_table(spark, root, silver_merchants(spark, tables_dir), "merchant_id")
    lines = feeds.feed_lines(spark, tables_dir)
    incremental.merge_merchants(spark, root, lines)
    incremental.merge_merchants(spark, root, lines)
    return incremental.read_keyed(spark, root).select(*R.MERCHANT_BUSINESS_COLUMNS)


def incremental_gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the deliveries into the clean tables, then rewrite only the gold
    date partitions they touch; returns volume and value per date of the
    refreshed gold."""
    prepare(spark)
    run = new_run_folder(spark, "incremental")
    tx_root, m_root, gold_path = f"{run}/silver_transactions", f"{run}/silver_merchants", f"{run}/gold_transactions"
    incremental.create_table(spark, tx_root, silver_transactions(spark, tables_dir), "transaction_id")
    incremental.create_table(spark, m_root, silver_merchants(spark, tables_dir), "merchant_id")
    refresh.write_partitioned_gold(
        enrich.gold_fact(incremental.read_keyed(spark, tx_root), incremental.read_keyed(spark, m_root)), gold_path
    )
    lines = feeds.feed_lines(spark, tables_dir)
    applied_tx, replaced_tx = incremental.merge_transactions(spark, tx_root, lines)
    changed_m = incremental.changed_merchants(*incremental.merge_merchants(spark, m_root, lines))
    new_tx, new_m = incremental.read_keyed(spark, tx_root), incremental.read_keyed(spark, m_root)
    dates = incremental.touched_dates(replaced_tx, applied_tx, new_tx, changed_m)
    incremental.refresh_gold_dates(spark, gold_path, new_tx, new_m, dates)
    gold = store.read_table(spark, gold_path)
    return gold.groupBy("transaction_date").agg(F.count(F.lit(1)).alias("transactions"), M.gmv().alias("gmv"))


def delivery_rollback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all delivered transaction files, then withdraw those of the newest
    delivery day; returns the transactions that this changes."""
    prepare(spark)
    root = f"{new_run_folder(spark, 'rollback')}/silver_transactions"
    incremental.create_table(spark, root, silver_transactions(spark, tables_dir), "transaction_id")
    lines = feeds.feed_lines(spark, tables_dir)
    incremental.merge_transactions(spark, root, lines)
    return incremental.rollback_changes(*incremental.withdraw_files(spark, root, jsonl.newest_transaction_files(lines)))


def daily_delivery_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep copies of all stored layers and marts up to date through every delivery
    day; returns the dashboard's figures at the start and after each day."""
    root = new_run_folder(spark, "daily")
    names = [*daily.SILVER, "gold_transactions", *marts.MARTS]
    daily.create_layers(root, {name: refresh.stored_layer(spark, tables_dir, name) for name in names})
    return daily.run_days(spark, root, feeds.feed_lines(spark, tables_dir))


# --- streaming ----------------------------------------------------------------

def _replay_and_dedup(spark: SparkSession, tables_dir: str, run: str, stop_during: int | None = None) -> str:
    """Deliver the feed file by file and clean the stream; with ``stop_during``
    the stream is cut short in that micro-batch and started again."""
    landing, sink, checkpoint = f"{run}/landing", f"{run}/clean", f"{run}/checkpoints/clean"
    feed = feeds.payment_feed(spark, tables_dir)
    files, per_batch = replay.file_counts(feed)
    replay.write_deliveries(feed, landing, files)
    if stop_during is not None:
        dedup.run_dedup(spark, landing, sink, checkpoint, per_batch, stop_during)
    dedup.run_dedup(spark, landing, sink, checkpoint, per_batch)
    return sink


def streaming_transaction_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the feed as a stream of deliveries, keeping each transaction id's
    first valid delivery; returns the clean table after the whole stream."""
    prepare(spark)
    run = new_run_folder(spark, "stream")
    return dedup.read_sink(spark, _replay_and_dedup(spark, tables_dir, run))


def streaming_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly event-time windows over the clean stream, with a seven-day
    lateness bound."""
    prepare(spark)
    run = new_run_folder(spark, "stream")
    sink = _replay_and_dedup(spark, tables_dir, run)
    hourly.run_hourly(spark, sink, f"{run}/hourly", f"{run}/checkpoints/hourly")
    return store.read_table(spark, f"{run}/hourly")


def streaming_restart_from_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop the streaming clean-up during its third micro-batch, with deliveries
    still pending, then restart it from its checkpoint."""
    prepare(spark)
    return dedup.read_sink(spark, _replay_and_dedup(spark, tables_dir, new_run_folder(spark, "stream"), stop_during=2))


# --- models ---------------------------------------------------------------------

def failure_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the failure-risk model on non-test payments, save it, and score
    the held-out payments."""
    prepare(spark)
    path = new_run_folder(spark, "failure-model")
    return models.failure_risk(gold_fact(spark, tables_dir), path)


def customer_segments_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four k-means behaviour segments of customers."""
    return models.kmeans_segments(models.segment_features(refresh.stored_layer(spark, tables_dir, "customers_mart")))


def merchant_gmv_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty-day daily value forecast per merchant."""
    gold = gold_fact(spark, tables_dir)
    return models.merchant_gmv_forecast(gold, models.last_delivered_day(feeds.payment_feed(spark, tables_dir)))


def merchant_gmv_forecast_accuracy(spark: SparkSession, tables_dir: str, first: str = "2026-05-02") -> DataFrame:
    """Forecast the thirty days from ``first`` on from the days before it, store
    the forecasts, and compare them with what was paid."""
    gold, start = gold_fact(spark, tables_dir), F.lit(first).cast("date")
    history, actual = models.held_out_values(gold, start)
    path = f"{new_run_folder(spark, 'forecast')}/daily"
    store.write_table(models.forecast_days(history, F.date_sub(start, 1)), path)
    return models.forecast_accuracy(store.read_table(spark, path), actual, gold)
