"""Layers and marts are stored once per state of the feeds and replaced in place."""

from __future__ import annotations

import glob
import os

import pytest

from support import tables_dir
from paylens.plans import jobs, refresh
from paylens.session import prepare


@pytest.fixture
def deliveries(spark, tmp_path):
    """A feed folder, and a function that adds copies of its payments under new ids."""
    for name in ("payment_feed", "merchant_feed"):
        spark.read.parquet(f"{tables_dir('sf0.001')}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")

    def add(rows):
        columns = ["concat('NEW', monotonically_increasing_id()) AS transaction_id", "customer_id", "merchant_id", "'5' AS amount"]
        rest = ["currency", "transaction_timestamp", "payment_method", "transaction_status", "city", "device_type", "received_at"]
        feed = spark.read.parquet(f"{tables_dir('sf0.001')}/payment_feed.parquet").limit(rows)
        feed.selectExpr(*columns, *rest).write.mode("append").parquet(f"{tmp_path}/payment_feed.parquet")

    return str(tmp_path), add


def files_below(folder):
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{folder}/**/*.parquet", recursive=True) if os.path.isfile(p)}


def test_second_job_reuses_the_layers_and_new_payments_replace_them(spark, deliveries):
    feeds, add = deliveries
    root = refresh.layers_root(spark, feeds)
    before = jobs.payment_behavior_mart(spark, feeds).groupBy().sum("transaction_count").first()[0]
    stored = files_below(root)
    assert jobs.payment_behavior_mart(spark, feeds).groupBy().sum("transaction_count").first()[0] == before
    assert files_below(root) == stored
    add(7)
    assert jobs.payment_behavior_mart(spark, feeds).groupBy().sum("transaction_count").first()[0] == before + 7
    assert not set(files_below(root)) & set(stored)


def test_a_write_cut_short_is_done_again(spark, deliveries):
    feeds, _ = deliveries
    rows = jobs.gold_fact(spark, feeds).count()
    gold = f"{refresh.layers_root(spark, feeds)}/gold_transactions"
    os.remove(f"{gold}/_SUCCESS")
    os.remove(next(iter(files_below(gold))))
    assert jobs.gold_fact(spark, feeds).count() == rows


def test_merchant_rows_are_combined_before_the_shuffle(spark, deliveries):
    feeds, _ = deliveries
    plan = jobs.repeat_customer_rate_by_merchant(spark, feeds)._jdf.queryExecution().executedPlan().toString()
    assert "payment_feed" not in plan and "partial_" in plan.split("Exchange")[-1]


def test_one_task_reads_a_bounded_part_of_a_feed(spark, tmp_path, monkeypatch):
    """What a task holds while it sorts must not grow with the files of a feed."""
    monkeypatch.setattr("paylens.session.SPLIT_BYTES", 100_000)
    path = f"{tmp_path}/payment_feed.parquet"
    spark.range(200_000).selectExpr("uuid() AS transaction_id").coalesce(1).write.parquet(path)
    prepare(spark)
    try:
        assert spark.read.parquet(path).rdd.getNumPartitions() >= sum(map(os.path.getsize, glob.glob(f"{path}/*.parquet"))) // 100_000
    finally:
        monkeypatch.undo()
        prepare(spark)
