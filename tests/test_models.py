"""Models: held-out quality of the failure-risk model, the k-means fixed
point, and held-out accuracy of the merchant value forecast."""

from __future__ import annotations

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from support import tables_dir
from paylens.operators import models
from paylens.plans import jobs
from paylens.sources import feeds

SCALE = "sf0.01"


def test_failure_risk_quality_on_held_out_rows(spark):
    scored = jobs.failure_risk_model(spark, tables_dir(SCALE)).cache()
    rows = scored.collect()
    assert len(rows) >= 2000
    assert all(r.transaction_id.endswith("0") for r in rows)
    assert all(0.0 <= r.failure_probability <= 1.0 for r in rows)
    auc = BinaryClassificationEvaluator(rawPredictionCol="failure_probability", labelCol="y").evaluate(
        scored.withColumn("y", F.col("failed").cast("double"))
    )
    assert auc >= 0.60, auc
    mean_p = np.mean([r.failure_probability for r in rows])
    share = np.mean([r.failed for r in rows])
    assert abs(mean_p - share) <= 0.02, (mean_p, share)
    gold = jobs.gold_fact(spark, tables_dir(SCALE))
    expected = gold.filter(F.col("transaction_id").endswith("0") & F.col("transaction_status").isin("Success", "Failed"))
    assert expected.count() == len(rows)


def test_kmeans_result_is_a_fixed_point(spark):
    rows = jobs.customer_segments_kmeans(spark, tables_dir(SCALE)).collect()
    x = np.array([[r.f_transactions, r.f_spend, r.f_avg_value, r.f_weekend] for r in rows])
    seg = np.array([r.segment for r in rows])
    assert set(seg) == {0, 1, 2, 3}
    assert np.allclose(x.mean(axis=0), 0, atol=1e-9) and np.allclose(x.std(axis=0), 1, atol=1e-9)
    cent = np.array([x[seg == j].mean(axis=0) for j in range(4)])
    assert list(np.argsort(cent[:, 1], kind="stable")) == [0, 1, 2, 3]
    d = ((x[:, None, :] - cent[None, :, :]) ** 2).sum(axis=2)
    nearest = np.array([int(np.flatnonzero(row <= row.min() + 1e-9)[0]) for row in d])
    assert (nearest == seg).all()


def test_forecast_tracks_held_out_month(spark):
    gold = jobs.gold_fact(spark, tables_dir(SCALE))
    end = models.last_delivered_day(feeds.payment_feed(spark, tables_dir(SCALE)))
    cut = F.date_sub(end, 30)
    forecast = models.merchant_gmv_forecast(gold.filter(F.col("transaction_date") <= cut), as_of=cut)
    rows = forecast.collect()
    assert rows and all(r.forecast_gmv >= 0 for r in rows)
    per_merchant = {}
    for r in rows:
        per_merchant.setdefault(r.merchant_id, set()).add(r.horizon_day)
    assert all(days == set(range(1, 31)) for days in per_merchant.values())
    predicted = sum(r.forecast_gmv for r in rows)
    actual = gold.filter((F.col("transaction_date") > cut) & (F.col("transaction_date") <= F.date_add(cut, 30))
                         & (F.col("transaction_status") == "Success")
                         & (F.col("merchant_id") != "Unknown Merchant")).agg(F.sum("amount")).first()[0]
    assert abs(predicted - actual) <= 0.35 * actual, (predicted, actual)


def test_quiet_merchant_is_forecast(spark):
    """A merchant without payments for three months still gets its thirty days."""
    rows = [("M1", "2026-01-05", 10.0, "Success"), ("M2", "2026-04-20", 28.0, "Success"), ("M2", "2026-04-27", 28.0, "Success")]
    gold = spark.createDataFrame(rows, "merchant_id string, day string, amount double, transaction_status string")
    gold = gold.withColumn("transaction_date", F.to_date("day"))
    found = models.merchant_gmv_forecast(gold, as_of=F.lit("2026-04-30").cast("date")).collect()
    by_merchant = {m: [r.forecast_gmv for r in found if r.merchant_id == m] for m in ("M1", "M2")}
    assert [len(v) for v in by_merchant.values()] == [30, 30]
    assert sum(by_merchant["M1"]) == 0 < sum(by_merchant["M2"])


def test_a_small_last_day_ends_the_history(spark):
    """One payment on the last day after 3,000 earlier ones, and one dated after its delivery."""
    rows = [("M1", "2026-04-01", "2026-04-01")] * 3000 + [("M2", "2026-04-30", "2026-05-20"), ("M1", "2026-12-05", "2026-05-12")]
    feed = spark.createDataFrame(rows, "merchant_id string, day string, received string").select(
        "merchant_id", F.concat("day", F.lit(" 10:00:00")).alias("transaction_timestamp"), F.to_date("day").alias("transaction_date"),
        F.to_timestamp(F.concat("received", F.lit(" 11:00:00"))).alias("received_at"), F.lit(28.0).alias("amount"), F.lit("Success").alias("transaction_status"),
    )
    found = models.merchant_gmv_forecast(feed, models.last_delivered_day(feed)).collect()
    assert {str(r.forecast_date) for r in found if r.horizon_day == 1} == {"2026-05-01"}
    assert sum(r.forecast_gmv for r in found if r.merchant_id == "M2") > 0


def test_forecast_of_held_out_days(spark):
    rows = jobs.merchant_gmv_forecast_accuracy(spark, tables_dir("sf0.01")).collect()
    actual, forecast, error = (sum(r[c] for r in rows) for c in ("actual_gmv", "forecast_gmv", "abs_error"))
    assert error <= 0.85 * actual and abs(forecast - actual) <= 0.35 * actual
    gold = jobs.gold_fact(spark, tables_dir("sf0.01")).where("transaction_status = 'Success'")
    assert sum(r.merchants for r in rows) == gold.where("transaction_date < '2026-05-02'").select("merchant_id").distinct().count()
    # The held-out days have no part in the forecast.
    first = F.lit("2026-05-02").cast("date")
    later = F.col("transaction_date") >= first
    changed = gold.withColumn("amount", F.when(later, F.col("amount") * 7).otherwise(F.col("amount")))
    before, after = (
        sorted(map(tuple, models.forecast_days(models.held_out_values(g, first)[0], F.date_sub(first, 1)).collect())) for g in (gold, changed)
    )
    assert before == after and len(before) == 30 * sum(r.merchants for r in rows)


def test_failure_model_stores_only_what_it_reads(spark, tmp_path, monkeypatch):
    schema = ("transaction_id string, merchant_id string, amount double, transaction_status string, payment_method string, device_type string,"
              "time_segment string, amount_bucket string, merchant_tier string, merchant_category string, transaction_hour int,"
              "is_weekend boolean, remark string")
    gold = spark.createDataFrame(
        [(str(n), f"m{n % 3}", 5.0 + n, "Failed" if n % 4 == 0 else "Success", "UPI" if n % 2 else "Card", "Android",
          "Night", "Low", "Gold", "Food", n % 24, n % 7 == 0, "not read") for n in range(80)], schema,
    )
    monkeypatch.setattr(models, "new_run_folder", lambda spark, job: f"{tmp_path}/{job}")
    assert models.failure_risk(gold).count() == 8
    stored = {p.name: set(spark.read.parquet(str(p)).columns) for p in (tmp_path / "failure-features").iterdir()}
    read = {"log_amount", *models.CATEGORICAL}
    assert stored["payments"] == read | {"transaction_id", "merchant_id", "failed", "is_test"}
    assert stored["training"] == read | {"label", "merchant_failure_rate"}
