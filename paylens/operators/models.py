"""Models over the gold fact: payment failure risk, customer segments and
merchant value forecasts. Training and scoring run as Spark ML pipelines or
distributed aggregations; only model parameters (a few numbers per segment)
reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions import measures as M
from paylens.functions import rules as R
from paylens.functions import standardize as S
from paylens.session import new_run_folder, shared_root
from paylens.sources import store

# --- failure risk -------------------------------------------------------------

CATEGORICAL_SOURCES = ["payment_method", "device_type", "time_segment", "amount_bucket", "merchant_tier",
                       "merchant_category", "transaction_hour", "is_weekend"]
CATEGORICAL = [f"{c}_cat" for c in CATEGORICAL_SOURCES]
MERCHANT_PRIOR_WEIGHT = 50.0


def labelled_payments(gold: DataFrame) -> DataFrame:
    """Payments with a known outcome; label ``failed``; ``is_test`` marks the
    held-out rows (ids ending in 0)."""
    rows = gold.filter(
        F.col("transaction_id").isNotNull() & F.col("transaction_status").isin(R.SUCCESS, R.FAILED)
    )
    # Categories as text labels; NULL and blank get labels of their own.
    categories = {
        f"{c}_cat": F.coalesce(F.nullif(F.col(c).cast("string"), F.lit("")), F.lit("(none)"))
        for c in CATEGORICAL_SOURCES
    }
    return rows.withColumns(
        {
            "failed": F.col("transaction_status") == R.FAILED,
            "is_test": F.col("transaction_id").endswith("0"),
            "log_amount": F.log1p(F.col("amount")),
            **categories,
        }
    )


def merchant_failure_rates(train: DataFrame, weight: float = MERCHANT_PRIOR_WEIGHT) -> DataFrame:
    """Each merchant's failure rate on training rows, shrunk toward the overall
    rate by ``weight`` pseudo-payments (one row per merchant)."""
    overall = train.select(F.avg(F.col("failed").cast("double"))).scalar()
    return train.groupBy("merchant_id").agg(
        ((F.sum(F.col("failed").cast("double")) + F.lit(weight) * overall) / (F.count(F.lit(1)) + F.lit(weight)))
        .alias("merchant_failure_rate")
    )


def _with_merchant_rate(rows: DataFrame, rates: DataFrame, overall: Column) -> DataFrame:
    return rows.join(rates, "merchant_id", "left").withColumn(
        "merchant_failure_rate", F.coalesce("merchant_failure_rate", overall)
    )


def failure_pipeline(seed: int = 7) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc")
                for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORICAL] + ["log_amount", "merchant_failure_rate"], outputCol="features"
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=1e-4,
                            elasticNetParam=0.0, standardization=True)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def failure_risk(gold: DataFrame, model_path: str | None = None) -> DataFrame:
    """Train on non-test payments, score the held-out ones: transaction_id,
    failed, failure_probability. The fitted pipeline (and the merchant rates
    it needs) is saved under ``model_path`` for scoring new payments."""
    # Only the columns that the model reads are stored, as tables: the indexers and the
    # optimizer then make their passes over these, not over the whole enriched fact.
    spark = gold.sparkSession
    folder = new_run_folder(spark, "failure-features")

    def stored(df: DataFrame, name: str) -> DataFrame:
        store.write_table(df, f"{folder}/{name}")
        return store.read_table(spark, f"{folder}/{name}")

    rows = stored(labelled_payments(gold).select("transaction_id", "merchant_id", "failed", "is_test", "log_amount", *CATEGORICAL), "payments")
    train = rows.filter(~F.col("is_test"))
    test = rows.filter(F.col("is_test"))
    rates = stored(merchant_failure_rates(train), "merchant_failure_rates")
    overall = F.lit(train.select(F.avg(F.col("failed").cast("double"))).first()[0]).cast("double")
    train_x = _with_merchant_rate(train, rates, overall).withColumn("label", F.col("failed").cast("double"))
    model = failure_pipeline().fit(stored(train_x.select("label", "log_amount", "merchant_failure_rate", *CATEGORICAL), "training"))
    if model_path:
        model.write().overwrite().save(f"{model_path}/pipeline")
        rates.write.mode("overwrite").parquet(f"{model_path}/merchant_failure_rates")
    scored = model.transform(_with_merchant_rate(test, rates, overall))
    return scored.select(
        "transaction_id", "failed", vector_to_array("probability")[1].alias("failure_probability")
    )


def load_failure_model(spark, model_path: str) -> tuple[PipelineModel, DataFrame]:
    return PipelineModel.load(f"{model_path}/pipeline"), spark.read.parquet(f"{model_path}/merchant_failure_rates")


# --- customer segments ----------------------------------------------------------

SEGMENT_FEATURES = ["f_transactions", "f_spend", "f_avg_value", "f_weekend"]
TIE_TOLERANCE = 1e-9


def segment_features(customers: DataFrame) -> DataFrame:
    """Standardized behaviour features per customer (mean 0, population
    standard deviation 1 over the customers used)."""
    base = customers.filter(
        F.col("customer_id").isNotNull() & (F.col("total_transactions") > 0)
        & F.col("weekend_transaction_ratio").isNotNull()
    ).select(
        "customer_id",
        F.log1p("total_transactions").alias("f_transactions"),
        F.log1p("total_spend").alias("f_spend"),
        F.log1p("avg_transaction_value").alias("f_avg_value"),
        (F.col("weekend_transaction_ratio") / 100).alias("f_weekend"),
    )
    stats = base.agg(*[F.avg(c).alias(f"m_{c}") for c in SEGMENT_FEATURES],
                     *[F.stddev_pop(c).alias(f"s_{c}") for c in SEGMENT_FEATURES]).first()
    return base.select(
        "customer_id",
        *[((F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(stats[f"s_{c}"] or 1.0)).alias(c) for c in SEGMENT_FEATURES],
    )


def _assign(centroids: list[list[float]]) -> Column:
    """Index of the nearest centroid; near-ties (within the tolerance) go to
    the smaller index."""
    dists = [
        sum(((F.col(c) - F.lit(v)) ** 2 for c, v in zip(SEGMENT_FEATURES, cent)), F.lit(0.0))
        for cent in centroids
    ]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    expr = None
    for j, d in enumerate(dists):
        cond = d <= best + F.lit(TIE_TOLERANCE)
        expr = F.when(cond, F.lit(j)) if expr is None else expr.when(cond, F.lit(j))
    return expr


def _by_spend(centroids: list[list[float]]) -> list[list[float]]:
    return sorted(centroids, key=lambda c: (c[1], c))


def kmeans_segments(features: DataFrame, k: int = 4, seed: int = 11, max_rounds: int = 200) -> DataFrame:
    """K-means segments at a fixed point: every centroid is the mean of its
    members and every customer sits with its nearest centroid. Spark ML's
    k-means|| gives the start; distributed Lloyd rounds (one aggregation
    each, k centroids to the driver) run until no customer moves. Segments
    are numbered by ascending centroid spend."""
    shared_root(features.sparkSession)
    # Cut the features from the lineage that built them (a reliable checkpoint
    # in the shared folder), so each round rescans a small stored table.
    data = features.checkpoint(eager=True)
    vectors = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="features").transform(data)
    start = KMeans(k=k, seed=seed, maxIter=50, tol=0.0, featuresCol="features").fit(vectors)
    centroids = _by_spend([list(map(float, c)) for c in start.clusterCenters()])
    for _ in range(max_rounds):
        stats = data.groupBy(_assign(centroids).alias("segment")).agg(
            *[F.avg(c).alias(c) for c in SEGMENT_FEATURES]
        ).collect()
        if len(stats) < k:
            raise RuntimeError("a k-means segment became empty")
        means = {r.segment: [float(r[c]) for c in SEGMENT_FEATURES] for r in stats}
        new = _by_spend([means[j] for j in range(k)])
        relabel = F.create_map(*[F.lit(x) for j in range(k) for x in (j, new.index(means[j]))])
        moved = data.filter(_assign(new) != F.element_at(relabel, _assign(centroids))).limit(1).count()
        centroids = new
        if moved == 0:
            break
    else:
        raise RuntimeError("k-means did not settle")
    return data.select("customer_id", _assign(centroids).cast("int").alias("segment"), *SEGMENT_FEATURES)


# --- merchant value forecast -------------------------------------------------------

FORECAST_DAYS = 30
# Half a year: most merchants are paid so rarely that a few weeks say little.
LEVEL_DAYS = 182
SEASON_WEEKS = 8


def merchant_daily_gmv(gold: DataFrame) -> DataFrame:
    """Successful value per merchant and calendar day (days with payments)."""
    return (
        gold.filter(F.col("transaction_date").isNotNull() & (F.col("merchant_id") != R.UNKNOWN_MERCHANT))
        .groupBy("merchant_id", "transaction_date")
        .agg(M.gmv().alias("gmv"))
    )


def last_delivered_day(feed: DataFrame) -> Column:
    """The latest day with a payment in the raw feed (a scalar subquery).
    Payments dated after their own delivery don't count: their date was misread."""
    event = S.event_time("transaction_timestamp")
    delivered = F.unix_micros(event) <= F.unix_micros("received_at")
    return feed.select(F.max(F.when(delivered, F.to_date(event)))).scalar()


def merchant_gmv_forecast(gold: DataFrame, as_of: Column, days: int = FORECAST_DAYS) -> DataFrame:
    """Daily value forecast per merchant for the ``days`` days after ``as_of``,
    the last day of its history: the merchant's mean daily value
    over the last half year (days without payments count as zero), scaled by
    its weekday profile over the last eight weeks. A merchant without
    payments in those eight weeks is forecast at zero."""
    return forecast_days(merchant_daily_gmv(gold), as_of, days)


def forecast_days(daily: DataFrame, as_of: Column, days: int = FORECAST_DAYS) -> DataFrame:
    """The forecast from ``daily`` values (``merchant_id``, ``transaction_date``, ``gmv``)."""
    season_start = F.date_sub(as_of, 7 * SEASON_WEEKS - 1)
    level_start = F.date_sub(as_of, LEVEL_DAYS - 1)
    history = daily.filter(F.col("transaction_date") <= as_of)
    recent = history.filter(F.col("transaction_date") >= season_start)
    level = history.groupBy("merchant_id").agg(
        (F.sum(F.when(F.col("transaction_date") >= level_start, F.col("gmv")).otherwise(0.0)) / LEVEL_DAYS)
        .alias("level"),
        (F.sum(F.when(F.col("transaction_date") >= season_start, F.col("gmv")).otherwise(0.0)) / (7 * SEASON_WEEKS))
        .alias("season_mean"),
        F.count(F.lit(1)).alias("active_days"),
    )
    weekday = recent.groupBy("merchant_id", F.dayofweek("transaction_date").alias("dow")).agg(
        (F.sum("gmv") / SEASON_WEEKS).alias("dow_mean")
    )
    horizon = level.select("merchant_id", "level", "season_mean", "active_days",
                           F.explode(F.sequence(F.lit(1), F.lit(days))).alias("horizon_day"))
    horizon = horizon.withColumn("forecast_date", F.date_add(as_of, F.col("horizon_day"))).withColumn(
        "dow", F.dayofweek("forecast_date")
    )
    joined = horizon.join(weekday, ["merchant_id", "dow"], "left")
    factor = F.when(F.col("season_mean") > 0, F.coalesce(F.col("dow_mean"), F.lit(0.0)) / F.col("season_mean")) \
        .otherwise(F.lit(0.0))
    return joined.select(
        "merchant_id", "forecast_date", F.col("horizon_day").cast("int"),
        F.greatest(F.lit(0.0), F.col("level") * factor).alias("forecast_gmv"),
        F.col("active_days").cast("bigint").alias("history_days"),
    )


def held_out_values(gold: DataFrame, first: Column, days: int = FORECAST_DAYS) -> tuple[DataFrame, DataFrame]:
    """Successful daily value per merchant, split into the history before the day
    ``first`` and the held-out ``days`` from it on."""
    daily = (
        gold.where(M.status_is(R.SUCCESS) & F.col("transaction_date").isNotNull())
        .groupBy("merchant_id", "transaction_date").agg(M.money_sum("amount").alias("gmv"))
    )
    date = F.col("transaction_date")
    return daily.where(date < first), daily.where((date >= first) & (date < F.date_add(first, days)))


def forecast_accuracy(forecast: DataFrame, actual: DataFrame, gold: DataFrame) -> DataFrame:
    """Per merchant tier the value forecast over the held-out days, what it turned
    out to be, and the sum of all merchants' errors. Merchants without a forecast don't count."""
    expected = forecast.groupBy("merchant_id").agg(F.sum("forecast_gmv").alias("expected"))
    found = actual.groupBy("merchant_id").agg(F.sum("gmv").alias("found"))
    tiers = gold.groupBy("merchant_id").agg(F.max("merchant_tier").alias("merchant_tier"))
    both = expected.join(tiers, "merchant_id").join(found, "merchant_id", "left").withColumn("found", F.coalesce("found", F.lit(0.0)))
    error = M.money_sum(F.abs(F.col("expected") - F.col("found")))
    return both.groupBy("merchant_tier").agg(
        F.count("*").alias("merchants"), M.money_sum("found").alias("actual_gmv"), M.money_sum("expected").alias("forecast_gmv"),
        error.alias("abs_error"),
    ).withColumn("error_pct", M.pct(F.col("abs_error"), F.col("actual_gmv")))
