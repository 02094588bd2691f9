"""Hourly event-time windows of clean volume and value, maintained as the
clean stream grows.

A row counts only if it was delivered at most ``lateness`` after the end of
its hour; later rows are dropped. The rule is applied per row from its own
``received_at``: a watermark derived from event times alone would drift
ahead whenever a delivered event time lies in the future. The aggregation
state is one row per hour window, so it stays small however many rows
arrive; each micro-batch rewrites the (small) result table whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.functions import measures as M
from paylens.functions import rules as R
from paylens.functions import sql_text as Q
from paylens.sources import store
from paylens.streaming import dedup

LATENESS = dt.timedelta(days=7)


def counted_rows(clean: DataFrame, lateness: dt.timedelta = LATENESS) -> DataFrame:
    """Clean rows with an event time delivered within the lateness bound."""
    window_end = F.date_trunc("hour", "transaction_timestamp") + F.expr("INTERVAL 1 HOUR")
    bound = window_end + F.make_dt_interval(F.lit(lateness.days), F.lit(0), F.lit(0), F.lit(lateness.seconds))
    return clean.filter(F.col("transaction_timestamp").isNotNull() & (F.col("received_at") <= bound))


def hourly_volume(clean: DataFrame, lateness: dt.timedelta = LATENESS) -> DataFrame:
    """Per hour window: counted rows, successful value and failures."""
    rows = counted_rows(clean, lateness)
    return rows.groupBy(F.window("transaction_timestamp", "1 hour").start.alias("window_start")).agg(
        M.rows().alias("transactions"),
        M.gmv().alias("gmv"),
        M.count_where(F.col("transaction_status") == R.FAILED).alias("failed"),
    )


def run_hourly(spark: SparkSession, clean_sink: str, result: str, checkpoint: str) -> None:
    """Fold every clean micro-batch delivered so far into the hourly table."""
    schema = T.StructType([*dedup.OUTPUT_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
    clean = spark.readStream.schema(schema).option("maxFilesPerTrigger", 64).parquet(clean_sink)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(store.FORMAT).save(result)

    query = (
        hourly_volume(clean)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# Reference SQL (DuckDB dialect) of the final hourly table.
STREAMING_HOURLY_VOLUME_SQL = f"""
SELECT date_trunc('hour', transaction_timestamp) AS window_start, count(*) AS transactions,
       {Q.GMV} AS gmv, count(*) FILTER (WHERE transaction_status = 'Failed') AS failed
FROM ({dedup.STREAMING_DEDUP_SQL})
WHERE transaction_timestamp IS NOT NULL
  AND received_at <= date_trunc('hour', transaction_timestamp) + INTERVAL 1 HOUR + INTERVAL {LATENESS.days} DAY
GROUP BY 1"""
