"""Streaming clean-up of delivered transactions: each row is cleaned and
validated as the silver table does, and the first valid delivery of each
transaction id is appended once to the clean table.

Per micro-batch the cleaned rows are hash-partitioned by transaction id (a
stateless shuffle) and each partition keeps only the best copy of each id in
the batch - earliest ``received_at``, then the order the silver table uses -
with vectorized Arrow sorts. Spark's own streaming
deduplication then drops ids already emitted by earlier batches; its state
(one key per id) lives in the checkpointed state store, RocksDB-backed where
configured, so a later copy never replaces an emitted row.

The sink writes each micro-batch to its own ``batch_id=<n>`` folder with
overwrite, so a batch re-run after a failure replaces its own output and the
table content is exactly-once across restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.functions import rules as R
from paylens.operators import cleaning
from paylens.sources import store

OUTPUT_COLUMNS = R.TRANSACTION_BUSINESS_COLUMNS + ("received_at",)
OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("transaction_currency", T.StringType()),
        T.StructField("transaction_timestamp", T.TimestampType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("transaction_status", T.StringType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in R.RAW_TRANSACTION_COLUMNS]
    + [T.StructField("received_at", T.TimestampType())]
)
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ORDER = ["received_at", *R.TRANSACTION_BUSINESS_COLUMNS[1:]]


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless
    the session names a store other than Spark's in-memory default. A
    checkpoint keeps the store it was started with."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def _best_copies(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([(c, "ascending") for c in ORDER])
    places = pa.table({"id": rows["transaction_id"], "place": pa.array(range(len(rows)), pa.int64())})
    return rows.take(places.group_by("id").aggregate([("place", "min")])["place_min"])


def best_copy_per_id(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within one partition of a micro-batch, keep the best copy of each
    transaction id (NULL ids form one group). Every Arrow batch is reduced
    before the next is read, so copies of one id don't pile up in memory."""
    reduced = [_best_copies(pa.Table.from_batches([b])) for b in batches if b.num_rows]
    if reduced:
        yield from _best_copies(pa.concat_tables(reduced)).select(list(OUTPUT_COLUMNS)).to_batches()


def clean_stream(raw: DataFrame) -> DataFrame:
    """Clean and validate a stream of raw feed rows (stateless)."""
    return cleaning.valid_amounts(cleaning.standardize_transactions(raw)).select(*OUTPUT_COLUMNS)


def dedup_stream(raw: DataFrame, partitions: int | None = None) -> DataFrame:
    """First valid delivery per transaction id, as an append-only stream."""
    spark = raw.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_batch = clean_stream(raw).repartition(n, "transaction_id").mapInArrow(best_copy_per_id, OUTPUT_SCHEMA)
    return per_batch.dropDuplicates(["transaction_id"])


class StoppedEarly(RuntimeError):
    """Raised when a stream is asked to stop during a micro-batch."""


def batch_writer(sink: str, stop_during: int | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(store.FORMAT).save(f"{sink}/batch_id={batch_id}")
        if batch_id == stop_during:
            raise StoppedEarly(f"stopped during micro-batch {batch_id}")

    return write


def run_dedup(spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_batch: int = 1,
              stop_during: int | None = None) -> None:
    """Process every delivery file now in ``landing`` (one or more per
    micro-batch) and stop; progress and state are kept in ``checkpoint``, so
    a later run continues with files delivered since. For restart drills,
    ``stop_during`` names a micro-batch that is cut short after its rows were
    written and before its progress is recorded."""
    use_rocksdb_state(spark)
    raw = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    query = (
        dedup_stream(raw)
        .writeStream.foreachBatch(batch_writer(sink, stop_during))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        if stop_during is None or StoppedEarly.__name__ not in str(error):
            raise


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    """The clean table the stream appended to."""
    return spark.read.schema(T.StructType([*OUTPUT_SCHEMA.fields, T.StructField("batch_id", T.LongType())])).parquet(sink).select(*OUTPUT_COLUMNS)


# Reference SQL (DuckDB dialect) of the final clean table after the whole stream.
STREAMING_DEDUP_SQL = f"""
SELECT {', '.join(OUTPUT_COLUMNS)} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY received_at, {', '.join(c + ' ASC NULLS LAST' for c in R.TRANSACTION_BUSINESS_COLUMNS[1:])}) AS rn
  FROM ({cleaning.standardized_transactions_sql(
      "(SELECT * REPLACE (timezone('UTC', received_at) AS received_at) FROM payment_feed)", ['received_at'])})
  WHERE amount > 0 AND amount <= {R.AMOUNT_LIMIT}
) WHERE rn = 1"""
