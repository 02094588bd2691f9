"""Exact deduplication of documents as a stream with state that never expires.

Arriving documents are reduced to a digest, their id and the file that holds
their content. Each micro-batch of the stream merges its arrivals into a keyed
state table on disk: per digest how often the text came, the id that stays and
where its content lies. Nothing expires, so a copy is found however late it
comes. Digests seen more than once are hits: their full texts are compared
before any row is called a copy. Only DataFrame operations run on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.columns import likely_members
from paylens.session import new_run_folder

# Arrival records (about 100 bytes each) taken up by one micro-batch.
BYTES_PER_BATCH = 64 * 2**30

def _merge_into_state(folder: str):
    """Write the state after a micro-batch as a version of its own: a batch
    that runs again after a failure starts from the version before it."""

    def merge(arrived: DataFrame, batch_id: int) -> None:
        state = arrived.select("digest", F.col("key").alias("keep"), F.lit(1).cast("long").alias("copies"), "content")
        if batch_id:
            state = state.unionByName(arrived.sparkSession.read.parquet(f"{folder}/state/{batch_id - 1}"))
        state.groupBy("digest").agg(
            F.max("keep").alias("keep"), F.sum("copies").alias("copies"), F.max_by("content", "keep").alias("content")
        ).write.mode("overwrite").parquet(f"{folder}/state/{batch_id}")

    return merge


def _run_stream(spark: SparkSession, arrivals: str, folder: str) -> DataFrame:
    """Take up all arrivals and return the keyed state."""
    schema = spark.read.parquet(arrivals).schema
    stream = (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", BYTES_PER_BATCH)
        .parquet(arrivals)
        .writeStream.foreachBatch(_merge_into_state(folder))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    stream.awaitTermination()
    return spark.read.parquet(f"{folder}/state/{stream.lastProgress['batchId']}")


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` and ``content`` (the file that holds the kept text).

    Texts are equal when they are the same bytes; a null text counts as empty.
    Of equal texts the row with the largest id stays; a null id is smaller than
    any other. Ids are taken as unique: rows that repeat both id and text all
    count as kept when theirs is the largest id. An empty table gives an empty
    result; other columns are ignored. Should two different texts ever share a
    SHA-256 digest, the job stops instead of merging them.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "exact-dedup")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("key"), F.sha2(text, 256).alias("digest"), text.alias("text"))
    rows.select("key", "digest", F.input_file_name().alias("content")).write.parquet(f"{folder}/arrivals")
    arrivals = spark.read.parquet(f"{folder}/arrivals")
    state = _run_stream(spark, f"{folder}/arrivals", folder)
    hits = state.where("copies > 1")

    # Full comparison: grouping by the text itself combines copies before the
    # shuffle, so one group may hold any share of the rows.
    different = F.raise_error(F.lit("two different texts share one SHA-256 digest"))
    same = (
        likely_members(rows, hits, "digest").groupBy("digest", "text").count()
        .groupBy("digest").agg(F.count("*").alias("texts"))
        .select("digest", F.when(F.col("texts") > 1, different.cast("boolean")).otherwise(True).alias("same"))
    )
    hits.join(same, "digest").where("same").write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups").withColumnRenamed("content", "kept_content")
    joined = arrivals.join(groups, "digest", "left")
    keep = F.when(F.col("copies").isNull(), F.col("key")).otherwise(F.col("keep"))
    return joined.select(
        F.col("key").alias(id_column),
        keep.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("key").eqNullSafe(keep).alias("kept"),
        F.col("digest").alias("text_sha256"),
        F.coalesce("kept_content", "content").alias("content"),
    )


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Group the documents whose texts are exactly equal and keep one of each group."""
    return find_copies(spark.read.parquet(f"{tables}/documents.parquet")).drop("content")
