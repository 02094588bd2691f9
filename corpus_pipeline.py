"""Prepare a document collection for training a language model.

Each stage takes the documents that the stage before it kept and returns those
that it keeps, with all their columns; the last one returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import bpe, decontaminate, exact_dedup, language_id, ngram_join
from paylens.llm.columns import without_members
from paylens.session import new_run_folder



def identify_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without a language: no text, or not one letter in it. A
    missing ``lang`` is filled in. An empty table stays empty; repeated rows stay."""
    return language_id.keep_identified(docs, language_id.learn(docs))


def _with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key of its own for each row, as ids may repeat or be null,
    and the name of that new column. The keys are stored with the rows, so that
    every later read sees the same."""
    folder, key = new_run_folder(docs.sparkSession, "row-keys"), "row_key"
    while key in map(str.lower, docs.columns):
        key += "_"
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    return docs.sparkSession.read.parquet(f"{folder}/rows"), key


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of documents with equal texts keep one: that with the largest id, or any
    one of those that repeat it. A null id is smaller than any other."""
    rows, key = _with_row_keys(docs)
    copies = exact_dedup.find_copies(rows.select(F.struct("doc_id", key).alias("id"), "text"), "id").where("not kept")
    return without_members(rows, copies.select(f"id.{key}"), key).drop(key)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of nearly equal documents keep one: that with the smallest
    id, or any one of those that repeat it. One without an id stays only if all are."""
    rows, key = _with_row_keys(docs)
    groups = ngram_join.similar_groups(rows.select(key, "text"), key)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", key)
    kept = groups.join(rows.select(key, "doc_id"), key).groupBy("component_id").agg(F.min(order)[key].alias(key))
    return without_members(rows, rows.select(key).join(kept, key, "left_anti"), key).drop(key)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark. Null and empty texts hold
    none, long texts are searched whole, each repeated row is judged alike."""
    return decontaminate.remove_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The tokens of every document left, with digests to check them by. A null or
    empty text has none; each repeated row gives a row."""
    return bpe.tokenized(docs)


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_copies),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents; each result is stored before the next stage reads it."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
