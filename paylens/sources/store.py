"""Stored layer tables: Parquet folders written whole, replaced whole.

A table counts as complete only once Spark's job commit has written its
``_SUCCESS`` marker, so a reader never picks up a folder whose write was cut
short. File-system calls go through Hadoop's FileSystem API, so the same code
works on local disk and on the cluster's shared storage.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FORMAT = "parquet"
SUCCESS_MARKER = "_SUCCESS"
# The columns of a table, kept beside its files: a table without rows may have
# no file to read them from.
COLUMNS_RECORD = "_columns.json"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when the table at ``path`` finished its last write."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Replace the table at ``path`` (rows and schema) with ``df``."""
    writer = df.write.mode("overwrite").format(FORMAT)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    write_json(df.sparkSession, f"{path.rstrip('/')}/{COLUMNS_RECORD}", df.schema.jsonValue())


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a complete table; refuse a folder whose write did not finish."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"no complete table at {path}")
    columns = read_json(spark, f"{path.rstrip('/')}/{COLUMNS_RECORD}")
    reader = spark.read.format(FORMAT)
    return (reader if columns is None else reader.schema(StructType.fromJson(columns))).load(path)


def replace_partitions(df: DataFrame, path: str, column: str, emptied: Iterable = ()) -> None:
    """Replace those partitions of a table that ``df`` has rows for, and leave
    partitions named in ``emptied`` without rows. All others stay as they are."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").format(FORMAT).partitionBy(column).save(path)
    nothing = df.drop(column).limit(0).coalesce(1)
    for value in emptied:
        name = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        nothing.write.mode("overwrite").format(FORMAT).save(f"{path}/{column}={name}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a record) in one call."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    if not exists(spark, path):
        return None
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, record: dict) -> None:
    write_text(spark, path, json.dumps(record, sort_keys=True))


def read_json(spark: SparkSession, path: str) -> dict | None:
    text = read_text(spark, path)
    return None if text is None else json.loads(text)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under ``folder`` (empty if absent)."""
    if not exists(spark, folder):
        return []
    fs, hpath = _fs(spark, folder)
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))



def set_mtime(spark: SparkSession, path: str, mtime_ms: int) -> None:
    """Set a file's modification time (milliseconds since the epoch)."""
    fs, hpath = _fs(spark, path)
    fs.setTimes(hpath, mtime_ms, -1)
