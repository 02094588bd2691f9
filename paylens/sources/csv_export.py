"""Mart hand-off to the BI tool as headed, UTF-8, comma-separated files, and
the typed read the BI source performs.

Values containing a comma, quote or line break are quoted with quotes
doubled, NULL is an empty field (an empty string is written as ``""``),
dates are yyyy-MM-dd and doubles keep every digit needed to read back
exactly. Each mart is a folder of files: ``header.csv`` with the one header line,
and the rows in part files whose names follow it, so that the files joined in
order of their names are one headed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paylens.sources import store

HEADER_FILE = "header.csv"
CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {
    "header": "false",
    "pathGlobFilter": "part-*",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "multiLine": "true",
    "mode": "FAILFAST",
    # An unquoted empty field is NULL; a quoted one ("") is the empty string.
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def header_line(df: DataFrame) -> str:
    return ",".join(df.columns)


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    store.write_text(df.sparkSession, f"{path}/{HEADER_FILE}", header_line(df) + "\n")


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed read with a declared schema; the header is skipped and an empty
    field reads as NULL."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
