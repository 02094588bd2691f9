"""What several test modules share: the folders of the test tables, DuckDB over
the same tables, and the comparison of results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("payment_feed", "merchant_feed", "feed_lines", "fx_rates", "refund_links", "settlements")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir(scale), f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            x = "nan" if math.isnan(x) else float(f"{x:.6g}")
        out.append((x is None, str(type(x)), str(x)))
    return tuple(out)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def same_value(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(same_value(a, b) for a, b in zip(x, y))
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def spark_rows(df, columns=None):
    if columns:
        df = df.select(*columns)
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, con, sql, columns=None):
    """The Spark result and the SQL result hold the same rows (any order)."""
    rel = con.sql(sql)
    names = list(rel.columns)
    if columns is None:
        assert spark_df.columns == names, (spark_df.columns, names)
        left = spark_rows(spark_df)
        right = rel.fetchall()
    else:
        left = spark_rows(spark_df, columns)
        right = con.sql(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    a, b = normalized(left), normalized(right)
    assert len(a) == len(b), (len(a), len(b))
    mismatches = [(x, y) for x, y in zip(a, b) if not same_value(x, y)]
    assert not mismatches, mismatches[:5]
