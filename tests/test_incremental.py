"""Incremental upserts from delivered files and the date-partition gold
refresh, checked against a plain reading of the delivered lines and a full
recomputation."""

from __future__ import annotations

import json
import os
import tempfile

import pandas as pd
import pytest

from support import assert_same_rows, duck, tables_dir
from paylens.functions import rules as R
from paylens.operators.cleaning import (
    CLEAN_LAYERS_SQL_CTES,
    standardized_merchants_sql,
    standardized_transactions_sql,
)
from paylens.plans import jobs, refresh

SCALE = "sf0.01"


def delivered(scale, prefix, fields):
    """Well-formed delivered rows, read with plain Python; of files with
    identical content only the first name is kept."""
    lines = pd.read_parquet(os.path.join(tables_dir(scale), "feed_lines.parquet"))
    lines = lines[lines.file_name.str.startswith(prefix)]
    seen, keep = {}, set()
    for name, group in sorted(lines.groupby("file_name"), key=lambda g: g[0]):
        content = tuple(sorted(zip(group.line_no, group.line)))
        if content not in seen:
            seen[content] = name
            keep.add(name)
    out = []
    for r in lines[lines.file_name.isin(keep)].itertuples():
        text = (r.line[1:] if r.line.startswith("﻿") else r.line).strip()
        try:
            obj = json.loads(text, parse_float=str, parse_int=str,
                             parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        row = {f: (obj.get(f) if obj.get(f) is None or isinstance(obj.get(f), str) else json.dumps(obj.get(f)))
               for f in fields}
        out.append({"file_name": r.file_name, "line_no": r.line_no, **row})
    return pd.DataFrame(out, columns=["file_name", "line_no", *fields])


@pytest.mark.parametrize("scale", [SCALE, "odd"])
def test_transaction_merge_applies_last_delivery(spark, scale):
    got = jobs.incremental_transaction_merge(spark, tables_dir(scale))
    con = duck(scale)
    con.register("delivered_raw", delivered(scale, "landing/transactions/", R.RAW_TRANSACTION_COLUMNS))
    cols = ", ".join(R.TRANSACTION_BUSINESS_COLUMNS)
    sql = f"""WITH {CLEAN_LAYERS_SQL_CTES},
      d AS ({standardized_transactions_sql('delivered_raw', ['file_name', 'line_no'])}),
      last AS (SELECT {cols} FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY file_name DESC, line_no DESC) AS rn
        FROM d WHERE amount > 0 AND amount <= {R.AMOUNT_LIMIT}) WHERE rn = 1)
      SELECT {cols} FROM clean_transactions c
      WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.transaction_id IS NOT DISTINCT FROM c.transaction_id)
      UNION ALL SELECT * FROM last"""
    assert_same_rows(got, con, sql)


@pytest.mark.parametrize("scale", [SCALE, "odd"])
def test_merchant_upsert_applies_last_delivery(spark, scale):
    got = jobs.incremental_merchant_upsert(spark, tables_dir(scale))
    con = duck(scale)
    con.register("delivered_raw", delivered(scale, "landing/merchants/", R.RAW_MERCHANT_COLUMNS))
    cols = ", ".join(R.MERCHANT_BUSINESS_COLUMNS)
    sql = f"""WITH {CLEAN_LAYERS_SQL_CTES},
      d AS ({standardized_merchants_sql('delivered_raw', ['file_name', 'line_no'])}),
      last AS (SELECT {cols} FROM (
        SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY file_name DESC, line_no DESC) AS rn
        FROM d WHERE merchant_id IS NOT NULL) WHERE rn = 1)
      SELECT {cols} FROM clean_merchants c WHERE c.merchant_id NOT IN (SELECT merchant_id FROM last)
      UNION ALL SELECT * FROM last"""
    assert_same_rows(got, con, sql)


def _listing(folder):
    out = {}
    for part in sorted(os.listdir(folder)):
        path = os.path.join(folder, part)
        if os.path.isdir(path):
            out[part] = sorted((f, os.path.getsize(os.path.join(path, f)), os.path.getmtime(os.path.join(path, f)))
                               for f in os.listdir(path))
    return out
