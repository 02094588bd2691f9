"""Delivered JSON Lines files: ingest, quarantine, strict validation and
schema drift, checked against a plain Python reading of the same lines."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest

from support import tables_dir
from paylens.functions import rules as R
from paylens.plans import jobs

SCALE = "sf0.01"


def brute_force(scale):
    lines = pd.read_parquet(os.path.join(tables_dir(scale), "feed_lines.parquet"))
    out = []
    for r in lines.itertuples():
        text = r.line[1:] if r.line.startswith("﻿") else r.line
        text = text.strip()
        if not text:
            out.append((r.file_name, r.line_no, "blank", None))
            continue
        try:
            obj = json.loads(text, parse_float=str, parse_int=str,
                             parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
            ok = isinstance(obj, dict)
        except ValueError:
            ok = False
        out.append((r.file_name, r.line_no, "ok" if ok else "malformed", obj if ok else None))
    return out


def text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


@pytest.fixture(scope="module")
def expected():
    return brute_force(SCALE)


def test_transaction_ingest(spark, expected):
    got = {(r.file_name, r.line_no): r for r in jobs.jsonl_feed_ingest(spark, tables_dir(SCALE)).collect()}
    want = [(f, n, o) for f, n, s, o in expected if s == "ok" and f.startswith("landing/transactions/")]
    assert len(got) == len(want)
    for f, n, obj in want:
        row = got[(f, n)]
        for c in R.RAW_TRANSACTION_COLUMNS:
            assert getattr(row, c) == text(obj.get(c)), (f, n, c)


def test_merchant_ingest(spark, expected):
    got = {(r.file_name, r.line_no): r for r in jobs.jsonl_merchant_ingest(spark, tables_dir(SCALE)).collect()}
    want = [(f, n, o) for f, n, s, o in expected if s == "ok" and f.startswith("landing/merchants/")]
    assert len(got) == len(want)
    for f, n, obj in want:
        for c in R.RAW_MERCHANT_COLUMNS:
            assert getattr(got[(f, n)], c) == text(obj.get(c))


def test_strict_validation(spark, expected):
    got = {r.file_name: r for r in jobs.jsonl_strict_validation(spark, tables_dir(SCALE)).collect()}
    files = {}
    for f, n, s, _ in expected:
        files.setdefault(f, []).append((n, s))
    assert set(got) == set(files)
    for f, items in files.items():
        bad = [n for n, s in items if s == "malformed"]
        row = got[f]
        assert row.lines == len(items)
        assert row.blank_lines == sum(1 for _, s in items if s == "blank")
        assert row.malformed_lines == len(bad)
        assert row.first_bad_line == (min(bad) if bad else None)
        assert row.loadable == (not bad)


def test_schema_drift(spark, expected):
    got = {(r.file_name, r.field, r.change): r.lines for r in jobs.schema_drift_report(spark, tables_dir(SCALE)).collect()}
    want = {}
    for f, _, s, obj in expected:
        if s != "ok" or not f.startswith("landing/transactions/"):
            continue
        for k in obj:
            if k not in R.RAW_TRANSACTION_COLUMNS:
                want[(f, k, "added")] = want.get((f, k, "added"), 0) + 1
        for k in R.RAW_TRANSACTION_COLUMNS:
            if k not in obj:
                want[(f, k, "missing")] = want.get((f, k, "missing"), 0) + 1
    assert got == want


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)
