"""Approximate aggregates stay within their error bounds against exact
answers, and the stratified sample is sized, stratified and repeatable."""

from __future__ import annotations

import math

from support import duck, tables_dir
from paylens.operators.enrich import GOLD_FACT_SQL
from paylens.plans import jobs

SCALE = "sf0.01"


def test_approx_daily_unique_customers_within_bounds(spark):
    got = {r.transaction_date: r for r in jobs.approx_daily_unique_customers(spark, tables_dir(SCALE)).collect()}
    exact = duck(SCALE).sql(
        f"SELECT transaction_date, count(*) AS n, count(DISTINCT customer_id) AS d FROM ({GOLD_FACT_SQL}) "
        "WHERE transaction_date IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for day, n, d in exact:
        row = got[day]
        assert row.transactions == n
        assert row.approx_customers <= n
        allowed = 2 if d < 40 else 0.05 * d
        assert abs(row.approx_customers - d) <= allowed, (day, row.approx_customers, d)


def test_approx_amount_quantiles_rank_error(spark):
    got = jobs.approx_amount_quantiles(spark, tables_dir(SCALE)).collect()
    con = duck(SCALE)
    amounts = {}
    for cat, amt in con.sql(f"SELECT merchant_category, amount FROM ({GOLD_FACT_SQL})").fetchall():
        amounts.setdefault(cat, []).append(amt)
    assert {r.merchant_category for r in got} == set(amounts)
    for r in got:
        values = amounts[r.merchant_category]
        n = len(values)
        assert r.transactions == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            assert v in values
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n, (r.merchant_category, q)


def test_stratified_sample_is_sized_and_repeatable(spark):
    first = jobs.stratified_sample_by_method(spark, tables_dir(SCALE)).collect()
    second = jobs.stratified_sample_by_method(spark, tables_dir(SCALE)).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)
    ids = [r.transaction_id for r in first]
    assert len(ids) == len(set(ids))
    sizes = dict(
        duck(SCALE).sql(f"SELECT payment_method, count(*) FROM ({GOLD_FACT_SQL}) GROUP BY 1").fetchall()
    )
    picked = {}
    for r in first:
        picked[r.payment_method] = picked.get(r.payment_method, 0) + 1
    for method, n in sizes.items():
        k = picked.get(method, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1, (method, k, n)
        if n >= 1000:
            assert k >= 1
