"""Daily upkeep of the layers, merchant history and registration groups."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from support import normalized, tables_dir
from paylens.functions import rules as R
from paylens.operators import components, registrations
from paylens.plans import jobs, merchant_history

LINEAGE = ["ingested_at", "transformed_at", "enriched_at"]


def new_folder():
    return tempfile.mkdtemp(prefix="paylens-daily-")


def test_daily_figures(spark):
    rows = sorted(jobs.daily_delivery_refresh(spark, tables_dir("sf0.001")).collect(), key=lambda r: r.delivery_day or dt.date.min)
    assert [r.delivery_day for r in rows] == [None, *(dt.date(2026, 5, d) for d in (4, 13, 22))]
    cards = jobs.kpi_cards(spark, tables_dir("sf0.001")).first()
    assert tuple(rows[0])[1:6] == tuple(cards)
    assert rows[0].top_category == jobs.merchant_category_ranking(spark, tables_dir("sf0.001")).first()[0]
    # The last day equals the merge of all files.
    merged = jobs.incremental_transaction_merge(spark, tables_dir("sf0.001"))
    assert rows[-1].total_transactions == merged.where("transaction_id is not null").count()


def merchant_line(**fields):
    return json.dumps(dict.fromkeys(R.RAW_MERCHANT_COLUMNS, "same") | fields)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_has_no_gap_and_credits_all_payments(spark, scale):
    rows = jobs.merchant_history(spark, tables_dir(scale)).collect()
    by_merchant = {}
    for row in rows:
        by_merchant.setdefault(row.merchant_id, []).append(row)
    for found in by_merchant.values():
        found.sort(key=lambda r: r.valid_from or dt.date.min)
        assert found[0].valid_from is None and found[-1].valid_to is None
        assert all(a.valid_to == b.valid_from for a, b in zip(found, found[1:]))
    assert len(rows) > len(by_merchant)
    gold = jobs.gold_fact(spark, tables_dir(scale)).where("transaction_status = 'Success' and transaction_date is not null")
    known = gold.join(spark.createDataFrame([(m,) for m in by_merchant], "merchant_id string"), "merchant_id", "left_semi")
    assert sum(r.payments for r in rows) == known.count()


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected_groups(merchants):
    """Groups by comparing all pairs."""
    named = {}
    for m, name, city in merchants:
        name = " ".join(name.lower().split())
        if name not in ("", "unknown merchant") and city.strip() and city != "Unknown City":
            named[m] = (name, city)
    group = {m: m for m, _, _ in merchants}
    changed = True
    while changed:
        changed = False
        for a in named:
            for b in named:
                if group[b] < group[a] and named[a][1] == named[b][1] and one_edit(named[a][0], named[b][0]):
                    group[a], changed = group[b], True
    return group


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_registration_groups_equal_all_pairs(spark, scale):
    merchants = jobs.silver_merchants(spark, tables_dir(scale)).select("merchant_id", "merchant_name", "merchant_city").collect()
    got = jobs.merchant_registration_groups(spark, tables_dir(scale)).collect()
    group = expected_groups([tuple(m) for m in merchants])
    assert {r.merchant_id: r.group_id for r in got} == group and len(got) == len(merchants)
    sizes = list(group.values())
    assert all(r.group_merchants == sizes.count(r.group_id) for r in got)
    values = {r.merchant_id: r.v for r in jobs.merchants_mart(spark, tables_dir(scale)).groupBy("merchant_id").agg(F.sum("total_gross_merchandise_value").alias("v")).collect()}
    for r in got:
        assert r.group_gmv == pytest.approx(sum(values.get(m, 0.0) for m, g in group.items() if g == r.group_id))


def test_common_names_make_few_links(spark):
    """Made-up registrations: one name a thousand times, and names with one changed letter."""
    names = ["corner shop"] * 1000 + [f"corner sh{c}p" for c in "abcdefgh"] + ["corner  shops", "CORNER SHO", "cornershop", "orner shox", " ", None]
    rows = [(f"M{n:04d}", name or R.UNKNOWN_MERCHANT, "Pune") for n, name in enumerate(names)] + [("M9999", "corner shop", "Agra"), ("M9998", "a", "Pune")]
    merchants = spark.createDataFrame(rows, "merchant_id string, merchant_name string, merchant_city string")
    nodes = registrations.registration_names(merchants).cache()
    links = registrations.similar_names(nodes)
    assert links.count() < 200
    connected = components.components(links, new_folder())
    mart = spark.createDataFrame([("M0000", 1.5), ("M9999", 2.0)], "merchant_id string, total_gross_merchandise_value double")
    got = {r.merchant_id: r for r in registrations.registration_groups(merchants, mart, nodes, connected).collect()}
    assert {m: r.group_id for m, r in got.items()} == expected_groups(rows)
    assert got["M0500"].group_merchants == 1011 and got["M0500"].group_gmv == 1.5 and got["M9999"].group_gmv == 2.0
