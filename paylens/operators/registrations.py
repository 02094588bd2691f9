"""Merchants registered under several ids, found by nearly equal names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions import measures as M
from paylens.functions import rules as R


def comparable_name(name):
    """A name in lower case, with single spaces only and none at its ends."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def registered_names(merchants: DataFrame) -> DataFrame:
    """``merchant_id``, ``city`` and comparable ``name`` of merchants that have both."""
    name, city = comparable_name(F.col("merchant_name")), F.col("merchant_city")
    usable = ~name.isin("", R.UNKNOWN_MERCHANT.lower()) & (comparable_name(city) != "") & (city != R.UNKNOWN_CITY)
    return merchants.where(usable).select("merchant_id", city.alias("city"), name.alias("name"))


def similar_names(names: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all names of one city that differ by one
    inserted, deleted or replaced character. ``names`` has each ``city`` and
    ``name`` once, with its ``node``.

    Every name is listed under itself with one character left out. Names with the
    same rest and gap differ by a replaced character: all link to the first of
    them. A rest that is itself a name links to it. So a name has about as many
    links as characters, however many names are like it."""
    gaps = names.withColumn("gap", F.explode(F.sequence(F.lit(1), F.length("name")))).select(
        "city", "node", "gap", F.expr("concat(left(name, gap - 1), substring(name, gap + 1))").alias("rest")
    )
    first = F.min("node").over(Window.partitionBy("city", "gap", "rest"))
    replaced = gaps.select(F.col("node").alias("a"), first.alias("b")).where("a != b")
    shorter = names.select("city", F.col("name").alias("rest"), F.col("node").alias("b"))
    deleted = gaps.join(shorter, ["city", "rest"]).select(F.col("node").alias("a"), "b")
    return replaced.unionAll(deleted).distinct()


def registration_names(merchants: DataFrame) -> DataFrame:
    """Each distinct ``city`` and ``name`` with its smallest merchant id (``node``)."""
    return registered_names(merchants).groupBy("city", "name").agg(F.min("merchant_id").alias("node"))


def registration_groups(merchants: DataFrame, mart: DataFrame, names: DataFrame, connected: DataFrame) -> DataFrame:
    """One row per merchant: ``group_id`` (the smallest id of its group), the
    group's merchants and their gross merchandise value.

    ``connected`` has the smallest ``component`` of every linked ``node`` of ``names``."""
    roots = names.join(connected, "node", "left").select("city", "name", F.coalesce("component", "node").alias("group_id"))
    grouped = registered_names(merchants).join(roots, ["city", "name"]).select("merchant_id", "group_id")
    members = merchants.select("merchant_id").join(grouped, "merchant_id", "left").withColumn("group_id", F.coalesce("group_id", "merchant_id"))
    values = mart.groupBy("merchant_id").agg(M.money_sum("total_gross_merchandise_value").alias("gmv"))
    groups = members.join(values, "merchant_id", "left").groupBy("group_id").agg(
        F.count("*").alias("group_merchants"), M.money_sum("gmv").alias("group_gmv")
    )
    return members.join(groups, "group_id").select("merchant_id", "group_id", "group_merchants", "group_gmv")
