"""Global positions are exactly 1..N in the requested order, with many ties
in the leading key (made-up rows)."""

from __future__ import annotations

from pyspark.sql import functions as F

from paylens.operators.ranking import global_position


def test_positions_follow_the_order(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("k"), (F.col("id") * 7919 % 5000).alias("u"))
    out = global_position(df.repartition(5), [F.desc("k"), F.asc("u")], "pos", ranges=6).collect()
    got = sorted(out, key=lambda r: r.pos)
    assert [r.pos for r in got] == list(range(1, 5001))
    assert [(r.k, r.u) for r in got] == sorted(((r.k, r.u) for r in out), key=lambda t: (-t[0], t[1]))


def test_single_row_and_more_ranges_than_rows(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "x int")
    out = {r.x: r.pos for r in global_position(df, [F.asc("x")], "pos", ranges=8).collect()}
    assert out == {1: 1, 2: 2, 3: 3}
