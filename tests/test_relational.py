"""Joins that spread hot keys give what a plain join gives."""

from __future__ import annotations

from orderlake.operators.relational import hot_keys, spread_join


def test_spread_join_equals_plain_join(spark):
    # key 0 holds half of the rows, the others four or five each
    rows = spark.range(10_000).selectExpr("id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id = 1 THEN NULL "
                                                "ELSE id % 2500 END AS k")
    lookup = spark.createDataFrame([(0, "a"), (0, "b"), (7, "c"), (None, "d")], "k long, name string")
    hot = hot_keys(rows, "k")
    assert [r.k for r in hot.collect()] == [0]
    got, want = spread_join(rows, lookup, "k", hot), rows.join(lookup, "k")
    assert got.columns == want.columns and got.count() == want.count() == 10_004
    assert got.exceptAll(want).count() == 0
