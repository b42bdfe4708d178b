"""Incremental rules on small hand-made tables: cursor ties and NULLs, NOT IN key rules."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlake.operators.incremental import (
    high_watermark_filter, merge_upsert, new_key_filter)

T = dt.datetime(2020, 1, 10, 12, 0, 0)


def test_strict_cursor(spark):
    target = spark.createDataFrame([("a", T)], "k string, t timestamp_ntz")
    src = spark.createDataFrame(
        [("b", T - dt.timedelta(seconds=1)), ("c", T), ("d", T + dt.timedelta(seconds=1)),
         ("e", None)], "k string, t timestamp_ntz")
    assert [r.k for r in high_watermark_filter(src, target, "t").collect()] == ["d"]


@pytest.mark.parametrize("stored,expected", [
    (["1"], ["2"]),
    (["1", None], []),
    ([], ["1", "2", None]),
])
def test_new_key_filter_matches_not_in(spark, stored, expected):
    src = spark.createDataFrame([("1",), ("2",), (None,)], "k string")
    target = spark.createDataFrame([(k,) for k in stored], "k string")
    got = sorted((r.k for r in new_key_filter(src, target, "k").collect()),
                 key=lambda v: (v is None, v))
    assert got == expected


def test_merge_upsert_replaces_by_key_and_keeps_null_keys(spark):
    target = spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], "k string, v int")
    delta = spark.createDataFrame([("a", 2), ("a", 3), ("c", 2)], "k string, v int")
    got = sorted(((r.k or "", r.v) for r in merge_upsert(target, delta, ["k"]).collect()))
    assert got == [("", 1), ("a", 2), ("a", 3), ("b", 1), ("c", 2)]
