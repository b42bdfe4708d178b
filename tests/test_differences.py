"""Tables are compared exactly, and rows that both hold are not shuffled."""

from __future__ import annotations

import uuid
from collections import Counter

from pyspark.sql import functions as F

from orderlake.operators.differences import (
    change_totals, digest_changes, key_digests, rows_of, rows_without, with_digest)
from orderlake.operators.incremental import merge_upsert
from orderlake.session import shared_root

SCHEMA = "a string, b string, n double"


def test_changes_count_copies_and_tell_nulls_apart(spark):
    old = [("x", None, 1.0), ("x", None, 1.0), ("y", "z", None), (None, None, None), ("same", "row", 0.0)]
    new = [("x", None, 1.0), (None, "x", 1.0), ("y", "z", None), ("y", "z", None), ("same", "row", -0.0)]
    a, b = (spark.createDataFrame(rows, SCHEMA) for rows in (old, new))
    want = tuple(sum((Counter(x) - Counter(y)).values()) for x, y in ((new, old), (old, new)))
    assert tuple(change_totals(digest_changes(a, b)).first()) == want == (2, 2)
    assert tuple(change_totals(digest_changes(a, a)).first()) == (0, 0)


def test_rows_are_found_and_left_out_by_key(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 10 > 0, F.col("id") % 1000).alias("k"), "id")
    keys = spark.createDataFrame([(k,) for k in (*range(0, 1500, 7), None)] * 2, "k long")
    hashed, wanted = with_digest(rows, ["k"]), key_digests(keys, ["k"])
    found = {r.id for r in rows_of(hashed, wanted).collect()}
    assert found == {i for i in range(5000) if i % 10 and i % 1000 % 7 == 0}
    left = [r.id for r in rows_without(hashed, wanted).collect()]
    assert sorted([*found, *left]) == list(range(5000))


def shuffled(spark) -> int:
    """Bytes that the session's stages have shuffled so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty(30_000)
    none = spark.sparkContext._gateway.new_array(spark.sparkContext._jvm.double, 0)
    stages = context.statusStore().stageList(None, False, False, none, None)
    return sum(stages.apply(i).shuffleWriteBytes() for i in range(stages.size()))


def test_shared_rows_are_not_shuffled(spark):
    path = f"{shared_root(spark)}/differences-{uuid.uuid4().hex[:8]}"
    spark.range(100_000).selectExpr("sha2(string(id), 256) AS k", "id").write.parquet(path)
    old = spark.read.parquet(path)      # 6 MB of keys
    new = old.withColumn("id", F.when(F.col("id") > 4, F.col("id")).otherwise(-1))
    for action, want in [(lambda: change_totals(digest_changes(old, old)).first()[0], 0),
                         (lambda: change_totals(digest_changes(old, new)).first()[0], 5),
                         (lambda: merge_upsert(old, new.where("id < 0"), ["k"]).count(), 100_000)]:
        before = shuffled(spark)
        assert action() == want
        assert shuffled(spark) - before < 500_000
