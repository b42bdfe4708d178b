"""The table store publishes versions atomically and remembers which run wrote them."""

from __future__ import annotations

import uuid

from orderlake.session import shared_root
from orderlake.sources.store import TableStore


def test_versions_and_run_ids(spark):
    root = f"{shared_root(spark)}/store-{uuid.uuid4().hex[:8]}"
    store = TableStore(spark, root, new=True)
    assert not store.exists("bronze", "t")
    store.replace(spark.range(3), "bronze", "t", "day1")
    store.replace(store.read("bronze", "t").union(spark.range(3, 5)), "bronze", "t", "day2")
    reopened = TableStore(spark, root)
    assert reopened.read("bronze", "t").count() == 5
    assert reopened.row_count("bronze", "t") == 5
    assert reopened.written_by("bronze", "t", "day2")
    assert not reopened.written_by("bronze", "t", "day1")


def test_reading_back_what_was_written_starts_no_job(spark):
    store = TableStore(spark, f"{shared_root(spark)}/store-{uuid.uuid4().hex[:8]}", new=True)
    rows = spark.sql("SELECT 1 AS id, timestamp_ntz'2020-01-01' AS at, CAST(1 AS decimal(18,2)) AS price")
    store.replace(rows, "bronze", "t")
    store.append(rows.select("price", "id", "at"), "bronze", "t")
    context = spark.sparkContext
    context.setJobGroup("reading", "read a stored table")
    try:
        table = store.read("bronze", "t")
        assert not context.statusTracker().getJobIdsForGroup("reading")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    reopened = TableStore(spark, store.root).read("bronze", "t")
    assert table.schema == reopened.schema and table.collect() == reopened.collect() == [tuple(rows.first())] * 2
