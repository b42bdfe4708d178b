"""Daily runs and streams lose no input, copy no stored rows and end in failure when they should."""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest

from orderlake.plans import pipeline as P
from orderlake.session import shared_root
from orderlake.sources.raw import csv_ingest, read_all_raw, read_raw
from orderlake.sources.store import TableStore
from orderlake.streaming import jobs as S


def folder(spark) -> str:
    return f"{shared_root(spark)}/runs-{uuid.uuid4().hex[:8]}"


def new_store(spark) -> TableStore:
    return TableStore(spark, folder(spark), new=True)


def files(store: TableStore, layer: str, name: str) -> set[str]:
    return {str(p) for p in Path(store.root.removeprefix("file:"), layer, name).rglob("*.parquet")}


def same_multiset(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_changed_exports_under_one_run_id_are_loaded(spark, sf0001):
    store, only = new_store(spark), ("sellers", "shop_orders")
    full = read_all_raw(spark, sf0001, only)
    part = {n: df.limit(10) for n, df in full.items()}
    for sources in (part, full, full):
        P.staging_load(store, sources, "day1", only)
        P.bronze_load(store, "day1", only)
        assert store.row_count("staging", "sellers") == sources["sellers"].count()
    sellers = full["sellers"].select("seller_id").distinct().count()
    assert store.read("bronze", "sellers").select("seller_id").distinct().count() == sellers
    before = len(store.commits())
    P.bronze_load(store, "day1", only)      # a true replay writes nothing
    assert len(store.commits()) == before


def test_appending_and_upserting_leave_other_rows_in_place(spark):
    store = new_store(spark)
    rows = lambda *ids: spark.createDataFrame([(i, "new" if len(ids) < 5 else "old") for i in ids],
                                              "id long, state string")
    store.replace(rows(1, 2, 3, 4, 5), "bronze", "t", "a")
    first = files(store, "bronze", "t")
    store.append(rows(6, 7), "bronze", "t", "b")
    store.upsert(rows(8), "bronze", "t", ["id"], "c")
    assert first < files(store, "bronze", "t") and store.row_count("bronze", "t") == 8
    store.upsert(rows(7, 9), "bronze", "t", ["id"], "d")    # rewrites the part that holds 7
    assert store.row_count("bronze", "t") == 9 == store.read("bronze", "t").count()
    latest = store._latest("bronze", "t")
    assert len(latest.parts) == 3 and sorted(latest.part_rows) == [1, 3, 5]
    reopened = TableStore(spark, store.root)
    assert same_multiset(reopened.read("bronze", "t"), rows(6, 7, 8, 9).union(rows(1, 2, 3, 4, 5)))


def test_run_fails_after_writing_when_an_error_check_fails(spark, sf0001):
    store = new_store(spark)
    with pytest.raises(P.QualityGateError) as failure:
        P.daily_run(store, P.parquet_sources(spark, sf0001), "day1")
    assert "unique_fact_orders_order_id" in failure.value.failed
    assert store.exists("gold", "fact_orders") and failure.value.report.count() > 30


def test_second_checkpoint_loses_no_batch(spark, sf0001):
    orders = read_raw(spark, sf0001, "shop_orders").where("order_id IS NOT NULL")
    store, base = new_store(spark), folder(spark)
    half = orders.selectExpr("*", "pmod(xxhash64(order_id), 2) AS half")
    for k in (0, 1):
        half.where(f"half = {k}").drop("half").write.parquet(f"{base}/in{k}")
        S.orders_latest_state(spark, f"{base}/in{k}", store, f"{base}/checkpoint{k}")
    stored = store.read(S.STREAM_LAYER, "orders_latest_state")
    assert stored.count() == orders.select("order_id").distinct().count()


@pytest.mark.parametrize("line", ["a,01001", "a,01001,x,SP,extra"])
def test_malformed_csv_rows_fail(spark, tmp_path, line):
    export = tmp_path / "sellers.csv"
    export.write_text(f"SELLER_ID,SELLER_ZIP_CODE_PREFIX,SELLER_CITY,SELLER_STATE\n{line}\n")
    with pytest.raises(Exception):
        csv_ingest(spark, str(export), "sellers").collect()
