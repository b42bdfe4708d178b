"""Estimates stay within their stated bounds of exact results; profiles and segments are exact."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.operators.approximate import people_per_month, people_sketches
from orderlake.operators.components import components
from orderlake.schemas import RAW_TABLE_NAMES
from orderlake.sources.intermediate import stored


def table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def people_by_order(folder: str) -> pd.DataFrame:
    orders = table(folder, "shop_orders").dropna(subset=["order_purchase_timestamp"])
    people = table(folder, "customers").dropna(subset=["customer_unique_id"]).drop_duplicates("customer_id")
    return orders.merge(people, on="customer_id").assign(month=lambda d: d.order_purchase_timestamp.dt.to_period("M"))


def test_monthly_people(spark, sf001):
    exact = people_by_order(sf001).groupby("month").customer_unique_id.nunique()
    found = {pd.Period(r.month, "M"): r.people_estimate for r in jobs.approx_monthly_people(spark, sf001).collect()}
    assert set(found) == set(exact.index) and all(abs(found[m] - n) <= 0.05 * n for m, n in exact.items())


def test_merged_sketches_equal_one_count(spark, sf001):
    known = people_by_order(sf001)
    orders, customers = (spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("shop_orders", "customers"))
    part = F.pmod(F.xxhash64("order_id"), F.lit(3))
    sketches = None
    for i in (2, 0, 1, 1):      # the last part comes twice
        sketches = stored(people_sketches(orders.where(part == i), customers, sketches))
    rows = people_per_month(sketches).collect()
    assert {pd.Period(r.month, "M") for r in rows} == set(known.month)
    for r in rows:
        month = pd.Period(r.month, "M")
        year = known[(known.month <= month) & (known.month > month - 12)].customer_unique_id.nunique()
        own = known[known.month == month].customer_unique_id.nunique()
        assert abs(r.people_estimate - own) <= 0.05 * own and abs(r.people_12m_estimate - year) <= 0.05 * year


def test_delivery_quantiles(spark, sf001):
    silver = jobs.FirstRun(spark, sf001).silver
    rows = (silver["silver_orders"].where("order_status = 'delivered' AND delivery_time_days IS NOT NULL")
            .join(silver["silver_customers"], "customer_id").select("customer_state", "delivery_time_days").toPandas())
    found = {r.customer_state: r for r in jobs.approx_delivery_quantiles(spark, sf001).collect()}
    assert set(found) == set(rows.customer_state)
    for state, days in rows.groupby("customer_state").delivery_time_days:
        assert found[state].orders == len(days)
        for share, value in ((0.5, found[state].p50_days), (0.9, found[state].p90_days)):
            assert (days < value).sum() <= (share + 0.01) * len(days) + 1
            assert (days <= value).sum() >= (share - 0.01) * len(days) - 1 and value in set(days)


def test_heavy_hitters(spark, sf001):
    lines = Counter(table(sf001, "order_items").product_id.dropna())
    found = {r.product_id: r.lines_estimate for r in jobs.approx_product_heavy_hitters(spark, sf001).collect()}
    assert found == {p: n for p, n in lines.items() if n >= 0.01 * lines.total()} != {}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_column_profile(spark, sf0001, scale):
    folder = sf0001.replace("sf0.001", scale)
    found = {(r.table_name, r.column_name): r[2:] for r in jobs.column_null_profile(spark, folder).collect()}
    want = {}
    for name in RAW_TABLE_NAMES:
        rows = table(folder, name)
        want |= {(name, c): (len(rows), int(rows[c].isna().sum()), rows[c].nunique()) for c in rows}
    assert found == want


def test_customer_segments(spark, sf001):
    known = people_by_order(sf001)
    rows = jobs.customer_rfm_segments(spark, sf001).toPandas().set_index("customer_unique_id")
    assert rows.index.is_unique and set(rows.index) == set(known.customer_unique_id)
    assert (rows.frequency == known.groupby("customer_unique_id").order_id.nunique().reindex(rows.index)).all()
    latest = table(sf001, "shop_orders").order_purchase_timestamp.max().normalize()
    last = known.groupby("customer_unique_id").order_purchase_timestamp.max().dt.normalize().reindex(rows.index)
    assert (rows.recency_days == (latest - last).dt.days).all()
    for column, score, sign in (("recency_days", "r_score", -1), ("monetary", "m_score", 1)):
        ordered = rows.sort_values(column)[score] * sign
        assert ordered.is_monotonic_increasing and set(rows[score]) == {1, 2, 3, 4, 5}
    assert rows.segment.notna().all()


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(500 + i, 499) for i in range(1, 80)] + [(7, 7), (160, 100)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = {(i, 100) for i in range(100, 161)} | {(499 + i, 499) for i in range(81) if i != 1}
    assert set(map(tuple, found)) == want
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
