"""Forecasts beat the last known week, and repaired stores equal a full reload."""

from __future__ import annotations

import os
import uuid

import pytest

from orderlake import jobs
from orderlake.plans.demand import weekly_demand
from orderlake.plans.layers import FirstRun
from orderlake.session import shared_root
from orderlake.sources.store import TableStore


def new_store(spark) -> TableStore:
    return TableStore(spark, f"{shared_root(spark)}/repair-{uuid.uuid4().hex[:8]}", new=True)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_last_known_week(spark, scale):
    root = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    run = FirstRun(spark, root)
    demand = {(r[0], r[1]): r[2] for r in weekly_demand(
        run.raw["order_items"], run.raw["shop_orders"], run.gold["dim_products"]).collect()}
    rows = jobs.category_demand_forecast(spark, root).collect()
    weeks = sorted({r.week.date() for r in rows})
    assert len(weeks) == 4 and len(rows) == 4 * len({r.product_category_name for r in rows})
    assert {c for c, w in demand if w < weeks[0]} == {r.product_category_name for r in rows}
    assert max(w for _, w in demand) == weeks[-1] + (weeks[1] - weeks[0])
    before = weeks[0] - (weeks[1] - weeks[0])
    true = lambda r: demand.get((r.product_category_name, r.week.date()), 0)
    ours = sum((r.forecast_lines - true(r)) ** 2 for r in rows)
    naive = sum((demand.get((r.product_category_name, before), 0) - true(r)) ** 2 for r in rows)
    assert all(r.forecast_lines >= 0 for r in rows) and ours <= 0.9 * naive
