"""Tables replayed in one pass equal those that a real run of daily loads leaves."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from orderlake.operators.incremental import incremental_rows, merge_upsert
from orderlake.plans.replay import daily_replay_backfill, replayed_bronze
from orderlake.schemas import RAW_TABLE_NAMES, TABLES

START = dt.date(2019, 3, 1)
DAYS = 20


def made_up_rows(name: str, seed: int, null_key_on_first_day: bool = False) -> list[tuple]:
    """Rows with few different keys, cursors that come late, tie or lack, and some repeats."""
    rng, spec, rows = random.Random(seed), TABLES[name], []
    for i in range(150):
        day = rng.randrange(1, DAYS)
        row = {f.name: None for f in spec.schema}
        row |= {k: None if rng.random() < 0.05 else rng.randrange(1, 40) for k in spec.keys}
        row |= {k: v if k == "order_item_id" else None if v is None else f"k{v}" for k, v in row.items() if k in spec.keys}
        if spec.cursor and rng.random() < 0.9:
            row[spec.cursor] = dt.datetime.combine(START, dt.time(rng.choice([0, 6, 6, 12]))) + dt.timedelta(
                days=day - rng.choice([0, 0, 0, 1, 4]) + (30 if i == 70 else 0))
        if name == "sellers":
            row["seller_city"] = f"row {i}"
        rows.append((*row.values(), START + dt.timedelta(days=day)))
    first = [k for k in rows if k[-1] == min(r[-1] for r in rows)]
    if not null_key_on_first_day and not spec.cursor:
        rows = [r for r in rows if r not in first or r[spec.schema.names.index(spec.keys[0])] is not None]
    elif not spec.cursor:
        rows.append((None,) * len(spec.schema) + (first[0][-1],))
    return rows + rows[:5]


@pytest.mark.parametrize("name, blocked", [("shop_orders", False), ("order_items", False), ("sellers", False), ("payments", True)])
def test_equals_a_loop_of_daily_loads(spark, name, blocked):
    spec = TABLES[name]
    rows = made_up_rows(name, 4, blocked)
    schema = spec.schema.simpleString()[7:-1] + ",arrival_day:date"
    stored = None
    for day in sorted({r[-1] for r in rows}):
        export = spark.createDataFrame([r[:-1] for r in rows if r[-1] == day], spec.schema)
        old = None if stored is None else spark.createDataFrame(stored, spec.schema)
        taken = incremental_rows(spec, export, old)
        if spec.rule == "cursor":
            now = merge_upsert(old, taken, spec.keys)
        else:
            now = taken if old is None else old.union(taken)
        stored = [tuple(r) for r in now.collect()]
    arrived = spark.createDataFrame(rows, schema)
    got = replayed_bronze({name: arrived})[name].collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, stored))
    assert 0 < len(stored) < len(rows)


def test_report_counts_what_is_stored(spark, sf0001):
    from orderlake.sources.raw import read_all_raw
    raw = read_all_raw(spark, sf0001)
    same_day = {n: df if n == "category_translation" else df.withColumn("arrival_day", F.lit(START)) for n, df in raw.items()}
    rows = daily_replay_backfill(spark, same_day).collect()
    assert len(rows) == len(RAW_TABLE_NAMES) + 7
    # a single day is a first load; only a product with two translations grows
    assert all(r.arrived == r.stored or r.table_name == "silver_products" for r in rows)
