"""Lazy first-run builds of the layers, for queries that read gold without storing it.

A first run stores every raw table unchanged as bronze, so silver and gold can be planned
straight from the raw tables. Nothing here runs a job: the result is one logical plan per
table, and Catalyst prunes the columns and pushes the filters of whatever reads it down to
the raw scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans import gold as G
from orderlake.plans import silver as S
from orderlake.schemas import RAW_TABLE_NAMES
from orderlake.sources.raw import read_raw


def build_silver(bronze: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven silver tables from bronze tables keyed by raw table name."""
    out = {}
    for name, (source, fn) in S.SILVER_BUILDERS.items():
        if name == "silver_products":
            out[name] = fn(bronze[source], bronze["category_translation"])
        else:
            out[name] = fn(bronze[source])
    return out


def build_gold(silver: dict[str, DataFrame],
               obt: DataFrame | None = None) -> dict[str, DataFrame]:
    """The six gold tables from silver. ``obt`` may be a stored wide table to read from."""
    if obt is None:
        obt = G.obt_orders(silver["silver_orders"], silver["silver_customers"],
                           silver["silver_order_items"], silver["silver_payments"],
                           silver["silver_order_reviews"])
    return {
        "obt_orders": obt,
        "fact_orders": G.fact_orders(obt),
        "dim_customers": G.dim_customers(obt),
        "dim_products": G.dim_products(silver["silver_products"]),
        "dim_sellers": G.dim_sellers(silver["silver_sellers"]),
        "dim_payments": G.dim_payments(silver["silver_payments"]),
    }


class _Lazy(dict):
    """A dict whose values are built on first access, so a query plans only what it reads."""

    def __init__(self, names, build):
        super().__init__()
        self._names = tuple(names)
        self._build = build

    def __missing__(self, key):
        if key not in self._names:
            raise KeyError(key)
        value = self[key] = self._build(key)
        return value

    def __iter__(self):
        return iter(self._names)

    def keys(self):
        return list(self._names)

    def items(self):
        return [(k, self[k]) for k in self._names]

    def values(self):
        return [self[k] for k in self._names]

    def __len__(self):
        return len(self._names)


class FirstRun:
    """Raw, silver and gold tables of a first run over the raw exports at ``root``.

    Tables are read and planned lazily: a report on the fact table never touches the
    seller export.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.raw = _Lazy(RAW_TABLE_NAMES, lambda name: read_raw(spark, root, name))
        self.silver = _Lazy(S.SILVER_BUILDERS, self._silver)
        self.gold = _Lazy(G.GOLD_TABLES, self._gold)

    def _silver(self, name: str) -> DataFrame:
        source, fn = S.SILVER_BUILDERS[name]
        if name == "silver_products":
            return fn(self.raw[source], self.raw["category_translation"])
        return fn(self.raw[source])

    def _gold(self, name: str) -> DataFrame:
        s = self.silver
        if name == "obt_orders":
            return G.obt_orders(s["silver_orders"], s["silver_customers"],
                                s["silver_order_items"], s["silver_payments"],
                                s["silver_order_reviews"])
        if name in ("fact_orders", "dim_customers"):
            fn = G.fact_orders if name == "fact_orders" else G.dim_customers
            return fn(self.gold["obt_orders"])
        if name == "dim_products":
            return G.dim_products(s["silver_products"])
        if name == "dim_sellers":
            return G.dim_sellers(s["silver_sellers"])
        return G.dim_payments(s["silver_payments"])
