"""Audits of the raw exports: broken references, shared ids, re-sent orders, payment
reconciliation and a NULL profile of every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.expressions import money, money_double

# (child table, child column, parent table, parent column) of every checked reference.
REFERENCES = [
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("customers", "customer_id", "shop_orders", "customer_id"),
]


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Non-NULL child values that are absent from the parent column, with their row counts.

    Rows are counted per value before the join, so a value with very many rows is one row there.
    """
    keys = parent.select(F.col(parent_col).alias("_pk")).where(F.col("_pk").isNotNull())
    return (child.where(F.col(child_col).isNotNull()).groupBy(child_col)
            .agg(F.count(F.lit(1)).alias("rows"))
            .join(keys, F.col(child_col) == F.col("_pk"), "left_anti"))


def orphan_references(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct values of each reference that points at no parent row."""
    parts = [orphans(raw[ct], cc, raw[pt], pc)
             .agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("orphan_rows"),
                  F.count(F.lit(1)).alias("orphan_values"))
             .select(F.lit(f"{ct}.{cc}").alias("child"), F.lit(f"{pt}.{pc}").alias("parent"),
                     "orphan_rows", "orphan_values")
             for ct, cc, pt, pc in REFERENCES]
    return reduce(DataFrame.unionByName, parts)


def shared_review_ids(reviews: DataFrame) -> DataFrame:
    """Review ids attached to two or more distinct orders."""
    return (reviews.groupBy("review_id")
            .agg(F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("orders") >= 2))


def order_version_conflicts(orders: DataFrame) -> DataFrame:
    """Orders exported more than once with differing values, with their statuses."""
    row = F.struct(*[F.col(c) for c in orders.columns])
    return (orders.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(row).alias("versions"),
                 F.array_join(F.array_sort(F.collect_set("order_status")), ",")
                 .alias("statuses"))
            .where(F.col("versions") >= 2))


def payment_value_mismatch(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose distinct payments differ from their distinct lines' price plus freight
    by more than one cent."""
    zero = F.lit(0).cast("decimal(18,2)")
    item_value = (items.distinct().groupBy("order_id")
                  .agg(F.sum(F.coalesce(money("price"), zero)
                             + F.coalesce(money("freight_value"), zero)).alias("_items")))
    paid = (payments.distinct().groupBy("order_id")
            .agg(F.sum(money("payment_value")).alias("_paid")))
    joined = item_value.join(paid, "order_id")
    diff = F.col("_paid") - F.col("_items")
    return joined.where(F.abs(diff) > F.lit(0.01).cast("decimal(18,2)")).select(
        "order_id", money_double(F.col("_items")).alias("item_value"),
        money_double(F.col("_paid")).alias("paid_value"), money_double(diff).alias("difference"))


def column_null_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every column of every raw table."""
    parts = []
    for name, df in raw.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(df.columns):
            aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}"),
                     F.count_distinct(F.col(c)).alias(f"_d{i}")]
        wide = df.agg(*aggs)
        stack = ", ".join(f"'{c}', `_n{i}`, `_d{i}`" for i, c in enumerate(df.columns))
        parts.append(wide.selectExpr(
            f"'{name}' AS table_name",
            f"stack({len(df.columns)}, {stack}) AS (column_name, null_rows, distinct_values)",
            "_rows AS total_rows")
            .select("table_name", "column_name", "total_rows", "null_rows", "distinct_values"))
    return reduce(DataFrame.unionByName, parts)
