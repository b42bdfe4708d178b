"""The published (gold) layer: per-order rollups, the wide order table and the star schema.

Rollups aggregate each child table to one row per order *before* joining, which is what
keeps one row per order and lets Spark combine partial aggregates map-side. The wide table
joins orders to customers on ``customer_id`` and then to three rollups on ``order_id``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.expressions import (
    OTHER_PAYMENT_LABEL, PAYMENT_LABELS, money, money_double)
from orderlake.operators.relational import drop_null_keys, latest_per_key
from orderlake.plans.silver import latest_orders


def item_rollup(items: DataFrame) -> DataFrame:
    """Per order: lines, revenue, freight, value with freight, and any high-value line.

    Sums run over exact cents (decimal) and are rounded once at the end.
    """
    return items.groupBy("order_id").agg(
        F.count("order_item_id").alias("total_items"),
        money_double(F.sum(money("price"))).alias("total_revenue"),
        money_double(F.sum(money("freight_value"))).alias("total_freight"),
        money_double(F.sum(money("total_with_freight"))).alias("total_order_value"),
        F.max(F.col("is_high_value_item").cast("int")).alias("has_high_value_item"),
    )


def _greatest_label(col: str, labels: Iterable[str]) -> Column:
    """The greatest of a few known labels by byte order, found as a number: unlike a string
    maximum, that keeps the aggregation hash-based."""
    labels = sorted(set(labels))
    rank = F.coalesce(*[F.when(F.col(col) == x, i + 1) for i, x in enumerate(labels)])
    return F.element_at(F.array(*map(F.lit, labels)), F.max(rank)).alias(col)


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: greatest label (byte order), any installment, total paid, most installments."""
    return payments.groupBy("order_id").agg(
        _greatest_label("payment_type_clean", [*PAYMENT_LABELS.values(), OTHER_PAYMENT_LABEL]),
        F.max(F.col("is_installment").cast("int")).alias("is_installment"),
        F.sum(money("payment_value")).cast("double").alias("total_payment_value"),
        F.max("payment_installments").alias("payment_installments"),
    )


def review_rollup(reviews: DataFrame) -> DataFrame:
    """Per order: best score, greatest sentiment label and mean hours to answer."""
    return reviews.groupBy("order_id").agg(
        F.max("review_score").alias("review_score"),
        _greatest_label("sentiment", ("negative", "neutral", "positive")),
        F.avg("review_response_time_hours").alias("review_response_time_hours"),
    )


OBT_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_customer_date", "order_estimated_delivery_date", "delivery_time_days",
    "is_late", "approval_time_hours", "customer_unique_id", "customer_city", "customer_state",
    "total_items", "total_revenue", "total_freight", "total_order_value", "has_high_value_item",
    "payment_type_clean", "is_installment", "total_payment_value", "payment_installments",
    "review_score", "sentiment", "review_response_time_hours",
]

FACT_COLUMNS = [
    "order_id", "customer_id", "customer_unique_id", "order_purchase_timestamp",
    "order_approved_at", "order_delivered_customer_date", "order_estimated_delivery_date",
    "order_status", "delivery_time_days", "approval_time_hours", "is_late", "total_items",
    "total_revenue", "total_freight", "total_order_value", "has_high_value_item",
    "payment_type_clean", "is_installment", "total_payment_value", "payment_installments",
    "review_score", "sentiment", "review_response_time_hours",
]

ITEM_METRICS = ["total_items", "total_revenue", "total_freight", "total_order_value",
                "has_high_value_item"]


def obt_orders(orders: DataFrame, customers: DataFrame, items: DataFrame,
               payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """The wide order table from silver orders, customers, lines, payments and reviews.

    One row per (order row, matching customer row); orders without a customer keep NULL
    customer columns and orders without children keep NULL rollup columns.
    """
    cust = customers.select("customer_id", "customer_unique_id", "customer_city",
                            "customer_state")
    wide = (orders.join(cust, "customer_id", "left")
            .join(item_rollup(items), "order_id", "left")
            .join(payment_rollup(payments), "order_id", "left")
            .join(review_rollup(reviews), "order_id", "left"))
    return wide.select(*OBT_COLUMNS)


def fact_orders(obt: DataFrame) -> DataFrame:
    """The order fact: the wide table without city and state, item metrics zero-filled."""
    filled = obt.select(*[
        F.coalesce(F.col(c), F.lit(0).cast(obt.schema[c].dataType)).alias(c)
        if c in ITEM_METRICS else F.col(c) for c in FACT_COLUMNS])
    return filled


def dim_customers(obt: DataFrame) -> DataFrame:
    """One row per person with the city and state of their latest order of any status.

    A NULL purchase time counts as the latest; ties go to the greatest order id, then the
    greatest city, then state.
    """
    people = drop_null_keys(obt, "customer_unique_id")
    ts = F.col("order_purchase_timestamp")
    return latest_per_key(
        people, ["customer_unique_id"],
        [ts.isNull(), ts, F.col("order_id")],
        ["customer_city", "customer_state"])


def dim_products(products: DataFrame) -> DataFrame:
    """Every cleaned product row with an id; no deduplication."""
    return drop_null_keys(products, "product_id")


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Id, cleaned city and state of every seller row with an id."""
    return drop_null_keys(sellers, "seller_id").select("seller_id", "seller_city",
                                                       "seller_state")


def dim_payments(payments: DataFrame) -> DataFrame:
    """Distinct pairs of payment label and installment flag (boolean here)."""
    return (drop_null_keys(payments, "payment_type_clean")
            .select("payment_type_clean", "is_installment").distinct())


def fact_order_items(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The line fact: every order line with its order's latest state and the person who bought it.

    Lines keep their repeats and are never doubled; those without an order keep NULL there.
    """
    people = customers.groupBy("customer_id").agg(F.max("customer_unique_id").alias("customer_unique_id"))
    latest = latest_orders(orders).join(people, "customer_id", "left").select(
        "order_id", "customer_id", "customer_unique_id", "order_status", "order_purchase_timestamp",
        "delivery_time_days", "is_late")
    return items.join(latest, "order_id", "left").select(
        "order_id", "order_item_id", "product_id", "seller_id", "customer_id", "customer_unique_id",
        "order_status", "order_purchase_timestamp", "delivery_time_days", "is_late", "price",
        "freight_value", "total_with_freight")


GOLD_TABLES = ("obt_orders", "fact_orders", "dim_customers", "dim_products", "dim_sellers",
               "dim_payments")
