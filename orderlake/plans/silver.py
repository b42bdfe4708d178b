"""The cleaned (silver) layer: one function per table, bronze rows in, cleaned rows out.

Each function is row-wise (no shuffle) except ``silver_products``, which joins the small
category lookup. Repeated rows are kept; nothing is deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import expressions as X
from orderlake.operators.relational import latest_per_key, normalized_lookup_join

# What makes one exported row of an order more advanced than another, compared in turn.
ORDER_PRECEDENCE = ["order_delivered_customer_date", "order_delivered_carrier_date",
                    "order_approved_at", "order_purchase_timestamp",
                    "order_estimated_delivery_date", "order_status", "customer_id"]


def latest_orders(orders: DataFrame) -> DataFrame:
    """The most advanced row of each order with an id, raw or cleaned, NULL lowest."""
    values = [c for c in orders.columns if c != "order_id"]
    return latest_per_key(orders.where(F.col("order_id").isNotNull()), ["order_id"],
                          [F.col(c) for c in ORDER_PRECEDENCE], values).select(*orders.columns)


def silver_orders(orders: DataFrame) -> DataFrame:
    """Orders with delivery days, a late flag and approval hours."""
    return orders.select(
        *orders.columns,
        X.days_between("order_purchase_timestamp", "order_delivered_customer_date")
        .alias("delivery_time_days"),
        X.is_late("order_estimated_delivery_date", "order_delivered_customer_date")
        .alias("is_late"),
        X.hours_between("order_purchase_timestamp", "order_approved_at")
        .alias("approval_time_hours"),
    )


def _clean_place(df: DataFrame, city: str, state: str) -> DataFrame:
    return df.select(*[
        X.clean_text(c).alias(c) if c in (city, state) else F.col(c) for c in df.columns])


def silver_customers(customers: DataFrame) -> DataFrame:
    """Customers with city and state trimmed of outer spaces and upper-cased."""
    return _clean_place(customers, "customer_city", "customer_state")


def silver_sellers(sellers: DataFrame) -> DataFrame:
    """Sellers with city and state trimmed of outer spaces and upper-cased."""
    return _clean_place(sellers, "seller_city", "seller_state")


def silver_order_items(items: DataFrame) -> DataFrame:
    """Order lines with their total including freight, a high-value flag and freight share."""
    return items.select(
        *items.columns,
        X.total_with_freight("price", "freight_value").alias("total_with_freight"),
        X.is_high_value("price").alias("is_high_value_item"),
        X.freight_pct_of_price("price", "freight_value").alias("freight_pct_of_price"),
    )


def silver_order_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with a sentiment label after the score and the hours taken to answer."""
    return reviews.select(
        "review_id", "order_id", "review_score",
        X.sentiment("review_score").alias("sentiment"),
        "review_comment_title", "review_comment_message", "review_creation_date",
        "review_answer_timestamp",
        X.hours_between("review_creation_date", "review_answer_timestamp")
        .alias("review_response_time_hours"),
    )


def silver_payments(payments: DataFrame) -> DataFrame:
    """Payments with an installment flag and a display label for the type."""
    return payments.select(
        *payments.columns,
        X.is_installment("payment_installments").alias("is_installment"),
        X.payment_label("payment_type").alias("payment_type_clean"),
    )


def silver_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with the category translated to English, upper-cased with a fallback,
    the two text-length columns dropped, and the volume added.

    A product matching two lookup rows appears twice; one matching none appears once.
    """
    joined = normalized_lookup_join(
        products, translation.select(
            F.col("product_category_name").alias("_lookup_name"),
            F.col("product_category_name_english").alias("_english")),
        "product_category_name", "_lookup_name")
    return joined.select(
        "product_id",
        X.category_fallback("_english", "product_category_name").alias("product_category_name"),
        "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
        "product_width_cm",
        X.product_volume("product_length_cm", "product_height_cm", "product_width_cm")
        .alias("product_volume_cm3"),
    )


SILVER_BUILDERS = {
    "silver_orders": ("shop_orders", silver_orders),
    "silver_customers": ("customers", silver_customers),
    "silver_order_items": ("order_items", silver_order_items),
    "silver_order_reviews": ("order_reviews", silver_order_reviews),
    "silver_payments": ("payments", silver_payments),
    "silver_products": ("products", silver_products),
    "silver_sellers": ("sellers", silver_sellers),
}
