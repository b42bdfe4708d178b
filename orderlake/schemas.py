"""The eight raw export tables: fixed schemas, keys and incremental rules.

Every column is nullable and no key is enforced at load time; the keys below are what the
incremental loads match on, not constraints.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDERS = _schema(
    ("order_id", S), ("customer_id", S), ("order_status", S),
    ("order_purchase_timestamp", TS), ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS))
CUSTOMERS = _schema(
    ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
    ("customer_city", S), ("customer_state", S))
ORDER_ITEMS = _schema(
    ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
    ("shipping_limit_date", TS), ("price", D), ("freight_value", D))
PRODUCTS = _schema(
    ("product_id", S), ("product_category_name", S), ("product_name_lenght", L),
    ("product_description_lenght", L), ("product_photos_qty", L), ("product_weight_g", D),
    ("product_length_cm", D), ("product_height_cm", D), ("product_width_cm", D))
SELLERS = _schema(
    ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S))
PAYMENTS = _schema(
    ("order_id", S), ("payment_sequential", L), ("payment_type", S),
    ("payment_installments", L), ("payment_value", D))
ORDER_REVIEWS = _schema(
    ("review_id", S), ("order_id", S), ("review_score", L), ("review_comment_title", S),
    ("review_comment_message", S), ("review_creation_date", TS),
    ("review_answer_timestamp", TS))
CATEGORY_TRANSLATION = _schema(
    ("product_category_name", S), ("product_category_name_english", S))


@dataclass(frozen=True)
class TableSpec:
    """A raw table and the rule by which a daily run adds its new rows.

    rule is one of:
      ``cursor``  rows whose ``cursor`` is strictly above the stored maximum replace stored
                  rows with the same ``keys`` (an upsert);
      ``new_key`` rows whose ``keys`` value is not stored yet are appended;
      ``replace`` the whole table is replaced.
    """

    name: str
    schema: T.StructType
    rule: str
    keys: tuple[str, ...] = ()
    cursor: str | None = None


TABLES: dict[str, TableSpec] = {spec.name: spec for spec in (
    TableSpec("shop_orders", ORDERS, "cursor", ("order_id",), "order_purchase_timestamp"),
    TableSpec("customers", CUSTOMERS, "new_key", ("customer_id",)),
    TableSpec("order_items", ORDER_ITEMS, "cursor", ("order_id", "order_item_id"),
              "shipping_limit_date"),
    TableSpec("products", PRODUCTS, "new_key", ("product_id",)),
    TableSpec("sellers", SELLERS, "new_key", ("seller_id",)),
    # A payment is new when its order has no stored payment at all.
    TableSpec("payments", PAYMENTS, "new_key", ("order_id",)),
    TableSpec("order_reviews", ORDER_REVIEWS, "cursor", ("review_id",), "review_creation_date"),
    TableSpec("category_translation", CATEGORY_TRANSLATION, "replace"),
)}

RAW_TABLE_NAMES = tuple(TABLES)
