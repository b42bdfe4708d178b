"""Approximate aggregates with stated error bounds, for figures where an estimate is enough.

They are Spark's mergeable sketches (HyperLogLog++ and the Greenwald-Khanna quantile
summary), so each task summarises its rows and only the small summaries are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.expressions import month_start
from orderlake.operators.relational import delivered_only

# Relative standard deviation of the distinct-count sketch; 5% error is five deviations.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Size of the stored distinct-count sketches (2**14 slots): a standard deviation below 1%.
SKETCH_BITS = 14


def approx_monthly_people(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimated distinct people ordering per purchase month."""
    ts = F.col("order_purchase_timestamp")
    people = (customers.where(F.col("customer_unique_id").isNotNull())
              .select("customer_id", "customer_unique_id"))
    return (orders.where(ts.isNotNull()).select("customer_id", month_start(ts).alias("month"))
            .join(people, "customer_id")
            .groupBy("month")
            .agg(F.approx_count_distinct("customer_unique_id", DISTINCT_RSD)
                 .alias("people_estimate")))


def approx_delivery_quantiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per (cleaned) customer state."""
    days = F.col("delivery_time_days")
    rows = (delivered_only(orders).where(days.isNotNull()).select("customer_id", days)
            .join(customers.select("customer_id", "customer_state"), "customer_id"))
    q = F.percentile_approx(days, [0.5, 0.9], QUANTILE_ACCURACY)
    return (rows.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("customer_state", "orders", F.col("_q")[0].cast("bigint").alias("p50_days"),
                    F.col("_q")[1].cast("bigint").alias("p90_days")))


def product_heavy_hitters(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all lines that name a product.

    Counting per product with map-side partial aggregation is exact and costs one shuffle
    of one row per (task, product); the threshold is a scalar subquery over the same scan.
    """
    named = items.where(F.col("product_id").isNotNull()).select("product_id")
    total = named.agg(F.count(F.lit(1))).scalar()
    return (named.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines_estimate"))
            .where(F.col("lines_estimate") >= total * F.lit(share)))


def people_sketches(orders: DataFrame, customers: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """(month, people): a mergeable sketch of the people who ordered in each purchase month.

    ``earlier`` holds the sketches of orders counted before; they are merged with those of the new
    ``orders``, which may belong to any month and may repeat. The orders themselves are not needed
    again, and a sketch has the same size for any number of people.
    """
    people = customers.groupBy("customer_id").agg(F.max("customer_unique_id").alias("person"))
    new = (orders.where("order_purchase_timestamp IS NOT NULL").join(people.where("person IS NOT NULL"), "customer_id")
           .groupBy(month_start("order_purchase_timestamp").alias("month"))
           .agg(F.hll_sketch_agg("person", F.lit(SKETCH_BITS)).alias("people")))
    if earlier is None:
        return new
    return earlier.unionByName(new).groupBy("month").agg(F.hll_union_agg("people").alias("people"))


def people_per_month(sketches: DataFrame) -> DataFrame:
    """People who ordered in each month, and in the twelve months that end with it, each once."""
    later = F.transform(F.sequence(F.lit(0), F.lit(11)), lambda i: F.add_months("month", i).cast("timestamp_ntz"))
    year = (sketches.select(F.explode(later).alias("month"), "people")
            .groupBy("month").agg(F.hll_sketch_estimate(F.hll_union_agg("people")).alias("people_12m_estimate")))
    return sketches.join(year, "month").select(
        "month", F.hll_sketch_estimate("people").alias("people_estimate"), "people_12m_estimate")
