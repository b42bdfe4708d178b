"""Weekly demand of product categories, forecast from their own history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECAY = 0.9             # a week counts nine tenths of the week after it
TREND_WEEKS = 52        # weeks that the overall trend is read from


def weekly_demand(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """(product_category_name, week, lines): order lines by category and week of purchase.

    An order counts in the week (from its Monday) of its earliest purchase time. Lines are summed
    per product and week before they meet the categories, so a bestseller is a few rows there.
    """
    ts = F.col("order_purchase_timestamp")
    bought = orders.where(ts.isNotNull()).groupBy("order_id").agg(F.trunc(F.min(ts), "week").alias("week"))
    category = products.groupBy("product_id").agg(F.min("product_category_name").alias("product_category_name"))
    sold = (items.select("order_id", "product_id").join(bought, "order_id")
            .groupBy("product_id", "week").agg(F.count(F.lit(1)).alias("lines")))
    return (sold.join(category, "product_id").where("product_category_name IS NOT NULL")
            .groupBy("product_category_name", "week").agg(F.sum("lines").alias("lines")))


def category_demand_forecast(items: DataFrame, orders: DataFrame, products: DataFrame,
                             weeks: int = 4) -> DataFrame:
    """Expected order lines per category for the last ``weeks`` complete weeks of the data.

    Only orders from before these weeks are used, so the forecast can be held against what
    happened. Each category's level is the mean of its past weeks, recent ones weighing more;
    it moves with the straight-line trend of all categories together, as single ones are noisy.
    """
    latest = F.trunc(F.max("order_purchase_timestamp"), "week")
    start = orders.agg(F.date_sub(latest, 7 * weeks)).scalar()
    age = F.floor(F.datediff(start, "week") / 7) - 1        # 0 is the last week that may be used
    past = (weekly_demand(items, orders, products).withColumn("age", age).where("age >= 0")
            .select("product_category_name", "lines", "age"))

    length = F.max("age") + 1
    recent = F.least(length, F.lit(TREND_WEEKS))
    totals = past.groupBy("age").agg(F.sum("lines").alias("lines"))
    known = totals.agg(length.alias("length"), recent.alias("recent")).select(
        F.struct("length", "recent").alias("known")).scalar()
    position = (known["recent"] - 1) / 2 - F.col("age")
    slope = F.try_divide(F.sum(position * F.col("lines")) * 12,
                         F.first(known["recent"] * known["recent"] - 1) * F.sum("lines"))
    trend = totals.where(F.col("age") < known["recent"]).agg(F.coalesce(slope, F.lit(0.0))).scalar()

    level = past.groupBy("product_category_name").agg(
        F.sum(F.pow(F.lit(DECAY), "age") * F.col("lines")).alias("weighted"))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("ahead")
    faded = F.pow(F.lit(DECAY), known["length"])    # the weights are a finite geometric series
    weights = (1 - faded) / (1 - DECAY)
    mean_age = DECAY / (1 - DECAY) - known["length"] * faded / (1 - faded)
    moved = 1 + trend * (mean_age + F.col("ahead"))
    return level.select("*", ahead).select(
        "product_category_name",
        F.date_add(start, (F.col("ahead") - 1) * 7).cast("timestamp_ntz").alias("week"),
        F.greatest(F.lit(0.0), F.col("weighted") / weights * moved).alias("forecast_lines"))
