"""Orders and prices along the calendar: what is under way each day, how long deliveries take,
and what held at an earlier moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.expressions import days_between, money, money_double, month_start
from orderlake.operators.relational import delivered_only
from orderlake.plans.silver import latest_orders

PURCHASE = "order_purchase_timestamp"


def _with_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order once, at its most advanced row, with the state of its customer."""
    states = customers.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    return latest_orders(orders).join(states, "customer_id", "left")


def orders_in_transit(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders that are with a carrier at the end of each day, and the overdue ones, per state.

    An order is under way from the day it is handed over until the day before it arrives, and
    overdue from its estimated date on. Orders become entries and exits, which are summed per
    state and day before running totals are taken: what is sorted grows with the calendar, not
    with the orders. The report ends on the day of the latest purchase.
    """
    last = orders.agg(F.to_date(F.max(PURCHASE))).scalar()
    status, arrived = F.col("order_status"), F.to_date("order_delivered_customer_date")
    left_out = (status.eqNullSafe(F.lit("canceled"))) | (status.eqNullSafe(F.lit("delivered")) & arrived.isNull())
    begins = F.to_date("order_delivered_carrier_date")
    spans = (_with_state(orders, customers).where(begins.isNotNull() & ~left_out)
             .select("customer_state", begins.alias("begins"), arrived.alias("ends"),
                     F.greatest(begins, F.to_date("order_estimated_delivery_date")).alias("due"))
             .where("ends IS NULL OR ends > begins"))

    def event(day: str, moving: int, late: int, happens: Column) -> Column:
        return F.when(happens, F.struct(F.col(day).alias("day"), F.lit(moving).alias("moving"), F.lit(late).alias("late")))

    becomes_late = F.col("ends").isNull() | (F.col("ends") > F.col("due"))
    events = F.array_compact(F.array(
        event("begins", 1, 0, F.lit(True)), event("due", 0, 1, becomes_late),
        event("ends", -1, 0, F.col("ends").isNotNull()), event("ends", 0, -1, F.col("ends").isNotNull() & becomes_late)))
    daily = (spans.select("customer_state", F.explode(events).alias("e"))
             .groupBy("customer_state", "e.day").agg(F.sum("e.moving").alias("moving"), F.sum("e.late").alias("late")))
    days = Window.partitionBy("customer_state").orderBy("day")
    held = daily.select("customer_state", "day", F.sum("moving").over(days).alias("in_transit"),
                        F.sum("late").over(days).alias("overdue"),
                        F.coalesce(F.date_sub(F.lead("day").over(days), 1), last).alias("until"))
    return (held.withColumn("until", F.least("until", last)).where("in_transit > 0 AND day <= until")
            .select(F.explode(F.sequence("day", "until")).alias("day"), "customer_state", "in_transit", "overdue"))


def delivery_survival(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of orders still undelivered after each number of days, per state (product-limit estimate).

    Open orders count as long as they have been watched, up to the latest purchase, so that slow
    deliveries are not overlooked because they have not ended yet. Orders are first counted per
    state and number of days.
    """
    last = orders.agg(F.max(PURCHASE)).scalar()
    status, arrived = F.col("order_status"), F.col("order_delivered_customer_date")
    ended = (status.eqNullSafe(F.lit("canceled")) | status.eqNullSafe(F.lit("unavailable"))
             | (status.eqNullSafe(F.lit("delivered")) & arrived.isNull()))
    lasted = (_with_state(orders, customers).where(F.col(PURCHASE).isNotNull() & ~ended)
              .select("customer_state", days_between(PURCHASE, F.coalesce(arrived, last)).alias("days"),
                      arrived.isNotNull().alias("arrived")).where("days >= 0")
              .groupBy("customer_state", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("arrived").alias("delivered")))
    longer = Window.partitionBy("customer_state").orderBy(F.desc("days"))
    sooner = Window.partitionBy("customer_state").orderBy("days")
    return (lasted.withColumn("at_risk", F.sum("n").over(longer)).where("delivered > 0")
            .select("customer_state", "days", "at_risk", "delivered",
                    F.product(1 - F.col("delivered") / F.col("at_risk")).over(sooner).alias("open_share")))


def line_price_before(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each order line with the price at which its product last sold at an earlier time.

    Repeated lines count once, and a line's time is its order's earliest purchase time. Prices are
    looked up among the sales of the same month first. Only a month's first sales need the last
    price of earlier months, which are few per product: a bestseller is spread over its months.
    """
    times = (orders.where(F.col(PURCHASE).isNotNull()).groupBy("order_id").agg(F.min(PURCHASE).alias("at")))
    lines = (items.select("order_id", "order_item_id", "product_id", "price")
             .dropDuplicates(["order_id", "order_item_id"]).join(times, "order_id", "left"))
    month = F.trunc("at", "month")
    sales = (lines.where("product_id IS NOT NULL AND at IS NOT NULL")
             .groupBy("product_id", month.alias("month"), "at").agg(F.max("price").alias("price")))
    priced = F.when(F.col("price").isNotNull(), F.struct("at", "price"))
    earlier = Window.partitionBy("product_id", "month").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    months = Window.partitionBy("product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = (sales.groupBy("product_id", "month").agg(F.max(priced).alias("latest"))
               .select("product_id", "month", F.max("latest").over(months).alias("carried")))
    before = (sales.withColumn("own", F.last(priced, ignorenulls=True).over(earlier))
              .join(carried, ["product_id", "month"])
              .select("product_id", "at", F.coalesce("own", "carried").alias("before")))
    return lines.join(before, ["product_id", "at"], "left").select(
        "order_id", "order_item_id", "product_id", "price",
        F.col("before.at").alias("sold_before"), F.col("before.price").alias("price_before"))


def order_address_at_purchase(orders: DataFrame, customers: DataFrame, history: DataFrame) -> DataFrame:
    """Each order with the address that its person had on the day of the purchase.

    ``history`` lists the periods of every person's addresses. A period is entered under each
    quarter that it touches and an order under its own, so that an order meets only the periods
    of its quarter, however long a person's history is. An order exported several times counts
    once; orders without a time or a known person have no address.
    """
    people = customers.groupBy("customer_id").agg(F.max("customer_unique_id").alias("customer_unique_id"))
    quarter = lambda c: F.trunc(c, "quarter")
    bought = (latest_orders(orders).join(people, "customer_id", "left")
              .select("order_id", "customer_unique_id", PURCHASE, quarter(PURCHASE).alias("quarter")))
    last = orders.agg(F.max(PURCHASE)).scalar()
    periods = history.select(
        "customer_unique_id", "valid_from", "valid_to", "customer_city", "customer_state",
        F.explode(F.sequence(quarter("valid_from"), quarter(F.coalesce("valid_to", F.greatest("valid_from", last))),
                             F.expr("INTERVAL 3 MONTHS"))).alias("quarter"))
    held = bought.alias("o").join(periods.alias("p"), (
        (F.col("o.customer_unique_id") == F.col("p.customer_unique_id")) & (F.col("o.quarter") == F.col("p.quarter"))
        & (F.col("p.valid_from") <= F.col(PURCHASE))
        & (F.col("p.valid_to").isNull() | (F.col(PURCHASE) < F.col("p.valid_to")))), "left")
    return held.select("order_id", "o.customer_unique_id", PURCHASE, "customer_city", "customer_state")


def revenue_subtotals(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Delivered item revenue by month, state and category, with all subtotals and the total.

    ``lines`` is the line fact and ``products`` the product dimension. Three flags tell by which
    columns a row is grouped, so that a subtotal differs from a missing value. Lines are added up
    per order, month, state and category before they are grouped in eight ways.
    """
    states = customers.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    categories = products.groupBy("product_id").agg(F.min("product_category_name").alias("product_category_name"))
    keys = ["month", "customer_state", "product_category_name"]
    sold = (delivered_only(lines).withColumn("month", month_start(PURCHASE))
            .join(states, "customer_id", "left").join(categories, "product_id", "left")
            .groupBy("order_id", *keys).agg(F.count(F.lit(1)).alias("lines"), F.sum(money("price")).alias("revenue")))
    grouped = sold.cube(*keys).agg(
        *[(F.grouping(k) == 0).alias(flag) for k, flag in zip(keys, ("by_month", "by_state", "by_category"))],
        F.sum("lines").alias("lines"), F.count_distinct("order_id").alias("orders"),
        F.coalesce(money_double(F.sum("revenue")), F.lit(0.0)).alias("revenue"))
    return grouped.select("by_month", "by_state", "by_category", *keys, "lines", "orders", "revenue")
