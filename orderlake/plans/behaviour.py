"""How people and sellers behave over time: repeat purchases, moves, lateness, shared baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.expressions import mean_round, month_start, pct_round
from orderlake.operators.relational import delivered_only, hot_keys, spread_join
from orderlake.plans.silver import latest_orders


def repeat_purchase_interval(orders: DataFrame, customers: DataFrame, people: DataFrame) -> DataFrame:
    """Days between a person's consecutive distinct orders, summarised per home state.

    An order counts once, at its earliest purchase time. ``people`` gives each person's state.
    """
    ts = F.col("order_purchase_timestamp")
    known = customers.where("customer_unique_id IS NOT NULL").select("customer_id", "customer_unique_id")
    bought = (orders.where(ts.isNotNull()).join(known, "customer_id")
              .groupBy("customer_unique_id", "order_id").agg(F.min(ts).alias("at")))
    before = F.lag("at").over(Window.partitionBy("customer_unique_id").orderBy("at", "order_id"))
    gaps = (bought.select("customer_unique_id", F.datediff("at", before).alias("days"))
            .where("days IS NOT NULL"))
    return (gaps.join(people.select("customer_unique_id", "customer_state"), "customer_unique_id")
            .groupBy("customer_state")
            .agg(F.count_distinct("customer_unique_id").alias("people"),
                 F.count(F.lit(1)).alias("intervals"), F.sum("days").alias("_days"),
                 F.median("days").alias("median_days"))
            .select("customer_state", "people", "intervals",
                    mean_round(F.col("_days"), F.col("intervals"), 1).alias("avg_days"), "median_days"))


def seller_late_share_by_month(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Delivered orders per seller and purchase month, and the share that arrived late.

    An order belongs once to every seller with a line in it.
    """
    sold = items.select("seller_id", "order_id").distinct()
    delivered = (delivered_only(orders).groupBy("order_id", month_start("order_purchase_timestamp").alias("month"))
                 .agg(F.max("is_late").alias("late")))
    return (sold.join(delivered, "order_id").groupBy("seller_id", "month")
            .agg(F.count(F.lit(1)).alias("delivered_orders"), F.count_if("late").alias("late_orders"))
            .select("*", pct_round(F.col("late_orders"), F.col("delivered_orders"), 2).alias("late_pct")))


def categories_bought_together(items: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of categories that share orders, and how much more often than chance (lift).

    The pairs of an order are bounded by the few categories it holds, and the orders of a
    bestseller are spread over many tasks when they meet its category.
    """
    category = products.groupBy("product_id").agg(F.min("product_category_name").alias("category"))
    baskets = (spread_join(items.select("order_id", "product_id").distinct(), category, "product_id",
                           hot_keys(items, "product_id"))
               .where("order_id IS NOT NULL AND category IS NOT NULL").select("order_id", "category").distinct())
    sizes = baskets.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.agg(F.count_distinct("order_id")).scalar()
    side = lambda x: sizes.select(F.col("category").alias(f"category_{x}"), F.col("n").alias(f"orders_{x}"))
    pairs = (baskets.withColumnRenamed("category", "category_a")
             .join(baskets.withColumnRenamed("category", "category_b"), "order_id")
             .where("category_a < category_b").groupBy("category_a", "category_b")
             .agg(F.count(F.lit(1)).alias("orders_both")))
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (pairs.join(side("a"), "category_a").join(side("b"), "category_b")
            .select("category_a", "category_b", "orders_a", "orders_b", "orders_both",
                    (F.col("orders_both") * total / chance).alias("lift")))


def customer_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The periods in which each person had one city and state, by purchase time.

    At one purchase time the address of the greatest order id counts. A period lasts until the
    next one begins; the last one is open.
    """
    ts = F.col("order_purchase_timestamp")
    known = customers.where("customer_unique_id IS NOT NULL").select(
        "customer_id", "customer_unique_id", "customer_city", "customer_state")
    points = (orders.where(ts.isNotNull()).join(known, "customer_id")
              .groupBy("customer_unique_id", ts.alias("valid_from"))
              .agg(F.max(F.struct("order_id", "customer_city", "customer_state")).alias("_last"))
              .withColumn("_home", F.struct("_last.customer_city", "_last.customer_state")))
    time = Window.partitionBy("customer_unique_id").orderBy("valid_from")
    moves = (points.withColumn("_before", F.lag("_home").over(time))
             .where(F.col("_before").isNull() | ~F.col("_home").eqNullSafe(F.col("_before"))))
    return moves.select("customer_unique_id", "valid_from", F.lead("valid_from").over(time).alias("valid_to"),
                        "_home.customer_city", "_home.customer_state")


def seller_lateness_shift(items: DataFrame, orders: DataFrame) -> DataFrame:
    """The week in which each seller's share of late orders changed most lastingly.

    The late orders up to each week are compared with what the seller's overall share would give;
    the week before which the gap is widest splits the weeks best. ``strength`` relates the gap to
    chance, and above 1.358 fewer than one steady seller in twenty gets. Orders are counted per
    seller and week first, so a large seller is no more to sort than a small one.
    """
    sold = items.select("seller_id", "order_id").distinct()
    known = (latest_orders(orders).where("order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL")
             .select("order_id", F.date_trunc("week", "order_purchase_timestamp").cast("timestamp_ntz").alias("week"), "is_late"))
    weeks = (sold.join(known, "order_id").groupBy("seller_id", "week")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_late").alias("l")))
    seller = Window.partitionBy("seller_id")
    before = seller.orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    sums = weeks.select("seller_id", "week", F.sum("n").over(before).alias("n"), F.sum("l").over(before).alias("l"),
                        F.sum("n").over(seller).alias("all_n"), F.sum("l").over(seller).alias("all_l"))
    gap = F.abs(F.col("all_l") * F.col("n") - F.col("all_n") * F.col("l"))
    best = (sums.where("n IS NOT NULL AND all_l > 0 AND all_l < all_n").withColumn("gap", gap).groupBy("seller_id")
            .agg(F.min(F.struct((-F.col("gap")).alias("less"), "week", "gap", "n", "l", "all_n", "all_l")).alias("b"))
            .select("seller_id", "b.*"))
    strength = F.col("gap") / F.sqrt(F.col("all_n").cast("double") * F.col("all_l") * (F.col("all_n") - F.col("all_l")))
    return best.select("seller_id", F.col("week").alias("shift_week"), (100 * F.col("l") / F.col("n")).alias("late_pct_before"),
                       (100 * (F.col("all_l") - F.col("l")) / (F.col("all_n") - F.col("n"))).alias("late_pct_after"),
                       strength.alias("strength"), (strength > 1.358).alias("shifted"))


def seller_price_changes(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Products whose usual price at a seller moved from one calendar month to the next.

    The usual price is the lower median over the month's lines; repeated lines count once.
    """
    times = orders.groupBy("order_id").agg(month_start(F.min("order_purchase_timestamp")).alias("month")).where("month IS NOT NULL")
    lines = items.where("product_id IS NOT NULL AND price > 0").dropDuplicates(["order_id", "order_item_id"])
    prices = (lines.join(times, "order_id").groupBy("seller_id", "product_id", "month")
              .agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY price)").alias("price")))
    time = Window.partitionBy("seller_id", "product_id").orderBy("month")
    pairs = prices.select("*", F.lag("price").over(time).alias("previous_price"), F.lag("month").over(time).alias("_before"))
    return (pairs.where((F.add_months("_before", 1) == F.to_date("month")) & (F.col("price") != F.col("previous_price")))
            .select("seller_id", "product_id", "month", "previous_price", "price",
                    (100 * (F.col("price") - F.col("previous_price")) / F.col("previous_price")).alias("change_pct")))
