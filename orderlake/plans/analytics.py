"""Business analyses over the cleaned and published tables.

Patterns used throughout: child rows are aggregated to the join key before they meet a
dimension (so a product or seller holding a tenth of all lines is one row per map task, not
a hot join key); distinct counts are taken on the smallest projection; and "previous period"
figures come from a join on the shifted period key, not an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.expressions import (
    clean_key, elapsed_hours, mean_round, money, money_double, month_start, pct_round)
from orderlake.operators.relational import delivered_only, hot_keys, spread_join
from orderlake.plans.reports import revenue_by_month


def _prev_join(cur: DataFrame, keys_now: list, shifted: list, value: str,
               prev_name: str) -> DataFrame:
    """Attach the value of the row whose keys equal ``shifted`` (the previous period)."""
    prev = cur.select(*[e.alias(f"_k{i}") for i, e in enumerate(shifted)],
                      F.col(value).alias(prev_name))
    cond = [F.col(k) == F.col(f"_k{i}") for i, k in enumerate(keys_now)]
    out = cur.join(prev, cond, "left")
    return out.drop(*[f"_k{i}" for i in range(len(keys_now))])


def monthly_revenue_growth(fact: DataFrame) -> DataFrame:
    """Month-over-month growth of delivered revenue; a gap month is not bridged."""
    months = revenue_by_month(fact).where(F.col("month").isNotNull()).select("month", "revenue")
    joined = _prev_join(months, ["month"],
                        [F.add_months(F.col("month"), 1).cast("timestamp_ntz")],
                        "revenue", "prev_revenue")
    growth = F.when(F.col("prev_revenue") != 0, pct_round(
        money("revenue") - money("prev_revenue"), money("prev_revenue"), 2))
    return joined.select("month", "revenue", "prev_revenue", growth.alias("growth_pct"))


def quarterly_revenue_growth(fact: DataFrame) -> DataFrame:
    """Delivered revenue per calendar quarter and its ratio to the same quarter a year before."""
    ts = F.col("order_purchase_timestamp")
    q = (delivered_only(fact).where(ts.isNotNull())
         .groupBy(F.year(ts).alias("year"), F.quarter(ts).alias("quarter"))
         .agg(money_double(F.sum(money("total_revenue"))).alias("revenue")))
    joined = _prev_join(q, ["year", "quarter"], [F.col("year") + 1, F.col("quarter")],
                        "revenue", "prev_year_revenue")
    ratio = F.when(F.col("prev_year_revenue") != 0,
                   mean_round(money("revenue"), money("prev_year_revenue"), 2))
    return joined.select(F.col("year").cast("int"), F.col("quarter").cast("int"), "revenue",
                         "prev_year_revenue", ratio.alias("growth_ratio"))


def delivery_time_by_order_state(obt: DataFrame) -> DataFrame:
    """Delivered orders per customer state at the time of each order (all states)."""
    return (delivered_only(obt).groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("delivery_time_days").alias("_s"),
                 F.count("delivery_time_days").alias("_n"),
                 F.count_if(F.col("is_late")).alias("late_orders"))
            .select("customer_state", "orders",
                    mean_round(F.col("_s"), F.col("_n"), 1).alias("avg_days"),
                    "late_orders",
                    pct_round(F.col("late_orders"), F.col("orders"), 2).alias("late_pct")))


def seller_performance(items: DataFrame, fact: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: lines, orders, item revenue, freight, late orders and mean review score.

    ``reviews`` is the per-order review rollup.
    """
    lines = items.where(F.col("seller_id").isNotNull())
    per_seller = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        money_double(F.sum(money("price"))).alias("revenue"),
        money_double(F.sum(money("freight_value"))).alias("freight"))
    seller_orders = lines.select("seller_id", "order_id").distinct()
    late = fact.where(F.col("is_late")).select("order_id").distinct() \
        .withColumn("_late", F.lit(1))
    scores = reviews.where(F.col("review_score").isNotNull()).select("order_id", "review_score")
    per_order = (seller_orders.join(late, "order_id", "left").join(scores, "order_id", "left")
                 .groupBy("seller_id")
                 .agg(F.count("order_id").alias("orders"),
                      F.count("_late").alias("late_orders"),
                      F.sum("review_score").alias("_s"), F.count("review_score").alias("_n")))
    return (per_seller.join(per_order, "seller_id", "left")
            .select("seller_id", "lines", "orders", "revenue", "freight", "late_orders",
                    mean_round(F.col("_s"), F.col("_n"), 2).alias("avg_review_score")))


def _product_categories(products: DataFrame) -> DataFrame:
    return (products.where(F.col("product_id").isNotNull())
            .select("product_id", "product_category_name").distinct())


def category_review_scores(items: DataFrame, products: DataFrame,
                           reviews: DataFrame) -> DataFrame:
    """Per category: orders with a line of it, reviewed orders and their mean best score."""
    product_orders = items.where(F.col("product_id").isNotNull()) \
        .select("product_id", "order_id").distinct()
    cat_orders = (spread_join(product_orders, _product_categories(products), "product_id",
                              hot_keys(items, "product_id"))
                  .select("product_category_name", "order_id").distinct())
    scores = reviews.where(F.col("review_score").isNotNull()).select("order_id", "review_score")
    return (cat_orders.join(scores, "order_id", "left").groupBy("product_category_name")
            .agg(F.count("order_id").alias("orders"),
                 F.count("review_score").alias("reviewed_orders"),
                 F.sum("review_score").alias("_s"))
            .select("product_category_name", "orders", "reviewed_orders",
                    mean_round(F.col("_s"), F.col("reviewed_orders"), 2)
                    .alias("avg_review_score")))


def _order_people(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(order row, person) pairs through customer_id; rows without a person are dropped."""
    people = (customers.where(F.col("customer_unique_id").isNotNull())
              .select("customer_id", "customer_unique_id").distinct())
    return orders.join(people, "customer_id")


def repeat_customer_rate(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """People who ordered, those with two or more distinct orders, and their share."""
    per_person = (_order_people(orders, customers).groupBy("customer_unique_id")
                  .agg(F.count_distinct("order_id").alias("_orders")))
    agg = per_person.agg(F.count(F.lit(1)).alias("people"),
                         F.count_if(F.col("_orders") >= 2).alias("repeat_people"))
    return agg.select("people", "repeat_people",
                      pct_round(F.col("repeat_people"), F.col("people"), 2).alias("repeat_pct"))


def customer_lifetime_value(fact: DataFrame) -> DataFrame:
    """Per person: orders, delivered item revenue, first and last purchase."""
    rows = fact.where(F.col("customer_unique_id").isNotNull())
    base = rows.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"))
    delivered = (delivered_only(rows)
                 .select("customer_unique_id", "order_id", "total_revenue").distinct()
                 .groupBy("customer_unique_id")
                 .agg(F.sum(money("total_revenue")).alias("_rev")))
    return (base.join(delivered, "customer_unique_id", "left")
            .select("customer_unique_id", "orders",
                    money_double(F.coalesce(F.col("_rev"), F.lit(0).cast("decimal(28,2)")))
                    .alias("delivered_revenue"),
                    "first_purchase", "last_purchase"))


def customer_state_moves(customers: DataFrame) -> DataFrame:
    """People seen with two or more distinct (cleaned) states, with the sorted list."""
    pairs = (customers.where(F.col("customer_unique_id").isNotNull()
                             & F.col("customer_state").isNotNull())
             .select("customer_unique_id", "customer_state").distinct())
    return (pairs.groupBy("customer_unique_id")
            .agg(F.count(F.lit(1)).alias("states"),
                 F.array_join(F.array_sort(F.collect_list("customer_state")), ",")
                 .alias("state_list"))
            .where(F.col("states") >= 2))


def seller_customer_state_flows(items: DataFrame, sellers: DataFrame, orders: DataFrame,
                                customers: DataFrame) -> DataFrame:
    """Delivered lines by seller state and customer state, with mean delivery days."""
    line_counts = (items.distinct().groupBy("order_id", "seller_id")
                   .agg(F.count(F.lit(1)).alias("_lines")))
    sel = sellers.distinct().select("seller_id", "seller_state")
    ords = (delivered_only(orders).distinct()
            .select("order_id", "customer_id", "delivery_time_days"))
    cust = customers.distinct().select("customer_id", "customer_state")
    # the join on order_id comes last: its partitioning then serves the counts per order as well
    bought = ords.join(cust, "customer_id").drop("customer_id")
    flows = (spread_join(line_counts, sel, "seller_id", hot_keys(items, "seller_id"))
             .join(bought, "order_id"))
    keys, days = ["seller_state", "customer_state"], "delivery_time_days"
    # differing rows of an order may give the same days, which then count once
    orders_in_flow = flows.groupBy(*keys, "order_id", days).agg(F.sum("_lines").alias("_lines"))
    return orders_in_flow.groupBy(*keys).agg(
        F.sum("_lines").alias("lines"), F.count_distinct("order_id").alias("orders"),
        mean_round(F.sum(days), F.count(days), 1).alias("avg_days"))


def fulfilment_stage_times(orders: DataFrame) -> DataFrame:
    """Per purchase month of delivered orders: mean hours of each fulfilment stage."""
    rows = delivered_only(orders).where(F.col("order_purchase_timestamp").isNotNull()).distinct()
    return (rows.groupBy(month_start("order_purchase_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg(elapsed_hours("order_purchase_timestamp", "order_approved_at"))
                 .alias("approval_hours"),
                 F.avg(elapsed_hours("order_approved_at", "order_delivered_carrier_date"))
                 .alias("carrier_hours"),
                 F.avg(elapsed_hours("order_delivered_carrier_date",
                                     "order_delivered_customer_date")).alias("last_mile_hours")))


def review_response_by_score(reviews: DataFrame) -> DataFrame:
    """Per review score: reviews, answered, mean hours to answer, answers before the review."""
    h = F.col("review_response_time_hours")
    return (reviews.groupBy("review_score")
            .agg(F.count(F.lit(1)).alias("reviews"), F.count(h).alias("answered"),
                 F.sum(h).alias("_s"), F.count_if(h < 0).alias("negative_responses"))
            .select("review_score", "reviews", "answered",
                    mean_round(F.col("_s"), F.col("answered"), 2).alias("avg_response_hours"),
                    "negative_responses"))


def score_by_lateness(fact: DataFrame) -> DataFrame:
    """Mean review score of delivered orders that arrived late versus on time."""
    s = F.col("review_score")
    return (delivered_only(fact).groupBy("is_late")
            .agg(F.count(F.lit(1)).alias("orders"), F.count(s).alias("reviewed"),
                 F.sum(s).alias("_s"), F.count_if(s <= 2).alias("_low"))
            .select("is_late", "orders", "reviewed",
                    mean_round(F.col("_s"), F.col("reviewed"), 2).alias("avg_review_score"),
                    pct_round(F.col("_low"), F.col("reviewed"), 2).alias("low_score_pct")))


def freight_share_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product category: lines, item revenue, freight and freight as a share of revenue."""
    per_product = items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(money("price")).alias("_rev"),
        F.sum(money("freight_value")).alias("_fr"))
    joined = per_product.join(_product_categories(products), "product_id", "left")
    agg = joined.groupBy("product_category_name").agg(
        F.sum("_lines").alias("lines"), F.sum("_rev").alias("_rev"), F.sum("_fr").alias("_fr"))
    return agg.select(
        "product_category_name", "lines",
        money_double(F.col("_rev")).alias("revenue"), money_double(F.col("_fr")).alias("freight"),
        F.when(F.col("_rev") > 0, pct_round(F.col("_fr"), F.col("_rev"), 2))
        .alias("freight_pct"))


def installment_profile(payments: DataFrame) -> DataFrame:
    """Card payments by number of installments: count, total and mean paid value."""
    return (payments.where(F.col("payment_type_clean") == "Credit Card")
            .groupBy("payment_installments")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum(money("payment_value")).alias("_v"))
            .select("payment_installments", "payments",
                    money_double(F.col("_v")).alias("total_value"),
                    mean_round(F.col("_v"), F.col("payments"), 2).alias("avg_value")))


def monthly_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly cohorts of first-time buyers and how many order again in each later month."""
    ts = F.col("order_purchase_timestamp")
    active = (_order_people(orders.where(ts.isNotNull()), customers)
              .select("customer_unique_id", month_start(ts).alias("month")).distinct())
    cohorts = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = (F.months_between(F.col("month"), F.col("cohort_month"))).cast("int")
    grid = (active.join(cohorts, "customer_unique_id")
            .groupBy("cohort_month", offset.alias("month_offset"))
            .agg(F.count(F.lit(1)).alias("active_people")))
    return grid.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "cohort_size", "active_people")


def product_daily_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Daily lines and item revenue per product over delivered orders, by purchase date."""
    ts = F.col("order_purchase_timestamp")
    days = (delivered_only(orders).where(ts.isNotNull())
            .select("order_id", F.to_date(ts).alias("day")).distinct())
    return (items.where(F.col("product_id").isNotNull())
            .select("order_id", "product_id", "price")
            .join(days, "order_id")
            .groupBy("product_id", "day")
            .agg(F.count(F.lit(1)).alias("lines"),
                 money_double(F.sum(money("price"))).alias("revenue")))


def top_sellers_per_state(items: DataFrame, sellers: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` sellers with the most item revenue per seller state, ranked with ties.

    The rank filter lets Spark keep only each state's leaders in every task before the
    shuffle (a window group limit), so a state holding most sellers stays cheap.
    """
    revenue = (items.where(F.col("seller_id").isNotNull()).groupBy("seller_id")
               .agg(F.sum(money("price")).alias("_rev")))
    states = sellers.select("seller_id", "seller_state").distinct()
    w = Window.partitionBy("seller_state").orderBy(F.col("_rev").desc())
    ranked = revenue.join(states, "seller_id").withColumn("rank", F.rank().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "seller_state", "seller_id", money_double(F.col("_rev")).alias("revenue"),
        F.col("rank").cast("int"))


def category_translation_gaps(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Cleaned product categories with no lookup row (untranslated) or several (ambiguous)."""
    cats = (products.select(clean_key("product_category_name").alias("category"),
                            "product_id")
            .where(F.col("category").isNotNull())
            .groupBy("category").agg(F.count_distinct("product_id").alias("products")))
    lookup = (translation.select(clean_key("product_category_name").alias("category"))
              .groupBy("category").agg(F.count(F.lit(1)).alias("lookup_rows")))
    joined = cats.join(lookup, "category", "left").select(
        "category", "products", F.coalesce("lookup_rows", F.lit(0)).alias("lookup_rows"))
    return joined.where(F.col("lookup_rows") != 1).select(
        "category",
        F.when(F.col("lookup_rows") == 0, F.lit("untranslated")).otherwise(F.lit("ambiguous"))
        .alias("issue"),
        "products", F.col("lookup_rows").cast("bigint").alias("lookup_rows"))


# Segment names by least recency and frequency score (1 worst, 5 best), checked in this order.
RFM_SEGMENTS = [
    ("champions", 4, 3), ("loyal", 3, 2), ("recent", 4, 1), ("promising", 3, 1),
    ("at_risk", 1, 2), ("hibernating", 1, 1),
]


def _quintile_score(value: F.Column, cuts: F.Column) -> F.Column:
    """1 to 5 by how many of the four cut points the value exceeds."""
    return (F.lit(1) + sum((value > cuts[i]).cast("int") for i in range(4))).cast("int")


def customer_rfm_segments(orders: DataFrame, customers: DataFrame,
                          items: DataFrame) -> DataFrame:
    """Recency, frequency and money per person, each scored 1-5.

    Recency is days from the person's last purchase to the latest purchase in the data;
    frequency is distinct orders; money is the item price of those orders. Frequency is scored
    by the number of orders itself, five and more being 5, as most people have one. The others
    are scored against quintile cut points from mergeable quantile sketches over all people (one
    scalar subquery), so scoring needs no global sort or single-partition window.
    """
    ts = F.col("order_purchase_timestamp")
    person_orders = (_order_people(orders.where(ts.isNotNull()), customers)
                     .select("customer_unique_id", "order_id", ts).distinct())
    order_value = (items.groupBy("order_id").agg(F.sum(money("price")).alias("_value")))
    per_order = (person_orders.groupBy("customer_unique_id", "order_id")
                 .agg(F.max(ts).alias("_last"))
                 .join(order_value, "order_id", "left"))
    people = per_order.groupBy("customer_unique_id").agg(
        F.max("_last").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("_value"), F.lit(0).cast("decimal(28,2)")).alias("_money"))
    latest = orders.agg(F.max(ts)).scalar()
    scored = people.withColumn("recency_days",
                               F.datediff(latest, F.col("last_purchase")).cast("bigint"))
    probs = [0.2, 0.4, 0.6, 0.8]
    cuts = scored.agg(F.struct(
        F.percentile_approx("recency_days", probs, 10_000).alias("r"),
        F.percentile_approx(F.col("_money").cast("double"), probs, 10_000).alias("m"))).scalar()
    r = (F.lit(6) - _quintile_score(F.col("recency_days"), cuts["r"])).cast("int")
    f = F.least("frequency", F.lit(5)).cast("int")
    m = _quintile_score(F.col("_money").cast("double"), cuts["m"])
    out = scored.select("customer_unique_id", "recency_days", "frequency",
                        money_double(F.col("_money")).alias("monetary"),
                        r.alias("r_score"), f.alias("f_score"), m.alias("m_score"))
    segment = None
    for name, rmin, fmin in RFM_SEGMENTS:
        cond = (F.col("r_score") >= rmin) & (F.col("f_score") >= fmin)
        segment = (F.when(cond, F.lit(name)) if segment is None
                   else segment.when(cond, F.lit(name)))
    return out.withColumn("segment", segment.otherwise(F.lit("other")))
