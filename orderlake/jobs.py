"""Runnable jobs: each takes a SparkSession and the folder of raw exports and returns a
DataFrame. They are what a scheduler or a notebook calls; the logic lives in ``plans``.

Jobs that store tables write them to a fresh store below the cluster's shared folder
(``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import approximate as AP
from orderlake.operators import quality as Q
from orderlake.plans import analytics as A
from orderlake.plans import audits as AU
from orderlake.plans import behaviour as B
from orderlake.plans import demand as D
from orderlake.plans import gold as G
from orderlake.plans import places as PL
from orderlake.plans import reports as R
from orderlake.plans import timeline as T
from orderlake.plans.layers import FirstRun, build_gold
from orderlake.plans.silver import SILVER_BUILDERS
from orderlake.session import shared_root
from orderlake.sources.store import TableStore


def fresh_store(spark: SparkSession, label: str = "store") -> TableStore:
    """An empty store in a new folder under the shared folder."""
    return TableStore(spark, f"{shared_root(spark)}/orderlake-{label}-{uuid.uuid4().hex[:12]}",
                      new=True)


# -- silver -----------------------------------------------------------------------------
def _stored_silver(spark: SparkSession, root: str, name: str) -> DataFrame:
    run = FirstRun(spark, root)
    return fresh_store(spark, name).replace(run.silver[name], "silver", name, "first")


def silver_orders(spark, root):
    return _stored_silver(spark, root, "silver_orders")


def silver_customers(spark, root):
    return _stored_silver(spark, root, "silver_customers")


def silver_order_items(spark, root):
    return _stored_silver(spark, root, "silver_order_items")


def silver_order_reviews(spark, root):
    return _stored_silver(spark, root, "silver_order_reviews")


def silver_payments(spark, root):
    return _stored_silver(spark, root, "silver_payments")


def silver_products(spark, root):
    return _stored_silver(spark, root, "silver_products")


def silver_sellers(spark, root):
    return _stored_silver(spark, root, "silver_sellers")


# -- rollups and gold ---------------------------------------------------------------------
def item_rollup(spark, root):
    return G.item_rollup(FirstRun(spark, root).silver["silver_order_items"])


def payment_rollup(spark, root):
    return G.payment_rollup(FirstRun(spark, root).silver["silver_payments"])


def review_rollup(spark, root):
    return G.review_rollup(FirstRun(spark, root).silver["silver_order_reviews"])


def _stored_gold(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Build gold from a first run, storing the wide table first and reading from it."""
    run = FirstRun(spark, root)
    store = fresh_store(spark, name)
    obt = store.replace(run.gold["obt_orders"], "gold", "obt_orders", "first")
    if name == "obt_orders":
        return obt
    from orderlake.plans.layers import build_gold
    table = build_gold(run.silver, obt=obt)[name]
    return store.replace(table, "gold", name, "first")


def obt_orders(spark, root):
    return _stored_gold(spark, root, "obt_orders")


def fact_orders(spark, root):
    return _stored_gold(spark, root, "fact_orders")


def dim_customers(spark, root):
    return _stored_gold(spark, root, "dim_customers")


def dim_products(spark, root):
    return fresh_store(spark, "dim_products").replace(
        FirstRun(spark, root).gold["dim_products"], "gold", "dim_products", "first")


def dim_sellers(spark, root):
    return fresh_store(spark, "dim_sellers").replace(
        FirstRun(spark, root).gold["dim_sellers"], "gold", "dim_sellers", "first")


def dim_payments(spark, root):
    return fresh_store(spark, "dim_payments").replace(
        FirstRun(spark, root).gold["dim_payments"], "gold", "dim_payments", "first")


# -- reports ------------------------------------------------------------------------------
def kpi_summary(spark, root):
    return R.kpi_summary(FirstRun(spark, root).gold["fact_orders"])


def monthly_revenue(spark, root):
    return R.monthly_revenue(FirstRun(spark, root).gold["fact_orders"])


def order_status_distribution(spark, root):
    return R.order_status_distribution(FirstRun(spark, root).gold["fact_orders"])


def order_status_share(spark, root):
    return R.order_status_share(FirstRun(spark, root).gold["fact_orders"])


def top_categories_as_written(spark, root):
    g = FirstRun(spark, root).gold
    return R.top_categories_as_written(g["fact_orders"], g["dim_products"])


def top_categories(spark, root):
    run = FirstRun(spark, root)
    return R.top_categories(run.silver["silver_order_items"], run.gold["fact_orders"],
                            run.gold["dim_products"])


def delivery_time_by_state(spark, root):
    g = FirstRun(spark, root).gold
    return R.delivery_time_by_state(g["fact_orders"], g["dim_customers"])


def sentiment_distribution(spark, root):
    return R.sentiment_distribution(FirstRun(spark, root).gold["fact_orders"])


def payment_type_distribution(spark, root):
    return R.payment_type_distribution(FirstRun(spark, root).gold["fact_orders"])


def payment_type_share(spark, root):
    return R.payment_type_share(FirstRun(spark, root).gold["fact_orders"])


# -- checks -------------------------------------------------------------------------------
def not_null_violations(spark, root):
    return Q.not_null_violations(FirstRun(spark, root).gold)


def duplicate_key_violations(spark, root):
    return Q.duplicate_key_violations(FirstRun(spark, root).gold)


def accepted_value_violations(spark, root):
    return Q.accepted_value_violations(FirstRun(spark, root).gold["fact_orders"])


def negative_revenue_orders(spark, root):
    return Q.check_non_negative_revenue(FirstRun(spark, root).gold["fact_orders"])


def late_rate_warning(spark, root, limit: float = Q.LATE_RATE_LIMIT):
    return Q.check_late_rate(FirstRun(spark, root).gold["fact_orders"], limit)


def quality_suite(spark, root):
    """All checks over gold; the wide table is stored once and read by every check."""
    silver = FirstRun(spark, root).silver
    silver = {name: silver[name] for name in SILVER_BUILDERS}
    obt = fresh_store(spark, "checks").replace(build_gold(silver)["obt_orders"], "gold", "obt_orders")
    return Q.quality_suite(build_gold(silver, obt=obt))


# -- stored layers ------------------------------------------------------------------------
def bronze_first_load(spark, root):
    """First run of the raw layer from the Parquet exports; rows stored per table."""
    from orderlake.plans import pipeline as P
    store = fresh_store(spark, "bronze")
    P.staging_load(store, P.parquet_sources(spark, root), "day1")
    return P.bronze_load(store, "day1")


def bronze_category_translation(spark, root):
    """The bronze lookup after two runs: replaced whole by the latest staging each time."""
    from orderlake.plans import pipeline as P
    store = fresh_store(spark, "lookup")
    only = ("category_translation",)
    for run_id in ("day1", "day2"):
        P.staging_load(store, P.parquet_sources(spark, root), run_id, only)
        P.bronze_load(store, run_id, only)
    return store.read("bronze", "category_translation")


def silver_first_build(spark, root):
    """First run of the cleaned layer; rows stored per silver table."""
    from orderlake.plans import pipeline as P
    store = fresh_store(spark, "silver")
    P.staging_load(store, P.parquet_sources(spark, root), "day1")
    P.bronze_load(store, "day1")
    return P.silver_build(store, "day1")


def gold_rebuild(spark, root):
    """Gold rebuilt from a first silver build; rows stored per gold table."""
    from orderlake.plans import pipeline as P
    store = fresh_store(spark, "gold")
    P.daily_run(store, P.parquet_sources(spark, root), "day1",
                layers=("staging", "bronze", "silver"))
    return P.gold_rebuild(store, "day1")


def quarantined_gold_build(spark, root):
    """Gold from the rows that pass; the rows set aside, per table and reason."""
    from orderlake.plans import pipeline as P
    from orderlake.plans.quarantine import quarantined_gold_build as build
    return build(fresh_store(spark, "quarantine"), P.parquet_sources(spark, root), "day1")


def fact_order_items(spark, root):
    """The stored line fact, replaced whole."""
    silver = FirstRun(spark, root).silver
    lines = G.fact_order_items(silver["silver_order_items"], silver["silver_orders"], silver["silver_customers"])
    return fresh_store(spark, "lines").replace(lines, "gold", "fact_order_items")


# -- analyses -----------------------------------------------------------------------------

def monthly_revenue_growth(spark, root):
    return A.monthly_revenue_growth(FirstRun(spark, root).gold["fact_orders"])


def quarterly_revenue_growth(spark, root):
    return A.quarterly_revenue_growth(FirstRun(spark, root).gold["fact_orders"])


def delivery_time_by_order_state(spark, root):
    return A.delivery_time_by_order_state(FirstRun(spark, root).gold["obt_orders"])


def seller_performance(spark, root):
    run = FirstRun(spark, root)
    return A.seller_performance(run.silver["silver_order_items"], run.gold["fact_orders"],
                                G.review_rollup(run.silver["silver_order_reviews"]))


def category_review_scores(spark, root):
    run = FirstRun(spark, root)
    return A.category_review_scores(run.silver["silver_order_items"], run.gold["dim_products"],
                                    G.review_rollup(run.silver["silver_order_reviews"]))


def repeat_customer_rate(spark, root):
    run = FirstRun(spark, root)
    return A.repeat_customer_rate(run.raw["shop_orders"], run.raw["customers"])


def customer_lifetime_value(spark, root):
    return A.customer_lifetime_value(FirstRun(spark, root).gold["fact_orders"])


def customer_state_moves(spark, root):
    return A.customer_state_moves(FirstRun(spark, root).silver["silver_customers"])


def seller_customer_state_flows(spark, root):
    s = FirstRun(spark, root).silver
    return A.seller_customer_state_flows(s["silver_order_items"], s["silver_sellers"],
                                         s["silver_orders"], s["silver_customers"])


def fulfilment_stage_times(spark, root):
    return A.fulfilment_stage_times(FirstRun(spark, root).raw["shop_orders"])


def review_response_by_score(spark, root):
    return A.review_response_by_score(FirstRun(spark, root).silver["silver_order_reviews"])


def score_by_lateness(spark, root):
    return A.score_by_lateness(FirstRun(spark, root).gold["fact_orders"])


def freight_share_by_category(spark, root):
    run = FirstRun(spark, root)
    return A.freight_share_by_category(run.silver["silver_order_items"],
                                       run.gold["dim_products"])


def installment_profile(spark, root):
    return A.installment_profile(FirstRun(spark, root).silver["silver_payments"])


def monthly_cohort_retention(spark, root):
    run = FirstRun(spark, root)
    return A.monthly_cohort_retention(run.raw["shop_orders"], run.raw["customers"])


def product_daily_revenue(spark, root):
    run = FirstRun(spark, root)
    return A.product_daily_revenue(run.raw["order_items"], run.raw["shop_orders"])


def top_sellers_per_state(spark, root):
    run = FirstRun(spark, root)
    return A.top_sellers_per_state(run.silver["silver_order_items"], run.gold["dim_sellers"])


def category_translation_gaps(spark, root):
    run = FirstRun(spark, root)
    return A.category_translation_gaps(run.raw["products"], run.raw["category_translation"])


def orphan_references(spark, root):
    return AU.orphan_references(FirstRun(spark, root).raw)


def shared_review_ids(spark, root):
    return AU.shared_review_ids(FirstRun(spark, root).raw["order_reviews"])


def order_version_conflicts(spark, root):
    return AU.order_version_conflicts(FirstRun(spark, root).raw["shop_orders"])


def payment_value_mismatch(spark, root):
    raw = FirstRun(spark, root).raw
    return AU.payment_value_mismatch(raw["order_items"], raw["payments"])


def column_null_profile(spark, root):
    return AU.column_null_profile(FirstRun(spark, root).raw)


def approx_monthly_people(spark, root):
    run = FirstRun(spark, root)
    return AP.approx_monthly_people(run.raw["shop_orders"], run.raw["customers"])


def approx_delivery_quantiles(spark, root):
    s = FirstRun(spark, root).silver
    return AP.approx_delivery_quantiles(s["silver_orders"], s["silver_customers"])


def approx_product_heavy_hitters(spark, root):
    return AP.product_heavy_hitters(FirstRun(spark, root).raw["order_items"])


# -- models -------------------------------------------------------------------------------
def review_sentiment_classifier(spark, root):
    from orderlake.plans import models
    return models.review_sentiment_classifier(FirstRun(spark, root).raw["order_reviews"])


def late_delivery_classifier(spark, root):
    from orderlake.plans import models
    raw = FirstRun(spark, root).raw
    return models.late_delivery_classifier(raw["shop_orders"], raw["customers"],
                                           raw["order_items"], raw["products"], raw["sellers"])


def customer_rfm_segments(spark, root):
    raw = FirstRun(spark, root).raw
    return A.customer_rfm_segments(raw["shop_orders"], raw["customers"], raw["order_items"])


def category_demand_forecast(spark, root):
    run = FirstRun(spark, root)
    return D.category_demand_forecast(run.raw["order_items"], run.raw["shop_orders"], run.gold["dim_products"])


# -- behaviour over time ------------------------------------------------------------------
def repeat_purchase_interval(spark, root):
    run = FirstRun(spark, root)
    return B.repeat_purchase_interval(run.raw["shop_orders"], run.raw["customers"],
                                      run.gold["dim_customers"])


def seller_late_share_by_month(spark, root):
    run = FirstRun(spark, root)
    return B.seller_late_share_by_month(run.raw["order_items"], run.silver["silver_orders"])


def seller_lateness_shift(spark, root):
    run = FirstRun(spark, root)
    return B.seller_lateness_shift(run.raw["order_items"], run.silver["silver_orders"])


def seller_price_changes(spark, root):
    raw = FirstRun(spark, root).raw
    return B.seller_price_changes(raw["order_items"], raw["shop_orders"])


def categories_bought_together(spark, root):
    run = FirstRun(spark, root)
    return B.categories_bought_together(run.silver["silver_order_items"], run.gold["dim_products"])


def customer_address_history(spark, root):
    """The stored history table, replaced whole."""
    run = FirstRun(spark, root)
    history = B.customer_address_history(run.silver["silver_orders"], run.silver["silver_customers"])
    return fresh_store(spark, "addresses").replace(history, "gold", "customer_address_history")


# -- along the calendar -------------------------------------------------------------------
def orders_in_transit(spark, root):
    run = FirstRun(spark, root)
    return T.orders_in_transit(run.raw["shop_orders"], run.silver["silver_customers"])


def delivery_survival(spark, root):
    run = FirstRun(spark, root)
    return T.delivery_survival(run.raw["shop_orders"], run.silver["silver_customers"])


def line_price_before(spark, root):
    raw = FirstRun(spark, root).raw
    return T.line_price_before(raw["order_items"], raw["shop_orders"])


def order_address_at_purchase(spark, root):
    run = FirstRun(spark, root)
    customers = run.silver["silver_customers"]
    history = B.customer_address_history(run.raw["shop_orders"], customers)
    return T.order_address_at_purchase(run.raw["shop_orders"], customers, history)


def revenue_subtotals(spark, root):
    run = FirstRun(spark, root)
    silver = run.silver
    lines = G.fact_order_items(silver["silver_order_items"], silver["silver_orders"], silver["silver_customers"])
    return T.revenue_subtotals(lines, silver["silver_customers"], run.gold["dim_products"])


def city_spelling_groups(spark, root):
    silver = FirstRun(spark, root).silver
    return PL.city_spelling_groups(silver["silver_customers"], silver["silver_sellers"])
