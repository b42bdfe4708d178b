"""Each of the sixteen checks passes on clean gold tables and fails on broken ones."""

from __future__ import annotations

from orderlake.operators.quality import quality_suite

FACT = ("order_id string, customer_id string, order_status string, total_revenue double, "
        "review_score long, is_late boolean")


def gold(spark, facts, customers, products, sellers):
    one = lambda rows, name: spark.createDataFrame([(r,) for r in rows], f"{name} string")
    return {"fact_orders": spark.createDataFrame(facts, FACT),
            "dim_customers": spark.createDataFrame(customers, "customer_unique_id string, customer_state string"),
            "dim_products": one(products, "product_id"), "dim_sellers": one(sellers, "seller_id")}


def test_clean_tables_pass(spark):
    facts = [(str(i), "c", "delivered", 1.0, 5, i == 0) for i in range(10)]     # 10 % late is allowed
    found = quality_suite(gold(spark, facts, [("p", "SP"), ("q", "SP")], ["x", "y"], ["s"])).collect()
    assert len(found) == 16 and {(r.failures, r.status) for r in found} == {(0, "pass")}


def test_broken_tables_fail_every_check(spark):
    facts = [("1", "c", "delivered", -1.0, 6, True), ("1", None, "Delivered", None, 0, False),
             (None, "c", None, 1.0, None, False)]
    broken = gold(spark, facts, [("p", None), ("p", "SP"), (None, "SP")], ["x", "x", None], ["s", "s", None])
    found = {r.check_name: r for r in quality_suite(broken).collect()}
    assert len(found) == 16 and all(r.failures > 0 for r in found.values())
    assert all(r.status == r.severity for r in found.values())
    assert found["accepted_values_fact_orders_review_score"].failures == 2
    assert {n for n, r in found.items() if r.status == "warn"} == {
        "accepted_values_fact_orders_review_score", "test_late_delivery_rate"}
