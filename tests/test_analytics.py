"""Flows between states, on made-up rows with repeats, gaps and several versions of an order."""

from __future__ import annotations

from orderlake.plans.analytics import seller_customer_state_flows

ITEMS = [("o1", 1, "s1"), ("o1", 1, "s1"), ("o1", 2, "s1"), ("o1", 3, "s2"),     # the first line comes twice
         ("o2", 1, "s1"), ("o2", None, None), ("o3", 1, "s3"), ("o4", 1, "s1"), (None, 1, "s1"), ("o5", 1, "gone")]
SELLERS = [("s1", "x", "SP"), ("s1", "x", "SP"), ("s2", "x", "RJ"), ("s3", "x", None), ("s3", "y", None), (None, "x", "MG")]
ORDERS = [("o1", "c1", "delivered", 4, "a"), ("o1", "c1", "delivered", 4, "b"), ("o1", "c1", "delivered", 7, "a"),
          ("o2", "c2", "delivered", None, "a"), ("o2", "c2", "delivered", None, "a"), ("o3", "c1", "delivered", 2, "a"),
          ("o4", "c1", "shipped", 9, "a"), ("o5", "c1", "delivered", 9, "a"), (None, "c1", "delivered", 9, "a")]
CUSTOMERS = [("c1", "p", "BA"), ("c1", "p", "BA"), ("c2", "p", None), (None, "p", "BA")]


def flows(spark):
    return seller_customer_state_flows(
        spark.createDataFrame(ITEMS, "order_id string, order_item_id int, seller_id string"),
        spark.createDataFrame(SELLERS, "seller_id string, seller_city string, seller_state string"),
        spark.createDataFrame(ORDERS, "order_id string, customer_id string, order_status string, "
                                      "delivery_time_days long, version string"),
        spark.createDataFrame(CUSTOMERS, "customer_id string, customer_city string, customer_state string"))


def test_flows_count_combinations_of_distinct_rows(spark):
    # three versions of o1 give two different times; s3 has two differing rows; o2 was never timed
    assert set(map(tuple, flows(spark).collect())) == {
        ("SP", "BA", 6, 1, 5.5), ("RJ", "BA", 3, 1, 5.5), (None, "BA", 2, 1, 2.0), ("SP", None, 1, 1, None)}


def test_flows_join_their_tables_once(spark):
    plan = flows(spark)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join Inner") == 3    # sellers, orders, customers
