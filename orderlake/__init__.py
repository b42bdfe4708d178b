"""orderlake: a Spark-native analytics engine for marketplace order exports.

Raw exports (orders, customers, order lines, products, sellers, payments, reviews and a
category lookup) are loaded into staging tables, refined incrementally through a bronze
(raw) and a silver (cleaned) layer, published as a wide order table plus a star schema
(gold), checked with data-quality rules, and queried by reports and analyses.

Every step is a function of DataFrames that returns a DataFrame, so Catalyst plans each
job as a whole; only ``sources.store`` and ``plans.pipeline`` write anything.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
