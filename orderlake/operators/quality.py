"""Data-quality checks on the gold tables.

Each check is a DataFrame of offending rows or values, so it can be inspected, and the suite
reduces them to one failure count per check with a single aggregate per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.expressions import pct_round
from orderlake.operators.relational import delivered_only

# Order statuses the fact table accepts, compared exactly.
ACCEPTED_STATUSES = ["delivered", "shipped", "canceled", "unavailable", "invoiced",
                     "processing", "created", "approved"]
# Review scores the fact table accepts.
ACCEPTED_SCORES = [1, 2, 3, 4, 5]

# The declared not-null and uniqueness checks: (table, column).
NOT_NULL_CHECKS = [
    ("fact_orders", "order_id"), ("fact_orders", "customer_id"),
    ("fact_orders", "order_status"), ("fact_orders", "total_revenue"),
    ("dim_customers", "customer_unique_id"), ("dim_customers", "customer_state"),
    ("dim_products", "product_id"), ("dim_sellers", "seller_id"),
]
UNIQUE_CHECKS = [
    ("fact_orders", "order_id"), ("dim_customers", "customer_unique_id"),
    ("dim_products", "product_id"), ("dim_sellers", "seller_id"),
]
ACCEPTED_VALUE_CHECKS = [
    ("fact_orders", "order_status", ACCEPTED_STATUSES, "error"),
    ("fact_orders", "review_score", ACCEPTED_SCORES, "warn"),
]
LATE_RATE_LIMIT = 10.0


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose column is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their counts."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_accepted_values(df: DataFrame, col: str, values: list) -> DataFrame:
    """Non-NULL values outside ``values``, with their counts."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(values)).groupBy(col)
            .agg(F.count(F.lit(1)).alias("occurrences")))


def check_non_negative_revenue(fact: DataFrame) -> DataFrame:
    """Fact rows whose item revenue is below zero."""
    return fact.where(F.col("total_revenue") < 0).select("order_id", "total_revenue")


def check_late_rate(fact: DataFrame, limit: float = LATE_RATE_LIMIT) -> DataFrame:
    """One ``late_pct`` row when the delivered late share, to 2 places, exceeds ``limit``."""
    agg = delivered_only(fact).agg(F.count_if(F.col("is_late")).alias("_late"),
                                   F.count(F.lit(1)).alias("_rows"))
    return (agg.select(pct_round(F.col("_late"), F.col("_rows"), 2).alias("late_pct"))
            .where(F.col("late_pct") > F.lit(limit)))


def not_null_violations(gold: dict[str, DataFrame]) -> DataFrame:
    """Failures of the eight not-null checks, one row per checked column (zeros included)."""
    parts = []
    for table in dict.fromkeys(t for t, _ in NOT_NULL_CHECKS):
        cols = [c for t, c in NOT_NULL_CHECKS if t == table]
        counted = gold[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(counted.selectExpr(
            f"'{table}' AS table_name",
            f"stack({len(cols)}, {stack}) AS (column_name, failures)"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_key_violations(gold: dict[str, DataFrame]) -> DataFrame:
    """Every value of the four uniqueness checks that occurs more than once."""
    parts = [check_unique(gold[t], c).select(
        F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
        F.col(c).cast("string").alias("value"), "occurrences") for t, c in UNIQUE_CHECKS]
    return reduce(DataFrame.unionByName, parts)


def accepted_value_violations(fact: DataFrame) -> DataFrame:
    """Order statuses and review scores of the fact table outside their lists."""
    parts = [check_accepted_values(fact, c, values).select(
        F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
        F.col(c).cast("string").alias("value"), "occurrences")
        for t, c, values, _ in ACCEPTED_VALUE_CHECKS]
    return reduce(DataFrame.unionByName, parts)


def _key_failures(table: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row: repeated values of ``key``, and NULLs in each of ``columns``, from one scan."""
    others = [c for c in columns if c != key]
    rows = table.groupBy(key).agg(F.count(F.lit(1)).alias("_n"),
                                  *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in others])
    missing = F.sum(F.when(F.col(key).isNull(), F.col("_n"))).alias(f"null_{key}")
    return rows.agg(F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias(f"unique_{key}"),
                    missing, *[F.sum(f"null_{c}").alias(f"null_{c}") for c in others])


def _fact_failures(fact: DataFrame, columns: list[str], late_limit: float) -> DataFrame:
    """One row with the failures of every check that looks at single rows of the fact table.

    Rows are first counted per status and score, which leaves little to look through for values
    outside their lists.
    """
    grouped = [c for _, c, _, _ in ACCEPTED_VALUE_CHECKS]
    counts = fact.groupBy(*grouped).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("total_revenue") < 0).alias("_negative"),
        F.count_if("is_late").alias("_late"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns])
    delivered = F.col("order_status") == "delivered"
    late_pct = pct_round(F.sum(F.when(delivered, F.col("_late"))), F.sum(F.when(delivered, F.col("_n"))), 2)
    outside = [F.count_distinct(F.when(~F.col(c).isin(values), F.col(c))).alias(f"outside_{c}")
               for _, c, values, _ in ACCEPTED_VALUE_CHECKS]
    return counts.agg(F.sum("_negative").alias("negative"), (late_pct > late_limit).cast("bigint").alias("late"),
                      *outside, *[F.sum(f"null_{c}").alias(f"null_{c}") for c in columns])


def quality_suite(gold: dict[str, DataFrame], late_limit: float = LATE_RATE_LIMIT) -> DataFrame:
    """The sixteen checks: check_name, severity, failures and status (pass, warn or error).

    A dimension is read once for all its checks, the fact table once for its rows and once for
    its key.
    """
    parts = []

    def add(failures: DataFrame, checks: list[tuple[str, str, str]]) -> None:
        rows = ", ".join(f"'{name}', '{severity}', coalesce(`{column}`, 0)" for name, severity, column in checks)
        parts.append(failures.selectExpr(f"stack({len(checks)}, {rows}) AS (check_name, severity, failures)"))

    for table, key in UNIQUE_CHECKS:
        columns = [c for t, c in NOT_NULL_CHECKS if t == table]
        unique = (f"unique_{table}_{key}", "error", f"unique_{key}")
        nulls = [(f"not_null_{table}_{c}", "error", f"null_{c}") for c in columns]
        if table == "fact_orders":
            add(_key_failures(gold[table], key, []), [unique])
            add(_fact_failures(gold[table], columns, late_limit), [
                *nulls, *[(f"accepted_values_{table}_{c}", severity, f"outside_{c}")
                          for _, c, _, severity in ACCEPTED_VALUE_CHECKS],
                ("test_no_negative_revenue", "error", "negative"), ("test_late_delivery_rate", "warn", "late")])
        else:
            add(_key_failures(gold[table], key, columns), [unique, *nulls])
    return reduce(DataFrame.unionByName, parts).select(
        "check_name", "severity", F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")).alias("status"))
