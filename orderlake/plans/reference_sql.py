"""Independent SQL statements of what the first-run tables and reports contain.

Each ``sql/NAME.sql`` file states one table or report as a single SELECT over the raw tables
(registered as views under their own names) and the derived tables before it. They are
written for DuckDB and serve as an executable specification: the test suite runs them over
the same Parquet files and compares the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Derived tables in dependency order; a statement may read any table listed before it.
DERIVED = (
    "silver_orders", "silver_customers", "silver_order_items", "silver_order_reviews",
    "silver_payments", "silver_products", "silver_sellers", "item_rollup", "payment_rollup",
    "review_rollup", "obt_orders", "fact_orders", "dim_customers", "dim_products",
    "dim_sellers", "dim_payments",
)


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    """One self-contained statement for ``name``: derived tables become CTEs."""
    before = DERIVED[:DERIVED.index(name)] if name in DERIVED else DERIVED
    ctes = ",\n".join(f"{d} AS (\n{sql_text(d)}\n)" for d in before)
    body = sql_text(name)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)" if ctes else body
