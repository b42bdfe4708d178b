"""Compare query results with DuckDB, as multisets of rows."""

from __future__ import annotations

import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_multiset(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def duck_rows(sql: str, root: str, tables) -> list:
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()
