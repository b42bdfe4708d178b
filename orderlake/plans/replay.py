"""Bronze and silver as a history of daily loads would have left them, without running the loads.

A daily load decides about a row by what is stored when the row arrives. All that matters of the
stored rows is known beforehand: the greatest cursor that arrived on earlier days, or the first day
on which a key arrived. So every row of a table is judged in one pass, however many days there are.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.operators.incremental import CURSOR_FLOOR
from orderlake.plans.layers import build_silver
from orderlake.plans.silver import SILVER_BUILDERS
from orderlake.schemas import TABLES, TableSpec
from orderlake.session import shared_root


def _any_null(keys: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def _taken_by_cursor(rows: DataFrame, spec: TableSpec, day: str, first_day: Column) -> DataFrame:
    """Rows above all cursors of earlier days; a later row replaces those with the same key.

    On the first day nothing is stored and every row is taken. NULL keys never match, so such rows
    are not replaced.
    """
    before = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    # one row per day, so a single task may go through them in order
    stored = rows.groupBy(day).agg(F.max(spec.cursor).alias("_max")).select(
        day, F.coalesce(F.max("_max").over(before), F.lit(CURSOR_FLOOR).cast("timestamp_ntz")).alias("_stored"))
    taken = rows.join(F.broadcast(stored), day).where((F.col(day) == first_day) | (F.col(spec.cursor) > F.col("_stored")))
    alone = F.when(_any_null(spec.keys), F.xxhash64(*rows.columns))    # spreads rows without a key
    latest = F.max(day).over(Window.partitionBy(*spec.keys, alone))
    return taken.withColumn("_last", latest).where(_any_null(spec.keys) | (F.col(day) == F.col("_last")))


def _taken_by_key(rows: DataFrame, spec: TableSpec, day: str, seen: Row) -> DataFrame:
    """Rows that came on the first day of their key.

    Rows without a key are taken only while nothing is stored; once one is, no other row is ever
    new. Both follow from the rule's NOT IN.
    """
    key = spec.keys[0]
    start = F.lit(seen.first_day).cast("date")
    blocked = F.lit(seen.first_day is not None and seen.first_day == seen.first_without_key)
    alone = F.when(F.col(key).isNull(), F.xxhash64(*rows.columns))
    first = F.min(day).over(Window.partitionBy(key, alone))
    new = F.col(key).isNotNull() & (F.col(day) == F.col("_first")) & ~blocked
    return rows.withColumn("_first", first).where((F.col(day) == start) | new)


def arrivals_seen(arrivals: dict[str, DataFrame], day: str = "arrival_day") -> dict[str, Row]:
    """Per table the number of rows, the first day and the first day of a row without a key.

    They are found once, so that what gives the rows their days is not repeated for each use.
    """
    seen = {}
    for name, rows in arrivals.items():
        spec = TABLES[name]
        days = [] if spec.rule == "replace" else [
            F.min(day).alias("first_day"), F.min(F.when(_any_null(spec.keys), F.col(day))).alias("first_without_key")]
        seen[name] = rows.agg(F.count(F.lit(1)).alias("rows"), *days).first()
    return seen


def replayed_bronze(arrivals: dict[str, DataFrame], day: str = "arrival_day",
                    seen: dict[str, Row] | None = None) -> dict[str, DataFrame]:
    """The bronze tables after one daily load for each day in ``arrivals``, in date order.

    Every table has the raw columns and the date on which the row was exported. Each day's export
    holds that day's rows only, but for the category lookup, which is exported whole every time.
    """
    seen = seen or arrivals_seen(arrivals, day)
    days = [s.first_day for name, s in seen.items() if TABLES[name].rule != "replace" and s.first_day]
    first_day = F.lit(min(days, default=None)).cast("date")
    out = {}
    for name, rows in arrivals.items():
        spec = TABLES[name]
        if spec.rule == "cursor":
            rows = _taken_by_cursor(rows, spec, day, first_day)
        elif spec.rule == "new_key":
            rows = _taken_by_key(rows, spec, day, seen[name])
        out[name] = rows.select(*spec.schema.names)
    return out


def daily_replay_backfill(spark: SparkSession, arrivals: dict[str, DataFrame], day: str = "arrival_day",
                          path: str | None = None) -> DataFrame:
    """Write bronze and silver as daily loads would have left them; report each table's rows.

    Keys and cursors pass unchanged from bronze to silver, so silver takes the rows that bronze
    took and is built from the finished bronze tables, products with the lookup as it is. Tables go to ``path``, by default a new
    folder below the shared one, as ``{layer}/{name}``. Returns layer, table_name, arrived and
    stored: what the daily rules left out is the difference.
    """
    path = path or f"{shared_root(spark)}/backfill-{uuid.uuid4().hex[:12]}"

    def write(layer: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        for name, df in tables.items():
            df.write.option("compression", "zstd").parquet(f"{path}/{layer}/{name}")
        return {name: spark.read.schema(df.schema).parquet(f"{path}/{layer}/{name}") for name, df in tables.items()}

    seen = arrivals_seen(arrivals, day)
    bronze = write("bronze", replayed_bronze(arrivals, day, seen))
    silver = write("silver", build_silver(bronze))
    count = F.count(F.lit(1))
    reports = [df.agg(count.alias("stored")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), arrived(name).alias("arrived"), "stored")
        for layer, tables, arrived in (
            ("bronze", bronze, lambda name: F.lit(seen[name].rows).cast("long")),
            ("silver", silver, lambda name: bronze[SILVER_BUILDERS[name][0]].agg(count).scalar()))
        for name, df in tables.items()]
    return reduce(DataFrame.union, reports)
