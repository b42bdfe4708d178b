"""Relational building blocks shared by the layers and reports.

Joins carry no broadcast hints, but for lists of hot keys, whose length is bounded: Spark
broadcasts a side only when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
(and AQE re-checks at run time), and otherwise shuffles both sides, so nothing unbounded is ever
sent to every executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.expressions import clean_key, ratio_round


def drop_null_keys(df: DataFrame, *cols: str) -> DataFrame:
    """Rows whose listed columns are all non-NULL."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def delivered_only(df: DataFrame) -> DataFrame:
    """Rows whose status is exactly ``delivered`` (case- and space-sensitive)."""
    return df.where(F.col("order_status") == F.lit("delivered"))


def normalized_lookup_join(df: DataFrame, lookup: DataFrame, key: str,
                           lookup_key: str) -> DataFrame:
    """Left join on keys compared after trimming outer spaces and lower-casing both.

    Every matching lookup row gives one output row, so a doubled lookup key doubles rows.
    """
    left = df.withColumn("_jk", clean_key(key))
    right = lookup.withColumn("_jk_r", clean_key(lookup_key))
    return left.join(right, left["_jk"] == right["_jk_r"], "left").drop("_jk", "_jk_r")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   values: Sequence[str]) -> DataFrame:
    """For each key, the ``values`` of its greatest row by ``order`` (compared in turn).

    Written as one aggregate of ``max(struct(order..., values...))`` instead of a window, so
    Spark combines partial maxima map-side: a key holding a third of all rows never has to
    sit in one task. Ties on every ``order`` column go to the greatest ``values``.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(v) for v in values]).alias("_best")
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values])


def top_k(df: DataFrame, metric: str, k: int, tie: str) -> DataFrame:
    """The ``k`` rows with the greatest ``metric`` (NULL greatest), ties by ``tie`` ascending.

    Plans as TakeOrderedAndProject: each partition keeps its own top ``k`` and only those
    reach the final merge.
    """
    return df.orderBy(F.col(metric).desc_nulls_first(), F.col(tie).asc_nulls_first()).limit(k)


def share_of_total(counts: DataFrame, value: str, places: int = 2) -> DataFrame:
    """Each group's percentage of the column total, rounded half away from zero.

    The total is a scalar subquery over the same groups, evaluated once and inlined as a
    constant; no join and no driver-side value.
    """
    total = counts.agg(F.sum(value)).scalar()
    return counts.withColumn("share_pct", ratio_round(F.col(value) * 100, total, places))


def hot_keys(df: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that hold a thousandth of all rows or more: a thousand at most."""
    rows = df.agg(F.count(F.lit(1))).scalar()
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") * 1000 >= rows).select(key))


def spread_join(df: DataFrame, lookup: DataFrame, key: str, hot: DataFrame, parts: int = 32) -> DataFrame:
    """Join on ``key`` with the rows of each hot key dealt to ``parts`` parts.

    Each part meets its own copy of the key's lookup rows, so a bestseller fills no single task.
    Other keys are joined as usual. ``hot`` comes from ``hot_keys``.
    """
    marked = F.broadcast(hot.withColumn("_hot", F.lit(True)))
    deal = F.pmod(F.xxhash64(*df.columns), F.lit(parts)).cast("int")
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    left = df.join(marked, key, "left").withColumn("_part", F.when(F.col("_hot"), deal).otherwise(0))
    right = lookup.join(marked, key, "left").withColumn("_part", F.explode(copies))
    return left.drop("_hot").join(right.drop("_hot"), [key, "_part"]).drop("_part")
