"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.sources.intermediate import stored


def _mark(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
    return tuple(row)


def components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``edges`` (columns a and b, both long).

    A component is named by its smallest node. Each pass first hangs the larger neighbours of
    every node on its smallest one, then the smaller neighbours likewise, until nothing moves;
    that takes a number of passes near the logarithm of the longest path. Minima are combined
    before the shuffle, so a node with very many links is no burden to a single task. Without
    edges the result is empty.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct())
    before = _mark(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m"))
        low = low.select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"),
                                                         F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a")
        edges = stored(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .union(low.select("a", F.col("m").alias("b")))
                       .where("a != b").distinct())
        after = _mark(edges)
        if after == before:
            break
        before = after
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b")).distinct())
