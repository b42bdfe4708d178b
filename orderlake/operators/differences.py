"""What one table holds and another lacks, found without moving the rows that both hold.

Rows and keys are compared by a digest of two 64-bit hashes, which is far shorter than they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGEST = ["_hash_a", "_hash_b"]
GROUPS = 1024           # groups of rows whose checksums are compared first
MARKS = 1 << 23         # bits that mark which hashes are wanted, whatever their number


def with_digest(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with a digest of ``columns``; NULL equals NULL and nothing else."""
    values = [*columns, *[F.isnull(c) for c in columns]]    # the hash itself passes over NULLs
    return df.withColumns({"_hash_a": F.xxhash64(*values), "_hash_b": F.xxhash64(F.lit("b"), *values)})


def digest_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The digests of rows that one table holds more often than the other.

    Column ``_more`` tells how many more copies ``new`` has; it is negative where ``old`` has more.
    The rows are dealt into groups, and only groups whose checksums differ are compared row by row:
    equal tables are read but not shuffled.
    """
    side = lambda df, one: with_digest(df, new.columns).select(*DIGEST, F.lit(one).cast("long").alias("_one"))
    both = side(new, 1).unionAll(side(old, -1)).withColumn("_group", F.pmod("_hash_a", F.lit(GROUPS)))
    halves = [F.col("_hash_b").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftright("_hash_b", 32)]
    sums = both.groupBy("_group").agg(F.sum("_one").alias("_rows"), *[
        F.sum(F.col("_one") * half).alias(f"_sum{i}") for i, half in enumerate(halves)])
    differing = sums.where("_rows != 0 OR _sum0 != 0 OR _sum1 != 0").select("_group")
    return (both.join(F.broadcast(differing), "_group", "left_semi")
            .groupBy(*DIGEST).agg(F.sum("_one").alias("_more")).where("_more != 0"))


def change_totals(changes: DataFrame) -> DataFrame:
    """One row with the numbers of rows added and removed, repeated rows counted."""
    total = lambda more: F.coalesce(F.sum(F.greatest(more, F.lit(0))), F.lit(0)).cast("long")
    return changes.agg(total(F.col("_more")).alias("rows_added"), total(-F.col("_more")).alias("rows_removed"))


def _word(hashed: str) -> Column:
    return F.shiftright(F.pmod(hashed, F.lit(MARKS)), 6)


def _bit(hashed: str) -> Column:
    return F.expr(f"shiftleft(1L, CAST(pmod({hashed}, 64) AS INT))")


def _marked(df: DataFrame, digests: DataFrame) -> DataFrame:
    """``df`` with a column ``_likely`` that is false only if a row's digest is not in ``digests``.

    Every task gets a bitmap of the hashes for it, a few megabytes at most.
    """
    marks = digests.groupBy(_word("_hash_a").alias("_word")).agg(F.bit_or(_bit("_hash_a")).alias("_bits"))
    likely = F.coalesce(F.col("_bits").bitwiseAND(_bit("_hash_a")) != 0, F.lit(False))
    return (df.withColumn("_word", _word("_hash_a")).join(F.broadcast(marks), "_word", "left")
            .withColumn("_likely", likely).drop("_word", "_bits"))


def rows_of(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``df``, which has digests, whose digest is in ``wanted``, with its other columns.

    ``wanted`` holds each digest once. Only rows that are likely to be in it are shuffled.
    """
    return _marked(df, wanted).where("_likely").drop("_likely").join(wanted, DIGEST)


def rows_without(df: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The rows of ``df``, which has digests, whose digest is not in ``unwanted``.

    Only rows that are likely to be in it are shuffled.
    """
    marked = _marked(df, unwanted)
    spared = marked.where("_likely").join(unwanted, DIGEST, "left_anti")
    return marked.where("NOT _likely").unionByName(spared).drop("_likely")


def key_digests(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct digests of the keys in ``df``; a key that is NULL in part matches nothing."""
    return with_digest(df.select(*keys).dropna(), keys).select(*DIGEST).distinct()
