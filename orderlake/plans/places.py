"""Spellings of one city brought together, so that figures per city are not split."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.components import components


@lru_cache(1)
def _accents() -> tuple[str, str]:
    """Letters with accents and the plain ones in the same places, then the accents themselves."""
    split = {c: unicodedata.normalize("NFD", c) for c in map(chr, range(128, 0x3000))}
    plain = {c: s[0] for c, s in split.items() if len(s) > 1 and all(map(unicodedata.combining, s[1:]))}
    marks = "".join(c for c in split if unicodedata.combining(c))
    return "".join(plain) + marks, "".join(plain.values())


def plain_form(text: Column) -> Column:
    """``text`` without accents, outer white space and repeated inner white space."""
    return F.trim(F.regexp_replace(F.translate(text, *_accents()), r"(?U)\s+", " "))


def city_spelling_groups(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Each spelling of a city in a state, with the commonest spelling of its group.

    Two spellings belong together if their plain forms are equal or differ by one character, or if
    others link them. Forms that differ by one character share a form with one character left out,
    so candidates come from a join on those; no two others are compared.
    """
    place = lambda df, side: df.distinct().select(F.col(f"{side}_state").alias("state"), F.col(f"{side}_city").alias("spelling"))
    spellings = (place(customers, "customer").unionAll(place(sellers, "seller")).where("spelling IS NOT NULL")
                 .groupBy("state", "spelling").agg(F.count(F.lit(1)).alias("rows"))
                 .withColumn("form", plain_form(F.col("spelling"))).withColumn("node", F.xxhash64("state", "form")))
    forms = spellings.select("state", "form", "node").distinct()
    size = F.char_length("form")
    without = F.transform(F.sequence(F.lit(1), F.greatest(size, F.lit(1))), lambda i: F.concat(
        F.substring("form", F.lit(1), i - 1), F.substring(F.col("form"), i + 1, size)))
    keys = forms.select("*", F.explode(F.array_distinct(F.concat(F.array("form"), without))).alias("key"))
    near = (keys.alias("x").join(keys.alias("y"), (F.col("x.state").eqNullSafe(F.col("y.state"))) & (F.col("x.key") == F.col("y.key")))
            .where("x.node < y.node").where(F.levenshtein("x.form", "y.form") == 1)
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))
    groups = components(near)
    best = Window.partitionBy("group").orderBy(F.desc("rows"), "spelling")
    return (spellings.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
            .select("state", "spelling", "rows", F.first("spelling").over(best).alias("standard_spelling")))
