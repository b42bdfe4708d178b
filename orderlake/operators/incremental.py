"""Incremental-load operators: cursor filter, new-key filter and keyed upsert.

The stored maximum and the emptiness and NULL tests of a target are scalar subqueries, so
they are computed by the cluster in the same job and never pass through Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.differences import DIGEST, key_digests, rows_of, rows_without, with_digest
from orderlake.schemas import TableSpec

# The cursor floor used when the stored table has no non-NULL cursor value.
CURSOR_FLOOR = "1900-01-01 00:00:00"


def high_watermark_filter(src: DataFrame, target: DataFrame | None, cursor: str) -> DataFrame:
    """Rows of ``src`` whose cursor is strictly above the target's maximum.

    Tied, older and NULL cursors never qualify. Without a target every row qualifies.
    """
    if target is None:
        return src
    floor = F.lit(CURSOR_FLOOR).cast(src.schema[cursor].dataType)
    stored_max = target.agg(F.coalesce(F.max(cursor), floor)).scalar()
    return src.where(F.col(cursor) > stored_max)


def new_key_filter(src: DataFrame, target: DataFrame | None, key: str) -> DataFrame:
    """Rows of ``src`` whose ``key`` is not among the target's keys, with ``NOT IN`` rules.

    An empty (or absent) target admits every row, NULL keys included. A target holding a
    NULL key admits nothing. Otherwise rows with a NULL key are never admitted.
    """
    if target is None:
        return src
    target_rows = target.agg(F.count(F.lit(1))).scalar()
    target_nulls = target.agg(F.count_if(F.col(key).isNull())).scalar()
    hashed = with_digest(src, [key])
    new = hashed.select(*DIGEST).join(key_digests(target, [key]), DIGEST, "left_anti").distinct()
    keep = (target_rows == 0) | ((target_nulls == 0) & F.col(key).isNotNull())
    return rows_of(hashed, new).where(keep).select(*src.columns)


def merge_upsert(target: DataFrame | None, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows whose key occurs in ``delta`` are replaced by all of ``delta``'s rows.

    NULL keys never match, so a stored row with a NULL key is kept. Repeated delta rows are
    all inserted.
    """
    if target is None:
        return delta
    kept = rows_without(with_digest(target, keys), key_digests(delta, keys)).select(*target.columns)
    return kept.unionByName(delta)


def incremental_rows(spec: TableSpec, src: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The rows of ``src`` that a daily run takes for the table, by the table's rule."""
    if spec.rule == "cursor":
        return high_watermark_filter(src, stored, spec.cursor)
    if spec.rule == "new_key":
        return new_key_filter(src, stored, spec.keys[0])
    return src
