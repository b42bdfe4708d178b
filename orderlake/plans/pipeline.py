"""Whole-pipeline jobs: staging, bronze, silver, gold and the checks, on a ``TableStore``.

A run has an id (for a daily run, the day). The tables of a layer are published together,
with that id and a mark of what it was made from, so a run that stopped part way can
be started again with the same id: staging is loaded anew, tables already made from the same
rows are left alone and the rest are computed from the versions the stopped run left current,
which are exactly the inputs an uninterrupted run would have used. Nothing is loaded twice, and
an export that has changed since is not taken for the old one.

A daily load writes its new rows beside the stored ones; it does not copy a table.

Layers run in order and each can also run on its own. Gold is rebuilt whole every run, and
the checks run after gold is written; they do not gate it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators.differences import change_totals, digest_changes
from orderlake.operators.incremental import incremental_rows
from orderlake.operators.quality import quality_suite
from orderlake.plans.layers import build_gold
from orderlake.plans import gold as G
from orderlake.plans.silver import SILVER_BUILDERS
from orderlake.schemas import RAW_TABLE_NAMES, TABLES, TableSpec
from orderlake.sources.raw import csv_ingest, read_raw
from orderlake.sources.store import TableStore

LAYERS = ("staging", "bronze", "silver", "gold")
WRITERS = 4             # tables of one layer that are written at the same time
SILVER_TABLES = tuple(SILVER_BUILDERS)
GOLD_TABLES = G.GOLD_TABLES

COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                             T.StructField("row_count", T.LongType())])
RUN_SCHEMA = T.StructType([T.StructField("layer", T.StringType()),
                           T.StructField("name", T.StringType()),
                           T.StructField("value", T.LongType())])


class QualityGateError(RuntimeError):
    """Raised when an error-level check failed on gold; carries the run's report."""

    def __init__(self, failed: list[str], report: DataFrame):
        super().__init__(f"error-level checks failed: {', '.join(failed)}")
        self.failed = failed
        self.report = report


def csv_sources(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """The eight raw tables as CSV exports at ``{raw_dir}/{name}`` (file or folder)."""
    return {name: csv_ingest(spark, f"{raw_dir}/{name}", name) for name in RAW_TABLE_NAMES}


def parquet_sources(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """The eight raw tables as Parquet exports at ``{raw_dir}/{name}.parquet``."""
    return {name: read_raw(spark, raw_dir, name) for name in RAW_TABLE_NAMES}


def _counts(store: TableStore, layer: str, names) -> DataFrame:
    rows = [(n, store.row_count(layer, n)) for n in names]
    return store.spark.createDataFrame(rows, COUNT_SCHEMA)


# -- layers -----------------------------------------------------------------------------
def write_each(write: Callable[[str], None], names: Iterable[str]) -> None:
    """Write tables that do not read each other side by side, so small ones fill the gaps that
    large ones leave on the cluster. The first failure is raised once all have ended."""
    with ThreadPoolExecutor(WRITERS) as pool:
        for done in [pool.submit(write, name) for name in names]:
            done.result()


def _run_from(store: TableStore, run_id: str, *inputs: tuple[str, str]) -> str:
    """The run id with a mark of the runs that made the input tables."""
    made = ",".join(store.run_of(*i) for i in inputs)
    return f"{run_id}@{hashlib.sha256(made.encode()).hexdigest()[:12]}"


def _apply(store: TableStore, layer: str, name: str, spec: TableSpec, taken: DataFrame,
           run_id: str) -> None:
    """Store the taken rows by the table's rule."""
    if spec.rule == "cursor":
        store.upsert(taken, layer, name, spec.keys, run_id)
    elif spec.rule == "new_key":
        store.append(taken, layer, name, run_id)
    else:
        store.replace(taken, layer, name, run_id)


def staging_load(store: TableStore, sources: dict[str, DataFrame], run_id: str,
                 only: tuple[str, ...] = RAW_TABLE_NAMES) -> DataFrame:
    """Replace each staging table with its export; rows loaded per table."""
    with store.together():
        write_each(lambda name: store.replace(sources[name], "staging", name, run_id, fingerprint=True), only)
    return _counts(store, "staging", only)


def bronze_load(store: TableStore, run_id: str,
                only: tuple[str, ...] = RAW_TABLE_NAMES) -> DataFrame:
    """Apply each table's incremental rule from staging to bronze; rows stored per table.

    On a first run (nothing stored) every staging table is stored unchanged.
    """
    def load(name: str) -> None:
        run = _run_from(store, run_id, ("staging", name))
        if store.written_by("bronze", name, run):
            return
        taken = incremental_rows(TABLES[name], store.read("staging", name),
                                 store.read_or_none("bronze", name))
        _apply(store, "bronze", name, TABLES[name], taken, run)

    with store.together():
        write_each(load, only)
    return _counts(store, "bronze", only)


def silver_build(store: TableStore, run_id: str,
                 only: tuple[str, ...] | None = None) -> DataFrame:
    """Apply each table's rule from bronze to silver, measured against silver's own rows.

    Key and cursor columns pass unchanged from bronze to silver, so the rule filters bronze
    rows before they are cleaned. Stored products keep the category they were given; new
    ones use the current lookup. ``only`` limits the run to some of the tables.
    """
    def build(silver_name: str) -> None:
        source, fn = SILVER_BUILDERS[silver_name]
        run = _run_from(store, run_id, ("bronze", source))
        if store.written_by("silver", silver_name, run):
            return
        taken = incremental_rows(TABLES[source], store.read("bronze", source),
                                 store.read_or_none("silver", silver_name))
        if silver_name == "silver_products":
            cleaned = fn(taken, store.read("bronze", "category_translation"))
        else:
            cleaned = fn(taken)
        _apply(store, "silver", silver_name, TABLES[source], cleaned, run)

    with store.together():
        write_each(build, SILVER_TABLES if only is None else only)
    return _counts(store, "silver", SILVER_TABLES)


def gold_rebuild(store: TableStore, run_id: str) -> DataFrame:
    """Replace all gold tables from silver at once; what reads the wide table is made from its
    stored rows."""
    silver = {name: store.read("silver", name) for name in SILVER_TABLES}
    run_id = _run_from(store, run_id, *(("silver", name) for name in SILVER_TABLES))
    if not all(store.written_by("gold", name, run_id) for name in GOLD_TABLES):
        with store.together():
            obt = store.replace(build_gold(silver)["obt_orders"], "gold", "obt_orders", run_id)
            tables = build_gold(silver, obt=obt)
            write_each(lambda name: store.replace(tables[name], "gold", name, run_id), GOLD_TABLES[1:])
    return _counts(store, "gold", GOLD_TABLES)


def run_checks(store: TableStore) -> DataFrame:
    """The sixteen checks over the stored gold tables."""
    gold = {name: store.read("gold", name) for name in GOLD_TABLES}
    return quality_suite(gold)


# -- whole runs ---------------------------------------------------------------------------
@dataclass
class RunResult:
    report: DataFrame          # layer, name, value
    checks: DataFrame          # check_name, severity, failures, status
    failed_errors: list[str]

    def raise_for_errors(self) -> None:
        if self.failed_errors:
            raise QualityGateError(self.failed_errors, self.report)


def _run_report(store: TableStore, checks: DataFrame) -> RunResult:
    check_rows = checks.collect()  # sixteen rows
    spark = store.spark
    rows = [(layer, name, store.row_count(layer, name))
            for layer, names in (("staging", RAW_TABLE_NAMES), ("bronze", RAW_TABLE_NAMES),
                                 ("silver", SILVER_TABLES), ("gold", GOLD_TABLES))
            for name in names]
    rows += [("check", r.check_name, r.failures) for r in check_rows]
    failed = [r.check_name for r in check_rows if r.status == "error"]
    return RunResult(spark.createDataFrame(rows, RUN_SCHEMA),
                     spark.createDataFrame(check_rows, checks.schema), failed)


def daily_run(store: TableStore, sources: dict[str, DataFrame] | None, run_id: str,
              layers: tuple[str, ...] = LAYERS + ("check",),
              fail_on_error: bool = True) -> RunResult | DataFrame:
    """One run of the chosen layers, in order. The first run on an empty store is a full
    refresh; later runs are incremental. With the checks, returns a ``RunResult``, or raises
    ``QualityGateError``, which carries the same report, after everything is written if an
    error-level check failed and ``fail_on_error`` holds. Otherwise returns the row counts of
    the last layer run.
    """
    last = None
    if "staging" in layers:
        last = staging_load(store, sources, run_id)
    if "bronze" in layers:
        last = bronze_load(store, run_id)
    if "silver" in layers:
        last = silver_build(store, run_id)
    if "gold" in layers:
        last = gold_rebuild(store, run_id)
    if "check" not in layers:
        return last
    result = _run_report(store, run_checks(store))
    if fail_on_error:
        result.raise_for_errors()
    return result


def full_refresh_run(store: TableStore, sources: dict[str, DataFrame], run_id: str = "full",
                     fail_on_error: bool = True) -> RunResult:
    """From raw exports to checked gold on an empty store."""
    if store.commits():
        raise ValueError("a full refresh starts from an empty store")
    return daily_run(store, sources, run_id, fail_on_error=fail_on_error)


def table_changes(store: TableStore, before: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Per stored table: rows before and after, and the size of the two-way multiset
    difference between the given earlier contents and the current ones."""
    parts = []
    for (layer, name), old in before.items():
        changes = change_totals(digest_changes(old, store.read(layer, name)))
        parts.append(changes.select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
            F.lit(old.count()).cast("bigint").alias("rows_before"),
            F.lit(store.row_count(layer, name)).cast("bigint").alias("rows_after"),
            (F.col("rows_added") + F.col("rows_removed")).alias("rows_changed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored_tables(store: TableStore) -> dict[tuple[str, str], DataFrame]:
    """Current contents of every bronze, silver and gold table."""
    names = ([("bronze", n) for n in RAW_TABLE_NAMES] + [("silver", n) for n in SILVER_TABLES]
             + [("gold", n) for n in GOLD_TABLES])
    return {key: store.read(*key) for key in names if store.exists(*key)}


def skipped_rows_audit(store: TableStore, sources: dict[str, DataFrame]) -> DataFrame:
    """Per raw table (the lookup excepted): source rows absent from stored bronze, counted
    as a multiset, and how many of them have a NULL incremental cursor."""
    parts = []
    for name, spec in TABLES.items():
        if spec.rule == "replace":
            continue
        missing = sources[name].exceptAll(store.read("bronze", name))
        null_cursor = (F.count_if(F.col(spec.cursor).isNull()) if spec.cursor
                       else F.lit(0).cast("bigint"))
        parts.append(missing.agg(F.count(F.lit(1)).alias("skipped_rows"),
                                 null_cursor.alias("null_cursor_rows"))
                     .select(F.lit(name).alias("table_name"), "skipped_rows",
                             "null_cursor_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
