"""A layered table store on plain Parquet with atomic, versioned replacement.

Layout under ``root``::

    {layer}/{table}/v{seq:06d}-{token}/part-*.parquet   one folder per write
    _commits/{token}/part-*.json                         the commit log, one file per publication

A version of a table is a list of such folders, its parts. It becomes visible only when its
commit record lands in ``_commits`` after the data write has finished, so a reader sees either
the old or the new contents of a table, never a half-written one. Appending rows adds a part
and leaves the others in place; an upsert rewrites only the parts that hold a replaced key. Once
a table has many parts, the next write joins them. Tables written ``together`` are published by
one record file, so a reader sees all of them change at once.

Each record carries the id of the run that wrote it, which lets a stopped run resume without
writing a table twice. Writing never touches the folders being read, so a table can be rebuilt
from its own previous contents. Old folders are kept; removing them is left to the operator of
the store.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators.differences import key_digests, rows_of, with_digest
from orderlake.operators.incremental import merge_upsert

COMMIT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("version", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("parts", T.ArrayType(T.StringType())),
    T.StructField("part_rows", T.ArrayType(T.LongType())),
])

MOST_PARTS = 50


class TableStore:
    """Versioned Parquet tables grouped in layers (staging, bronze, silver, gold)."""

    def __init__(self, spark: SparkSession, root: str, new: bool = False):
        """Open the store at ``root``; ``new`` marks a folder known to hold nothing yet."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._log_cache: list | None = [] if new else None
        self._adding = threading.Lock()     # different tables may be written at the same time
        self._waiting: list | None = None
        self._schemas: dict[str, T.StructType] = {}     # of parts written here, by their path

    # -- commit log -------------------------------------------------------------------
    def _log_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> list:
        """All commit records (small metadata, one row per written version)."""
        if self._log_cache is None:
            try:
                rows = (self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", True)
                        .json(self._log_path()).collect())
            except AnalysisException as e:
                if e.getCondition() != "PATH_NOT_FOUND":
                    raise
                rows = []
            self._log_cache = rows
        return self._log_cache

    def _latest(self, layer: str, name: str):
        mine = [r for r in self.commits() if r.layer == layer and r.table_name == name]
        return max(mine, key=lambda r: r.seq) if mine else None

    def table_path(self, layer: str, name: str, version: str) -> str:
        return f"{self.root}/{layer}/{name}/{version}"

    # -- reading ----------------------------------------------------------------------
    def exists(self, layer: str, name: str) -> bool:
        return self._latest(layer, name) is not None

    def read(self, layer: str, name: str) -> DataFrame:
        """The current contents of a stored table."""
        latest = self._latest(layer, name)
        if latest is None:
            raise KeyError(f"no stored table {layer}.{name}")
        return self._parts(layer, name, latest.parts)

    def _parts(self, layer: str, name: str, parts: list[str]) -> DataFrame:
        """The rows of some parts, with the columns of the oldest one.

        Spark starts a job to look them up in a file, unless this store wrote that part.
        """
        paths = [self.table_path(layer, name, p) for p in parts]
        schema = self._schemas.get(min(paths))
        return (self.spark.read if schema is None else self.spark.read.schema(schema)).parquet(*paths)

    def read_or_none(self, layer: str, name: str) -> DataFrame | None:
        return self.read(layer, name) if self.exists(layer, name) else None

    def written_by(self, layer: str, name: str, run_id: str) -> bool:
        """True when the current version of the table was written by run ``run_id``."""
        latest = self._latest(layer, name)
        return latest is not None and latest.run_id == run_id

    def ever_written_by(self, layer: str, name: str, run_id: str) -> bool:
        """True when any version of the table was written by run ``run_id``."""
        return any(r.run_id == run_id for r in self.commits()
                   if r.layer == layer and r.table_name == name)

    def run_of(self, layer: str, name: str) -> str:
        """The id of the run that wrote the current version; empty if there is none."""
        latest = self._latest(layer, name)
        return "" if latest is None else latest.run_id

    def row_count(self, layer: str, name: str) -> int:
        latest = self._latest(layer, name)
        return 0 if latest is None else latest.rows

    # -- writing ----------------------------------------------------------------------
    @contextmanager
    def together(self) -> Iterator[None]:
        """Publish the tables written in this block, each once, when it ends; if it fails, none.

        Until then only what a write returns shows the new contents.
        """
        self.commits()      # read once, before several threads need it
        self._waiting = []
        try:
            yield
            self._publish(self._waiting)
        finally:
            self._waiting = None

    def _publish(self, entries: list[tuple]) -> None:
        if not entries:
            return
        # a folder of its own, so that writers of other tables do not get in each other's way
        records = self.spark.createDataFrame(entries, COMMIT_SCHEMA).coalesce(1)
        records.write.json(f"{self._log_path()}/{uuid.uuid4().hex}")
        with self._adding:
            if self._log_cache is not None:
                self._log_cache = self._log_cache + [
                    Row(**dict(zip(COMMIT_SCHEMA.names, e))) for e in entries]

    def replace(self, df: DataFrame, layer: str, name: str, run_id: str = "manual",
                fingerprint: bool = False) -> DataFrame:
        """Write ``df`` as the new version of a table and return the stored contents.

        With ``fingerprint``, a checksum of the rows, whatever their order, is added to the run
        id, so that the same id with other rows counts as another run.
        """
        return self._write(df, layer, name, run_id, [], [], fingerprint)

    def append(self, df: DataFrame, layer: str, name: str, run_id: str = "manual") -> DataFrame:
        """Add the rows of ``df`` to a table; what is stored stays where it is."""
        latest = self._latest(layer, name)
        if latest is None:
            return self.replace(df, layer, name, run_id)
        if len(latest.parts) >= MOST_PARTS:
            return self.replace(self.read(layer, name).unionByName(df), layer, name, run_id)
        return self._write(df, layer, name, run_id, latest.parts, latest.part_rows)

    def upsert(self, df: DataFrame, layer: str, name: str, keys: Sequence[str],
               run_id: str = "manual") -> DataFrame:
        """Add the rows of ``df`` and drop stored rows with the same keys; see ``merge_upsert``.

        Only parts that hold a dropped row are written anew.
        """
        latest = self._latest(layer, name)
        if latest is None:
            return self.replace(df, layer, name, run_id)
        part = F.regexp_extract("_metadata.file_path", "/(v[0-9]+-[0-9a-f]+)/[^/]*$", 1)
        stored = with_digest(self.read(layer, name).select(*keys, part.alias("_part")), keys)
        held = rows_of(stored, key_digests(df, keys)).select("_part").distinct()
        touched = {r["_part"] for r in held.collect()}  # at most MOST_PARTS names
        if not touched:
            return self.append(df, layer, name, run_id)
        if len(latest.parts) >= MOST_PARTS:
            touched = set(latest.parts)
        merged = merge_upsert(self._parts(layer, name, sorted(touched)), df, keys)
        left = [(p, n) for p, n in zip(latest.parts, latest.part_rows) if p not in touched]
        return self._write(merged, layer, name, run_id, [p for p, _ in left], [n for _, n in left])

    def _write(self, df: DataFrame, layer: str, name: str, run_id: str, parts: list[str],
               part_rows: list[int], fingerprint: bool = False) -> DataFrame:
        """Write ``df`` as one part and publish it together with ``parts``.

        The data lands in a fresh folder; the version is published by adding a commit record
        afterwards. A failure before that leaves the previous version current.
        """
        latest = self._latest(layer, name)
        seq = 1 if latest is None else latest.seq + 1
        version = f"v{seq:06d}-{uuid.uuid4().hex[:8]}"
        counted = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        measures = [F.count(F.lit(1)).alias("rows")]
        if fingerprint:
            measures.append(F.sum(F.pmod(F.xxhash64(*df.columns), F.lit(1 << 31))).alias("sum"))
        path = self.table_path(layer, name, version)
        df.observe(counted, *measures).write.mode("errorifexists").option("compression", "zstd").parquet(path)
        self._schemas[path] = df.schema
        rows = int(counted.get["rows"])
        if fingerprint:
            run_id = f"{run_id}#{rows}-{counted.get['sum'] or 0}"
        parts, part_rows = [*parts, version], [*part_rows, rows]
        entry = (layer, name, seq, version, run_id, sum(part_rows), datetime.now(timezone.utc),
                 parts, part_rows)
        if self._waiting is None:
            self._publish([entry])
        else:
            self._waiting.append(entry)
        return self._parts(layer, name, parts)
