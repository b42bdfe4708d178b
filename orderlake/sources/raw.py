"""Raw export tables.

The exports arrive either as Parquet (one file or folder per table) or as headed CSV files.
Both are read with the fixed schemas of ``orderlake.schemas``; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.schemas import RAW_TABLE_NAMES, TABLES

# Timestamps in CSV exports: microseconds optional.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
# Stands for ``""`` while a file is parsed, apart from NULL; no text can hold this code point.
QUOTED_EMPTY = "\uffff"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table stored as Parquet at ``{root}/{name}.parquet``, read with its fixed
    schema (no footer inference; columns the export lacks read as NULL)."""
    return spark.read.schema(TABLES[name].schema).parquet(f"{root}/{name}.parquet")


def read_all_raw(spark: SparkSession, root: str,
                 names: tuple[str, ...] = RAW_TABLE_NAMES) -> dict[str, DataFrame]:
    """Every raw table under ``root`` by name."""
    return {name: read_raw(spark, root, name) for name in names}


def normalize_headers(df: DataFrame) -> DataFrame:
    """Fold every column name to lower case."""
    return df.toDF(*[c.lower() for c in df.columns])


def csv_ingest(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headed CSV export of raw table ``name`` into its fixed schema.

    Quoted fields may hold commas, doubled quotes, line breaks and any UTF-8 text. A file is
    therefore read by one task; large exports come in many part files, which are read side by
    side. An empty unquoted field is NULL and ``""`` is an empty string, which only text columns
    may hold. The header is checked against the schema by name (case-insensitively), and a
    malformed record fails the read instead of being dropped or nulled.
    """
    spec = TABLES[name]
    df = (spark.read
          .schema(spec.schema)
          .option("header", True)
          .option("enforceSchema", False)
          .option("multiLine", True)
          .option("quote", '"')
          .option("escape", '"')
          .option("encoding", "UTF-8")
          .option("mode", "FAILFAST")
          .option("nullValue", "")
          .option("emptyValue", QUOTED_EMPTY)
          .option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False)
          .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
          .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
          .csv(path))
    texts = {f.name for f in spec.schema if f.dataType == T.StringType()}
    df = df.select(*[F.when(F.col(c) != QUOTED_EMPTY, F.col(c)).when(F.col(c).isNotNull(), "").alias(c)
                     if c in texts else F.col(c) for c in df.columns])
    return normalize_headers(df)


def csv_export(df: DataFrame, path: str) -> None:
    """Write a table as a headed CSV export (upper-case header) readable by ``csv_ingest``.

    Each partition becomes one gzipped part file with its own header, so the write and any later
    read stay parallel.
    """
    (df.toDF(*[c.upper() for c in df.columns])
     .write.mode("errorifexists")
     .option("header", True)
     .option("compression", "gzip")
     .option("quote", '"')
     .option("escape", '"')
     .option("nullValue", None)
     .option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .option("encoding", "UTF-8")
     .csv(path))
