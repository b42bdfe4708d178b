"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from orderlake.session import shared_root


def stored(df: DataFrame, label: str = "step") -> DataFrame:
    """Write ``df`` once and return what was written: its lineage ends here, and a lost
    executor costs nothing that was already computed."""
    spark = df.sparkSession
    path = f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
