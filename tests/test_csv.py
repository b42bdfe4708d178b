"""CSV exports of all eight tables keep every text exactly."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import types as T

from orderlake.schemas import RAW_TABLE_NAMES, TABLES
from orderlake.session import shared_root
from orderlake.sources.raw import csv_export, csv_ingest

# made up to hold all that a quoted field may hold
TEXTS = ["", None, " ", '"', '""', "a\nb", "a\r\nb", "\r", ",", 'x","y', " tab\t ", "São 😀", "\\", "\\n", "NULL", "plain", "\n"]
OTHERS = {T.LongType(): 7, T.DoubleType(): 1.5, T.TimestampNTZType(): dt.datetime(2019, 1, 2, 3, 4, 5, 678901)}


@pytest.mark.parametrize("name", RAW_TABLE_NAMES)
def test_every_text_comes_back(spark, name):
    schema = TABLES[name].schema
    rows = [tuple(TEXTS[(i + j) % len(TEXTS)] if f.dataType == T.StringType() else OTHERS[f.dataType] if i % 3 else None
                  for j, f in enumerate(schema)) for i in range(len(TEXTS))]
    path = f"{shared_root(spark)}/csv-{uuid.uuid4().hex}"
    csv_export(spark.createDataFrame(rows, schema).repartition(2), path)
    back = csv_ingest(spark, path, name)
    assert back.columns == schema.names
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
