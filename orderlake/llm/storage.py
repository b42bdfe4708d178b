"""How texts are stored between steps and handed to functions in Python."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlake.sources.intermediate import stored

__all__ = ["for_python", "stored"]


def for_python(texts: DataFrame) -> DataFrame:
    """``texts`` unchanged, for functions that read whole texts in Python.

    Makes the session hand over at most 2 MB at once, so that neither long documents nor many
    of them fill an executor's memory.
    """
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "2m")
    return texts
