"""Text quality from compression: does a text resemble good or bad writing?

Two zstandard dictionaries are built, one from texts labelled good and one from texts labelled
bad. A text that compresses better with the good dictionary than with the bad one is likely
good. The size difference, relative to the sizes, is turned into a chance by logistic
regression on labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.labelled import held_out, sample
from orderlake.llm.storage import for_python

PIECE = 1024            # bytes compressed at once, so that the dictionary counts all along a text
SNIPPET = 256           # bytes of one labelled text that stand together in a dictionary
DICTIONARY = 1_000_000  # bytes
LEVEL = 3
GOOD = 0.7


def pieces(text: str, size: int = PIECE) -> list[bytes]:
    data = text.encode("utf-8", "replace")
    return [data[i:i + size] for i in range(0, len(data), size)]


class CompressionModel:
    """Two dictionaries and the logistic curve over the difference they make."""

    def __init__(self, texts: list[str], good: list[bool]):
        good = np.array(good, bool)
        learn = np.arange(len(texts)) % 2 == 0
        self.dictionaries = [self._dictionary([texts[i] for i in np.flatnonzero(learn & (good == g))])
                             for g in (True, False)]
        self._open()
        self.center, self.scale, self.curve = np.zeros(3), np.ones(3), np.zeros(4)
        rows = np.flatnonzero(~learn)
        if len(set(good[rows].tolist())) < 2:
            self.curve[0] = 8.0 * (good.mean() - 0.5) if len(good) else 0.0
            return
        x = np.array([self.difference(texts[i]) for i in rows])
        self.center, self.scale = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-9)
        x = np.hstack([np.ones((len(x), 1)), (x - self.center) / self.scale])
        for _ in range(30):  # Newton steps of logistic regression with a small ridge
            p = 1 / (1 + np.exp(-x @ self.curve))
            slope = x.T @ (good[rows] - p) - 0.1 * self.curve
            bend = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
            self.curve += np.linalg.solve(bend, slope)

    @staticmethod
    def _dictionary(texts: list[str]) -> bytes:
        """Snippets drawn at random from all the texts, as plain dictionary content."""
        every = [p for t in texts for p in pieces(t, SNIPPET)]
        np.random.default_rng(7).shuffle(every)
        return b"\n".join(every[:DICTIONARY // SNIPPET])

    def _open(self) -> None:
        self.packers = []
        for content in self.dictionaries:
            shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            if content:
                shared.precompute_compress(level=LEVEL)
            self.packers.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=shared if content else None, write_content_size=False))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "packers"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._open()

    def difference(self, text: str) -> np.ndarray:
        """How much smaller the good dictionary makes the whole text than the bad one does."""
        parts = pieces(text)
        good, bad = (sum(len(p.compress(x)) for x in parts) for p in self.packers)
        size = max(sum(map(len, parts)), 1)
        d = (bad - good) / max(bad + good, 1)
        return np.array([d, d * np.log(size), min(good, bad) / size])

    def score(self, text: str | None) -> float:
        x = (self.difference(text or "") - self.center) / self.scale
        return float(1 / (1 + np.exp(-(self.curve[0] + x @ self.curve[1:]))))


def train(docs: DataFrame, labels: DataFrame, per_label: int = 3000) -> CompressionModel:
    """Fit on at most ``per_label`` documents of either label (doc_id, quality), none held out."""
    marks = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").alias("label"))
    rows = sample(docs, marks, per_label, 2).orderBy(F.xxhash64("text")).collect()
    return CompressionModel([r.text for r in rows], [r.label == 1 for r in rows])


def rate(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """Add score, the chance that the whole column text is good writing; null counts as empty."""

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in text], dtype="float64")

    return for_python(docs).withColumn("score", score("text"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score of every document; 1 is predicted from a score of 0.7 on."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return rate(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        F.when(F.col("score") >= GOOD, 1).otherwise(0).alias("predicted"))
