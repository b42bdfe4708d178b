"""Drop lines that many documents share, such as menus, licences and footers.

Every line becomes a hash of its trimmed text in lower case. The hashes are range-partitioned and
sorted by hash, document and position, so that each task can stream over them: all places of one
line follow each other, the first occurrence in front. What is dropped is kept as one compressed
bitmap per document; the texts themselves are read only to hash them and to cut the lines out.

The places of a frequent line may fill several partitions. Only the runs at a partition's two ends
are left open there, and settled from their counts afterwards.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.hashing import SPACES
from orderlake.llm.storage import for_python, stored

#: A line's hash in two halves, its document (id and a hash that tells apart documents with the
#: same id or none), and its number in the document.
PLACE = ["high", "low", "document", "mark", "line"]
PLACES = ", ".join(f"{c} long" for c in PLACE)


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumns({"_document": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)),
                             "_mark": F.xxhash64("doc_id", "text")})


def line_places(docs: DataFrame) -> DataFrame:
    """One row (see ``PLACE``) for every line with text in it."""
    def places(batches):
        for batch in batches:
            hashes, rows, lines = [], [], []
            for row, text in enumerate(batch.column(2)):
                for number, line in enumerate(text.as_buffer().to_pybytes().split(b"\n")):
                    line = line.strip(SPACES)
                    if line:        # lower() on bytes changes A-Z only
                        hashes.append(xxhash.xxh3_128_digest(line.lower()))
                        rows.append(row)
                        lines.append(number)
            halves = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch.column(0).take(rows),
                 batch.column(1).take(rows), pa.array(lines, pa.int64())], PLACE)

    texts = for_python(_keyed(docs)).where("text IS NOT NULL").select("_document", "_mark", "text")
    return texts.mapInArrow(places, PLACES)


class SharedRuns:
    """Streams over sorted places and picks those of lines that ``least`` documents share.

    A run is all places of one line. Of the current run no more than the places in its first
    ``least`` documents are held. ``documents`` is null for a place that is settled. In a run that
    may go on in another partition it counts the run's documents here, on one of its places.
    """

    def __init__(self, least: int, keep_first: bool):
        self.least, self.keep_first = least, keep_first
        self.held = self.last = np.empty((5, 0), np.int64)
        self.documents, self.at_border = 0, True

    def _add(self, places: np.ndarray, documents: int) -> Iterator[pa.RecordBatch]:
        """Go on with the current run; once it is shared, only its first place is still held."""
        self.held = np.concatenate([self.held, places], axis=1)
        self.documents += documents
        if self.documents >= self.least:
            yield self._batch(self.held[:, 1:])
            self.held = self.held[:, :1].copy()

    def _finish(self, at_border: bool) -> Iterator[pa.RecordBatch]:
        if at_border:
            counts = np.zeros(self.held.shape[1], np.int64)
            counts[:1] = self.documents
            yield self._batch(self.held, counts)
        elif self.documents >= self.least and not self.keep_first:
            yield self._batch(self.held)
        self.held, self.documents, self.at_border = self.held[:, :0], 0, False

    @staticmethod
    def _batch(places: np.ndarray, counts: np.ndarray | None = None) -> pa.RecordBatch:
        counts = pa.nulls(places.shape[1], pa.int64()) if counts is None else pa.array(counts)
        return pa.RecordBatch.from_arrays([*map(pa.array, places), counts], [*PLACE, "documents"])

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            places = np.array([c.to_numpy() for c in batch.columns])
            before = np.concatenate([self.last if self.last.size else ~places[:, :1], places[:, :-1]], axis=1)
            self.last = places[:, -1:]
            differ = (places != before).any(axis=0)     # repeated rows count once
            places, before = places[:, differ], before[:, differ]
            new_line = (places[:2] != before[:2]).any(axis=0)
            new_document = new_line | (places[2:4] != before[2:4]).any(axis=0)
            starts = np.flatnonzero(new_line)
            first = starts[0] if len(starts) else places.shape[1]
            yield from self._add(places[:, :first], int(new_document[:first].sum()))
            if not len(starts):
                continue
            if self.held.size:
                yield from self._finish(self.at_border)
            end = starts[-1]
            if end > first:     # whole runs within this batch
                sizes = np.diff(starts)
                shared = np.add.reduceat(new_document[first:end].astype(np.int64), starts[:-1] - first) >= self.least
                chosen = np.repeat(shared, sizes)
                if self.keep_first:
                    chosen[starts[:-1] - first] = False
                if self.at_border:      # the partition's first run starts with this batch
                    yield from self._add(places[:, first:starts[1]], int(new_document[first:starts[1]].sum()))
                    yield from self._finish(True)
                    chosen[:sizes[0]] = False
                yield self._batch(places[:, first:end][:, chosen])
            yield from self._add(places[:, end:], int(new_document[end:].sum()))
        if self.held.size:
            yield from self._finish(True)


def keep_bitmaps(docs: DataFrame, least: int = 10, keep_first: bool = False) -> DataFrame:
    """(document, mark, n_dropped, keep) for every document that loses lines.

    ``keep`` is a compressed bitmap: one bit per line, 0 where the line is dropped; lines beyond
    its end are kept. A line goes if at least ``least`` documents hold it, from all of them or,
    with ``keep_first``, from all places but the first by document id and line number.
    """
    order = PLACE[:4]   # all places of a line in one document stay together
    places = line_places(docs).repartitionByRange(*order).sortWithinPartitions(*PLACE)
    runs = stored(places.mapInArrow(lambda batches: SharedRuns(least, keep_first)(batches),
                                    PLACES + ", documents long"))
    open_ = runs.where("documents IS NOT NULL")
    totals = open_.groupBy("high", "low").agg(
        F.sum("documents").alias("total"), F.min(F.struct(*PLACE[2:])).alias("first")).where(F.col("total") >= least)
    settled = open_.join(totals, ["high", "low"])
    if keep_first:
        settled = settled.where(F.struct(*PLACE[2:]) != F.col("first"))

    @F.pandas_udf("binary")
    def packed(dropped: pd.Series) -> pd.Series:
        out = []
        for lines in dropped:
            keep = np.ones(int(lines.max()) // 8 * 8 + 8, np.uint8)    # whole bytes
            keep[lines] = 0
            out.append(zlib.compress(np.packbits(keep).tobytes()))
        return pd.Series(out, dtype=object)

    dropped = runs.where("documents IS NULL").select(*PLACE[2:]).union(settled.select(*PLACE[2:]))
    return (dropped.groupBy("document", "mark").agg(F.collect_set("line").alias("lines"))
            .select("document", "mark", F.size("lines").cast("long").alias("n_dropped"), packed("lines").alias("keep")))


def without_shared_lines(docs: DataFrame, least: int = 10, keep_first: bool = False) -> DataFrame:
    """``docs`` (doc_id, text and others) with shared lines cut out of text; adds n_lines and n_dropped.

    Lines end at a line feed. They are compared without white space at their ends and with A-Z in
    lower case; blank lines always stay. A null text counts as one blank line and stays null.
    Repeated rows are one document when documents are counted, and each comes back. Rows without
    an id, or with the same one, are told apart by their texts. Earlier columns n_lines and
    n_dropped are replaced.
    """
    @F.pandas_udf("string")
    def cut(text: pd.Series, keep: pd.Series) -> pd.Series:
        out = [None] * len(text)
        for i, (t, k) in enumerate(zip(text, keep)):
            if t is not None:
                bits = np.unpackbits(np.frombuffer(zlib.decompress(k), np.uint8)).tolist()
                lines = t.split("\n")
                out[i] = "\n".join([line for line, bit in zip(lines, bits) if bit] + lines[len(bits):])
        return pd.Series(out, dtype=object)

    # stored, their size is known, and Spark need not move the texts if few documents lose lines
    bitmaps = stored(keep_bitmaps(docs, least, keep_first)).select(
        F.col("document").alias("_document"), F.col("mark").alias("_mark"),
        F.col("n_dropped").alias("_dropped"), F.col("keep").alias("_keep"))
    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    lost = F.col("_keep").isNotNull()
    text = F.when(lost, cut(F.when(lost, F.col("text")), "_keep")).otherwise(F.col("text"))
    breaks = F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"), F.lit("")))
    return _keyed(docs).join(bitmaps, ["_document", "_mark"], "left").select(
        *[text.alias(c) if c == "text" else F.col(c) for c in kept],
        F.coalesce(breaks + 1, F.lit(1)).cast("long").alias("n_lines"),
        F.coalesce("_dropped", F.lit(0)).cast("long").alias("n_dropped"))


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of every document before and after those shared by ten documents are dropped."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return without_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
