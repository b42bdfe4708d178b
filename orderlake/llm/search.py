"""Rank documents for many queries at once, exactly, with hashed sketches that rule most out.

How much a term adds to a document's score grows with its count there, and a longer document gets
less for the same count. An index keeps two things per document: its distinct terms with their
counts, and a much coarser sketch. In the sketch every term falls into one slot of each of three
rows, and a slot keeps the greatest count that fell into it. Looking a query's terms up there gives
a score that the document cannot exceed. Documents are then scored exactly in falling order of
that bound, until it no longer reaches the lowest score in the query's list.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.hashing import WordHasher, mix
from orderlake.llm.storage import for_python, stored

#: All ASCII characters but letters and digits end a term.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
ROWS = 3                    # of a sketch
SPACE = 4                   # slots in a row for each distinct term, at least
MOST_COUNT = 255            # a slot with this count stands for any higher one, too
MOST_WORDS = 2_000_000      # words of queries that a task holds at once; more take further passes
CELLS = 1 << 17             # pairs of document and query whose bounds are worked out together
STEP = 64                   # documents scored before the lists' lowest scores are looked at again

NO_ID = np.iinfo(np.int64).max


def term_weight(documents: int, holding: int) -> int:
    """What a term counts that ``holding`` of all ``documents`` hold."""
    return floor(1000 * log((2 * documents + 2) / (2 * holding + 1)))


def impact(count: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What ``count`` occurrences are worth in a document of relative ``length`` (100: average)."""
    return 1_000_000_000 * count // (1000 * count + 20 * length)


def slots(terms: np.ndarray, width: int) -> np.ndarray:
    """The slot of each term in every row of a sketch."""
    shift = np.uint64(64 - width.bit_length() + 1)
    return np.array([(mix(terms + np.uint64(r)) >> shift).astype(np.int64) for r in range(ROWS)])


def sketch(terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    width = 1 << max(4, (SPACE * len(terms) - 1).bit_length())
    out = np.zeros((ROWS, width), np.uint8)
    for row, slot in zip(out, slots(terms, width)):
        np.maximum.at(row, slot, np.minimum(counts, MOST_COUNT).astype(np.uint8))
    return out


def build_index(docs: DataFrame) -> DataFrame:
    """(doc_id, n, terms, counts, sketch) for every document with a term; n is its length in terms."""
    def index(batches):
        hasher = WordHasher(SEPARATORS)
        for batch in batches:
            for first, words, bounds, _ in hasher.chunks(batch.column(1)):
                rows = [], [], [], [], []
                for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    if b > a:
                        terms, counts = np.unique(words[a:b], return_counts=True)
                        for column, value in zip(rows, (first + i, b - a, terms.tobytes(), counts.astype(np.uint32).tobytes(),
                                                        sketch(terms, counts).tobytes())):
                            column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows[0], pa.int64())), pa.array(rows[1], pa.int64()),
                     *(pa.array(c, pa.binary()) for c in rows[2:])], ["doc_id", "n", "terms", "counts", "sketch"])

    texts = for_python(docs).select(F.col("doc_id").cast("long"), "text").where("text IS NOT NULL")
    return texts.mapInArrow(index, "doc_id long, n long, terms binary, counts binary, sketch binary")


def _flat(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column in one array, and the bounds of each row's part."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
    return data.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Queries:
    """The terms of a set of queries, and which queries hold each of them."""

    def __init__(self, rows: list):
        terms: dict[int, set[int]] = {}
        hasher = WordHasher(SEPARATORS)
        texts = pa.array([r.text for r in rows], pa.string())
        for first, words, bounds, _ in hasher.chunks(texts):
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                terms.setdefault(rows[first + i].item_id, set()).update(words[a:b].tolist())
        self.ids = [i for i, own in terms.items() if own]
        pairs = np.array([(t, q) for q, i in enumerate(self.ids) for t in terms[i]], np.uint64).reshape(-1, 2)
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        self.terms, self.first, self.many = np.unique(pairs[:, 0], return_index=True, return_counts=True)
        self.queries = pairs[:, 1].astype(np.int64)
        self.weights = np.zeros(len(self.terms), np.int64)

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``terms`` occur in a query, by their position, and their numbers here."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        hit = np.flatnonzero(self.terms[at] == terms)
        return hit, at[hit]

    def scores(self, documents: int, document: np.ndarray, term: np.ndarray, worth: np.ndarray) -> np.ndarray:
        """score[document, query] from the worth of single terms in single documents.

        The sums are whole numbers and exact below 2**53, that is for up to 400,000 terms a query.
        """
        many = self.many[term]
        query = self.queries[_ranges(self.first[term], many)]
        cell = np.repeat(document, many) * len(self.ids) + query
        return np.bincount(cell, np.repeat(worth * self.weights[term], many),
                           documents * len(self.ids)).reshape(documents, -1)


class BestLists:
    """The k best documents of every query so far, ties to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.zeros((queries, k), np.int64)
        self.ids = np.full((queries, k), NO_ID)

    def lowest(self) -> np.ndarray:
        """The score that a document must reach to enter each list."""
        return np.maximum(self.scores[:, -1], 1)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        new = np.flatnonzero((scores >= self.lowest()).any(axis=0))
        both = np.concatenate([self.scores[new], scores[:, new].T.astype(np.int64)], axis=1)
        who = np.concatenate([self.ids[new], np.broadcast_to(ids, (len(new), len(ids)))], axis=1)
        order = np.lexsort((who, -both), axis=1)[:, :self.k]
        self.scores[new] = np.take_along_axis(both, order, 1)
        self.ids[new] = np.take_along_axis(who, order, 1)


def _bounds(queries: Queries, sketches: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """bound[document, query]: no document scores higher than this."""
    flat, ends = _flat(sketches, np.uint8)
    widths = np.diff(ends) // ROWS
    found = []
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        table = flat[_ranges(ends[rows], np.full(len(rows), width * ROWS))].reshape(len(rows), ROWS, width)
        slot = slots(queries.terms, width)
        row, term = np.nonzero(table[:, 0].take(slot[0], axis=1))
        count = table[row, 0, slot[0, term]]
        for r in range(1, ROWS):        # the count is no greater than any of its slots says
            count = np.minimum(count, table[row, r, slot[r, term]])
            row, term, count = (x[count > 0] for x in (row, term, count))
        found.append((rows[row], term, count.astype(np.int64)))
    document, term, count = map(np.concatenate, zip(*found))
    worth = np.where(count < MOST_COUNT, impact(count, lengths[document]), 1_000_000)
    return queries.scores(len(lengths), document, term, worth)


def _search(queries: Queries, k: int, documents: int, terms: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestLists(len(queries.ids), k)
        size = max(1, CELLS // len(queries.ids))
        for batch in batches:
            for part in (batch.slice(i, size) for i in range(0, batch.num_rows, size)):
                ids = part.column(0).fill_null(NO_ID).to_numpy()
                lengths = 50 + 50 * part.column(1).to_numpy() * documents // terms
                bounds = _bounds(queries, part.column(4), lengths)
                held, ends = _flat(part.column(2), np.uint64)
                counts, _ = _flat(part.column(3), np.uint32)
                while True:
                    lead = (bounds / best.lowest()).max(axis=1)
                    rows = np.argsort(-lead)[:STEP]
                    rows = rows[lead[rows] >= 1]
                    if not len(rows):
                        break
                    many = ends[rows + 1] - ends[rows]
                    place = _ranges(ends[rows], many)
                    hit, term = queries.find(held[place])
                    document = np.repeat(np.arange(len(rows)), many)[hit]
                    worth = impact(counts[place[hit]].astype(np.int64), lengths[rows[document]])
                    best.add(ids[rows], queries.scores(len(rows), document, term, worth))
                    bounds[rows] = 0
        query, rank = np.nonzero(best.scores)
        found = best.ids[query, rank]
        yield pa.RecordBatch.from_arrays(
            [pa.array(queries.ids, pa.int64()).take(pa.array(query)), pa.array(found, mask=found == NO_ID),
             pa.array(best.scores[query, rank])], ["item_id", "doc_id", "score"])
    return run


def _documents_holding(index: DataFrame, queries: Queries) -> np.ndarray:
    """How many documents hold each term of the queries."""
    def count(batches):
        total = np.zeros(len(queries.terms), np.int64)
        for batch in batches:
            if batch.num_rows:
                total += np.bincount(queries.find(_flat(batch.column(0), np.uint64)[0])[1], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["term", "n"])

    out = np.zeros(len(queries.terms), np.int64)
    for row in index.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        out[row[0]] = row[1]
    return out


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for every item (item_id, text), by term overlap.

    Terms are runs of ASCII letters, digits and all other characters beyond ASCII; only A-Z count
    alike in either case. Returns item_id, rank (from 1), doc_id and score, ties to the smaller
    doc_id, rows without an id last. Only scores above 0 are listed, so an item without terms has
    no rows. Rows with the same item_id are one item; null ids and texts take no part. Every row of
    ``docs`` is a document, repeated ones too.
    """
    index = stored(build_index(docs))
    documents, terms = index.agg(F.count(F.lit(1)), F.sum("n")).first()
    items = items.where("text IS NOT NULL AND item_id IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    words = items.agg(F.sum(F.octet_length("text") / 2)).first()[0] or 0
    passes = int(words // MOST_WORDS) + 1
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for part in range(passes if documents else 0):
        queries = Queries(items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == part).collect())
        if queries.ids:
            holding = _documents_holding(index, queries)
            queries.weights = np.array([term_weight(documents, n) for n in holding.tolist()])
            found = found.union(index.mapInArrow(_search(queries, k, documents, terms), found.schema))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fifty documents closest in wording to each benchmark item."""
    return search(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                  spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
