"""Benchmark items inside training documents, verbatim or edited.

Short word n-grams of the items are looked up in every document. Wherever one stands, the passage
around it and the item are compared word by word with the Smith-Waterman method, which puts up
with words that were changed, left out or added. Only passages that hold too few of the item's
words for the asked score are passed over. Letter case and punctuation do not count. In scripts
written without spaces, each character is a word.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.hashing import SPACES, WordHasher, windows
from orderlake.llm.storage import for_python

SEPARATORS = SPACES + string.punctuation.encode()
MOST_WORDS = 2_000_000      # benchmark words that a task holds at once; more take further passes
MATCH, MISMATCH, GAP = 2, -1, -1

#: Scripts written without spaces between words.
UNSPACED = ("Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tai_Le New_Tai_Lue Tai_Tham Tai_Viet "
            "Javanese Balinese").split()
#: White space and punctuation beyond ASCII, and the zero-width space.
WIDE_SEPARATORS = "\u200b" + "".join(c for c in map(chr, range(128, 0x10000))
                                     if unicodedata.category(c)[0] in "PZ")
_APART = "([" + "".join(rf"\p{{{s}}}" for s in UNSPACED) + "])|[" + WIDE_SEPARATORS + "]"


def word_hashes(texts: pa.Array, hasher: WordHasher) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, word hashes, word bounds) for runs of rows, as the hasher does."""
    apart = pc.replace_substring_regex(pc.utf8_lower(texts), _APART, r" \1 ")
    for first, words, bounds, _ in hasher.chunks(apart):
        yield first, words, bounds


class Grams:
    """The n-grams of one length in numbered items, sorted, with the places where they stand."""

    def __init__(self, items: dict[int, np.ndarray], size: int):
        self.size = size
        own = {i: windows(words, size) for i, words in items.items()}
        grams = np.concatenate([*own.values(), np.empty(0, np.uint64)])
        order = np.argsort(grams, kind="stable")
        self.grams = grams[order]
        self.places = np.array([(i, k) for i, g in own.items() for k in range(len(g))],
                               np.int64).reshape(-1, 2)[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.grams >> np.uint64(44)] = True

    def find(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Columns row, item and the word at which the item would start, for each n-gram found."""
        grams = windows(words, self.size)
        at = np.flatnonzero(self.maybe[grams >> np.uint64(44)])
        low = np.searchsorted(self.grams, grams[at])
        many = np.searchsorted(self.grams, grams[at], "right") - low
        row = np.searchsorted(bounds, at, "right") - 1
        many[at + self.size > bounds[row + 1]] = 0   # an n-gram does not cross documents
        place = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        item, offset = self.places[place].T
        return np.array([np.repeat(row, many), item, np.repeat(at, many) - offset])


class Items:
    """Benchmark items as word hashes, with indexes of their n-grams.

    An item with fewer words than ``size`` has one n-gram, the whole of it.
    """

    def __init__(self, ids: list[int], texts: list[str], size: int, least: float):
        self.ids, self.words = ids, []
        for _, words, bounds in word_hashes(pa.array(texts, pa.string()), WordHasher(SEPARATORS)):
            self.words += [words[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        lengths = np.array([len(w) for w in self.words], np.int64)
        # each gap costs a point, so an alignment that scores ``least`` has no more than these
        self.gaps = np.floor(2 * (1 - least) * lengths + 1e-9).astype(np.int64)
        self.needed = least * lengths - 1e-9
        self.all_words = np.concatenate([*self.words, np.empty(0, np.uint64)])
        self.ends = np.cumsum(lengths)
        shortest = np.minimum(lengths, size)
        self.indexes = [Grams({i: self.words[i] for i in np.flatnonzero(shortest == n).tolist()}, n)
                        for n in np.unique(shortest).tolist() if n]

    def held(self, items: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Which of ``items`` may score enough in a document with ``words``.

        A phrase that thousands of items begin with leads to all of them, but hardly any has
        enough of its other words there. They are looked up together.
        """
        words = np.unique(words)
        sizes = np.diff(self.ends, prepend=0)[items]
        first = np.cumsum(sizes) - sizes
        own = self.all_words[np.arange(sizes.sum()) + np.repeat(self.ends[items] - sizes - first, sizes)]
        there = words[np.minimum(np.searchsorted(words, own), len(words) - 1)] == own
        return np.add.reduceat(there.astype(np.int64), first) >= self.needed[items]

    def find(self, words: np.ndarray, bounds: np.ndarray):
        """Yield (row, item, passage) for every place where an item may stand."""
        for index in self.indexes:
            row, item, start = index.find(words, bounds)
            order = np.lexsort((start, item, row))
            row, item, start = row[order], item[order], start[order]
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (np.diff(start) > self.gaps[item[1:]])
            begins = np.flatnonzero(new)
            ends = np.append(begins[1:], len(row)) - 1
            documents, first = np.unique(row[begins], return_index=True)
            may = [self.held(item[part], words[bounds[r]:bounds[r + 1]])
                   for r, part in zip(documents, np.split(begins, first[1:]))]
            may = np.concatenate([*may, np.empty(0, bool)])
            begins, ends = begins[may], ends[may]
            for a, b in zip(begins.tolist(), ends.tolist()):
                r, i = row[a], item[a]
                first = max(bounds[r], start[a] - self.gaps[i])
                last = min(bounds[r + 1], start[b] + len(self.words[i]) + self.gaps[i])
                passage = words[first:last]
                if np.isin(self.words[i], passage).sum() >= self.needed[i]:
                    yield r, i, passage


def _hits(docs: DataFrame, items: Items, least: float) -> DataFrame:
    def search(batches):
        hasher = WordHasher(SEPARATORS)
        for batch in batches:
            found = [(first + r, i, passage)
                     for first, words, bounds in word_hashes(batch.column(1), hasher)
                     for r, i, passage in items.find(words, bounds)]
            if found:
                rows, which, passages = zip(*found)
                scores = _aligned([items.words[i] for i in which], passages)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())),
                     pa.array([items.ids[i] for i in which], pa.int64()), pa.array(scores)],
                    ["doc_id", "item_id", "score"]).filter(pa.array(scores >= least))

    return for_python(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, item_id long, score double")


def alignment_scores(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """The best local alignment score of each item with its passage, as a share of a full match.

    All pairs advance together along the diagonals of their score tables.
    """
    m, n = max(map(len, items)), max(map(len, passages))
    left, right = np.full((len(items), m), -1), np.full((len(items), n + 2 * m), -2)
    for k, (a, b) in enumerate(zip(items, passages)):
        left[k, :len(a)] = a
        right[k, m:m + len(b)] = b
    right = right[:, ::-1]
    best = np.zeros(len(items), np.int32)
    before = last = np.zeros((len(items), m + 1), np.int32)
    for d in range(m + n - 1):      # cell i of a diagonal pairs item word i with passage word d - i
        at = right.shape[1] - 1 - m - d
        same = np.where(left == right[:, at:at + m], MATCH, MISMATCH)
        now = np.zeros_like(last)
        now[:, 1:] = np.maximum(0, np.maximum(before[:, :-1] + same,
                                              np.maximum(last[:, :-1], last[:, 1:]) + GAP))
        best = np.maximum(best, now.max(axis=1))
        before, last = last, now
    return best / (MATCH * np.array([max(len(a), 1) for a in items]))


def _aligned(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    out = np.zeros(len(items))
    sizes = np.array([len(a) + len(b) for a, b in zip(items, passages)])
    order = np.argsort(sizes)
    while len(order):   # pairs of similar length together, about two million cells at once
        step = max(1, min(len(order), 2_000_000 // max(int(sizes[order[-1]]), 1)))
        part, order = order[-step:], order[:-step]
        out[part] = alignment_scores([items[i].view(np.int64) for i in part],
                                     [passages[i].view(np.int64) for i in part])
    return out


def contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 3, least: float = 0.6) -> DataFrame:
    """(doc_id, item_id, score) for every benchmark item that a document holds.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. ``score`` is the alignment score
    as a share of that of a verbatim copy; pairs below ``least`` are left out. A copy is found if
    it kept ``size`` words in a row anywhere, of a shorter item all words. Items without a word,
    null texts and null item ids find nothing.
    """
    benchmark = benchmark.where("text IS NOT NULL AND item_id IS NOT NULL").select(
        "item_id", "text", F.ceil(F.octet_length("text") / 2).alias("words"))
    total = benchmark.agg(F.sum("words")).first()[0] or 0
    passes = max(1, -(-total // MOST_WORDS))
    found = None
    for k in range(passes):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        items = Items([r.item_id for r in rows], [r.text for r in rows], size, least)
        part = _hits(docs, items, least)
        found = part if found is None else found.union(part)
    return found.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how closely they follow it."""
    return contaminated(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                        spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
