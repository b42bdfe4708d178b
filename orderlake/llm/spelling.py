"""Group words that differ by one letter, and name each group by its commonest spelling.

The words' prefixes form one trie and their suffixes, read backwards, another. A node's number is
a hash of the path to it, so every task numbers alike without any of them holding a trie. A pair
(prefix node, suffix node) that leaves out one letter of a word, or none, then stands for all
words that can be made from it: words that leave out a letter at the same place differ in that
letter, and a word that such a pair spells in full lacks it. Joining words on these pairs finds
all neighbours exactly. No pair has more words than an alphabet has letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.hashing import mix
from orderlake.llm.storage import for_python, stored

#: Words are runs of Latin letters, accented ones included.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: What a Latin-1 character becomes before a text is split into words: A-Z in lower case, other
#: letters as they are, anything else a space.
FOLDED = bytes(b if RUN.match(chr(b)) else ord(" ") for b in range(256)).lower()
MOST_HELD = 200_000     # distinct words counted in a task before their counts are passed on

_ODD = np.uint64(0x9E3779B97F4A7C15)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) for every word in column text; A-Z in lower case."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        rows = lambda: pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                # Latin-1 has all letters of words; any other character becomes "?", which ends a word as well
                letters = text.as_py().encode("latin-1", "replace").translate(FOLDED)
                counts.update(letters.decode("latin-1").split())
                if len(counts) > MOST_HELD:
                    yield rows()
                    counts.clear()
        yield rows()

    texts = for_python(docs).select("text").where("text IS NOT NULL")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def trie_nodes(letters: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the prefix and the suffix node at every place of every word.

    ``letters`` holds the words one after the other. A word has a place before each letter and one
    at its end: what stands before a place is its prefix, what stands after it its suffix.
    """
    powers = np.full(int(sizes.max(initial=0)) + 1, _ODD)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    at = np.arange(len(letters)) - np.repeat(starts, sizes)
    values = mix(letters.astype(np.uint64) + np.uint64(1))
    down = np.concatenate([[np.uint64(0)], np.cumsum(values * powers[at])])
    up = np.concatenate([[np.uint64(0)], np.cumsum(values * powers[np.repeat(sizes, sizes) - 1 - at])])
    places = sizes + 1
    depth = np.arange(places.sum()) - np.repeat(np.cumsum(places) - places, places)
    place = np.repeat(starts, places) + depth
    node = lambda path, depth: mix(path ^ mix(depth.astype(np.uint64) + np.uint64(1))).view(np.int64)
    return (node(down[place] - np.repeat(down[starts], places), depth),
            node(np.repeat(up[ends], places) - up[place], np.repeat(sizes, places) - depth))


def node_pairs(words: DataFrame) -> DataFrame:
    """(prefix, suffix, kind, id, n) for every place in every word (id, word, n).

    Kind 0 leaves nothing out and kind 1 a letter. Kind 2 also leaves out a letter, but the same
    word would be left as from the place before, as in both places of a double letter.
    """
    def pairs(batches):
        for batch in batches:
            words = batch.column(1).to_pylist()
            letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
            sizes = np.array([len(w) for w in words], np.int64)
            prefix, suffix = trie_nodes(letters, sizes)
            row = np.repeat(np.arange(len(words)), sizes + 1)
            letter = np.arange(len(row)) != np.repeat(np.cumsum(sizes + 1) - 1, sizes + 1)
            skip = np.flatnonzero(letter)       # places before a letter, which may be left out
            repeated = np.zeros(len(letters), np.int32)
            repeated[1:] = (letters[1:] == letters[:-1]) & (row[skip[1:]] == row[skip[:-1]])
            row = pa.array(np.concatenate([row, row[skip]]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([prefix, prefix[skip]])), pa.array(np.concatenate([suffix, suffix[skip + 1]])),
                 pa.array(np.concatenate([np.zeros(len(prefix), np.int32), 1 + repeated])),
                 batch.column(0).take(row), batch.column(2).take(row)], ["prefix", "suffix", "kind", "id", "n"])

    return words.select("id", "word", "n").mapInArrow(
        pairs, "prefix long, suffix long, kind int, id long, n long")


def neighbours(words: DataFrame) -> DataFrame:
    """(id, n_near, near_id) for every word that has a near one; ``near_id`` is the commonest.

    ``words`` has id, word and n, each word once; of equally common near words the one with the
    smallest id counts. Two words are near if one letter is inserted, deleted or replaced.
    """
    # the commonest word first, then the smallest id
    word = F.struct((-F.col("n")).alias("less"), F.col("id").alias("id"), F.col("kind").alias("kind"))
    # most pairs belong to one word only and go before lists are made
    shared = F.count(F.lit(1)).over(Window.partitionBy("prefix", "suffix"))
    groups = (node_pairs(words).withColumn("words", shared).where("words > 1").groupBy("prefix", "suffix")
              .agg(F.array_sort(F.collect_list(word)).alias("all")))

    def near(w: Column) -> Column:
        """What the pair makes near to ``w``: words short of a letter there meet each other, the
        word in full meets those that lack the letter, once each."""
        return F.filter("all", lambda x: (x["id"] != w["id"]) & (
            ((x["kind"] > 0) & (w["kind"] > 0)) | (x["kind"] + w["kind"] == 1)))

    found = groups.select(F.explode(F.transform("all", lambda w: F.struct(w["id"].alias("id"), near(w).alias("near")))).alias("w"))
    return (found.where(F.size("w.near") > 0)
            .groupBy("w.id").agg(F.sum(F.size("w.near")).alias("n_near"), F.min(F.col("w.near")[0]).alias("best"))
            .select("id", "n_near", F.col("best.id").alias("near_id")))


def roots(forms: DataFrame) -> DataFrame:
    """(id, root_id): where the links id -> form_id end, for every id that has one.

    Links must not form circles. Each pass doubles the length of the way that is covered.
    """
    ways = stored(forms.select("id", F.col("form_id").alias("root_id")))
    while True:
        further = ways.select(F.col("id").alias("root_id"), F.col("root_id").alias("next"))
        step = stored(ways.join(further, "root_id", "left").select(
            "id", F.coalesce("next", "root_id").alias("root_id"), F.col("next").isNotNull().alias("moved")))
        ways = step.select("id", "root_id")
        if step.where("moved").isEmpty():
            return ways


def spelling_variants(docs: DataFrame, letters: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """Words of column text with the commoner spelling that each may be a variant of.

    Words have at least ``letters`` letters and occur ``least`` times or more (n). Returns word, form,
    root, n, n_near and form_n. ``n_near`` counts the near words. ``form`` is the commonest of them,
    the first in code-point order if tied, provided it occurs ``ratio`` times as often as the word
    (at least twice as often), else null. ``root`` is where a chain of forms ends, the word itself if it has none. Null
    and empty texts have no words; a word of any length is handled in proportion to its length.
    """
    words = word_counts(docs).where((F.col("n") >= least) & (F.char_length("word") >= letters))
    # numbered in code-point order, so that ids settle ties as the words would
    words = stored(words.orderBy("word").select(F.monotonically_increasing_id().alias("id"), "word", "n"))
    form = words.select(F.col("id").alias("near_id"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = words.select("id", "n").join(neighbours(words), "id").join(form, "near_id")
    has_form = F.col("form_n") >= max(ratio, 2) * F.col("n")
    near = stored(near.select("id", "n_near", *[F.when(has_form, F.col(c)).alias(c) for c in ("form", "form_n")],
                              F.when(has_form, F.col("near_id")).alias("form_id")))
    ends = roots(near.where("form_id IS NOT NULL")).join(
        words.select(F.col("id").alias("root_id"), F.col("word").alias("root")), "root_id").drop("root_id")
    return words.join(near, "id", "left").join(ends, "id", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
