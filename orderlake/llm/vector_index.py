"""Exact top-k inner products over a bit-sliced index of quantised vectors.

Every component is a whole number. A block of vectors keeps, for each dimension, one bitmap per
binary digit. A query's scores for the whole block are sums of shifted bitmaps, worked out with
word-wide logic; the best rows are then picked from the most significant slice downward, and
rows that tie at the boundary are taken by id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.storage import for_python

BLOCK = 32_768          # vectors in a block, about
PACK = 256              # queries worked on together, about
VISIT = 64              # packs that a task compares with its block, about

_PACKED = "part int, ids binary, cells binary, dims int, bits int, base long"


def whole_components(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of every component; null unless all components are finite numbers."""
    wide = vector.cast("array<double>")
    usable = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(wide, lambda x: F.floor(x * scale)))


def _matrix(rows: pd.Series) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for i, v in enumerate(rows):
        out[i, :len(v)] = v
    return out


def bit_slices(values: np.ndarray) -> tuple[np.ndarray, int]:
    """(slices[dimension, digit, word], base) of values less their minimum, the base."""
    base = int(values.min()) if values.size else 0
    above = values - base
    bits = max(1, int(above.max()).bit_length()) if values.size else 1
    words = -(-len(values) // 64)
    out = np.zeros((values.shape[1], bits, words * 8), np.uint8)
    for b in range(bits):
        packed = np.packbits((above >> b & 1).astype(np.uint8), axis=0, bitorder="little")
        out[:, b, :len(packed)] = packed.T
    return out.view(np.uint64), base


def add_slices(slices: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Slices of sum(|q| * w) over the dimensions, w being the value or, for q < 0, its
    complement; carries are kept apart until the end."""
    dims, bits, words = slices.shape
    width = bits + int(np.abs(query).sum()).bit_length() + 1
    total, carry = np.zeros((width, words), np.uint64), np.zeros((width, words), np.uint64)
    term = np.zeros((width, words), np.uint64)
    for d in np.flatnonzero(query[:dims]):
        value = slices[d] if query[d] > 0 else ~slices[d]
        factor = abs(int(query[d]))
        for shift in range(factor.bit_length()):
            if factor >> shift & 1:
                term[:] = 0
                term[shift:shift + bits] = value
                half = total ^ carry
                kept = (total & carry) | (half & term)
                total = half ^ term
                carry[1:] = kept[:-1]
                carry[0] = 0
    over = np.zeros(words, np.uint64)
    for i in range(width):
        half = total[i] ^ carry[i]
        total[i], over = half ^ over, (total[i] & carry[i]) | (half & over)
    return total


def top_rows(total: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k largest numbers among the allowed ones, ties by position."""
    count = lambda x: int(np.bitwise_count(x).sum())
    sure, open_ = np.zeros_like(allowed), allowed.copy()
    for digit in total[::-1]:
        high = sure | (open_ & digit)
        n = count(high)
        if n > k:
            open_ &= digit
        else:
            sure, open_ = high, open_ & ~digit
        if n == k:
            open_[:] = 0
            break
    positions = lambda x: np.flatnonzero(np.unpackbits(x.view(np.uint8), bitorder="little"))
    first = positions(sure)
    return np.concatenate([first, positions(open_)[:k - len(first)]])


def _packed(vectors: DataFrame, size: int, sliced: bool) -> tuple[DataFrame, int]:
    """Rows of about ``size`` vectors each, ordered by id, as slices or as plain numbers."""
    parts = max(1, -(-vectors.count() // size))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id", kind="stable")
        values = _matrix(rows["cells"])
        cells, base = bit_slices(values) if sliced else (values, 0)
        bits = cells.shape[1] if sliced else 0
        return pd.DataFrame([(rows["part"].iloc[0], rows["vec_id"].to_numpy(np.int64).tobytes(),
                              cells.tobytes(), values.shape[1], bits, base)],
                            columns=["part", "ids", "cells", "dims", "bits", "base"])

    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part")
    return vectors.select(part, "vec_id", "cells").groupBy("part").applyInPandas(pack, _PACKED), parts


def _search(k: int):
    """Scores of packs of queries (rows without slices) in the block of vectors that precedes them."""
    def run(batches):
        block = None
        for batch in batches:
            found = []
            for row in batch.itertuples():
                if row.bits:
                    block, ids = row, np.frombuffer(row.ids, np.int64)
                    slices = np.frombuffer(row.cells, np.uint64).reshape(row.dims, row.bits, -(-len(ids) // 64))
                    every = np.zeros(slices.shape[2] * 64, np.uint8)
                    every[:len(ids)] = 1
                    continue
                if block is None or block.part != row.part:     # no vector fell into this block
                    continue
                own_ids = np.frombuffer(row.ids, np.int64)
                queries = np.frombuffer(row.cells, np.int64).reshape(len(own_ids), row.dims)
                for own, query in zip(own_ids.tolist(), queries):
                    query = query[:block.dims]
                    free = every.copy()
                    free[np.searchsorted(ids, own):np.searchsorted(ids, own, "right")] = 0
                    total = add_slices(slices, query)
                    at = top_rows(total, np.packbits(free, bitorder="little").view(np.uint64), k)
                    digits = total[:, at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)
                    score = (digits.astype(np.int64) << np.arange(len(total))[:, None]).sum(axis=0)
                    score += block.base * int(query.sum()) + ((1 << block.bits) - 1) * int(query[query < 0].sum())
                    found += zip([own] * len(at), ids[at].tolist(), score.tolist())
            yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")
    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest inner products of every query with all vectors but its own.

    Both tables have vec_id and cells (whole numbers, see ``whole_components``); rows with a null
    in either take no part, exactly repeated rows count once, and a shorter vector counts as
    filled up with zeros. Returns query_id, rank (from 1), vec_id and score, ties to the smaller
    vec_id; fewer rows where there are fewer vectors. A task holds one block of vectors while up
    to ``VISIT`` packs of queries pass by, and only k rows of each meeting go on.
    """
    usable = lambda df: df.select("vec_id", "cells").dropna().distinct()
    index, blocks = _packed(usable(vectors), BLOCK, sliced=True)
    packs, n = _packed(usable(queries), PACK, sliced=False)
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    visits = max(-(-n // VISIT), min(n, -(-cores // blocks)))       # few blocks are shared among all cores
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    meetings = for_python(index.withColumn("visit", each(visits)).unionByName(
        packs.withColumn("visit", F.col("part") % visits).withColumn("part", each(blocks))))
    found = (meetings.repartition(blocks * visits, "part", "visit")
             .sortWithinPartitions("part", "visit", F.desc("bits"))
             .mapInPandas(_search(k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, by inner product."""
    cells = whole_components(F.col("embedding")).alias("cells")
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", cells)
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
