"""Order documents so that their sources appear in given proportions all the way through.

Documents are dealt in blocks. If blocks could be split at will, every source would always get its
exact share; when one runs out, the others share its weight. The time in which a block would be
dealt in this way is its window. Taking the released block with the earliest deadline at every
turn (proportionate-fair scheduling) deals each block within its window, rounded to whole turns,
and so keeps each source less than one block away from its share at any moment.

The order is cut into stretches. At each cut every source's share is rounded to whole blocks, those
with the earliest deadlines upward, so that all stretches can be dealt side by side.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

REST = "\x00rest"
ROUNDING = 1e-6
STRETCH = 1 << 16       # turns that one task deals


@dataclass
class Stretch:
    """Turns from ``start`` on, in which source s deals its blocks first[s] to last[s] - 1.

    From each of ``moments`` on, ``turns`` gives the turns so far and ``left`` the weight of the
    sources that still have blocks; a source deals its weight's worth of blocks in one unit of time.
    """
    start: int
    sources: list[str]
    weights: list[float]
    first: list[int]
    last: list[int]
    moments: list[float]
    turns: list[float]
    left: list[float]

    def turn(self, s: int, k: int) -> float:
        """When source s would have got its first k blocks if blocks could be split at will."""
        moment = k / self.weights[s]
        at = max(0, bisect_right(self.moments, moment) - 1)
        return self.turns[at] + (moment - self.moments[at]) * self.left[at]

    def deal(self) -> Iterator[int]:
        """The source that deals its next block at each turn, the earliest deadline first."""
        dealt = list(self.first)
        ends = [self.turn(s, k + 1) for s, k in enumerate(dealt)]
        later = [(floor(self.turn(s, k) + ROUNDING), s) for s, k in enumerate(dealt) if k < self.last[s]]
        heapq.heapify(later)
        due: list[tuple[int, int]] = []
        for now in range(self.start, self.start + sum(self.last) - sum(self.first)):
            while later and (later[0][0] <= now or not due):
                s = heapq.heappop(later)[1]
                heapq.heappush(due, (ceil(ends[s] - ROUNDING), s))
            s = heapq.heappop(due)[1]
            dealt[s] += 1
            if dealt[s] < self.last[s]:
                heapq.heappush(later, (floor(ends[s] + ROUNDING), s))
                ends[s] = self.turn(s, dealt[s] + 1)
            yield s


def stretches(blocks: dict[str, int], weights: dict[str, float], size: int = STRETCH) -> Iterator[Stretch]:
    """The whole order in stretches of about ``size`` turns; each names only sources that deal in it."""
    names = sorted(s for s, n in blocks.items() if n)
    total, weight = np.array([blocks[s] for s in names], np.int64), np.array([weights[s] for s in names], float)
    by_end = np.argsort(total / weight, kind="stable")
    moments = np.concatenate([[0.0], (total / weight)[by_end]])
    left = np.concatenate([np.cumsum(weight[by_end][::-1])[::-1], [0.0]])
    turns = np.concatenate([[0.0], np.cumsum(np.diff(moments) * left[:-1])])
    done, at = np.zeros_like(total), 0
    while (start := int(done.sum())) < total.sum():
        goal, to = start + size, len(moments)
        if goal >= total.sum():
            upto = total
        else:
            to = int(np.searchsorted(turns, goal, "right"))
            share = np.minimum(total, (moments[to - 1] + (goal - turns[to - 1]) / left[to - 1]) * weight)
            upto = np.maximum(done, np.floor(share + ROUNDING).astype(np.int64))
            begun = np.where(upto < share - ROUNDING, 0, np.where(upto < total, 1, 2))
            order = np.lexsort(((upto + 1) / weight, begun))
            upto[order[:max(0, goal - int(upto.sum()))]] += 1
        own = np.flatnonzero(upto > done)
        yield Stretch(start, [names[i] for i in own], *(x[own].tolist() for x in (weight, done, upto)),
                      *(x[at:to].tolist() for x in (moments, turns, left)))
        done, at = upto, to - 1


def earliest_deadline_first(blocks: dict[str, int], weights: dict[str, float],
                            size: int = STRETCH) -> Iterator[str]:
    """The source that deals its next block at each turn, until all blocks are dealt."""
    for stretch in stretches(blocks, weights, size):
        yield from (stretch.sources[s] for s in stretch.deal())


_STRETCH = ("start long, sources array<string>, weights array<double>, first array<long>, last array<long>, "
            "moments array<double>, turns array<double>, left array<double>")


def block_turns(sources: DataFrame, weights: dict[str, float] | None, size: int = STRETCH) -> DataFrame:
    """(_queue, block, turn) of every block, from the rows (_queue, rows, blocks) of all sources.

    One task cuts the order into stretches, from one row a source; each is then dealt on its own.
    """
    def cut(batches):
        rows, blocks = {}, {}
        for batch in batches:
            for s, n, own in zip(*(c.to_pylist() for c in batch.columns)):
                rows[s], blocks[s] = n, own
        target = weights
        if target is None:
            target = {s: n ** 0.5 for s, n in rows.items() if s != REST}
        target = {**target, REST: min(target.values(), default=1.0)}
        for stretch in stretches(blocks, target, size):
            yield pa.RecordBatch.from_pylist([vars(stretch)], schema)

    def deal(batches):
        for batch in batches:
            for row in batch.to_pylist():
                stretch, order = Stretch(**row), [[] for _ in row["sources"]]
                for turn, s in enumerate(stretch.deal(), stretch.start):
                    order[s].append(turn)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(stretch.sources, pa.string()), pa.array(stretch.first, pa.int64()),
                     pa.array(order, pa.list_(pa.int64()))], ["_queue", "first", "turns"])

    longs, doubles = pa.list_(pa.int64()), pa.list_(pa.float64())
    schema = pa.schema([("start", pa.int64()), ("sources", pa.list_(pa.string())), ("weights", doubles),
                        ("first", longs), ("last", longs), ("moments", doubles), ("turns", doubles),
                        ("left", doubles)])
    cuts = sources.select("_queue", "rows", "blocks").repartition(1).mapInArrow(cut, _STRETCH)
    return (cuts.repartition("start").mapInArrow(deal, "_queue string, first long, turns array<long>")
            .select("_queue", "first", F.posexplode("turns").alias("at", "turn"))
            .select("_queue", (F.col("first") + F.col("at")).alias("block"), "turn"))


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, block: int = 16,
          bucket: int = 50_000, stretch: int = STRETCH) -> DataFrame:
    """Add position, block and turn to every row of ``docs`` (doc_id, source and others).

    Read in the order of position, every source deals its blocks of ``block`` documents as its
    weight asks; positions are unique but may have gaps. ``weights`` gives the target weights of
    sources; all others, and null sources, share the smallest of these. By default the weight is
    the square root of a source's size, for every source, which lifts small ones. No row is
    dropped or repeated: when a source runs out, the others share its weight. Within a source the
    order is random but fixed. Earlier columns of the three names are replaced.

    Rows are numbered in buckets of about ``bucket`` rows, so a source of any size is spread over
    many tasks, and a task deals about ``stretch`` turns.
    """
    docs = docs.drop("position", "block", "turn")
    kept = docs.columns
    if weights is not None and any(w <= 0 for w in weights.values()):
        raise ValueError("give positive weights")

    queue = F.col("source") if weights is None else F.when(F.col("source").isin(list(weights)), F.col("source"))
    random = F.xxhash64(F.lit(7), "doc_id")
    buckets = max(1, -(-docs.count() // bucket))
    dealt = docs.select("*", F.coalesce(queue, F.lit(REST)).alias("_queue"), random.alias("_random"),
                        F.pmod(random, F.lit(buckets)).alias("_bucket"))

    sizes = dealt.groupBy("_queue", "_bucket").agg(F.count(F.lit(1)).alias("n"))
    sources = sizes.groupBy("_queue").agg(F.sum("n").alias("rows")).withColumn("blocks", F.ceil(F.col("rows") / block))
    upto = F.sum("n").over(Window.partitionBy("_queue").orderBy("_bucket"))
    # a block that two buckets share is listed with both
    held = F.sequence(F.floor(F.col("_before") / block), F.floor((F.col("_before") + F.col("n") - 1) / block))
    plan = (sizes.withColumn("_before", upto - F.col("n"))
            .select("_queue", "_bucket", "_before", F.explode(held).alias("block"))
            .join(block_turns(sources, weights, stretch), ["_queue", "block"])
            .groupBy("_queue", "_bucket", "_before")
            .agg(F.sort_array(F.collect_list(F.struct("block", "turn"))).alias("_turns")))
    within = Window.partitionBy("_queue", "_bucket").orderBy("_random", "doc_id")
    number = F.col("_before") + F.col("_row") - 1
    first = F.floor(F.col("_before") / block)
    return (dealt.withColumn("_row", F.row_number().over(within)).join(plan, ["_queue", "_bucket"])
            .withColumn("block", F.floor(number / block))
            .withColumn("turn", F.element_at("_turns.turn", (F.col("block") - first + 1).cast("int")))
            .select(*kept, (F.col("turn") * block + number % block).alias("position"), "block", "turn"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document in a training order that evens out the sources."""
    return mixed(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source"))
