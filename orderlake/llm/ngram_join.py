"""Similarity join of documents on their word n-gram sets, by vertical partitioning.

All n-grams stand in one global order, rare ones first. Two sets that are similar enough share
an n-gram near the start of that order, so only those starts are compared to find candidates.
The order is then cut into fragments: each document becomes one segment per fragment, the
overlap of two documents is counted in every fragment on its own, and the partial counts are
summed per pair. A long document is thus never compared as a whole in one row.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.hashing import WordHasher, shingle_sets
from orderlake.llm.storage import for_python, stored
from orderlake.operators.components import components

SLOT_BITS = 21          # n-gram counts are kept in 2**21 slots, whatever the corpus size
BLOCK_BITS = 16
FRAGMENTS = 4           # equal ranges of the global n-gram order
PARITY = ("p0", "p1", "p2", "p3")

_SIGNATURE = T.StructType(
    [T.StructField("doc_id", T.LongType()), T.StructField("node", T.LongType()),
     T.StructField("n", T.LongType()), T.StructField("shared", T.LongType())]
    + [T.StructField(p, T.LongType()) for p in PARITY]
    + [T.StructField("start", T.ArrayType(T.LongType()))])


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _node(grams: np.ndarray) -> int:
    return _signed(xxhash.xxh3_64_intdigest(grams.tobytes()))


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def slot_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How often the n-grams of each slot occur over all documents, as a level of 0 to 255.

    Levels are four per doubling. The table's size is fixed, so it may be sent to every task.
    """
    def count(batches):
        total = np.zeros(1 << SLOT_BITS, np.int64)
        hasher = WordHasher()
        for batch in batches:
            for _, words, bounds, _ in hasher.chunks(batch.column(0)):
                for grams in shingle_sets(words, bounds, size):
                    np.add.at(total, _slot(grams), 1)
        wide = np.uint16 if total.max() < 1 << 16 else np.uint64
        for block, part in enumerate(total.reshape(-1, 1 << BLOCK_BITS)):
            if part.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.array([part.astype(wide).tobytes()])],
                    ["block", "counts"])

    def add(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                part = np.frombuffer(part, np.uint16 if len(part) == 2 << BLOCK_BITS else np.uint64)
                totals[block] = totals.get(block, 0) + part.astype(np.int64)
        for block, total in totals.items():
            level = np.minimum(255, 4 * np.log2(total + 1)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([level.tobytes()])], ["block", "counts"])

    parts = docs.select("text").mapInArrow(count, "block long, counts binary")
    levels = np.zeros((1 << (SLOT_BITS - BLOCK_BITS), 1 << BLOCK_BITS), np.uint8)
    for row in parts.repartition(8, "block").mapInArrow(add, "block long, counts binary").collect():
        levels[row.block] = np.frombuffer(row.counts, np.uint8)
    return levels.ravel()


def fragment_of_slot(levels: np.ndarray) -> np.ndarray:
    """The fragment each slot belongs to: equal parts of all n-grams in the global order."""
    order = np.argsort(levels, kind="stable")
    weight = np.cumsum(2.0 ** (levels[order] / 4) - 1)
    out = np.zeros(len(levels), np.int32)
    out[order] = np.minimum(FRAGMENTS - 1, weight * FRAGMENTS / max(weight[-1], 1))
    return out


def signatures(docs: DataFrame, levels: Broadcast, size: int, percent: int) -> DataFrame:
    """One row per document: its set's identity, size and the rare start of its n-grams.

    ``node`` names the set, so copies of one text share it; it is null for an empty set. Only the
    first of the copies that a task meets lists its start.
    ``shared`` tells how common the document's n-grams are on average. The 256 parity bits say,
    for each residue, whether the set holds an odd number of n-grams; two sets differ in at
    least as many n-grams as parity bits.
    """
    def sign(batches):
        hasher, met = WordHasher(), set()
        for batch in batches:
            for row, words, bounds, _ in hasher.chunks(batch.column(1)):
                out = []
                for grams in shingle_sets(words, bounds, size):
                    n = len(grams)
                    if not n:
                        out.append((None, 0, 0, 0, 0, 0, 0, []))
                        continue
                    level = levels.value[_slot(grams)]
                    rank = (level.astype(np.uint64) << np.uint64(56)) | (grams >> np.uint64(8))
                    take = n - -(-percent * n // 100) + 1
                    first = np.argpartition(rank, take - 1)[:take] if take < n else np.arange(n)
                    first = first[np.argsort(rank[first])]
                    odd = np.bincount((grams & np.uint64(255)).astype(np.int64), minlength=256) & 1
                    bits = np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()
                    node = _node(grams)
                    start = [] if node in met else grams[first].view(np.int64)
                    met.add(node)
                    out.append((node, n, int(1000 * level.mean()), *bits, start))
                columns = list(zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(out))]
                    + [pa.array(c, pa.int64()) for c in columns[:-1]]
                    + [pa.array(columns[-1], pa.list_(pa.int64()))], _SIGNATURE.names)

    return docs.mapInArrow(sign, _SIGNATURE)


def segments(docs: DataFrame, nodes: DataFrame, levels: Broadcast, size: int) -> DataFrame:
    """(node, fragment, grams) of the sets named in ``nodes``, made anew from the texts.

    ``nodes`` names one document for each set. A bitmap of fixed size spares other documents the
    work; the few that it lets through by chance do no harm.
    """
    bits = 25
    slot = F.coalesce(F.pmod("doc_id", F.lit(1 << bits)), F.lit(0))
    rows = (nodes.select(slot.alias("slot"))
            .groupBy(F.expr("bitmap_bucket_number(slot)").alias("bucket"))
            .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bits")).collect())
    table = np.zeros((1 << bits) // 8 + 8192, np.uint8)
    for r in rows:  # bucket k holds the positions from 32768 * (k - 1) + 1 on; bucket 0 holds 0
        table[r.bucket * 4096:(r.bucket + 1) * 4096] = np.frombuffer(bytes(r.bits), np.uint8)
    spark = docs.sparkSession
    wanted = spark.sparkContext.broadcast(table)
    fragments = spark.sparkContext.broadcast(fragment_of_slot(levels.value))

    def cut(batches):
        hasher, met = WordHasher(), set()
        for batch in batches:
            keep = batch.column(2).to_numpy(zero_copy_only=False)
            at = np.where(keep > 0, keep + 32767, 0)
            hit = wanted.value[at >> 3] >> (at & 7).astype(np.uint8) & 1
            for _, words, bounds, _ in hasher.chunks(batch.column(1).filter(pa.array(hit > 0))):
                out = []
                for grams in shingle_sets(words, bounds, size):
                    node = _node(grams)
                    if len(grams) and node not in met:
                        met.add(node)
                        part = fragments.value[_slot(grams)]
                        out += [(node, f, grams[part == f].view(np.int64))
                                for f in np.unique(part).tolist()]
                if out:
                    node, part, grams = zip(*out)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(node, pa.int64()), pa.array(part, pa.int32()),
                         pa.array(grams, pa.list_(pa.int64()))], ["node", "fragment", "grams"])

    cuts = stored(docs.withColumn("slot", slot).mapInArrow(
        cut, "node long, fragment int, grams array<long>"))
    key = F.struct("node", "fragment")
    rows, different = cuts.agg(F.count(key), F.count_distinct(key)).first()
    return cuts if rows == different else stored(cuts.dropDuplicates(["node", "fragment"]))


def _may_link(a: str, b: str, percent: int) -> Column:
    """False only for pairs whose sizes or parity bits rule a link out."""
    na, nb = F.col(f"{a}.n"), F.col(f"{b}.n")
    differ = reduce(lambda x, y: x + y, [
        F.bit_count(F.col(f"{a}.{p}").bitwiseXOR(F.col(f"{b}.{p}"))) for p in PARITY])
    fits = F.least(na, nb) * 100 >= F.greatest(na, nb) * percent
    # d differing n-grams leave an overlap of (na + nb - d) / 2 and a union of (na + nb + d) / 2
    return fits & ((na + nb - differ) * 100 >= (na + nb + differ) * percent)


def _starts_allow(a: str, b: str, percent: int) -> Column:
    """The first n-gram that two sets share leaves at most what follows it in both as overlap."""
    na, nb = F.col(f"{a}.n"), F.col(f"{b}.n")
    most = F.least(na - F.col(f"{a}.pos"), nb - F.col(f"{b}.pos"))
    return most * 100 >= (na + nb - most) * percent


def _leads(percent: int) -> Column:
    """Whether a set linked to one at least as large can first share the n-gram at this place.

    The overlap is then at least 2 * percent / (100 + percent) of the smaller set, so what comes
    before the first shared n-gram is at most the rest of it.
    """
    return F.col("pos") * (100 + percent) <= F.col("n") * (100 - percent)


def _pair(a: str, b: str) -> list[Column]:
    first = F.col(f"{a}.node") < F.col(f"{b}.node")
    pick = lambda x, y: F.when(first, F.col(x)).otherwise(F.col(y))
    return [pick(f"{a}.node", f"{b}.node").alias("a"), pick(f"{b}.node", f"{a}.node").alias("b"),
            (F.col(f"{a}.n") + F.col(f"{b}.n")).alias("both")]


def links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar enough, by overlaps counted per fragment and summed."""
    side = lambda name: sets.select(F.col("node").alias(name), "fragment",
                                    F.col("grams").alias(f"in_{name}"))
    cuts = F.explode(F.sequence(F.lit(0), F.lit(FRAGMENTS - 1))).alias("fragment")
    parts = (pairs.select("*", cuts).join(side("a"), ["a", "fragment"])
             .join(side("b"), ["b", "fragment"]))
    overlap = (parts.select("a", "b", "both", F.size(F.array_intersect("in_a", "in_b")).alias("o"))
               .groupBy("a", "b", "both").agg(F.sum("o").alias("o")))
    return overlap.where(F.col("o") * 100 >= (F.col("both") - F.col("o")) * percent).select("a", "b")


def similar_documents(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """Group documents whose n-gram sets are linked, directly or through others.

    ``docs`` has the columns doc_id and text; others are ignored. Words are runs of anything but
    ASCII white space, A-Z in lower case. Two sets link when 100 * intersection >= percent *
    union. Returns per row of ``docs``: doc_id, n_shingles (the set's size) and component_id,
    the smallest doc_id that links reach. A text with fewer than ``size`` words is one n-gram;
    a null or blank text has an empty set, links with nothing and is its own component.
    Repeated rows come back as often as they stand in ``docs``. A null doc_id is returned as
    null, with the smallest doc_id of its component, if any.

    Large groups of near copies are not compared pair by pair. Each document is first compared
    with the most typical one it shares a rare n-gram with; afterwards only pairs whose two
    documents are not yet connected are candidates. No pair that could connect more is left out.
    Of two linked sets the smaller one shares an n-gram at its very start. Pages of one template
    that differ too much to link start with n-grams of their own, so they are not compared.
    """
    docs = for_python(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    levels = docs.sparkSession.sparkContext.broadcast(slot_counts(docs, size))
    signed = stored(signatures(docs, levels, size, percent))
    starts = signed.select("node", "n", F.posexplode("start").alias("pos", "gram"))
    common = (starts.groupBy("gram").agg(F.min("node").alias("lo"), F.max("node").alias("hi"),
                                         F.bool_or(_leads(percent)).alias("led"))
              .where("lo < hi AND led").select("gram"))
    known = (signed.where("node IS NOT NULL").groupBy("node", "n", "shared", *PARITY)
             .agg(F.min("doc_id").alias("doc_id")))
    posts = (starts.join(common, "gram").groupBy("gram", "node").agg(F.min("pos").alias("pos"))
             .join(known, "node").withColumn("leads", _leads(percent)))
    # sets that lead look for any partner, the others only for smaller ones that lead
    partners = posts.withColumn("to_lead", F.explode(F.when(F.col("leads"), F.array(F.lit(True), F.lit(False)))
                                                     .otherwise(F.array(F.lit(True)))))
    possible = (F.col("x.gram") == F.col("y.gram")) & (F.col("x.leads") == F.col("y.to_lead"))
    possible &= (F.col("x.node") != F.col("y.node")) & (F.col("x.leads") | (F.col("y.n") <= F.col("x.n")))
    possible &= _starts_allow("x", "y", percent) & _may_link("x", "y", percent)
    posts = stored(posts.alias("x").join(partners.alias("y"), possible, "left_semi"))
    nodes = posts.select("node", "doc_id").distinct()
    sets = segments(docs, nodes, levels, size)

    hub = posts.groupBy("gram").agg(F.max(F.struct("shared", "node", "n", *PARITY)).alias("h"))
    near = (posts.alias("x").join(hub, "gram")
            .where(F.col("x.node") != F.col("h.node")).where(_may_link("x", "h", percent))
            .groupBy("x.node", "x.n").agg(F.max("h").alias("h")).alias("x")
            .select(*_pair("x", "x.h")).distinct())
    found = stored(links(near, sets, percent))

    groups = components(found)
    placed = posts.join(groups, "node", "left").withColumn("component",
                                                           F.coalesce("component", "node"))
    split = (placed.groupBy("gram").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
             .where("lo < hi").select("gram"))
    placed = stored(placed.join(split, "gram"))
    rest = (placed.alias("x").join(placed.where("leads").alias("y"), "gram")
            .where("x.component != y.component AND (y.n < x.n OR y.n = x.n AND y.node < x.node)")
            .where(_starts_allow("x", "y", percent)).where(_may_link("x", "y", percent))
            .select(*_pair("x", "y")).distinct())
    groups = components(found.union(links(rest, sets, percent)))

    placed = signed.select("doc_id", "n", "node").join(groups, "node", "left").select(
        "doc_id", "n", F.coalesce("component", "node").alias("component"))
    lowest = (placed.where("component IS NOT NULL").groupBy("component")
              .agg(F.min("doc_id").alias("component_id")))
    return placed.join(lowest, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of the documents whose 4-word shingle sets overlap by 85 % or more."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
