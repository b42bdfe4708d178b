"""Which labelled documents a classifier may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out() -> Column:
    """True for the quarter of documents that no classifier learns from, by doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def sample(docs: DataFrame, labels: DataFrame, per_label: int, most_labels: int) -> DataFrame:
    """(text, label) of at most ``per_label`` documents for each of the commonest labels.

    ``labels`` has the columns doc_id and label. Held-out documents and null labels are left
    out. The choice depends on doc_id alone, and a doc_id is taken once.
    """
    known = labels.where("label IS NOT NULL AND doc_id IS NOT NULL").where(~held_out())
    common = (known.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
              .orderBy(F.desc("n"), "label").limit(most_labels))
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    # only ids whose hash is low enough to be chosen are ranked, eight times as many as needed
    place = F.xxhash64("doc_id") / float(2**64) + 0.5
    chosen = (known.groupBy("doc_id").agg(F.min("label").alias("label")).join(common, "label")
              .where(place * F.col("n") <= 8 * per_label)
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_label))
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    # per_label * most_labels rows at most, so each task may hold them
    return (texts.join(F.broadcast(chosen.select("doc_id", "label")), "doc_id")
            .dropDuplicates(["doc_id"]).select("text", "label"))
