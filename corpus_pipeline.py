"""From raw documents to a training order, in five stages.

Each stage takes (spark, docs, sf_dir), works on all documents that the stage before it kept and
returns documents; only the last one adds columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm import contamination, language_id, mixing, ngram_join, secrets
from orderlake.llm.storage import stored


def document_key() -> Column:
    """The doc_id; without one, a number made from the text, above all usual ids.

    Documents without an id share a key only if their texts are the same.
    """
    return F.coalesce("doc_id", F.xxhash64("text").bitwiseAND(2**62 - 1).bitwiseOR(2**62))


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents without text in any language; a missing lang is filled in."""
    found = language_id.identify(docs, language_id.train(docs), language="_language", score="_score")
    return found.where(F.col("_language") != language_id.UNDETERMINED).withColumn(
        "lang", F.coalesce("lang", "_language")).select(*docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies: the one with the smallest id.

    Of repeated rows one stays. A document without an id stays if no other one is like it.
    """
    docs = docs.withColumn("_id", document_key())
    groups = ngram_join.similar_documents(docs.select(F.col("_id").alias("doc_id"), "text"))
    kept = stored(groups.where("doc_id = component_id").select(F.col("doc_id").alias("_id")).distinct())
    same = Window.partitionBy("_id", F.xxhash64("text")).orderBy("_id")
    return (docs.join(kept, "_id", "left_semi").withColumn("_row", F.row_number().over(same))
            .where("_row = 1").drop("_row", "_id"))


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, verbatim or edited."""
    keyed = docs.withColumn("_id", document_key())
    found = contamination.contaminated(keyed.select(F.col("_id").alias("doc_id"), "text"),
                                       spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    # stored, their size is known, and Spark need not move the texts if the ids are few
    found = stored(found.select(F.col("doc_id").alias("_id")).distinct())
    return keyed.join(found, "_id", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return secrets.without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its place in an order that evens out the sources."""
    return mixing.mixed(docs)


STAGES = [
    ("language ID", identify_languages),
    ("n-gram Jaccard join", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_items),
    ("secret scans", hide_secrets),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each stored before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
