"""Token counts of a corpus for every context limit, from one exact histogram of lengths."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.storage import for_python

#: How the byte-pair vocabularies read here split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A long run of white space as the pattern above would cut it: all of it at the end of a text, all
#: but its last character elsewhere. The pattern's look-ahead fails on very long runs.
LONG_BLANK = re.compile("[{0}]{{10000,}}(?=[{0}]|\\Z)".format("\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"))


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add n_tokens, the encoded length of the whole column text; null counts as empty.

    Texts may hold runs of one character of any length. ``vocabulary`` is the path of a rank file (a base64 token and its rank per line). It is read
    here and sent along, so executors need no copy. Special tokens in a text are plain text.
    """
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        blank = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

        def length(text: str | None) -> int:
            n, at = 0, 0
            for run in LONG_BLANK.finditer(text or ""):
                n += len(encoding.encode_ordinary(text[at:run.start()])) + len(blank.encode_ordinary(run[0]))
                at = run.end()
            return n + len(encoding.encode_ordinary(text[at:])) if text else 0

        for text in batches:
            yield pd.Series([length(t) for t in text], dtype="int64")

    return for_python(docs).withColumn("n_tokens", count("text"))


def length_histogram(counted: DataFrame) -> DataFrame:
    """One row per encoded length that occurs, with totals for a context limit of that length.

    Columns: n_tokens (the length), documents (of exactly that length), documents_longer,
    share_within (of documents that fit whole; the quantile of this length), total_tokens (of
    the corpus), tokens_kept (when longer documents are cut at this length) and tokens_packed
    (of the documents that fit whole). The histogram has at most as many rows as the longest
    document has tokens, however many documents there are, so one task can sum it.
    """
    lengths = counted.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding,
                                                           Window.unboundedFollowing)
    tokens = F.col("n_tokens") * F.col("documents")
    sums = lengths.select(
        "n_tokens", "documents",
        F.coalesce(F.sum("documents").over(longer), F.lit(0)).alias("documents_longer"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("tokens_longer"),
        F.sum("documents").over(every).alias("all_documents"),
        F.sum(tokens).over(every).alias("total_tokens"))
    within = F.col("total_tokens") - F.col("tokens_longer")
    return sums.select(
        "n_tokens", "documents", "documents_longer",
        (1 - F.col("documents_longer") / F.col("all_documents")).alias("share_within"),
        "total_tokens", (within + F.col("n_tokens") * F.col("documents_longer")).alias("tokens_kept"),
        within.alias("tokens_packed"))


def tokens_at(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """(context_limit, documents_cut, tokens_kept) for any limits, observed lengths or not."""
    kept = F.least("n_tokens", "context_limit") * F.col("documents")
    cut = F.when(F.col("n_tokens") > F.col("context_limit"), F.col("documents")).otherwise(0)
    asked = F.explode(F.array(*[F.lit(x).cast("long") for x in limits])).alias("context_limit")
    return (histogram.select("n_tokens", "documents", asked)
            .groupBy("context_limit").agg(F.sum(cut).alias("documents_cut"),
                                          F.sum(kept).alias("tokens_kept")))


def document_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The length histogram of all documents under a multilingual byte-pair vocabulary."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("text")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return length_histogram(token_counts(docs, path))
