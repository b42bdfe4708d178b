"""Bit-sliced search against plain inner products; the length histogram against plain sums."""

import os

import numpy as np
from pyspark.sql import functions as F

from orderlake.llm import token_lengths, vector_index


def search(spark, rows, k=10):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    cells = vector_index.whole_components(F.col("embedding")).alias("cells")
    df = df.select("vec_id", cells)
    return {tuple(r) for r in vector_index.nearest(df, df.where("vec_id % 3 = 0"), k).collect()}


def plain(rows, k=10):
    known = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for i, v, _ in rows
             if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for q in (i for i in known if i % 3 == 0):
        best = sorted((-int(known[q] @ v), i) for i, v in known.items() if i != q)[:k]
        out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    return out


def test_search_matches_plain_products(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=7).tolist(), 0) for i in range(90)]
    rows += [(200 + i, rows[5][1], 0) for i in range(15)]      # ties
    rows += [(300, None, 0), (301, [1.0, None] + [0.0] * 5, 0), (303, [float("nan")] * 7, 0), (306, [0.0] * 7, 0)]
    assert search(spark, rows + rows[:4]) == plain(rows)


def test_search_over_many_blocks_and_packs(spark, monkeypatch):
    for name, size in {"BLOCK": 20, "PACK": 5, "VISIT": 3}.items():
        monkeypatch.setattr(vector_index, name, size)
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=5).tolist(), 0) for i in range(150)]
    assert search(spark, rows, 4) == plain(rows, 4)


def test_search_with_few_or_no_rows(spark):
    assert search(spark, []) == set()
    assert search(spark, [(3, [1.0], 0)]) == set()
    assert search(spark, [(3, [], 0), (4, [], 0)]) == {(3, 1, 4, 0)}
    assert search(spark, [(3, [1.0], 0), (4, [-2.0], 0)]) == {(3, 1, 4, -2 * 1024 * 1024)}


def test_histogram_answers_every_limit(spark):
    texts = [None, "", "one", "one two three", "one two three", "x " * 5000]
    docs = spark.createDataFrame([(t, 9) for t in texts], "text string, n_tokens int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    counted = token_lengths.token_counts(docs, path)
    lengths = [r.n_tokens for r in counted.collect()]
    assert lengths[:5] == [0, 0, 1, 3, 3]
    histogram = token_lengths.length_histogram(counted)
    for r in histogram.collect():
        assert r.documents == lengths.count(r.n_tokens)
        assert r.documents_longer == sum(x > r.n_tokens for x in lengths)
        assert r.tokens_kept == sum(min(x, r.n_tokens) for x in lengths)
        assert r.tokens_packed == sum(x for x in lengths if x <= r.n_tokens)
        assert r.total_tokens == sum(lengths)
    at = {r.context_limit: (r.documents_cut, r.tokens_kept)
          for r in token_lengths.tokens_at(histogram, [2, 10**6]).collect()}
    assert at == {2: (sum(x > 2 for x in lengths), sum(min(x, 2) for x in lengths)), 10**6: (0, sum(lengths))}
    assert token_lengths.length_histogram(counted.limit(0)).count() == 0


def test_long_runs_of_one_character(spark):
    import base64

    import tiktoken
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=token_lengths.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = [f"{a}{c * n}{b}" for n in (9_999, 10_000, 10_001, 12_345) for c in (" ", "\n", "\t ", "\u3000")
             for a in ("", "x") for b in ("", "y", "?")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.n_tokens for r in token_lengths.token_counts(docs, path).collect()} == {
        i: len(plain.encode_ordinary(t)) for i, t in enumerate(texts)}
    long = spark.createDataFrame([(c * 1_000_000,) for c in " a!\n"], "text string")
    assert all(r.n_tokens > 0 for r in token_lengths.token_counts(long, path).collect())
