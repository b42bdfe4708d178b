"""Ranked search against scoring every document for every item, on rows made up for the test."""

import math
import random
import re
from collections import Counter

from orderlake.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = {i: i + 32 for i in range(65, 91)}


def terms(text):
    return Counter(TERM.findall((text or "").translate(FOLD)))


def expected(docs, items, k):
    counts = [(d, terms(t)) for d, t in docs]
    counts = [(d, c) for d, c in counts if c]
    n, length = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, own in counts:
            m = 50 + 50 * own.total() * n // length
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                                * (10**9 * own[t] // (1000 * own[t] + 20 * m)) for t in terms(text) if own[t]),
                           math.inf if doc is None else doc))
        best = sorted(s for s in scores if s[0])[:k]
        out += [(item, rank, None if d == math.inf else d, -s) for rank, (s, d) in enumerate(best, 1)]
    return out


def found(spark, docs, items, k):
    docs = spark.createDataFrame([(1.5, d, t) for d, t in docs], "score double, doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    return sorted(tuple(r) for r in search.search(docs, items, k).collect())


def test_matches_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(search, "CELLS", 2000)      # several parts even in a small test
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdeéß7") for _ in range(rng.randint(1, 4))) for _ in range(900)]
    pick = lambda n: [words[min(int(rng.expovariate(0.01)), 899)] for _ in range(n)]
    docs = [(i, rng.choice(" -\n'").join(pick(rng.randint(1, 80)))) for i in range(1500)]
    docs += [(5000, " ".join(pick(60_000))), (5001, "x " * 400 + "Ä ä"), (5002, None), (5003, "... -"), (5004, ""), (None, docs[3][1])]
    docs += [(6000 + i, docs[7][1].upper()) for i in range(30)] + docs[:2]      # ties and repeated rows
    items = [(i, " ".join(pick(rng.randint(1, 40)))) for i in range(40)] + [(90, docs[7][1]), (91, "x Ä"), (92, "?"), (93, "zzzz")]
    assert found(spark, docs, items, 20) == sorted(expected(docs, items, 20))


def test_several_passes_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(search, "MOST_WORDS", 5)
    docs = [(i, t) for i, t in enumerate(["a b c", "b c d", "e", "a a a f"])]
    items = [(1, "a b"), (2, "f"), (3, "c d e"), (4, "b"), (5, "a f")]
    assert found(spark, docs, items, 3) == sorted(expected(docs, items, 3))
    assert found(spark, [], items, 3) == found(spark, docs, [], 3) == found(spark, [(1, None)], items, 3) == []
    split = found(spark, docs, [(1, "a"), (1, "b"), (None, "c"), (2, None)], 3)
    assert split == expected(docs, [(1, "a b")], 3)
