"""Spelling variants against a comparison of all words, on texts made up for the test."""

import random
from collections import Counter

from orderlake.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts):
    fold = {i: i + 32 for i in range(65, 91)}
    counts = Counter(w for t in texts for w in spelling.RUN.findall((t or "").translate(fold)))
    words = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    others = {w: [x for x in words if near(w, x)] for w in words}
    best = {w: min(o, key=lambda x: (-words[x], x)) for w, o in others.items() if o}
    form = {w: x for w, x in best.items() if words[x] >= 2 * words[w]}
    rows = []
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n, len(others[w]), words.get(form.get(w))))
    return sorted(rows)


def test_matches_all_pairs_of_words(spark):
    rng = random.Random(6)
    base = ["".join(rng.choice("abé") for _ in range(rng.randint(4, 7))) for _ in range(250)]
    texts = [" ".join(rng.choice(base).capitalize() for _ in range(rng.randint(0, 60))) for _ in range(200)]
    chain = [("x" * i + "yyyyyy", 3 * 2 ** i) for i in range(7)]      # each the form of the one before
    texts += [f"{w}, " * n for w, n in chain] + [None, "", "× ÷ 1234", "z" * 20_000 + " " + "z" * 20_001] + ["z" * 20_000] * 3
    texts += ["z" * 20_001] * 9
    docs = spark.createDataFrame([(t, 1, "a") for t in texts], "text string, n long, word string")
    out = spelling.spelling_variants(docs)
    assert out.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, out.collect())) == expected(texts)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_counts_are_passed_on_when_many_words_are_held(spark, monkeypatch):
    monkeypatch.setattr(spelling, "MOST_HELD", 3)
    docs = spark.createDataFrame([("a b c d e A",), ("a b f g h",), ("a",)], "text string")
    assert {r.word: r.n for r in spelling.word_counts(docs).collect()} == dict(a=4, b=2, c=1, d=1, e=1, f=1, g=1, h=1)


def test_words_end_at_all_but_latin_letters(spark):
    characters = [chr(c) for c in [*range(1, 0x250), 0x301, 0x3B1, 0x430, 0x2028, 0x3000, 0x4E2D, 0xFFFD, 0x1F600]]
    texts = [f"Ab{c}Cd{c}" for c in characters] + ["", " ", None]
    fold = {i: i + 32 for i in range(65, 91)}
    expected = Counter(w for t in texts for w in spelling.RUN.findall((t or "").translate(fold)))
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.word: r.n for r in spelling.word_counts(docs).collect()} == expected
