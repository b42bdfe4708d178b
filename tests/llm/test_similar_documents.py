"""The n-gram join against a comparison of all pairs."""

import random

from orderlake.llm.ngram_join import similar_documents

SCHEMA = "doc_id long, text string, node long, component string"


def shingles(text):
    fold = {i: i + 32 for i in range(65, 91)}
    words = (text or "").translate(fold).replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set())


def expected(rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    low = {}
    for (d, _), g in zip(rows, group):
        low[g] = min(x for x in (low.get(g), d) if x is not None) if (low.get(g), d) != (None, None) else None
    return sorted(((d, len(s), low[g]) for (d, _), s, g in zip(rows, sets, group)), key=str)


def found(spark, rows):
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], SCHEMA)
    return sorted(map(tuple, similar_documents(docs).collect()), key=str)


def made_up_rows():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6)))
    base = [word() for _ in range(120)]
    rows = [(0, " ".join(base)), (1, " ".join(base).upper()), (2, None), (3, ""), (4, " \n\t "),
            (5, "one two"), (6, "ONE  two"), (7, "one two three"), (None, "one two"), (None, None)]
    for i in range(60):     # near copies with a few changed words each
        words = list(base)
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = word()
        rows.append((100 + i, " ".join(words)))
    rows += [(200 + i, " ".join(word() for _ in range(rng.randint(1, 90)))) for i in range(40)]
    rows += [(300 + i, " ".join([word() for _ in range(20)] + base[:60])) for i in range(10)]
    rows += [(400, " ".join(base * 300)), (401, " ".join(base * 299))]     # very long
    return rows + [rows[0], rows[12], rows[80]]     # repeated rows


def test_matches_all_pairs(spark):
    rows = made_up_rows()
    assert found(spark, rows) == expected(rows)


def test_pages_of_one_template(spark):
    rng = random.Random(8)
    rows = []
    for i in range(150):    # made-up pages with words of their own before, within and after the template
        words = [f"t{k}" for k in range(rng.randint(70, 90))]
        for k in range(rng.randint(0, 12)):
            words.insert(rng.choice([0, 40, len(words)]), f"own{i}x{k}")
        rows.append((i, " ".join(words)))
    result = found(spark, rows)
    assert result == expected(rows)
    assert 2 < len({c for _, _, c in result}) < 150


def test_empty_table(spark):
    assert found(spark, []) == []
