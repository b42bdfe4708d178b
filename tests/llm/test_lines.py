"""Shared lines against a plain count, on rows made up for the test."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm import lines

SPACES = " \t\n\x0b\x0c\r"
FOLD = {i: i + 32 for i in range(65, 91)}


def expected(rows, least, keep_first):
    places = defaultdict(set)
    for doc, text in set(rows):
        for i, line in enumerate((text or "").split("\n")):
            key = line.strip(SPACES).translate(FOLD)
            if key:
                places[key].add((doc, text, i))
    dropped = set()
    for found in places.values():
        if len({(d, t) for d, t, _ in found}) >= least:
            dropped |= found - ({min(found, key=lambda p: (p[0], p[2]))} if keep_first else set())
    out = []
    for doc, text in rows:
        split = (text or "").split("\n")
        left = [x for i, x in enumerate(split) if (doc, text, i) not in dropped]
        out.append((doc, "\n".join(left) if text is not None else None, len(split), len(split) - len(left)))
    return sorted(out, key=str)


def made_up_rows():
    rng = random.Random(3)
    pool = [f"Line {i}" for i in range(60)] + ["", "  ", "Ärger", "ärger", "\x0b"]
    rows = [(i, "\n".join(rng.choice([str.upper, str.lower, lambda x: f" {x}\r"])(rng.choice(pool))
                          for _ in range(rng.randint(1, 12)))) for i in range(150)]
    rows += [(1000 + i, "all rights reserved\nAll rights reserved \nown %d" % i) for i in range(300)]
    return rows + [(2000, None), (2001, ""), (2002, "\n" * 5000 + "line 1"), (2003, "line 2\n" * 20_000), rows[0], rows[0]]


@pytest.mark.parametrize("keep_first", [False, True])
def test_matches_a_plain_count(spark, keep_first):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, "x", 1.0) for d, t in rows], "doc_id long, text string, keep string, n_lines double")
    out = lines.without_shared_lines(docs, 10, keep_first)
    assert out.columns == ["doc_id", "text", "keep", "n_lines", "n_dropped"]
    found = out.select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert sorted(map(tuple, found), key=str) == expected(rows, 10, keep_first)


def test_rows_without_an_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, f"same\n{i}") for i in range(10)] + [(None, None)], "doc_id int, text string")
    assert {r.text for r in lines.without_shared_lines(docs).collect()} == {None, *map(str, range(10))}
    assert lines.without_shared_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("keep_first", [False, True])
def test_runs_over_batch_and_partition_borders(keep_first):
    rng = np.random.default_rng(4)
    places = np.array(sorted({(k, k, d, 0, i) for k in range(12) for d in range(int(rng.integers(1, 14)))
                              for i in range(int(rng.integers(1, 3)))}))
    count = {k: len({p[2] for p in places if p[0] == k}) for k in range(12)}
    want = {tuple(p) for p in places.tolist() if count[p[0]] >= 5 and not (keep_first and p[2] == p[4] == 0)}
    for _ in range(60):
        # partitions may split a line's run, but not one document's part of it
        cuts = [c for c in sorted(rng.integers(1, len(places), 4)) if (places[c, :3] != places[c - 1, :3]).any()]
        rows = []
        for part in np.split(places, cuts):
            batches = np.split(part, sorted(rng.integers(0, len(part) + 1, 3)))
            found = lines.SharedRuns(5, keep_first)(
                pa.RecordBatch.from_arrays([pa.array(c) for c in b.T], lines.PLACE) for b in batches)
            rows += [tuple(r.values()) for b in found for r in b.to_pylist()]
        got = {r[:5] for r in rows if r[5] is None}
        for k in range(12):
            open_ = [r for r in rows if r[0] == k and r[5] is not None]
            if sum(r[5] for r in open_) >= 5:
                got |= {r[:5] for r in open_} - ({min(open_)[:5]} if keep_first else set())
        assert got == want
