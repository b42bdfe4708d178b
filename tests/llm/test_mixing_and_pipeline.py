"""Source shares stay within a block of their targets; the pipeline's stages keep clean rows."""

from collections import Counter

import pytest

import corpus_pipeline
from orderlake.llm import mixing
from orderlake.llm.storage import stored


@pytest.mark.parametrize("stretch", [61, 1000, mixing.STRETCH])
@pytest.mark.parametrize("weights", [
    {"a": 5.0, "b": 3.0, "c": 0.1, "d": 1.0},
    {"big": 9.5, **{f"s{i}": 1.0 for i in range(19)}},
    {"big": 300.0, **{f"s{i}": 1 + i ** 0.5 / 7 for i in range(300)}}])
def test_shares_stay_within_one_block(weights, stretch):
    total, turns = sum(weights.values()), 60_000
    blocks = {s: int(w / total * turns) + 2 for s, w in weights.items()}    # none runs out before
    dealt = dict.fromkeys(weights, 0)
    for t, s in enumerate(mixing.earliest_deadline_first(blocks, weights, stretch)):
        if t == turns:
            break
        if t % 97 == 0:
            assert all(abs(dealt[x] - t * w / total) < 1 + 1e-5 for x, w in weights.items())
        assert abs(dealt[s] - t * weights[s] / total) < 1 + 1e-5
        dealt[s] += 1


@pytest.mark.parametrize("stretch", [7, 100, mixing.STRETCH])
def test_others_share_the_weight_of_a_source_that_ran_out(stretch):
    order = list(mixing.earliest_deadline_first({"a": 10, "b": 400, "c": 200}, {"a": 2.0, "b": 2.0, "c": 1.0}, stretch))
    assert Counter(order) == {"a": 10, "b": 400, "c": 200}
    for t in range(25, 611):
        assert abs(order[:t].count("b") - 10 - (t - 25) * 2 / 3) < 1 + 1e-5


def test_every_source_has_its_own_weight(spark):
    docs = spark.range(12_000).selectExpr("id AS doc_id", "concat('s', id % 300) AS source")
    out = mixing.mixed(docs, block=4, bucket=1000).orderBy("position").collect()
    assert len({r.position for r in out}) == 12_000 and {r.turn for r in out} == set(range(3000))
    for part in range(0, 12_000, 1200):
        assert set(Counter(r.source for r in out[part:part + 1200]).values()) == {4}


def test_stretches_dealt_side_by_side_make_one_order(spark):
    docs = spark.range(9_000).selectExpr("id AS doc_id", "concat('s', cast(sqrt(id) / 10 AS int)) AS source")
    whole = mixing.mixed(docs, block=4, bucket=500).collect()
    parts = mixing.mixed(docs, block=4, bucket=500, stretch=100).collect()
    for out in (whole, parts):
        assert len({r.position for r in out}) == len({r.doc_id for r in out}) == 9_000
        blocks = {(r.source, r.block): r.turn for r in out}
        assert sorted(blocks.values()) == list(range(len(blocks)))
        assert all(blocks[s, b] > blocks[s, b - 1] for s, b in blocks if b)


def test_order_follows_the_weights(spark):
    sizes = {"big": 900, "mid": 300, "small": 60, None: 20}
    rows = [(i, s, "x") for s, n in sizes.items() for i in range(n)] + [(None, "mid", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, turn string")
    out = mixing.mixed(docs, {"big": 2.0, "mid": 2.0, "small": 1.0}, block=4, bucket=100).orderBy("position").collect()
    assert len(out) == len(rows) == len({r.position for r in out})
    first = Counter(r.source for r in out if r.turn < 24)      # all four queues still have blocks
    for source, blocks in {"big": 8, "mid": 8, "small": 4, None: 4}.items():
        assert abs(first[source] / 4 - blocks) <= 1
    assert mixing.mixed(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        mixing.mixed(docs, {"big": 0.0})


def test_pipeline_stages_drop_only_what_they_should(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    extra = spark.createDataFrame([(10**6, "123 !", None, "src1", 5), (10**6 + 1, None, "en", None, None)], docs.schema)
    docs = docs.union(extra).union(docs.limit(3))
    names = [n for n, _ in corpus_pipeline.STAGES]
    assert len(names) == 5
    left, counts = docs, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        left = stored(stage(spark, left, sf001))
        assert left.columns[:5] == docs.columns
        counts.append(left.count())
    assert counts[1] == counts[0] - 2
    assert counts[1] > counts[2] > counts[3] == counts[4] == counts[5]


def test_documents_without_an_id(spark, sf001):
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").where("text IS NOT NULL").first().text
    words = [f"word{i}" for i in range(100)]
    near, other = " ".join(words + ["end"]), " ".join(words[::-1])
    rows = [(1, " ".join(words)), (None, near), (None, other), (None, other), (None, other + " end"), (None, "x " + item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.remove_near_copies(spark, docs, sf001).collect()
    assert sorted(r.text[:6] for r in left) == sorted(["word0 ", "word99", ("x " + item)[:6]])
    clean = corpus_pipeline.remove_benchmark_items(spark, docs, sf001).collect()
    assert sorted(map(str, clean)) == sorted(map(str, docs.collect()[:5]))
