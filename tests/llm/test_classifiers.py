"""Language identification and quality scores: held-out accuracy and odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from orderlake.llm import language_id, quality


def test_language_accuracy_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, sf001).join(docs, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_language_of_odd_texts(spark, sf001):
    model = language_id.train(spark.read.parquet(f"{sf001}/documents.parquet"))
    rows = [(None, "a"), ("", "b"), ("123 !?", None), ("der die und nicht " * 50_000, "c"), ("é", "d")]
    found = language_id.identify(spark.createDataFrame(rows, "text string, score string"), model).collect()
    assert [r.lang_pred for r in found[:4]] == ["und", "und", "und", "de"]
    assert found[0].score == 0 and all(0 <= r.score <= 1 for r in found)
    assert found[4].lang_pred != "und"


def test_language_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language_id.identify(docs, language_id.train(docs)).first().lang_pred == "und"


def test_every_labelled_language_is_learned(spark):
    # made-up languages of five words each
    rng = random.Random(3)
    words = {f"x{i}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(5)] for i in range(120)}
    rows = [(i * 8 + j, " ".join(own[j % 5:] + own), s) for i, (s, own) in enumerate(words.items()) for j in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs, most_rows=600)
    assert set(model.within) == set(words) and len(model.family.top.classes) == language_id.MOST_CLASSES
    right = [model.predict(text)[0] == lang for _, text, lang in rows]
    assert sum(right) > 0.95 * len(right)


def test_families_come_first():
    model = language_id.LanguageModel(["der und die"] * 3 + ["le la des"] * 3 + ["el los una"] * 3,
                                      ["de"] * 3 + ["fr"] * 3 + ["es"] * 3)
    assert model.family.classes == ["germanic", "romance"]
    assert model.within["romance"].classes == ["es", "fr"]
    assert model.predict("los una el")[0] == "es"


def test_quality_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = quality.document_quality(spark, sf001).join(labels, "doc_id").where("held_out")
    right = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    assert found.agg(right).first()[0] > 0.9


@pytest.mark.parametrize("marks", [[], [(1, 1), (2, 1)], [(1, 1), (2, 0), (3, 1), (4, 0)]])
def test_quality_with_few_labels_and_odd_texts(spark, marks):
    docs = spark.createDataFrame([(1, "a plain text"), (2, "*** !!"), (3, None), (4, ""), (5, "x" * 300_000),
                                  (5, "x"), (None, "y")], "doc_id long, text string")
    labels = spark.createDataFrame(marks, "doc_id long, quality int")
    scores = [r.score for r in quality.rate(docs, quality.train(docs, labels)).collect()]
    assert len(scores) == 7 and all(0 <= s <= 1 for s in scores)
