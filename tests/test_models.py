"""The learned models beat guessing on rows they have not seen."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.plans.models import held_out


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_review_sentiment(spark, scale):
    root = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    score = F.col("review_score")
    rows = (spark.read.parquet(f"{root}/order_reviews.parquet")
            .where(F.col("review_comment_message").isNotNull() & score.between(1, 5))
            .withColumn("label", F.when(score >= 4, "positive").when(score == 3, "neutral").otherwise("negative")))
    found = (jobs.review_sentiment_classifier(spark, root)
             .join(rows.where(held_out("review_id")), ["review_id", "order_id"]))
    right = (F.col("predicted_sentiment") == F.col("label")).cast("int")
    accuracy, common, recall = found.agg(
        F.avg(right), F.avg((F.col("label") == "positive").cast("int")),
        F.avg(F.when(F.col("label") == "negative", right))).first()
    assert accuracy >= max(0.8, common + 0.03) and recall >= 0.5
