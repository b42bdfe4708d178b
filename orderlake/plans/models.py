"""Learned models: review sentiment from comment text and late delivery at purchase time.

Both use Spark ML pipelines, so feature extraction and training run on the executors over
the whole table; rows are split into training and held-out sets by the last character of
their id, which is stable across runs and scales.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, NaiveBayes
from pyspark.ml.feature import (HashingTF, IndexToString, NGram, OneHotEncoder,
                                RegexTokenizer, StringIndexer, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.expressions import elapsed_hours, is_late, money
from orderlake.operators.relational import delivered_only

HELD_OUT_SUFFIXES = ("e", "f")
TEXT_FEATURES = 1 << 18


def held_out(col: str) -> F.Column:
    """Rows whose id ends in one of the held-out characters."""
    c = F.col(col)
    return c.endswith(HELD_OUT_SUFFIXES[0]) | c.endswith(HELD_OUT_SUFFIXES[1])


def _score_label(score: F.Column) -> F.Column:
    return (F.when(score >= 4, F.lit("positive")).when(score == 3, F.lit("neutral"))
            .otherwise(F.lit("negative")))


def _normalized_text(col: str) -> F.Column:
    """Lower case, outer spaces removed, common accents folded."""
    text = F.lower(F.trim(F.col(col)))
    return F.translate(text, "áàâãäéèêëíìîïóòôõöúùûüç", "aaaaaeeeeiiiiooooouuuuc")


def review_sentiment_classifier(reviews: DataFrame) -> DataFrame:
    """Predicted sentiment of held-out reviews, learnt from the comment text of the rest.

    Word unigram and bigram counts feed a multinomial naive Bayes model (one pass over the
    data to train). Rows are weighted by the root of inverse class frequency, so the rarer
    labels are not drowned out by the commonest one, and counts are smoothed lightly, as there
    are far more features than words in a small export.
    """
    examples = (reviews.where(F.col("review_comment_message").isNotNull()
                              & F.col("review_score").between(1, 5))
                .select("review_id", "order_id", _normalized_text("review_comment_message")
                        .alias("text"), _score_label(F.col("review_score")).alias("label_name"))
                .distinct())
    train = examples.where(~held_out("review_id"))
    test = examples.where(held_out("review_id"))
    names = ("positive", "neutral", "negative")
    counts = train.agg(F.struct(F.count(F.lit(1)).alias("all"), *[
        F.count_if(F.col("label_name") == n).alias(n) for n in names])).scalar()
    own = F.coalesce(*[F.when(F.col("label_name") == n, counts[n]) for n in names])
    weighted = train.withColumn("weight", F.sqrt(counts["all"] / own))
    indexer = StringIndexer(inputCol="label_name", outputCol="label")
    pipeline = Pipeline(stages=[
        indexer,
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
        NGram(n=2, inputCol="words", outputCol="bigrams"),
        HashingTF(inputCol="words", outputCol="tf1", numFeatures=TEXT_FEATURES),
        HashingTF(inputCol="bigrams", outputCol="tf2", numFeatures=TEXT_FEATURES),
        VectorAssembler(inputCols=["tf1", "tf2"], outputCol="features"),
        NaiveBayes(modelType="multinomial", smoothing=0.01, weightCol="weight"),
    ])
    model = pipeline.fit(weighted)
    labels = model.stages[0].labelsArray[0]
    predicted = model.transform(test)
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_sentiment",
                            labels=list(labels))
    return to_name.transform(predicted).select("review_id", "order_id", "predicted_sentiment")


def late_delivery_features(orders: DataFrame, customers: DataFrame, items: DataFrame,
                           products: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per delivered order with purchase-time features and its late label.

    Only what is known at purchase is used: the promised window, purchase calendar, the
    customer's state, and the order's lines with their products and sellers.
    """
    purchase, estimate = F.col("order_purchase_timestamp"), F.col("order_estimated_delivery_date")
    delivered = delivered_only(orders).where(
        purchase.isNotNull() & F.col("order_delivered_customer_date").isNotNull())
    per_order = delivered.groupBy("order_id").agg(
        F.max(is_late("order_estimated_delivery_date", "order_delivered_customer_date")
              .cast("double")).alias("label"),
        F.min(purchase).alias("purchase"), F.min(estimate).alias("estimate"),
        F.max("customer_id").alias("customer_id"))
    state = (customers.select("customer_id", F.upper(F.trim("customer_state"))
                              .alias("customer_state"))
             .groupBy("customer_id").agg(F.max("customer_state").alias("customer_state")))
    product_info = products.groupBy("product_id").agg(
        F.max("product_weight_g").alias("weight"),
        F.max(F.col("product_length_cm") * F.col("product_height_cm")
              * F.col("product_width_cm")).alias("volume"))
    seller_state = (sellers.select("seller_id", F.upper(F.trim("seller_state"))
                                   .alias("seller_state"))
                    .groupBy("seller_id").agg(F.max("seller_state").alias("seller_state")))
    lines = (items.select("order_id", "product_id", "seller_id", "price", "freight_value",
                          "shipping_limit_date")
             .join(product_info, "product_id", "left").join(seller_state, "seller_id", "left")
             .groupBy("order_id").agg(
                 F.count(F.lit(1)).alias("n_lines"),
                 F.sum(money("price")).cast("double").alias("price_total"),
                 F.sum(money("freight_value")).cast("double").alias("freight_total"),
                 F.sum("weight").alias("weight_total"), F.max("volume").alias("volume_max"),
                 F.count_distinct("seller_id").alias("n_sellers"),
                 F.max("seller_state").alias("seller_state"),
                 F.max("shipping_limit_date").alias("ship_limit")))
    window_hours = elapsed_hours("purchase", "estimate")
    ship_hours = elapsed_hours("purchase", "ship_limit")
    return (per_order.join(state, "customer_id", "left").join(lines, "order_id", "left")
            .select("order_id", "label",
                    window_hours.alias("window_hours"),
                    F.coalesce(ship_hours, F.lit(0.0)).alias("ship_hours"),
                    F.month("purchase").cast("double").alias("month"),
                    F.dayofweek("purchase").cast("double").alias("weekday"),
                    F.hour("purchase").cast("double").alias("hour"),
                    (F.year("purchase") * 12 + F.month("purchase")).cast("double")
                    .alias("month_index"),
                    F.coalesce("customer_state", F.lit("?")).alias("customer_state"),
                    F.coalesce("seller_state", F.lit("?")).alias("seller_state"),
                    F.coalesce(F.col("n_lines").cast("double"), F.lit(0.0)).alias("n_lines"),
                    F.coalesce("price_total", F.lit(0.0)).alias("price_total"),
                    F.coalesce("freight_total", F.lit(0.0)).alias("freight_total"),
                    F.coalesce("weight_total", F.lit(0.0)).alias("weight_total"),
                    F.coalesce("volume_max", F.lit(0.0)).alias("volume_max"),
                    F.coalesce(F.col("n_sellers").cast("double"), F.lit(0.0))
                    .alias("n_sellers")))


def late_delivery_classifier(orders: DataFrame, customers: DataFrame, items: DataFrame,
                             products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Probability that each held-out delivered order arrives after its estimate.

    Gradient-boosted trees over purchase-time features, trained on the other orders.
    """
    data = late_delivery_features(orders, customers, items, products, sellers)
    train = data.where(~held_out("order_id"))
    test = data.where(held_out("order_id"))
    numeric = ["window_hours", "ship_hours", "month", "weekday", "hour", "month_index",
               "n_lines", "price_total", "freight_total", "weight_total", "volume_max",
               "n_sellers"]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["customer_state", "seller_state"],
                      outputCols=["cs_idx", "ss_idx"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["cs_idx", "ss_idx"], outputCols=["cs_vec", "ss_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=numeric + ["cs_vec", "ss_vec"], outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=60, maxDepth=4,
                      stepSize=0.1, seed=7),
    ])
    model = pipeline.fit(train)
    return (model.transform(test)
            .select("order_id",
                    vector_to_array("probability")[1].alias("late_probability")))
