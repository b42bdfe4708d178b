"""Scalar rules on small hand-made rows, including NULLs and exact halves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderlake.functions import expressions as X


def one(spark, expr, schema, *rows):
    return [r[0] for r in spark.createDataFrame(list(rows), schema).select(expr).collect()]


def test_durations_count_boundaries(spark):
    rows = [(dt.datetime(2020, 1, 1, 23, 59), dt.datetime(2020, 1, 2, 0, 1))]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    got = df.select(X.days_between("s", "e"), X.hours_between("s", "e")).first()
    assert tuple(got) == (1, 1)


def test_is_late(spark):
    est = dt.datetime(2020, 1, 10)
    rows = [(est, est), (est, dt.datetime(2020, 1, 10, 9)), (est, None)]
    got = one(spark, X.is_late("e", "a"), "e timestamp_ntz, a timestamp_ntz", *rows)
    assert got == [False, True, False]


def test_sentiment_null_is_negative(spark):
    got = one(spark, X.sentiment("s"), "s bigint", (5,), (4,), (3,), (2,), (None,), (0,), (6,))
    assert got == ["positive", "positive", "neutral", "negative", "negative", "negative",
                   "positive"]


def test_high_value_and_installment(spark):
    assert one(spark, X.is_high_value("p"), "p double", (500.0,), (500.01,), (None,)) == [
        False, True, False]
    assert one(spark, X.is_installment("n"), "n bigint", (1,), (2,), (None,)) == [
        False, True, False]


def test_freight_pct(spark):
    rows = [(200.0, 25.0), (0.0, 5.0), (None, 5.0), (10.0, None), (3.0, 0.01)]
    got = one(spark, X.freight_pct_of_price("p", "f"), "p double, f double", *rows)
    assert got == [12.5, 0.0, 0.0, None, 0.33]


def test_ratio_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 1000), (1, 3), (2, 0)], "n bigint, d bigint")
    got = [r[0] for r in df.select(X.ratio_round(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [0.13, -0.13, 0.01, 0.33, None]


def test_payment_label_exact(spark):
    got = one(spark, X.payment_label("t"), "t string", ("boleto",), ("BOLETO",), (None,),
              (" boleto",), ("voucher",))
    assert got == ["Boleto", "Other", "Other", "Other", "Voucher"]


def test_clean_text_keeps_tabs_and_accents(spark):
    got = one(spark, X.clean_text("c"), "c string", ("  são paulo\t ",), ("sao",), (None,))
    assert got == ["SÃO PAULO\t", "SAO", None]


def test_category_fallback_and_volume(spark):
    got = one(spark, X.category_fallback("e", "o"), "e string, o string",
              (" beauty ", " Beleza "), (None, "pcs"), (None, None))
    assert got == ["BEAUTY", "PCS", "UNKNOWN"]
    vol = one(spark, X.product_volume("l", "h", "w"), "l double, h double, w double",
              (0.5, 0.5, 0.5), (2.0, None, 1.0))
    assert vol == [0.13, None]


def test_month_start_is_ntz(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 5, 17, 13, 4),)], "t timestamp_ntz")
    out = df.select(X.month_start("t").alias("m"))
    assert out.schema["m"].dataType.typeName() == "timestamp_ntz"
    assert out.first()[0] == dt.datetime(2020, 5, 1)
