"""Scalar expressions: escaping, fixed decimals, percent change, paging rules."""

from __future__ import annotations

import random
import urllib.parse

from pyspark.sql import functions as F

from shelfwatch.functions.expressions import (
    attribute_value_key,
    fixed_decimals,
    notification_key,
    offset_bounds,
    page_bounds,
    percent_change,
    price_drop_text,
    query_escape,
)


def test_value_key_example(spark):
    row = spark.range(1).select(attribute_value_key(F.lit("7"), F.lit("a*b~c d/e")).alias("k")).first()
    assert row.k == "7-a%2Ab~c+d%2Fe"


def test_query_escape_matches_form_encoding(spark):
    texts = [chr(i) for i in range(1, 128)] + ["Beden 42/44", "Açık Mavi", "ğüşöçı İ", "50% *off* ~x~", "日本"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.k for r in df.select("t", query_escape(F.col("t")).alias("k")).collect()}
    for t in texts:
        assert got[t] == urllib.parse.quote_plus(t, safe="~"), t


def test_fixed_decimals_round_the_exact_binary_value(spark):
    rng = random.Random(7)
    values = [2.675, 12.25, 0.125, 1.005, 0.0, 1e-9, 123456789.125] + [
        round(rng.uniform(0, 5000), rng.randint(0, 6)) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = df.select("v", fixed_decimals("v", 2).alias("a"), fixed_decimals("v", 1).alias("b")).collect()
    for r in rows:
        assert r.a == "%.2f" % r.v, r.v
        assert r.b == "%.1f" % r.v, r.v


def test_price_drop_text_example(spark):
    row = spark.range(1).select(price_drop_text(F.lit("Mug"), F.lit(2.675), F.lit(3.5), F.lit(12.25)).alias("m")).first()
    assert row.m == "Price drop alert: Mug is now 2.67 (was 3.50, 12.2% discount)"


def test_percent_change_in_double_arithmetic(spark):
    df = spark.createDataFrame([(0.0, 50.0), (100.0, 90.0), (1.0, 0.9), (56.1, 0.0)], "o double, n double")
    got = [r.p for r in df.select(percent_change("o", "n").alias("p")).collect()]
    assert got == [0.0, -10.0, ((0.9 - 1.0) / 1.0) * 100, -100.0]
    assert got[2] == -9.999999999999998


def test_notification_key(spark):
    assert spark.range(1).select(notification_key(F.lit(7), F.lit(12)).alias("k")).first().k == "price-drop-7-12"


def test_paging_rules():
    assert page_bounds(1, 20) == (1, 20, 0)
    assert page_bounds(-1, 101) == (1, 20, 0)
    assert page_bounds(3, 0) == (3, 20, 40)
    assert page_bounds(2, 100) == (2, 100, 100)
    assert offset_bounds(0, -5) == (20, 0)
    assert offset_bounds(50, 10) == (50, 10)
