"""Exact money sums and means, percentages and text keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.functions import exact_mean, growth_percent, name_key, normalize_header, percent, sum2


def _agg(spark, values, *columns):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    return df.agg(*columns).first()


def test_means_round_half_cents_away_from_zero(spark):
    x = F.col("x")
    assert _agg(spark, [0.01, 0.02], exact_mean(x))[0] == 0.02
    assert _agg(spark, [-0.01, -0.02], exact_mean(x))[0] == -0.02
    assert _agg(spark, [0.01, 0.02, 0.03, 0.04], exact_mean(x))[0] == 0.03
    assert _agg(spark, [10.0, 0.0, 0.0], exact_mean(x))[0] == 3.33
    assert _agg(spark, [], exact_mean(x))[0] is None


def test_sums_are_exact(spark):
    x = F.col("x")
    assert _agg(spark, [0.1] * 10, sum2(x))[0] == 1.0
    assert _agg(spark, [0.29] * 1000, sum2(x))[0] == 290.0
    assert _agg(spark, [12345678.91, -12345678.90], sum2(x))[0] == 0.01
    assert _agg(spark, [], sum2(x))[0] is None


def test_percentages(spark):
    df = spark.createDataFrame([(1.0, 3.0), (1.0, 0.0), (30.0, -10.0), (None, 2.0)], "a double, b double")
    rows = df.select(percent(F.col("a"), F.col("b")), growth_percent(F.col("a"), F.col("b"))).collect()
    assert [tuple(r) for r in rows] == [(33.33, -66.67), (None, None), (-300.0, -400.0), (None, None)]


def test_text_keys(spark):
    df = spark.createDataFrame([("  Acme   Foods ",), ("acme foods",), (None,)], "s string")
    keys = [r[0] for r in df.select(name_key(F.col("s"))).collect()]
    assert keys == ["ACME FOODS", "ACME FOODS", None]
    header = [r[0] for r in spark.createDataFrame([(" Item Code ",)], "h string").select(normalize_header(F.col("h"))).collect()]
    assert header == ["ITEM_CODE"]
