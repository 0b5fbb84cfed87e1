"""Distributed running totals and ranks against plain Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tillroll.operators.ordering import prefix_sums, rank_desc


def test_prefix_sums_with_hot_value(spark):
    rng = random.Random(3)
    # A third of the rows share one value; the order is made unique by the key.
    rows = [(f"k{i:05d}", 0 if i % 3 == 0 else rng.randint(-50, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, v long")
    got = {r["key"]: r["cum"] for r in prefix_sums(df, [F.col("v").desc(), F.col("key").asc()], {"cum": F.col("v")}).collect()}
    running, expected = 0, {}
    for key, v in sorted(rows, key=lambda r: (-r[1], r[0])):
        running += v
        expected[key] = running
    assert got == expected


def test_rank_desc_global_and_grouped(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", None]), f"s{i}", float(rng.randint(0, 20))) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, s string, v double")
    got = {r["s"]: r["r"] for r in rank_desc(df, "v", "r").collect()}
    assert got == {s: 1 + sum(1 for _, _, w in rows if w > v) for _, s, v in rows}
    got = {r["s"]: r["r"] for r in rank_desc(df, "v", "r", by=("g",)).collect()}
    assert got == {s: 1 + sum(1 for h, _, w in rows if h == g and w > v) for g, s, v in rows}


def test_rank_desc_keeps_null_values(spark):
    df = spark.createDataFrame([("a", 3.0), ("b", None), ("c", 1.0), ("d", 3.0)], "s string, v double")
    got = {r["s"]: r["r"] for r in rank_desc(df, "v", "r").collect()}
    assert got == {"a": 1, "d": 1, "c": 3, "b": 4}
