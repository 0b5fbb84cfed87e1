"""Schema report, preview and profile of the landed table."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.operators import profiling
from tillroll.sources import tables


def test_schema_report_lists_columns_in_order(spark, data_root):
    history = tables.sales_history(spark, f"{data_root}/sf0.001")
    rows = profiling.schema_report(history).orderBy("POSITION").collect()
    assert [r["COLUMN"] for r in rows] == history.columns
    assert [r["DATA_TYPE"] for r in rows][:2] == ["int", "int"]
    assert rows[9]["DATA_TYPE"] == "timestamp"


def test_preview_returns_rows_of_the_table(spark, data_root):
    history = tables.sales_history(spark, f"{data_root}/odd")
    first = profiling.preview(history, 5).collect()
    assert len(first) == 5
    ordered = profiling.preview(history, 3, order_by=[F.col("loaded_at").asc(), F.col("source_file").asc()]).collect()
    expected = history.orderBy(F.col("loaded_at").asc(), F.col("source_file").asc()).limit(3).collect()
    assert [r["loaded_at"] for r in ordered] == [r["loaded_at"] for r in expected]
    assert profiling.preview(history.limit(2), 5).count() == 2


def test_profile_counts_nan_as_a_value(spark):
    # Made-up rows: one NaN, one NULL.
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "c")], "x double, y string")
    got = {r["COLUMN"]: (r["NULL_COUNT"], r["ROW_COUNT"]) for r in profiling.profile(df).collect()}
    assert got == {"x": (1, 3), "y": (1, 3)}
