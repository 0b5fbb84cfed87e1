"""Profiling of a raw table: schema, a preview, the row count and NULL counts.

All counts come from one aggregate, so the input is scanned once however
many columns it has; the one-row result is then turned into one row per
column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def schema_report(df: DataFrame) -> DataFrame:
    """Name, simple type name and nullability of each column, in table order."""
    rows = [(i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "POSITION int, COLUMN string, DATA_TYPE string, NULLABLE boolean"
    )


def preview(df: DataFrame, n: int = 5, order_by=None) -> DataFrame:
    """At most n rows; the first n in ``order_by`` order when one is given."""
    if order_by is not None:
        cols = order_by if isinstance(order_by, (list, tuple)) else [order_by]
        df = df.orderBy(*cols)
    return df.limit(n)


def row_count(df: DataFrame) -> DataFrame:
    """Number of records, repeats included, as a one-row frame."""
    return df.agg(F.count(F.lit(1)).alias("ROW_COUNT"))


def _counts(df: DataFrame) -> DataFrame:
    aggs = [F.count_if(F.col(f"`{name}`").isNull()).alias(f"_n{i}") for i, name in enumerate(df.columns)]
    return df.agg(*aggs, F.count(F.lit(1)).alias("_rows"))


def profile(df: DataFrame) -> DataFrame:
    """One row per column: COLUMN, DATA_TYPE, NULL_COUNT (NaN is not NULL), ROW_COUNT."""
    entries = [
        F.struct(
            F.lit(f.name).alias("COLUMN"),
            F.lit(f.dataType.simpleString()).alias("DATA_TYPE"),
            F.col(f"_n{i}").alias("NULL_COUNT"),
            F.col("_rows").alias("ROW_COUNT"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return _counts(df).select(F.inline(F.array(*entries)))


def null_counts(df: DataFrame) -> DataFrame:
    """One ``(Column, NullCount)`` row per column, from a single scan."""
    return profile(df).select(F.col("COLUMN").alias("Column"), F.col("NULL_COUNT").alias("NullCount"))


# DuckDB statement over the view ``sales_history`` giving ``profile`` of that table.
_HISTORY_TYPES = (
    ("year", "int"), ("month", "int"), ("supplier", "string"), ("item_code", "string"),
    ("item_description", "string"), ("item_type", "string"), ("retail_sales", "double"),
    ("retail_transfers", "double"), ("warehouse_sales", "double"), ("loaded_at", "timestamp"),
    ("source_file", "string"),
)
PROFILE_RAW_SALES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS COLUMN, '{kind}' AS DATA_TYPE, count(*) FILTER (WHERE {name} IS NULL) AS NULL_COUNT, "
    f"count(*) AS ROW_COUNT FROM sales_history"
    for name, kind in _HISTORY_TYPES
)
NULL_COUNTS_SQL = f"SELECT \"COLUMN\" AS \"Column\", NULL_COUNT AS NullCount FROM ({PROFILE_RAW_SALES_SQL}) AS p"
ROW_COUNT_SQL = "SELECT count(*) AS ROW_COUNT FROM sales_history"
