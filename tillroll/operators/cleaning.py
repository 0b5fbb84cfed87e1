"""Cleaning raw sales rows into the typed fact table every report reads.

Steps, in order: normalise the column names, cast the measures and keys by
name, drop rows lacking a key, set missing measures to 0 and add the derived
columns. Nothing is deduplicated: repeated rows count each time.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.functions.money import zero_if_missing


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column: strip it, turn spaces into '_', upper-case it.

    Raises ValueError when two input columns normalise to the same name, or when
    a required sales column is missing after normalisation.
    """
    names = [S.normalize_name(c) for c in df.columns]
    clashes = sorted(n for n, k in Counter(names).items() if k > 1)
    if clashes:
        raise ValueError(f"columns collide after normalising names: {', '.join(clashes)}")
    S.check_required(names)
    return df.toDF(*names)


def cast_columns(df: DataFrame) -> DataFrame:
    """Keys to int, measures to double, text columns to string.

    Casting happens before any arithmetic; text that is not a number fails the
    job when evaluated instead of silently becoming NULL.
    """
    casts = {c: F.col(c).cast("int") for c in S.INTEGER_COLUMNS}
    casts.update({c: F.col(c).cast("double") for c in S.MEASURE_COLUMNS})
    casts.update({c: F.col(c).cast("string") for c in S.TEXT_COLUMNS})
    return df.withColumns(casts)


def drop_missing_keys(df: DataFrame, keys=S.KEY_COLUMNS) -> DataFrame:
    """Keep rows where ITEM_CODE, YEAR and MONTH are all present.

    Written as ``IS NOT NULL`` tests (not ``dropna``) so the filter is pushed
    into the parquet scan.
    """
    condition = F.lit(True)
    for key in keys:
        condition = condition & F.col(key).isNotNull()
    return df.filter(condition)


def fill_missing_measures(df: DataFrame, measures=S.MEASURE_COLUMNS) -> DataFrame:
    """NULL or NaN measures become 0, so averages count those rows."""
    return df.withColumns({c: zero_if_missing(F.col(c)) for c in measures})


def with_total_sales(df: DataFrame) -> DataFrame:
    """TOTAL_SALES = RETAIL_SALES + WAREHOUSE_SALES (transfers are not sales)."""
    return df.withColumn(S.TOTAL_SALES, F.col(S.RETAIL_SALES) + F.col(S.WAREHOUSE_SALES))


def with_year_month(df: DataFrame) -> DataFrame:
    """YEAR_MONTH label without zero padding, e.g. '2023-2'."""
    return df.withColumn(
        S.YEAR_MONTH, F.concat_ws("-", F.col(S.YEAR).cast("string"), F.col(S.MONTH).cast("string"))
    )


def with_net_retail_sales(df: DataFrame) -> DataFrame:
    """NET_RETAIL_SALES = RETAIL_SALES - RETAIL_TRANSFERS."""
    return df.withColumn(S.NET_RETAIL_SALES, F.col(S.RETAIL_SALES) - F.col(S.RETAIL_TRANSFERS))


def order_clean_columns(df: DataFrame) -> DataFrame:
    """The nine sales columns, the three derived ones, then any extra input columns."""
    extras = [F.col(f"`{c}`") for c in df.columns if c not in S.CLEAN_COLUMNS]
    return df.select(*S.CLEAN_COLUMNS, *extras)


def clean_sales(raw: DataFrame) -> DataFrame:
    """Raw sales rows (any header spelling) to the typed fact table."""
    return (
        raw.transform(normalize_columns)
        .transform(cast_columns)
        .transform(drop_missing_keys)
        .transform(fill_missing_measures)
        .transform(with_total_sales)
        .transform(with_year_month)
        .transform(with_net_retail_sales)
        .transform(order_clean_columns)
    )


def facts(df: DataFrame) -> DataFrame:
    """The twelve fact columns of a cleaned frame, without load metadata."""
    return df.select(*S.CLEAN_COLUMNS)


# DuckDB statement over the landed table ``sales_history`` giving the same rows
# as ``clean_sales``; the report statements build on it.
CLEAN_SALES_ROWS_SQL = """
SELECT YEAR, MONTH, SUPPLIER, ITEM_CODE, ITEM_DESCRIPTION, ITEM_TYPE,
       RETAIL_SALES, RETAIL_TRANSFERS, WAREHOUSE_SALES,
       RETAIL_SALES + WAREHOUSE_SALES AS TOTAL_SALES,
       CAST(YEAR AS VARCHAR) || '-' || CAST(MONTH AS VARCHAR) AS YEAR_MONTH,
       RETAIL_SALES - RETAIL_TRANSFERS AS NET_RETAIL_SALES,
       LOADED_AT, SOURCE_FILE
FROM (
  SELECT CAST(year AS INTEGER) AS YEAR, CAST(month AS INTEGER) AS MONTH,
         supplier AS SUPPLIER, item_code AS ITEM_CODE,
         item_description AS ITEM_DESCRIPTION, item_type AS ITEM_TYPE,
         CASE WHEN retail_sales IS NULL OR isnan(retail_sales) THEN 0.0 ELSE retail_sales END AS RETAIL_SALES,
         CASE WHEN retail_transfers IS NULL OR isnan(retail_transfers) THEN 0.0 ELSE retail_transfers END AS RETAIL_TRANSFERS,
         CASE WHEN warehouse_sales IS NULL OR isnan(warehouse_sales) THEN 0.0 ELSE warehouse_sales END AS WAREHOUSE_SALES,
         timezone('UTC', loaded_at) AS LOADED_AT, source_file AS SOURCE_FILE
  FROM sales_history
  WHERE year IS NOT NULL AND month IS NOT NULL AND item_code IS NOT NULL
) AS typed
"""

# DuckDB statement counting the cleaned rows.
CLEAN_ROW_COUNT_SQL = f"SELECT count(*) AS ROW_COUNT FROM ({CLEAN_SALES_ROWS_SQL}) AS clean"
