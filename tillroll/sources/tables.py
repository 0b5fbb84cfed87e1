"""Landed tables stored as one parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALES_HISTORY = "sales_history"
SALES_FEED_LINES = "sales_feed_lines"
FEED_FILES = "feed_files"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def sales_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SALES_HISTORY)


def sales_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SALES_FEED_LINES)


def feed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FEED_FILES)
