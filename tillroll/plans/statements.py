"""One CSV statement per supplier, and a manifest of the files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.functions.money import cents, from_cents, rounded
from tillroll.plans.pipeline import write_table
from tillroll.sources.csv_files import WRITE_OPTIONS

c = F.col
LINE = (S.YEAR, S.MONTH, S.ITEM_CODE, S.ITEM_DESCRIPTION, S.ITEM_TYPE, *S.MEASURE_COLUMNS)


def _folder_name(supplier: Column) -> Column:
    """A readable start and a hash, so that names which differ only in signs get folders of their own."""
    readable = F.substring(F.regexp_replace(supplier, "[^A-Z0-9]+", "_"), 1, 40)
    return F.when(supplier.isNull(), "unnamed").otherwise(F.concat(readable, F.lit("-"), F.sha2(supplier, 256)))


def supplier_statements(current: DataFrame, target: str) -> DataFrame:
    """Write every supplier's lines of ``current`` as one headed CSV file under ``target/statements``.

    ``current`` holds one row per sales key; rows without supplier form a statement
    of their own. Lines are in order of year, month and item code. Quotes are doubled
    and NULL is an empty field. Rerunning replaces all statements. Returns per
    statement its SUPPLIER, FILE_NAME (below ``target/statements``), lines, distinct
    items and total sales.
    """
    spark, files = current.sparkSession, f"{target}/statements"
    lines = write_table(current.select(S.SUPPLIER, *LINE), f"{target}/lines")
    statement = _folder_name(c(S.SUPPLIER)).alias("statement")
    # A statement is one file, so one task writes it; sorting spills to disk, whatever the supplier's size.
    ordered = lines.repartition(S.SUPPLIER).select(*LINE, statement).sortWithinPartitions("statement", S.YEAR, S.MONTH, S.ITEM_CODE)
    ordered.write.mode("overwrite").partitionBy("statement").options(**WRITE_OPTIONS, escape='"').csv(files)
    # Only names are read here: the files' content is pruned.
    path = F.regexp_extract("path", "statement=([^/]+)/[^/]+$", 1)
    written = spark.read.format("binaryFile").load(files).select(
        path.alias("statement"), F.regexp_extract("path", "(statement=[^/]+/[^/]+)$", 1).alias("FILE_NAME"))
    totals = lines.groupBy(S.SUPPLIER).agg(
        F.count(F.lit(1)).alias("Statement_Lines"), F.count_distinct(S.ITEM_CODE).alias("Items"),
        rounded(from_cents(F.sum(cents(c(S.RETAIL_SALES)) + cents(c(S.WAREHOUSE_SALES))))).alias("Total_Sales"))
    return totals.withColumn("statement", statement).join(written, "statement").select(S.SUPPLIER, "FILE_NAME", "Statement_Lines", "Items", "Total_Sales")
