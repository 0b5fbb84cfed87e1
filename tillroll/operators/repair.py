"""Filling gaps in landed sales rows from other rows of the same item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.functions.text import name_key
from tillroll.operators import cleaning

c = F.col


def fill_agreed(rows: DataFrame, value: str, key: str, flag: str) -> DataFrame:
    """Give rows without ``value`` the one that all other rows of their ``key`` agree on; ``flag`` marks them.

    A NULL key matches nothing. Only rows with a gap are joined; the others pass straight through.
    """
    known = rows.filter(c(value).isNotNull() & c(key).isNotNull()).groupBy(key).agg(F.min(value).alias("_least"), F.max(value).alias("_found"))
    agreed = known.filter("_least = _found").select(c(key).alias("_key"), "_found")
    gaps = rows.filter(c(value).isNull()).join(agreed, c(key) == c("_key"), "left")
    filled = gaps.withColumn(value, c("_found")).withColumn(flag, c("_found").isNotNull()).drop("_key", "_found")
    return rows.filter(c(value).isNotNull()).withColumn(flag, F.lit(False)).unionByName(filled)


def repaired_sales(history: DataFrame) -> DataFrame:
    """Cleaned sales in which missing item codes and suppliers are filled where other rows leave no doubt.

    A missing code is taken from the rows with the same description, then a missing
    supplier from the rows with the same code. Descriptions and suppliers are compared
    without regard to case and white space, and a filled supplier is given in that
    form. Rows that still lack a key are dropped; Code_Filled and Supplier_Filled
    tell what was filled.
    """
    rows = cleaning.cast_columns(cleaning.normalize_columns(history)).select(*S.REQUIRED_COLUMNS).withColumns(
        {"_description": name_key(c(S.ITEM_DESCRIPTION)), "_supplier": name_key(c(S.SUPPLIER))})
    coded = fill_agreed(rows, S.ITEM_CODE, "_description", "Code_Filled")
    complete = fill_agreed(coded, "_supplier", S.ITEM_CODE, "Supplier_Filled")
    named = complete.withColumn(S.SUPPLIER, F.coalesce(S.SUPPLIER, "_supplier"))
    kept = cleaning.with_total_sales(cleaning.fill_missing_measures(cleaning.drop_missing_keys(named)))
    return kept.select(*S.REQUIRED_COLUMNS, S.TOTAL_SALES, "Code_Filled", "Supplier_Filled")
