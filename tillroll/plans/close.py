"""Jobs on the merged sales: closing the months and building a mart with shared dimensions.

Both write their tables with overwrite, so a rerun leaves one copy of each. A
table counts as published once Spark's ``_SUCCESS`` marker lies in its folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.functions.money import cents, from_cents, rounded
from tillroll.operators.items import most_frequent
from tillroll.operators.quality import figure_order
from tillroll.plans.feed import MERGE_KEY
from tillroll.plans.pipeline import write_table

c = F.col


def month_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per month of ``after``: its sales before and after, and how many keys came or changed.

    ``after`` holds one row per sales key (YEAR, MONTH, SUPPLIER, ITEM_CODE) with
    the three measures; ``before`` may hold several, the latest LOADED_AT counts.
    STATUS is 'new' for a month without keys before, 'restated' if a key came or
    changed, else 'unchanged'.
    """
    measures = F.struct(*[c(m) for m in S.MEASURE_COLUMNS])
    version = figure_order()
    old = before.select(*MERGE_KEY, version.alias("old"), F.lit(None).alias("new"))
    new = after.select(*MERGE_KEY, F.lit(None).alias("old"), measures.alias("new"))
    # Both sides meet by grouping, so that each is shuffled once; item codes alone spread them well enough.
    keys = old.unionByName(new).repartition(S.ITEM_CODE).groupBy(*MERGE_KEY).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    total = {side: cents(c(f"{side}.{S.RETAIL_SALES}")) + cents(c(f"{side}.{S.WAREHOUSE_SALES}")) for side in ("old", "new")}
    same = F.struct(*[c(f"old.{m}") for m in S.MEASURE_COLUMNS]) == c("new")
    months = keys.groupBy(S.YEAR, S.MONTH).agg(
        F.count("old").alias("_old"), F.count("new").alias("_new"), F.sum(total["old"]).alias("_before"), F.sum(total["new"]).alias("_after"),
        F.count_if(c("old").isNull()).alias("Keys_Added"),
        F.count_if(c("old").isNotNull() & (c("new").isNull() | ~same)).alias("Keys_Changed"))
    status = F.when(c("_old") == 0, "new").when(c("Keys_Added") + c("Keys_Changed") > 0, "restated").otherwise("unchanged")
    return months.filter("_new > 0").select(
        S.YEAR, S.MONTH, status.alias("STATUS"), rounded(from_cents(c("_before"))).alias("Sales_Before"),
        rounded(from_cents(c("_after"))).alias("Sales_After"), "Keys_Added", "Keys_Changed")


def dimensions(merged: DataFrame) -> dict[str, DataFrame]:
    """Item, supplier and month dimensions of the merged sales, one row per member, NULL suppliers included."""
    items = merged.select(S.ITEM_CODE).distinct()
    for name in (S.ITEM_DESCRIPTION, S.ITEM_TYPE):
        items = items.join(most_frequent(merged, S.ITEM_CODE, name), S.ITEM_CODE, "left")
    months = merged.select(S.YEAR, S.MONTH).distinct()
    whole = c(S.MONTH).between(1, 12)
    return {
        "items": items,
        "suppliers": merged.groupBy(S.SUPPLIER).agg(F.count_distinct(S.ITEM_CODE).alias("Items")),
        "months": months.select(
            S.YEAR, S.MONTH, F.when(whole, F.make_date(c(S.YEAR), c(S.MONTH), F.lit(1))).alias("FIRST_DAY"),
            F.when(whole, F.ceil(c(S.MONTH) / 3).cast("int")).alias("QUARTER")),
    }


def build_mart(merged: DataFrame, target: str) -> DataFrame:
    """Write the dimension tables and the fact table under ``target``; return the facts with their items' attributes.

    ``merged`` holds one row per sales key. Raises ValueError, and leaves the facts
    as they were, if a row lacks one of its dimension rows.
    """
    written = {name: write_table(rows, f"{target}/{name}") for name, rows in dimensions(merged).items()}
    total = rounded(from_cents(cents(c(S.RETAIL_SALES)) + cents(c(S.WAREHOUSE_SALES))))
    facts = merged.select(*MERGE_KEY, *S.MEASURE_COLUMNS, total.alias(S.TOTAL_SALES))
    for name, keys in (("items", [S.ITEM_CODE]), ("suppliers", [S.SUPPLIER]), ("months", [S.YEAR, S.MONTH])):
        known = written[name].select(*[c(k).alias(f"_{k}") for k in keys])
        lost = facts.select(*keys).join(known, [c(k).eqNullSafe(c(f"_{k}")) for k in keys], "left_anti")
        if not lost.isEmpty():
            raise ValueError(f"sales without a row among the {name}: {lost.first()}")
    stored = write_table(facts, f"{target}/facts")
    return stored.join(written["items"], S.ITEM_CODE).select(
        *MERGE_KEY, S.ITEM_DESCRIPTION, S.ITEM_TYPE, *S.MEASURE_COLUMNS, S.TOTAL_SALES)
