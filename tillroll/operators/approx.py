"""Approximate aggregates for dashboards over very large histories.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Spark's mergeable quantile sketch (``percentile_approx``); both keep a
small fixed-size state per group and combine map-side, so one hot group
costs no more memory than any other. The top-items report needs no sketch:
a grouped sum with map-side combining followed by ``TakeOrderedAndProject``
is already one pass and exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.functions.money import money_sum

c = F.col
QUANTILES = (0.25, 0.5, 0.75, 0.95)


def approx_distinct_items_by_month(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct item codes per (year, month); relative standard error ``rsd``."""
    return sales.groupBy(S.YEAR, S.MONTH).agg(
        F.approx_count_distinct(S.ITEM_CODE, rsd).alias("Approx_Items")
    )


def approx_sales_quantiles_by_type(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and 95th percentile of per-row total sales per item type.

    Rank error is at most ``1 / accuracy`` of the group's rows.
    """
    q = F.percentile_approx(S.TOTAL_SALES, list(QUANTILES), accuracy)
    return sales.groupBy(S.ITEM_TYPE).agg(F.count(F.lit(1)).alias("Rows"), q.alias("_q")).select(
        S.ITEM_TYPE, "Rows", *[c("_q")[i].alias(f"P{int(p * 100)}") for i, p in enumerate(QUANTILES)]
    )


def approx_top_items(sales: DataFrame, k: int = 20) -> DataFrame:
    """The k item codes with the largest total sales and their totals."""
    return (
        sales.groupBy(S.ITEM_CODE)
        .agg(money_sum(c(S.TOTAL_SALES)).cast("double").alias("Approx_Total"))
        .orderBy(c("Approx_Total").desc(), c(S.ITEM_CODE).asc())
        .limit(k)
    )
