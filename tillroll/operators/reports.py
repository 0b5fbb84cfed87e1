"""The twenty sales reports over the cleaned fact table.

Each report is ``report(sales, **params) -> DataFrame`` on the output of
``clean_sales``; nothing is printed, collected or cached. Sums are exact
decimal sums rounded half away from zero to two places (see
``tillroll.functions.money``); rounding happens before any sorting, ranking
or ratio. Sort ties are broken on the group keys, ascending with NULL first,
so limits are deterministic.

Plan notes: every grouped report is a partial (map-side) aggregate, one
shuffle on its keys and a final aggregate; top-k reports end in
``TakeOrderedAndProject``; per-group top-k keeps its ``rank`` filter next to
the window so Spark inserts a partial ``WindowGroupLimit`` before the
shuffle; the grand total of the market share is a one-row scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.functions.money import exact_mean, money_sum, percent, rounded, sum2
from tillroll.operators.cleaning import CLEAN_SALES_ROWS_SQL

c = F.col
_PERIODS_MARKED = 16  # years or months whose bits share one number


def _asc(*names: str) -> list[Column]:
    return [c(n).asc_nulls_first() for n in names]


def _channel_sums() -> list[Column]:
    return [
        sum2(c(S.RETAIL_SALES)).alias("Total_Retail_Sales"),
        sum2(c(S.WAREHOUSE_SALES)).alias("Total_Warehouse_Sales"),
        sum2(c(S.TOTAL_SALES)).alias("Total_Sales"),
    ]


def _distinct_items(sales: DataFrame, period: str, *within: str) -> DataFrame:
    """Distinct items per ``within`` and ``period``, a whole number such as a year or month.

    An item marks each of its periods by one bit, so that it is shuffled once for
    up to ``_PERIODS_MARKED`` of them and not once for each.
    """
    at = F.pmod(c(period), F.lit(_PERIODS_MARKED))
    marked = sales.groupBy(S.ITEM_CODE, *within, (c(period) - at).alias("_from")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), at)).alias("_marks"))
    places = F.filter(F.sequence(F.lit(0), F.lit(_PERIODS_MARKED - 1)), lambda i: F.call_function("getbit", c("_marks"), i) == 1)
    found = marked.select(S.ITEM_CODE, *within, "_from", F.explode(places).alias("_at"))
    return found.groupBy(*within, (c("_from") + c("_at")).alias(period)).agg(F.count(S.ITEM_CODE).alias("Distinct_Items_Sold"))


def _period_summary(sales: DataFrame, period: str, *within: str, label: tuple[str, ...] = ()) -> DataFrame:
    sums = sales.groupBy(*label, *within, period).agg(*_channel_sums(), F.count(F.lit(1)).alias("Total_Records"))
    return sums.join(_distinct_items(sales, period, *within), [*within, period]).select(
        *label, *within, period, "Total_Retail_Sales", "Total_Warehouse_Sales", "Total_Sales", "Distinct_Items_Sold", "Total_Records")


def overall_metrics(sales: DataFrame) -> DataFrame:
    """One row: channel sums, transfers, distinct items, suppliers and types, row count."""
    return sales.agg(
        sum2(c(S.RETAIL_SALES)).alias("Total_Retail_Sales"),
        sum2(c(S.WAREHOUSE_SALES)).alias("Total_Warehouse_Sales"),
        sum2(c(S.TOTAL_SALES)).alias("Total_Sales"),
        sum2(c(S.RETAIL_TRANSFERS)).alias("Total_Retail_Transfers"),
        F.count_distinct(S.ITEM_CODE).alias("Distinct_Items_Sold"),
        F.count_distinct(S.SUPPLIER).alias("Distinct_Suppliers"),
        F.count_distinct(S.ITEM_TYPE).alias("Distinct_Item_Types"),
        F.count(F.lit(1)).alias("Total_Records"),
    )


def sales_distribution(sales: DataFrame) -> DataFrame:
    """One row: mean, largest and smallest retail and warehouse sales per row."""
    return sales.agg(
        exact_mean(c(S.RETAIL_SALES)).alias("Avg_Retail_Sales"),
        rounded(F.max(S.RETAIL_SALES)).alias("Max_Retail_Sales"),
        rounded(F.min(S.RETAIL_SALES)).alias("Min_Retail_Sales"),
        exact_mean(c(S.WAREHOUSE_SALES)).alias("Avg_Warehouse_Sales"),
        rounded(F.max(S.WAREHOUSE_SALES)).alias("Max_Warehouse_Sales"),
        rounded(F.min(S.WAREHOUSE_SALES)).alias("Min_Warehouse"),
    )


def yearly_sales(sales: DataFrame) -> DataFrame:
    """Per year: channel and total sums, distinct items, rows; year ascending."""
    return _period_summary(sales, S.YEAR).orderBy(S.YEAR)


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Per calendar month, pooled across years; month ascending."""
    return _period_summary(sales, S.MONTH).orderBy(S.MONTH)


def year_month_sales(sales: DataFrame) -> DataFrame:
    """Per year and month with the unpadded label; chronological."""
    return _period_summary(sales, S.MONTH, S.YEAR, label=(S.YEAR_MONTH,)).orderBy(S.YEAR, S.MONTH)


def top_suppliers(sales: DataFrame, k: int = 20) -> DataFrame:
    """The k suppliers with the highest rounded total sales."""
    return (
        sales.groupBy(S.SUPPLIER)
        .agg(
            sum2(c(S.TOTAL_SALES)).alias("Total_Sales"),
            sum2(c(S.RETAIL_SALES)).alias("Total_Retail_Sales"),
            sum2(c(S.WAREHOUSE_SALES)).alias("Total_Warehouse_Sales"),
            F.count_distinct(S.ITEM_CODE).alias("Distinct_Items_Sold"),
            F.count(F.lit(1)).alias("Total_Records"),
        )
        .orderBy(c("Total_Sales").desc(), *_asc(S.SUPPLIER))
        .limit(k)
    )


def supplier_market_share(sales: DataFrame, k: int = 20) -> DataFrame:
    """Rounded supplier total over the unrounded grand total, in percent; top k by share."""
    grand_total = sales.agg(money_sum(c(S.TOTAL_SALES)).cast("double")).scalar()
    return (
        sales.groupBy(S.SUPPLIER)
        .agg(sum2(c(S.TOTAL_SALES)).alias("Supplier_Sales"))
        .withColumn("Market_Share_Percent", percent(c("Supplier_Sales"), grand_total))
        .orderBy(c("Market_Share_Percent").desc_nulls_last(), c("Supplier_Sales").desc(), *_asc(S.SUPPLIER))
        .limit(k)
    )


def _item_totals(sales: DataFrame, *extra: Column) -> DataFrame:
    return sales.groupBy(*S.ITEM_KEY).agg(sum2(c(S.TOTAL_SALES)).alias("Total_Sales"), *extra)


def top_items(sales: DataFrame, k: int = 20) -> DataFrame:
    """The k best-selling items, an item being code, description, type and supplier."""
    return (
        _item_totals(
            sales,
            sum2(c(S.RETAIL_SALES)).alias("Total_Retail_Sales"),
            sum2(c(S.WAREHOUSE_SALES)).alias("Total_Warehouse_Sales"),
            exact_mean(c(S.RETAIL_SALES)).alias("Avg_Retail_Sales"),
        )
        .orderBy(c("Total_Sales").desc(), *_asc(*S.ITEM_KEY))
        .limit(k)
    )


def item_type_sales(sales: DataFrame) -> DataFrame:
    """Per item type: sums, distinct items and distinct suppliers; total descending."""
    return (
        sales.groupBy(S.ITEM_TYPE)
        .agg(
            sum2(c(S.TOTAL_SALES)).alias("Total_Sales"),
            sum2(c(S.RETAIL_SALES)).alias("Total_Retail_Sales"),
            sum2(c(S.WAREHOUSE_SALES)).alias("Total_Warehouse_Sales"),
            F.count_distinct(S.ITEM_CODE).alias("Distinct_Items"),
            F.count_distinct(S.SUPPLIER).alias("Distinct_Suppliers"),
        )
        .orderBy(c("Total_Sales").desc(), *_asc(S.ITEM_TYPE))
    )


def bottom_items(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k worst-selling items, zero and negative totals included."""
    return _item_totals(sales).orderBy(c("Total_Sales").asc(), *_asc(*S.ITEM_KEY)).limit(k)


def top_items_per_year(sales: DataFrame, k: int = 10) -> DataFrame:
    """Within each year the fact rows with the k highest totals, ties kept.

    ``rank`` and ``dense_rank`` order by the unrounded total alone; the row
    number is added after the rank filter (so Spark keeps its per-group limit)
    and breaks ties on the remaining columns. Each year's k-th highest total is
    found first, from years and totals alone, so whole rows are sorted only from
    there on.
    """
    by_total = Window.partitionBy(S.YEAR).orderBy(c(S.TOTAL_SALES).desc())
    leading = sales.select(S.YEAR, S.TOTAL_SALES).withColumn("_place", F.row_number().over(by_total)).filter(c("_place") <= k)
    least = leading.groupBy(S.YEAR).agg(F.min(S.TOTAL_SALES).alias("_least"))
    others = [n for n in S.CLEAN_COLUMNS if n not in (S.YEAR, S.TOTAL_SALES)]
    numbered = Window.partitionBy(S.YEAR).orderBy(c(S.TOTAL_SALES).desc(), *_asc(*others))
    return (
        sales.select(*S.CLEAN_COLUMNS)
        .join(F.broadcast(least), S.YEAR)
        .filter(c(S.TOTAL_SALES) >= c("_least"))
        .withColumn("Sales_Rank", F.rank().over(by_total))
        .filter(c("Sales_Rank") <= k)
        .withColumn("Sales_Dense_Rank", F.dense_rank().over(by_total))
        .withColumn("Sales_Row_Number", F.row_number().over(numbered))
        .select(*S.CLEAN_COLUMNS, "Sales_Rank", "Sales_Dense_Rank", "Sales_Row_Number")
    )


def top_suppliers_per_year(sales: DataFrame, k: int = 5) -> DataFrame:
    """Each year's k leading suppliers by rounded total, ties kept."""
    by_total = Window.partitionBy(S.YEAR).orderBy(c("Total_Sales").desc())
    return (
        sales.groupBy(S.YEAR, S.SUPPLIER)
        .agg(sum2(c(S.TOTAL_SALES)).alias("Total_Sales"))
        .withColumn("Supplier_Rank", F.rank().over(by_total))
        .filter(c("Supplier_Rank") <= k)
        .orderBy(S.YEAR, "Supplier_Rank", *_asc(S.SUPPLIER))
    )


def monthly_totals(sales: DataFrame) -> DataFrame:
    """Exact TOTAL_SALES per (YEAR, MONTH) as DECIMAL, with its rounded value."""
    return sales.groupBy(S.YEAR, S.MONTH).agg(
        F.round(money_sum(c(S.TOTAL_SALES)), 2).alias("_monthly")
    )


def month_over_month_growth(sales: DataFrame) -> DataFrame:
    """Monthly total, previous present month's total and percentage change.

    One row per month present; the global window runs over those month rows only.
    """
    chrono = Window.orderBy(S.YEAR, S.MONTH)
    monthly = monthly_totals(sales).withColumn("Monthly_Sales", c("_monthly").cast("double"))
    prev = F.lag("Monthly_Sales").over(chrono)
    return (
        monthly.withColumn("Prev_Month_Sales", prev)
        .withColumn(
            "MoM_Growth",
            F.round(F.try_divide(c("Monthly_Sales") - c("Prev_Month_Sales"), c("Prev_Month_Sales")) * 100.0, 2),
        )
        .withColumn(S.YEAR_MONTH, F.concat_ws("-", c(S.YEAR).cast("string"), c(S.MONTH).cast("string")))
        .select(S.YEAR, S.MONTH, S.YEAR_MONTH, "Monthly_Sales", "Prev_Month_Sales", "MoM_Growth")
        .orderBy(S.YEAR, S.MONTH)
    )


def cumulative_sales(sales: DataFrame) -> DataFrame:
    """Year-to-date running total of rounded monthly sales, restarting each year."""
    ytd = Window.partitionBy(S.YEAR).orderBy(S.MONTH).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        monthly_totals(sales)
        .select(
            S.YEAR,
            S.MONTH,
            c("_monthly").cast("double").alias("Monthly_Sales"),
            rounded(F.sum("_monthly").over(ytd)).alias("Cummulative_Sales"),
        )
        .orderBy(S.YEAR, S.MONTH)
    )


def channel_comparison(sales: DataFrame) -> DataFrame:
    """One row: retail, warehouse and transfer sums and the retail percentage."""
    return sales.agg(
        sum2(c(S.RETAIL_SALES)).alias("Total_Retail_Sales"),
        sum2(c(S.WAREHOUSE_SALES)).alias("Total_Warehouse_Sales"),
        sum2(c(S.RETAIL_TRANSFERS)).alias("Total_Transfers"),
    ).withColumn(
        "Retail_Percentage",
        percent(c("Total_Retail_Sales"), c("Total_Retail_Sales") + c("Total_Warehouse_Sales")),
    )


def channel_by_item_type(sales: DataFrame) -> DataFrame:
    """Per item type: retail and warehouse sums and the retail percentage."""
    return (
        sales.groupBy(S.ITEM_TYPE)
        .agg(
            sum2(c(S.RETAIL_SALES)).alias("Total_Retail_Sales"),
            sum2(c(S.WAREHOUSE_SALES)).alias("Total_Warehouse_Sales"),
        )
        .withColumn(
            "Retail_Percentage",
            percent(c("Total_Retail_Sales"), c("Total_Retail_Sales") + c("Total_Warehouse_Sales")),
        )
        .orderBy(c("Total_Retail_Sales").desc(), *_asc(S.ITEM_TYPE))
    )


def transfer_analysis(sales: DataFrame) -> DataFrame:
    """Rows with transfers above 0, per item type: sum, rows and mean per row."""
    return (
        sales.filter(c(S.RETAIL_TRANSFERS) > 0)
        .groupBy(S.ITEM_TYPE)
        .agg(
            sum2(c(S.RETAIL_TRANSFERS)).alias("Total_Retail_Transfers"),
            F.count(F.lit(1)).alias("Transfer_Records"),
            exact_mean(c(S.RETAIL_TRANSFERS)).alias("Avg_Transfers_Per_Record"),
        )
        .orderBy(c("Total_Retail_Transfers").desc(), *_asc(S.ITEM_TYPE))
    )


def items_per_supplier(sales: DataFrame) -> DataFrame:
    """Every supplier's distinct items and types and total sales; no limit."""
    return (
        sales.groupBy(S.SUPPLIER)
        .agg(
            F.count_distinct(S.ITEM_CODE).alias("Distinct_Items_Supplied"),
            F.count_distinct(S.ITEM_TYPE).alias("Distinct_Item_Types"),
            sum2(c(S.TOTAL_SALES)).alias("Total_Sales_By_Supplier"),
        )
        .orderBy(c("Distinct_Items_Supplied").desc(), *_asc(S.SUPPLIER))
    )


def top_supplier_item_types(sales: DataFrame, k: int = 20) -> DataFrame:
    """The k (supplier, item type) pairs with the highest totals; the mean is per row."""
    return (
        sales.groupBy(S.SUPPLIER, S.ITEM_TYPE)
        .agg(
            sum2(c(S.TOTAL_SALES)).alias("Total_Sales"),
            F.count_distinct(S.ITEM_CODE).alias("Distinct_Items"),
            exact_mean(c(S.TOTAL_SALES)).alias("Avg_Sales_Per_Item"),
        )
        .orderBy(c("Total_Sales").desc(), *_asc(S.SUPPLIER, S.ITEM_TYPE))
        .limit(k)
    )


def summary_kpis(sales: DataFrame) -> DataFrame:
    """Overall sales, distinct items and distinct suppliers in one aggregate."""
    return sales.agg(
        sum2(c(S.TOTAL_SALES)).alias("Overall_Sales"),
        F.count_distinct(S.ITEM_CODE).alias("Unique_Items"),
        F.count_distinct(S.SUPPLIER).alias("Unique_Suppliers"),
    )


# Folder names of the sixteen exported reports, in export order, and the report behind each.
EXPORTED_REPORTS = {
    "Overall_Metrics": overall_metrics,
    "Yearly_Sales": yearly_sales,
    "Monthly_Sales": monthly_sales,
    "Year_Monthly_Sales": year_month_sales,
    "Top_Suppliers": top_suppliers,
    "Top_Items": top_items,
    "Item_Type_Sales": item_type_sales,
    "Bottom_Items": bottom_items,
    "Top_Items_Per_Year": top_items_per_year,
    "Month_Growth": month_over_month_growth,
    "Cummulative_Sales": cumulative_sales,
    "Sales_Comparison": channel_comparison,
    "Channel_By_Item_Type": channel_by_item_type,
    "Transfer_Analysis": transfer_analysis,
    "Item_Per_Supplier": items_per_supplier,
    "Top_Supplier_Item_Combinations": top_supplier_item_types,
}

#: Reports that the whole run computes but does not export as CSV.
INTERNAL_REPORTS = {
    "Sales_Distribution": sales_distribution,
    "Supplier_Market_Share": supplier_market_share,
    "Top_Suppliers_Per_Year": top_suppliers_per_year,
    "Summary_KPIs": summary_kpis,
}

ALL_REPORTS = {
    "overall_metrics": overall_metrics,
    "sales_distribution": sales_distribution,
    "yearly_sales": yearly_sales,
    "monthly_sales": monthly_sales,
    "year_month_sales": year_month_sales,
    "top_suppliers": top_suppliers,
    "supplier_market_share": supplier_market_share,
    "top_items": top_items,
    "item_type_sales": item_type_sales,
    "bottom_items": bottom_items,
    "top_items_per_year": top_items_per_year,
    "top_suppliers_per_year": top_suppliers_per_year,
    "month_over_month_growth": month_over_month_growth,
    "cumulative_sales": cumulative_sales,
    "channel_comparison": channel_comparison,
    "channel_by_item_type": channel_by_item_type,
    "transfer_analysis": transfer_analysis,
    "items_per_supplier": items_per_supplier,
    "top_supplier_item_types": top_supplier_item_types,
    "summary_kpis": summary_kpis,
}


# DuckDB statements over the view ``sales_history`` that state each report's
# result; they are test oracles and follow the same rounding rules.
def _s2(x: str) -> str:
    return f"CAST(round(sum(CAST({x} AS DECIMAL(18,2))), 2) AS DOUBLE)"


def _avg2(x: str) -> str:
    return f"(round(sum(round({x} * 100)) / count({x})) / 100)"


def _pct(a: str, b: str) -> str:
    return f"(round({a} / nullif({b}, 0) * 100, 2) + 0.0)"


_WITH_CLEAN = f"WITH clean AS ({CLEAN_SALES_ROWS_SQL})\n"

OVERALL_METRICS_SQL = _WITH_CLEAN + f"""
SELECT {_s2('RETAIL_SALES')} AS Total_Retail_Sales, {_s2('WAREHOUSE_SALES')} AS Total_Warehouse_Sales,
       {_s2('TOTAL_SALES')} AS Total_Sales, {_s2('RETAIL_TRANSFERS')} AS Total_Retail_Transfers,
       count(DISTINCT ITEM_CODE) AS Distinct_Items_Sold, count(DISTINCT SUPPLIER) AS Distinct_Suppliers,
       count(DISTINCT ITEM_TYPE) AS Distinct_Item_Types, count(*) AS Total_Records
FROM clean"""

SALES_DISTRIBUTION_SQL = _WITH_CLEAN + f"""
SELECT {_avg2('RETAIL_SALES')} AS Avg_Retail_Sales, round(max(RETAIL_SALES), 2) AS Max_Retail_Sales,
       round(min(RETAIL_SALES), 2) AS Min_Retail_Sales, {_avg2('WAREHOUSE_SALES')} AS Avg_Warehouse_Sales,
       round(max(WAREHOUSE_SALES), 2) AS Max_Warehouse_Sales, round(min(WAREHOUSE_SALES), 2) AS Min_Warehouse
FROM clean"""

_PERIOD_MEASURES = f"""{_s2('RETAIL_SALES')} AS Total_Retail_Sales, {_s2('WAREHOUSE_SALES')} AS Total_Warehouse_Sales,
       {_s2('TOTAL_SALES')} AS Total_Sales, count(DISTINCT ITEM_CODE) AS Distinct_Items_Sold, count(*) AS Total_Records"""

YEARLY_SALES_SQL = _WITH_CLEAN + f"SELECT YEAR, {_PERIOD_MEASURES} FROM clean GROUP BY YEAR ORDER BY YEAR"

MONTHLY_SALES_SQL = _WITH_CLEAN + f"SELECT MONTH, {_PERIOD_MEASURES} FROM clean GROUP BY MONTH ORDER BY MONTH"

YEAR_MONTH_SALES_SQL = _WITH_CLEAN + f"""
SELECT YEAR_MONTH, YEAR, MONTH, {_PERIOD_MEASURES}
FROM clean GROUP BY YEAR_MONTH, YEAR, MONTH ORDER BY YEAR, MONTH"""

TOP_SUPPLIERS_SQL = _WITH_CLEAN + f"""
SELECT SUPPLIER, {_s2('TOTAL_SALES')} AS Total_Sales, {_s2('RETAIL_SALES')} AS Total_Retail_Sales,
       {_s2('WAREHOUSE_SALES')} AS Total_Warehouse_Sales, count(DISTINCT ITEM_CODE) AS Distinct_Items_Sold,
       count(*) AS Total_Records
FROM clean GROUP BY SUPPLIER
ORDER BY Total_Sales DESC, SUPPLIER ASC NULLS FIRST LIMIT 20"""

SUPPLIER_MARKET_SHARE_SQL = _WITH_CLEAN + f"""
SELECT SUPPLIER, Supplier_Sales, {_pct('Supplier_Sales', '(SELECT CAST(sum(CAST(TOTAL_SALES AS DECIMAL(18,2))) AS DOUBLE) FROM clean)')} AS Market_Share_Percent
FROM (SELECT SUPPLIER, {_s2('TOTAL_SALES')} AS Supplier_Sales FROM clean GROUP BY SUPPLIER) AS s
ORDER BY Market_Share_Percent DESC NULLS LAST, Supplier_Sales DESC, SUPPLIER ASC NULLS FIRST LIMIT 20"""

_ITEM_KEY_SQL = "ITEM_CODE, ITEM_DESCRIPTION, ITEM_TYPE, SUPPLIER"
_ITEM_ORDER_SQL = ("ITEM_CODE ASC NULLS FIRST, ITEM_DESCRIPTION ASC NULLS FIRST, "
                   "ITEM_TYPE ASC NULLS FIRST, SUPPLIER ASC NULLS FIRST")

TOP_ITEMS_SQL = _WITH_CLEAN + f"""
SELECT {_ITEM_KEY_SQL}, {_s2('TOTAL_SALES')} AS Total_Sales, {_s2('RETAIL_SALES')} AS Total_Retail_Sales,
       {_s2('WAREHOUSE_SALES')} AS Total_Warehouse_Sales, {_avg2('RETAIL_SALES')} AS Avg_Retail_Sales
FROM clean GROUP BY {_ITEM_KEY_SQL}
ORDER BY Total_Sales DESC, {_ITEM_ORDER_SQL} LIMIT 20"""

ITEM_TYPE_SALES_SQL = _WITH_CLEAN + f"""
SELECT ITEM_TYPE, {_s2('TOTAL_SALES')} AS Total_Sales, {_s2('RETAIL_SALES')} AS Total_Retail_Sales,
       {_s2('WAREHOUSE_SALES')} AS Total_Warehouse_Sales, count(DISTINCT ITEM_CODE) AS Distinct_Items,
       count(DISTINCT SUPPLIER) AS Distinct_Suppliers
FROM clean GROUP BY ITEM_TYPE ORDER BY Total_Sales DESC, ITEM_TYPE ASC NULLS FIRST"""

BOTTOM_ITEMS_SQL = _WITH_CLEAN + f"""
SELECT {_ITEM_KEY_SQL}, {_s2('TOTAL_SALES')} AS Total_Sales
FROM clean GROUP BY {_ITEM_KEY_SQL}
ORDER BY Total_Sales ASC, {_ITEM_ORDER_SQL} LIMIT 10"""

_CLEAN_COLUMNS_SQL = ", ".join(S.CLEAN_COLUMNS)
_ROW_TIE_BREAK_SQL = ", ".join(
    f"{n} ASC NULLS FIRST" for n in S.CLEAN_COLUMNS if n not in (S.YEAR, S.TOTAL_SALES)
)

TOP_ITEMS_PER_YEAR_SQL = _WITH_CLEAN + f"""
SELECT {_CLEAN_COLUMNS_SQL}, Sales_Rank, Sales_Dense_Rank,
       CAST(row_number() OVER (PARTITION BY YEAR ORDER BY TOTAL_SALES DESC, {_ROW_TIE_BREAK_SQL}) AS INTEGER) AS Sales_Row_Number
FROM (SELECT {_CLEAN_COLUMNS_SQL},
             CAST(rank() OVER (PARTITION BY YEAR ORDER BY TOTAL_SALES DESC) AS INTEGER) AS Sales_Rank,
             CAST(dense_rank() OVER (PARTITION BY YEAR ORDER BY TOTAL_SALES DESC) AS INTEGER) AS Sales_Dense_Rank
      FROM clean) AS ranked
WHERE Sales_Rank <= 10"""

TOP_SUPPLIERS_PER_YEAR_SQL = _WITH_CLEAN + f"""
SELECT * FROM (
  SELECT YEAR, SUPPLIER, Total_Sales,
         CAST(rank() OVER (PARTITION BY YEAR ORDER BY Total_Sales DESC) AS INTEGER) AS Supplier_Rank
  FROM (SELECT YEAR, SUPPLIER, {_s2('TOTAL_SALES')} AS Total_Sales FROM clean GROUP BY YEAR, SUPPLIER) AS t
) AS r WHERE Supplier_Rank <= 5 ORDER BY YEAR, Supplier_Rank, SUPPLIER ASC NULLS FIRST"""

_MONTHLY_SQL = "SELECT YEAR, MONTH, round(sum(CAST(TOTAL_SALES AS DECIMAL(18,2))), 2) AS m FROM clean GROUP BY YEAR, MONTH"

MONTH_OVER_MONTH_GROWTH_SQL = _WITH_CLEAN + f"""
SELECT YEAR, MONTH, CAST(YEAR AS VARCHAR) || '-' || CAST(MONTH AS VARCHAR) AS YEAR_MONTH,
       Monthly_Sales, Prev_Month_Sales,
       (round((Monthly_Sales - Prev_Month_Sales) / nullif(Prev_Month_Sales, 0) * 100, 2) + 0.0) AS MoM_Growth
FROM (SELECT YEAR, MONTH, CAST(m AS DOUBLE) AS Monthly_Sales,
             lag(CAST(m AS DOUBLE)) OVER (ORDER BY YEAR, MONTH) AS Prev_Month_Sales
      FROM ({_MONTHLY_SQL}) AS mm) AS g
ORDER BY YEAR, MONTH"""

CUMULATIVE_SALES_SQL = _WITH_CLEAN + f"""
SELECT YEAR, MONTH, CAST(m AS DOUBLE) AS Monthly_Sales,
       CAST(round(sum(m) OVER (PARTITION BY YEAR ORDER BY MONTH ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS Cummulative_Sales
FROM ({_MONTHLY_SQL}) AS mm ORDER BY YEAR, MONTH"""

CHANNEL_COMPARISON_SQL = _WITH_CLEAN + f"""
SELECT r AS Total_Retail_Sales, w AS Total_Warehouse_Sales, t AS Total_Transfers, {_pct('r', 'r + w')} AS Retail_Percentage
FROM (SELECT {_s2('RETAIL_SALES')} AS r, {_s2('WAREHOUSE_SALES')} AS w, {_s2('RETAIL_TRANSFERS')} AS t FROM clean) AS a"""

CHANNEL_BY_ITEM_TYPE_SQL = _WITH_CLEAN + f"""
SELECT ITEM_TYPE, r AS Total_Retail_Sales, w AS Total_Warehouse_Sales, {_pct('r', 'r + w')} AS Retail_Percentage
FROM (SELECT ITEM_TYPE, {_s2('RETAIL_SALES')} AS r, {_s2('WAREHOUSE_SALES')} AS w FROM clean GROUP BY ITEM_TYPE) AS a
ORDER BY Total_Retail_Sales DESC, ITEM_TYPE ASC NULLS FIRST"""

TRANSFER_ANALYSIS_SQL = _WITH_CLEAN + f"""
SELECT ITEM_TYPE, {_s2('RETAIL_TRANSFERS')} AS Total_Retail_Transfers, count(*) AS Transfer_Records,
       {_avg2('RETAIL_TRANSFERS')} AS Avg_Transfers_Per_Record
FROM clean WHERE RETAIL_TRANSFERS > 0 GROUP BY ITEM_TYPE
ORDER BY Total_Retail_Transfers DESC, ITEM_TYPE ASC NULLS FIRST"""

ITEMS_PER_SUPPLIER_SQL = _WITH_CLEAN + f"""
SELECT SUPPLIER, count(DISTINCT ITEM_CODE) AS Distinct_Items_Supplied, count(DISTINCT ITEM_TYPE) AS Distinct_Item_Types,
       {_s2('TOTAL_SALES')} AS Total_Sales_By_Supplier
FROM clean GROUP BY SUPPLIER ORDER BY Distinct_Items_Supplied DESC, SUPPLIER ASC NULLS FIRST"""

TOP_SUPPLIER_ITEM_TYPES_SQL = _WITH_CLEAN + f"""
SELECT SUPPLIER, ITEM_TYPE, {_s2('TOTAL_SALES')} AS Total_Sales, count(DISTINCT ITEM_CODE) AS Distinct_Items,
       {_avg2('TOTAL_SALES')} AS Avg_Sales_Per_Item
FROM clean GROUP BY SUPPLIER, ITEM_TYPE
ORDER BY Total_Sales DESC, SUPPLIER ASC NULLS FIRST, ITEM_TYPE ASC NULLS FIRST LIMIT 20"""

SUMMARY_KPIS_SQL = _WITH_CLEAN + f"""
SELECT {_s2('TOTAL_SALES')} AS Overall_Sales, count(DISTINCT ITEM_CODE) AS Unique_Items,
       count(DISTINCT SUPPLIER) AS Unique_Suppliers
FROM clean"""
