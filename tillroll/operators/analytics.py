"""Derived sales analytics over the cleaned fact table.

Item life cycles and gaps, Pareto classes, supplier profiles, channel mix,
concentration, period-over-period growth, rolling and seasonal views, a
month dashboard and a year/type roll-up. Every function takes the output of
``clean_sales`` and returns a lazy DataFrame.

Scale notes: each view aggregates the fact table first (partial aggregation
before the shuffle) and runs windows over the aggregated rows only. Windows
are partitioned by a supplier, type or item, whose aggregated row count is
bounded by the month span. Joins against month or year tables carry no
broadcast hint: adaptive execution measures them at run time and broadcasts
them when small (they are bounded by the calendar span), falling back to a
sort-merge join otherwise. Orders over all items or all suppliers use
``tillroll.operators.ordering``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.functions.money import growth_percent, money_sum, rounded, sum2
from tillroll.operators.ordering import prefix_sums, rank_desc

c = F.col


_MONTH_SPAN = 1 << 32
_MONTH_OFFSET = 1 << 31


def _ym_code(year: Column, month: Column) -> Column:
    """(year, month) as one long ordered like the pair; min/max stay hash aggregates."""
    return year.cast("long") * _MONTH_SPAN + (month.cast("long") + _MONTH_OFFSET)


def _ym_year(code: Column) -> Column:
    return F.floor(code / _MONTH_SPAN).cast("int")


def _ym_month(code: Column) -> Column:
    return (code - F.floor(code / _MONTH_SPAN) * _MONTH_SPAN - _MONTH_OFFSET).cast("int")


def _valid_months(sales: DataFrame) -> DataFrame:
    return sales.filter(c(S.MONTH).between(1, 12))


def _month_index(df: DataFrame) -> Column:
    return c(S.YEAR) * 12 + c(S.MONTH) - 1


def _exact_total() -> Column:
    return money_sum(c(S.TOTAL_SALES))


def _pct100(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``round(100 * numerator / denominator, places)``; NULL for a zero divisor."""
    return F.round(F.try_divide(numerator * 100.0, denominator), places)


def item_lifecycle(sales: DataFrame) -> DataFrame:
    """Per item code: first and last month, months active, suppliers, total sales."""
    ym = _ym_code(c(S.YEAR), c(S.MONTH))
    return sales.groupBy(S.ITEM_CODE).agg(
        F.min(ym).alias("_first"),
        F.max(ym).alias("_last"),
        F.count_distinct(ym).alias("Months_Active"),
        F.count_distinct(S.SUPPLIER).alias("Suppliers"),
        sum2(c(S.TOTAL_SALES)).alias("Total_Sales"),
    ).select(
        S.ITEM_CODE,
        _ym_year(c("_first")).alias("First_Year"),
        _ym_month(c("_first")).alias("First_Month"),
        _ym_year(c("_last")).alias("Last_Year"),
        _ym_month(c("_last")).alias("Last_Month"),
        "Months_Active",
        "Suppliers",
        "Total_Sales",
    )


def item_month_gaps(sales: DataFrame) -> DataFrame:
    """Per item code: calendar months spanned, months active and months missing."""
    idx = _month_index(sales)
    return (
        _valid_months(sales)
        .groupBy(S.ITEM_CODE)
        .agg(
            (F.max(idx) - F.min(idx) + 1).cast("long").alias("Span_Months"),
            F.count_distinct(_ym_code(c(S.YEAR), c(S.MONTH))).alias("Active_Months"),
        )
        .withColumn("Missing_Months", c("Span_Months") - c("Active_Months"))
    )


def item_abc_class(sales: DataFrame) -> DataFrame:
    """Pareto classes: A up to 80% cumulative share, B up to 95%, C beyond."""
    items = sales.groupBy(S.ITEM_CODE).agg(F.round(_exact_total(), 2).alias("_total"))
    grand = items.agg(F.sum("_total")).scalar()
    order = [c("_total").desc(), c(S.ITEM_CODE).asc()]
    running = prefix_sums(items, order, {"_cum": c("_total")})
    share = F.round(F.try_divide(c("_cum").cast("double") * 100.0, grand.cast("double")), 2)
    share = F.when(grand > 0, share)
    return running.select(
        S.ITEM_CODE,
        c("_total").cast("double").alias("Total_Sales"),
        share.alias("Cum_Share_Percent"),
    ).withColumn(
        "Class",
        F.when(c("Cum_Share_Percent") <= 80, "A")
        .when(c("Cum_Share_Percent") <= 95, "B")
        .when(c("Cum_Share_Percent").isNotNull(), "C"),
    )


def top_items_per_type(sales: DataFrame, k: int = 5) -> DataFrame:
    """The k best-selling item codes of each item type, ties kept."""
    by_total = Window.partitionBy(S.ITEM_TYPE).orderBy(c("Total_Sales").desc())
    return (
        sales.groupBy(S.ITEM_TYPE, S.ITEM_CODE)
        .agg(sum2(c(S.TOTAL_SALES)).alias("Total_Sales"))
        .withColumn("Type_Rank", F.rank().over(by_total))
        .filter(c("Type_Rank") <= k)
    )


def supplier_channel_mix(sales: DataFrame) -> DataFrame:
    """Per supplier: channel sums, retail share of sales and transfers over retail."""
    return (
        sales.groupBy(S.SUPPLIER)
        .agg(
            sum2(c(S.RETAIL_SALES)).alias("Retail_Sales"),
            sum2(c(S.WAREHOUSE_SALES)).alias("Warehouse_Sales"),
            sum2(c(S.RETAIL_TRANSFERS)).alias("Retail_Transfers"),
        )
        .withColumn("Retail_Percentage", _pct100(c("Retail_Sales"), c("Retail_Sales") + c("Warehouse_Sales")))
        .withColumn("Transfer_Ratio", _pct100(c("Retail_Transfers"), c("Retail_Sales")))
    )


def _supplier_concentration(sales: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys``: supplier count, Herfindahl index and the top supplier's share.

    Each SUPPLIER value, NULL included, is one supplier with its exact total s;
    T is the exact total of the group. HHI = sum of (100 * s / T)^2.
    """
    per_supplier = sales.groupBy(*keys, S.SUPPLIER).agg(_exact_total().cast("double").alias("_s"))
    per_group = sales.groupBy(*keys).agg(_exact_total().cast("double").alias("_t"))
    share = F.try_divide(c("_s") * 100.0, c("_t"))
    joined = per_supplier.join(per_group, [per_supplier[k].eqNullSafe(per_group[k]) for k in keys]).select(
        *[per_supplier[k] for k in keys], "_s", "_t"
    )
    return joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("Suppliers"),
        F.sum(share * share).alias("_hhi"),
        F.max("_s").alias("_top"),
        F.first("_t").alias("_t"),
    ).select(
        *keys,
        "Suppliers",
        F.when(c("_t") != 0, F.round(c("_hhi"), 2)).alias("HHI"),
        _pct100(c("_top"), c("_t")).alias("Top_Share_Percent"),
    )


def supplier_concentration_by_year(sales: DataFrame) -> DataFrame:
    """Per year: supplier count, Herfindahl index and the top supplier's share."""
    return _supplier_concentration(sales, S.YEAR)


def supplier_concentration_by_type(sales: DataFrame) -> DataFrame:
    """Per item type and year: how much the type's sales depend on few suppliers."""
    return _supplier_concentration(sales, S.ITEM_TYPE, S.YEAR)


def net_retail_by_supplier(sales: DataFrame) -> DataFrame:
    """Per supplier and year: retail sales, transfers and net retail sales."""
    return sales.groupBy(S.SUPPLIER, S.YEAR).agg(
        sum2(c(S.RETAIL_SALES)).alias("Retail_Sales"),
        sum2(c(S.RETAIL_TRANSFERS)).alias("Retail_Transfers"),
        sum2(c(S.NET_RETAIL_SALES)).alias("Net_Retail_Sales"),
    )


def supplier_scorecard(sales: DataFrame) -> DataFrame:
    """One profile row per supplier: totals, breadth, share, rank, years, latest-year sales."""
    grand = sales.agg(_exact_total().cast("double")).scalar()
    latest_year = sales.agg(F.max(S.YEAR)).scalar()
    profile = sales.groupBy(S.SUPPLIER).agg(
        sum2(c(S.TOTAL_SALES)).alias("Total_Sales"),
        F.count_distinct(S.ITEM_CODE).alias("Items"),
        F.count_distinct(S.ITEM_TYPE).alias("Item_Types"),
        F.count(F.lit(1)).alias("Records"),
        F.min(S.YEAR).alias("First_Year"),
        F.max(S.YEAR).alias("Last_Year"),
        money_sum(F.when(c(S.YEAR) == latest_year, c(S.TOTAL_SALES))).alias("_latest"),
    )
    profile = profile.withColumn("Market_Share_Percent", _pct100(c("Total_Sales"), grand))
    ranked = rank_desc(profile, "Total_Sales", "Sales_Rank")
    return ranked.select(
        S.SUPPLIER, "Total_Sales", "Items", "Item_Types", "Records", "First_Year", "Last_Year",
        "Market_Share_Percent", "Sales_Rank",
        F.coalesce(c("_latest").cast("double"), F.lit(0.0)).alias("Latest_Year_Sales"),
    )


def warehouse_only_items(sales: DataFrame) -> DataFrame:
    """Item codes with no retail sales on any row and a positive warehouse total."""
    return (
        sales.groupBy(S.ITEM_CODE)
        .agg(
            F.count_if(c(S.RETAIL_SALES) != 0).alias("_retail_rows"),
            sum2(c(S.WAREHOUSE_SALES)).alias("Total_Warehouse_Sales"),
            F.count(F.lit(1)).alias("Records"),
            F.count_distinct(S.SUPPLIER).alias("Suppliers"),
        )
        .filter((c("_retail_rows") == 0) & (c("Total_Warehouse_Sales") > 0))
        .drop("_retail_rows")
    )


def _monthly(sales: DataFrame, *keys: str) -> DataFrame:
    """Exact rounded TOTAL_SALES per keys and month, kept as DECIMAL in ``_m``."""
    return sales.groupBy(*keys, S.YEAR, S.MONTH).agg(F.round(_exact_total(), 2).alias("_m"))


def supplier_month_over_month(sales: DataFrame) -> DataFrame:
    """Per supplier and month present: sales, its previous present month's sales, change."""
    prior = Window.partitionBy(S.SUPPLIER).orderBy(S.YEAR, S.MONTH)
    return (
        _monthly(sales, S.SUPPLIER)
        .withColumn("Monthly_Sales", c("_m").cast("double"))
        .withColumn("Prev_Month_Sales", F.lag("Monthly_Sales").over(prior))
        .withColumn("MoM_Growth", growth_percent(c("Monthly_Sales"), c("Prev_Month_Sales")))
        .select(S.SUPPLIER, S.YEAR, S.MONTH, "Monthly_Sales", "Prev_Month_Sales", "MoM_Growth")
    )


def _with_prior_year(df: DataFrame, keys: tuple[str, ...], value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the same keys one YEAR earlier, NULL when absent."""
    prior = df.select(
        *[c(k).alias(f"_p{k}") for k in keys],
        (c(S.YEAR) + 1).alias("_pYEAR"),
        c(value).alias(out),
    )
    cond = [df[k].eqNullSafe(prior[f"_p{k}"]) for k in keys] + [df[S.YEAR] == prior["_pYEAR"]]
    return df.join(prior, cond, "left").drop(*[f"_p{k}" for k in keys], "_pYEAR")


def year_over_year_by_month(sales: DataFrame) -> DataFrame:
    """Each month's sales against the same month of the previous year."""
    monthly = _monthly(sales).select(S.YEAR, S.MONTH, c("_m").cast("double").alias("Monthly_Sales"))
    return (
        _with_prior_year(monthly, (S.MONTH,), "Monthly_Sales", "Prior_Year_Sales")
        .withColumn("YoY_Growth", growth_percent(c("Monthly_Sales"), c("Prior_Year_Sales")))
        .select(S.YEAR, S.MONTH, "Monthly_Sales", "Prior_Year_Sales", "YoY_Growth")
    )


def rolling_three_month_sales(sales: DataFrame) -> DataFrame:
    """Per item type and month: the month's sales and the trailing three calendar months."""
    trailing = Window.partitionBy(S.ITEM_TYPE).orderBy("_idx").rangeBetween(-2, 0)
    monthly = _valid_months(sales).groupBy(S.ITEM_TYPE, S.YEAR, S.MONTH).agg(_exact_total().alias("_x"))
    return monthly.withColumn("_idx", _month_index(monthly)).select(
        S.ITEM_TYPE,
        S.YEAR,
        S.MONTH,
        rounded(c("_x")).alias("Monthly_Sales"),
        rounded(F.sum("_x").over(trailing)).alias("Rolling_3M_Sales"),
    )


def item_type_monthly_share(sales: DataFrame) -> DataFrame:
    """Each item type's share of every month's total sales."""
    per_type = _monthly(sales, S.ITEM_TYPE).withColumn("Type_Sales", c("_m").cast("double")).drop("_m")
    per_month = _monthly(sales).withColumn("Month_Sales", c("_m").cast("double")).drop("_m")
    return (
        per_type.join(per_month, [S.YEAR, S.MONTH])
        .withColumn("Share_Percent", _pct100(c("Type_Sales"), c("Month_Sales")))
        .select(S.YEAR, S.MONTH, S.ITEM_TYPE, "Type_Sales", "Month_Sales", "Share_Percent")
    )


def seasonality_index_by_type(sales: DataFrame) -> DataFrame:
    """Per item type and calendar month: mean monthly sales and its ratio to the type's mean month."""
    monthly = _valid_months(sales).groupBy(S.ITEM_TYPE, S.YEAR, S.MONTH).agg(_exact_total().alias("_x"))
    per_type = monthly.groupBy(S.ITEM_TYPE).agg(
        (F.sum("_x").cast("double") / F.count(F.lit(1))).alias("_type_mean")
    )
    per_month = monthly.groupBy(S.ITEM_TYPE, S.MONTH).agg(
        F.sum("_x").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    cents = (c("_sum") * 100).cast("decimal(38,0)")
    whole = F.call_function("div", F.abs(cents) * 2 + c("_n"), c("_n") * 2)
    month_avg = F.when(cents < 0, -whole).otherwise(whole).cast("double") / 100.0
    month_mean = c("_sum").cast("double") / c("_n")
    return per_month.join(per_type, per_month[S.ITEM_TYPE].eqNullSafe(per_type[S.ITEM_TYPE])).select(
        per_month[S.ITEM_TYPE],
        S.MONTH,
        month_avg.alias("Month_Avg"),
        F.round(F.try_divide(month_mean, c("_type_mean")), 4).alias("Seasonality_Index"),
    )


def monthly_kpi_dashboard(sales: DataFrame) -> DataFrame:
    """One row per month: channel totals, activity counts, year to date, MoM and YoY growth."""
    ytd = Window.partitionBy(S.YEAR).orderBy(S.MONTH).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chrono = Window.orderBy(S.YEAR, S.MONTH)
    months = sales.groupBy(S.YEAR, S.MONTH).agg(
        sum2(c(S.RETAIL_SALES)).alias("Retail_Sales"),
        sum2(c(S.WAREHOUSE_SALES)).alias("Warehouse_Sales"),
        F.round(_exact_total(), 2).alias("_m"),
        F.count_distinct(S.ITEM_CODE).alias("Distinct_Items"),
        F.count_distinct(S.SUPPLIER).alias("Distinct_Suppliers"),
        F.count(F.lit(1)).alias("Total_Records"),
    )
    months = (
        months.withColumn("Monthly_Sales", c("_m").cast("double"))
        .withColumn("YTD_Sales", rounded(F.sum("_m").over(ytd)))
        .withColumn("_prev", F.lag("Monthly_Sales").over(chrono))
        .withColumn("MoM_Growth", F.round(F.try_divide(c("Monthly_Sales") - c("_prev"), c("_prev")) * 100.0, 2))
    )
    return (
        _with_prior_year(months, (S.MONTH,), "Monthly_Sales", "_prior")
        .withColumn("YoY_Growth", growth_percent(c("Monthly_Sales"), c("_prior")))
        .select(S.YEAR, S.MONTH, "Retail_Sales", "Warehouse_Sales", "Monthly_Sales", "Distinct_Items",
                "Distinct_Suppliers", "Total_Records", "YTD_Sales", "MoM_Growth", "YoY_Growth")
        .orderBy(S.YEAR, S.MONTH)
    )


def sales_rollup_year_type(sales: DataFrame) -> DataFrame:
    """Total sales and rows by (year, type), by year and overall, in one result.

    The fact table is aggregated once to (year, type); the roll-up then runs on
    those few rows, which is exact because the partial sums are decimals.
    """
    base = sales.groupBy(S.YEAR, S.ITEM_TYPE).agg(_exact_total().alias("_x"), F.count(F.lit(1)).alias("_n"))
    level = F.grouping_id()
    return base.rollup(S.YEAR, S.ITEM_TYPE).agg(
        level.alias("_g"), rounded(F.sum("_x")).alias("Total_Sales"), F.sum("_n").alias("Total_Records")
    ).select(
        F.when(c("_g") == 0, "year_type").when(c("_g") == 1, "year").otherwise("all").alias("LEVEL"),
        S.YEAR,
        S.ITEM_TYPE,
        "Total_Sales",
        "Total_Records",
    )


def cumulative_sales_by_supplier(sales: DataFrame) -> DataFrame:
    """Per supplier and month present: the month's sales and the supplier's year to date."""
    ytd = (
        Window.partitionBy(S.SUPPLIER, S.YEAR)
        .orderBy(S.MONTH)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return _monthly(sales, S.SUPPLIER).select(
        S.SUPPLIER, S.YEAR, S.MONTH, c("_m").cast("double").alias("Monthly_Sales"),
        rounded(F.sum("_m").over(ytd)).alias("YTD_Sales"),
    )


def _supplier_years(sales: DataFrame) -> DataFrame:
    return sales.groupBy(S.SUPPLIER, S.YEAR).agg(sum2(c(S.TOTAL_SALES)).alias("Total_Sales"))


def supplier_yearly_growth(sales: DataFrame) -> DataFrame:
    """Per supplier and year: sales, the previous year's sales and the growth."""
    return (
        _with_prior_year(_supplier_years(sales), (S.SUPPLIER,), "Total_Sales", "Prev_Year_Sales")
        .withColumn("YoY_Growth", growth_percent(c("Total_Sales"), c("Prev_Year_Sales")))
        .select(S.SUPPLIER, S.YEAR, "Total_Sales", "Prev_Year_Sales", "YoY_Growth")
    )


def supplier_rank_movement(sales: DataFrame) -> DataFrame:
    """Per year and supplier: sales rank within the year and the move since the year before."""
    ranked = rank_desc(_supplier_years(sales), "Total_Sales", "Sales_Rank", by=(S.YEAR,))
    return (
        _with_prior_year(ranked, (S.SUPPLIER,), "Sales_Rank", "Prev_Rank")
        .withColumn("Rank_Change", (c("Prev_Rank") - c("Sales_Rank")).cast("int"))
        .select(S.YEAR, S.SUPPLIER, "Total_Sales", "Sales_Rank", "Prev_Rank", "Rank_Change")
    )


def new_and_discontinued_items(sales: DataFrame) -> DataFrame:
    """Per month: items active, items seen for the first time and for the last time."""
    ym = _ym_code(c(S.YEAR), c(S.MONTH))
    spans = sales.groupBy(S.ITEM_CODE).agg(F.min(ym).alias("_first"), F.max(ym).alias("_last"))
    firsts = spans.groupBy(_ym_year(c("_first")).alias(S.YEAR), _ym_month(c("_first")).alias(S.MONTH)).agg(
        F.count(F.lit(1)).alias("New_Items")
    )
    lasts = spans.groupBy(_ym_year(c("_last")).alias(S.YEAR), _ym_month(c("_last")).alias(S.MONTH)).agg(
        F.count(F.lit(1)).alias("Last_Seen_Items")
    )
    active = sales.groupBy(S.YEAR, S.MONTH).agg(F.count_distinct(S.ITEM_CODE).alias("Active_Items"))
    return (
        active.join(firsts, [S.YEAR, S.MONTH], "left")
        .join(lasts, [S.YEAR, S.MONTH], "left")
        .select(
            S.YEAR, S.MONTH, "Active_Items",
            F.coalesce(c("New_Items"), F.lit(0)).alias("New_Items"),
            F.coalesce(c("Last_Seen_Items"), F.lit(0)).alias("Last_Seen_Items"),
        )
    )


def supplier_item_migration(sales: DataFrame) -> DataFrame:
    """Items that moved from one supplier to another, with the month of the move.

    Supplier names are compared by their case- and space-insensitive key. Per
    item and supplier the active span is its first to last month; a move is a
    pair of consecutive spans (by first month) where the earlier supplier's
    last month precedes the later supplier's first month. Sales before and
    after are the item's exact totals with the two suppliers.
    """
    from tillroll.functions.text import name_key

    ym = _ym_code(c(S.YEAR), c(S.MONTH))
    spans = (
        sales.filter(c(S.SUPPLIER).isNotNull())
        .withColumn("_supplier", name_key(c(S.SUPPLIER)))
        .groupBy(S.ITEM_CODE, "_supplier")
        .agg(F.min(ym).alias("_first"), F.max(ym).alias("_last"), money_sum(c(S.TOTAL_SALES)).alias("_sales"))
    )
    by_start = Window.partitionBy(S.ITEM_CODE).orderBy("_first", "_supplier")
    moves = (
        spans.withColumn("_prev_supplier", F.lag("_supplier").over(by_start))
        .withColumn("_prev_last", F.lag("_last").over(by_start))
        .withColumn("_prev_sales", F.lag("_sales").over(by_start))
        .filter(c("_prev_last") < c("_first"))
    )
    return moves.select(
        S.ITEM_CODE,
        c("_prev_supplier").alias("FROM_SUPPLIER"),
        c("_supplier").alias("TO_SUPPLIER"),
        _ym_year(c("_first")).alias("MOVE_YEAR"),
        _ym_month(c("_first")).alias("MOVE_MONTH"),
        rounded(c("_prev_sales")).alias("Sales_Before"),
        rounded(c("_sales")).alias("Sales_After"),
    )


def supplier_churn_by_year(sales: DataFrame) -> DataFrame:
    """Per year: active, new and lost suppliers, with the sales they bring or take away.

    Suppliers are compared by their case- and space-insensitive key (NULL
    excluded). New: first active in the year (its sales that year). Lost:
    active the year before but not in the year (its sales the year before).
    """
    from tillroll.functions.text import name_key

    yearly = (
        sales.filter(c(S.SUPPLIER).isNotNull())
        .groupBy(name_key(c(S.SUPPLIER)).alias("_key"), S.YEAR)
        .agg(money_sum(c(S.TOTAL_SALES)).alias("_sales"))
    )
    firsts = yearly.groupBy("_key").agg(F.min(S.YEAR).alias("_first"))
    active = yearly.join(firsts, "_key").groupBy(S.YEAR).agg(
        F.count(F.lit(1)).alias("Active_Suppliers"),
        F.count_if(c(S.YEAR) == c("_first")).alias("New_Suppliers"),
        F.sum(F.when(c(S.YEAR) == c("_first"), c("_sales"))).alias("_new_sales"),
    )
    following = yearly.select("_key", (c(S.YEAR) - 1).alias(S.YEAR))
    lost = (
        yearly.join(following, ["_key", S.YEAR], "left_anti")
        .select((c(S.YEAR) + 1).alias(S.YEAR), "_sales")
        .join(yearly.select(S.YEAR).distinct(), S.YEAR)
        .groupBy(S.YEAR)
        .agg(F.count(F.lit(1)).alias("Lost_Suppliers"), F.sum("_sales").alias("_lost_sales"))
    )
    zero = F.lit(0).cast("long")
    return active.join(lost, S.YEAR, "left").select(
        S.YEAR,
        "Active_Suppliers",
        "New_Suppliers",
        F.coalesce(c("Lost_Suppliers"), zero).alias("Lost_Suppliers"),
        F.coalesce(rounded(c("_new_sales")), F.lit(0.0)).alias("New_Supplier_Sales"),
        F.coalesce(rounded(c("_lost_sales")), F.lit(0.0)).alias("Lost_Supplier_Sales"),
    )


def item_assortment_turnover(sales: DataFrame) -> DataFrame:
    """Per month: how much is sold of items that had no row in the same month a year earlier.

    Months whose counterpart a year earlier has no rows at all give NULL, not 100 percent.
    """
    items = sales.groupBy(S.ITEM_CODE, S.YEAR, S.MONTH).agg(_exact_total().alias("_x"))
    same_month = Window.partitionBy(S.ITEM_CODE, S.MONTH).orderBy(S.YEAR)
    is_new = F.coalesce(F.lag(S.YEAR).over(same_month) != c(S.YEAR) - 1, F.lit(True))
    months = items.withColumn("_new", is_new).groupBy(S.YEAR, S.MONTH).agg(
        F.count(F.lit(1)).alias("Items"),
        rounded(F.sum("_x")).alias("Monthly_Sales"),
        F.count_if("_new").alias("_new_items"),
        F.coalesce(rounded(F.sum(F.when(c("_new"), c("_x")))), F.lit(0.0)).alias("_new_sales"),
    )
    comparable = F.lag(S.YEAR).over(Window.partitionBy(S.MONTH).orderBy(S.YEAR)) == c(S.YEAR) - 1
    return months.withColumn("_comparable", comparable).select(
        S.YEAR, S.MONTH, "Items", "Monthly_Sales",
        F.when(c("_comparable"), c("_new_items")).alias("New_Items"),
        F.when(c("_comparable"), c("_new_sales")).alias("New_Item_Sales"),
        F.when(c("_comparable"), F.try_divide(c("_new_sales") * 100.0, c("Monthly_Sales"))).alias("New_Share_Percent"),
    )


def transfer_buildup_by_item(current: DataFrame, min_months: int = 3) -> DataFrame:
    """Runs of at least ``min_months`` calendar months in which an item's transfers exceed its retail sales.

    ``current`` holds the latest version of every sales key. A month without
    rows ends a run; runs go on across year ends.
    """
    monthly = _valid_months(current).groupBy(S.ITEM_CODE, _month_index(current).alias("_at")).agg(
        money_sum(c(S.RETAIL_TRANSFERS)).alias("_in"), money_sum(c(S.RETAIL_SALES)).alias("_out"))
    place = F.row_number().over(Window.partitionBy(S.ITEM_CODE).orderBy("_at"))
    runs = monthly.filter(c("_in") > c("_out")).withColumn("_run", c("_at") - place).groupBy(S.ITEM_CODE, "_run").agg(
        F.min("_at").alias("_first"), F.max("_at").alias("_last"), F.count(F.lit(1)).alias("Months"),
        F.sum("_in").alias("_in"), F.sum("_out").alias("_out"))
    return runs.filter(c("Months") >= min_months).select(
        S.ITEM_CODE,
        F.floor(c("_first") / 12).cast("int").alias("First_Year"), (c("_first") % 12 + 1).cast("int").alias("First_Month"),
        F.floor(c("_last") / 12).cast("int").alias("Last_Year"), (c("_last") % 12 + 1).cast("int").alias("Last_Month"),
        "Months", rounded(c("_in")).alias("Retail_Transfers"), rounded(c("_out")).alias("Retail_Sales"),
        rounded(c("_in") - c("_out")).alias("Excess"),
    )


# DuckDB statements over the view ``sales_history`` stating each view's result (test oracles).
def _s2(x: str) -> str:
    return f"CAST(round(sum(CAST({x} AS DECIMAL(18,2))), 2) AS DOUBLE)"


def _exact(x: str) -> str:
    return f"sum(CAST({x} AS DECIMAL(18,2)))"


def _p100(a: str, b: str, places: int = 2) -> str:
    return f"(round(100 * {a} / nullif({b}, 0), {places}) + 0.0)"


def _growth(a: str, b: str) -> str:
    return f"(round(100 * ({a} - {b}) / nullif({b}, 0), 2) + 0.0)"


_WITH = "WITH clean AS ({clean})\n"


def _sql(body: str) -> str:
    from tillroll.operators.cleaning import CLEAN_SALES_ROWS_SQL

    return _WITH.format(clean=CLEAN_SALES_ROWS_SQL) + body


ITEM_LIFECYCLE_SQL = _sql(f"""
SELECT ITEM_CODE, CAST(f // 1000 AS INTEGER) AS First_Year, CAST(f % 1000 AS INTEGER) AS First_Month,
       CAST(l // 1000 AS INTEGER) AS Last_Year, CAST(l % 1000 AS INTEGER) AS Last_Month,
       Months_Active, Suppliers, Total_Sales
FROM (SELECT ITEM_CODE, min(YEAR * 1000 + MONTH) AS f, max(YEAR * 1000 + MONTH) AS l,
             count(DISTINCT (YEAR, MONTH)) AS Months_Active, count(DISTINCT SUPPLIER) AS Suppliers,
             {_s2('TOTAL_SALES')} AS Total_Sales
      FROM clean GROUP BY ITEM_CODE) AS t""")

ITEM_MONTH_GAPS_SQL = _sql("""
SELECT ITEM_CODE, Span_Months, Active_Months, Span_Months - Active_Months AS Missing_Months
FROM (SELECT ITEM_CODE, CAST(max(YEAR * 12 + MONTH - 1) - min(YEAR * 12 + MONTH - 1) + 1 AS BIGINT) AS Span_Months,
             count(DISTINCT (YEAR, MONTH)) AS Active_Months
      FROM clean WHERE MONTH BETWEEN 1 AND 12 GROUP BY ITEM_CODE) AS t""")

ITEM_ABC_CLASS_SQL = _sql("""
SELECT ITEM_CODE, Total_Sales, Cum_Share_Percent,
       CASE WHEN Cum_Share_Percent IS NULL THEN NULL WHEN Cum_Share_Percent <= 80 THEN 'A'
            WHEN Cum_Share_Percent <= 95 THEN 'B' ELSE 'C' END AS Class
FROM (SELECT ITEM_CODE, CAST(t AS DOUBLE) AS Total_Sales,
             CASE WHEN sum(t) OVER () > 0 THEN
               round(100 * CAST(sum(t) OVER (ORDER BY t DESC, ITEM_CODE ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
                     / CAST(sum(t) OVER () AS DOUBLE), 2) + 0.0 END AS Cum_Share_Percent
      FROM (SELECT ITEM_CODE, round(sum(CAST(TOTAL_SALES AS DECIMAL(18,2))), 2) AS t FROM clean GROUP BY ITEM_CODE) AS i) AS r""")

TOP_ITEMS_PER_TYPE_SQL = _sql(f"""
SELECT * FROM (
  SELECT ITEM_TYPE, ITEM_CODE, Total_Sales,
         CAST(rank() OVER (PARTITION BY ITEM_TYPE ORDER BY Total_Sales DESC) AS INTEGER) AS Type_Rank
  FROM (SELECT ITEM_TYPE, ITEM_CODE, {_s2('TOTAL_SALES')} AS Total_Sales FROM clean GROUP BY ITEM_TYPE, ITEM_CODE) AS t
) AS r WHERE Type_Rank <= 5""")

SUPPLIER_CHANNEL_MIX_SQL = _sql(f"""
SELECT SUPPLIER, r AS Retail_Sales, w AS Warehouse_Sales, t AS Retail_Transfers,
       {_p100('r', 'r + w')} AS Retail_Percentage, {_p100('t', 'r')} AS Transfer_Ratio
FROM (SELECT SUPPLIER, {_s2('RETAIL_SALES')} AS r, {_s2('WAREHOUSE_SALES')} AS w, {_s2('RETAIL_TRANSFERS')} AS t
      FROM clean GROUP BY SUPPLIER) AS a""")

SUPPLIER_CONCENTRATION_BY_YEAR_SQL = _sql(f"""
SELECT YEAR, count(*) AS Suppliers,
       CASE WHEN any_value(t) <> 0 THEN round(sum((100 * s / t) * (100 * s / t)), 2) + 0.0 END AS HHI,
       {_p100('max(s)', 'any_value(t)')} AS Top_Share_Percent
FROM (SELECT YEAR, SUPPLIER, CAST({_exact('TOTAL_SALES')} AS DOUBLE) AS s,
             CAST(sum({_exact('TOTAL_SALES')}) OVER (PARTITION BY YEAR) AS DOUBLE) AS t
      FROM clean GROUP BY YEAR, SUPPLIER) AS a
GROUP BY YEAR""")

SUPPLIER_CONCENTRATION_BY_TYPE_SQL = _sql(f"""
SELECT ITEM_TYPE, YEAR, count(*) AS Suppliers,
       CASE WHEN any_value(t) <> 0 THEN round(sum((100 * s / t) * (100 * s / t)), 2) + 0.0 END AS HHI,
       {_p100('max(s)', 'any_value(t)')} AS Top_Share_Percent
FROM (SELECT ITEM_TYPE, YEAR, SUPPLIER, CAST({_exact('TOTAL_SALES')} AS DOUBLE) AS s,
             CAST(sum({_exact('TOTAL_SALES')}) OVER (PARTITION BY ITEM_TYPE, YEAR) AS DOUBLE) AS t
      FROM clean GROUP BY ITEM_TYPE, YEAR, SUPPLIER) AS a
GROUP BY ITEM_TYPE, YEAR""")

NET_RETAIL_BY_SUPPLIER_SQL = _sql(f"""
SELECT SUPPLIER, YEAR, {_s2('RETAIL_SALES')} AS Retail_Sales, {_s2('RETAIL_TRANSFERS')} AS Retail_Transfers,
       {_s2('NET_RETAIL_SALES')} AS Net_Retail_Sales
FROM clean GROUP BY SUPPLIER, YEAR""")

SUPPLIER_SCORECARD_SQL = _sql(f"""
SELECT SUPPLIER, Total_Sales, Items, Item_Types, Records, First_Year, Last_Year,
       {_p100('Total_Sales', '(SELECT CAST(' + _exact('TOTAL_SALES') + ' AS DOUBLE) FROM clean)')} AS Market_Share_Percent,
       CAST(rank() OVER (ORDER BY Total_Sales DESC) AS INTEGER) AS Sales_Rank,
       coalesce(CAST(latest AS DOUBLE), 0.0) AS Latest_Year_Sales
FROM (SELECT SUPPLIER, {_s2('TOTAL_SALES')} AS Total_Sales, count(DISTINCT ITEM_CODE) AS Items,
             count(DISTINCT ITEM_TYPE) AS Item_Types, count(*) AS Records, min(YEAR) AS First_Year,
             max(YEAR) AS Last_Year,
             round(sum(CASE WHEN YEAR = (SELECT max(YEAR) FROM clean) THEN CAST(TOTAL_SALES AS DECIMAL(18,2)) END), 2) AS latest
      FROM clean GROUP BY SUPPLIER) AS p""")

WAREHOUSE_ONLY_ITEMS_SQL = _sql(f"""
SELECT ITEM_CODE, Total_Warehouse_Sales, Records, Suppliers FROM (
  SELECT ITEM_CODE, count(*) FILTER (WHERE RETAIL_SALES <> 0) AS retail_rows,
         {_s2('WAREHOUSE_SALES')} AS Total_Warehouse_Sales, count(*) AS Records, count(DISTINCT SUPPLIER) AS Suppliers
  FROM clean GROUP BY ITEM_CODE) AS a
WHERE retail_rows = 0 AND Total_Warehouse_Sales > 0""")

SUPPLIER_MONTH_OVER_MONTH_SQL = _sql(f"""
SELECT SUPPLIER, YEAR, MONTH, Monthly_Sales, Prev_Month_Sales, {_growth('Monthly_Sales', 'Prev_Month_Sales')} AS MoM_Growth
FROM (SELECT SUPPLIER, YEAR, MONTH, Monthly_Sales,
             lag(Monthly_Sales) OVER (PARTITION BY SUPPLIER ORDER BY YEAR, MONTH) AS Prev_Month_Sales
      FROM (SELECT SUPPLIER, YEAR, MONTH, {_s2('TOTAL_SALES')} AS Monthly_Sales FROM clean GROUP BY SUPPLIER, YEAR, MONTH) AS m) AS g""")

YEAR_OVER_YEAR_BY_MONTH_SQL = _sql(f"""
SELECT a.YEAR, a.MONTH, a.Monthly_Sales, b.Monthly_Sales AS Prior_Year_Sales,
       {_growth('a.Monthly_Sales', 'b.Monthly_Sales')} AS YoY_Growth
FROM (SELECT YEAR, MONTH, {_s2('TOTAL_SALES')} AS Monthly_Sales FROM clean GROUP BY YEAR, MONTH) AS a
LEFT JOIN (SELECT YEAR, MONTH, {_s2('TOTAL_SALES')} AS Monthly_Sales FROM clean GROUP BY YEAR, MONTH) AS b
  ON b.YEAR = a.YEAR - 1 AND b.MONTH = a.MONTH""")

ROLLING_THREE_MONTH_SALES_SQL = _sql(f"""
SELECT ITEM_TYPE, YEAR, MONTH, CAST(round(x, 2) AS DOUBLE) AS Monthly_Sales,
       CAST(round(sum(x) OVER (PARTITION BY ITEM_TYPE ORDER BY idx RANGE BETWEEN 2 PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS Rolling_3M_Sales
FROM (SELECT ITEM_TYPE, YEAR, MONTH, YEAR * 12 + MONTH - 1 AS idx, {_exact('TOTAL_SALES')} AS x
      FROM clean WHERE MONTH BETWEEN 1 AND 12 GROUP BY ITEM_TYPE, YEAR, MONTH) AS m""")

ITEM_TYPE_MONTHLY_SHARE_SQL = _sql(f"""
SELECT t.YEAR, t.MONTH, t.ITEM_TYPE, t.Type_Sales, m.Month_Sales, {_p100('t.Type_Sales', 'm.Month_Sales')} AS Share_Percent
FROM (SELECT YEAR, MONTH, ITEM_TYPE, {_s2('TOTAL_SALES')} AS Type_Sales FROM clean GROUP BY YEAR, MONTH, ITEM_TYPE) AS t
JOIN (SELECT YEAR, MONTH, {_s2('TOTAL_SALES')} AS Month_Sales FROM clean GROUP BY YEAR, MONTH) AS m
  ON t.YEAR = m.YEAR AND t.MONTH = m.MONTH""")

SEASONALITY_INDEX_BY_TYPE_SQL = _sql(f"""
SELECT pm.ITEM_TYPE, pm.MONTH, round(sum_cents / n) / 100 AS Month_Avg,
       round((CAST(s AS DOUBLE) / n) / nullif(pt.type_mean, 0), 4) + 0.0 AS Seasonality_Index
FROM (SELECT ITEM_TYPE, MONTH, sum(x) AS s, sum(x * 100) AS sum_cents, count(*) AS n
      FROM (SELECT ITEM_TYPE, YEAR, MONTH, {_exact('TOTAL_SALES')} AS x FROM clean WHERE MONTH BETWEEN 1 AND 12
            GROUP BY ITEM_TYPE, YEAR, MONTH) AS m GROUP BY ITEM_TYPE, MONTH) AS pm
JOIN (SELECT ITEM_TYPE, CAST(sum(x) AS DOUBLE) / count(*) AS type_mean
      FROM (SELECT ITEM_TYPE, YEAR, MONTH, {_exact('TOTAL_SALES')} AS x FROM clean WHERE MONTH BETWEEN 1 AND 12
            GROUP BY ITEM_TYPE, YEAR, MONTH) AS m GROUP BY ITEM_TYPE) AS pt
  ON pm.ITEM_TYPE IS NOT DISTINCT FROM pt.ITEM_TYPE""")

MONTHLY_KPI_DASHBOARD_SQL = _sql(f"""
SELECT a.YEAR, a.MONTH, a.Retail_Sales, a.Warehouse_Sales, a.Monthly_Sales, a.Distinct_Items, a.Distinct_Suppliers,
       a.Total_Records, a.YTD_Sales,
       (round((a.Monthly_Sales - a.prev) / nullif(a.prev, 0) * 100, 2) + 0.0) AS MoM_Growth,
       {_growth('a.Monthly_Sales', 'b.Monthly_Sales')} AS YoY_Growth
FROM (SELECT *, CAST(round(sum(m) OVER (PARTITION BY YEAR ORDER BY MONTH ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS YTD_Sales,
             lag(Monthly_Sales) OVER (ORDER BY YEAR, MONTH) AS prev
      FROM (SELECT YEAR, MONTH, {_s2('RETAIL_SALES')} AS Retail_Sales, {_s2('WAREHOUSE_SALES')} AS Warehouse_Sales,
                   round({_exact('TOTAL_SALES')}, 2) AS m, {_s2('TOTAL_SALES')} AS Monthly_Sales,
                   count(DISTINCT ITEM_CODE) AS Distinct_Items, count(DISTINCT SUPPLIER) AS Distinct_Suppliers,
                   count(*) AS Total_Records
            FROM clean GROUP BY YEAR, MONTH) AS g) AS a
LEFT JOIN (SELECT YEAR, MONTH, {_s2('TOTAL_SALES')} AS Monthly_Sales FROM clean GROUP BY YEAR, MONTH) AS b
  ON b.YEAR = a.YEAR - 1 AND b.MONTH = a.MONTH
ORDER BY a.YEAR, a.MONTH""")

SALES_ROLLUP_YEAR_TYPE_SQL = _sql(f"""
SELECT 'year_type' AS LEVEL, YEAR, ITEM_TYPE, {_s2('TOTAL_SALES')} AS Total_Sales, count(*) AS Total_Records
FROM clean GROUP BY YEAR, ITEM_TYPE
UNION ALL
SELECT 'year', YEAR, NULL, {_s2('TOTAL_SALES')}, count(*) FROM clean GROUP BY YEAR
UNION ALL
SELECT 'all', NULL, NULL, {_s2('TOTAL_SALES')}, count(*) FROM clean""")

CUMULATIVE_SALES_BY_SUPPLIER_SQL = _sql(f"""
SELECT SUPPLIER, YEAR, MONTH, CAST(m AS DOUBLE) AS Monthly_Sales,
       CAST(round(sum(m) OVER (PARTITION BY SUPPLIER, YEAR ORDER BY MONTH ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS YTD_Sales
FROM (SELECT SUPPLIER, YEAR, MONTH, round({_exact('TOTAL_SALES')}, 2) AS m FROM clean GROUP BY SUPPLIER, YEAR, MONTH) AS g""")

_SUPPLIER_YEARS_SQL = f"SELECT SUPPLIER, YEAR, {_s2('TOTAL_SALES')} AS Total_Sales FROM clean GROUP BY SUPPLIER, YEAR"

SUPPLIER_YEARLY_GROWTH_SQL = _sql(f"""
SELECT a.SUPPLIER, a.YEAR, a.Total_Sales, b.Total_Sales AS Prev_Year_Sales,
       {_growth('a.Total_Sales', 'b.Total_Sales')} AS YoY_Growth
FROM ({_SUPPLIER_YEARS_SQL}) AS a LEFT JOIN ({_SUPPLIER_YEARS_SQL}) AS b
  ON b.SUPPLIER IS NOT DISTINCT FROM a.SUPPLIER AND b.YEAR = a.YEAR - 1""")

SUPPLIER_RANK_MOVEMENT_SQL = _sql(f"""
SELECT a.YEAR, a.SUPPLIER, a.Total_Sales, a.Sales_Rank, b.Sales_Rank AS Prev_Rank,
       CAST(b.Sales_Rank - a.Sales_Rank AS INTEGER) AS Rank_Change
FROM (SELECT *, CAST(rank() OVER (PARTITION BY YEAR ORDER BY Total_Sales DESC) AS INTEGER) AS Sales_Rank
      FROM ({_SUPPLIER_YEARS_SQL}) AS s) AS a
LEFT JOIN (SELECT *, CAST(rank() OVER (PARTITION BY YEAR ORDER BY Total_Sales DESC) AS INTEGER) AS Sales_Rank
           FROM ({_SUPPLIER_YEARS_SQL}) AS s) AS b
  ON b.SUPPLIER IS NOT DISTINCT FROM a.SUPPLIER AND b.YEAR = a.YEAR - 1""")

_SPANS_SQL = "SELECT ITEM_CODE, min(YEAR * 1000 + MONTH) AS f, max(YEAR * 1000 + MONTH) AS l FROM clean GROUP BY ITEM_CODE"

NEW_AND_DISCONTINUED_ITEMS_SQL = _sql(f"""
SELECT a.YEAR, a.MONTH, a.Active_Items, coalesce(n.k, 0) AS New_Items, coalesce(l.k, 0) AS Last_Seen_Items
FROM (SELECT YEAR, MONTH, count(DISTINCT ITEM_CODE) AS Active_Items FROM clean GROUP BY YEAR, MONTH) AS a
LEFT JOIN (SELECT f, count(*) AS k FROM ({_SPANS_SQL}) AS s GROUP BY f) AS n ON n.f = a.YEAR * 1000 + a.MONTH
LEFT JOIN (SELECT l, count(*) AS k FROM ({_SPANS_SQL}) AS s GROUP BY l) AS l ON l.l = a.YEAR * 1000 + a.MONTH""")
