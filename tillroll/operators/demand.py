"""A forecast for very many short series with gaps: the chance of a sale times its usual size.

The chance that an item sells h months ahead depends on how long ago it last
sold; it is learned over all items together, from the year before. The size is
each item's own: a mean of its months with sales, in which every earlier one
weighs half as much. Everything about an item is computed within its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.functions.money import cents, from_cents, rounded
from tillroll.plans.workspace import checkpoint_root

c = F.col
#: Months an item counts as current after its last row, and months without sales told apart.
CURRENT, LONGEST_PAUSE = 12, 6


def _pause(months: Column, at: Column) -> Column:
    """Months from an item's last sale up to ``at``, LONGEST_PAUSE at most."""
    last = F.array_max(F.filter(months, lambda m: (m <= at) & (m > at - CURRENT)))
    return F.coalesce(F.least(at - last, F.lit(LONGEST_PAUSE)), F.lit(LONGEST_PAUSE))


def _usual_size(series: Column) -> Column:
    """Mean of the sales in ``series``, latest first, each weighing half as much as the one after it; 0 without any."""
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("weights"), F.lit(1.0).alias("weight"))
    step = lambda done, month: F.struct(
        (done["sum"] + done["weight"] * month["sold"]).alias("sum"), (done["weights"] + done["weight"]).alias("weights"),
        (done["weight"] / 2).alias("weight"))
    return F.aggregate(series, start, step, lambda done: F.coalesce(F.try_divide(done["sum"], done["weights"]), F.lit(0.0)))


def item_demand_forecast(current: DataFrame, year: int = 2024, month: int = 12, horizon: int = 3) -> DataFrame:
    """Retail sales of every current item for the ``horizon`` months after (year, month), with a backtest.

    ``current`` holds one row per sales key. SPLIT 'future' is fitted on all
    months up to the given one; 'backtest' leaves out the last ``horizon`` of
    them and sets the forecast beside their Actual sales. An item is current if it
    has a row in the twelve months before.
    """
    checkpoint_root(current.sparkSession)
    last = year * 12 + month - 1
    at = (c(S.YEAR) * 12 + c(S.MONTH) - 1).alias("at")
    # Two years and two horizons hold all that either split looks at.
    recent = current.filter(c(S.MONTH).between(1, 12)).select(S.ITEM_CODE, at, cents(c(S.RETAIL_SALES)).alias("cents")).filter(
        c("at").between(last - 2 * CURRENT - 2 * horizon, last))
    monthly = recent.groupBy(S.ITEM_CODE, "at").agg(F.sum("cents").alias("sold"))
    items = monthly.groupBy(S.ITEM_CODE).agg(F.sort_array(F.collect_list(F.struct("at", "sold")), asc=False).alias("series")).checkpoint()

    ends = F.explode(F.array(F.struct(F.lit("future").alias("SPLIT"), F.lit(last).alias("end")),
                             F.struct(F.lit("backtest").alias("SPLIT"), F.lit(last - horizon).alias("end"))))
    fitted = items.select("*", ends.alias("_end")).select(S.ITEM_CODE, "series", "_end.*").withColumn(
        "known", F.filter("series", lambda m: m["at"] <= c("end")))
    sales = F.filter("known", lambda m: m["sold"] > 0)
    fitted = fitted.withColumns({"sales": sales, "months": F.transform(sales, lambda m: m["at"])})

    steps = F.sequence(F.lit(1), F.lit(horizon))
    origins = F.explode(F.sequence(c("end") - horizon - CURRENT + 1, c("end") - horizon)).alias("origin")
    past = fitted.select("SPLIT", "months", origins).filter(
        F.exists("months", lambda m: (m <= c("origin")) & (m > c("origin") - CURRENT)))
    seen = past.select("SPLIT", _pause(c("months"), c("origin")).alias("pause"), "months", "origin", F.explode(steps).alias("step"))
    chances = seen.groupBy("SPLIT", "pause", "step").agg(
        F.avg(F.array_contains("months", c("origin") + c("step")).cast("int")).alias("chance"))

    asked = fitted.filter(F.exists("known", lambda m: m["at"] > c("end") - CURRENT)).select(
        S.ITEM_CODE, "SPLIT", "end", "series", _usual_size(F.filter("sales", lambda m: m["at"] > c("end") - CURRENT)).alias("size"),
        _pause(c("months"), c("end")).alias("pause"), F.explode(steps).alias("step"))
    ahead = c("end") + c("step")
    actual = F.filter("series", lambda m: m["at"] == ahead)
    sold = F.when(F.size(actual) > 0, F.get(actual, F.lit(0))["sold"]).otherwise(0)
    forecast = asked.join(F.broadcast(chances), ["SPLIT", "pause", "step"], "left")  # a row per pause and step
    return forecast.select(
        S.ITEM_CODE, F.floor(ahead / 12).cast("int").alias(S.YEAR), (ahead % 12 + 1).cast("int").alias(S.MONTH), "SPLIT",
        F.round(F.coalesce("chance", F.lit(0.0)) * c("size") / 100, 2).alias("Forecast"),
        F.when(c("SPLIT") == "backtest", rounded(from_cents(sold))).alias("Actual"))


def transfer_plan(current: DataFrame, year: int = 2024, month: int = 12, horizon: int = 3) -> DataFrame:
    """Transfers to stores that every current item needs in the ``horizon`` months after (year, month).

    Store stock is estimated in money: each month adds transfers less retail sales,
    and a stock below 0 counts as 0. The forecast demand uses up the stock first;
    Planned_Transfers is what the stock no longer covers.
    """
    last, at = year * 12 + month, c(S.YEAR) * 12 + c(S.MONTH)
    moved = current.filter(c(S.MONTH).between(1, 12) & (at <= last)).groupBy(S.ITEM_CODE, at.alias("at")).agg(
        F.sum(cents(c(S.RETAIL_TRANSFERS)) - cents(c(S.RETAIL_SALES))).alias("moved"))
    level = F.sum("moved").over(Window.partitionBy(S.ITEM_CODE).orderBy("at"))
    # A running sum that never falls below 0 is the plain one less its lowest point so far.
    stock = moved.withColumn("level", level).groupBy(S.ITEM_CODE).agg(
        (F.max_by("level", "at") - F.least(F.min("level"), F.lit(0))).alias("stock"))
    future = item_demand_forecast(current, year, month, horizon).filter("SPLIT = 'future'")
    asked = future.select(S.ITEM_CODE, S.YEAR, S.MONTH, F.greatest(cents(c("Forecast")), F.lit(0)).alias("demand"))
    so_far = F.sum("demand").over(Window.partitionBy(S.ITEM_CODE).orderBy(S.YEAR, S.MONTH))
    short = F.greatest(F.least(c("so_far") - c("stock"), c("demand")), F.lit(0))
    return asked.join(stock, S.ITEM_CODE).withColumn("so_far", so_far).select(
        S.ITEM_CODE, S.YEAR, S.MONTH, rounded(from_cents(c("stock"))).alias("Store_Stock"),
        rounded(from_cents(c("demand"))).alias("Demand"), rounded(from_cents(short)).alias("Planned_Transfers"))
