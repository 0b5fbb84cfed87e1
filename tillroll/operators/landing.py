"""How landed figures fill up over time, and whether extracts have their usual size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import cents, from_cents, rounded, zero_if_missing
from tillroll.functions.text import trimmed, trimmed_upper
from tillroll.operators.ordering import prefix_sums
from tillroll.operators.quality import DAY_MICROS, month_end

c = F.col


def sales_completeness_curve(history: DataFrame, days: tuple[int, ...] = (30, 60, 90, 180, 365)) -> DataFrame:
    """Per sales month and number of days after its end: sales known by then, final sales and their ratio in percent.

    Every version of a sales key counts from its landing up to that of the next
    version, so all past states come from one pass. Cut-offs after the latest
    landing of all are left out.
    """
    retail, warehouse = zero_if_missing(c("retail_sales")), zero_if_missing(c("warehouse_sales"))
    keyed = history.filter(c("year").isNotNull() & c("item_code").isNotNull() & c("month").between(1, 12)).select(
        c("year").alias("YEAR"), c("month").alias("MONTH"), trimmed_upper(c("supplier")).alias("_supplier"), trimmed(c("item_code")).alias("_item"),
        "loaded_at", (cents(retail) + cents(warehouse)).alias("total"))
    # Of rows that landed at one instant the greatest total counts.
    versions = keyed.groupBy("YEAR", "MONTH", "_supplier", "_item", "loaded_at").agg(F.max("total").alias("total"))
    following = F.lead("loaded_at").over(Window.partitionBy("YEAR", "MONTH", "_supplier", "_item").orderBy("loaded_at"))
    spans = versions.withColumn("until", following)
    ends = F.transform(F.array(*map(F.lit, days)), lambda n: F.struct(
        n.alias("DAYS"), F.timestamp_micros(F.unix_micros(month_end(c("YEAR"), c("MONTH"))) + n.cast("long") * DAY_MICROS).alias("cut")))
    valid = F.filter(ends, lambda e: (c("loaded_at") < e["cut"]) & (c("until").isNull() | (c("until") >= e["cut"])))
    reached = spans.select("YEAR", "MONTH", "total", F.explode(F.transform(valid, lambda e: e["DAYS"])).alias("DAYS"))
    known = reached.groupBy("YEAR", "MONTH", "DAYS").agg(F.sum("total").alias("known"))
    final = spans.filter("until IS NULL").groupBy("YEAR", "MONTH").agg(F.sum("total").alias("final"))
    latest = history.agg(F.max("loaded_at")).scalar()
    grid = final.select("YEAR", "MONTH", "final", F.explode(ends).alias("_end")).filter(c("_end.cut") <= latest).select(
        "YEAR", "MONTH", c("_end.DAYS").alias("DAYS"), rounded(from_cents(c("final"))).alias("Final_Sales"))
    by_then = rounded(from_cents(F.coalesce("known", F.lit(0)))).alias("Known_Sales")
    curve = grid.join(known, ["YEAR", "MONTH", "DAYS"], "left").select("YEAR", "MONTH", "DAYS", by_then, "Final_Sales")
    return curve.withColumn("Known_Percent", F.try_divide(100 * c("Known_Sales"), c("Final_Sales")))


def extract_volume_check(history: DataFrame, factor: float = 2, before: int = 6) -> DataFrame:
    """Per landed extract: its rows against the median of the ``before`` extracts that landed directly before it.

    FLAG is 'short' or 'long' where they differ by more than ``factor``. Extracts
    are numbered in landing order; each passes its size on to those that follow.
    """
    extracts = history.groupBy("source_file").agg(F.min("loaded_at").alias("First_Loaded_At"), F.count(F.lit(1)).alias("Rows"))
    placed = prefix_sums(extracts, [c("First_Loaded_At").asc(), c("source_file").asc()], {"_place": F.lit(1)}).checkpoint()
    earlier = placed.select(F.explode(F.sequence(c("_place") + 1, c("_place") + before)).alias("_place"), c("Rows").alias("_rows"))
    usual = earlier.groupBy("_place").agg(F.median("_rows").alias("Usual_Rows"))
    flag = F.when(c("Rows") * factor < c("Usual_Rows"), "short").when(c("Rows") > c("Usual_Rows") * factor, "long").otherwise("ok")
    return placed.join(usual, "_place", "left").select("source_file", "First_Loaded_At", "Rows", "Usual_Rows", flag.alias("FLAG"))
