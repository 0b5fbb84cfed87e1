"""Running sums and places within groups that may hold a third of all rows.

A group is cut into cells that follow its order. Sums per cell give every cell
its start; rows then only need their order within a cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Cells of a group in a random order; a power of two.
CELL_BITS = 10


def random_place(*parts: Column | str, seed: int) -> Column:
    """A number from 0 up to 2^62, fixed by ``parts``: sorting by it shuffles rows the same way every time."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *parts), 2)


def random_cell(place: Column | str, bits: int = CELL_BITS) -> Column:
    """The cell of a random place: its leading bits."""
    return F.shiftright(place, 62 - bits).cast("int")


def running_sum(rows: DataFrame, group: str, cell: Column, order: list[str], value: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all earlier rows of the group (0 for its first).

    ``cell`` must never fall along ``order``. ``group`` holds no NULL. ``rows`` is
    read twice, so it should be stored or cheap.
    """
    celled = rows.withColumn("_cell", cell)
    totals = celled.groupBy(group, "_cell").agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(group, "_cell", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, "_cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = celled.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return summed.join(starts, [group, "_cell"]).withColumn(out, F.col("_start") + F.col("_within")).drop(
        "_cell", "_start", "_within")
