"""Running totals and ranks over sets that grow with the data.

A window without ``partitionBy`` runs in one task, which does not scale to
millions of items or suppliers. These helpers range-partition the rows on the
full ordering instead, pin that partitioning with a reliable checkpoint (so a
recomputed task sees the same partition boundaries), compute each partition's
totals, turn them into offsets (one row per partition) and finish every row
inside its own partition. Ranks are taken over the histogram of distinct
values, so a value shared by a third of all rows is a single histogram row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.workspace import checkpoint_root

_PID = "_pid"


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def prefix_sums(df: DataFrame, order: list[Column], sums: dict[str, Column]) -> DataFrame:
    """Add running sums (current row included) in a total order given by ``order``.

    ``order`` must make rows unique, or rows tied on it get an arbitrary order.
    ``sums`` maps each output column to the column it accumulates.
    """
    checkpoint_root(df.sparkSession)
    src = {f"_v{i}": col for i, col in enumerate(sums.values())}
    pinned = df.withColumns(src).repartitionByRange(_partitions(df), *order).checkpoint()
    pinned = pinned.withColumn(_PID, F.spark_partition_id())
    per_part = pinned.groupBy(_PID).agg(*[F.sum(k).alias(k) for k in src])
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        _PID, *[F.coalesce(F.sum(k).over(before), F.lit(0)).alias(f"_o{k}") for k in src]
    )
    inside = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = pinned.join(F.broadcast(offsets), _PID)
    out = out.withColumns(
        {name: F.sum(k).over(inside) + F.col(f"_o{k}") for name, k in zip(sums, src)}
    )
    return out.drop(_PID, *src, *[f"_o{k}" for k in src])


def rank_desc(df: DataFrame, value: str, out: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``out``: rank (gaps after ties) of ``value`` descending within ``by``.

    rank = 1 + number of rows in the same ``by`` group with a larger value.
    """
    keys = {f"_by{i}": F.col(b) for i, b in enumerate(by)}
    hist = df.groupBy(*[c.alias(k) for k, c in keys.items()], F.col(value).alias("_val")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col("_val").desc()]
    counted = prefix_sums(hist, order, {"_through": F.col("_n")})
    counted = counted.withColumn("_before", F.col("_through") - F.col("_n"))
    if keys:
        starts = counted.groupBy(*keys).agg(F.min("_before").alias("_start"))
        starts = starts.select(*[F.col(k).alias(f"_s{k}") for k in keys], "_start")
        counted = counted.join(
            starts, [F.col(k).eqNullSafe(F.col(f"_s{k}")) for k in keys]
        ).drop(*[f"_s{k}" for k in keys])
    else:
        counted = counted.withColumn("_start", F.lit(0))
    ranks = counted.select(
        *keys, "_val", (F.col("_before") - F.col("_start") + 1).cast("int").alias(out)
    )
    cond = [df[b].eqNullSafe(ranks[k]) for k, b in zip(keys, by)] + [df[value].eqNullSafe(ranks["_val"])]
    return df.join(ranks, cond).drop(*keys, "_val")
