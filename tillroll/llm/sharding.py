"""Uniform shuffles into shards of exact sizes by a communication matrix.

Rows lie in partitions. How many rows each partition sends to each shard is
drawn first, from the multivariate hypergeometric law that a uniform shuffle
of all rows would give; then every partition deals its shuffled rows by those
counts, and every shard shuffles what it received. No step sorts all rows, and
shard sizes are exact by construction.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.order import random_cell, random_place, running_sum
from tillroll.plans.workspace import checkpoint_root

#: Partitions dealt from: 2 to this power.
PARTITION_BITS = 9


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def log_factorial(n: Column) -> Column:
    """Natural logarithm of n!, by a table below 20 and Stirling's series from there."""
    x = F.greatest(n, F.lit(20)).cast("double")
    series = x * F.log(x) - x + 0.5 * F.log(2 * math.pi * x) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    table = F.array(*[F.lit(math.lgamma(k + 1)) for k in range(20)])
    return F.when(n < 20, F.get(table, n.cast("int"))).otherwise(series)


def _log_choose(n: Column, k: Column) -> Column:
    return log_factorial(n) - log_factorial(k) - log_factorial(n - k)


def hypergeometric(total: Column, marked: Column, draws: Column, chance: Column) -> Column:
    """How many of ``draws`` out of ``total`` rows are among the ``marked``: the quantile at ``chance``.

    The distribution is summed from ten standard deviations below its mean to
    ten above; what lies outside is below double precision.
    """
    pool = F.greatest(total, F.lit(1)).cast("double")
    mean = draws * (marked / pool)
    spread = 10 * F.sqrt(mean * (1 - marked / pool)) + 10
    low = F.greatest(F.lit(0), draws + marked - total, F.floor(mean - spread)).cast("long")
    high = F.least(draws, marked, F.ceil(mean + spread)).cast("long")
    first = F.exp(_log_choose(marked, low) + _log_choose(total - marked, draws - low) - _log_choose(total, draws))

    def step(state: Column, k: Column) -> Column:
        below = state["below"] + state["mass"]
        ratio = ((marked - k).cast("double") * (draws - k)) / ((k + 1.0) * F.greatest(total - marked - draws + k + 1, F.lit(1)))
        return F.struct((state["mass"] * ratio).alias("mass"), below.alias("below"),
                        F.when(below < chance, k + 1).otherwise(state["count"]).alias("count"))

    start = F.struct(first.alias("mass"), F.lit(0.0).alias("below"), low.alias("count"))
    return F.aggregate(F.sequence(low, high), start, step, lambda state: F.least(state["count"], high))


def communication_matrix(partitions: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Rows that each partition sends to each shard: columns part and counts (one entry per shard).

    ``partitions`` has part and rows, at most 2^PARTITION_BITS of them. Partition
    after partition draws from the room that the shards have left; shards get
    equally many rows, the first ones one more where it doesn't divide.
    """
    listed = partitions.agg(F.array_sort(F.collect_list(F.struct("part", "rows"))).alias("parts"),
                            F.coalesce(F.sum("rows"), F.lit(0)).alias("total"))
    room = F.transform(F.sequence(F.lit(0), F.lit(n_shards - 1)),
                       lambda s: F.floor(F.col("total") / n_shards) + F.when(s < F.col("total") % n_shards, 1).otherwise(0))

    def deal(part: Column, room: Column) -> Column:
        def draw(state: Column, shard: Column) -> Column:
            place = random_place(part["part"], shard, seed=seed)
            count = hypergeometric(state["pool"], F.get(room, shard), state["left"], place / float(1 << 62))
            return _with(count, lambda n: F.struct(
                (state["pool"] - F.get(room, shard)).alias("pool"), (state["left"] - n).alias("left"),
                F.concat(state["counts"], F.array(n)).alias("counts")))

        pool = F.aggregate(room, F.lit(0).cast("long"), lambda a, b: a + b)
        start = F.struct(pool.alias("pool"), part["rows"].alias("left"), F.array().cast("array<long>").alias("counts"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(n_shards - 1)), start, draw, lambda state: state["counts"])

    def send(state: Column, part: Column) -> Column:
        return _with(deal(part, state["room"]), lambda counts: F.struct(
            F.zip_with(state["room"], counts, lambda a, b: a - b).alias("room"),
            F.concat(state["sent"], F.array(F.struct(part["part"].alias("part"), counts.alias("counts")))).alias("sent")))

    start = F.struct(room.alias("room"), F.array().cast("array<struct<part:int,counts:array<bigint>>>").alias("sent"))
    sent = F.aggregate("parts", start, send, lambda state: state["sent"])
    return listed.select(F.explode(sent).alias("row")).select("row.part", "row.counts")


def shuffle_to_shards(rows: DataFrame, n_shards: int, seed: int = 5) -> DataFrame:
    """Add ``shard`` (0 to n_shards - 1) and ``slot`` (its place there, without gaps) to every row.

    Every arrangement is equally likely over seeds; shard sizes differ by one
    at most. All columns decide a row's random places, so equal inputs give
    equal shards whatever their partitions, and NULLs are values like any other.
    ``rows`` should be stored, as it is read more than once.
    """
    columns = rows.columns
    placed = rows.withColumn("_place", random_place(*columns, seed=seed)).withColumn(
        "_part", random_cell("_place", PARTITION_BITS))
    matrix = communication_matrix(placed.groupBy(F.col("_part").alias("part")).agg(F.count("*").alias("rows")), n_shards, seed)
    local = F.row_number().over(Window.partitionBy("_part").orderBy("_place", *columns)).cast("long")
    dealt = placed.withColumn("_local", local).join(matrix.withColumnRenamed("part", "_part"), "_part")
    upto = F.aggregate("counts", F.struct(F.lit(0).cast("long").alias("sum"), F.lit(0).alias("shard")),
                       lambda s, n: F.struct((s["sum"] + n).alias("sum"),
                                             (s["shard"] + F.when(s["sum"] + n < F.col("_local"), 1).otherwise(0)).alias("shard")),
                       lambda s: s["shard"])
    sent = dealt.select(*columns, upto.alias("shard"), random_place("_place", seed=seed + 1).alias("_again"), "_local").checkpoint()
    return running_sum(sent, "shard", random_cell("_again"), ["_again", "_local", *columns], F.lit(1), "slot").select(
        *columns, "shard", F.col("slot").cast("long").alias("slot"))


def shard_report(docs: DataFrame, n_shards: int = 8) -> DataFrame:
    """Every document's shard: doc_id, size (UTF-8 bytes + 1), text_crc32, law, shard, slot and grown_shard.

    The law is ``rows``: counts differ by one at most. A NULL text has size 1
    and the checksum of an empty one. Adding a shard deals all rows anew, so
    grown_shard is NULL.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit("")).cast("binary")
    thin = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")).checkpoint()
    return shuffle_to_shards(thin, n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
