"""Mixing sources to target weights with a low-discrepancy schedule.

Slot s of the schedule draws the fraction of s times the golden ratio; the
interval of the cumulative target shares it falls into names the slot's source.
Such points fill all intervals evenly, so every stretch of the mixture has
nearly the target shares. The n-th slot of a source takes the n-th block of
equally many words of that source, whose documents lie in shuffled order and
repeat as long as slots ask for more, up to three times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.order import random_cell, random_place, running_sum
from tillroll.operators.ordering import prefix_sums
from tillroll.plans.workspace import checkpoint_root

GOLDEN = 0.6180339887498949
SLOT_CELL, MOST_REPEATS = 1 << 16, 3
#: Words of a block at most; smaller inputs have shorter blocks, so that they too fill about LEAST_SLOTS slots.
BLOCK_WORDS, LEAST_SLOTS = 1024, 1 << 20


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Number, size, weight and target of every source: columns number, source, source_size, target, low, high.

    ``sizes`` holds source (unique, NULL allowed) and source_size. Sources weigh
    1, 2, 3, 1, ... by code point, NULL last. They share the sum of all sizes by
    weight; no target exceeds MOST_REPEATS times its source, and what that
    leaves is shared among the others in the same way. ``low`` and ``high`` are
    the source's interval of the cumulative shares.
    """
    numbered = prefix_sums(sizes, [F.col("source").asc_nulls_last()], {"number": F.lit(1)})
    weighed = numbered.withColumn("number", F.col("number").cast("int")).withColumn("weight", 1 + (F.col("number") - 1) % 3)
    ratio = MOST_REPEATS * F.col("source_size") / F.col("weight")
    capped = prefix_sums(weighed.withColumn("ratio", ratio), [F.col("ratio"), F.col("number")],
                         {"size_through": F.col("source_size"), "weight_through": F.col("weight")}).checkpoint()
    total, weight = capped.agg(F.sum("source_size"), F.sum("weight")).first()
    # Words per weight once all sources before this one are at their limit; the true level is the highest of these.
    left = F.lit(total) - MOST_REPEATS * (F.col("size_through") - F.col("source_size"))
    level = left / (F.lit(weight) - F.col("weight_through") + F.col("weight"))
    share = capped.agg(F.max(level)).first()[0] or 0.0
    target = F.least(MOST_REPEATS * F.col("source_size").cast("double"), F.lit(share) * F.col("weight"))
    shared = prefix_sums(capped.withColumn("target", target), [F.col("number")], {"through": F.col("target")})
    whole = float(max(total or 0, 1))
    return shared.select("number", "source", "source_size", "target",
                         ((F.col("through") - F.col("target")) / whole).alias("low"), (F.col("through") / whole).alias("high"))


def schedule(targets: DataFrame, slots: int) -> DataFrame:
    """Which source each slot draws from, and the how-manieth of that source it is: slot, number and block (from 0).

    Slots meet the sources through a grid over the cumulative shares.
    """
    grid = 4 * max(targets.count(), 1)
    ends = F.sequence(F.floor(F.col("low") * grid), F.least(F.floor(F.col("high") * grid), F.lit(grid - 1)))
    intervals = targets.filter("target > 0").select("number", "low", "high", F.explode(ends).alias("square"))
    points = targets.sparkSession.range(slots).select(F.col("id").alias("slot"), (F.col("id") * F.lit(GOLDEN) % 1).alias("point"))
    drawn = (
        points.withColumn("square", F.floor(F.col("point") * grid)).join(intervals, "square")
        .filter("point >= low AND point < high").select("slot", "number")
    )
    return running_sum(drawn, "number", F.floor(F.col("slot") / SLOT_CELL), ["slot"], F.lit(1), "block").select("slot", "number", "block")


def sized_documents(docs: DataFrame) -> DataFrame:
    """doc_id, source, size in words and a fingerprint of the text, without the text itself."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       F.xxhash64("text").alias("fingerprint"))


def mixture(sized: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents placed in their sources, and the pieces of them that the mixture takes.

    ``sized`` comes from ``sized_documents`` and should be stored. Returns
    (placed, pieces): ``placed`` adds number, source_size, target and ``start``
    (words before the document in its source) to every row; ``pieces`` has
    slot, number, start, first_word and n_words for each stretch taken, repeats
    included. Documents without words are placed but never taken. Equal inputs
    give equal mixtures, whatever their partitions.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes).checkpoint()
    words = targets.agg(F.sum("source_size")).first()[0] or 0
    block_words = min(BLOCK_WORDS, words // LEAST_SLOTS + 1)
    order = schedule(targets, -(-words // block_words)).checkpoint()
    # What a source gives is what its slots ask for, but no document more than MOST_REPEATS times.
    given = order.groupBy("number").agg(F.count("*").alias("slots"))
    wanted = F.least(F.coalesce("slots", F.lit(0)) * block_words, MOST_REPEATS * F.col("source_size"))
    sources = targets.join(given, "number", "left").select(
        F.col("source").alias("_source"), "number", "source_size", "target", wanted.alias("wanted"))
    known = sized.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    shuffled = known.withColumn("place", random_place("doc_id", "fingerprint", seed=11))
    placed = running_sum(shuffled, "number", random_cell("place"), ["place", "doc_id", "size"], F.col("size"), "start")
    rounds = F.sequence(F.lit(0).cast("long"), F.floor((F.col("wanted") - 1) / F.col("source_size")))
    passes = placed.filter("size > 0 AND wanted > 0").select(
        "number", "start", "size", "wanted", "source_size", F.explode(rounds).alias("round"))
    begin = F.col("round") * F.col("source_size") + F.col("start")
    laid = passes.select("number", "start", begin.alias("begin"), F.least(begin + F.col("size"), "wanted").alias("end"))
    blocks = F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words))
    cut = laid.filter("end > begin").select("*", F.explode(blocks).alias("block"))
    first, last = F.greatest(F.col("begin"), F.col("block") * block_words), F.least(F.col("end"), (F.col("block") + 1) * block_words)
    pieces = cut.join(order, ["number", "block"]).select(
        "slot", "number", "start", (first - F.col("begin")).alias("first_word"), (last - first).alias("n_words"))
    return placed, pieces


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, size, source_size, target (of its source) and taken, the words the mixture takes."""
    checkpoint_root(docs.sparkSession)
    placed, pieces = mixture(sized_documents(docs).checkpoint())
    placed = placed.checkpoint()
    taken = pieces.groupBy("number", "start").agg(F.sum("n_words").alias("taken"))
    some = placed.filter("size > 0").join(taken, ["number", "start"], "left")
    names = ["doc_id", "size", "source_size", "target"]
    return some.select(*names, F.coalesce("taken", F.lit(0)).alias("taken")).union(
        placed.filter("size = 0").select(*names, F.lit(0).cast("long")))


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mixture takes them: whole rows in the order of their slots, repeated or left out.

    A document is taken as often as its first word is, each time at the slot of
    that word. Rows equal in doc_id, source and text share their places.
    Documents without words go. All columns stay as they are.
    """
    checkpoint_root(docs.sparkSession)
    placed, pieces = mixture(sized_documents(docs).checkpoint())
    keys = ["doc_id", "source", "fingerprint"]
    slots = pieces.filter("first_word = 0").groupBy("number", "start").agg(F.collect_list("slot").alias("slots"))
    # Of rows that are equal throughout, every one takes the places of the one that is taken most often.
    longest = F.max(F.struct(F.size("slots"), F.sort_array("slots").alias("slots")))
    taken = placed.filter("size > 0").join(slots, ["number", "start"]).groupBy(*keys).agg(longest.alias("_taken"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("mark"))  # a caller's names can't clash
    same = (F.col("mark") == F.col("fingerprint")) & F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (
        F.col("row.source").eqNullSafe(F.col("source")))
    drawn = rows.join(taken, same).select("row", F.explode("_taken.slots").alias("slot"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return drawn.repartitionByRange(parts, "slot").sortWithinPartitions("slot").select("row.*")
