"""A change feed of the current sales figures, built from the landed rows as they stream in.

Each batch appends the versions of its sales keys to a table under its batch id,
each with the event it stands for, if any. The versions that keys had before are
read from that same table, so nothing is held in memory between batches. If a
batch brings rows that change an earlier version or what came before it, it appends
that version anew, corrected; readers take a version's latest edition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.functions.money import cents, from_cents, rounded, zero_if_missing
from tillroll.functions.text import trimmed, trimmed_upper
from tillroll.streaming.core import BATCH, read_batches, run_to_completion, write_batch

c = F.col

KEY = (S.YEAR, S.MONTH, S.SUPPLIER, S.ITEM_CODE)
_TOLD = ("CHANGE", *S.MEASURE_COLUMNS, "Prev_Retail", "Prev_Warehouse")
_EVENT = (
    "YEAR int, MONTH int, SUPPLIER string, ITEM_CODE string, at long, CHANGE string, RETAIL_SALES double, "
    "RETAIL_TRANSFERS double, WAREHOUSE_SALES double, Prev_Retail double, Prev_Warehouse double, again boolean"
)
_TOLD_TYPE = (
    f"struct<{BATCH}:int,CHANGE:string,RETAIL_SALES:double,RETAIL_TRANSFERS:double,WAREHOUSE_SALES:double,"
    "Prev_Retail:double,Prev_Warehouse:double>"
)


def _version() -> Column:
    """A version's place among others of its key and landing time, greatest last."""
    return F.struct((c(S.RETAIL_SALES) + c(S.WAREHOUSE_SALES)).alias("total"), *S.MEASURE_COLUMNS)


def editions(landed: DataFrame, known: DataFrame) -> DataFrame:
    """The versions that ``landed`` rows add or correct, with their events, given the editions ``known`` so far.

    CHANGE is None where a version equals the one before it. ``again`` marks an
    edition that replaces an earlier one.
    """
    rows = landed.select(*KEY, "at", _version().alias("v"), F.lit(None).cast(_TOLD_TYPE).alias("told")).unionByName(
        known.select(*KEY, "at", _version().alias("v"), F.struct(BATCH, *_TOLD).cast(_TOLD_TYPE).alias("told")))
    # Dealt out by key, so that one shuffle and one sort serve both the versions and their order.
    versions = rows.repartition(*KEY).groupBy(*KEY, "at").agg(F.max("v").alias("v"), F.max("told").alias("told"))
    before = F.lag("v").over(Window.partitionBy(*KEY).orderBy("at"))
    measures = [F.struct(*[c(f"{side}.{m}") for m in S.MEASURE_COLUMNS]) for side in ("v", "before")]
    change = F.when(c("before").isNull(), "insert").when(measures[0] != measures[1], "update")
    now = versions.withColumn("before", before).select(
        *KEY, "at", change.alias("CHANGE"), *[c(f"v.{m}") for m in S.MEASURE_COLUMNS],
        c(f"before.{S.RETAIL_SALES}").alias("Prev_Retail"), c(f"before.{S.WAREHOUSE_SALES}").alias("Prev_Warehouse"), "told")
    same = F.struct(*_TOLD).eqNullSafe(F.struct(*[c(f"told.{name}") for name in _TOLD]))
    return now.filter(c("told").isNull() | ~same).select(*KEY, "at", *_TOLD, c("told").isNotNull().alias("again"))


def sales_changes(stream: DataFrame, work: str) -> DataFrame:
    """Inserts and updates of every sales key as landed rows stream in.

    Rows lacking year, month or item code are left out. A key's rows with one
    ``loaded_at`` form one version: the greatest total, then retail sales, then
    transfers. Its first version is an 'insert', a later one an 'update' if a
    measure differs from the version before. Events are appended to
    ``work/events``; running again resumes after the last finished batch. A batch
    reads the earlier versions of its own months only. Returns all events: the key,
    CHANGED_AT, CHANGE, the measures and Prev_Total.
    """
    spark, folder = stream.sparkSession, f"{work}/events"
    versions = stream.filter("year IS NOT NULL AND month IS NOT NULL AND item_code IS NOT NULL").select(
        c("year").alias(S.YEAR), c("month").alias(S.MONTH), trimmed_upper(c("supplier")).alias(S.SUPPLIER),
        trimmed(c("item_code")).alias(S.ITEM_CODE), F.unix_micros("loaded_at").alias("at"),
        *[zero_if_missing(c(m.lower())).alias(m) for m in S.MEASURE_COLUMNS])

    def append(batch: DataFrame, batch_id: int) -> None:
        known = read_batches(spark, folder, _EVENT).filter(c(BATCH) < batch_id)
        if batch_id:
            known = known.join(F.broadcast(batch.select(S.YEAR, S.MONTH).distinct()), [S.YEAR, S.MONTH], "left_semi")
        write_batch(editions(batch, known), folder, batch_id)

    run_to_completion(versions, append, f"{work}/checkpoint")
    last = read_batches(spark, folder, _EVENT)
    corrected = last.filter("again")
    if not corrected.isEmpty():
        newest = corrected.groupBy(*KEY, "at").agg(F.max(BATCH).alias("newest")).select(
            *[c(k).alias(f"_{k}") for k in (*KEY, "at")], "newest")
        replaced = [c(k).eqNullSafe(c(f"_{k}")) for k in (*KEY, "at")] + [c(BATCH) < c("newest")]
        last = last.join(newest, replaced, "left_anti")
    previous = rounded(from_cents(cents(c("Prev_Retail")) + cents(c("Prev_Warehouse"))))
    return last.filter("CHANGE IS NOT NULL").select(
        *KEY, F.timestamp_micros("at").alias("CHANGED_AT"), "CHANGE", *S.MEASURE_COLUMNS, previous.alias("Prev_Total"))
