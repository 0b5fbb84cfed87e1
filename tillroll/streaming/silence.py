"""Alerts when a supplier's sales rows stop landing, and when they resume.

Each batch knows one landing time per supplier from before, its last one, so the
state is as small as the list of suppliers. It is written under the batch's id
like the events, so a replayed batch finds the same state and replaces its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import name_key
from tillroll.operators.quality import DAY_MICROS
from tillroll.streaming.core import read_batch, read_batches, run_to_completion, write_batch

c = F.col
_LAST = "SUPPLIER_KEY string, at long"
_EVENT = "SUPPLIER_KEY string, LAST_LOADED_AT timestamp, EVENT string, EVENT_AT timestamp"


def silence_events(landed: DataFrame, before: DataFrame, limit: int) -> DataFrame:
    """Events that the landing times ``landed`` add to what was known from ``before``, a supplier's last time each.

    Both hold SUPPLIER_KEY and ``at`` in microseconds; rows without supplier only
    move the clock. A silence longer than ``limit`` is reported once the clock has
    passed it, whether or not the supplier has landed rows since.
    """
    times = landed.withColumn("known", F.lit(False)).union(before.withColumn("known", F.lit(True)))
    now, then = times.agg(F.max("at")).scalar(), before.agg(F.max("at")).scalar()
    spans = times.filter("SUPPLIER_KEY IS NOT NULL").groupBy("SUPPLIER_KEY", "at").agg(F.max("known").alias("known")).withColumn(
        "next", F.lead("at").over(Window.partitionBy("SUPPLIER_KEY").orderBy("at")))
    end = c("at") + limit
    silent = spans.filter(F.coalesce(c("next"), now) > end)
    reported = c("known") & F.coalesce(then > end, F.lit(False))
    found = F.array(F.when(~reported, F.struct(F.lit("silent").alias("EVENT"), end.alias("when"))),
                    F.when(c("next").isNotNull(), F.struct(F.lit("resumed").alias("EVENT"), c("next").alias("when"))))
    return silent.select("SUPPLIER_KEY", F.timestamp_micros("at").alias("LAST_LOADED_AT"), F.explode(F.array_compact(found)).alias("e")).select(
        "SUPPLIER_KEY", "LAST_LOADED_AT", "e.EVENT", F.timestamp_micros("e.when").alias("EVENT_AT"))


def supplier_silence(stream: DataFrame, work: str, days: int = 60) -> DataFrame:
    """One 'silent' event per pause of over ``days`` days in a supplier's landings, and one 'resumed' if it ends.

    The stream brings rows in landing order. Suppliers are told apart without regard
    to case and white space. Events are appended to ``work/events``; running again
    resumes after the last finished batch. Returns all events.
    """
    spark = stream.sparkSession
    rows = stream.filter("loaded_at IS NOT NULL").select(name_key(c("supplier")).alias("SUPPLIER_KEY"), F.unix_micros("loaded_at").alias("at"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        landed = batch.distinct().persist()
        try:
            before = read_batch(spark, f"{work}/last", batch_id - 1, _LAST)
            write_batch(silence_events(landed, before, days * DAY_MICROS), f"{work}/events", batch_id)
            write_batch(landed.union(before).groupBy("SUPPLIER_KEY").agg(F.max("at").alias("at")), f"{work}/last", batch_id)
        finally:
            landed.unpersist()

    run_to_completion(rows, handle, f"{work}/checkpoint")
    return read_batches(spark, f"{work}/events", _EVENT).drop("batch_id")
