"""Streaming jobs: month totals with late-data routing, supplier running totals,
daily landing volume and continuous drop-file ingest.

Each job reads its table as a stream, runs until everything available is
processed (``availableNow``) and returns the final result read back from its
sink. Rerunning with the same work folder resumes from the checkpoint and
never counts a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.functions.money import from_cents, money_sum, rounded, zero_if_missing
from tillroll.operators.cleaning import clean_sales
from tillroll.operators.quality import DAY_MICROS, delay_micros, month_end
from tillroll.plans import feed
from tillroll.sources import tables
from tillroll.streaming.core import (
    BATCH,
    latest_per_key,
    read_batch,
    read_batches,
    run_to_completion,
    table_stream,
    write_batch,
)

c = F.col
LATENESS_DAYS = 60


_SNAPSHOT_SCHEMA = (
    "YEAR int, MONTH int, on_rows long, on_cents long, late_rows long, late_cents long, "
    "closed boolean, watermark timestamp"
)


def monthly_totals_with_late_rows(stream: DataFrame, work: str, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Month totals that close ``lateness_days`` after each month ends.

    Per micro-batch ``b``: rows landed ``lateness_days`` or more after their
    month ended go to the late-data table ``late/``; the batch's per-month
    counts and cent sums are added to the previous batch's snapshot (one row
    per month) giving ``snapshot/batch_id=b``; months whose closing time the
    stream has passed (by landing time) are emitted once to ``closed/``.
    Each batch reads only the previous snapshot, and a replayed batch
    rebuilds the same snapshot. A batch's rows are read for the late ones and
    again for the sums, never held in memory. The returned final result is the last
    snapshot.
    """
    spark = stream.sparkSession
    cleaned = clean_sales(stream).filter(c(S.MONTH).between(1, 12))
    delay = delay_micros(c("LOADED_AT"), c(S.YEAR), c(S.MONTH))
    tagged = cleaned.withColumn("_late", delay >= lateness_days * DAY_MICROS)

    def closes_by(instant):
        limit = F.unix_micros(month_end(c(S.YEAR), c(S.MONTH))) + lateness_days * DAY_MICROS
        return limit <= F.unix_micros(instant)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.filter(c("_late")).drop("_late"), f"{work}/late", batch_id)
        cents = F.rint(c(S.TOTAL_SALES) * 100.0).cast("long")
        added = batch.groupBy(S.YEAR, S.MONTH).agg(
            F.count_if(~c("_late")).alias("on_rows"),
            F.coalesce(F.sum(F.when(~c("_late"), cents)), F.lit(0)).alias("on_cents"),
            F.count_if(c("_late")).alias("late_rows"),
            F.coalesce(F.sum(F.when(c("_late"), cents)), F.lit(0)).alias("late_cents"),
            F.lit(False).alias("closed"),
            F.max("LOADED_AT").alias("watermark"),
        ).persist()
        previous = read_batch(spark, f"{work}/snapshot", batch_id - 1, _SNAPSHOT_SCHEMA)
        merged = previous.unionByName(added).groupBy(S.YEAR, S.MONTH).agg(
            F.sum("on_rows").alias("on_rows"),
            F.sum("on_cents").alias("on_cents"),
            F.sum("late_rows").alias("late_rows"),
            F.sum("late_cents").alias("late_cents"),
            F.max("closed").alias("was_closed"),
        )
        watermark = previous.unionByName(added).agg(F.max("watermark")).first()[0]
        now_closed = closes_by(F.lit(watermark)) if watermark is not None else F.lit(False)
        snapshot = merged.select(
            S.YEAR, S.MONTH, "on_rows", "on_cents", "late_rows", "late_cents",
            (c("was_closed") | now_closed).alias("closed"), F.lit(watermark).cast("timestamp").alias("watermark"),
            c("was_closed"),
        ).persist()
        try:
            write_batch(snapshot.drop("was_closed"), f"{work}/snapshot", batch_id)
            newly = snapshot.filter(c("closed") & ~c("was_closed"))
            write_batch(_month_rows(newly), f"{work}/closed", batch_id)
        finally:
            snapshot.unpersist()
            added.unpersist()

    run_to_completion(tagged, handle, f"{work}/checkpoint")
    return final_month_totals(spark, work)


def _month_rows(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(
        S.YEAR,
        S.MONTH,
        c("on_rows").alias("On_Time_Rows"),
        rounded(from_cents(c("on_cents"))).alias("On_Time_Sales"),
        c("late_rows").alias("Late_Rows"),
        rounded(from_cents(c("late_cents"))).alias("Late_Sales"),
    )


def final_month_totals(spark: SparkSession, work: str) -> DataFrame:
    """Per month: on-time and late row counts and rounded exact sales, from the last snapshot."""
    snapshots = read_batches(spark, f"{work}/snapshot", _SNAPSHOT_SCHEMA)
    last = snapshots.agg(F.max(BATCH)).first()[0]
    return _month_rows(snapshots.filter(c(BATCH) == last))


def supplier_running_totals(stream: DataFrame, work: str) -> DataFrame:
    """Running totals per stored supplier, kept in Spark's state store across restarts."""
    spark = stream.sparkSession
    totals = (
        clean_sales(stream)
        .groupBy(S.SUPPLIER)
        .agg(
            money_sum(c(S.TOTAL_SALES)).alias("_sales"),
            F.count(F.lit(1)).alias("Rows"),
            F.max("LOADED_AT").alias("Last_Loaded_At"),
        )
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{work}/updates", batch_id)

    run_to_completion(totals, handle, f"{work}/checkpoint", output_mode="update")
    updates = read_batches(
        spark, f"{work}/updates", "SUPPLIER string, _sales decimal(38,2), Rows long, Last_Loaded_At timestamp"
    )
    final = latest_per_key(updates, [S.SUPPLIER], ["_sales", "Rows", "Last_Loaded_At"])
    return final.select(S.SUPPLIER, rounded(c("_sales")).alias("Total_Sales"), "Rows", "Last_Loaded_At")


def daily_load_volume(stream: DataFrame, work: str) -> DataFrame:
    """Per UTC day of landing: rows landed, rows kept by cleaning, cleaned sales, source files.

    The stream aggregates per (day window, source file); the final result adds
    those up per day, so counting distinct files needs no per-day set.
    """
    spark = stream.sparkSession
    keys = [F.col(k).isNotNull() for k in ("year", "month", "item_code")]
    usable = keys[0] & keys[1] & keys[2]
    total = zero_if_missing(c("retail_sales")) + zero_if_missing(c("warehouse_sales"))
    per_file = stream.groupBy(F.window("loaded_at", "1 day").alias("w"), "source_file").agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_if(usable).alias("clean"),
        money_sum(F.when(usable, total)).alias("sales"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(c("w.start").alias("day"), "source_file", "landed", "clean", "sales"),
                    f"{work}/updates", batch_id)

    run_to_completion(per_file, handle, f"{work}/checkpoint", output_mode="update")
    updates = read_batches(
        spark, f"{work}/updates", "day timestamp, source_file string, landed long, clean long, sales decimal(38,2)"
    )
    final = latest_per_key(updates, ["day", "source_file"], ["landed", "clean", "sales"])
    return final.groupBy(c("day").alias("Window_Start")).agg(
        F.sum("landed").alias("Landed_Rows"),
        F.sum("clean").alias("Clean_Rows"),
        rounded(F.sum("sales")).alias("Landed_Sales"),
        F.count(F.lit(1)).alias("Source_Files"),
    )


def drop_file_ingest(arrivals: DataFrame, lines: DataFrame, work: str) -> DataFrame:
    """Load drop files as their arrival records stream in, exactly once.

    Each micro-batch of arrivals is taken in received order by the manifest
    based incremental load, so resends are skipped and a replayed batch
    rewrites the same partitions.
    """
    spark = arrivals.sparkSession
    target = f"{work}/loaded"

    def handle(batch: DataFrame, batch_id: int) -> None:
        feed.incremental_load(lines, batch.select("file_name", "received_at"), target)

    run_to_completion(arrivals, handle, f"{work}/checkpoint")
    return feed.read_loaded(spark, target)


def stream_history(spark: SparkSession, root: str, files: int = 1000) -> DataFrame:
    """The landed sales history as a stream, at most ``files`` files a batch, so that a first run is no single huge batch."""
    return table_stream(spark, root, tables.SALES_HISTORY, max_files_per_trigger=files)


# DuckDB statements over the view ``sales_history`` stating the final results (test oracles).
def _clean_sql() -> str:
    from tillroll.operators.cleaning import CLEAN_SALES_ROWS_SQL

    return CLEAN_SALES_ROWS_SQL


_LATE = (
    "(epoch_us(LOADED_AT) - epoch_us(make_timestamptz(CAST(YEAR + (MONTH = 12)::INT AS BIGINT), "
    "CAST(CASE WHEN MONTH = 12 THEN 1 ELSE MONTH + 1 END AS BIGINT), 1, 0, 0, 0, 'UTC')) >= 60 * 86400000000)"
)

STREAM_MONTHLY_TOTALS_SQL = f"""
SELECT YEAR, MONTH, count(*) FILTER (WHERE NOT late) AS On_Time_Rows,
       coalesce(CAST(round(sum(CASE WHEN NOT late THEN CAST(TOTAL_SALES AS DECIMAL(18,2)) END), 2) AS DOUBLE), 0.0) AS On_Time_Sales,
       count(*) FILTER (WHERE late) AS Late_Rows,
       coalesce(CAST(round(sum(CASE WHEN late THEN CAST(TOTAL_SALES AS DECIMAL(18,2)) END), 2) AS DOUBLE), 0.0) AS Late_Sales
FROM (SELECT *, {_LATE} AS late FROM ({_clean_sql()}) AS c WHERE MONTH BETWEEN 1 AND 12) AS t
GROUP BY YEAR, MONTH"""

STREAM_SUPPLIER_RUNNING_TOTALS_SQL = f"""
SELECT SUPPLIER, CAST(round(sum(CAST(TOTAL_SALES AS DECIMAL(18,2))), 2) AS DOUBLE) AS Total_Sales,
       count(*) AS "Rows", max(LOADED_AT) AS Last_Loaded_At
FROM ({_clean_sql()}) AS c GROUP BY SUPPLIER"""


def _fill(m: str) -> str:
    return f"(CASE WHEN {m} IS NULL OR isnan({m}) THEN 0.0 ELSE {m} END)"


STREAM_DAILY_LOAD_VOLUME_SQL = f"""
SELECT date_trunc('day', timezone('UTC', loaded_at)) AS Window_Start, count(*) AS Landed_Rows,
       count(*) FILTER (WHERE usable) AS Clean_Rows,
       CAST(round(sum(CASE WHEN usable THEN CAST({_fill('retail_sales')} + {_fill('warehouse_sales')} AS DECIMAL(18,2)) END), 2) AS DOUBLE) AS Landed_Sales,
       count(DISTINCT source_file) AS Source_Files
FROM (SELECT *, year IS NOT NULL AND month IS NOT NULL AND item_code IS NOT NULL AS usable FROM sales_history) AS t
GROUP BY 1"""
