"""Streaming jobs equal their batch counterparts and never double count on restart."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import rows_of
from tillroll.operators.cleaning import clean_sales
from tillroll.plans import feed
from tillroll.sources import tables
from tillroll.streaming import jobs as streams
from tillroll.streaming.core import table_stream


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.001"


def test_supplier_running_totals_restart(spark, root):
    work = tempfile.mkdtemp(prefix="stream-")
    first = rows_of(streams.supplier_running_totals(streams.stream_history(spark, root), work).collect())
    again = rows_of(streams.supplier_running_totals(streams.stream_history(spark, root), work).collect())
    assert again == first
    sales = clean_sales(tables.sales_history(spark, root))
    batch = sales.groupBy("SUPPLIER").agg(
        F.round(F.sum(F.col("TOTAL_SALES").cast("decimal(18,2)")), 2).cast("double"),
        F.count(F.lit(1)),
        F.max("LOADED_AT"),
    )
    assert first == rows_of(batch.collect())


def test_monthly_totals_restart_and_closing(spark, root):
    work = tempfile.mkdtemp(prefix="stream-")
    first = rows_of(streams.monthly_totals_with_late_rows(streams.stream_history(spark, root), work).collect())
    again = rows_of(streams.monthly_totals_with_late_rows(streams.stream_history(spark, root), work).collect())
    assert again == first
    closed = spark.read.parquet(f"{work}/closed")
    assert closed.count() == closed.select("YEAR", "MONTH").distinct().count()
    late_rows = sum(r[4] for r in first)
    assert spark.read.parquet(f"{work}/late").count() == late_rows


def test_drop_file_ingest_equals_batch_load(spark, root):
    lines = tables.sales_feed_lines(spark, root)
    work = tempfile.mkdtemp(prefix="stream-")
    streamed = streams.drop_file_ingest(table_stream(spark, root, tables.FEED_FILES), lines, work)
    batch = feed.incremental_load(lines, tables.feed_files(spark, root), tempfile.mkdtemp(prefix="load-"))
    assert rows_of(streamed.collect()) == rows_of(batch.collect())


def test_daily_volume_counts_every_row(spark, root):
    work = tempfile.mkdtemp(prefix="stream-")
    result = streams.daily_load_volume(streams.stream_history(spark, root), work)
    total = result.agg(F.sum("Landed_Rows")).first()[0]
    assert total == tables.sales_history(spark, root).count()


def _split_history(spark, root, parts=4):
    """The landed history rewritten as several files in landing order (a multi-batch stream)."""
    folder = tempfile.mkdtemp(prefix="landed-")
    history = tables.sales_history(spark, root)
    ranked = history.withColumn("_bucket", F.ntile(parts).over(Window.orderBy("loaded_at"))).cache()
    for bucket in range(1, parts + 1):
        part = ranked.filter(F.col("_bucket") == bucket).drop("_bucket").coalesce(1)
        part.write.mode("append").parquet(f"{folder}/sales_history.parquet")
    ranked.unpersist()
    return folder


def test_monthly_totals_over_several_batches(spark, root):
    folder = _split_history(spark, root)
    work = tempfile.mkdtemp(prefix="stream-")
    stream = table_stream(spark, folder, tables.SALES_HISTORY, max_files_per_trigger=1)
    result = rows_of(streams.monthly_totals_with_late_rows(stream, work).collect())
    single = rows_of(streams.monthly_totals_with_late_rows(streams.stream_history(spark, root), tempfile.mkdtemp()).collect())
    assert result == single
    assert spark.read.parquet(f"{work}/snapshot").select("batch_id").distinct().count() == 4
    closed = spark.read.parquet(f"{work}/closed")
    assert closed.count() == closed.select("YEAR", "MONTH").distinct().count() > 0
    again = streams.monthly_totals_with_late_rows(
        table_stream(spark, folder, tables.SALES_HISTORY, max_files_per_trigger=1), work
    )
    assert rows_of(again.collect()) == result


def test_supplier_totals_over_several_batches(spark, root):
    folder = _split_history(spark, root)
    stream = table_stream(spark, folder, tables.SALES_HISTORY, max_files_per_trigger=1)
    streamed = rows_of(streams.supplier_running_totals(stream, tempfile.mkdtemp(prefix="stream-")).collect())
    single = rows_of(streams.supplier_running_totals(streams.stream_history(spark, root), tempfile.mkdtemp()).collect())
    assert streamed == single


def test_drop_file_ingest_over_several_batches(spark, root):
    lines = tables.sales_feed_lines(spark, root)
    files = tables.feed_files(spark, root).orderBy("received_at").collect()
    folder = tempfile.mkdtemp(prefix="arrivals-")
    schema = tables.feed_files(spark, root).schema
    for start in range(0, len(files), 2):
        chunk = spark.createDataFrame(files[start:start + 2], schema)
        chunk.coalesce(1).write.mode("append").parquet(f"{folder}/feed_files.parquet")
    work = tempfile.mkdtemp(prefix="stream-")
    arrivals = table_stream(spark, folder, tables.FEED_FILES, max_files_per_trigger=1)
    streamed = rows_of(streams.drop_file_ingest(arrivals, lines, work).collect())
    batch = feed.incremental_load(lines, tables.feed_files(spark, root), tempfile.mkdtemp(prefix="load-"))
    assert streamed == rows_of(batch.collect())
    manifest = spark.read.parquet(f"{work}/loaded/manifest")
    assert manifest.count() == len(files) == manifest.select("file_name").distinct().count()


def test_daily_volume_over_several_batches(spark, root):
    folder = _split_history(spark, root)
    stream = table_stream(spark, folder, tables.SALES_HISTORY, max_files_per_trigger=1)
    streamed = rows_of(streams.daily_load_volume(stream, tempfile.mkdtemp(prefix="stream-")).collect())
    single = rows_of(streams.daily_load_volume(streams.stream_history(spark, root), tempfile.mkdtemp()).collect())
    assert streamed == single
