"""Exactly-once drop-file loading, resend detection, merging and the corrections audit."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from tillroll import jobs
from tillroll.operators import quality
from tillroll.plans import feed

HEADER = "YEAR,MONTH,SUPPLIER,ITEM CODE,ITEM DESCRIPTION,ITEM TYPE,RETAIL SALES,RETAIL TRANSFERS,WAREHOUSE SALES"


def _files(spark, arrivals):
    return spark.createDataFrame(arrivals, "file_name string, received_at timestamp, declared_rows long")


@pytest.fixture()
def made_up(spark):
    # Made-up drop files: b.csv resends a.csv under another name; c.csv is new.
    body_a = [HEADER, "2025,1,Acme,A1,Kettle,HOME,10,1,5", "2024,12,Birch,B1,Tea,FOOD,3,0,", ",1,Acme,A2,Cup,HOME,1,1,1"]
    body_c = [HEADER, "2025,2,acme ,A1,Kettle,HOME,7,0,0"]
    rows = [("a.csv", i + 1, l) for i, l in enumerate(body_a)]
    rows += [("b.csv", i + 1, l) for i, l in enumerate(body_a)]
    rows += [("c.csv", i + 1, l) for i, l in enumerate(body_c)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    t = dt.datetime(2025, 3, 1)
    files = _files(spark, [("a.csv", t, 3), ("b.csv", t + dt.timedelta(days=1), 3), ("c.csv", t + dt.timedelta(days=2), 1)])
    return lines, files


def test_resend_skipped_and_rerun_idempotent(spark, made_up):
    lines, files = made_up
    target = tempfile.mkdtemp(prefix="load-")
    first = rows_of(feed.incremental_load(lines, files, target).collect())
    assert sorted({r[0] for r in first}) == ["a.csv", "c.csv"]
    assert len(first) == 3
    again = rows_of(feed.incremental_load(lines, files, target).collect())
    assert again == first
    manifest = {r["file_name"]: r["resend"] for r in spark.read.parquet(f"{target}/manifest").collect()}
    assert manifest == {"a.csv": False, "b.csv": True, "c.csv": False}
    rejected = spark.read.parquet(f"{target}/quarantine").collect()
    assert [(r["FILE_NAME"], r["LINE_NO"], r["REASON"]) for r in rejected] == [("a.csv", 4, "missing_key")]


def test_resend_in_a_later_run(spark, made_up):
    lines, files = made_up
    target = tempfile.mkdtemp(prefix="load-")
    feed.incremental_load(lines, files.filter(F.col("file_name") == "a.csv"), target)
    result = rows_of(feed.incremental_load(lines, files, target).collect())
    assert sorted({r[0] for r in result}) == ["a.csv", "c.csv"]


def test_one_run_equals_several_runs(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/sales_feed_lines.parquet")
    files = spark.read.parquet(f"{data_root}/sf0.001/feed_files.parquet")
    once = rows_of(feed.incremental_load(lines, files, tempfile.mkdtemp(prefix="load-")).collect())
    target = tempfile.mkdtemp(prefix="load-")
    arrivals = sorted(r["received_at"] for r in files.collect())
    for cut in arrivals[::2] + [arrivals[-1]]:
        feed.incremental_load(lines, files.filter(F.col("received_at") <= F.lit(cut)), target)
    assert rows_of(feed.read_loaded(spark, target).collect()) == once


def test_upsert_merge_latest_version_and_rerun(spark, made_up):
    lines, files = made_up
    # Made-up landed history rows for the merge.
    history = spark.createDataFrame(
        [
            (2025, 1, " ACME", "A1 ", "Kettle", "HOME", 1.0, 0.0, 1.0, dt.datetime(2025, 2, 1), "h1.csv"),
            (2024, 12, "Birch", "B1", "Tea", "FOOD", 9.0, 0.0, 9.0, dt.datetime(2025, 4, 1), "h2.csv"),
            (2024, 11, None, "Z9", "Box", None, float("nan"), None, 2.0, dt.datetime(2025, 1, 5), "h3.csv"),
        ],
        "year int, month int, supplier string, item_code string, item_description string, item_type string, "
        "retail_sales double, retail_transfers double, warehouse_sales double, loaded_at timestamp, source_file string",
    )
    target = tempfile.mkdtemp(prefix="merge-")
    loaded = feed.incremental_load(lines, files, tempfile.mkdtemp(prefix="load-"))
    feed.upsert_merge(feed.history_versions(history), target, "history")
    merged = feed.upsert_merge(feed.drop_versions(loaded), target, "drops")
    got = {(r["YEAR"], r["MONTH"], r["SUPPLIER"], r["ITEM_CODE"]): (r["RETAIL_SALES"], r["ORIGIN"]) for r in merged.collect()}
    assert got == {
        (2025, 1, "ACME", "A1"): (10.0, "a.csv"),
        (2024, 12, "BIRCH", "B1"): (9.0, "h2.csv"),
        (2024, 11, None, "Z9"): (0.0, "h3.csv"),
        (2025, 2, "ACME", "A1"): (7.0, "c.csv"),
    }
    before = rows_of(merged.collect())
    assert rows_of(feed.upsert_merge(feed.drop_versions(loaded), target, "drops").collect()) == before


def test_merge_takes_rows_that_appear_later_with_an_older_stamp(spark, made_up):
    lines, files = made_up
    root = tempfile.mkdtemp(prefix="landed-")
    lines.write.parquet(f"{root}/sales_feed_lines.parquet")
    files.write.parquet(f"{root}/feed_files.parquet")
    # Made-up landed rows: the second write is the older one.
    for month, day in ((11, 20), (10, 5)):
        row = (2024, month, "Birch", "B1", "Tea", "FOOD", 9.0, 0.0, 9.0, dt.datetime(2024, 12, day), "h.csv")
        spark.createDataFrame(
            [row],
            "year int, month int, supplier string, item_code string, item_description string, item_type string, "
            "retail_sales double, retail_transfers double, warehouse_sales double, loaded_at timestamp, source_file string",
        ).write.mode("append").parquet(f"{root}/sales_history.parquet")
        merged = {(r["YEAR"], r["MONTH"]) for r in jobs.sales_upsert_merge(spark, root).collect()}
        assert (2024, month) in merged
    assert merged == {(2024, 10), (2024, 11), (2024, 12), (2025, 1), (2025, 2)}


def test_history_and_drops_are_merged_in_one_pass(spark, made_up, monkeypatch):
    lines, files = made_up
    root = tempfile.mkdtemp(prefix="landed-")
    lines.write.parquet(f"{root}/sales_feed_lines.parquet")
    files.write.parquet(f"{root}/feed_files.parquet")
    # A made-up landed row that a drop file restates, then one more of the same month.
    passes, merge = [], feed.latest_versions
    monkeypatch.setattr(feed, "latest_versions", lambda *args, **options: passes.append(1) or merge(*args, **options))
    for number, item in enumerate(("A1", "A7"), 1):
        spark.createDataFrame(
            [(2025, 1, "Acme", item, "Kettle", "HOME", 1.0, 0.0, 1.0, dt.datetime(2025, 2, number), "h.csv")],
            "year int, month int, supplier string, item_code string, item_description string, item_type string, "
            "retail_sales double, retail_transfers double, warehouse_sales double, loaded_at timestamp, source_file string",
        ).write.mode("append").parquet(f"{root}/sales_history.parquet")
        merged = {(r["YEAR"], r["MONTH"], r["ITEM_CODE"]): r["ORIGIN"] for r in jobs.sales_upsert_merge(spark, root).collect()}
        assert len(passes) == number
    assert merged == {(2025, 1, "A1"): "a.csv", (2025, 1, "A7"): "h.csv", (2024, 12, "B1"): "a.csv", (2025, 2, "A1"): "c.csv"}


def test_merge_after_a_first_write_that_left_no_files(spark, made_up):
    lines, files = made_up
    target = tempfile.mkdtemp(prefix="merge-")
    os.makedirs(f"{target}/table/.spark-staging-stopped")
    loaded = feed.incremental_load(lines, files, tempfile.mkdtemp(prefix="load-"))
    assert feed.upsert_merge(feed.drop_versions(loaded), target, "drops").count() == 3


def test_corrections_audit(spark, made_up):
    lines, files = made_up
    # A made-up landed row restated by a.csv.
    history = spark.createDataFrame(
        [(2024, 12, "birch ", "B1", "Tea", "FOOD", 1.25, 0.0, 1.0, dt.datetime(2025, 1, 10), "h.csv")],
        "year int, month int, supplier string, item_code string, item_description string, item_type string, "
        "retail_sales double, retail_transfers double, warehouse_sales double, loaded_at timestamp, source_file string",
    )
    loaded = feed.incremental_load(lines, files, tempfile.mkdtemp(prefix="load-"))
    audit = feed.corrections_audit(quality.history_current_view(history), loaded).collect()
    assert [tuple(r) for r in audit] == [(2024, 12, "BIRCH", "B1", 2.25, 3.0, 0.75, "a.csv")]
