"""The whole report run and the exports: folders, single headed files, manifests, reruns."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from tillroll.operators import cleaning, reports
from tillroll.plans import pipeline
from tillroll.sources import csv_files, tables
from tests.test_hand_fixture import HAND_CSV


def _part_files(folder):
    return sorted(glob.glob(os.path.join(folder, "part-*.csv")))


def test_write_report_overwrites_with_one_file(spark):
    root = tempfile.mkdtemp(prefix="export-")
    first = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    second = spark.createDataFrame([(3, "")], "k int, v string")
    csv_files.write_report(first, root, "R")
    path = csv_files.write_report(second, root, "R")
    files = _part_files(path)
    assert len(files) == 1
    assert open(files[0]).read().splitlines() == ["k,v", '3,""']


def test_drop_file_run_writes_sixteen_folders_and_reruns_the_same(spark, data_root):
    lines = tables.sales_feed_lines(spark, f"{data_root}/sf0.001")
    root, work = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="work-")
    manifest = {r[0]: r[1] for r in pipeline.run_pipeline(spark, lines, root, work).collect()}
    assert list(manifest) == list(reports.EXPORTED_REPORTS)
    for name, rows in manifest.items():
        files = _part_files(os.path.join(root, name))
        assert len(files) == 1
        assert len(open(files[0]).read().splitlines()) == rows + 1
    again = {r[0]: r[1] for r in pipeline.run_pipeline(spark, lines, root, work).collect()}
    assert again == manifest
    rejected = spark.read.parquet(os.path.join(root, "_quarantine"))
    assert rejected.filter(F.col("REASON") == "missing_key").count() > 0


def test_csv_run_matches_reports(spark, tmp_path):
    source = tmp_path / "in.csv"
    source.write_text(HAND_CSV)
    root, work = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="work-")
    manifest = {r[0]: r[1] for r in pipeline.run_csv_pipeline(spark, str(source), root, work).collect()}
    sales = cleaning.clean_sales(csv_files.read_sales_csv(spark, str(source)))
    assert manifest == {name: report(sales).count() for name, report in reports.EXPORTED_REPORTS.items()}
    yearly = spark.read.schema(reports.yearly_sales(sales).schema).option("header", "true").csv(os.path.join(root, "Yearly_Sales"))
    assert [tuple(r) for r in yearly.collect()] == [(2023, 45.01, 22.99, 68.0, 4, 5), (2024, 16.0, 4.0, 20.0, 2, 3)]


def test_tables_are_written_densely(spark, tmp_path):
    written = pipeline.write_table(spark.range(10), str(tmp_path / "table"))
    assert written.count() == 10 and all(".zstd." in name for name in written.inputFiles())


def test_materialize_releases_the_cache(spark, data_root):
    sales = cleaning.clean_sales(tables.sales_history(spark, f"{data_root}/sf0.001"))
    with pipeline.materialize(sales) as (cached, rows):
        assert cached.is_cached and rows == sales.count()
    assert not cached.is_cached
