"""Physical plans: built-in expressions only, top-k and per-group limits, pruned scans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from tillroll import jobs
from tillroll.operators import analytics, profiling, quality, reports
from tillroll.plans import close, feed
from tillroll.sources import tables
from tillroll.streaming import jobs as streams


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sales(spark, data_root):
    return jobs.cleaned_history(spark, f"{data_root}/sf0.001")


@pytest.mark.parametrize("name", sorted(reports.ALL_REPORTS))
def test_reports_run_without_python(sales, name):
    plan = plan_of(reports.ALL_REPORTS[name](sales))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", ["top_suppliers", "top_items", "bottom_items", "top_supplier_item_types"])
def test_top_k_is_take_ordered(sales, name):
    assert "TakeOrderedAndProject" in plan_of(reports.ALL_REPORTS[name](sales))


def test_per_year_top_k_limits_before_shuffle(sales):
    df = reports.top_items_per_year(sales)
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString() or "WindowGroupLimit" in str(
        df._jdf.queryExecution().optimizedPlan()
    )


def test_profile_reads_the_table_once(spark, data_root):
    df = profiling.profile(tables.sales_history(spark, f"{data_root}/sf0.001"))
    assert plan_of(df).count("FileScan parquet") == 1


def test_scans_read_only_needed_columns(sales):
    plan = plan_of(reports.yearly_sales(sales))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "item_description" not in scan and "source_file" not in scan and "supplier" not in scan


def test_cleaning_filters_reach_the_scan(sales):
    plan = plan_of(reports.monthly_sales(sales))
    assert "IsNotNull(item_code)" in plan and "PushedFilters" in plan


def test_month_tables_are_broadcast_at_run_time(sales):
    df = analytics.item_type_monthly_share(sales)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in final and "BroadcastHashJoin" in final


@pytest.mark.parametrize("report", [reports.monthly_sales, reports.year_month_sales])
def test_items_are_not_shuffled_for_every_month(sales, report):
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)", plan_of(report(sales)))
    assert keys and not any("MONTH#" in k and "ITEM_CODE#" in k for k in keys)


def exchanges(df) -> int:
    return sum("Exchange " in line for line in plan_of(df).splitlines())


def test_current_view_takes_one_shuffle(spark, data_root):
    assert exchanges(jobs.history_current_view(spark, f"{data_root}/sf0.001")) == 1


def test_restatements_shuffle_rows_once(spark, data_root):
    assert exchanges(jobs.restatement_impact_by_month(spark, f"{data_root}/sf0.001")) == 2  # the second holds months only


def test_merge_takes_one_shuffle(spark, data_root):
    history = tables.sales_history(spark, f"{data_root}/sf0.001")
    assert exchanges(feed.latest_versions(feed.history_versions(history), clustered=True)) == 1


def test_level_shift_takes_one_shuffle(spark, data_root):
    assert exchanges(jobs.item_level_shift(spark, f"{data_root}/sf0.001")) == 1


def test_transfer_buildup_takes_one_shuffle(spark, data_root):
    assert exchanges(jobs.transfer_buildup_by_item(spark, f"{data_root}/sf0.001")) == 1


def test_yearly_leaders_are_found_from_totals_alone(sales):
    scans = [line for line in plan_of(reports.top_items_per_year(sales)).splitlines() if "FileScan parquet" in line]
    assert any("item_description" not in line for line in scans)


def test_keys_are_trimmed_without_patterns(spark, data_root):
    history = tables.sales_history(spark, f"{data_root}/sf0.001")
    assert "regexp_replace" not in plan_of(feed.history_versions(history))


def test_equal_rows_are_found_by_hash_first(spark):
    """Made-up rows: signs of zero, NaN and NULL make no difference between copies."""
    rows = [(1, 0.0, None), (1, -0.0, None), (2, float("nan"), "a"), (2, float("nan"), "a"), (3, None, "a"), (3, 0.0, "a")]
    found = quality.exact_duplicate_rows(spark.createDataFrame(rows, "year int, retail_sales double, supplier string"))
    assert "LeftSemi" in plan_of(found)
    assert sorted((row.year, row.Copies) for row in found.collect()) == [(1, 2), (2, 2)]


def test_months_change_against_the_latest_landing(spark):
    """Made-up versions of one sales key: the later landing counts as the figure before."""
    figures = "YEAR int, MONTH int, SUPPLIER string, ITEM_CODE string, RETAIL_SALES double, RETAIL_TRANSFERS double, WAREHOUSE_SALES double"
    landed = [(2024, 1, None, "i", 9.0, 0.0, 0.0, 1), (2024, 1, None, "i", 5.0, 0.0, 0.0, 2)]
    before = spark.createDataFrame(landed, f"{figures}, LOADED_AT int")
    after = spark.createDataFrame([(2024, 1, None, "i", 5.0, 0.0, 0.0), (2024, 2, "s", "i", 1.0, 0.0, 0.0)], figures)
    found = {row.MONTH: (row.STATUS, row.Sales_Before, row.Keys_Added) for row in close.month_changes(before, after).collect()}
    assert found == {1: ("unchanged", 5.0, 0), 2: ("new", None, 1)}


def test_month_stream_holds_no_landed_rows(spark, data_root, tmp_path, monkeypatch):
    held, persist = [], DataFrame.persist
    for kind in {DataFrame, type(spark.range(1))}:
        monkeypatch.setattr(kind, "persist", lambda self, *a, f=persist if kind is DataFrame else kind.persist: held.append(self.columns) or f(self, *a))
    streams.monthly_totals_with_late_rows(streams.stream_history(spark, f"{data_root}/sf0.001"), str(tmp_path)).collect()
    assert held and all("ITEM_CODE" not in columns for columns in held)
