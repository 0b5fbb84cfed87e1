"""Cross-report laws and independence from input partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from tillroll import jobs
from tillroll.operators import analytics, cleaning, quality, reports
from tillroll.sources import tables


@pytest.fixture(scope="module")
def history(spark, data_root):
    return tables.sales_history(spark, f"{data_root}/odd")


@pytest.fixture(scope="module")
def sales(history):
    return cleaning.clean_sales(history)


def test_period_reports_reconcile_with_overall(sales):
    overall = reports.overall_metrics(sales).first()
    yearly = reports.yearly_sales(sales).agg(F.sum("Total_Records"), F.sum("Total_Sales")).first()
    assert yearly[0] == overall["Total_Records"]
    assert abs(yearly[1] - overall["Total_Sales"]) < 0.01 * reports.yearly_sales(sales).count() + 1e-9
    kpis = reports.summary_kpis(sales).first()
    assert (kpis[0], kpis[1], kpis[2]) == (overall["Total_Sales"], overall["Distinct_Items_Sold"], overall["Distinct_Suppliers"])


def test_year_end_running_total_equals_yearly_total(sales):
    last = {r["YEAR"]: r["Cummulative_Sales"] for r in reports.cumulative_sales(sales).collect()}
    for r in reports.yearly_sales(sales).collect():
        months = reports.cumulative_sales(sales).filter(F.col("YEAR") == r["YEAR"]).count()
        assert abs(last[r["YEAR"]] - r["Total_Sales"]) <= 0.005 * months + 1e-9


@pytest.mark.parametrize("name", ["overall_metrics", "top_items", "top_items_per_year", "supplier_market_share",
                                  "month_over_month_growth", "items_per_supplier"])
def test_results_do_not_depend_on_partitioning(history, name):
    a = reports.ALL_REPORTS[name](cleaning.clean_sales(history))
    b = reports.ALL_REPORTS[name](cleaning.clean_sales(history.repartition(13, "supplier").orderBy(F.rand(7))))
    assert rows_of(a.collect()) == rows_of(b.collect())


def test_surplus_duplicates(history):
    dupes = quality.exact_duplicate_rows(history).agg(F.sum(F.col("Copies") - 1)).first()[0]
    assert dupes == history.count() - history.distinct().count()


def test_supplier_variants_cover_all_named_rows(history):
    total = quality.supplier_name_variants(history).agg(F.sum("Rows")).first()[0]
    assert total == history.filter(F.col("supplier").isNotNull()).count()


def test_abc_classes_are_ordered(spark, data_root):
    rows = analytics.item_abc_class(jobs.cleaned_history(spark, f"{data_root}/sf0.001")).orderBy("Cum_Share_Percent").collect()
    classes = [r["Class"] for r in rows]
    assert classes == sorted(classes)


def test_restatement_impact_matches_python(history):
    def fill(v):
        return 0.0 if v is None or v != v else v

    versions = {}
    for r in history.distinct().collect():
        if r["year"] is None or r["month"] is None or r["item_code"] is None:
            continue
        supplier = r["supplier"].strip().upper() if r["supplier"] is not None else None
        key = (r["year"], r["month"], supplier, r["item_code"].strip())
        triple = tuple(fill(r[m]) for m in ("retail_sales", "retail_transfers", "warehouse_sales"))
        versions.setdefault(key, []).append((r["loaded_at"], triple[0] + triple[2], triple))
    expected = {}
    for (year, month, _, _), vs in versions.items():
        first = min((at, total, v) for at, total, v in vs)
        current = max((at, total, v[0], v[1], v) for at, total, v in vs)
        keys, restated, first_cents, current_cents = expected.get((year, month), (0, 0, 0, 0))
        expected[(year, month)] = (
            keys + 1, restated + (first[2] != current[4]),
            first_cents + round(first[1] * 100), current_cents + round(current[1] * 100),
        )
    got = {(r[0], r[1]): r for r in quality.restatement_impact_by_month(history).collect()}
    assert got.keys() == expected.keys()
    for key, (keys, restated, first_cents, current_cents) in expected.items():
        row = got[key]
        assert (row["Keys"], row["Restated_Keys"]) == (keys, restated)
        assert round(row["First_Total"] * 100) == first_cents and round(row["Current_Total"] * 100) == current_cents
    assert sum(r["Restated_Keys"] for r in got.values()) > 0


def test_late_arrival_by_supplier_matches_python(history):
    import datetime as dt

    expected = {}
    for r in history.collect():
        if r["year"] is None or r["month"] is None or not 1 <= r["month"] <= 12 or r["supplier"] is None:
            continue
        end = dt.datetime(r["year"] + (r["month"] == 12), r["month"] % 12 + 1, 1)
        late = (r["loaded_at"] - end) >= dt.timedelta(days=45)
        key = (" ".join(r["supplier"].split()).upper(), r["year"], r["month"])
        rows, late_rows = expected.get(key, (0, 0))
        expected[key] = (rows + 1, late_rows + late)
    got = {(r[0], r[1], r[2]): (r["Rows"], r["Late_Rows"]) for r in quality.late_arrival_by_supplier(history).collect()}
    assert got == expected
