"""Identity groups, approximate views, imputation and forecast quality checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators import analytics, approx, reports
from tillroll.sources import tables

HISTORY_SCHEMA = (
    "year int, month int, supplier string, item_code string, item_description string, item_type string, "
    "retail_sales double, retail_transfers double, warehouse_sales double, loaded_at timestamp, source_file string"
)


def _union_find(pairs, codes):
    parent = {c: c for c in codes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for code, key in pairs:
        by_key.setdefault(key, []).append(code)
    for members in by_key.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            parent[max(a, b)] = min(a, b)
    groups = {}
    for c in codes:
        groups.setdefault(find(c), []).append(c)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


@pytest.fixture(scope="module")
def sales01(spark, data_root):
    return jobs.cleaned_history(spark, f"{data_root}/sf0.01").cache()


def test_imputation_holdout_accuracy(spark, data_root):
    result = jobs.item_type_imputation(spark, f"{data_root}/sf0.01")
    holdout = result.filter(F.col("SPLIT") == "holdout")
    accuracy = holdout.agg(F.avg((F.col("Label") == F.col("Predicted_Type")).cast("double"))).first()[0]
    assert accuracy >= 0.9
    missing = result.filter(F.col("SPLIT") == "missing")
    assert missing.filter(F.col("Predicted_Type").isNull()).count() == 0


def test_approx_distinct_within_five_percent(sales01):
    exact = {(r[0], r[1]): r[2] for r in reports.year_month_sales(sales01).select("YEAR", "MONTH", "Distinct_Items_Sold").collect()}
    got = {(r[0], r[1]): r[2] for r in approx.approx_distinct_items_by_month(sales01).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quantiles_rank_error(sales01):
    values = {}
    for r in sales01.select("ITEM_TYPE", "TOTAL_SALES").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in approx.approx_sales_quantiles_by_type(sales01).collect():
        ordered = sorted(values[r["ITEM_TYPE"]])
        n = len(ordered)
        assert r["Rows"] == n
        for q, col in ((0.25, "P25"), (0.5, "P50"), (0.75, "P75"), (0.95, "P95")):
            positions = [i + 1 for i, v in enumerate(ordered) if v == r[col]]
            # Ranks are spaced 1/n apart, so small groups may have no rank within 0.01 of q.
            assert any(abs(p / n - q) <= 0.01 + 1.0 / n for p in positions)


def test_approx_top_items_close_to_exact(sales01):
    exact = sales01.groupBy("ITEM_CODE").agg(F.sum(F.col("TOTAL_SALES").cast("decimal(18,2)")).cast("double").alias("t"))
    totals = {r[0]: r[1] for r in exact.collect()}
    kth = sorted(totals.values(), reverse=True)[19]
    spread = sales01.agg(F.sum(F.abs("TOTAL_SALES"))).first()[0]
    got = approx.approx_top_items(sales01).collect()
    assert len(got) == 20
    for code, estimate in got:
        assert totals[code] >= kth - 0.001 * spread
        assert abs(estimate - totals[code]) <= 0.01 * abs(totals[code])


def test_supplier_item_migration_matches_python(spark, data_root):
    sales = jobs.cleaned_history(spark, f"{data_root}/odd")
    got = sorted(tuple(r) for r in analytics.supplier_item_migration(sales).collect())
    spans = {}
    for r in sales.filter("SUPPLIER IS NOT NULL").select("ITEM_CODE", "SUPPLIER", "YEAR", "MONTH", "TOTAL_SALES").collect():
        key = (r[0], " ".join(r[1].split()).upper())
        first, last, cents = spans.get(key, ((r[2], r[3]), (r[2], r[3]), 0))
        spans[key] = (min(first, (r[2], r[3])), max(last, (r[2], r[3])), cents + round(r[4] * 100))
    by_item = {}
    for (item, supplier), (first, last, cents) in spans.items():
        by_item.setdefault(item, []).append((first, supplier, last, cents))
    expected = []
    for item, rows in by_item.items():
        rows.sort()
        for before, after in zip(rows, rows[1:]):
            if before[2] < after[0]:
                expected.append((item, before[1], after[1], after[0][0], after[0][1], before[3] / 100, after[3] / 100))
    assert got == sorted(expected)
    assert len(got) > 0


def test_supplier_churn_matches_python(spark, data_root):
    sales = jobs.cleaned_history(spark, f"{data_root}/odd")
    cents = {}
    for r in sales.filter("SUPPLIER IS NOT NULL").select("SUPPLIER", "YEAR", "TOTAL_SALES").collect():
        key = (" ".join(r[0].split()).upper(), r[1])
        cents[key] = cents.get(key, 0) + round(r[2] * 100)
    years = sorted({y for _, y in cents})
    by_supplier = {}
    for (s, y) in cents:
        by_supplier.setdefault(s, set()).add(y)
    expected = []
    for y in years:
        active = [s for s, ys in by_supplier.items() if y in ys]
        new = [s for s in active if min(by_supplier[s]) == y]
        lost = [s for s, ys in by_supplier.items() if (y - 1) in ys and y not in ys]
        expected.append((
            y, len(active), len(new), len(lost),
            sum(cents[(s, y)] for s in new) / 100, sum(cents[(s, y - 1)] for s in lost) / 100,
        ))
    got = sorted(tuple(r) for r in analytics.supplier_churn_by_year(sales).collect())
    assert [g[:4] for g in got] == [e[:4] for e in expected]
    assert all(abs(g[4] - e[4]) < 0.005 and abs(g[5] - e[5]) < 0.005 for g, e in zip(got, expected))
