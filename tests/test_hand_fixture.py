"""Golden values of every report on a small hand-written CSV.

The rows are made up for the test. They cover ties, an exact repeat, NULL
dimensions and measures, missing keys, negatives, zero divisors, gaps
between months, a year end, half-cent averages, padding and a quoted comma.
"""

from __future__ import annotations

import pytest

from tests.conftest import rows_of
from tillroll.operators import cleaning, profiling, reports
from tillroll.sources.csv_files import read_sales_csv

HAND_CSV = """YEAR,MONTH,SUPPLIER,ITEM CODE,ITEM DESCRIPTION,ITEM TYPE,RETAIL SALES,RETAIL TRANSFERS,WAREHOUSE SALES
2023,2,Acme,A1,Kettle,HOME,10.00,4.00,20.00
2023,2,Birch,B1,"Tea, green",FOOD,30.00,0,
2023,3,Acme,A2,Spoon,HOME,5.00,-1.00,-5.00
2023,10,Acme,A1,Kettle,HOME,0.01,1.01,9.99
2023,12,,C1,Crate,,,,-2.00
2024,1,Birch,B1,"Tea, green",FOOD,8.00,3.00,2.00
2024,1,Birch,B1,"Tea, green",FOOD,8.00,3.00,2.00
2024,2,  Cedar  ,007,Sample,PROMO,,,
,2,Acme,A1,Kettle,HOME,99.00,0,0
2024,,Acme,A1,Kettle,HOME,99.00,0,0
2024,2,Acme,,Kettle,HOME,99.00,0,0
"""

N = None
EXPECTED = {
    "overall_metrics": [(61.01, 26.99, 88.0, 10.01, 5, 3, 3, 8)],
    "sales_distribution": [(7.63, 30.0, 0.0, 3.37, 20.0, -5.0)],
    "yearly_sales": [(2023, 45.01, 22.99, 68.0, 4, 5), (2024, 16.0, 4.0, 20.0, 2, 3)],
    "monthly_sales": [(1, 16.0, 4.0, 20.0, 1, 2), (2, 40.0, 20.0, 60.0, 3, 3), (3, 5.0, -5.0, 0.0, 1, 1),
                      (10, 0.01, 9.99, 10.0, 1, 1), (12, 0.0, -2.0, -2.0, 1, 1)],
    "year_month_sales": [("2023-2", 2023, 2, 40.0, 20.0, 60.0, 2, 2), ("2023-3", 2023, 3, 5.0, -5.0, 0.0, 1, 1),
                         ("2023-10", 2023, 10, 0.01, 9.99, 10.0, 1, 1), ("2023-12", 2023, 12, 0.0, -2.0, -2.0, 1, 1),
                         ("2024-1", 2024, 1, 16.0, 4.0, 20.0, 1, 2), ("2024-2", 2024, 2, 0.0, 0.0, 0.0, 1, 1)],
    "top_suppliers": [("Birch", 50.0, 46.0, 4.0, 1, 3), ("Acme", 40.0, 15.01, 24.99, 2, 3),
                      ("Cedar", 0.0, 0.0, 0.0, 1, 1), (N, -2.0, 0.0, -2.0, 1, 1)],
    "supplier_market_share": [("Birch", 50.0, 56.82), ("Acme", 40.0, 45.45), ("Cedar", 0.0, 0.0), (N, -2.0, -2.27)],
    "top_items": [("B1", "Tea, green", "FOOD", "Birch", 50.0, 46.0, 4.0, 15.33),
                  ("A1", "Kettle", "HOME", "Acme", 40.0, 10.01, 29.99, 5.01),
                  ("007", "Sample", "PROMO", "Cedar", 0.0, 0.0, 0.0, 0.0),
                  ("A2", "Spoon", "HOME", "Acme", 0.0, 5.0, -5.0, 5.0),
                  ("C1", "Crate", N, N, -2.0, 0.0, -2.0, 0.0)],
    "item_type_sales": [("FOOD", 50.0, 46.0, 4.0, 1, 1), ("HOME", 40.0, 15.01, 24.99, 2, 1),
                        ("PROMO", 0.0, 0.0, 0.0, 1, 1), (N, -2.0, 0.0, -2.0, 1, 0)],
    "bottom_items": [("C1", "Crate", N, N, -2.0), ("007", "Sample", "PROMO", "Cedar", 0.0),
                     ("A2", "Spoon", "HOME", "Acme", 0.0), ("A1", "Kettle", "HOME", "Acme", 40.0),
                     ("B1", "Tea, green", "FOOD", "Birch", 50.0)],
    "top_suppliers_per_year": [(2023, "Acme", 40.0, 1), (2023, "Birch", 30.0, 2), (2023, N, -2.0, 3),
                               (2024, "Birch", 20.0, 1), (2024, "Cedar", 0.0, 2)],
    "month_over_month_growth": [(2023, 2, "2023-2", 60.0, N, N), (2023, 3, "2023-3", 0.0, 60.0, -100.0),
                                (2023, 10, "2023-10", 10.0, 0.0, N), (2023, 12, "2023-12", -2.0, 10.0, -120.0),
                                (2024, 1, "2024-1", 20.0, -2.0, -1100.0), (2024, 2, "2024-2", 0.0, 20.0, -100.0)],
    "cumulative_sales": [(2023, 2, 60.0, 60.0), (2023, 3, 0.0, 60.0), (2023, 10, 10.0, 70.0),
                         (2023, 12, -2.0, 68.0), (2024, 1, 20.0, 20.0), (2024, 2, 0.0, 20.0)],
    "channel_comparison": [(61.01, 26.99, 10.01, 69.33)],
    "channel_by_item_type": [("FOOD", 46.0, 4.0, 92.0), ("HOME", 15.01, 24.99, 37.53), (N, 0.0, -2.0, 0.0),
                             ("PROMO", 0.0, 0.0, N)],
    "transfer_analysis": [("FOOD", 6.0, 2, 3.0), ("HOME", 5.01, 2, 2.51)],
    "items_per_supplier": [("Acme", 2, 1, 40.0), (N, 1, 0, -2.0), ("Birch", 1, 1, 50.0), ("Cedar", 1, 1, 0.0)],
    "top_supplier_item_types": [("Birch", "FOOD", 50.0, 1, 16.67), ("Acme", "HOME", 40.0, 2, 13.33),
                                ("Cedar", "PROMO", 0.0, 1, 0.0), (N, N, -2.0, 1, -2.0)],
    "summary_kpis": [(88.0, 5, 3)],
}

# Reports whose expected rows above are listed in result order.
ORDERED = ("yearly_sales", "monthly_sales", "year_month_sales", "top_suppliers", "supplier_market_share",
           "top_items", "item_type_sales", "bottom_items", "top_suppliers_per_year", "month_over_month_growth",
           "cumulative_sales", "channel_by_item_type", "transfer_analysis", "top_supplier_item_types")


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("hand") / "sales.csv"
    path.write_text(HAND_CSV)
    return read_sales_csv(spark, str(path))


@pytest.fixture(scope="module")
def sales(raw):
    return cleaning.clean_sales(raw).cache()


def test_profile_counts(raw):
    assert profiling.row_count(raw).first()[0] == 11
    nulls = [r["NULL_COUNT"] for r in profiling.profile(raw).collect()]
    assert nulls == [1, 1, 1, 1, 0, 1, 2, 2, 2]


def test_cleaning(sales):
    rows = sales.collect()
    assert len(rows) == 8
    assert [r["TOTAL_SALES"] for r in rows] == [30, 30, 0, 10, -2, 10, 10, 0]
    assert [round(r["NET_RETAIL_SALES"], 2) for r in rows] == [6, 30, 6, -1, 0, 5, 5, 0]
    assert rows[7]["ITEM_CODE"] == "007" and rows[7]["SUPPLIER"] == "Cedar"
    assert rows[1]["ITEM_DESCRIPTION"] == "Tea, green"


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report_golden(sales, name):
    got = [tuple(r) for r in reports.ALL_REPORTS[name](sales).collect()]
    if name in ORDERED:
        assert got == EXPECTED[name]
    else:
        assert rows_of(got) == rows_of(EXPECTED[name])


def test_top_items_per_year_ranks(sales):
    got = [
        (r["YEAR"], r["MONTH"], r["ITEM_CODE"], r["TOTAL_SALES"], r["Sales_Rank"], r["Sales_Dense_Rank"], r["Sales_Row_Number"])
        for r in reports.top_items_per_year(sales).orderBy("YEAR", "Sales_Row_Number").collect()
    ]
    assert got == [
        (2023, 2, "A1", 30, 1, 1, 1), (2023, 2, "B1", 30, 1, 1, 2), (2023, 10, "A1", 10, 3, 2, 3),
        (2023, 3, "A2", 0, 4, 3, 4), (2023, 12, "C1", -2, 5, 4, 5), (2024, 1, "B1", 10, 1, 1, 1),
        (2024, 1, "B1", 10, 1, 1, 2), (2024, 2, "007", 0, 3, 2, 3),
    ]
