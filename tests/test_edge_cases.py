"""Reader and report edge cases: odd headers, bad numbers, empty input, ties at cut-offs.

All rows here are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tillroll.operators import cleaning, profiling, reports
from tillroll.sources.csv_files import read_sales_csv

HEADER = "YEAR,MONTH,SUPPLIER,ITEM CODE,ITEM DESCRIPTION,ITEM TYPE,RETAIL SALES,RETAIL TRANSFERS,WAREHOUSE SALES"


def _csv(spark, tmp_path, text, name="in.csv"):
    path = tmp_path / name
    path.write_text(text)
    return read_sales_csv(spark, str(path))


def test_quoting_padding_and_field_counts(spark, tmp_path):
    text = HEADER + "\n" + "\n".join([
        '2024,1,"  Acme  ",007,"say \\"hi\\"",HOME,1.5,"",2',
        "2024,2,  Birch  ,7,Cup,HOME,1,1",
        "2024,3,Cedar,8,Pot,HOME,1,1,1,extra",
    ]) + "\n"
    rows = cleaning.clean_sales(_csv(spark, tmp_path, text)).orderBy("MONTH").collect()
    assert rows[0]["SUPPLIER"] == "  Acme  " and rows[0]["ITEM_DESCRIPTION"] == 'say "hi"'
    assert rows[0]["ITEM_CODE"] == "007" and rows[0]["RETAIL_TRANSFERS"] == 0.0
    assert rows[1]["SUPPLIER"] == "Birch" and rows[1]["WAREHOUSE_SALES"] == 0.0
    assert rows[2]["WAREHOUSE_SALES"] == 1.0
    assert reports.overall_metrics(cleaning.clean_sales(_csv(spark, tmp_path, text))).first()["Distinct_Items_Sold"] == 3


def test_inference_merges_codes(spark, tmp_path):
    text = HEADER + "\n2024,1,A,007,x,T,1,0,0\n2024,1,A,7,x,T,1,0,0\n"
    path = tmp_path / "codes.csv"
    path.write_text(text)
    as_text = cleaning.clean_sales(read_sales_csv(spark, str(path)))
    inferred = cleaning.clean_sales(read_sales_csv(spark, str(path), infer_schema=True))
    assert reports.summary_kpis(as_text).first()["Unique_Items"] == 2
    assert reports.summary_kpis(inferred).first()["Unique_Items"] == 1


def test_nan_is_zero_and_text_measure_fails(spark, tmp_path):
    ok = cleaning.clean_sales(_csv(spark, tmp_path, HEADER + "\n2024,1,A,1,x,T,NaN,0,1\n", "nan.csv")).first()
    assert ok["RETAIL_SALES"] == 0.0 and ok["TOTAL_SALES"] == 1.0
    bad = cleaning.clean_sales(_csv(spark, tmp_path, HEADER + "\n2024,1,A,1,x,T,n/a,0,1\n", "bad.csv"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        bad.collect()


def test_header_variants_and_dotted_extra_column(spark, tmp_path):
    text = (
        " item code , year,month,Supplier,ITEM_DESCRIPTION,item type,retail sales,RETAIL TRANSFERS,warehouse_sales,STORE.REGION\n"
        "A1,2024,1,S,d,T,1,0,2,north\n"
    )
    raw = _csv(spark, tmp_path, text, "variants.csv")
    profile = {r["COLUMN"]: r["NULL_COUNT"] for r in profiling.profile(raw).collect()}
    assert profile["STORE.REGION"] == 0
    row = cleaning.clean_sales(raw).first()
    assert row["TOTAL_SALES"] == 3.0 and row["STORE.REGION"] == "north"


def test_missing_and_colliding_columns(spark):
    missing = spark.createDataFrame([(2024, 1)], "YEAR int, MONTH int")
    with pytest.raises(ValueError, match="ITEM_CODE"):
        cleaning.clean_sales(missing)
    columns = [c.lower() for c in HEADER.split(",")] + ["ITEM_CODE"]
    colliding = spark.createDataFrame([tuple(["1"] * len(columns))], ", ".join(f"`{c}` string" for c in columns))
    with pytest.raises(ValueError, match="ITEM_CODE"):
        cleaning.clean_sales(colliding)


def test_header_only_input(spark, tmp_path):
    sales = cleaning.clean_sales(_csv(spark, tmp_path, HEADER + "\n", "empty.csv"))
    overall = reports.overall_metrics(sales).collect()
    assert len(overall) == 1 and overall[0]["Total_Sales"] is None and overall[0]["Total_Records"] == 0
    assert reports.yearly_sales(sales).count() == 0
    assert reports.channel_comparison(sales).first()["Retail_Percentage"] is None


def _rows(spark, rows):
    schema = ", ".join(f"`{c}` string" for c in HEADER.split(","))
    return cleaning.clean_sales(spark.createDataFrame(rows, schema))


def test_ties_at_the_cut_offs(spark):
    twelve = [("2024", "1", f"S{i:02d}", f"I{i:02d}", "d", "T", "10", "0", "0") for i in range(12)]
    twelve += [("2024", "1", "S99", "X", "d", "T", "1", "0", "0")]
    sales = _rows(spark, twelve)
    assert reports.top_items_per_year(sales).count() == 12
    assert sorted(r["Sales_Row_Number"] for r in reports.top_items_per_year(sales).collect()) == list(range(1, 13))
    six = [("2024", "1", f"S{i}", "A", "d", "T", "5", "0", "0") for i in range(6)]
    assert reports.top_suppliers_per_year(_rows(spark, six)).count() == 6
    many = [("2024", "1", f"S{i:02d}", "A", "d", "T", "5", "0", "0") for i in range(25)]
    names = [r["SUPPLIER"] for r in reports.top_suppliers(_rows(spark, many)).collect()]
    assert names == [f"S{i:02d}" for i in range(20)]


def test_zero_grand_total_gives_null_shares(spark):
    sales = _rows(spark, [("2024", "1", "A", "I", "d", "T", "5", "0", "0"), ("2024", "1", "B", "J", "d", "T", "-5", "0", "0")])
    assert all(r["Market_Share_Percent"] is None for r in reports.supplier_market_share(sales).collect())


def test_distinct_items_of_unusual_months(spark):
    """Made-up rows with months below 0 and far above 12."""
    months = [(-17, "a"), (-17, "a"), (-1, "a"), (0, "b"), (13, "a"), (15, "a"), (16, "a"), (16, "b"), (99, "b")]
    raw = spark.createDataFrame(
        [(2024, month, "S", item, "D", "T", 1.0, 0.0, 0.0) for month, item in months],
        "YEAR int, MONTH int, SUPPLIER string, `ITEM CODE` string, `ITEM DESCRIPTION` string, `ITEM TYPE` string, "
        "`RETAIL SALES` double, `RETAIL TRANSFERS` double, `WAREHOUSE SALES` double")
    sales = cleaning.clean_sales(raw)
    expected = [(-17, 1, 2), (-1, 1, 1), (0, 1, 1), (13, 1, 1), (15, 1, 1), (16, 2, 2), (99, 1, 1)]
    for report in (reports.monthly_sales, reports.year_month_sales):
        found = report(sales).select("MONTH", "Distinct_Items_Sold", "Total_Records").collect()
        assert [tuple(row) for row in found] == expected
