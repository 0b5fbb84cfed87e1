"""Level shifts, successors, the transfer plan, gap repair and supplier statements against plain Python."""

from __future__ import annotations

import csv
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from tests.conftest import rows_of
from tests.test_item_views import FOLDERS, exact, spelled
from tillroll import jobs, schema as S
from tillroll.operators import demand, repair
from tillroll.plans import workspace
from tillroll.plans.statements import LINE, supplier_statements

SALES = "YEAR int, MONTH int, SUPPLIER string, ITEM_CODE string, ITEM_DESCRIPTION string, ITEM_TYPE string, RETAIL_SALES double, RETAIL_TRANSFERS double, WAREHOUSE_SALES double"


def places(value: Fraction) -> float:
    return float((Decimal(value.numerator) / Decimal(value.denominator)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def shifts(rows) -> list[tuple]:
    series = defaultdict(lambda: defaultdict(Fraction))
    for row in rows:
        if 1 <= row.MONTH <= 12:
            series[row.ITEM_CODE][row.YEAR, row.MONTH] += Fraction(exact(row.RETAIL_SALES) + exact(row.WAREHOUSE_SALES))
    found = []
    for item, months in series.items():
        order = sorted(months)
        values = [months[m] for m in order]
        if len(values) < 24 or len(set(values)) == 1:
            continue
        error = lambda part: sum(v * v for v in part) - sum(part) ** 2 / len(part)
        loss, at = min((error(values[:n]) + error(values[n:]), n) for n in range(12, len(values) - 11))
        mean = lambda part: places(sum(part) / len(part))
        found.append((item, *order[at], mean(values[:at]), mean(values[at:]), places(100 * (1 - loss / error(values)))))
    return found


def successors(rows) -> list[tuple]:
    texts, months = defaultdict(Counter), defaultdict(set)
    for row in rows:
        if 1 <= row.MONTH <= 12:
            months[row.ITEM_CODE].add(row.YEAR * 12 + row.MONTH)
            if row.ITEM_DESCRIPTION is not None:
                texts[row.ITEM_CODE][spelled(row.ITEM_DESCRIPTION)] += 1
    words = {item: set(min((-n, text) for text, n in found.items())[1].split(" ")) - {""} for item, found in texts.items()}
    words = {item: found for item, found in words.items() if found}
    starts, expected = defaultdict(list), []
    for item in words:
        starts[min(months[item])].append(item)
    for item, own in words.items():
        found = [(-len(own & words[other]) / len(own | words[other]), gap, other)
                 for gap in range(1, 7) for other in starts[max(months[item]) + gap]]
        found = [candidate for candidate in found if candidate[0] <= -0.5]
        if found:
            similarity, gap, other = min(found)
            expected.append((item, other, gap, -similarity))
    return expected


@FOLDERS
def test_transfer_plan(spark, data_root, folder):
    current = jobs.history_current_view(spark, f"{data_root}/{folder}")
    moved, stock = defaultdict(lambda: defaultdict(Decimal)), defaultdict(Decimal)
    for row in current.collect():
        if 1 <= row.MONTH <= 12 and row.YEAR <= 2024:
            moved[row.ITEM_CODE][row.YEAR, row.MONTH] += exact(row.RETAIL_TRANSFERS) - exact(row.RETAIL_SALES)
    for item, months in moved.items():
        for month in sorted(months):
            stock[item] = max(stock[item] + months[month], Decimal(0))
    expected, left = [], dict(stock)
    for row in sorted(demand.item_demand_forecast(current).filter("SPLIT = 'future'").collect(), key=lambda r: (r.ITEM_CODE, r.YEAR, r.MONTH)):
        asked = max(exact(row.Forecast), Decimal(0))
        covered = min(asked, left[row.ITEM_CODE])
        left[row.ITEM_CODE] -= covered
        expected.append((row.ITEM_CODE, row.YEAR, row.MONTH, float(stock[row.ITEM_CODE]), float(asked), float(asked - covered)))
    for _ in range(2):  # a rerun leaves one copy
        assert rows_of(jobs.transfer_plan_run(spark, f"{data_root}/{folder}").collect()) == rows_of(expected)


def repaired(rows) -> list[tuple]:
    rows = [[*row[:9], False, False] for row in rows]
    codes, suppliers = defaultdict(set), defaultdict(set)
    for row in rows:
        if None not in (row[3], row[4]):
            codes[spelled(row[4])].add(row[3])
    for row in rows:
        if row[3] is None and row[4] is not None and len(codes[spelled(row[4])]) == 1:
            row[3], row[9] = *codes[spelled(row[4])], True
    for row in rows:
        if None not in (row[2], row[3]):
            suppliers[row[3]].add(spelled(row[2]))
    for row in rows:
        if row[2] is None and row[3] is not None and len(suppliers[row[3]]) == 1:
            row[2], row[10] = *suppliers[row[3]], True
    number = lambda value: 0.0 if value is None or value != value else value
    return [(*r[:6], *map(number, r[6:9]), number(r[6]) + number(r[8]), *r[9:]) for r in rows if None not in (r[0], r[1], r[3])]


@FOLDERS
def test_gap_repair(spark, data_root, folder):
    history = spark.read.parquet(f"{data_root}/{folder}/sales_history.parquet")
    found = jobs.sales_gap_repair_run(spark, f"{data_root}/{folder}").collect()
    assert rows_of(found) == rows_of(repaired(history.collect()))
    assert any(row.Supplier_Filled for row in found)


def test_gap_repair_fills_only_what_is_beyond_doubt(spark):
    """Made-up rows: a supplier found through a filled code, two codes for one description, and nothing to go by."""
    rows = [(2024, 1, "Acme  Inc", "a", "Dry Red", "t", 1.0, None, None), (2024, 1, None, None, " dry  red", "t", 2.0, None, float("nan")),
            (2024, 2, "x", "b", "twice", "t", 1.0, 0.0, 0.0), (2024, 2, "y", "c", "Twice", "t", 1.0, 0.0, 0.0), (2024, 2, "y", None, "TWICE", "t", 1.0, 0.0, 0.0),
            (2024, 3, None, None, None, None, 1.0, 0.0, 0.0), (None, 3, "z", "d", None, None, 1.0, 0.0, 0.0), (2024, 3, None, "d", None, None, 1.0, 0.0, 0.0)]
    found = repair.repaired_sales(spark.createDataFrame(rows, SALES.lower())).collect()
    assert rows_of(found) == rows_of(repaired(rows))
    assert sorted((row.ITEM_CODE, row.SUPPLIER) for row in found if row.Supplier_Filled) == [("a", "ACME INC"), ("d", "Z")]
    assert repair.repaired_sales(spark.createDataFrame([], SALES)).collect() == []


def lines_by_supplier(rows) -> dict:
    found = defaultdict(list)
    for row in rows:
        found[row.SUPPLIER].append(tuple("" if row[name] is None else str(row[name]) for name in LINE))
    return {supplier: sorted(lines) for supplier, lines in found.items()}


def check_statements(spark, current, target):
    manifest = supplier_statements(current, target).collect()
    expected = lines_by_supplier(current.collect())
    assert "statement" not in spark.read.parquet(f"{target}/lines").columns  # file names are long and never shuffled
    assert {row.SUPPLIER for row in manifest} == set(expected) and len({row.FILE_NAME for row in manifest}) == len(manifest) == len(expected)
    for row in manifest:
        with open(f"{target}/statements/{row.FILE_NAME}", newline="", encoding="utf-8") as file:
            header, *lines = csv.reader(file)
        assert header == list(LINE) and row.Statement_Lines == len(lines) and row.Items == len({line[2] for line in lines})
        assert [(int(y), int(m), code) for y, m, code, *_ in lines] == sorted((int(y), int(m), code) for y, m, code, *_ in lines)
        same = lambda line: (*line[:5], *map(float, line[5:]))
        assert sorted(map(same, lines)) == sorted(map(same, expected[row.SUPPLIER]))
        assert exact(row.Total_Sales) == sum(exact(float(line[5])) + exact(float(line[7])) for line in lines)


@FOLDERS
def test_statements(spark, data_root, folder):
    current = jobs.history_current_view(spark, f"{data_root}/{folder}")
    check_statements(spark, current, workspace.job_folder(spark, "statements-test").removeprefix("file:"))


def test_statements_of_awkward_names(spark, tmp_path):
    """Made-up suppliers whose names differ only in signs, and texts with quotes, commas, line ends and outer blanks."""
    texts = ['say "dry", red', " outer ", "back\\slash", "two\nlines", None, "007"]
    names = ["A/B", "A:B", "A B", "", None, "ÉCOLE", "UNNAMED"]
    rows = [(2024, n % 12 + 1, name, f"00{n}", text, "t", 1.25, 0.0, 2.0) for name in names for n, text in enumerate(texts)]
    check_statements(spark, spark.createDataFrame(rows, SALES), str(tmp_path))
    fewer = spark.createDataFrame(rows, SALES).filter(F.col(S.SUPPLIER) == "A/B")
    check_statements(spark, fewer, str(tmp_path))
    assert len(list((tmp_path / "statements").glob("statement=*"))) == 1
