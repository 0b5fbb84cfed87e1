"""Item, landing and forecast views, the month close and the mart against plain Python over regular and odd tables."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from statistics import median

import pytest

from tests.conftest import rows_of
from tillroll import jobs
from tillroll.plans import close, workspace

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])
UTC = dt.timezone.utc


def exact(value) -> Decimal:
    return Decimal(0) if value is None or value != value else Decimal(str(round(value, 2)))


def spelled(text):
    return None if text is None else re.sub(r"[ \t\n\x0b\f\r]+", " ", text).strip(" ").upper()


def landed(spark, root):
    return [row for row in spark.read.parquet(f"{root}/sales_history.parquet").collect() if None not in (row.year, row.month, row.item_code)]


def key(row):
    return row.year, row.month, row.supplier.strip().upper() if row.supplier is not None else None, row.item_code.strip()


@FOLDERS
def test_master_history(spark, data_root, folder):
    values = defaultdict(lambda: defaultdict(lambda: [[], [], []]))
    for row in landed(spark, f"{data_root}/{folder}"):
        if 1 <= row.month <= 12:
            for place, text in zip(values[row.item_code.strip()][row.year, row.month], (row.item_description, row.item_type, row.supplier)):
                if text is not None:
                    place.append((row.loaded_at, spelled(text)))
    expected = []
    for item, months in values.items():
        order, columns = sorted(months), []
        for n in range(3):
            column = [min((-at.timestamp(), text) for at, text in months[m][n])[1] if months[m][n] else None for m in order]
            for at in range(1, len(column)):
                column[at] = column[at] if column[at] is not None else column[at - 1]
            known = next((text for text in column if text is not None), None)
            columns.append([known if text is None else text for text in column])
        states = list(zip(*columns))
        starts = [n for n in range(len(order)) if n == 0 or states[n] != states[n - 1]]
        for start, after in zip(starts, starts[1:] + [None]):
            end = dt.date(*order[after], 1) - dt.timedelta(days=1) if after is not None else None
            expected.append((item, dt.date(*order[start], 1), end, *states[start]))
    assert rows_of(jobs.item_master_history(spark, f"{data_root}/{folder}").collect()) == rows_of(expected)


@FOLDERS
def test_bridge_and_cohorts(spark, data_root, folder):
    root, sold = f"{data_root}/{folder}", defaultdict(lambda: defaultdict(Decimal))
    for row in jobs.cleaned_history(spark, root).collect():
        sold[row.ITEM_CODE][row.YEAR] += exact(row.TOTAL_SALES)
    years = {year for item in sold.values() for year in item}
    bridge = defaultdict(lambda: [0, Decimal(), Decimal()])
    for item in sold.values():
        for year in (y for y in years if y - 1 in years and (y in item or y - 1 in item)):
            old, new = item.get(year - 1), item.get(year)
            driver = "new" if old is None else "lost" if new is None else "up" if new > old else "down" if new < old else "flat"
            for n, value in enumerate((1, old or 0, new or 0)):
                bridge[year, driver][n] += value
    expected = [(*group, n, float(old), float(new), float(new - old)) for group, (n, old, new) in bridge.items()]
    assert rows_of(jobs.sales_growth_bridge(spark, root).collect()) == rows_of(expected)
    expected = []
    for launch in {min(item) for item in sold.values()}:
        cohort = [item for item in sold.values() if min(item) == launch]
        for age in range(max(years) - launch + 1):
            active = [item[launch + age] for item in cohort if launch + age in item]
            expected.append((launch, age, len(cohort), len(active), 100 * len(active) / len(cohort), float(sum(active))))
    assert rows_of(jobs.item_cohort_survival(spark, root).collect()) == rows_of(expected)


@FOLDERS
def test_completeness_and_volumes(spark, data_root, folder):
    root, versions, months = f"{data_root}/{folder}", defaultdict(dict), defaultdict(list)
    everything = spark.read.parquet(f"{root}/sales_history.parquet").collect()
    for row in landed(spark, root):
        if 1 <= row.month <= 12:
            total = exact(row.retail_sales) + exact(row.warehouse_sales)
            versions[key(row)][row.loaded_at] = max(total, versions[key(row)].get(row.loaded_at, total))
    for (year, month, *_), times in versions.items():
        months[year, month].append(sorted(times.items()))
    latest, expected = max(row.loaded_at for row in everything).replace(tzinfo=UTC), []
    for (year, month), items in months.items():
        final = float(sum(item[-1][1] for item in items))
        for days in (30, 60, 90, 180, 365):
            cut = dt.datetime(year + month // 12, month % 12 + 1, 1, tzinfo=UTC) + dt.timedelta(days=days)
            if cut <= latest:
                before = [[total for at, total in item if at.replace(tzinfo=UTC) < cut] for item in items]
                known = float(sum(totals[-1] for totals in before if totals))
                expected.append((year, month, days, known, final, 100 * known / final if final else None))
    assert rows_of(jobs.sales_completeness_curve(spark, root).collect()) == rows_of(expected)
    files, expected = defaultdict(list), []
    for row in everything:
        files[row.source_file].append(row.loaded_at)
    order = sorted((min(times), name, len(times)) for name, times in files.items())
    for n, (first, name, rows) in enumerate(order):
        usual = float(median(size for _, _, size in order[max(n - 6, 0):n])) if n else None
        expected.append((name, first, rows, usual, "ok" if not n else "short" if rows * 2 < usual else "long" if rows > usual * 2 else "ok"))
    assert rows_of(jobs.extract_volume_check(spark, root).collect()) == rows_of(expected)


@FOLDERS
def test_restatements_and_price_steps(spark, data_root, folder):
    root, keys = f"{data_root}/{folder}", defaultdict(list)
    for row in landed(spark, root):
        measures = [exact(value) for value in (row.retail_sales, row.retail_transfers, row.warehouse_sales)]
        keys[key(row)].append((row.loaded_at, measures[0] + measures[2], measures))
    suppliers = defaultdict(list)
    for (_, _, supplier, _), rows in keys.items():
        first, last = min(at for at, *_ in rows), max(at for at, *_ in rows)
        change = max(t for at, t, _ in rows if at == last) - max(t for at, t, _ in rows if at == first)
        suppliers[supplier].append((len({tuple(m) for *_, m in rows}) > 1, change))
    expected = [(name, len(rows), sum(r for r, _ in rows), 100 * sum(r for r, _ in rows) / len(rows),
                 float(sum(change for _, change in rows)), float(sum(abs(change) for _, change in rows))) for name, rows in suppliers.items()]
    assert rows_of(jobs.restatement_rate_by_supplier(spark, root).collect()) == rows_of(expected)
    months = defaultdict(list)
    for row in jobs.cleaned_history(spark, root).collect():
        if 1 <= row.MONTH <= 12:
            months[row.ITEM_CODE, row.YEAR * 12 + row.MONTH - 1].append(exact(row.TOTAL_SALES))
    mean = {place: float((sum(values) / len(values)).quantize(Decimal("0.01"), ROUND_HALF_UP)) for place, values in months.items()}
    expected = []
    for (item, at), now in mean.items():
        old = mean.get((item, at - 1))
        up = old is not None and old > 0
        expected.append((item, at // 12, at % 12 + 1, len(months[item, at]), now, old, 100 * (now - old) / old if up else None,
                         up and (now >= 2 * old or now <= old / 2)))
    assert rows_of(jobs.item_price_proxy_trend(spark, root).collect()) == rows_of(expected)


@FOLDERS
def test_demand_forecast(spark, data_root, folder):
    root, series = f"{data_root}/{folder}", defaultdict(lambda: defaultdict(Decimal))
    for row in jobs.history_current_view(spark, root).collect():
        if 1 <= row.MONTH <= 12:
            series[row.ITEM_CODE][row.YEAR * 12 + row.MONTH - 1] += exact(row.RETAIL_SALES)
    rows, last = jobs.item_demand_forecast(spark, root).collect(), 2024 * 12 + 11
    expected = {(item, at // 12, at % 12 + 1, split) for split, end in (("future", last), ("backtest", last - 3))
                for item, months in series.items() if any(end - 12 < m <= end for m in months) for at in range(end + 1, end + 4)}
    assert len(rows) == len(expected) and {tuple(row[:4]) for row in rows} == expected
    assert all(row.Forecast == row.Forecast and row.Forecast >= 0 for row in rows)
    tested = [(row.Forecast, row.Actual, float(series[row.ITEM_CODE].get(last - 3, 0))) for row in rows if row.SPLIT == "backtest"]
    assert all(row.Actual == (float(series[row.ITEM_CODE].get(row.YEAR * 12 + row.MONTH - 1, 0)) if row.SPLIT == "backtest" else None) for row in rows)
    assert sum(abs(f - a) for f, a, _ in tested) < 0.97 * sum(abs(naive - a) for _, a, naive in tested)


@FOLDERS
def test_month_close_and_mart(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    measures = lambda row: (row.RETAIL_SALES, row.RETAIL_TRANSFERS, row.WAREHOUSE_SALES)
    by_key = lambda rows: {(r.YEAR, r.MONTH, r.SUPPLIER, r.ITEM_CODE): r for r in rows}
    total = lambda row: exact(row.RETAIL_SALES) + exact(row.WAREHOUSE_SALES)
    closed = rows_of(jobs.month_close_run(spark, root).collect())
    before, merged = by_key(jobs.history_current_view(spark, root).collect()), by_key(jobs.sales_upsert_merge(spark, root).collect())
    expected = []
    for month in {k[:2] for k in merged}:
        old, new = {k for k in before if k[:2] == month}, {k for k in merged if k[:2] == month}
        changed = sum(measures(before[k]) != measures(merged[k]) for k in old & new)
        status = "new" if not old else "restated" if new - old or changed else "unchanged"
        expected.append((*month, status, float(sum(total(before[k]) for k in old)) if old else None,
                         float(sum(total(merged[k]) for k in new)), len(new - old), changed))
    assert closed == rows_of(expected) and {row[2] for row in closed} >= {"new", "restated"}
    assert rows_of(jobs.month_close_run(spark, root).collect()) == closed

    counts = defaultdict(lambda: (Counter(), Counter()))
    for row in merged.values():
        for counter, text in zip(counts[row.ITEM_CODE], (row.ITEM_DESCRIPTION, row.ITEM_TYPE)):
            if text is not None:
                counter[spelled(text)] += 1
    best = {item: [min(counter, key=lambda text: (-counter[text], text.encode()), default=None) for counter in both] for item, both in counts.items()}
    expected = rows_of((*k, *best[k[3]], *measures(row), float(total(row))) for k, row in merged.items())
    assert rows_of(jobs.conformed_sales_mart(spark, root).collect()) == expected
    assert rows_of(jobs.conformed_sales_mart(spark, root).collect()) == expected
    tables = workspace.state_folder(spark, "conformed_sales_mart", root)
    assert spark.read.parquet(f"{tables}/facts").count() == len(merged) and spark.read.parquet(f"{tables}/items").count() == len(counts)


def test_mart_reports_lost_dimension_rows(spark, tmp_path, monkeypatch):
    """A made-up sale whose item is kept out of its dimension."""
    sale = spark.createDataFrame([(2025, 1, None, "a1", "Cup", "HOME", 1.0, 0.0, 2.0)], "YEAR int, MONTH int, SUPPLIER string, ITEM_CODE string, "
                                 "ITEM_DESCRIPTION string, ITEM_TYPE string, RETAIL_SALES double, RETAIL_TRANSFERS double, WAREHOUSE_SALES double")
    assert close.build_mart(sale, str(tmp_path / "whole")).count() == 1
    own = close.dimensions
    monkeypatch.setattr(close, "dimensions", lambda merged: own(merged) | {"items": own(merged)["items"].limit(0)})
    with pytest.raises(ValueError, match="items"):
        close.build_mart(sale, str(tmp_path / "broken"))
    assert not (tmp_path / "broken" / "facts").exists()
