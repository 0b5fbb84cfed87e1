"""Assortment turnover and transfer build-up against plain Python over the odd tables."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest

from tillroll import jobs


def exact(value):
    return Decimal(str(round(value, 2)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_turnover_matches_python(spark, data_root, folder):
    root, months = f"{data_root}/{folder}", defaultdict(lambda: defaultdict(Decimal))
    for row in jobs.cleaned_history(spark, root).collect():
        months[row.YEAR, row.MONTH][row.ITEM_CODE] += exact(row.TOTAL_SALES)
    expected = {}
    for (year, month), items in months.items():
        before, total = months.get((year - 1, month)), float(sum(items.values()))
        new = [sales for item, sales in items.items() if before is not None and item not in before]
        share = 100 * float(sum(new)) / total if total else None
        expected[year, month] = (len(items), total, *((len(new), float(sum(new)), share) if before is not None else (None,) * 3))
    assert {(r[0], r[1]): tuple(r[2:]) for r in jobs.item_assortment_turnover(spark, root).collect()} == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_buildup_matches_python(spark, data_root, folder):
    root, months = f"{data_root}/{folder}", defaultdict(lambda: [Decimal(), Decimal()])
    for row in jobs.history_current_view(spark, root).collect():
        if 1 <= row.MONTH <= 12:
            sums = months[row.ITEM_CODE, row.YEAR * 12 + row.MONTH - 1]
            sums[0] += exact(row.RETAIL_TRANSFERS)
            sums[1] += exact(row.RETAIL_SALES)
    over, expected = {key for key, (moved, sold) in months.items() if moved > sold}, []
    for item, first in over:
        if (item, first - 1) in over:
            continue
        last = first
        while (item, last + 1) in over:
            last += 1
        moved, sold = (sum(months[item, at][n] for at in range(first, last + 1)) for n in (0, 1))
        if last - first >= 2:
            expected.append((item, first // 12, first % 12 + 1, last // 12, last % 12 + 1, last - first + 1,
                             float(moved), float(sold), float(moved - sold)))
    assert sorted(map(tuple, jobs.transfer_buildup_by_item(spark, root).collect())) == sorted(expected)
