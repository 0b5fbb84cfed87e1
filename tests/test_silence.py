"""Supplier silence alerts against plain Python: one batch, many batches, a restart."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from tests.conftest import rows_of
from tests.test_item_views import FOLDERS, spelled
from tillroll.streaming.core import table_stream
from tillroll.streaming.silence import supplier_silence

LIMIT = dt.timedelta(days=60)


def expected(rows) -> list[tuple]:
    times, latest, found = defaultdict(set), max(row.loaded_at for row in rows), []
    for row in rows:
        if row.supplier is not None:
            times[spelled(row.supplier)].add(row.loaded_at)
    for supplier, landed in times.items():
        order = sorted(landed)
        for at, after in zip(order, order[1:] + [None]):
            if (after or latest) - at > LIMIT:
                found.append((supplier, at, "silent", at + LIMIT))
                if after:
                    found.append((supplier, at, "resumed", after))
    return found


@FOLDERS
def test_one_batch(spark, data_root, tmp_path, folder):
    found = supplier_silence(table_stream(spark, f"{data_root}/{folder}", "sales_history"), str(tmp_path))
    assert rows_of(found.collect()) == rows_of(expected(spark.read.parquet(f"{data_root}/{folder}/sales_history.parquet").collect()))


def test_batches_and_restarts_change_nothing(spark, tmp_path):
    """Made-up landings: pauses of exactly 60 days and longer, one that lasts over several batches, and unnamed rows."""
    start = dt.datetime(2024, 1, 1)
    days = {"steady": range(0, 400, 30), " Gone ": [0, 5], "back  again": [0, 61, 121, 182, 390], "BACK AGAIN": [61, 300], "late": [200, 200], None: [0, 399, 470]}
    rows = sorted(((start + dt.timedelta(days=day), name) for name, found in days.items() for day in found), key=lambda row: row[0])
    table, work = tmp_path / "sales_history.parquet", str(tmp_path / "work")
    table.mkdir()
    schema = "loaded_at timestamp, supplier string"
    for part in range(6):
        piece = rows[len(rows) * part // 6:len(rows) * (part + 1) // 6]
        spark.createDataFrame(piece, schema).coalesce(1).write.mode("append").parquet(str(table))
        if part in (0, 3, 5):
            stream = table_stream(spark, str(tmp_path), "sales_history", max_files_per_trigger=1)
            found = rows_of(supplier_silence(stream, work).collect())
            so_far = spark.createDataFrame(rows[:len(rows) * (part + 1) // 6], schema).collect()
            assert found == rows_of(expected(so_far))  # a silence is reported while it lasts
    assert found == rows_of(supplier_silence(table_stream(spark, str(tmp_path), "sales_history"), str(tmp_path / "once")).collect())
    assert found == rows_of(supplier_silence(table_stream(spark, str(tmp_path), "sales_history"), work).collect())
