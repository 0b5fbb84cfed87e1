"""The change feed against plain Python: one batch, many batches, a restart, and rows of one instant in two batches."""

from __future__ import annotations

import tempfile
from collections import defaultdict

import pytest

from tests.conftest import rows_of
from tillroll.streaming.changes import sales_changes
from tillroll.streaming.core import table_stream


def expected(history) -> list[tuple]:
    number = lambda value: 0.0 if value is None or value != value else value
    landed = defaultdict(lambda: defaultdict(list))
    for row in history.collect():
        if None not in (row.year, row.month, row.item_code):
            key = (row.year, row.month, row.supplier.strip().upper() if row.supplier is not None else None, row.item_code.strip())
            retail, transfers, warehouse = map(number, (row.retail_sales, row.retail_transfers, row.warehouse_sales))
            landed[key][row.loaded_at].append((retail + warehouse, retail, transfers, warehouse))
    found = []
    for key, times in landed.items():
        before = None
        for at in sorted(times):
            version = max(times[at])
            if before is None or version[1:] != before[1:]:
                found.append((*key, at, "update" if before else "insert", *version[1:], round(before[0], 2) if before else None))
            before = version
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_batch(spark, data_root, folder):
    stream = table_stream(spark, f"{data_root}/{folder}", "sales_history")
    found = sales_changes(stream, tempfile.mkdtemp(prefix="changes-"))
    assert rows_of(found.collect()) == rows_of(expected(spark.read.parquet(f"{data_root}/{folder}/sales_history.parquet")))


def test_batches_and_restarts_change_nothing(spark, tmp_path):
    """Made-up landings: restated, repeated and unchanged figures, several of one instant."""
    lines = []
    for n in range(60):
        for version in range(n % 4 + 1):
            at = f"2024-03-{1 + version * (n % 3 > 0):02d} 00:00:00"
            lines.append((2024, 2, [" acme", "ACME ", None][n % 3], f"i{n // 2}", "d", "t", float(version // 2 + n), None, float("nan") if n % 5 else 2.0, at, "f"))
    history = spark.createDataFrame(lines, "year int, month int, supplier string, item_code string, item_description string, item_type string, "
                                    "retail_sales double, retail_transfers double, warehouse_sales double, at string, source_file string")
    history = history.selectExpr("*", "CAST(at AS timestamp) AS loaded_at").drop("at").coalesce(1).orderBy("loaded_at", "item_code")
    table, work = tmp_path / "sales_history.parquet", str(tmp_path / "work")
    table.mkdir()
    every = history.collect()
    for part in range(5):
        rows = every[len(every) * part // 5:len(every) * (part + 1) // 5]
        spark.createDataFrame(rows, history.schema).coalesce(1).write.mode("append").parquet(str(table))
        if part in (1, 4):  # stops after two files and goes on with the other three, one file a batch
            stream = table_stream(spark, str(tmp_path), "sales_history", max_files_per_trigger=1)
            found = rows_of(sales_changes(stream, work).collect())
    assert found == rows_of(expected(history))
    assert found == rows_of(sales_changes(table_stream(spark, str(tmp_path), "sales_history"), str(tmp_path / "once")).collect())
    assert spark.read.parquet(f"{work}/events").select("batch_id").distinct().count() == 5


def test_late_file_and_figures_outside_the_state_store(spark, tmp_path):
    """Made-up landings: the second file holds an older version, which corrects the event of the newer one."""
    schema = "year int, month int, supplier string, item_code string, retail_sales double, retail_transfers double, warehouse_sales double, at string"
    table, work = tmp_path / "sales_history.parquet", str(tmp_path / "work")
    for at, sold in (("2024-04-01", 5.0), ("2024-03-01", 3.0), ("2024-05-01", 5.0)):
        rows = spark.createDataFrame([(2024, 2, None, "i1", sold, 0.0, 1.0, at)], schema)
        rows.selectExpr("*", "CAST(at AS timestamp) AS loaded_at").drop("at").write.mode("append").parquet(str(table))
        found = sales_changes(table_stream(spark, str(tmp_path), "sales_history"), work)
    assert rows_of(found.collect()) == rows_of(expected(spark.read.parquet(str(table))))
    assert not (tmp_path / "work" / "checkpoint" / "state").exists()
