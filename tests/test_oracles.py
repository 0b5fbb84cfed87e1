"""Every job with an exact result equals its DuckDB statement, on regular and odd tables."""

from __future__ import annotations

import duckdb
import pytest

from tests.conftest import rows_of
from tillroll import catalog

TABLES = ("sales_history", "sales_feed_lines", "feed_files")
FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def duck(data_root):
    connections = {}
    for folder in FOLDERS:
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for table in TABLES:
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data_root}/{folder}/{table}.parquet'")
        connections[folder] = con
    yield connections
    for con in connections.values():
        con.close()


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(catalog.ORACLES))
def test_job_matches_oracle(spark, duck, data_root, folder, name):
    df = catalog.JOBS[name](spark, f"{data_root}/{folder}")
    cursor = duck[folder].execute(catalog.ORACLES[name])
    expected_columns = [d[0] for d in cursor.description]
    expected = rows_of(cursor.fetchall())
    assert df.columns == expected_columns
    assert rows_of(df.collect()) == expected
