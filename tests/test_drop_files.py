"""Drop-file parsing against a line-by-line parse with Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import tempfile

import pytest

from tests.conftest import rows_of
from tillroll.plans import feed
from tillroll.sources import drop_files

REQUIRED = ["YEAR", "MONTH", "SUPPLIER", "ITEM_CODE", "ITEM_DESCRIPTION", "ITEM_TYPE",
            "RETAIL_SALES", "RETAIL_TRANSFERS", "WAREHOUSE_SALES"]


def _fields(line: str) -> list:
    reader = csv.reader(io.StringIO(line), delimiter=",", quotechar='"', escapechar="\\", doublequote=False)
    raw = next(reader, [])
    quoted = _quoted_flags(line)
    out = []
    for i, value in enumerate(raw):
        was_quoted = quoted[i] if i < len(quoted) else False
        value = value if was_quoted else value.strip()
        out.append(None if value == "" else value)
    return out


def _quoted_flags(line: str) -> list:
    flags, in_quotes, escaped, start = [], False, False, True
    current_quoted = False
    for ch in line:
        if escaped:
            escaped = False
            continue
        if ch == "\\":
            escaped = True
            continue
        if ch == '"':
            if start or in_quotes:
                current_quoted = True
            in_quotes = not in_quotes
            start = False
            continue
        if ch == "," and not in_quotes:
            flags.append(current_quoted)
            current_quoted, start = False, True
            continue
        if not ch.isspace():
            start = False
    flags.append(current_quoted)
    return flags


def _number(text, kind):
    if text is None:
        return True, None
    try:
        return True, (int(text.strip()) if kind == "int" else float(text))
    except ValueError:
        return False, None


def nan_free(rows):
    return [tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows]


def brute_force(lines):
    """Parse lines grouped by file with plain Python; returns (parsed rows, quarantined rows)."""
    files = {}
    for r in lines:
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    parsed, rejected = [], []
    for name, rows in files.items():
        rows.sort()
        header = [h.strip().replace(" ", "_").upper() if h is not None else None for h in _fields(rows[0][1])]
        pos = {n: header.index(n) for n in REQUIRED}
        for line_no, line in rows[1:]:
            if line == "":
                continue
            fields = _fields(line)
            values, ok = {}, True
            for n in REQUIRED:
                text = fields[pos[n]] if pos[n] < len(fields) else None
                kind = "int" if n in ("YEAR", "MONTH") else "double" if n.endswith(("SALES", "TRANSFERS")) else "text"
                if kind == "text":
                    values[n] = text
                else:
                    good, v = _number(text, kind)
                    ok = ok and good
                    values[n] = v
            if not ok:
                rejected.append((name, line_no, "bad_number", line))
                continue
            parsed.append((name, line_no, *[values[n] for n in REQUIRED]))
            if values["YEAR"] is None or values["MONTH"] is None or values["ITEM_CODE"] is None:
                rejected.append((name, line_no, "missing_key", line))
    return parsed, rejected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parse_and_quarantine_match_python(spark, data_root, folder):
    lines = spark.read.parquet(f"{data_root}/{folder}/sales_feed_lines.parquet")
    expected_parsed, expected_rejected = brute_force(lines.collect())
    got_parsed = drop_files.parse_drop_files(lines).collect()
    got_rejected = drop_files.quarantine(lines).collect()
    assert rows_of(nan_free(got_parsed)) == rows_of(nan_free(expected_parsed))
    assert rows_of(got_rejected) == rows_of(expected_rejected)


def test_header_variants_and_bad_headers(spark):
    # Made-up drop files: reordered/padded header with an extra column, a bad header, a short line.
    rows = [
        ("a.csv", 1, ' Item Code , year,MONTH,supplier,item_description,ITEM TYPE,Retail Sales,RETAIL_TRANSFERS,warehouse sales,STORE.REGION'),
        ("a.csv", 2, '007,2025,01,"  Acme ","Tea, \\"green\\"",FOOD,1.5,NaN,,north'),
        ("a.csv", 3, 'X1,2025,2'),
        ("a.csv", 4, ''),
        ("a.csv", 5, 'X2,2025,n/a,Acme,Cup,HOME,1,1,1'),
        ("b.csv", 1, 'YEAR,MONTH,SUPPLIER,ITEM CODE,ITEM CODE,ITEM TYPE,RETAIL SALES,RETAIL TRANSFERS'),
        ("b.csv", 2, '2025,1,Acme,A,A,FOOD,1,1'),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    files = spark.createDataFrame([("a.csv", None, 3), ("b.csv", None, 1)], "file_name string, received_at timestamp, declared_rows long")
    parsed = drop_files.parse_drop_files(lines).orderBy("LINE_NO").collect()
    assert [r["LINE_NO"] for r in parsed] == [2, 3]
    first = parsed[0]
    assert (first["YEAR"], first["MONTH"], first["ITEM_CODE"], first["SUPPLIER"]) == (2025, 1, "007", "  Acme ")
    assert first["ITEM_DESCRIPTION"] == 'Tea, "green"'
    assert math.isnan(first["RETAIL_TRANSFERS"]) and first["WAREHOUSE_SALES"] is None
    assert parsed[1]["SUPPLIER"] is None and parsed[1]["MONTH"] == 2
    check = {r["FILE_NAME"]: r for r in drop_files.schema_check(lines, files).collect()}
    assert check["a.csv"]["VALID"] and check["a.csv"]["EXTRA"] == ["STORE.REGION"]
    assert not check["b.csv"]["VALID"]
    assert check["b.csv"]["MISSING"] == ["ITEM_DESCRIPTION", "WAREHOUSE_SALES"]
    assert check["b.csv"]["DUPLICATED"] == ["ITEM_CODE"]
    reasons = {(r["FILE_NAME"], r["LINE_NO"]): r["REASON"] for r in drop_files.quarantine(lines).collect()}
    assert reasons == {("a.csv", 5): "bad_number", ("b.csv", 2): "bad_header"}
    recon = {r["FILE_NAME"]: r for r in drop_files.reconciliation(lines, files).collect()}
    assert (recon["a.csv"]["DATA_LINES"], recon["a.csv"]["LOADED"], recon["a.csv"]["QUARANTINED"]) == (3, 2, 1)
    assert recon["a.csv"]["MATCHES"] is True


def test_quarantine_trend_adds_up(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/sales_feed_lines.parquet")
    files = spark.read.parquet(f"{data_root}/odd/feed_files.parquet")
    trend = drop_files.quarantine_trend(lines, files).collect()
    recon = {r["FILE_NAME"]: r for r in drop_files.reconciliation(lines, files).collect()}
    per_file = {}
    for r in trend:
        per_file[r["FILE_NAME"]] = per_file.get(r["FILE_NAME"], 0) + r["REJECTED"]
        assert r["DATA_LINES"] == recon[r["FILE_NAME"]]["DATA_LINES"]
    assert per_file == {name: r["QUARANTINED"] for name, r in recon.items()}


def test_a_bad_header_rejects_its_own_file_only(spark):
    # Made-up lines: one file lacks a column, the other has a suffixed number and a line of blanks.
    header = "YEAR,MONTH,SUPPLIER,ITEM CODE,ITEM DESCRIPTION,ITEM TYPE,RETAIL SALES,RETAIL TRANSFERS,WAREHOUSE SALES"
    rows = [("bad.csv", 1, header.replace("MONTH,", "")), ("bad.csv", 2, "2025,Acme,A1,Kettle,HOME,1,0,0"),
            ("0012", 1, header), ("0012", 2, "2025,1,Acme,A1,Kettle,HOME,12d,0,0"),
            ("0012", 3, "   "), ("0012", 4, "2025,1,Acme,A2,Cup,HOME,12,0,NaN")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    now = dt.datetime(2025, 3, 1)
    files = spark.createDataFrame([("bad.csv", now, 1), ("0012", now, 3)], "file_name string, received_at timestamp, declared_rows long")
    target = tempfile.mkdtemp(prefix="load-")
    loaded = feed.incremental_load(lines, files, target).collect()
    assert [(r.FILE_NAME, r.LINE_NO, r.RETAIL_SALES) for r in loaded] == [("0012", 4, 12.0)]
    rejected = spark.read.schema("LINE_NO long, REASON string, FILE_NAME string").parquet(f"{target}/quarantine").collect()
    assert sorted((r.FILE_NAME, r.LINE_NO, r.REASON) for r in rejected) == [("0012", 2, "bad_number"), ("bad.csv", 2, "bad_header")]


def test_a_copy_arriving_late_with_an_earlier_stamp_is_the_resend(spark):
    header = "YEAR,MONTH,SUPPLIER,ITEM CODE,ITEM DESCRIPTION,ITEM TYPE,RETAIL SALES,RETAIL TRANSFERS,WAREHOUSE SALES"
    rows = [(name, n, line) for name in ("a.csv", "b.csv") for n, line in ((1, header), (2, "2025,1,Acme,A1,Kettle,HOME,1,0,0"))]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    files = spark.createDataFrame([("a.csv", dt.datetime(2025, 3, 2), 1), ("b.csv", dt.datetime(2025, 3, 1), 1)],
                                  "file_name string, received_at timestamp, declared_rows long")
    target = tempfile.mkdtemp(prefix="load-")
    feed.incremental_load(lines, files.filter("file_name = 'a.csv'"), target)
    assert [r.FILE_NAME for r in feed.incremental_load(lines, files, target).collect()] == ["a.csv"]
