"""Monthly CSV drop files stored line by line, parsed with Spark's CSV parser.

Each drop file arrives as rows ``(file_name, line_no, line)``; line 1 is the
header. Headers differ by file (case, padding, underscores, column order,
extra columns), so every file's header is parsed and normalised on its own
and each data line is bound to the sales columns through its file's header
positions. Fields are parsed by ``from_csv`` with the project's reader
settings: comma separator, double-quote quoting, backslash escape, unquoted
values trimmed, empty fields (quoted or not) NULL, short lines padded with
NULL and surplus fields dropped.

Scale notes: the parse is a narrow projection per line; the only shuffle
binds lines to their file's header (one row per file), which Spark may
broadcast at run time when the header table is small and otherwise joins
with skew splitting when one file is much larger than the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.functions.text import normalize_header

# Reader settings for the drop files (also used by ``tillroll.sources.csv_files``).
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "mode": "PERMISSIVE",
    "nullValue": "",
    "emptyValue": "",
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
}

# Column order of parsed drop-file rows.
PARSED_COLUMNS = ("FILE_NAME", "LINE_NO") + S.REQUIRED_COLUMNS
REASON_BAD_NUMBER = "bad_number"
REASON_MISSING_KEY = "missing_key"
REASON_BAD_HEADER = "bad_header"

c = F.col


def _field_schema(width: int) -> str:
    return ", ".join(f"f{i} string" for i in range(width))


def _fields(line: Column, width: int) -> Column:
    parsed = F.from_csv(line, _field_schema(width), CSV_OPTIONS)
    return F.array(*[parsed[f"f{i}"] for i in range(width)])


def header_width(lines: DataFrame) -> int:
    """Upper bound on the number of header fields over all files (a one-number job)."""
    width = lines.filter(c("line_no") == 1).agg(F.max(F.size(F.split("line", ",")))).first()[0]
    return max(int(width or 0), len(S.REQUIRED_COLUMNS))


def headers(lines: DataFrame, width: int) -> DataFrame:
    """One row per file: raw header, normalised names and the check lists.

    MISSING lists required names absent from the header (required order),
    DUPLICATED names occurring more than once (header order, each once),
    EXTRA names that are not required (header order).
    """
    raw = lines.filter(c("line_no") == 1).select(
        c("file_name"), c("line").alias("header"), _fields(c("line"), width).alias("_raw")
    )
    last = F.aggregate(
        F.sequence(F.lit(1), F.lit(width)),
        F.lit(0),
        lambda acc, i: F.when(F.element_at(c("_raw"), i).isNotNull(), i).otherwise(acc),
    )
    names = F.transform(F.slice(c("_raw"), 1, F.greatest(last, F.lit(1))), normalize_header)
    required = F.array(*[F.lit(n) for n in S.REQUIRED_COLUMNS])
    named = raw.withColumn("names", names)
    checks = named.select(
        "file_name",
        "header",
        "names",
        F.filter(required, lambda r: ~F.array_contains(c("names"), r)).alias("missing"),
        F.array_distinct(
            F.filter(c("names"), lambda n: F.size(F.filter(c("names"), lambda m: m == n)) > 1)
        ).alias("duplicated"),
        F.filter(c("names"), lambda n: ~F.array_contains(required, n) | n.isNull()).alias("extra"),
    )
    valid = (F.size("missing") == 0) & (F.size("duplicated") == 0)
    positions = {
        name: F.nullif(F.array_position(c("names"), F.lit(name)), F.lit(0)).cast("int") for name in S.REQUIRED_COLUMNS
    }
    return checks.withColumn("valid", valid).withColumns({f"_pos_{k}": v for k, v in positions.items()})


def _is_data() -> Column:
    """Lines after the header that hold more than blanks."""
    return (c("line_no") > 1) & (F.btrim(c("line"), F.lit(" \t\r")) != "")


def _number(text: Column) -> Column:
    """A measure; Java's type suffixes (``12d``) don't make a number."""
    return F.when(~text.rlike(r"[0-9.][dDfF]\s*$"), text.try_cast("double"))


def _number_ok(text: Column, typed: Column) -> Column:
    return text.isNull() | typed.isNotNull()


def classified_lines(lines: DataFrame, width: int | None = None) -> DataFrame:
    """Every non-blank data line with its typed fields and a rejection reason (or NULL)."""
    width = width or header_width(lines)
    head = headers(lines, width).select("file_name", "valid", *[f"_pos_{n}" for n in S.REQUIRED_COLUMNS])
    data = lines.filter(_is_data()).select(
        "file_name", "line_no", "line", _fields(c("line"), width).alias("_f")
    )
    bound = data.join(head, "file_name")
    text = {n: F.element_at(c("_f"), c(f"_pos_{n}")) for n in S.REQUIRED_COLUMNS}
    typed = {n: text[n].try_cast("int") for n in S.INTEGER_COLUMNS}
    typed.update({n: _number(text[n]) for n in S.MEASURE_COLUMNS})
    numbers_ok = F.lit(True)
    for n in S.INTEGER_COLUMNS + S.MEASURE_COLUMNS:
        numbers_ok = numbers_ok & _number_ok(text[n], typed[n])
    keys_ok = typed[S.YEAR].isNotNull() & typed[S.MONTH].isNotNull() & text[S.ITEM_CODE].isNotNull()
    reason = (
        F.when(~c("valid"), F.lit(REASON_BAD_HEADER))
        .when(~numbers_ok, F.lit(REASON_BAD_NUMBER))
        .when(~keys_ok, F.lit(REASON_MISSING_KEY))
    )
    values = {n: typed.get(n, text[n]) for n in S.REQUIRED_COLUMNS}
    return bound.select(
        c("file_name").alias("FILE_NAME"),
        c("line_no").alias("LINE_NO"),
        *[v.alias(n) for n, v in values.items()],
        reason.alias("REASON"),
        c("line").alias("LINE"),
        c("valid").alias("_valid"),
        numbers_ok.alias("_numbers_ok"),
    )


def parse_drop_files(lines: DataFrame, width: int | None = None) -> DataFrame:
    """Typed raw sales rows, one per non-blank data line of a file with a valid header.

    Lines with a non-numeric year, month or measure are left out; rows with
    missing keys are kept (cleaning drops them later).
    """
    rows = classified_lines(lines, width)
    return rows.filter(c("_valid") & c("_numbers_ok")).select(*PARSED_COLUMNS)


def quarantine(lines: DataFrame, width: int | None = None) -> DataFrame:
    """Data lines that loading rejects, with the reason and the line as received."""
    rows = classified_lines(lines, width)
    return rows.filter(c("REASON").isNotNull()).select("FILE_NAME", "LINE_NO", "REASON", "LINE")


def schema_check(lines: DataFrame, files: DataFrame, width: int | None = None) -> DataFrame:
    """Per received file: its header and what is missing, duplicated or extra in it."""
    width = width or header_width(lines)
    head = headers(lines, width)
    empty = F.array().cast("array<string>")
    return files.select("file_name").join(head, "file_name", "left").select(
        c("file_name").alias("FILE_NAME"),
        c("header").alias("HEADER"),
        F.coalesce(c("missing"), F.array(*[F.lit(n) for n in S.REQUIRED_COLUMNS])).alias("MISSING"),
        F.coalesce(c("duplicated"), empty).alias("DUPLICATED"),
        F.coalesce(c("extra"), empty).alias("EXTRA"),
        F.coalesce(c("valid"), F.lit(False)).alias("VALID"),
    )


def reconciliation(lines: DataFrame, files: DataFrame, width: int | None = None) -> DataFrame:
    """Per received file: declared rows against data lines read, loaded and quarantined."""
    data_lines = (
        lines.filter(_is_data())
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("DATA_LINES"))
    )
    rejected = (
        quarantine(lines, width)
        .groupBy(c("FILE_NAME").alias("file_name"))
        .agg(F.count(F.lit(1)).alias("QUARANTINED"))
    )
    zero = F.lit(0).cast("long")
    return (
        files.join(data_lines, "file_name", "left")
        .join(rejected, "file_name", "left")
        .select(
            c("file_name").alias("FILE_NAME"),
            c("received_at").alias("RECEIVED_AT"),
            c("declared_rows").alias("DECLARED_ROWS"),
            F.coalesce(c("DATA_LINES"), zero).alias("DATA_LINES"),
            (F.coalesce(c("DATA_LINES"), zero) - F.coalesce(c("QUARANTINED"), zero)).alias("LOADED"),
            F.coalesce(c("QUARANTINED"), zero).alias("QUARANTINED"),
            (c("declared_rows") == F.coalesce(c("DATA_LINES"), zero)).alias("MATCHES"),
        )
    )


def quarantine_trend(lines: DataFrame, files: DataFrame, width: int | None = None) -> DataFrame:
    """Per received file and rejection reason: rejected lines and their share of the file's data lines.

    Files come with their arrival time so feed quality can be followed over
    time; a file without rejected lines gives one row with REASON NULL and 0.
    """
    rejected = quarantine(lines, width).groupBy(c("FILE_NAME").alias("file_name"), "REASON").agg(
        F.count(F.lit(1)).alias("REJECTED")
    )
    data_lines = (
        lines.filter(_is_data())
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("DATA_LINES"))
    )
    per_file = files.select("file_name", "received_at").join(data_lines, "file_name", "left")
    zero = F.lit(0).cast("long")
    return per_file.join(rejected, "file_name", "left").select(
        c("file_name").alias("FILE_NAME"),
        c("received_at").alias("RECEIVED_AT"),
        "REASON",
        F.coalesce(c("DATA_LINES"), zero).alias("DATA_LINES"),
        F.coalesce(c("REJECTED"), zero).alias("REJECTED"),
        F.round(F.try_divide(F.coalesce(c("REJECTED"), zero) * 100.0, c("DATA_LINES")), 2).alias("Rejected_Percent"),
    )
