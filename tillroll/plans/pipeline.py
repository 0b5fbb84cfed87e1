"""The whole reporting job: read, profile, clean, report and export.

Intermediate tables are written, not cached: parsed drop-file lines are
written once as parquet under the job's work folder and every report reads
them back (only the columns it needs), so a lost executor costs a re-read of
one table instead of a re-parse of the raw text, and nothing is held in
executor memory between reports. Landed parquet input needs no such copy.
Exports overwrite their folders, so a rerun leaves the same output.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning, profiling
from tillroll.operators.reports import EXPORTED_REPORTS, INTERNAL_REPORTS
from tillroll.sources import drop_files
from tillroll.sources.csv_files import read_sales_csv, write_counted_report, write_report


@contextmanager
def materialize(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Persist ``df`` for the block, force it once and release it on exit.

    Yields ``(frame, row_count)``. Use it when several actions share one frame
    that fits the cluster's storage; for large inputs prefer writing a table.
    """
    cached = df.persist(level)
    try:
        yield cached, cached.count()
    finally:
        cached.unpersist()


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as parquet and return the written table."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_reports(sales: DataFrame, root: str, reports=None, parallelism: int = 4) -> DataFrame:
    """Write each exported report of ``sales`` to ``root/<name>`` and return a manifest.

    Reports are submitted as concurrent Spark jobs (each report's last stage
    is small, so running several at once keeps the cluster busy). The
    manifest has one row per report, in export order: REPORT_NAME and
    ROW_COUNT, the data rows written, counted during the write.
    """
    spark = sales.sparkSession
    chosen = reports or EXPORTED_REPORTS

    def export(item):
        name, report = item
        return name, write_counted_report(report(sales), root, name)[1]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(export, chosen.items()))
    return spark.createDataFrame(rows, "REPORT_NAME string, ROW_COUNT long")


def export_bundle(sales: DataFrame, root: str) -> DataFrame:
    """The sixteen exported reports of cleaned ``sales`` under ``root``.

    Each report reads only the columns it needs from the source, so no
    full copy of the fact table is written first.
    """
    return write_reports(cleaning.facts(sales), root)


def report_run(cleaned: DataFrame, root: str) -> DataFrame:
    """Write the fact table once, then all twenty reports from it; return the manifest of the exports.

    ``root/_facts`` holds the fact table and ``root/_internal/<name>`` the four reports
    that are not exported, both as parquet.
    """
    facts = write_table(cleaning.facts(cleaned), f"{root.rstrip('/')}/_facts")
    for name, report in INTERNAL_REPORTS.items():
        write_table(report(facts), f"{root.rstrip('/')}/_internal/{name}")
    return write_reports(facts, root)


def run_pipeline(spark: SparkSession, lines: DataFrame, root: str, work: str) -> DataFrame:
    """Drop-file lines to exported reports.

    Writes under ``root``: ``_profile`` (profile of the raw parsed rows),
    ``_quarantine`` (rejected lines with their reason) and one folder per
    exported report. Returns the report manifest.
    """
    width = drop_files.header_width(lines)
    classified = write_table(drop_files.classified_lines(lines, width), f"{work}/classified")
    raw = classified.filter(F.col("_valid") & F.col("_numbers_ok")).select(*drop_files.PARSED_COLUMNS)
    rejected = classified.filter(F.col("REASON").isNotNull()).select("FILE_NAME", "LINE_NO", "REASON", "LINE")
    write_report(profiling.profile(raw), root, "_profile")
    rejected.write.mode("overwrite").parquet(f"{root.rstrip('/')}/_quarantine")
    return report_run(cleaning.clean_sales(raw.drop("FILE_NAME", "LINE_NO")), root)


def run_csv_pipeline(spark: SparkSession, source: str, root: str, work: str) -> DataFrame:
    """Headed sales CSV files to exported reports.

    Reads ``source`` with the sales CSV reader (text columns, cast by name
    during cleaning) and writes the parsed rows once as parquet under
    ``work``, so the profile and every report read columns instead of
    re-parsing text. Writes the raw profile to ``root/_profile`` and the
    sixteen exported reports under ``root``; returns the report manifest.
    """
    raw = write_table(read_sales_csv(spark, source), f"{work}/raw")
    write_report(profiling.profile(raw), root, "_profile")
    return report_run(cleaning.clean_sales(raw), root)
