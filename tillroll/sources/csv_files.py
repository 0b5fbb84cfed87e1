"""CSV sources and sinks: the sales CSV reader and single-file report export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.drop_files import CSV_OPTIONS

# Reader settings of the sales CSV files: a header line plus the drop-file field rules.
READ_OPTIONS = {"header": "true", "dateFormat": "yyyy-MM-dd", **CSV_OPTIONS, "nanValue": ""}


# Writer settings: a header line, and values written as they are (Spark trims by default).
WRITE_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_sales_csv(spark: SparkSession, path: str, infer_schema: bool = False, **options) -> DataFrame:
    """Read headed sales CSV files.

    Columns are read as text by default and cast by name during cleaning, so
    item codes keep their leading zeros and no extra scan is spent on type
    inference; ``infer_schema=True`` turns inference on. Keyword options
    override the defaults (for example ``escape='"'`` for doubled quotes).
    """
    opts = {**READ_OPTIONS, "inferSchema": str(bool(infer_schema)).lower(), **options}
    return spark.read.options(**opts).csv(path)


def write_report(df: DataFrame, root: str, name: str, single_file: bool = True) -> str:
    """Overwrite folder ``root/name`` with the report as headed CSV; returns the path.

    Reports are small, so by default they are written as one part file (the
    final stage runs as one task, keeping any sort order); pass
    ``single_file=False`` for a large frame to keep the write parallel.
    """
    return write_counted_report(df, root, name, single_file)[0]


def write_counted_report(df: DataFrame, root: str, name: str, single_file: bool = True) -> tuple[str, int]:
    """``write_report`` that also returns the number of data rows written.

    The rows are counted while they are written (``DataFrame.observe``), so
    the report is computed once and the written files are not read back.
    """
    path = f"{root.rstrip('/')}/{name}"
    observation = Observation(f"rows written to {name}")
    counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    out = counted.coalesce(1) if single_file else counted
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    return path, int(observation.get["rows"])
