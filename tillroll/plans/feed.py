"""Loading drop files exactly once, merging them into the history, auditing corrections.

Loaded-sales table layout under a target folder:

* ``data/`` the loaded rows, partitioned by ``FILE_NAME``; a file's rows are
  written with dynamic partition overwrite, so loading it again replaces its
  own partition and never duplicates rows;
* ``quarantine/`` rejected lines, partitioned the same way;
* ``manifest/`` one row per taken file (fingerprint, arrival, resend flag),
  appended only after the file's data is written. A run that stops before the
  manifest append is redone by the next run over the same partitions.

Resends are detected without gathering any file's lines in one place: each
file gets an order-sensitive fingerprint (line count plus two sums of
per-line hashes of ``(line_no, line)``); a candidate resend is then checked
line by line against the earliest file with the same fingerprint by a join on
``line_no``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.functions.money import money, zero_if_missing
from tillroll.functions.text import trimmed, trimmed_upper
from tillroll.sources import drop_files

c = F.col

LOADED_COLUMNS = ("FILE_NAME", "LINE_NO", "RECEIVED_AT") + S.REQUIRED_COLUMNS
_MANIFEST_SCHEMA = (
    "file_name string, received_at timestamp, n_lines long, fp_a decimal(38,0), fp_b long, resend boolean"
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: line count and two order-sensitive sums of line hashes."""
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")).alias("fp_a"),
        F.sum(F.hash("line_no", "line").cast("long")).alias("fp_b"),
    )


def _take_order() -> Window:
    return Window.partitionBy("n_lines", "fp_a", "fp_b").orderBy("_new", "received_at", "file_name")


def mark_resends(lines: DataFrame, files: DataFrame, taken: DataFrame) -> DataFrame:
    """New files with a ``resend`` flag: True when an earlier-taken file has the same lines.

    ``files`` are the newly received files (file_name, received_at); ``taken``
    is the manifest of files already taken by earlier runs.
    """
    new = files.join(taken.select("file_name"), "file_name", "left_anti")
    new_lines = lines.join(new.select("file_name"), "file_name", "left_semi")
    new_fp = new.select("file_name", "received_at").join(fingerprints(new_lines), "file_name")
    everyone = new_fp.withColumn("_new", F.lit(True)).unionByName(
        taken.select("file_name", "received_at", "n_lines", "fp_a", "fp_b").withColumn("_new", F.lit(False))
    )
    first = everyone.withColumn("_canon", F.first("file_name").over(_take_order()))
    candidates = first.filter(c("_new"))
    pairs = candidates.filter(c("_canon") != c("file_name")).select("file_name", "_canon", "n_lines")
    mine = lines.select(c("file_name"), c("line_no"), c("line").alias("_mine"))
    theirs = lines.select(c("file_name").alias("_canon"), c("line_no"), c("line").alias("_theirs"))
    same = (
        pairs.join(mine, "file_name")
        .join(theirs, ["_canon", "line_no"])
        .filter(c("_mine") == c("_theirs"))
        .groupBy("file_name", "n_lines")
        .agg(F.count(F.lit(1)).alias("_same"))
        .filter(c("_same") == c("n_lines"))
        .select("file_name", F.lit(True).alias("resend"))
    )
    return candidates.join(same, "file_name", "left").select(
        "file_name", "received_at", "n_lines", "fp_a", "fp_b", F.coalesce(c("resend"), F.lit(False)).alias("resend")
    )


def loaded_rows(classified: DataFrame, files: DataFrame) -> DataFrame:
    """Accepted rows of classified lines, measures filled, stamped with the file's arrival."""
    ok = classified.filter(c("REASON").isNull())
    return ok.join(
        files.select(c("file_name").alias("FILE_NAME"), c("received_at").alias("RECEIVED_AT")), "FILE_NAME"
    ).select(
        "FILE_NAME",
        "LINE_NO",
        "RECEIVED_AT",
        *[c(n) for n in S.INTEGER_COLUMNS + S.TEXT_COLUMNS],
        *[zero_if_missing(c(m)).alias(m) for m in S.MEASURE_COLUMNS],
    )


def _overwrite_partitions(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("FILE_NAME")
        .parquet(path)
    )


def incremental_load(lines: DataFrame, files: DataFrame, target: str) -> DataFrame:
    """Take newly received files into the loaded-sales table at ``target``; return the table.

    ``lines`` may hold the lines of every file ever received (earlier files'
    lines are needed to confirm resends); ``files`` are the received files.

    Safe to rerun and to stop at any point: files already in the manifest are
    skipped, a file's rows replace its own partition, and resends of an
    earlier-taken file load nothing.
    """
    spark = lines.sparkSession
    manifest_path = f"{target}/manifest"
    taken = _read_or_empty(spark, manifest_path, _MANIFEST_SCHEMA)
    marked = mark_resends(lines, files, taken).checkpoint()
    to_load = marked.filter(~c("resend")).select("file_name", "received_at")
    new_lines = lines.join(to_load.select("file_name"), "file_name", "left_semi")
    if not to_load.isEmpty():
        width = drop_files.header_width(new_lines)
        classified = drop_files.classified_lines(new_lines, width).checkpoint()
        _overwrite_partitions(loaded_rows(classified, to_load), f"{target}/data")
        rejected = classified.filter(c("REASON").isNotNull()).select("FILE_NAME", "LINE_NO", "REASON", "LINE")
        _overwrite_partitions(rejected, f"{target}/quarantine")
    marked.write.mode("append").parquet(manifest_path)
    return read_loaded(spark, target)


def read_loaded(spark: SparkSession, target: str) -> DataFrame:
    """The loaded-sales table, columns in their documented order."""
    schema = (
        "LINE_NO long, RECEIVED_AT timestamp, YEAR int, MONTH int, SUPPLIER string, ITEM_CODE string, "
        "ITEM_DESCRIPTION string, ITEM_TYPE string, RETAIL_SALES double, RETAIL_TRANSFERS double, "
        "WAREHOUSE_SALES double, FILE_NAME string"
    )
    path = f"{target}/data"
    data = spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)
    return data.select(*LOADED_COLUMNS)


# Version stamps for merging: history rows rank below drop rows landed at the same instant.
_HISTORY, _DROP = 0, 1


def history_versions(history: DataFrame) -> DataFrame:
    """Landed history rows with keys present, as merge versions."""
    kept = history.filter(c("year").isNotNull() & c("month").isNotNull() & c("item_code").isNotNull())
    return kept.select(
        c("year").alias(S.YEAR),
        c("month").alias(S.MONTH),
        trimmed_upper(c("supplier")).alias(S.SUPPLIER),
        trimmed(c("item_code")).alias(S.ITEM_CODE),
        c("item_description").alias(S.ITEM_DESCRIPTION),
        c("item_type").alias(S.ITEM_TYPE),
        *[zero_if_missing(c(m.lower())).alias(m) for m in S.MEASURE_COLUMNS],
        c("loaded_at").alias("VERSION_AT"),
        c("source_file").alias("ORIGIN"),
        F.lit(_HISTORY).alias("_KIND"),
        F.lit("").alias("_FILE"),
        F.lit(0).cast("long").alias("_LINE"),
    )


def drop_versions(loaded: DataFrame) -> DataFrame:
    """Loaded drop-file rows as merge versions."""
    return loaded.select(
        c(S.YEAR),
        c(S.MONTH),
        trimmed_upper(c(S.SUPPLIER)).alias(S.SUPPLIER),
        trimmed(c(S.ITEM_CODE)).alias(S.ITEM_CODE),
        c(S.ITEM_DESCRIPTION),
        c(S.ITEM_TYPE),
        *[c(m) for m in S.MEASURE_COLUMNS],
        c("RECEIVED_AT").alias("VERSION_AT"),
        c("FILE_NAME").alias("ORIGIN"),
        F.lit(_DROP).alias("_KIND"),
        c("FILE_NAME").alias("_FILE"),
        c("LINE_NO").alias("_LINE"),
    )


MERGE_KEY = (S.YEAR, S.MONTH, S.SUPPLIER, S.ITEM_CODE)
_VERSION_FIELDS = (
    S.ITEM_DESCRIPTION, S.ITEM_TYPE, *S.MEASURE_COLUMNS, "VERSION_AT", "ORIGIN", "_KIND", "_FILE", "_LINE",
)


def latest_versions(versions: DataFrame, clustered: bool = False) -> DataFrame:
    """One row per merge key: the latest stamp, drops over history, later file, larger line,
    then greater total, retail sales and transfers.

    ``clustered=True`` range-partitions the versions on the merge key before
    grouping them, so each task covers a contiguous band of months (few files per
    task when the result is written partitioned by month) while a month with
    many keys is still split across tasks, and rows are shuffled only once.
    """
    if clustered:
        parts = int(versions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        versions = versions.repartitionByRange(parts, *[c(k).asc_nulls_first() for k in MERGE_KEY])
    order = F.struct(
        "VERSION_AT", "_KIND", "_FILE", "_LINE", (c(S.RETAIL_SALES) + c(S.WAREHOUSE_SALES)).alias("_total"),
        S.RETAIL_SALES, S.RETAIL_TRANSFERS, S.ITEM_DESCRIPTION, S.ITEM_TYPE, S.WAREHOUSE_SALES, "ORIGIN",
    )
    best = versions.groupBy(*MERGE_KEY).agg(F.max(order).alias("_v"))
    return best.select(*MERGE_KEY, *[c(f"_v.{f}").alias(f) for f in _VERSION_FIELDS])


MERGED_COLUMNS = MERGE_KEY + (
    S.ITEM_DESCRIPTION, S.ITEM_TYPE, *S.MEASURE_COLUMNS, "VERSION_AT", "ORIGIN",
)


_MERGED_SCHEMA = "YEAR int, MONTH int, n long, mark decimal(38,0)"


def upsert_merge(incoming: DataFrame, target: str, source: str) -> DataFrame:
    """``merge_sources`` for versions from one source."""
    return merge_sources({source: incoming}, target)


def merge_sources(sources: dict[str, DataFrame], target: str) -> DataFrame:
    """Merge the versions of all ``sources`` into the table at ``target`` so each key keeps its latest version.

    The table is partitioned by (YEAR, MONTH). Under ``target/merged/<source>`` it
    is recorded how many rows, and with which sum of hashes, that source had for
    each month when that was last merged. Months that still have the same rows
    are skipped; all others are read, merged and rewritten once for all sources,
    whatever the stamps of their new rows. The record follows the write, so a run
    that stopped is made good by the next one. Merging the same versions again
    changes nothing.
    """
    spark = next(iter(sources.values())).sparkSession
    path = f"{target}/table"
    written = _exists(spark, path)
    new = {}
    for source, incoming in sources.items():
        marks = incoming.groupBy(S.YEAR, S.MONTH).agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*incoming.columns).cast("decimal(38,0)")).alias("mark"))
        if written:
            done = _read_or_empty(spark, f"{target}/merged/{source}", _MERGED_SCHEMA)
            marks = marks.join(done, [S.YEAR, S.MONTH, "n", "mark"], "left_anti")
        new[source] = marks.checkpoint()
    if written and all(marks.isEmpty() for marks in new.values()):
        return read_merged(spark, target)
    if written:
        # Months are few, so rows stay where they are until they are merged.
        months = {source: marks.select(S.YEAR, S.MONTH) for source, marks in new.items()}
        changed = [rows.join(F.broadcast(months[source]), [S.YEAR, S.MONTH], "left_semi") for source, rows in sources.items()]
        # A first write that stopped early may have left a folder without files, so the schema is given.
        current = spark.read.schema(changed[0].schema).parquet(path)
        kept = current.join(F.broadcast(reduce(DataFrame.union, months.values())), [S.YEAR, S.MONTH], "left_semi")
        # The merge reads the table it overwrites, so its result is checkpointed first.
        merged = latest_versions(reduce(DataFrame.unionByName, changed, kept), clustered=True).checkpoint()
    else:
        merged = latest_versions(reduce(DataFrame.unionByName, sources.values()), clustered=True)
    (
        merged.write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", compression="zstd")
        .partitionBy(S.YEAR, S.MONTH)
        .parquet(path)
    )
    for source, marks in new.items():
        marks.write.mode("append").parquet(f"{target}/merged/{source}")
    return read_merged(spark, target)


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    """The merged table, columns in their documented order."""
    return spark.read.parquet(f"{target}/table").select(*MERGED_COLUMNS)


def corrections_audit(current: DataFrame, loaded: DataFrame) -> DataFrame:
    """Drop rows restating months before 2025-01 against the history's current figures.

    ``current`` is ``history_current_view`` of the history; ``loaded`` the
    loaded drop-file rows. One row per key on both sides with the drop side's
    latest version (arrival, then file name, then line number).
    """
    drops = latest_versions(
        drop_versions(loaded.filter((c(S.YEAR) < 2025)))
    ).select(*MERGE_KEY, S.RETAIL_SALES, S.WAREHOUSE_SALES, "ORIGIN")
    hist = current.select(
        *MERGE_KEY,
        (money(c(S.RETAIL_SALES)) + money(c(S.WAREHOUSE_SALES))).alias("_h"),
    )
    both = drops.join(hist, [drops[k].eqNullSafe(hist[k]) for k in MERGE_KEY]).select(
        *[drops[k] for k in MERGE_KEY],
        hist["_h"],
        (money(drops[S.RETAIL_SALES]) + money(drops[S.WAREHOUSE_SALES])).alias("_d"),
        drops["ORIGIN"].alias("Drop_File"),
    )
    return both.select(
        *MERGE_KEY,
        c("_h").cast("double").alias("History_Total"),
        c("_d").cast("double").alias("Drop_Total"),
        (c("_d") - c("_h")).cast("double").alias("Difference"),
        "Drop_File",
    )


def audit_history(history: DataFrame, loaded: DataFrame) -> DataFrame:
    """``corrections_audit`` computing the history's current view only for restated keys.

    The current version of a key depends on that key's rows alone, so the
    history is first cut down (semi-join) to keys that loaded drop rows
    restate; the rest of the history is never deduplicated or grouped.
    """
    from tillroll.operators.quality import history_current_view

    restated = drop_versions(loaded.filter(c(S.YEAR) < 2025)).select(
        c(S.YEAR).alias("_y"), c(S.MONTH).alias("_m"), c(S.SUPPLIER).alias("_s"), c(S.ITEM_CODE).alias("_i")
    ).distinct()
    keyed = history.filter(c("year").isNotNull() & c("month").isNotNull() & c("item_code").isNotNull())
    cond = (
        (keyed["year"] == restated["_y"])
        & (keyed["month"] == restated["_m"])
        & trimmed_upper(keyed["supplier"]).eqNullSafe(restated["_s"])
        & (trimmed(keyed["item_code"]) == restated["_i"])
    )
    relevant = keyed.join(restated, cond, "left_semi")
    return corrections_audit(history_current_view(relevant), loaded)
