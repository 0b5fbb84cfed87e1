"""Runnable jobs: each takes a session and the folder holding the landed tables.

A job reads what it needs from ``root`` (``sales_history.parquet``,
``sales_feed_lines.parquet``, ``feed_files.parquet``), runs the DataFrame
operators and returns the lazy result. Jobs that keep state (incremental
loads, streams, exports) write under the session's shared checkpoint folder
(``spark.checkpoint.dir``), see ``tillroll.plans.workspace``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import analytics, approx, cleaning, demand, items, landing, models, profiling, quality, repair, reports
from tillroll.plans import close, feed, pipeline, statements, workspace
from tillroll.streaming import changes, silence
from tillroll.streaming import jobs as streams
from tillroll.streaming.core import table_stream
from tillroll.sources import csv_files, drop_files, tables


def cleaned_history(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned fact table over the landed sales history."""
    return cleaning.clean_sales(tables.sales_history(spark, root))


def clean_sales_rows(spark: SparkSession, root: str) -> DataFrame:
    """Clean the landed history and write the fact table; returns the written table."""
    out = workspace.state_folder(spark, "clean_sales_rows", root)
    return pipeline.write_table(cleaned_history(spark, root), f"{out}/facts")


def clean_sales(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning transform over the landed history, not written."""
    return cleaned_history(spark, root)


def overall_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One row: channel sums, transfers, distinct items, suppliers and types, row count."""
    return reports.overall_metrics(cleaned_history(spark, root))


def sales_distribution(spark: SparkSession, root: str) -> DataFrame:
    """One row: mean, largest and smallest retail and warehouse sales per row."""
    return reports.sales_distribution(cleaned_history(spark, root))


def yearly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per year: channel and total sums, distinct items, rows; year ascending."""
    return reports.yearly_sales(cleaned_history(spark, root))


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar month, pooled across years; month ascending."""
    return reports.monthly_sales(cleaned_history(spark, root))


def year_month_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per year and month with the unpadded label; chronological."""
    return reports.year_month_sales(cleaned_history(spark, root))


def top_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """The k suppliers with the highest rounded total sales."""
    return reports.top_suppliers(cleaned_history(spark, root))


def supplier_market_share(spark: SparkSession, root: str) -> DataFrame:
    """Rounded supplier total over the unrounded grand total, in percent; top k by share."""
    return reports.supplier_market_share(cleaned_history(spark, root))


def top_items(spark: SparkSession, root: str) -> DataFrame:
    """The k best-selling items, an item being code, description, type and supplier."""
    return reports.top_items(cleaned_history(spark, root))


def item_type_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per item type: sums, distinct items and distinct suppliers; total descending."""
    return reports.item_type_sales(cleaned_history(spark, root))


def bottom_items(spark: SparkSession, root: str) -> DataFrame:
    """The k worst-selling items, zero and negative totals included."""
    return reports.bottom_items(cleaned_history(spark, root))


def top_items_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Within each year the fact rows with the k highest totals, ties kept."""
    return reports.top_items_per_year(cleaned_history(spark, root))


def top_suppliers_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Each year's k leading suppliers by rounded total, ties kept."""
    return reports.top_suppliers_per_year(cleaned_history(spark, root))


def month_over_month_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly total, previous present month's total and percentage change."""
    return reports.month_over_month_growth(cleaned_history(spark, root))


def cumulative_sales(spark: SparkSession, root: str) -> DataFrame:
    """Year-to-date running total of rounded monthly sales, restarting each year."""
    return reports.cumulative_sales(cleaned_history(spark, root))


def channel_comparison(spark: SparkSession, root: str) -> DataFrame:
    """One row: retail, warehouse and transfer sums and the retail percentage."""
    return reports.channel_comparison(cleaned_history(spark, root))


def channel_by_item_type(spark: SparkSession, root: str) -> DataFrame:
    """Per item type: retail and warehouse sums and the retail percentage."""
    return reports.channel_by_item_type(cleaned_history(spark, root))


def transfer_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Rows with transfers above 0, per item type: sum, rows and mean per row."""
    return reports.transfer_analysis(cleaned_history(spark, root))


def items_per_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Every supplier's distinct items and types and total sales; no limit."""
    return reports.items_per_supplier(cleaned_history(spark, root))


def top_supplier_item_types(spark: SparkSession, root: str) -> DataFrame:
    """The k (supplier, item type) pairs with the highest totals; the mean is per row."""
    return reports.top_supplier_item_types(cleaned_history(spark, root))


def summary_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Overall sales, distinct items and distinct suppliers in one aggregate."""
    return reports.summary_kpis(cleaned_history(spark, root))


def item_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Per item code: first and last month, months active, suppliers, total sales."""
    return analytics.item_lifecycle(cleaned_history(spark, root))


def item_month_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per item code: calendar months spanned, months active and months missing."""
    return analytics.item_month_gaps(cleaned_history(spark, root))


def item_abc_class(spark: SparkSession, root: str) -> DataFrame:
    """Pareto classes: A up to 80% cumulative share, B up to 95%, C beyond."""
    return analytics.item_abc_class(cleaned_history(spark, root))


def top_items_per_type(spark: SparkSession, root: str) -> DataFrame:
    """The k best-selling item codes of each item type, ties kept."""
    return analytics.top_items_per_type(cleaned_history(spark, root))


def supplier_channel_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier: channel sums, retail share of sales and transfers over retail."""
    return analytics.supplier_channel_mix(cleaned_history(spark, root))


def supplier_concentration_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per year: supplier count, Herfindahl index and the top supplier's share."""
    return analytics.supplier_concentration_by_year(cleaned_history(spark, root))


def supplier_concentration_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Per item type and year: how much the type's sales depend on few suppliers."""
    return analytics.supplier_concentration_by_type(cleaned_history(spark, root))


def net_retail_by_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier and year: retail sales, transfers and net retail sales."""
    return analytics.net_retail_by_supplier(cleaned_history(spark, root))


def supplier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per supplier: totals, breadth, share, rank, years, latest-year sales."""
    return analytics.supplier_scorecard(cleaned_history(spark, root))


def warehouse_only_items(spark: SparkSession, root: str) -> DataFrame:
    """Item codes with no retail sales on any row and a positive warehouse total."""
    return analytics.warehouse_only_items(cleaned_history(spark, root))


def supplier_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier and month present: sales, its previous present month's sales, change."""
    return analytics.supplier_month_over_month(cleaned_history(spark, root))


def year_over_year_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Each month's sales against the same month of the previous year."""
    return analytics.year_over_year_by_month(cleaned_history(spark, root))


def rolling_three_month_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per item type and month: the month's sales and the trailing three calendar months."""
    return analytics.rolling_three_month_sales(cleaned_history(spark, root))


def item_type_monthly_share(spark: SparkSession, root: str) -> DataFrame:
    """Each item type's share of every month's total sales."""
    return analytics.item_type_monthly_share(cleaned_history(spark, root))


def seasonality_index_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Per item type and calendar month: mean monthly sales and its ratio to the type's mean month."""
    return analytics.seasonality_index_by_type(cleaned_history(spark, root))


def monthly_kpi_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """One row per month: channel totals, activity counts, year to date, MoM and YoY growth."""
    return analytics.monthly_kpi_dashboard(cleaned_history(spark, root))


def sales_rollup_year_type(spark: SparkSession, root: str) -> DataFrame:
    """Total sales and rows by (year, type), by year and overall, in one result."""
    return analytics.sales_rollup_year_type(cleaned_history(spark, root))


def cumulative_sales_by_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier and month present: the month's sales and the supplier's year to date."""
    return analytics.cumulative_sales_by_supplier(cleaned_history(spark, root))


def supplier_yearly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier and year: sales, the previous year's sales and the growth."""
    return analytics.supplier_yearly_growth(cleaned_history(spark, root))


def supplier_rank_movement(spark: SparkSession, root: str) -> DataFrame:
    """Per year and supplier: sales rank within the year and the move since the year before."""
    return analytics.supplier_rank_movement(cleaned_history(spark, root))


def new_and_discontinued_items(spark: SparkSession, root: str) -> DataFrame:
    """Per month: items active, items seen for the first time and for the last time."""
    return analytics.new_and_discontinued_items(cleaned_history(spark, root))


def supplier_item_migration(spark: SparkSession, root: str) -> DataFrame:
    """Items that moved from one supplier to another, with the month of the move."""
    return analytics.supplier_item_migration(cleaned_history(spark, root))


def supplier_churn_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per year: active, new and lost suppliers, with the sales they bring or take away."""
    return analytics.supplier_churn_by_year(cleaned_history(spark, root))


def item_assortment_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Per month: the share of sales from items not sold in the same month a year earlier."""
    return analytics.item_assortment_turnover(cleaned_history(spark, root))


def transfer_buildup_by_item(spark: SparkSession, root: str) -> DataFrame:
    """Items whose transfers to stores exceed their retail sales for months on end."""
    return analytics.transfer_buildup_by_item(quality.current_figures(tables.sales_history(spark, root)))


# Profiling of the landed table.


def profile_raw_sales(spark: SparkSession, root: str) -> DataFrame:
    """Each column's type and NULL count, with the row count, from one scan."""
    return profiling.profile(tables.sales_history(spark, root))


def preview_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """A few landed rows for a first look."""
    return profiling.preview(tables.sales_history(spark, root), n)


def schema_report(spark: SparkSession, root: str) -> DataFrame:
    """Name, type and nullability of each landed column."""
    return profiling.schema_report(tables.sales_history(spark, root))


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of landed rows, repeats included."""
    return profiling.row_count(tables.sales_history(spark, root))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULL count of each landed column, from one scan."""
    return profiling.null_counts(tables.sales_history(spark, root))


# Single cleaning steps over the landed table, each after the steps before it.


def normalize_columns(spark: SparkSession, root: str) -> DataFrame:
    """Landed columns renamed to stripped, underscored, upper-case names."""
    return cleaning.normalize_columns(tables.sales_history(spark, root))


def cast_measures(spark: SparkSession, root: str) -> DataFrame:
    """Renamed rows with keys, measures and text cast by name."""
    return cleaning.cast_columns(normalize_columns(spark, root))


def drop_missing_keys(spark: SparkSession, root: str) -> DataFrame:
    """Cast rows that have YEAR, MONTH and ITEM_CODE."""
    return cleaning.drop_missing_keys(cast_measures(spark, root))


def fill_missing_measures(spark: SparkSession, root: str) -> DataFrame:
    """Keyed rows with NULL or NaN measures set to 0."""
    return cleaning.fill_missing_measures(drop_missing_keys(spark, root))


def total_sales(spark: SparkSession, root: str) -> DataFrame:
    """Filled rows with TOTAL_SALES = retail + warehouse."""
    return cleaning.with_total_sales(fill_missing_measures(spark, root))


def year_month_label(spark: SparkSession, root: str) -> DataFrame:
    """Rows with the unpadded YEAR_MONTH label."""
    return cleaning.with_year_month(total_sales(spark, root))


def net_retail_sales(spark: SparkSession, root: str) -> DataFrame:
    """Rows with NET_RETAIL_SALES = retail - transfers."""
    return cleaning.with_net_retail_sales(year_month_label(spark, root))


# Drop files.


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return tables.sales_feed_lines(spark, root)


def parse_drop_files(spark: SparkSession, root: str) -> DataFrame:
    """Drop-file lines to typed raw sales rows."""
    return drop_files.parse_drop_files(_lines(spark, root))


def drop_file_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Each received file's header against the nine required columns."""
    return drop_files.schema_check(_lines(spark, root), tables.feed_files(spark, root))


def drop_file_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Data lines that loading rejects, with the reason, written to a table of their own."""
    out = workspace.state_folder(spark, "drop_file_quarantine", root)
    return pipeline.write_table(drop_files.quarantine(_lines(spark, root)), f"{out}/lines")


def drop_file_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Declared against read, loaded and quarantined line counts per file."""
    return drop_files.reconciliation(_lines(spark, root), tables.feed_files(spark, root))


def quarantine_trend_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines per received file and reason, with their share of the file."""
    return drop_files.quarantine_trend(_lines(spark, root), tables.feed_files(spark, root))


# Exports and the whole job.


def report_bundle_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the sixteen exported reports of the landed history; return the manifest."""
    out = workspace.state_folder(spark, "report_bundle_export", root)
    return pipeline.export_bundle(cleaned_history(spark, root), f"{out}/reports")


def sales_report_run(spark: SparkSession, root: str) -> DataFrame:
    """Drop files to profile, quarantine and the sixteen exported reports; return the manifest."""
    out = workspace.state_folder(spark, "sales_report_run", root)
    return pipeline.run_pipeline(spark, _lines(spark, root), f"{out}/reports", f"{out}/work")


def cached_sales(spark: SparkSession, root: str) -> DataFrame:
    """Row count of the cleaned table, taken while it is cached."""
    with pipeline.materialize(cleaned_history(spark, root)) as (_, rows):
        return spark.createDataFrame([(rows,)], "ROW_COUNT long")


def csv_export(spark: SparkSession, root: str) -> DataFrame:
    """The yearly report exported as one headed CSV file and read back with its schema."""
    out = workspace.job_folder(spark, "csv_export")
    report = reports.yearly_sales(cleaned_history(spark, root))
    path = csv_files.write_report(report, out, "Yearly_Sales")
    return spark.read.schema(report.schema).option("header", "true").csv(path)


# Quality views over the landed history.


def history_current_view(spark: SparkSession, root: str) -> DataFrame:
    """One row per sales key holding its latest landed version."""
    return quality.history_current_view(tables.sales_history(spark, root))


def item_code_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Item codes with several descriptions, types or suppliers, raw and normalised."""
    return quality.item_code_conflicts(tables.sales_history(spark, root))


def supplier_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Stored supplier spellings grouped by their case- and space-insensitive key."""
    return quality.supplier_name_variants(tables.sales_history(spark, root))


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows equal in every column (NULL = NULL, NaN = NaN) occurring more than once."""
    return quality.exact_duplicate_rows(tables.sales_history(spark, root))


def restated_keys(spark: SparkSession, root: str) -> DataFrame:
    """Sales keys landed with at least two different measure triples."""
    return quality.restated_keys(tables.sales_history(spark, root))


def measure_anomaly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per measure and year: rows, NULLs, NaNs, negatives and zeros (one scan, then unpivot)."""
    return quality.measure_anomaly_counts(tables.sales_history(spark, root))


def late_arrivals_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per sales month: rows, rows landed at least ``lateness_days`` after month end, worst delay."""
    return quality.late_arrivals_by_month(tables.sales_history(spark, root))


def restatement_impact_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per sales month: totals as first landed against the current totals after restatements."""
    return quality.restatement_impact_by_month(tables.sales_history(spark, root))


def late_arrival_by_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier key and sales month: rows and rows landed late."""
    return quality.late_arrival_by_supplier(tables.sales_history(spark, root))


def restatement_rate_by_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier: how many landed figures were restated later, and by how much."""
    return quality.restatement_rate_by_supplier(tables.sales_history(spark, root))


def sales_completeness_curve(spark: SparkSession, root: str) -> DataFrame:
    """How much of each month's final sales was known 30 to 365 days after the month ended."""
    return landing.sales_completeness_curve(tables.sales_history(spark, root))


def extract_volume_check(spark: SparkSession, root: str) -> DataFrame:
    """Landed extracts with far fewer or far more rows than the ones before them."""
    return landing.extract_volume_check(tables.sales_history(spark, root))


# Items over time.


def item_master_history(spark: SparkSession, root: str) -> DataFrame:
    """Dated versions of every item's description, type and supplier."""
    return items.item_master_history(tables.sales_history(spark, root))


def sales_growth_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Each year's change in total sales by new, lost, growing and shrinking items."""
    return items.sales_growth_bridge(cleaned_history(spark, root))


def item_cohort_survival(spark: SparkSession, root: str) -> DataFrame:
    """Of the items launched in each year, how many still sell in each later year, and how much."""
    return items.item_cohort_survival(cleaned_history(spark, root))


def item_price_proxy_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per item and month: sales per row as a stand-in for price, steps flagged."""
    return items.item_price_proxy_trend(cleaned_history(spark, root))


def item_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Retail sales of every current item for the next three months, with a backtest."""
    return demand.item_demand_forecast(quality.current_figures(tables.sales_history(spark, root)))


def item_level_shift(spark: SparkSession, root: str) -> DataFrame:
    """The month in which each item's sales moved to a new level."""
    return items.item_level_shift(quality.current_figures(tables.sales_history(spark, root)))


def item_successors(spark: SparkSession, root: str) -> DataFrame:
    """For each discontinued item the newer one that took over, by similar description."""
    return items.item_successors(cleaned_history(spark, root))


def transfer_plan_run(spark: SparkSession, root: str) -> DataFrame:
    """Write the plan of each item's transfers to stores for the next three months; returns the written plan."""
    out = workspace.state_folder(spark, "transfer_plan_run", root)
    return pipeline.write_table(demand.transfer_plan(quality.current_figures(tables.sales_history(spark, root))), f"{out}/plan")


def sales_gap_repair_run(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact table with missing item codes and suppliers filled from other rows of the same item."""
    out = workspace.state_folder(spark, "sales_gap_repair_run", root)
    return pipeline.write_table(repair.repaired_sales(tables.sales_history(spark, root)), f"{out}/facts")


def supplier_statement_run(spark: SparkSession, root: str) -> DataFrame:
    """Write every supplier's sales statement as a CSV file; returns the manifest of the files."""
    out = workspace.state_folder(spark, "supplier_statement_run", root)
    return statements.supplier_statements(history_current_view(spark, root), out)


# Drop-file loading, merging and auditing.


def _loaded(spark: SparkSession, root: str) -> DataFrame:
    target = workspace.state_folder(spark, "feed_incremental_load", root)
    return feed.incremental_load(_lines(spark, root), tables.feed_files(spark, root), target)


def feed_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Received drop files appended once each to a loaded-sales table, resends skipped."""
    return _loaded(spark, root)


def sales_upsert_merge(spark: SparkSession, root: str) -> DataFrame:
    """The landed history merged with loaded drop rows, latest version per sales key.

    Only months whose landed or dropped rows changed since the last run are merged again.
    """
    target = workspace.state_folder(spark, "sales_upsert_merge", root)
    versions = {"history": feed.history_versions(tables.sales_history(spark, root)), "drops": feed.drop_versions(_loaded(spark, root))}
    return feed.merge_sources(versions, target)


def month_close_run(spark: SparkSession, root: str) -> DataFrame:
    """Merge the received drop files and publish monthly totals: which months are new, restated or unchanged."""
    target = workspace.state_folder(spark, "month_close_run", root)
    totals = close.month_changes(quality.landed_figures(tables.sales_history(spark, root)), sales_upsert_merge(spark, root))
    return pipeline.write_table(totals, f"{target}/monthly_totals")


def conformed_sales_mart(spark: SparkSession, root: str) -> DataFrame:
    """The merged sales as a fact table with item, supplier and month dimensions, one spelling per item."""
    return close.build_mart(sales_upsert_merge(spark, root), workspace.state_folder(spark, "conformed_sales_mart", root))


def drop_corrections_audit(spark: SparkSession, root: str) -> DataFrame:
    """Drop rows restating past months against the history's current figures."""
    return feed.audit_history(tables.sales_history(spark, root), _loaded(spark, root))


# Streams.


def stream_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Month totals closing 60 days after month end, late rows routed aside."""
    work = workspace.state_folder(spark, "stream_monthly_totals", root)
    return streams.monthly_totals_with_late_rows(streams.stream_history(spark, root), work)


def stream_supplier_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running sales per stored supplier name as landed rows stream in."""
    work = workspace.state_folder(spark, "stream_supplier_running_totals", root)
    return streams.supplier_running_totals(streams.stream_history(spark, root), work)


def stream_daily_load_volume(spark: SparkSession, root: str) -> DataFrame:
    """Rows landed, rows usable and sales landed per UTC day."""
    work = workspace.state_folder(spark, "stream_daily_load_volume", root)
    return streams.daily_load_volume(streams.stream_history(spark, root), work)


def stream_sales_changes(spark: SparkSession, root: str) -> DataFrame:
    """Inserts and updates of the current sales figures as landed rows stream in."""
    return changes.sales_changes(streams.stream_history(spark, root), workspace.state_folder(spark, "sales_change_feed", root))


def stream_supplier_silence(spark: SparkSession, root: str) -> DataFrame:
    """Alerts when a supplier's rows stop landing, and when they resume."""
    return silence.supplier_silence(streams.stream_history(spark, root), workspace.state_folder(spark, "stream_supplier_silence", root))


def stream_drop_file_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Drop files loaded exactly once as their arrival records stream in."""
    work = workspace.state_folder(spark, "stream_drop_file_ingest", root)
    arrivals = table_stream(spark, root, tables.FEED_FILES)
    return streams.drop_file_ingest(arrivals, _lines(spark, root), work)


# Approximate, learned and graph views.


def approx_distinct_items_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct item codes per (year, month); relative standard error ``rsd``."""
    return approx.approx_distinct_items_by_month(cleaned_history(spark, root))


def approx_sales_quantiles_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles and 95th percentile of per-row total sales per item type."""
    return approx.approx_sales_quantiles_by_type(cleaned_history(spark, root))


def approx_top_items(spark: SparkSession, root: str) -> DataFrame:
    """The k item codes with the largest total sales and their totals."""
    return approx.approx_top_items(cleaned_history(spark, root))


def sales_anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    """Item-months whose sales are far from the item's median month (|robust z| > threshold)."""
    return models.sales_anomaly_flags(cleaned_history(spark, root))


def item_type_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Six-month forecast per item type plus a six-month backtest with actual values."""
    return models.item_type_sales_forecast(cleaned_history(spark, root))


def supplier_segmentation(spark: SparkSession, root: str) -> DataFrame:
    """Cluster suppliers by channel mix, size, item-type mix and trend (k-means on scaled features)."""
    return models.supplier_segmentation(cleaned_history(spark, root))


def item_identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Item codes grouped by shared normalised descriptions, chains included."""
    return models.item_identity_groups(tables.sales_history(spark, root))


def item_type_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Item types predicted from description words for rows lacking them, with a holdout check."""
    return models.item_type_imputation(tables.sales_history(spark, root))
