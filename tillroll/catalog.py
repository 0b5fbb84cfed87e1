"""Catalog of the runnable jobs and of the DuckDB statements that state their results.

``JOBS`` maps a job name to its function of ``(spark, root)``; ``ORACLES`` maps a
job name to a DuckDB statement over the landed tables (registered as views under
their table names) that returns the same rows, for jobs whose result is exact.
"""

from __future__ import annotations

from tillroll import jobs
from tillroll.operators import analytics, cleaning, profiling, quality, reports
from tillroll.streaming import jobs as streams

JOBS = {
    "clean_sales_rows": jobs.clean_sales_rows,
    "clean_sales": jobs.clean_sales,
    "overall_metrics": jobs.overall_metrics,
    "sales_distribution": jobs.sales_distribution,
    "yearly_sales": jobs.yearly_sales,
    "monthly_sales": jobs.monthly_sales,
    "year_month_sales": jobs.year_month_sales,
    "top_suppliers": jobs.top_suppliers,
    "supplier_market_share": jobs.supplier_market_share,
    "top_items": jobs.top_items,
    "item_type_sales": jobs.item_type_sales,
    "bottom_items": jobs.bottom_items,
    "top_items_per_year": jobs.top_items_per_year,
    "top_suppliers_per_year": jobs.top_suppliers_per_year,
    "month_over_month_growth": jobs.month_over_month_growth,
    "cumulative_sales": jobs.cumulative_sales,
    "channel_comparison": jobs.channel_comparison,
    "channel_by_item_type": jobs.channel_by_item_type,
    "transfer_analysis": jobs.transfer_analysis,
    "items_per_supplier": jobs.items_per_supplier,
    "top_supplier_item_types": jobs.top_supplier_item_types,
    "summary_kpis": jobs.summary_kpis,
    "item_lifecycle": jobs.item_lifecycle,
    "item_month_gaps": jobs.item_month_gaps,
    "item_abc_class": jobs.item_abc_class,
    "top_items_per_type": jobs.top_items_per_type,
    "supplier_channel_mix": jobs.supplier_channel_mix,
    "supplier_concentration_by_year": jobs.supplier_concentration_by_year,
    "supplier_concentration_by_type": jobs.supplier_concentration_by_type,
    "net_retail_by_supplier": jobs.net_retail_by_supplier,
    "supplier_scorecard": jobs.supplier_scorecard,
    "warehouse_only_items": jobs.warehouse_only_items,
    "supplier_month_over_month": jobs.supplier_month_over_month,
    "year_over_year_by_month": jobs.year_over_year_by_month,
    "rolling_three_month_sales": jobs.rolling_three_month_sales,
    "item_type_monthly_share": jobs.item_type_monthly_share,
    "seasonality_index_by_type": jobs.seasonality_index_by_type,
    "monthly_kpi_dashboard": jobs.monthly_kpi_dashboard,
    "sales_rollup_year_type": jobs.sales_rollup_year_type,
    "cumulative_sales_by_supplier": jobs.cumulative_sales_by_supplier,
    "supplier_yearly_growth": jobs.supplier_yearly_growth,
    "supplier_rank_movement": jobs.supplier_rank_movement,
    "new_and_discontinued_items": jobs.new_and_discontinued_items,
    "supplier_item_migration": jobs.supplier_item_migration,
    "item_assortment_turnover": jobs.item_assortment_turnover,
    "transfer_buildup_by_item": jobs.transfer_buildup_by_item,
    "supplier_churn_by_year": jobs.supplier_churn_by_year,
    "profile_raw_sales": jobs.profile_raw_sales,
    "preview_rows": jobs.preview_rows,
    "schema_report": jobs.schema_report,
    "row_count": jobs.row_count,
    "null_counts": jobs.null_counts,
    "normalize_columns": jobs.normalize_columns,
    "cast_measures": jobs.cast_measures,
    "drop_missing_keys": jobs.drop_missing_keys,
    "fill_missing_measures": jobs.fill_missing_measures,
    "total_sales": jobs.total_sales,
    "year_month_label": jobs.year_month_label,
    "net_retail_sales": jobs.net_retail_sales,
    "parse_drop_files": jobs.parse_drop_files,
    "drop_file_schema_check": jobs.drop_file_schema_check,
    "drop_file_quarantine": jobs.drop_file_quarantine,
    "drop_file_reconciliation": jobs.drop_file_reconciliation,
    "quarantine_trend_by_file": jobs.quarantine_trend_by_file,
    "report_bundle_export": jobs.report_bundle_export,
    "sales_report_run": jobs.sales_report_run,
    "cached_sales": jobs.cached_sales,
    "csv_export": jobs.csv_export,
    "history_current_view": jobs.history_current_view,
    "item_code_conflicts": jobs.item_code_conflicts,
    "supplier_name_variants": jobs.supplier_name_variants,
    "exact_duplicate_rows": jobs.exact_duplicate_rows,
    "restated_keys": jobs.restated_keys,
    "measure_anomaly_counts": jobs.measure_anomaly_counts,
    "late_arrivals_by_month": jobs.late_arrivals_by_month,
    "restatement_impact_by_month": jobs.restatement_impact_by_month,
    "late_arrival_by_supplier": jobs.late_arrival_by_supplier,
    "feed_incremental_load": jobs.feed_incremental_load,
    "sales_upsert_merge": jobs.sales_upsert_merge,
    "month_close_run": jobs.month_close_run,
    "conformed_sales_mart": jobs.conformed_sales_mart,
    "stream_sales_changes": jobs.stream_sales_changes,
    "item_master_history": jobs.item_master_history,
    "item_demand_forecast": jobs.item_demand_forecast,
    "sales_completeness_curve": jobs.sales_completeness_curve,
    "extract_volume_check": jobs.extract_volume_check,
    "sales_growth_bridge": jobs.sales_growth_bridge,
    "item_cohort_survival": jobs.item_cohort_survival,
    "restatement_rate_by_supplier": jobs.restatement_rate_by_supplier,
    "item_price_proxy_trend": jobs.item_price_proxy_trend,
    "drop_corrections_audit": jobs.drop_corrections_audit,
    "stream_monthly_totals": jobs.stream_monthly_totals,
    "stream_supplier_running_totals": jobs.stream_supplier_running_totals,
    "stream_daily_load_volume": jobs.stream_daily_load_volume,
    "stream_drop_file_ingest": jobs.stream_drop_file_ingest,
    "approx_distinct_items_by_month": jobs.approx_distinct_items_by_month,
    "approx_sales_quantiles_by_type": jobs.approx_sales_quantiles_by_type,
    "approx_top_items": jobs.approx_top_items,
    "item_identity_resolution": jobs.item_identity_resolution,
    "sales_anomaly_flags": jobs.sales_anomaly_flags,
    "item_type_imputation": jobs.item_type_imputation,
    "item_type_sales_forecast": jobs.item_type_sales_forecast,
    "supplier_segmentation": jobs.supplier_segmentation,
}

ORACLES = {
    "clean_sales_rows": cleaning.CLEAN_SALES_ROWS_SQL,
    "clean_sales": cleaning.CLEAN_SALES_ROWS_SQL,
    "overall_metrics": reports.OVERALL_METRICS_SQL,
    "sales_distribution": reports.SALES_DISTRIBUTION_SQL,
    "yearly_sales": reports.YEARLY_SALES_SQL,
    "monthly_sales": reports.MONTHLY_SALES_SQL,
    "year_month_sales": reports.YEAR_MONTH_SALES_SQL,
    "top_suppliers": reports.TOP_SUPPLIERS_SQL,
    "supplier_market_share": reports.SUPPLIER_MARKET_SHARE_SQL,
    "top_items": reports.TOP_ITEMS_SQL,
    "item_type_sales": reports.ITEM_TYPE_SALES_SQL,
    "bottom_items": reports.BOTTOM_ITEMS_SQL,
    "top_items_per_year": reports.TOP_ITEMS_PER_YEAR_SQL,
    "top_suppliers_per_year": reports.TOP_SUPPLIERS_PER_YEAR_SQL,
    "month_over_month_growth": reports.MONTH_OVER_MONTH_GROWTH_SQL,
    "cumulative_sales": reports.CUMULATIVE_SALES_SQL,
    "channel_comparison": reports.CHANNEL_COMPARISON_SQL,
    "channel_by_item_type": reports.CHANNEL_BY_ITEM_TYPE_SQL,
    "transfer_analysis": reports.TRANSFER_ANALYSIS_SQL,
    "items_per_supplier": reports.ITEMS_PER_SUPPLIER_SQL,
    "top_supplier_item_types": reports.TOP_SUPPLIER_ITEM_TYPES_SQL,
    "summary_kpis": reports.SUMMARY_KPIS_SQL,
    "item_lifecycle": analytics.ITEM_LIFECYCLE_SQL,
    "item_month_gaps": analytics.ITEM_MONTH_GAPS_SQL,
    "item_abc_class": analytics.ITEM_ABC_CLASS_SQL,
    "top_items_per_type": analytics.TOP_ITEMS_PER_TYPE_SQL,
    "supplier_channel_mix": analytics.SUPPLIER_CHANNEL_MIX_SQL,
    "supplier_concentration_by_year": analytics.SUPPLIER_CONCENTRATION_BY_YEAR_SQL,
    "supplier_concentration_by_type": analytics.SUPPLIER_CONCENTRATION_BY_TYPE_SQL,
    "net_retail_by_supplier": analytics.NET_RETAIL_BY_SUPPLIER_SQL,
    "supplier_scorecard": analytics.SUPPLIER_SCORECARD_SQL,
    "warehouse_only_items": analytics.WAREHOUSE_ONLY_ITEMS_SQL,
    "supplier_month_over_month": analytics.SUPPLIER_MONTH_OVER_MONTH_SQL,
    "year_over_year_by_month": analytics.YEAR_OVER_YEAR_BY_MONTH_SQL,
    "rolling_three_month_sales": analytics.ROLLING_THREE_MONTH_SALES_SQL,
    "item_type_monthly_share": analytics.ITEM_TYPE_MONTHLY_SHARE_SQL,
    "seasonality_index_by_type": analytics.SEASONALITY_INDEX_BY_TYPE_SQL,
    "monthly_kpi_dashboard": analytics.MONTHLY_KPI_DASHBOARD_SQL,
    "sales_rollup_year_type": analytics.SALES_ROLLUP_YEAR_TYPE_SQL,
    "cumulative_sales_by_supplier": analytics.CUMULATIVE_SALES_BY_SUPPLIER_SQL,
    "supplier_yearly_growth": analytics.SUPPLIER_YEARLY_GROWTH_SQL,
    "supplier_rank_movement": analytics.SUPPLIER_RANK_MOVEMENT_SQL,
    "new_and_discontinued_items": analytics.NEW_AND_DISCONTINUED_ITEMS_SQL,
    "profile_raw_sales": profiling.PROFILE_RAW_SALES_SQL,
    "row_count": profiling.ROW_COUNT_SQL,
    "null_counts": profiling.NULL_COUNTS_SQL,
    "cached_sales": cleaning.CLEAN_ROW_COUNT_SQL,
    "csv_export": reports.YEARLY_SALES_SQL,
    "history_current_view": quality.HISTORY_CURRENT_VIEW_SQL,
    "item_code_conflicts": quality.ITEM_CODE_CONFLICTS_SQL,
    "supplier_name_variants": quality.SUPPLIER_NAME_VARIANTS_SQL,
    "exact_duplicate_rows": quality.EXACT_DUPLICATE_ROWS_SQL,
    "restated_keys": quality.RESTATED_KEYS_SQL,
    "measure_anomaly_counts": quality.MEASURE_ANOMALY_COUNTS_SQL,
    "late_arrivals_by_month": quality.LATE_ARRIVALS_BY_MONTH_SQL,
    "stream_monthly_totals": streams.STREAM_MONTHLY_TOTALS_SQL,
    "stream_supplier_running_totals": streams.STREAM_SUPPLIER_RUNNING_TOTALS_SQL,
    "stream_daily_load_volume": streams.STREAM_DAILY_LOAD_VOLUME_SQL,
}
