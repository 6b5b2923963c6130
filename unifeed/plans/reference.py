"""Which reference statement states the result of which job (see :mod:`reference_sql`)."""

from __future__ import annotations

from unifeed.plans import reference_sql as R

# Jobs whose whole result a reference statement states, by job name.
STATEMENTS = {
    "flatten_campaign_feed": R.FLATTEN_CAMPAIGN_FEED_SQL,
    "flatten_shopping_feed": R.FLATTEN_SHOPPING_FEED_SQL,
    "flatten_campaign_json": R.FLATTEN_CAMPAIGN_JSON_SQL,
    "campaign_daily_totals": R.CAMPAIGN_DAILY_TOTALS_SQL,
    "store_monthly_spend": R.STORE_MONTHLY_SPEND_SQL,
    "top_campaigns_by_cost": R.TOP_CAMPAIGNS_BY_COST_SQL,
    "top_products_by_clicks": R.TOP_PRODUCTS_BY_CLICKS_SQL,
    "channel_mix": R.CHANNEL_MIX_SQL,
    "campaign_running_totals": R.CAMPAIGN_RUNNING_TOTALS_SQL,
    "campaign_week_over_week": R.CAMPAIGN_WEEK_OVER_WEEK_SQL,
    "ad_group_daily_totals": R.AD_GROUP_DAILY_TOTALS_SQL,
    "campaign_shopping_reconciliation": R.CAMPAIGN_SHOPPING_RECONCILIATION_SQL,
    "store_countries": R.STORE_COUNTRIES_SQL,
    "shopping_merge_key_conflicts": R.SHOPPING_MERGE_KEY_CONFLICTS_SQL,
    "campaign_merge_key_conflicts": R.CAMPAIGN_MERGE_KEY_CONFLICTS_SQL,
    "metrics_gaps": R.METRICS_GAPS_SQL,
    "campaign_rename_history": R.CAMPAIGN_RENAME_HISTORY_SQL,
    "product_title_variants": R.PRODUCT_TITLE_VARIANTS_SQL,
    "campaign_labels": R.CAMPAIGN_LABELS_SQL,
    "rate_ambiguity_check": R.RATE_AMBIGUITY_CHECK_SQL,
    "missing_rate_days": R.MISSING_RATE_DAYS_SQL,
    "rows_since_cutoff": R.ROWS_SINCE_CUTOFF_SQL,
    "feed_load_batches": R.FEED_LOAD_BATCHES_SQL,
    "batch_retention_dates": R.BATCH_RETENTION_DATES_SQL,
    "local_batch_times": R.LOCAL_BATCH_TIMES_SQL,
    "feed_freshness": R.FEED_FRESHNESS_SQL,
    "duplicate_load_rows": R.DUPLICATE_LOAD_ROWS_SQL,
    "store_currency_consistency": R.STORE_CURRENCY_CONSISTENCY_SQL,
    "late_arrival_share": R.LATE_ARRIVAL_SHARE_SQL,
    "restatement_drift": R.RESTATEMENT_DRIFT_SQL,
    "catalog_feed_gaps": R.CATALOG_FEED_GAPS_SQL,
    "discover_feed_tables": R.DISCOVER_FEED_TABLES_SQL,
    "target_high_water_mark": R.TARGET_HIGH_WATER_MARK_SQL,
    "refresh_reports": R.REFRESH_REPORTS_SQL,
    "approx_heavy_hitter_products": R.APPROX_HEAVY_HITTER_PRODUCTS_SQL,
    "validate_raw_feeds": R.VALIDATE_RAW_FEEDS_SQL,
    "quarantine_malformed_json": R.QUARANTINE_MALFORMED_JSON_SQL,
    "campaign_labels_json": R.CAMPAIGN_LABELS_JSON_SQL,
    "label_performance": R.LABEL_PERFORMANCE_SQL,
    "spend_in_one_currency": R.SPEND_IN_ONE_CURRENCY_SQL,
    "refresh_change_log": R.REFRESH_CHANGE_LOG_SQL,
}

# Report jobs whose result a statement states except for the run's ``_last_updated`` stamp.
REPORT_STATEMENTS = {
    "campaign_report_full": R.CAMPAIGN_REPORT_FULL_SQL,
    "campaign_report_no_rates": R.CAMPAIGN_REPORT_NO_RATES_SQL,
    "shopping_report_full": R.SHOPPING_REPORT_FULL_SQL,
    "shopping_report_no_rates": R.SHOPPING_REPORT_NO_RATES_SQL,
    "campaign_report_json_full": R.CAMPAIGN_REPORT_JSON_FULL_SQL,
    "shopping_report_json_full": R.SHOPPING_REPORT_JSON_FULL_SQL,
    "campaign_report_keep_one": R.CAMPAIGN_REPORT_KEEP_ONE_SQL,
    "campaign_report_default_tags": R.CAMPAIGN_REPORT_DEFAULT_TAGS_SQL,
    "shopping_report_keep_one": R.SHOPPING_REPORT_KEEP_ONE_SQL,
    "campaign_report_incremental": R.CAMPAIGN_REPORT_INCREMENTAL_SQL,
    "shopping_report_incremental": R.SHOPPING_REPORT_INCREMENTAL_SQL,
    "campaign_report_json_incremental": R.CAMPAIGN_REPORT_JSON_INCREMENTAL_SQL,
    "shopping_report_json_incremental": R.SHOPPING_REPORT_JSON_INCREMENTAL_SQL,
    "shopping_merge_null_keys_unmatched": R.SHOPPING_MERGE_NULL_KEYS_UNMATCHED_SQL,
    "refresh_rerun_after_stop": R.REFRESH_RERUN_AFTER_STOP_SQL,
    "full_refresh_rebuild": R.FULL_REFRESH_REBUILD_SQL,
    "backfill_by_month": R.BACKFILL_BY_MONTH_SQL,
    "campaign_report_last_known_rate": R.CAMPAIGN_REPORT_LAST_KNOWN_RATE_SQL,
    "onboard_new_raw_tables": R.ONBOARD_NEW_RAW_TABLES_SQL,
}

# Jobs whose floating-point results a statement states up to rounding (rolling deviations,
# means of ratios); compared to nine significant digits.
APPROXIMATE_STATEMENTS = {
    "spend_anomaly_flags": R.SPEND_ANOMALY_FLAGS_SQL,
    "conversion_settlement_curve": R.CONVERSION_SETTLEMENT_CURVE_SQL,
}
