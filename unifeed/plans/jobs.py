"""Report jobs over a data folder: build, refresh and replay the unified report tables.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the raw feeds, the table catalog
and the rates as Parquet tables, writes its targets under the session's shared checkpoint
folder, and returns the stored result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from unifeed.plans.reports import (BuildOptions, full_load, incremental_load, read_target,
                                   refresh)
from unifeed.plans.reports import backfill_by_month as backfill_months
from unifeed.plans.reports import refresh_reports as refresh_reports_into
from unifeed.sources.sinks import MergeStopped, read_changes
from unifeed.session import new_work_dir
from unifeed.sources.warehouse import Warehouse
from unifeed.specs import CAMPAIGN, JSON, NATIVE, SHOPPING, ReportSpec

# Load time (2025-07-01 00:00 UTC) at which the example incremental jobs take their first
# snapshot of the feeds before refreshing with everything loaded since.
FIRST_SNAPSHOT_MS = 1_751_328_000_000
# Tables created from this day on are unknown to the first snapshot of the onboarding job.
FIRST_CATALOG = dt.datetime(2024, 11, 5, tzinfo=dt.timezone.utc)


def _full(spark: SparkSession, data_dir: str, spec: ReportSpec, **opts) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    path = new_work_dir(spark, spec.output_table)
    return full_load(wh, spec, path, BuildOptions(**opts))


def _incremental(spark: SparkSession, data_dir: str, spec: ReportSpec, encoding: str,
                 **kwargs) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    options = BuildOptions(encoding=encoding)
    path = new_work_dir(spark, spec.output_table)
    full_load(wh, spec, path, options, before=FIRST_SNAPSHOT_MS)
    incremental_load(wh, spec, path, options, **kwargs)
    return read_target(spark, path, spec, encoding)


def campaign_report_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build of the unified campaign table from the native feed."""
    return _full(spark, data_dir, CAMPAIGN)


def shopping_report_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build of the unified shopping (product) table from the native feed."""
    return _full(spark, data_dir, SHOPPING)


def campaign_report_json_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build of the unified campaign table from the JSON-text feed."""
    return _full(spark, data_dir, CAMPAIGN, encoding=JSON)


def shopping_report_json_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build of the unified shopping table from the JSON-text feed."""
    return _full(spark, data_dir, SHOPPING, encoding=JSON)


def campaign_report_no_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign table with currency conversion off: rate 1.0, code NULL, no rate lookup."""
    return _full(spark, data_dir, CAMPAIGN, rates=False)


def shopping_report_no_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shopping table with currency conversion off."""
    return _full(spark, data_dir, SHOPPING, rates=False)


def campaign_report_default_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign table with a constant brand ('Larkspur Group') and the store from the name."""
    return _full(spark, data_dir, CAMPAIGN, brand_position=None, default_brand="Larkspur Group")


def campaign_report_keep_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign table keeping exactly one row per table and raw key (total-order tie break)."""
    return _full(spark, data_dir, CAMPAIGN, ties="one")


def campaign_report_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot load, then one incremental refresh of the campaign table over the whole feed."""
    return _incremental(spark, data_dir, CAMPAIGN, NATIVE)


def shopping_report_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot load, then one incremental refresh of the shopping table."""
    return _incremental(spark, data_dir, SHOPPING, NATIVE)


def campaign_report_json_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot load, then one incremental refresh of the JSON-fed campaign table."""
    return _incremental(spark, data_dir, CAMPAIGN, JSON)


def shopping_report_json_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot load, then one incremental refresh of the JSON-fed shopping table."""
    return _incremental(spark, data_dir, SHOPPING, JSON)


def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two refresh calls over unchanged feeds: the first builds both targets, the second runs
    incrementally. One summary row per call and report."""
    wh = Warehouse(spark, data_dir)
    root = new_work_dir(spark, "reports")
    rows = []
    for call in (1, 2):
        for r in refresh_reports_into(wh, root):
            rows.append((call, r["report"], r["mode"], r["cutoff"], r["target_rows"]))
    return spark.createDataFrame(
        rows, "call int, report string, mode string, cutoff bigint, target_rows bigint")


def refresh_rerun_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """An incremental campaign run stopped after part of its partition swap, then rerun."""
    wh = Warehouse(spark, data_dir)
    path = new_work_dir(spark, CAMPAIGN.output_table)
    full_load(wh, CAMPAIGN, path, BuildOptions(), before=FIRST_SNAPSHOT_MS)
    try:
        incremental_load(wh, CAMPAIGN, path, BuildOptions(), groups=2, stop_after=1)
    except MergeStopped:
        pass
    incremental_load(wh, CAMPAIGN, path, BuildOptions(), groups=2)
    return read_target(spark, path, CAMPAIGN, NATIVE)


def full_refresh_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """A forced full rebuild of an existing campaign target over the whole feed."""
    wh = Warehouse(spark, data_dir)
    path = new_work_dir(spark, CAMPAIGN.output_table)
    full_load(wh, CAMPAIGN, path, BuildOptions(), before=FIRST_SNAPSHOT_MS)
    refresh(wh, CAMPAIGN, path, BuildOptions(), full_refresh=True)
    return read_target(spark, path, CAMPAIGN, NATIVE)


def backfill_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaign target rebuilt by a history replay: loads before February 2025, then one
    incremental run per month."""
    wh = Warehouse(spark, data_dir)
    path = new_work_dir(spark, CAMPAIGN.output_table)
    backfill_months(wh, CAMPAIGN, path, dt.datetime(2025, 2, 1))
    return read_target(spark, path, CAMPAIGN, NATIVE)


def shopping_merge_null_keys_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shopping refreshes matching merge keys by plain equality: NULL keys never match."""
    wh = Warehouse(spark, data_dir)
    path = new_work_dir(spark, SHOPPING.output_table)
    full_load(wh, SHOPPING, path, BuildOptions(), before=FIRST_SNAPSHOT_MS)
    incremental_load(wh, SHOPPING, path, BuildOptions(), null_safe=False)
    incremental_load(wh, SHOPPING, path, BuildOptions(), null_safe=False)
    return read_target(spark, path, SHOPPING, NATIVE)


def shopping_report_keep_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shopping table keeping exactly one row per table and raw product key (total order)."""
    return _full(spark, data_dir, SHOPPING, ties="one")


def onboard_new_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot load from the tables listed at first, then one refresh that meets new stores' tables.

    The refresh reads recent loads of the known tables and the whole history of the new ones.
    """
    path = new_work_dir(spark, CAMPAIGN.output_table)
    full_load(Warehouse(spark, data_dir, listed_before=FIRST_CATALOG), CAMPAIGN, path,
              before=FIRST_SNAPSHOT_MS)
    incremental_load(Warehouse(spark, data_dir), CAMPAIGN, path)
    return read_target(spark, path, CAMPAIGN, NATIVE)


def refresh_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign keys that one incremental refresh inserted or changed, with sums before and after."""
    wh, options = Warehouse(spark, data_dir), BuildOptions(rates=False)
    path = new_work_dir(spark, CAMPAIGN.output_table)
    full_load(wh, CAMPAIGN, path, options, before=FIRST_SNAPSHOT_MS)
    incremental_load(wh, CAMPAIGN, path, options, track_changes=True)
    return read_changes(spark, path, CAMPAIGN, NATIVE).drop("run_id")


def campaign_report_last_known_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign table in which days without an exchange rate take that of up to a week before."""
    return _full(spark, data_dir, replace(CAMPAIGN, last_rate_days=7))
