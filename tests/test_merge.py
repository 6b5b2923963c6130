"""Incremental refresh: cutoff, key upsert, NULL keys, reruns and restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fixtures import catalog, campaign_feed, campaign_row, day, rates
from unifeed.plans.reports import BuildOptions, full_load, incremental_load, read_target
from unifeed.sources.sinks import MergeStopped, high_water_mark
from unifeed.sources.warehouse import Warehouse
from unifeed.specs import CAMPAIGN, LOOKBACK_MS, NATIVE

FIRST = [
    (1, "A", "2024-01-01", "USD", [10], day(40)),
    (2, "B", "2024-01-01", "USD", [20], day(5)),
    (3, None, "2024-01-02", "USD", [30], day(40)),
    (7, "G", "2024-01-03", "USD", [70], day(5)),
]
LATER = [
    (1, "A", "2024-01-01", "USD", [11], day(41)),
    (4, "D", "2024-01-02", "USD", [40], day(10)),
    (5, "E", "2024-01-02", "USD", [50], day(10) - 1),
    (6, "F", "2024-01-02", "USD", [60], None),
]


def _warehouse(spark, rows):
    folder = tempfile.mkdtemp(prefix="unifeed-wh-")
    feed = campaign_feed(spark, [campaign_row(*r[:5], r[5], i + 1) for i, r in enumerate(rows)])
    feed.write.parquet(os.path.join(folder, "campaign_feed.parquet"))
    catalog(spark, ["Acme_US_SearchAdsBQ_campaign"]).write.parquet(
        os.path.join(folder, "feed_catalog.parquet"))
    rates(spark).write.parquet(os.path.join(folder, "currency_rates.parquet"))
    return Warehouse(spark, folder)


def _pairs(df):
    return sorted((r["campaign_id"], r["clicks"]) for r in df.collect())


def _target():
    return os.path.join(tempfile.mkdtemp(prefix="unifeed-target-"), "SearchAdsCampaign")


def test_incremental_upsert_laws(spark):
    path = _target()
    full_load(_warehouse(spark, FIRST), CAMPAIGN, path, BuildOptions())
    newest, cutoff = high_water_mark(read_target(spark, path, CAMPAIGN, NATIVE), LOOKBACK_MS)
    assert cutoff == day(10) == 1704931200000
    untouched = sorted(os.listdir(os.path.join(path, "date=2024-01-03")))
    wh = _warehouse(spark, FIRST + LATER)
    result = incremental_load(wh, CAMPAIGN, path, BuildOptions())
    assert result.cutoff == day(10)
    assert _pairs(read_target(spark, path, CAMPAIGN, NATIVE)) == [
        (1, 11), (2, 20), (3, 30), (4, 40), (7, 70)]
    assert sorted(os.listdir(os.path.join(path, "date=2024-01-03"))) == untouched
    # A rerun with no new data reads from day 11 and changes nothing.
    again = incremental_load(wh, CAMPAIGN, path, BuildOptions())
    assert again.cutoff == day(11)
    assert _pairs(read_target(spark, path, CAMPAIGN, NATIVE)) == [
        (1, 11), (2, 20), (3, 30), (4, 40), (7, 70)]


def test_plain_equality_reinserts_null_keys(spark):
    path = _target()
    full_load(_warehouse(spark, FIRST), CAMPAIGN, path, BuildOptions())
    wh = _warehouse(spark, FIRST + LATER)
    incremental_load(wh, CAMPAIGN, path, BuildOptions(), null_safe=False)
    assert read_target(spark, path, CAMPAIGN, NATIVE).count() == 6
    incremental_load(wh, CAMPAIGN, path, BuildOptions(), null_safe=False)
    assert read_target(spark, path, CAMPAIGN, NATIVE).where(F.col("campaign_id") == 3).count() == 3


def test_stopped_merge_finishes_on_rerun_with_its_cutoff(spark):
    path = _target()
    full_load(_warehouse(spark, FIRST), CAMPAIGN, path, BuildOptions())
    wh = _warehouse(spark, FIRST + LATER)
    with pytest.raises(MergeStopped):
        incremental_load(wh, CAMPAIGN, path, BuildOptions(), groups=2, stop_after=1)
    rerun = incremental_load(wh, CAMPAIGN, path, BuildOptions(), groups=2)
    assert rerun.cutoff == day(10)
    assert _pairs(read_target(spark, path, CAMPAIGN, NATIVE)) == [
        (1, 11), (2, 20), (3, 30), (4, 40), (7, 70)]


def test_refresh_reports_builds_then_refreshes_enabled_reports(spark):
    from unifeed.plans.reports import refresh_reports
    from unifeed.sources.sinks import target_exists
    wh = _warehouse(spark, FIRST + LATER)
    root = tempfile.mkdtemp(prefix="unifeed-reports-")
    first = refresh_reports(wh, root, enabled=("campaign",))
    second = refresh_reports(wh, root, enabled=("campaign",))
    assert [(r["report"], r["mode"], r["cutoff"]) for r in first] == [("campaign", "full", None)]
    assert [(r["report"], r["mode"], r["cutoff"]) for r in second] == [
        ("campaign", "incremental", day(41) - LOOKBACK_MS)]
    # A full build keeps ids 5 and 6, which only an incremental cutoff would skip.
    assert first[0]["target_rows"] == second[0]["target_rows"] == 7
    assert not target_exists(spark, os.path.join(root, "SearchAdsShoppingPerformanceView"))


def test_duplicate_merge_keys_can_stop_the_upsert(spark):
    from unifeed.sources.sinks import DuplicateKeyError
    path = _target()
    full_load(_warehouse(spark, FIRST), CAMPAIGN, path, BuildOptions())
    before = _pairs(read_target(spark, path, CAMPAIGN, NATIVE))
    tied = LATER + [(1, "A", "2024-01-01", "USD", [12], day(41))]
    with pytest.raises(DuplicateKeyError):
        incremental_load(_warehouse(spark, FIRST + tied), CAMPAIGN, path, BuildOptions(),
                         on_duplicate="error")
    assert _pairs(read_target(spark, path, CAMPAIGN, NATIVE)) == before


def test_ambiguous_rates_can_fail_the_load(spark):
    import datetime as dt
    from unifeed.operators.currency import AmbiguousRatesError, load_rates
    ok = rates(spark)
    assert load_rates(ok, check_unique=True).count() == 3
    with pytest.raises(AmbiguousRatesError):
        load_rates(rates(spark, [(dt.date(2024, 1, 1), "GBP", "CAD", 1.75)]), check_unique=True)


def test_command_line_full_then_incremental(spark, capsys):
    from unifeed.__main__ import main
    wh = _warehouse(spark, FIRST + LATER)
    target = _target()
    full = main(["full", "--data", wh.data_dir, "--target", target, "--report", "campaign"], spark)
    inc = main(["incremental", "--data", wh.data_dir, "--target", target, "--report", "campaign"],
               spark)
    assert full[0]["target_rows"] == 7
    assert inc[0]["cutoff"] == day(41) - LOOKBACK_MS
    assert '"mode": "incremental"' in capsys.readouterr().out
