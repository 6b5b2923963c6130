"""Analytics over stored report tables, against answers worked out by hand. All rows are invented."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fixtures import dedup_feed
from unifeed.plans import analytics
from unifeed.plans.reports import BuildOptions, finish_rows, newest_rows
from unifeed.sources.sinks import MERGE_DIR, merge_into, read_target, write_target
from unifeed.specs import CAMPAIGN, NATIVE

DAY = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """A campaign table on disk; its only brand and store are Acme and US."""
    path = str(tmp_path_factory.mktemp("stored") / "campaign")
    rows = finish_rows(newest_rows(dedup_feed(spark), CAMPAIGN, NATIVE), CAMPAIGN, None, BuildOptions())
    write_target(rows, path, CAMPAIGN)
    return path


def spend(spark, rows):
    """Campaign rows of one store from (campaign, channel, day number, clicks, cost)."""
    return spark.createDataFrame(
        [("Acme", "US", c, channel, DAY + dt.timedelta(n), clicks, cost)
         for c, channel, n, clicks, cost in rows],
        "brand string, store string, campaign_id long, campaign_advertising_channel_type string, "
        "date date, clicks long, cost_micros long").selectExpr(
            "*", "0L AS impressions", "0D AS conversions", "0D AS conversions_value")


def test_daily_totals_read_only_the_dates_asked_for(spark, stored, capsys):
    table = read_target(spark, stored, CAMPAIGN, NATIVE)
    got = {r.date.day: (r.campaigns, r.clicks) for r in analytics.daily_totals(table).collect()}
    assert got == {1: (3, 38), 2: (4, 10)}
    one_day = analytics.daily_totals(table.where("date = DATE'2024-01-02'"))
    one_day.explain("formatted")
    assert "PartitionFilters: [isnotnull(date" in capsys.readouterr().out
    assert [r.clicks for r in one_day.collect()] == [10]


def test_rankings_break_ties_by_id(spark, stored):
    table = read_target(spark, stored, CAMPAIGN, NATIVE)
    got = [tuple(r)[2:] for r in analytics.costliest_campaigns(table, 2).orderBy("rank").collect()]
    assert got == [(1, 1, "Alpha", 0, 12), (2, 2, "Beta", 0, 11)]


def test_week_over_week_needs_the_week_before(spark):
    rows = spend(spark, [(1, "S", 0, 4, 0), (1, "S", 6, 6, 0), (1, "S", 7, 15, 0), (1, "S", 21, 5, 0)])
    got = [(r.clicks, r.prev_clicks, r.change)
           for r in analytics.weekly_clicks(rows).orderBy("week_start").collect()]
    assert got == [(10, None, None), (15, 10, 0.5), (5, None, None)]


def test_running_costs_and_channel_shares(spark):
    rows = spend(spark, [(1, "S", 0, 0, 10), (1, "S", 0, 0, 20), (1, "S", 3, 0, None), (2, "D", 5, 0, 10)])
    got = [(r.campaign_id, r.day_cost_micros, r.running_cost_micros)
           for r in analytics.running_costs(rows).orderBy("campaign_id", "date").collect()]
    assert got == [(1, 30, 30), (1, 0, 30), (2, 10, 10)]
    assert {r.campaign_advertising_channel_type: r.cost_share
            for r in analytics.channel_shares(rows).collect()} == {"S": 0.75, "D": 0.25}


def test_reconciliation_keeps_days_that_one_side_lacks(spark):
    got = {r.campaign_id: (r.campaign_clicks, r.product_clicks, r.click_gap) for r in analytics.reconcile(
        spend(spark, [(1, "S", 0, 9, 0), (2, "S", 0, 5, 0), (0, "S", 0, 1, 0)]),
        spend(spark, [(1, "S", 0, 3, 0), (1, "S", 0, 4, 0), (3, "S", 0, 2, 0)])).collect()}
    assert got == {1: (9, 7, 2), 2: (5, None, None), 3: (None, 2, None)}


def test_unusual_spend_is_judged_by_the_days_before(spark):
    rows = spend(spark, [(1, "S", n, 0, 10 + 2 * (n % 2)) for n in range(14)] + [(1, "S", 14, 0, 20)])
    got = [(r.date, r.window_days, r.z, r.is_anomaly) for r in analytics.unusual_spend_days(rows).collect()]
    assert got == [(DAY + dt.timedelta(14), 14, 9.0, True)]


def test_finished_upsert_leaves_no_staging(spark, stored):
    rows = read_target(spark, stored, CAMPAIGN, NATIVE)
    before = sorted(map(str, rows.collect()))
    merge_into(spark, rows.where("campaign_id = 1"), stored, CAMPAIGN, NATIVE)
    assert os.listdir(f"{stored}/{MERGE_DIR}") == []
    spark.catalog.refreshByPath(stored)
    assert sorted(map(str, read_target(spark, stored, CAMPAIGN, NATIVE).collect())) == before
