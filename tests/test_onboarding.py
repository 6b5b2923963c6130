"""Tables that a target meets late, the changes a refresh makes, and rates of earlier days."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest

from fixtures import TABLE, campaign_feed, campaign_row, catalog, day, rates
from unifeed.operators.currency import last_known_rates
from unifeed.plans.reports import BuildOptions, full_load, incremental_load
from unifeed.sources.sinks import MergeStopped, known_tables, read_changes, read_target
from unifeed.sources.warehouse import Warehouse
from unifeed.specs import CAMPAIGN, NATIVE

NEW = "Birch_CA_SearchAdsBQ_campaign"
OPTIONS = BuildOptions(rates=False)


def _catalog(spark, folder):
    """The new table is created two months after the first."""
    late = catalog(spark, [NEW]).selectExpr("* except(created)", "TIMESTAMP'2024-03-01' AS created")
    catalog(spark, [TABLE]).unionByName(late).write.parquet(f"{folder}/feed_catalog.parquet")


def test_new_tables_bring_their_history(spark, tmp_path):
    data, target = str(tmp_path), f"{tmp_path}/target"
    known = [campaign_row(1, "Alpha", "2024-01-01", "USD", [n], day(d), n) for n, d in ((10, 50), (11, 90))]
    known.append(campaign_row(2, "Beta", "2024-01-02", "USD", [5], day(50), 3))
    new = [campaign_row(i, "Old", f"2024-01-0{i}", "CAD", [7], runtime, 4, NEW)
           for i, runtime in ((3, day(1)), (4, None), (5, day(90)))]
    campaign_feed(spark, known + new).write.parquet(f"{data}/campaign_feed.parquet")
    _catalog(spark, data)
    early = Warehouse(spark, data, listed_before=dt.datetime(2024, 2, 1))
    full_load(early, CAMPAIGN, target, OPTIONS, before=day(60))
    assert known_tables(spark, target) == {TABLE}
    with pytest.raises(MergeStopped):
        incremental_load(Warehouse(spark, data), CAMPAIGN, target, OPTIONS, groups=3, stop_after=1,
                         track_changes=True)
    assert known_tables(spark, target) == {TABLE}  # not before the run is done
    incremental_load(Warehouse(spark, data), CAMPAIGN, target, OPTIONS)
    assert known_tables(spark, target) == {TABLE, NEW}
    changes = {tuple(r)[1:6] for r in read_changes(spark, target, CAMPAIGN, NATIVE).collect()}
    assert changes == {(1, "Alpha", "updated", 10, 11), *{(i, "Old", "inserted", None, 7) for i in (3, 4, 5)}}

    incremental_load(Warehouse(spark, data), CAMPAIGN, target, OPTIONS, track_changes=True)
    assert read_changes(spark, target, CAMPAIGN, NATIVE).count() == 4  # the same loads change nothing
    rows = read_target(spark, target, CAMPAIGN, NATIVE).select("brand", "campaign_id", "clicks").collect()
    assert sorted(map(tuple, rows)) == [("Acme", 1, 11), ("Acme", 2, 5), ("Birch", 3, 7), ("Birch", 4, 7),
                                        ("Birch", 5, 7)]


def test_last_known_rate(spark):
    on = lambda n: dt.date(2024, 1, n)
    table = rates(spark, [(on(1), "USD", "CAD", 1.5), (on(3), "USD", "CAD", float("nan")), (on(3), "EUR", "CAD", 9.0),
                          (on(4), "USD", "CAD", -1.0), (on(5), "USD", "CAD", 1.3), (on(5), "USD", "CAD", 1.3)])
    got = {r["date"].day: (r["value"], r["rate_date"].day) for r in
           last_known_rates(table, 2).where("to_currency_code = 'CAD'").collect()}
    assert got == {1: (1.5, 1), 2: (1.5, 1), 3: (1.5, 1), 5: (1.3, 5), 6: (1.3, 5), 7: (1.3, 5)}


def test_refresh_keeps_rate_dates(spark, tmp_path):
    """A table built with last known rates stays one through incremental runs."""
    data, spec = str(tmp_path), replace(CAMPAIGN, last_rate_days=7)
    feed = [campaign_row(i, "Alpha", f"2024-01-{i:02}", "CAD", [1], day(i), i) for i in (1, 3, 9)]
    campaign_feed(spark, feed).write.parquet(f"{data}/campaign_feed.parquet")
    rates(spark).write.parquet(f"{data}/currency_rates.parquet")
    _catalog(spark, data)
    wh = Warehouse(spark, data)
    full_load(wh, spec, f"{data}/target", before=day(3))
    incremental_load(wh, spec, f"{data}/target")
    rows = read_target(spark, f"{data}/target", spec, NATIVE)
    got = {r["campaign_id"]: (r["exchange_currency_rate"], r["exchange_currency_code"], r["rate_date"])
           for r in rows.collect()}
    assert got == {i: (1.25, "USD", dt.date(2024, 1, 1)) for i in (1, 3)} | {9: (1.0, "CAD", None)}
