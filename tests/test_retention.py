"""Pruned feeds hold exactly the loads that report builds still need."""

from __future__ import annotations

from fixtures import DEDUP_ROWS, TABLE, campaign_feed, campaign_row, catalog, day
from unifeed.plans.reports import BuildOptions, build_report
from unifeed.plans.retention import prune_feed, prune_superseded_loads, withdrawn_rows
from unifeed.sources.catalog import RAW_NAMESPACES
from unifeed.sources.warehouse import Warehouse
from unifeed.specs import CAMPAIGN, NATIVE, SHOPPING

OUTSIDE = "Acme_US_SocialAds_campaign"


def rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_only_superseded_rows_go(spark, tmp_path):
    feed = [campaign_row(*r[:5], r[5], i) for i, r in enumerate(DEDUP_ROWS)]
    feed += [feed[1], feed[1]]                                                    # repeats of a row that counts
    feed += [campaign_row(1, "Alpha", "2024-01-01", "USD", [n], day(n), 90 + n, OUTSIDE) for n in (1, 2)]
    feed += [campaign_row(6, "NoRun", "2024-01-02", None, [4], day(1), 95)]       # supersedes a NULL runtime
    two = list(campaign_row(1, "Alpha", "2024-01-01", "USD", [3], day(1), 96))    # old for Alpha, new for Zeta
    two[2] = two[2] + [{**two[2][0], "name": "Zeta"}]
    feed.append(tuple(two))
    data = str(tmp_path)
    campaign_feed(spark, feed).write.parquet(f"{data}/campaign_feed.parquet")
    catalog(spark, [TABLE]).write.parquet(f"{data}/feed_catalog.parquet")
    got = prune_feed(Warehouse(spark, data), CAMPAIGN, f"{data}/pruned", RAW_NAMESPACES[NATIVE])
    gone = {0, 9}  # Alpha's first load, and the row without a runtime
    assert rows(got) == rows(campaign_feed(spark, [r for r in feed if r[-1] not in gone]))


def test_pruned_feed_gives_the_same_table(spark, sf001, tmp_path):
    pruned = prune_superseded_loads(spark, sf001)
    data, wh = str(tmp_path), Warehouse(spark, sf001)
    pruned.write.parquet(f"{data}/shopping_feed.parquet")
    wh.catalog().write.parquet(f"{data}/feed_catalog.parquet")
    assert 0 < pruned.count() < wh.table("shopping_feed").count()
    assert pruned.schema == wh.table("shopping_feed").schema
    build = lambda w: rows(build_report(w, SHOPPING, BuildOptions(rates=False)).drop("_last_updated"))
    assert build(Warehouse(spark, data)) == build(wh)
    assert rows(prune_superseded_loads(spark, data)) == rows(pruned)


def test_withdrawn_late_and_never_reloaded_rows(spark):
    schema = "source_table string, date string, campaign_id int, campaign_name string"
    table = [("a", "d1", 1, "x"), ("a", "d1", 2, None), ("a", "d1", 3, None), ("a", "d2", 1, "x"), ("b", "d1", 1, "x")]
    load = spark.createDataFrame([table[0], table[1]], schema)
    key = ("date", "campaign_id", "campaign_name")
    find = lambda newer: [tuple(r) for r in withdrawn_rows(spark.createDataFrame(table, schema), newer, key).collect()]
    assert find(load) == [table[2]]  # the day d2 and the table b were not loaded again
    assert find(load.limit(0)) == []
