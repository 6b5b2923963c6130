"""Streamed refresh equals the batch rule, whatever the arrival order, replays or restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from fixtures import DEDUP_ROWS, campaign_row, campaign_feed, catalog, day, rates
from unifeed.operators.dedup import keep_one
from unifeed.operators.flatten import flatten
from unifeed.plans.reports import BuildOptions, default_nulls, finish_rows, ranked_order
from unifeed.specs import CAMPAIGN, NATIVE
from unifeed.streaming.refresh import (StreamPaths, late_row_counts, late_rows_stream,
                                       read_stream_target, refresh_round)

RUN_TIME = dt.datetime(2024, 2, 1)
OTHER = "Acme_CA_SearchAdsBQ_campaign"


def _rows():
    rows = [campaign_row(*r[:5], r[5], i + 1) for i, r in enumerate(DEDUP_ROWS)]
    # The same key from a second table, newer: it wins the merge key across tables.
    rows.append(campaign_row(1, "Alpha", "2024-01-01", "USD", [99], day(3), 50, table=OTHER))
    # An exact repeat of a row, and a late row loaded 40 days after its date.
    rows.append(rows[2])
    rows.append(campaign_row(8, "Late", "2024-01-01", "USD", [1], day(40), 60))
    return rows


def _expected(spark, feed):
    rows = default_nulls(flatten(feed, CAMPAIGN, NATIVE), CAMPAIGN.null_defaults(NATIVE))
    chosen = keep_one(rows, CAMPAIGN.merge_key, ranked_order(CAMPAIGN))
    return finish_rows(chosen, CAMPAIGN, rates(spark), BuildOptions(run_time=RUN_TIME))


def _canon(df):
    return sorted(repr(tuple(r)) for r in df.drop("_last_updated").collect())


def _land(df, landing, name):
    df.repartition(2).write.parquet(os.path.join(landing, name))


def test_stream_rounds_equal_batch_rule(spark):
    feed = campaign_feed(spark, _rows())
    cat = catalog(spark, ["Acme_US_SearchAdsBQ_campaign", OTHER])
    root = tempfile.mkdtemp(prefix="unifeed-stream-")
    paths = StreamPaths(os.path.join(root, "landing"), os.path.join(root, "SearchAdsCampaign"))
    options = BuildOptions(run_time=RUN_TIME)
    first, second = feed.randomSplit([1.0, 1.0], seed=3)
    _land(second, paths.landing, "a")
    refresh_round(spark, paths, CAMPAIGN, NATIVE, cat, rates(spark), options)
    _land(first, paths.landing, "b")
    _land(second, paths.landing, "c")  # a replay of the first arrival under new file names
    refresh_round(spark, paths, CAMPAIGN, NATIVE, cat, rates(spark), options,
                  max_files_per_trigger=1, stop_after_batches=1)
    refresh_round(spark, paths, CAMPAIGN, NATIVE, cat, rates(spark), options)
    got = read_stream_target(spark, paths, CAMPAIGN, NATIVE)
    assert _canon(got) == _canon(_expected(spark, feed))
    # A round with nothing new changes nothing.
    refresh_round(spark, paths, CAMPAIGN, NATIVE, cat, rates(spark), options)
    assert _canon(read_stream_target(spark, paths, CAMPAIGN, NATIVE)) == _canon(got)


def test_table_listed_after_its_rows_landed_is_loaded(spark):
    feed = campaign_feed(spark, _rows())
    root = tempfile.mkdtemp(prefix="unifeed-listed-")
    paths = StreamPaths(os.path.join(root, "landing"), os.path.join(root, "SearchAdsCampaign"))
    options = BuildOptions(run_time=RUN_TIME)
    _land(feed, paths.landing, "a")
    one = catalog(spark, ["Acme_US_SearchAdsBQ_campaign"])
    both = catalog(spark, ["Acme_US_SearchAdsBQ_campaign", OTHER])
    refresh_round(spark, paths, CAMPAIGN, NATIVE, one, rates(spark), options)
    listed = feed.where(f"source_table != '{OTHER}'")
    assert _canon(read_stream_target(spark, paths, CAMPAIGN, NATIVE)) == _canon(_expected(spark, listed))
    refresh_round(spark, paths, CAMPAIGN, NATIVE, both, rates(spark), options)
    assert _canon(read_stream_target(spark, paths, CAMPAIGN, NATIVE)) == _canon(_expected(spark, feed))


def test_late_rows_go_to_side_table(spark):
    feed = campaign_feed(spark, _rows())
    root = tempfile.mkdtemp(prefix="unifeed-late-")
    landing = os.path.join(root, "landing")
    _land(feed, landing, "a")
    side = os.path.join(root, "late")
    late_rows_stream(spark, {"campaign_feed": (landing, CAMPAIGN)}, side,
                     os.path.join(root, "ckpt"))
    counts = [tuple(r) for r in late_row_counts(spark, side).collect()]
    assert counts == [("campaign_feed", "Acme_US_SearchAdsBQ_campaign", dt.date(2024, 1, 1), 1, 40)]


def test_batch_upserter_merges_batches_idempotently(spark):
    from unifeed.streaming.refresh import batch_upserter
    feed = campaign_feed(spark, _rows())
    cat = catalog(spark, ["Acme_US_SearchAdsBQ_campaign", OTHER])
    root = tempfile.mkdtemp(prefix="unifeed-batches-")
    paths = StreamPaths(os.path.join(root, "landing"), os.path.join(root, "SearchAdsCampaign"))
    upsert = batch_upserter(paths, CAMPAIGN, NATIVE, lambda: cat, rates(spark),
                            BuildOptions(run_time=RUN_TIME))
    first, second = feed.randomSplit([1.0, 1.0], seed=5)
    upsert(second, 0)
    upsert(first, 1)
    upsert(second, 1)  # a replayed micro-batch
    got = read_stream_target(spark, paths, CAMPAIGN, NATIVE)
    assert _canon(got) == _canon(_expected(spark, feed))


def test_merge_shuffles_rows_once_and_spreads_long_dates(spark):
    from unifeed.sources import sinks
    rows = spark.range(1000).selectExpr(
        "if(id < 700, DATE'2024-01-01', if(id < 990, date_add(DATE'2024-01-02', int(id % 29)), null)) AS date",
        "id % 500 AS key", "string(id) AS name")
    gathered = sinks.gather_dates(rows, sinks.rows_by_date(rows), ["date", "key"])
    chosen = keep_one(gathered, ["date", "key", sinks.TASK], ["name"]).sortWithinPartitions("date", "key")
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange shuffle") == 1 and plan.count("Exchange hash") == 0
    assert plan.count("Sort [") == 1
    want = keep_one(rows, ["date", "key"], ["name"])
    assert sorted(map(repr, chosen.drop(sinks.TASK).collect())) == sorted(map(repr, want.collect()))
    sizes = [r["count"] for r in gathered.groupBy(sinks.TASK).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) < 250
    tasks = {r["date"]: r["n"] for r in gathered.groupBy("date").agg(F.countDistinct(sinks.TASK).alias("n")).collect()}
    assert tasks.pop(dt.date(2024, 1, 1)) > 10
    assert set(tasks.values()) == {1} and None in tasks


def test_merge_writes_each_date_in_few_files(spark):
    feed = campaign_feed(spark, [campaign_row(i, "Alpha", f"2024-01-{i % 20 + 1:02}", "USD", [i], day(25), 1)
                                 for i in range(200)])
    root = tempfile.mkdtemp(prefix="unifeed-files-")
    paths = StreamPaths(os.path.join(root, "landing"), os.path.join(root, "SearchAdsCampaign"))
    for part in ("a", "b"):
        _land(feed, paths.landing, part)
        refresh_round(spark, paths, CAMPAIGN, NATIVE, catalog(spark, ["Acme_US_SearchAdsBQ_campaign"]),
                      rates(spark), BuildOptions(run_time=RUN_TIME))
    state = spark.read.parquet(paths.state)
    assert state.count() == 200
    assert len(state.inputFiles()) <= 40
