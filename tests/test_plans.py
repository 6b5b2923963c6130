"""Physical plans: filters reach the scan, reads are narrow, rates are broadcast, no Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from unifeed.plans.reports import BuildOptions, build_report
from unifeed.sources.warehouse import Warehouse
from unifeed.specs import CAMPAIGN, JSON, SHOPPING


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def wh(spark, sf001):
    return Warehouse(spark, sf001)


def test_family_and_cutoff_reach_the_scan(wh):
    plan = _plan(build_report(wh, CAMPAIGN, BuildOptions(), cutoff=1748736000000))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    feed_scans = [p for p in pushed if "source_table" in p]
    assert len(feed_scans) == 2
    for p in feed_scans:
        assert "In(source_table, [" in p
        assert "GreaterThanOrEqual(_feed_batch_runtime,1748736000000)" in p


def test_read_schemas_are_narrow(wh):
    plan = _plan(build_report(wh, CAMPAIGN, BuildOptions()))
    reads = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert all("labels" not in r for r in reads)  # a nested field no report column needs
    # The newest-load branch decodes only the key fields and the runtime.
    assert ("ReadSchema: struct<source_table:string,campaign:array<struct<name:string,id:bigint>>,"
            "segments:array<struct<date:date>>,_feed_batch_runtime:bigint>") in reads


def test_rates_are_broadcast_and_no_python_runs(wh):
    for spec, enc in ((CAMPAIGN, "native"), (SHOPPING, JSON)):
        plan = _plan(build_report(wh, spec, BuildOptions(encoding=enc)))
        assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_hot_group_of_tied_copies_is_split_across_tasks(spark):
    """A third of all rows are copies of one report row in one batch: every copy is kept, and
    adaptive execution splits their join partition instead of sending it to one task."""
    from fixtures import campaign_feed, campaign_row, day
    from unifeed.plans.reports import newest_rows
    from unifeed.specs import NATIVE
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.shuffle.partitions": "16",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = [campaign_row(1, "Hot", "2024-01-01", "USD", [i % 7], day(1), i) if i % 3 == 0
                else campaign_row(10 + i, f"c{i}", "2024-01-02", "USD", [1], day(2), i)
                for i in range(30000)]
        out = newest_rows(campaign_feed(spark, rows).repartition(8), CAMPAIGN, NATIVE)
        assert len(out.collect()) == 30000
        final = out._jdf.queryExecution().executedPlan().toString()
        assert "AQEShuffleRead coalesced and skewed" in final or "AQEShuffleRead skewed" in final
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
