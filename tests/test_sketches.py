"""Sketch jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import bisect
from collections import defaultdict

from duckcheck import duck
from unifeed.plans import analytics, audits
from unifeed.plans import reference_sql as R


def _rank_ok(values: list, v: float, q: float, slack: float) -> bool:
    """Some rank of ``v`` in the sorted exact values lies within ``slack`` of ``q * n``."""
    n = len(values)
    lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
    if lo == hi:
        return False
    target = q * n
    return lo - slack <= target <= hi + slack


def test_distinct_products_within_five_percent(spark, sf01):
    exact = {(r[0], r[1], r[2]): r[3] for r in duck(sf01).sql(R.EXACT_DISTINCT_PRODUCTS_SQL).fetchall()}
    got = analytics.approx_distinct_products(spark, sf01).collect()
    assert {(r["brand"], r["store"], r["month"]) for r in got} == set(exact)
    for r in got:
        true = exact[(r["brand"], r["store"], r["month"])]
        assert abs(r["products_estimate"] - true) <= 0.05 * true


def test_cost_quantiles_within_one_percent_of_rank(spark, sf01):
    groups = defaultdict(list)
    for channel, value in duck(sf01).sql(R.DAILY_CAMPAIGN_COST_SQL).fetchall():
        groups[channel].append(value)
    got = analytics.approx_cost_quantiles(spark, sf01).collect()
    assert {r["campaign_advertising_channel_type"] for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r["campaign_advertising_channel_type"]])
        assert r["n"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, r[col], q, 0.01 * len(values)), (col, r)


def test_load_lag_quantiles_within_one_percent_of_rank(spark, sf01):
    groups = defaultdict(list)
    for feed, table, value in duck(sf01).sql(R.LOAD_LAG_HOURS_SQL).fetchall():
        groups[(feed, table)].append(value)
    got = audits.load_lag_quantiles(spark, sf01).collect()
    assert {(r["feed"], r["source_table"]) for r in got} == set(groups)
    for r in got:
        values = sorted(groups[(r["feed"], r["source_table"])])
        assert r["n"] == len(values)
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            assert _rank_ok(values, r[col], q, 0.01 * len(values)), (col, r)
