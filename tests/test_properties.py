"""Property tests: the dedup rules against a brute-force version on generated feeds."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fixtures import DAY0, campaign_feed, campaign_row
from unifeed.plans.reports import newest_rows
from unifeed.specs import CAMPAIGN, NATIVE

TABLES = ["Acme_US_SearchAdsBQ_campaign", "Zen_UK_SearchAdsBQ_campaign"]

raw_rows = st.lists(
    st.tuples(
        st.sampled_from(TABLES),
        st.sampled_from([1, 2, None]),                     # campaign id
        st.sampled_from(["x", "y", None]),                 # campaign name
        st.sampled_from(["2024-01-01", "2024-01-02"]),     # report date
        st.lists(st.integers(0, 3), min_size=0, max_size=2),  # clicks per metrics element
        st.sampled_from([DAY0, DAY0 + 1, DAY0 + 2, None]),  # batch runtime
    ),
    min_size=1, max_size=14)


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is None, "" if v is None else v) for v in r))


def _flat(rows):
    """Flatten as the outer rule says: an empty metrics array is one NULL element."""
    out = []
    for i, (table, cid, name, date, clicks, runtime) in enumerate(rows):
        for c in (clicks or [None]):
            out.append((table, cid, name, dt.date.fromisoformat(date), c, runtime, i + 1))
    return out


def _brute_keep_all(rows):
    flat = _flat(rows)
    keys = {}
    for r in flat:
        keys.setdefault((r[0], r[3], r[1], r[2]), []).append(r)
    kept = []
    for group in keys.values():
        runtimes = [r[5] for r in group if r[5] is not None]
        top = max(runtimes) if runtimes else None
        kept += [r for r in group if r[5] == top]
    return _sorted((r[0], 0 if r[1] is None else r[1], r[2], r[3], r[4]) for r in kept)


def _feed(spark, rows):
    return campaign_feed(spark, [campaign_row(cid, name, date, "USD", clicks, runtime, i + 1, table)
                                 for i, (table, cid, name, date, clicks, runtime)
                                 in enumerate(rows)])


def _got(df):
    return _sorted((r["source_table"], r["campaign_id"], r["campaign_name"], r["date"], r["clicks"])
                   for r in df.collect())


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=raw_rows)
def test_newest_batch_matches_brute_force(spark, rows):
    got = _got(newest_rows(_feed(spark, rows), CAMPAIGN, NATIVE))
    assert got == _brute_keep_all(rows)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=raw_rows)
def test_keep_one_is_a_subset_with_one_row_per_key(spark, rows):
    feed = _feed(spark, rows)
    one = _got(newest_rows(feed, CAMPAIGN, NATIVE, ties="one"))
    every = _brute_keep_all(rows)
    keys = [(r[0], r[3], r[1], r[2]) for r in one]
    assert len(keys) == len(set(keys))
    assert all(r in every for r in one)
    assert {(r[0], r[3], r[1], r[2]) for r in every} == set(keys)


merge_rows = st.lists(
    st.tuples(
        st.sampled_from(TABLES),
        st.sampled_from([1, 2, None]),
        st.sampled_from(["x", None]),
        st.sampled_from(["2024-01-01", "2024-01-02"]),
        st.lists(st.integers(0, 3), min_size=1, max_size=1),
        st.sampled_from([DAY0 + 10, DAY0 + 20, DAY0 + 30]),   # all within the look-back
    ),
    min_size=1, max_size=10)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=merge_rows, snapshot=st.sampled_from([DAY0 + 15, DAY0 + 25]))
def test_incremental_over_the_look_back_equals_full_build(spark, rows, snapshot):
    import os
    import tempfile

    from fixtures import catalog, rates
    from unifeed.plans.reports import BuildOptions, full_load, incremental_load, read_target
    from unifeed.sources.warehouse import Warehouse

    folder = tempfile.mkdtemp(prefix="unifeed-prop-")
    _feed(spark, rows).write.parquet(os.path.join(folder, "campaign_feed.parquet"))
    catalog(spark, TABLES).write.parquet(os.path.join(folder, "feed_catalog.parquet"))
    rates(spark).write.parquet(os.path.join(folder, "currency_rates.parquet"))
    wh = Warehouse(spark, folder)
    stepped, whole = (os.path.join(tempfile.mkdtemp(prefix="unifeed-t-"), n) for n in "ab")
    full_load(wh, CAMPAIGN, stepped, BuildOptions(), before=snapshot)
    incremental_load(wh, CAMPAIGN, stepped, BuildOptions())
    full_load(wh, CAMPAIGN, whole, BuildOptions())

    def canon(path):
        df = read_target(spark, path, CAMPAIGN, NATIVE).drop("_last_updated")
        return sorted(repr(tuple(r)) for r in df.collect())

    assert canon(stepped) == canon(whole)
