"""Operator tests on small hand-built feeds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import DEDUP_ROWS, dedup_feed, rates, to_json_feed
from unifeed.functions.columns import (datetime_add_millis, epoch_ms_to_timestamp,
                                       shift_hours_millis, store_country, tag_columns)
from unifeed.operators.flatten import flatten
from unifeed.plans.reports import BuildOptions, finish_rows, newest_rows
from unifeed.specs import CAMPAIGN, JSON, NATIVE

RUN_TIME = dt.datetime(2024, 2, 1)


def _build(spark, encoding, rate_rows=None, ties="keep"):
    raw = dedup_feed(spark)
    if encoding == JSON:
        raw = to_json_feed(raw)
    rows = newest_rows(raw, CAMPAIGN, encoding, ties)
    opts = BuildOptions(encoding=encoding, run_time=RUN_TIME)
    return finish_rows(rows, CAMPAIGN, rate_rows, opts)


def _triples(df):
    return sorted(((r["campaign_name"], r["clicks"], r["exchange_currency_rate"],
                    r["exchange_currency_code"]) for r in df.collect()),
                  key=lambda t: tuple("" if v is None else str(v) for v in t))


def test_newest_batch_keeps_ties_and_flattens_outer(spark):
    out = _build(spark, NATIVE, rates(spark))
    assert out.count() == 10
    got = _triples(out)
    assert ("Alpha", 12, 1.0, "USD") in got and ("Alpha", 10, 1.0, "USD") not in got
    assert ("Beta", 5, 1.25, "USD") in got and ("Beta", 6, 1.25, "USD") in got
    assert ("Old", 7, 1.0, "USD") in got and ("New", 8, 1.0, "USD") in got
    assert ("NoId", 1, 1.0, "CAD") in got
    assert ("Empty", None, 1.0, "USD") in got
    assert ("Multi", 2, 1.0, "USD") in got and ("Multi", 3, 1.0, "USD") in got
    assert ("NoRun", 4, 1.0, None) in got
    ids = {r["campaign_name"]: r["campaign_id"] for r in out.collect()}
    assert ids["NoId"] == 0


def test_json_encoding_drops_rows_without_elements(spark):
    out = _build(spark, JSON, rates(spark))
    assert out.count() == 9
    rows = {r["campaign_name"]: r for r in out.collect()}
    assert "Empty" not in rows
    assert rows["NoId"]["campaign_id"] == ""
    assert rows["NoRun"]["currency_code"] == "" and rows["NoRun"]["exchange_currency_code"] == ""
    assert rows["Alpha"]["campaign_id"] == "1"


def test_several_base_currencies_repeat_rows(spark):
    extra = [(dt.date(2024, 1, 1), "GBP", "CAD", 1.75)]
    assert _build(spark, NATIVE, rates(spark, extra)).count() == 12
    assert _build(spark, JSON, rates(spark, extra)).count() == 11


def test_conversion_off_gives_constant_rate_and_null_code(spark):
    out = _build(spark, NATIVE, None)
    assert out.count() == 10
    assert {(r["exchange_currency_rate"], r["exchange_currency_code"]) for r in out.collect()} == {
        (1.0, None)}


def test_keep_one_breaks_ties_by_total_order(spark):
    out = _build(spark, NATIVE, rates(spark), ties="one")
    assert out.count() == 8
    clicks = {r["campaign_name"]: r["clicks"] for r in out.collect()}
    assert clicks["Beta"] == 6 and clicks["Multi"] == 3


def test_keep_one_is_order_independent(spark):
    raw = dedup_feed(spark)
    a = newest_rows(raw, CAMPAIGN, NATIVE, "one").collect()
    b = newest_rows(raw.orderBy(F.rand(7)).repartition(3), CAMPAIGN, NATIVE, "one").collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))


def test_outer_flatten_keeps_every_raw_row(spark):
    flat = flatten(dedup_feed(spark), CAMPAIGN, NATIVE)
    assert flat.count() == len(DEDUP_ROWS) + 1


@pytest.mark.parametrize("cell,expected", [
    ('[{"id":1},{"id":2}]', 2), ('{"id":1,"name":"x"}', 2), ("[null]", 1), ("[]", 0),
    ("null", 0), ("3", 0), (None, 0),
])
def test_json_cells_yield_elements(spark, cell, expected):
    from unifeed.operators.flatten import unnest_json
    df = spark.createDataFrame([(cell,)], "c string")
    assert unnest_json(df, "c").count() == expected


def test_unparseable_cells_are_quarantined(spark):
    from unifeed.operators.quarantine import malformed_cells
    # Made-up rows for the test: one truncated JSON cell and one valid cell.
    df = spark.createDataFrame(
        [("T", '{oops', "[]", 1, 2), ("T", "[]", None, 3, 4)],
        "source_table string, customer string, campaign string, feed_batch_id bigint, "
        "feed_batch_runtime bigint")
    cells = malformed_cells(df, ["customer", "campaign"], "campaign_feed_json").collect()
    assert [(c["column_name"], c["raw_text"], c["feed_batch_id"]) for c in cells] == [
        ("customer", "{oops", 1)]


def test_json_fields_are_case_sensitive_and_accept_quoted_numbers(spark):
    from unifeed.functions import json as J
    df = spark.createDataFrame([('{"clicks": "12", "id": 13}',)], "c string")
    v = J.parse("c")
    row = df.select(J.field(v, "clicks", "bigint").alias("a"), J.field(v, "id", "string").alias("b"),
                    J.field(v, "Clicks", "bigint").alias("c")).first()
    assert (row["a"], row["b"], row["c"]) == (12, "13", None)


def test_scalar_functions(spark):
    df = spark.createDataFrame([(1700000000123, "Blue_Fern_AU_x")], "rt bigint, t string")
    jan31 = int(dt.datetime(2024, 1, 31, 3, tzinfo=dt.timezone.utc).timestamp() * 1000)
    jan1 = int(dt.datetime(2024, 1, 1, 3, tzinfo=dt.timezone.utc).timestamp() * 1000)
    midnight = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    row = df.select(
        epoch_ms_to_timestamp("rt").alias("ts"),
        datetime_add_millis(F.lit(jan31), 1, "MONTH").alias("month"),
        shift_hours_millis(F.lit(jan1), F.lit(-7.0)).alias("minus7"),
        shift_hours_millis(F.lit(midnight), F.lit(5.5)).alias("plus55"),
        shift_hours_millis(F.lit(midnight), F.lit(None).cast("double")).alias("none"),
        *[c.alias(n) for n, c in tag_columns("t").items()],
        tag_columns("t", None, 5, "Const", "")["store"].alias("past_end"),
    ).first()
    assert row["ts"] == dt.datetime(2023, 11, 14, 22, 13, 20, 123000)
    assert row["month"] == dt.datetime(2024, 2, 29, 3)
    assert row["minus7"] == dt.datetime(2023, 12, 31, 20)
    assert row["plus55"] == dt.datetime(2024, 1, 1, 5, 30)
    assert row["none"] == dt.datetime(2024, 1, 1)
    assert (row["brand"], row["store"], row["past_end"]) == ("Blue", "Fern", "")


def test_store_country_is_exact(spark):
    df = spark.createDataFrame([("CAD",), ("UK",), ("GBP",), ("us",), (None,)], "c string")
    got = [r[0] for r in df.select(store_country("c")).collect()]
    assert got == ["Canada", "United Kingdom", "GBP", "us", None]


def test_consolidate_tags_and_unions_tables(spark):
    from unifeed.sources.catalog import consolidate
    a = spark.createDataFrame([(1, "x")], "id bigint, v string")
    b = spark.createDataFrame([(2,), (2,)], "id bigint")
    out = consolidate({"Acme_US_t": a, "Zen_UK_t": b})
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, "x", "Acme_US_t"), (2, None, "Zen_UK_t"), (2, None, "Zen_UK_t")]


def test_family_pattern_and_exclusions(spark):
    from fixtures import catalog
    from unifeed.sources.catalog import RAW_NAMESPACES, family_names
    from unifeed.specs import SHOPPING
    names = ["Acme_US_SearchAdsBQ_campaign", "ZENITH_UK_SEARCHADS_CAMPAIGN", "SearchAdsCampaign",
             "Acme_US_SearchAdsBQ_campaign_budget", "Acme_US_SocialAds_campaign",
             "Acme_US_SearchAdsBQ_shoppingXperformanceXview"]
    cat = catalog(spark, names)
    assert family_names(cat, CAMPAIGN, RAW_NAMESPACES[NATIVE]) == [
        "Acme_US_SearchAdsBQ_campaign", "ZENITH_UK_SEARCHADS_CAMPAIGN"]
    assert family_names(cat, SHOPPING, RAW_NAMESPACES[NATIVE]) == [
        "Acme_US_SearchAdsBQ_shoppingXperformanceXview"]
    with pytest.raises(LookupError):
        family_names(cat, CAMPAIGN, RAW_NAMESPACES[JSON])


def test_shift_to_local_uses_table_offsets(spark):
    from unifeed.operators.timezones import shift_to_local
    ts = dt.datetime(2024, 1, 1, 3, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([("A_x", ts), ("B_y", ts), ("C_z", ts)], "source_table string, t timestamp")
    tz = spark.createDataFrame([("ns.a_X", -7.0), ("NS.B_Y", 5.5), ("ns.c_z", None)],
                               "table_name string, offset_hours double")
    got = {r["source_table"]: (r["offset_hours"], r["t"], r["t_local"])
           for r in shift_to_local(df, tz, ["t"], "ns", suffix="_local").collect()}
    base = dt.datetime(2024, 1, 1, 3)
    assert got["A_x"] == (-7.0, base, dt.datetime(2023, 12, 31, 20))
    assert got["B_y"] == (5.5, base, dt.datetime(2024, 1, 1, 8, 30))
    assert got["C_z"] == (None, base, base)
