"""Common inputs of the audit and analytics jobs: report rows, flat feed rows, per-feed scans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unifeed.operators.flatten import flatten
from unifeed.plans.reports import BuildOptions, build_report, family_feed
from unifeed.sources.feeds import read_feed
from unifeed.sources.warehouse import Warehouse
from unifeed.specs import CAMPAIGN, FEED_TABLES, JSON, NATIVE, SHOPPING, ReportSpec

FLAT_CAMPAIGN_COLUMNS = (
    "source_table", "currency_code", "campaign_id", "campaign_name",
    "campaign_advertising_channel_type", "campaign_advertising_channel_sub_type", "clicks",
    "conversions", "cost_micros", "conversions_value", "impressions", "date", "_feed_user_id",
    "_feed_batch_runtime", "_feed_batch_id",
)

FLAT_SHOPPING_COLUMNS = (
    "source_table", "customer_resource_name", "currency_code", "campaign_id", "campaign_name",
    "ad_group_id", "ad_group_name", "clicks", "conversions", "cost_micros", "conversions_value",
    "impressions", "date", "product_item_id", "product_title", "_feed_user_id",
    "_feed_batch_runtime", "_feed_batch_id",
)

FLAT_COLUMNS = {CAMPAIGN.name: FLAT_CAMPAIGN_COLUMNS, SHOPPING.name: FLAT_SHOPPING_COLUMNS}


def report_rows(wh: Warehouse, spec: ReportSpec, rates: bool = False) -> DataFrame:
    """The unified report's rows as a lazy plan (by default without currency conversion)."""
    return build_report(wh, spec, BuildOptions(rates=rates))


def flat_rows(wh: Warehouse, spec: ReportSpec, family_only: bool = False,
              encoding: str = NATIVE) -> DataFrame:
    """Every raw row of a feed flattened, without dedup or defaults.

    ``family_only`` keeps only rows of the report's family tables.
    """
    raw = (family_feed(wh, spec, encoding) if family_only
           else read_feed(wh.spark, wh.feed_path(spec, encoding), spec, encoding))
    return flatten(raw, spec, encoding).select(*FLAT_COLUMNS[spec.name])


def per_feed(wh: Warehouse, build, encodings=(NATIVE, JSON), specs=(CAMPAIGN, SHOPPING)) -> DataFrame:
    """Union of ``build(feed_name, spec, encoding)`` over the chosen feeds."""
    frames = [build(FEED_TABLES[(s.name, e)], s, e) for e in encodings for s in specs]
    return reduce(DataFrame.unionByName, frames)


def month_of(c) -> F.Column:
    """First day of a date's calendar month."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def zero_if_null(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0))
