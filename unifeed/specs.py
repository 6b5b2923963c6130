"""Report specifications.

A report is described as data: which raw tables feed it, which nested arrays a raw row
carries, which element fields become output columns, the key used to keep the newest load,
the key used to merge into the target, and the target's layout. One pipeline
(:mod:`unifeed.plans.reports`) serves every report.

Two raw encodings exist. ``native`` tables hold typed arrays of structs and name their load
columns ``_feed_*``; ``json`` tables hold each nested array as JSON text and name their load
columns ``feed_*``. The unified output always uses the ``_feed_*`` spelling.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

NATIVE = "native"
JSON = "json"
ENCODINGS = (NATIVE, JSON)

# Load metadata columns, unified spelling first, then per-encoding input spelling.
LOAD_COLUMNS = ("_feed_user_id", "_feed_batch_runtime", "_feed_batch_id")
LOAD_INPUT = {
    NATIVE: {"_feed_user_id": "_feed_user_id", "_feed_batch_runtime": "_feed_batch_runtime",
             "_feed_batch_id": "_feed_batch_id"},
    JSON: {"_feed_user_id": "feed_user_id", "_feed_batch_runtime": "feed_batch_runtime",
           "_feed_batch_id": "feed_batch_id"},
}
RUNTIME = "_feed_batch_runtime"
BATCH_ID = "_feed_batch_id"
SOURCE = "source_table"

LEADING = ("brand", "store", "exchange_currency_rate", "exchange_currency_code")
TRAILING = LOAD_COLUMNS + ("_last_updated", "_run_id")

# Incremental look-back on load time: 30 days in milliseconds.
LOOKBACK_MS = 2_592_000_000

_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
}


@dataclass(frozen=True)
class Field:
    """One output column taken from a field of one nested array's elements."""

    name: str
    array: str
    path: str
    native_type: str
    json_type: str

    def type_for(self, encoding: str) -> str:
        return self.native_type if encoding == NATIVE else self.json_type


@dataclass(frozen=True)
class ReportSpec:
    """Everything that differs between the unified reports."""

    name: str
    pattern: str
    output_table: str
    arrays: tuple[str, ...]
    fields: tuple[Field, ...]
    raw_key: tuple[str, ...]
    merge_key: tuple[str, ...]
    cluster_by: tuple[str, ...]
    defaults: dict = field(default_factory=dict)
    partition_by: str = "date"
    # Days for which the last known exchange rate counts; None: only rates of the row's own day.
    last_rate_days: int | None = None

    @property
    def report_columns(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.fields)

    @property
    def output_columns(self) -> tuple[str, ...]:
        rate_date = () if self.last_rate_days is None else ("rate_date",)
        return LEADING + rate_date + self.report_columns + TRAILING

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    def null_defaults(self, encoding: str) -> dict:
        """Output columns whose NULLs are replaced after ranking, with their defaults."""
        return dict(self.defaults.get(encoding, {}))

    def element_schema(self, array: str, encoding: str = NATIVE) -> T.StructType:
        """Struct of the element fields this report reads from one array."""
        seen, out = set(), []
        for f in self.fields:
            if f.array == array and f.path not in seen:
                seen.add(f.path)
                out.append(T.StructField(f.path, _TYPES[f.type_for(encoding)], True))
        return T.StructType(out)

    def output_schema(self, encoding: str = NATIVE) -> T.StructType:
        cols = [
            T.StructField("brand", T.StringType()),
            T.StructField("store", T.StringType()),
            T.StructField("exchange_currency_rate", T.DoubleType()),
            T.StructField("exchange_currency_code", T.StringType()),
        ]
        if self.last_rate_days is not None:
            cols.append(T.StructField("rate_date", T.DateType()))
        cols += [T.StructField(f.name, _TYPES[f.type_for(encoding)]) for f in self.fields]
        cols += [T.StructField(c, T.LongType()) for c in LOAD_COLUMNS]
        cols += [T.StructField("_last_updated", T.TimestampType()),
                 T.StructField("_run_id", T.StringType())]
        return T.StructType(cols)

    def ddl(self, encoding: str = NATIVE) -> str:
        return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.output_schema(encoding))


_METRICS = (
    Field("clicks", "metrics", "clicks", "bigint", "bigint"),
    Field("conversions", "metrics", "conversions", "double", "double"),
    Field("cost_micros", "metrics", "cost_micros", "bigint", "double"),
    Field("conversions_value", "metrics", "conversions_value", "double", "double"),
    Field("impressions", "metrics", "impressions", "bigint", "bigint"),
)

CAMPAIGN = ReportSpec(
    name="campaign",
    pattern="%searchads%campaign",
    output_table="SearchAdsCampaign",
    arrays=("customer", "campaign", "metrics", "segments"),
    fields=(
        Field("currency_code", "customer", "currency_code", "string", "string"),
        Field("campaign_name", "campaign", "name", "string", "string"),
        Field("campaign_id", "campaign", "id", "bigint", "string"),
        Field("campaign_advertising_channel_type", "campaign", "advertising_channel_type",
              "string", "string"),
        Field("campaign_advertising_channel_sub_type", "campaign",
              "advertising_channel_sub_type", "string", "string"),
    ) + _METRICS + (
        Field("date", "segments", "date", "date", "date"),
    ),
    raw_key=("date", "campaign_id", "campaign_name"),
    merge_key=("date", "campaign_id", "campaign_name"),
    cluster_by=("date", "campaign_id"),
    defaults={
        NATIVE: {"campaign_id": 0},
        JSON: {"campaign_id": "", "currency_code": ""},
    },
)

SHOPPING = ReportSpec(
    name="shopping",
    pattern="%searchads%shopping_performance_view",
    output_table="SearchAdsShoppingPerformanceView",
    arrays=("customer", "campaign", "ad_group", "metrics", "segments",
            "shopping_performance_view"),
    fields=(
        Field("customer_resource_name", "customer", "resource_name", "string", "string"),
        Field("currency_code", "customer", "currency_code", "string", "string"),
        Field("campaign_resource_name", "campaign", "resource_name", "string", "string"),
        Field("campaign_name", "campaign", "name", "string", "string"),
        Field("campaign_id", "campaign", "id", "bigint", "string"),
        Field("campaign_advertising_channel_type", "campaign", "advertising_channel_type",
              "string", "string"),
        Field("campaign_advertising_channel_sub_type", "campaign",
              "advertising_channel_sub_type", "string", "string"),
        Field("ad_group_resource_name", "ad_group", "resource_name", "string", "string"),
        Field("ad_group_id", "ad_group", "id", "bigint", "string"),
        Field("ad_group_name", "ad_group", "name", "string", "string"),
    ) + _METRICS + (
        Field("date", "segments", "date", "date", "date"),
        Field("product_item_id", "segments", "product_item_id", "string", "string"),
        Field("product_title", "segments", "product_title", "string", "string"),
        Field("shopping_performance_view_resource_name", "shopping_performance_view",
              "resource_name", "string", "string"),
    ),
    raw_key=("customer_resource_name", "date", "ad_group_id", "campaign_id", "product_item_id",
             "product_title"),
    merge_key=("customer_resource_name", "date", "ad_group_id", "campaign_id",
               "product_item_id", "product_title"),
    cluster_by=("date", "ad_group_id", "campaign_id"),
    defaults={
        NATIVE: {"product_item_id": "", "product_title": ""},
        JSON: {},
    },
)

REPORTS = {CAMPAIGN.name: CAMPAIGN, SHOPPING.name: SHOPPING}

# Raw feed table of each report and encoding, as named in a data folder.
FEED_TABLES = {
    (CAMPAIGN.name, NATIVE): "campaign_feed",
    (SHOPPING.name, NATIVE): "shopping_feed",
    (CAMPAIGN.name, JSON): "campaign_feed_json",
    (SHOPPING.name, JSON): "shopping_feed_json",
}
