"""Small raw feeds built by the tests. All rows are invented for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unifeed.sources.feeds import native_read_schema
from unifeed.specs import CAMPAIGN

DAY0 = 1704067200000  # 2024-01-01 00:00 UTC
DAY = 86_400_000
TABLE = "Acme_US_SearchAdsBQ_campaign"


def day(n: int) -> int:
    return DAY0 + n * DAY


def campaign_row(cid, name, date, currency, clicks, runtime, batch, table=TABLE):
    """One raw native campaign row; ``clicks`` lists one value per metrics element."""
    return (
        table,
        [{"currency_code": currency}],
        [{"id": cid, "name": name, "advertising_channel_type": "SEARCH",
          "advertising_channel_sub_type": None}],
        [{"clicks": c, "conversions": None, "cost_micros": None, "conversions_value": None,
          "impressions": None} for c in clicks],
        [{"date": dt.date.fromisoformat(date)}],
        7,
        runtime,
        batch,
    )


def campaign_feed(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, native_read_schema(CAMPAIGN))


# The dedup, flattening and rate cases: (id, name, date, currency, clicks, runtime).
DEDUP_ROWS = [
    (1, "Alpha", "2024-01-01", "USD", [10], day(1)),
    (1, "Alpha", "2024-01-01", "USD", [12], day(2)),
    (2, "Beta", "2024-01-01", "CAD", [5], day(2)),
    (2, "Beta", "2024-01-01", "CAD", [6], day(2)),
    (3, "Old", "2024-01-01", "EUR", [7], day(1)),
    (3, "New", "2024-01-01", "EUR", [8], day(2)),
    (None, "NoId", "2024-01-02", "CAD", [1], day(2)),
    (4, "Empty", "2024-01-02", "USD", [], day(2)),
    (5, "Multi", "2024-01-02", "USD", [2, 3], day(2)),
    (6, "NoRun", "2024-01-02", None, [4], None),
]


def dedup_feed(spark: SparkSession) -> DataFrame:
    return campaign_feed(spark, [campaign_row(*r[:5], r[5], i + 1)
                                 for i, r in enumerate(DEDUP_ROWS)])


def rates(spark: SparkSession, extra=()) -> DataFrame:
    d = dt.date(2024, 1, 1)
    rows = [(d, "USD", "USD", 1.0), (d, "USD", "CAD", 1.25), (d, "USD", "EUR", None), *extra]
    return spark.createDataFrame(rows, "date date, from_currency_code string, "
                                       "to_currency_code string, value double")


def to_json_feed(native: DataFrame) -> DataFrame:
    """The same rows in the JSON-text encoding: arrays as JSON text, load columns renamed."""
    return native.select(
        "source_table",
        *[F.to_json(c).alias(c) for c in CAMPAIGN.arrays],
        F.col("_feed_user_id").alias("feed_user_id"),
        F.col("_feed_batch_runtime").alias("feed_batch_runtime"),
        F.col("_feed_batch_id").alias("feed_batch_id"),
    )


def catalog(spark: SparkSession, names, catalog_name="adwarehouse") -> DataFrame:
    created = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(catalog_name, "raw_feeds", n, "BASE TABLE", created) for n in names],
        "table_catalog string, table_schema string, table_name string, table_type string, "
        "created timestamp")
