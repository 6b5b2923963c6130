"""A folder of Parquet tables standing in for the warehouse the feeds land in."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unifeed.session import table_path
from unifeed.specs import FEED_TABLES, ReportSpec


@dataclass(frozen=True)
class Warehouse:
    """Raw feeds, the table catalog, rates and time-zone settings, one Parquet table each.

    ``raw_tables``: a folder that holds every raw table in a folder of its own name. Reports are
    then built from these tables instead of a feed that already combines them.
    ``listed_before``: the catalog as it stood at that time, without tables created later.
    """

    spark: SparkSession
    data_dir: str
    raw_tables: str | None = None
    listed_before: dt.datetime | None = None

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def feed_name(self, spec: ReportSpec, encoding: str) -> str:
        return FEED_TABLES[(spec.name, encoding)]

    def feed_path(self, spec: ReportSpec, encoding: str) -> str:
        return self.path(self.feed_name(spec, encoding))

    def catalog(self) -> DataFrame:
        tables = self.table("feed_catalog")
        return tables.where(F.col("created") < self.listed_before) if self.listed_before else tables

    def rates(self) -> DataFrame:
        return self.table("currency_rates")

    def timezones(self) -> DataFrame:
        return self.table("feed_timezones")
