"""Removing what no longer counts: superseded raw loads, and rows that were withdrawn upstream.

Most rows of a re-fetched feed are superseded: a later load of the same table brought every report
row they hold again. Report builds over the remaining rows give the same tables and read less.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unifeed.operators.dedup import latest_batch
from unifeed.operators.flatten import flatten_keys
from unifeed.session import new_work_dir
from unifeed.sources.catalog import RAW_NAMESPACES, family_names
from unifeed.sources.feeds import read_feed
from unifeed.sources.sinks import Layout, finish_pending, read_partitions, replace_partitions, touched_dates
from unifeed.sources.warehouse import Warehouse
from unifeed.specs import NATIVE, RUNTIME, SHOPPING, SOURCE, ReportSpec

# Where a raw row is stored: its file, and its place in it.
_FILE, _PLACE = "_stored_in", "_stored_at"


def _located(df: DataFrame) -> DataFrame:
    return df.withColumns({_FILE: F.col("_metadata.file_path"), _PLACE: F.col("_metadata.row_index")})


def live_rows(feed: DataFrame, keys: DataFrame, spec: ReportSpec, names: list[str]) -> DataFrame:
    """Rows of ``feed`` outside the tables ``names``, and those that the newest-load rule still needs.

    ``feed`` holds whole raw rows, ``keys`` the same rows as :func:`unifeed.sources.feeds.read_feed`
    reads them; both come straight from the same Parquet files. A row is needed as long as one of its
    flat rows is the newest of its key (ties all count). Ranking works on keys and storage places
    alone. Whole rows move once, dealt by their place, so no key is too large for a task.
    """
    pairs = flatten_keys(_located(keys).where(F.col(SOURCE).isin(names)), spec, NATIVE, spec.raw_key,
                         extra=(SOURCE, RUNTIME, _FILE, _PLACE))
    needed = latest_batch(pairs, (SOURCE, *spec.raw_key), RUNTIME).select(_FILE, _PLACE)
    placed = _located(feed)
    family = F.coalesce(F.col(SOURCE).isin(names), F.lit(False))
    kept = placed.where(family).join(needed, [_FILE, _PLACE], "left_semi").select(*feed.columns)
    return kept.unionByName(feed.where(~family))


def prune_feed(wh: Warehouse, spec: ReportSpec, path: str, namespace: tuple[str, str]) -> DataFrame:
    """Write the live rows of a report's native feed to ``path``, a table that builds can read.

    The feed itself is only read, so a stopped run loses nothing. Rows keep all their columns and
    occur as often as before. The target must not exist yet.
    """
    stored = wh.feed_path(spec, NATIVE)
    live_rows(wh.spark.read.parquet(stored), read_feed(wh.spark, stored, spec, NATIVE), spec,
              family_names(wh.catalog(), spec, namespace)).write.parquet(path)
    return wh.spark.read.parquet(path)


def prune_superseded_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shopping feed without superseded loads."""
    return prune_feed(Warehouse(spark, data_dir), SHOPPING, new_work_dir(spark, "pruned_feed"),
                      RAW_NAMESPACES[NATIVE])


def _where_matched(rows: DataFrame, others: DataFrame, columns: tuple[str, ...], how: str) -> DataFrame:
    """Semi or anti join on ``columns``, NULL equal to NULL."""
    keys = others.select(*[F.col(c).alias(f"_other_{c}") for c in columns]).distinct()
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_other_{c}")) for c in columns])
    return rows.join(keys, same, how)


def withdrawn_rows(rows: DataFrame, load: DataFrame, key: tuple[str, ...], day: str = "date") -> DataFrame:
    """``rows`` that a newer load covers but no longer delivers.

    A load covers a raw table and day as soon as it holds one row of both. Rows of tables and days
    that it doesn't cover are merely not loaded again, and stay.
    """
    covered = _where_matched(rows, load, (SOURCE, day), "left_semi")
    return _where_matched(covered, load, (SOURCE, *dict.fromkeys((day, *key))), "left_anti")


def remove_withdrawn(spark: SparkSession, path: str, layout: Layout, load: DataFrame,
                     key: tuple[str, ...]) -> None:
    """Take rows that ``load`` shows to be withdrawn out of a stored table that keeps its raw tables.

    They are moved to the table's change table (:func:`unifeed.sources.sinks.changes_path`). Only their
    date partitions are written. A stopped run is finished by the next one, and removing again with
    the same load finds nothing.
    """
    finish_pending(spark, path, layout)
    stored = spark.read.schema(layout.schema).parquet(path).select(*layout.columns)
    gone = withdrawn_rows(stored, load, key, layout.partition_by)
    dates = touched_dates(gone, layout.partition_by)
    if dates:
        touched = read_partitions(spark, path, layout, dates)
        gone = withdrawn_rows(touched, load, key, layout.partition_by)
        left = _where_matched(touched, gone, (SOURCE, *dict.fromkeys((layout.partition_by, *key))), "left_anti")
        replace_partitions(spark, left, path, layout, dates, changes=gone)
