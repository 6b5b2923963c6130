"""Keeping a unified table current as raw feed files land, with Structured Streaming.

Each refresh round has two steps:

1. **Ingest** (Structured Streaming): a file stream over the landing folder reads only files it
   has not seen (its checkpoint records them), keeps tables named for the report, flattens and
   applies the report's NULL defaults. Rows are appended to a staging table through the Parquet
   file sink, which commits each micro-batch exactly once; every row carries the id of its
   round. The stream runs with ``availableNow``, so a round processes what has landed and stops.
2. **Upsert** (batch): the rows of rounds not yet merged, and earlier rows of tables that the
   catalog has listed since, are combined with the **state** table
   (exactly one chosen row per merge key, before rates) for the dates they touch, and one row
   per key is kept by a total order: newest runtime, then batch id, then source table, then the
   output columns. Because the choice is a maximum, replayed or reordered files and repeated
   rounds leave the result unchanged. The touched date partitions of the state are swapped in
   through a staged, logged replacement; the target's partitions for those dates are then
   derived from the state (rates, tags and audit columns attached) and overwritten directly.
   Dates whose exchange rates differ from those last used are derived again as well.
   The round ids merged are recorded last, so a stop at any point is finished by the next
   round.

No state store is needed: the state table is ordinary date-partitioned Parquet, read only for
touched dates. Ingest runs without ``foreachBatch``, so no Python callback server is started.
"""

from __future__ import annotations

import time
import uuid
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unifeed.functions.columns import tag_columns, utc_date_of_millis
from unifeed.operators.currency import load_rates
from unifeed.operators.dedup import keep_one
from unifeed.operators.flatten import flatten
from unifeed.operators.quarantine import malformed_cells
from unifeed.plans.reports import BuildOptions, default_nulls, finish_rows, ranked_order
from unifeed.sources.catalog import family_names, named_for
from unifeed.sources.feeds import json_read_columns, native_read_schema
from unifeed.sources.sinks import (COMPRESSION, TASK, Layout, finish_pending, gather_dates,
                                   overwrite_partitions, read_partitions, replace_partitions,
                                   rows_by_date, target_exists)
from unifeed.specs import FEED_TABLES, JSON, LOAD_INPUT, NATIVE, SOURCE, ReportSpec

ROUND = "_round"
OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one streamed report: the landing folder, the target and its work area."""

    landing: str
    target: str

    @property
    def work(self) -> str:
        return f"{self.target.rstrip('/')}_stream"

    @property
    def staging(self) -> str:
        return f"{self.work}/staging"

    @property
    def batches(self) -> str:
        """Rows staged by single batches, apart from the folder whose files the stream tracks."""
        return f"{self.work}/batches"

    @property
    def families(self) -> str:
        return f"{self.work}/families"

    @property
    def rates(self) -> str:
        """Digests of the rates last used, by date."""
        return f"{self.work}/rates"

    @property
    def checkpoint(self) -> str:
        return f"{self.work}/checkpoint"

    @property
    def state(self) -> str:
        return f"{self.work}/state"

    @property
    def progress(self) -> str:
        return f"{self.work}/progress"

    @property
    def rounds(self) -> str:
        return f"{self.work}/rounds"

    @property
    def quarantine(self) -> str:
        return f"{self.work}/quarantine"

    @property
    def quarantine_checkpoint(self) -> str:
        return f"{self.work}/quarantine_checkpoint"


def raw_schema(spec: ReportSpec, encoding: str) -> T.StructType:
    """Schema a landing folder's files are read with."""
    if encoding == NATIVE:
        return native_read_schema(spec)
    cols = json_read_columns(spec)
    return T.StructType([T.StructField(c, T.LongType() if c in LOAD_INPUT[JSON].values()
                                       else T.StringType()) for c in cols])


def read_landing(spark: SparkSession, landing: str, spec: ReportSpec, encoding: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of raw rows (files in sub-folders included)."""
    reader = (spark.readStream.schema(raw_schema(spec, encoding))
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def state_layout(spec: ReportSpec, encoding: str) -> Layout:
    """Layout of the state table: the chosen row per merge key, before rates and tags."""
    out = spec.output_schema(encoding)
    keep = [SOURCE, *spec.report_columns, "_feed_user_id", "_feed_batch_runtime", "_feed_batch_id"]
    fields = [T.StructField(SOURCE, T.StringType())] + [out[c] for c in keep[1:]]
    return Layout(T.StructType(fields), spec.partition_by, spec.cluster_by)


def stream_rows(raw: DataFrame, spec: ReportSpec, encoding: str) -> DataFrame:
    """Flat, defaulted rows of tables named for the report (stateless, so valid on a stream).

    Tables that no catalog lists yet are included: their rows wait in staging.
    """
    rows = flatten(raw.where(named_for(spec, SOURCE)), spec, encoding)
    return default_nulls(rows, spec.null_defaults(encoding))


def _await(query, stop_after_batches: int | None) -> bool:
    """Wait for an ``availableNow`` query; returns False when it was stopped early on purpose."""
    if stop_after_batches is None:
        query.awaitTermination()
        return True
    while query.isActive:
        done = sum(1 for p in query.recentProgress if (p["numInputRows"] or 0) > 0)
        if done >= stop_after_batches:
            query.stop()
            return False
        time.sleep(0.2)
    query.awaitTermination()
    return True


def ingest(spark: SparkSession, paths: StreamPaths, spec: ReportSpec, encoding: str,
           max_files_per_trigger: int | None = None,
           stop_after_batches: int | None = None) -> bool:
    """Run the ingest stream over what has landed; False when stopped before finishing."""
    raw = read_landing(spark, paths.landing, spec, encoding, max_files_per_trigger)
    if encoding == JSON:
        bad = malformed_cells(raw, spec.arrays, FEED_TABLES[(spec.name, JSON)])
        (bad.writeStream.format("parquet")
         .option("checkpointLocation", paths.quarantine_checkpoint)
         .trigger(availableNow=True).start(paths.quarantine).awaitTermination())
    round_id = uuid.uuid4().hex
    # Register the round before it writes anything, so a stopped round is still merged later.
    _append_rounds(spark, paths.rounds, [round_id])
    rows = stream_rows(raw, spec, encoding).withColumn(ROUND, F.lit(round_id))
    # All rows go to one round's folder, so with one open writer they need no sort by folder. Each batch
    # reads the setting, so it holds until the stream ends.
    before = spark.conf.get(OPEN_WRITERS, "0")
    spark.conf.set(OPEN_WRITERS, "1")
    try:
        query = (rows.writeStream.format("parquet")
                 .option("checkpointLocation", paths.checkpoint)
                 .option("compression", COMPRESSION)
                 .partitionBy(ROUND)
                 .trigger(availableNow=True)
                 .start(paths.staging))
        return _await(query, stop_after_batches)
    finally:
        spark.conf.set(OPEN_WRITERS, before)


def _rounds_table(spark: SparkSession, path: str) -> DataFrame:
    """Round ids recorded in a small JSON table (one row per round, not per row of data)."""
    try:
        return spark.read.schema(f"{ROUND} string").json(path)
    except AnalysisException:
        return spark.createDataFrame([], f"{ROUND} string")


def _pending_rounds(spark: SparkSession, paths: StreamPaths) -> list[str]:
    """Registered rounds not yet merged; only these few ids reach the driver."""
    pending = _rounds_table(spark, paths.rounds).join(
        _rounds_table(spark, paths.progress), on=ROUND, how="left_anti").distinct()
    return sorted(r[ROUND] for r in pending.collect())


def _append_rounds(spark: SparkSession, path: str, rounds: list[str]) -> None:
    (spark.createDataFrame([(r,) for r in rounds], f"{ROUND} string").coalesce(1)
     .write.mode("append").json(path))


def upsert_rows(spark: SparkSession, new: DataFrame, paths: StreamPaths, spec: ReportSpec,
                encoding: str, rates: DataFrame | None, options: BuildOptions,
                on_state_change=None) -> list:
    """Merge flat, defaulted rows into the state and re-derive the target for their dates.

    Idempotent: merging the same rows again leaves state and target unchanged. Returns the
    touched dates.
    """
    layout = state_layout(spec, encoding)
    finish_pending(spark, paths.state, layout)
    new = new.select(*layout.columns)
    arrived = rows_by_date(new)
    if not arrived:
        return []
    dates = list(arrived)
    current = read_partitions(spark, paths.state, layout, dates)
    stored = rows_by_date(current)
    # One shuffle serves both the choice and the write. Keys come in the order of the table's files,
    # so that the sort which the choice needs is also theirs.
    candidates = gather_dates(new.unionByName(current) if stored else new,
                              Counter(arrived) + Counter(stored), spec.merge_key)
    keys = [*spec.cluster_by, *(k for k in spec.merge_key if k not in spec.cluster_by), TASK]
    chosen = keep_one(candidates, keys, ranked_order(spec))
    if stored:
        replace_partitions(spark, chosen, paths.state, layout, dates, gathered=True)
    else:  # a stop loses no stored rows, and the next merge brings these again
        overwrite_partitions(chosen, paths.state, layout, gathered=True)
    # The target is derived from the state: if this write stops, the rows stay unmerged and
    # the next merge derives the same partitions again.
    state = read_partitions(spark, paths.state, layout, dates)
    overwrite_partitions(finish_rows(state, spec, rates, options), paths.target,
                         Layout.of(spec, encoding), gathered=True)
    if on_state_change is not None:
        on_state_change(paths.state, dates)
    return dates


def _last_family(spark: SparkSession, path: str) -> tuple[int, set[str]]:
    """Number and tables of the family that the latest merge used (catalog metadata only)."""
    try:
        log = spark.read.schema(f"merge bigint, {SOURCE} string").json(path)
    except AnalysisException:
        return 0, set()
    last = log.agg(F.max("merge")).first()[0] or 0
    return last, {r[SOURCE] for r in log.where(F.col("merge") == last).collect()}


def _staged_rows(spark: SparkSession, paths: StreamPaths) -> DataFrame | None:
    """Every staged row; None when nothing has been staged."""
    found = [spark.read.parquet(p) for p in (paths.staging, paths.batches) if target_exists(spark, p)]
    return reduce(DataFrame.unionByName, found) if found else None


_RATES_USED = "merge bigint, date date, digest string"


def changed_rates(spark: SparkSession, path: str, rates: DataFrame) -> DataFrame:
    """(date, digest) of the days whose rate rows are not those recorded as used in ``path``.

    Rows are compared as bags, so a second row for a day and currency counts. A day that has lost all
    its rates has a NULL digest.
    """
    row = F.xxhash64("from_currency_code", "to_currency_code", "value").cast("decimal(38,0)")
    now = (load_rates(rates).where("date is not null").groupBy("date")
           .agg(F.concat_ws(":", F.count("*"), F.sum(row)).alias("digest")))
    try:
        log = spark.read.schema(_RATES_USED).json(path)
    except AnalysisException:
        log = spark.createDataFrame([], _RATES_USED)
    used = (log.groupBy("date").agg(F.max(F.struct("merge", "digest")).alias("last"))
            .select("date", F.col("last.digest").alias("used")))
    return now.join(used, "date", "full").where(~F.col("digest").eqNullSafe(F.col("used"))).drop("used")


def follow_rates(spark: SparkSession, paths: StreamPaths, spec: ReportSpec, encoding: str,
                 rates: DataFrame, options: BuildOptions, derived: list) -> list:
    """Derive the target again for dates whose rates have changed since they were last used.

    ``derived`` are dates that have just been derived from these rates. The rates count as used once
    the target is written, so a stopped run is repeated. Returns the dates with changed rates.
    """
    changes = changed_rates(spark, paths.rates, rates).collect()  # one short row a day at most
    dates = [r["date"] for r in changes]
    late = sorted(set(dates) - set(derived))
    state = read_partitions(spark, paths.state, state_layout(spec, encoding), late)
    if late and not state.isEmpty():
        overwrite_partitions(finish_rows(state, spec, rates, options), paths.target,
                             Layout.of(spec, encoding), gathered=True)
    if changes:
        (spark.createDataFrame([(time.time_ns(), r["date"], r["digest"]) for r in changes], _RATES_USED)
         .coalesce(1).write.mode("append").json(paths.rates))
    return dates


def upsert_rounds(spark: SparkSession, paths: StreamPaths, spec: ReportSpec, encoding: str,
                  catalog: DataFrame, rates: DataFrame | None, options: BuildOptions,
                  on_state_change=None) -> list[str]:
    """Merge every staged round not yet merged into the state and the target.

    Only tables that ``catalog`` lists now are merged. A table that the latest merge did not know
    brings all its staged rows with it, whichever round they came in. Rates that have arrived or
    changed since the latest merge also reach the rows that are in the target already.
    ``on_state_change(state_path, dates)`` may maintain further tables derived from the state.
    Returns the merged round ids.
    """
    pending = _pending_rounds(spark, paths)
    tables = set(family_names(catalog, spec, options.raw_namespace))
    merge, known = _last_family(spark, paths.families)
    staged = _staged_rows(spark, paths) if pending or tables - known else None
    derived = []
    if staged is not None:
        wanted = F.col(ROUND).isin(pending)
        if tables - known:
            wanted = wanted | F.col(SOURCE).isin(sorted(tables - known))
        new = staged.where(F.col(SOURCE).isin(sorted(tables)) & wanted)
        derived = upsert_rows(spark, new, paths, spec, encoding, rates, options, on_state_change)
    if rates is not None:
        follow_rates(spark, paths, spec, encoding, rates, options, derived)
    # The family comes first: rounds count as merged only for the tables it names.
    if tables != known:
        (spark.createDataFrame([(merge + 1, t) for t in sorted(tables)], f"merge bigint, {SOURCE} string")
         .coalesce(1).write.mode("append").json(paths.families))
    if pending:
        _append_rounds(spark, paths.progress, pending)
    return pending


def batch_upserter(paths: StreamPaths, spec: ReportSpec, encoding: str,
                   catalog: Callable[[], DataFrame], rates: DataFrame | None,
                   options: BuildOptions | None = None, on_state_change=None):
    """A ``(batch_df, batch_id)`` function that upserts one micro-batch of raw feed rows.

    Suited to ``writeStream.foreachBatch`` where running Python callbacks is allowed: the
    stream then upserts every micro-batch itself. ``catalog`` is called for each batch, so that
    tables listed since the stream started are found. Replayed batches are harmless, because
    the merge is idempotent.
    """
    options = options or BuildOptions(encoding=encoding)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        round_id = uuid.uuid4().hex
        _append_rounds(spark, paths.rounds, [round_id])
        (stream_rows(batch, spec, encoding).withColumn(ROUND, F.lit(round_id))
         .write.mode("append").partitionBy(ROUND).parquet(paths.batches))
        upsert_rounds(spark, paths, spec, encoding, catalog(), rates, options, on_state_change)

    return upsert


def refresh_round(spark: SparkSession, paths: StreamPaths, spec: ReportSpec, encoding: str,
                  catalog: DataFrame, rates: DataFrame | None,
                  options: BuildOptions | None = None, max_files_per_trigger: int | None = None,
                  stop_after_batches: int | None = None, on_state_change=None) -> bool:
    """One round: ingest what has landed, then upsert it. False when stopped on purpose."""
    options = options or BuildOptions(encoding=encoding)
    finished = ingest(spark, paths, spec, encoding, max_files_per_trigger, stop_after_batches)
    if finished:
        upsert_rounds(spark, paths, spec, encoding, catalog, rates, options, on_state_change)
    return finished


def read_stream_target(spark: SparkSession, paths: StreamPaths, spec: ReportSpec,
                       encoding: str) -> DataFrame:
    layout = Layout.of(spec, encoding)
    if not target_exists(spark, paths.target):
        return spark.createDataFrame([], layout.schema)
    return spark.read.schema(layout.schema).parquet(paths.target).select(*layout.columns)


def daily_spend_maintainer(spark: SparkSession, totals_path: str, spec: ReportSpec,
                           encoding: str, brand_position: int | None = 0,
                           store_position: int | None = 1):
    """A state-change hook that keeps per brand, store and date totals of the chosen rows.

    Totals of a touched date are recomputed from the state, so a restated key replaces its
    earlier contribution instead of adding to it.
    """
    schema = T.StructType([
        T.StructField("brand", T.StringType()), T.StructField("store", T.StringType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("cost_micros", spec.output_schema(encoding)["cost_micros"].dataType),
        T.StructField("conversions", T.DoubleType()), T.StructField("date", T.DateType()),
    ])
    layout = Layout(schema, "date", ("date", "brand", "store"))

    def on_change(state_path: str, dates: list) -> None:
        state = read_partitions(spark, state_path, state_layout(spec, encoding), dates)
        totals = (state.withColumns(tag_columns(SOURCE, brand_position, store_position))
                  .groupBy("brand", "store", "date")
                  .agg(F.sum("clicks").alias("clicks"), F.sum("cost_micros").alias("cost_micros"),
                       F.sum("conversions").alias("conversions")))
        overwrite_partitions(totals, totals_path, layout)

    return on_change, layout


def late_rows_stream(spark: SparkSession, feeds: dict, side_path: str, checkpoint: str,
                     lookback_days: int = 30) -> None:
    """Route flattened rows loaded more than ``lookback_days`` after their report date to a
    side table as they arrive. ``feeds`` maps a feed name to (landing folder, report spec);
    all feeds are native. The side table is appended exactly once per micro-batch.
    """
    frames = []
    for feed, (landing, spec) in feeds.items():
        flat = flatten(read_landing(spark, landing, spec, NATIVE), spec, NATIVE)
        frames.append(flat.select(
            F.lit(feed).alias("feed"), SOURCE, "date", "_feed_batch_runtime", "_feed_batch_id",
            F.datediff(utc_date_of_millis("_feed_batch_runtime"), F.col("date")).alias("lag_days")))
    late = reduce(DataFrame.unionByName, frames).where(F.col("lag_days") > lookback_days)
    (late.writeStream.format("parquet").option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start(side_path).awaitTermination())


def late_row_counts(spark: SparkSession, side_path: str) -> DataFrame:
    """Late rows and the largest lag per feed, raw table and report date."""
    schema = ("feed string, source_table string, date date, _feed_batch_runtime bigint, "
              "_feed_batch_id bigint, lag_days int")
    if not target_exists(spark, side_path):
        rows = spark.createDataFrame([], schema)
    else:
        rows = spark.read.schema(schema).parquet(side_path)
    return (rows.groupBy("feed", "source_table", "date")
            .agg(F.count(F.lit(1)).alias("late_rows"),
                 F.max("lag_days").cast("int").alias("max_lag_days")))
