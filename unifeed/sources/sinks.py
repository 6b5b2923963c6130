"""Date-partitioned report targets on Parquet: full load, read-back and restartable upsert.

Layout: one folder per target, partitioned by ``date`` and, inside each date, rows ordered by
the report's cluster columns so Parquet min/max statistics skip row groups. Output is
rebalanced on the date before writing, so a date that holds a large share of the rows is
written by several tasks instead of one, and each task writes few, sorted files.

An upsert never edits the target in place while it computes. It stages the new rows, then the
merged content of every touched date, records the staged run in a log, and only then swaps the
staged partitions into the target with a dynamic partition overwrite. If the swap stops midway,
the next run finds the staged run in the log and finishes the swap from the staged files, so
the cutoff is not recomputed from a half-merged target and the result equals one
uninterrupted run. Staging folders and the log start with ``_`` and are ignored by readers. A run
removes its staging once it is done; that of a stopped run stays, also after the next run
finished it.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unifeed.specs import LOAD_COLUMNS, RUNTIME, ReportSpec

MERGE_DIR = "_merge"
MERGE_LOG = "_merge_log"
_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("cutoff", T.LongType()),
    T.StructField("dates", T.StringType()),
    T.StructField("tables", T.StringType()),
])
# Columns that say when and by which load or run a row was written, not what it reports.
_LOAD_FACTS = (*LOAD_COLUMNS, "_last_updated", "_run_id")
_CHANGE_MEASURES = ("clicks", "cost_micros", "conversions")
COMPRESSION = "zstd"  # merges rewrite whole dates, so their files are kept small
TASK = "_task"
TASK_ROWS = 1_000_000  # rows that a task can sort in memory
MIN_TASKS = 32


def _clustered_by(df: DataFrame, cluster_by, partition_by: str = "date") -> DataFrame:
    """Rows grouped by date into write tasks, sorted by the cluster columns inside a task.

    The rebalance lets adaptive execution split a date holding many rows across several
    tasks and pack small dates together, without a sampling pass over the input.
    """
    return df.hint("rebalance", partition_by).sortWithinPartitions(*cluster_by)


def gather_dates(df: DataFrame, date_rows: dict, keys, column: str = "date") -> DataFrame:
    """``df`` shuffled by date, with the number of each row's task in the column ``_task``.

    ``date_rows`` gives the number of rows of every date. Short dates share a task, and a long one is
    spread over several by a hash of ``keys``. So rows with equal keys meet in one task, which may
    choose among them and write its dates without another shuffle.
    """
    size = max(1, min(TASK_ROWS, sum(date_rows.values()) // MIN_TASKS))
    places, before = [], 0
    for date, rows in sorted(date_rows.items(), key=lambda d: (d[0] is None, d[0])):
        places.append((date, before // size, -(-rows // size)))
        before += rows
    tasks = max(first + parts for _, first, parts in places)
    places = df.sparkSession.createDataFrame(places, "_place date, _first int, _parts int")
    task = F.col("_first") + F.pmod(F.xxhash64(*keys), F.col("_parts"))
    return (df.join(F.broadcast(places), F.col(column).eqNullSafe(F.col("_place")))
            .withColumn(TASK, task.cast("int")).drop("_place", "_first", "_parts")
            .repartitionById(tasks, TASK))


def _clustered(df: DataFrame, spec: ReportSpec) -> DataFrame:
    return _clustered_by(df, spec.cluster_by, spec.partition_by)


def write_target(df: DataFrame, path: str, spec: ReportSpec) -> None:
    """Replace the whole target with ``df``, partitioned by date and clustered within a date."""
    (_clustered(df, spec).write.mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .partitionBy(spec.partition_by).parquet(path))


def target_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("parquet").load(path).limit(0).schema
        return True
    except AnalysisException:
        return False


def read_target(spark: SparkSession, path: str, spec: ReportSpec, encoding: str) -> DataFrame:
    """The target's rows with its declared schema and column order."""
    return (spark.read.schema(spec.output_schema(encoding)).parquet(path)
            .select(*spec.output_columns))


def empty_target(spark: SparkSession, spec: ReportSpec, encoding: str) -> DataFrame:
    return spark.createDataFrame([], spec.output_schema(encoding))


def high_water_mark(target: DataFrame, lookback_ms: int, version: str = RUNTIME) -> tuple[int | None, int]:
    """(newest version in the target, cutoff for the next run).

    The cutoff is the newest version minus the look-back, or 0 when the target is empty or
    holds only NULL versions. Only the version column is read.
    """
    newest = target.agg(F.max(version).alias("m")).first()["m"]
    return newest, (newest - lookback_ms if newest is not None else 0)


def _key_condition(keys, null_safe: bool):
    conds = []
    for k in keys:
        left, right = F.col(k), F.col(f"_new_{k}")
        conds.append(left.eqNullSafe(right) if null_safe else left == right)
    return reduce(lambda a, b: a & b, conds)


def merged_partitions(target: DataFrame, new_rows: DataFrame, keys, null_safe: bool = True) -> DataFrame:
    """Target rows whose key does not occur in ``new_rows``, plus all of ``new_rows``.

    With ``null_safe`` a NULL key value matches NULL; without it, a key holding NULL never
    matches, so its rows are inserted again on every run.
    """
    new_keys = new_rows.select(*[F.col(k).alias(f"_new_{k}") for k in keys]).distinct()
    kept = target.join(new_keys, on=_key_condition(keys, null_safe), how="left_anti")
    return kept.unionByName(new_rows)


def _date_filter(dates: list, column: str = "date"):
    present = [d for d in dates if d is not None]
    cond = F.col(column).isin(present) if present else F.lit(False)
    if any(d is None for d in dates):
        cond = cond | F.col(column).isNull()
    return cond


def _read_log(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(_LOG_SCHEMA).json(f"{path}/{MERGE_LOG}")
    except AnalysisException:
        return None


def _append_log(spark: SparkSession, path: str, run_id: str, state: str, cutoff, dates,
                tables: list[str] | None = None) -> None:
    row = (run_id, state, cutoff, json.dumps([None if d is None else d.isoformat() for d in dates]),
           None if tables is None else json.dumps(tables))
    (spark.createDataFrame([row], _LOG_SCHEMA).coalesce(1)
     .write.mode("append").json(f"{path}/{MERGE_LOG}"))


def log_full_load(spark: SparkSession, path: str, tables: list[str] | None = None) -> None:
    """Record that the target holds a complete full load, and of which raw tables.

    Replacing the target drops the record.
    """
    _append_log(spark, path, "full", "full", None, [], tables)


def known_tables(spark: SparkSession, path: str) -> set[str] | None:
    """Raw tables whose history the target holds; None when no run has recorded its tables.

    Runs record only tables that were new to them, so the log has one entry per raw table.
    """
    log = _read_log(spark, path)
    rows = [] if log is None else (
        log.where(F.col("state").isin("full", "done") & F.col("tables").isNotNull())
        .select("tables").collect())
    return {name for r in rows for name in json.loads(r["tables"])} if rows else None


def fully_loaded(spark: SparkSession, path: str) -> bool:
    """Whether a full load of this target has finished; a stopped one leaves a partial target."""
    log = _read_log(spark, path)
    return log is not None and not log.where(F.col("state") == "full").isEmpty()


def pending_merge(spark: SparkSession, path: str):
    """The staged run of this target that has not finished its swap, if any.

    The log grows by two rows per run; only unfinished runs (at most one) reach the driver.
    """
    log = _read_log(spark, path)
    if log is None:
        return None
    done = log.where(F.col("state") == "done").select("run_id")
    staged = (log.where(F.col("state") == "staged").join(done, on="run_id", how="left_anti")
              .collect())
    return staged[-1] if staged else None


class MergeStopped(RuntimeError):
    """Raised when a merge is told to stop after part of its swap (to exercise restarts)."""


@dataclass(frozen=True)
class Layout:
    """Schema and file layout of a date-partitioned table."""

    schema: T.StructType
    partition_by: str
    cluster_by: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @staticmethod
    def of(spec: ReportSpec, encoding: str) -> "Layout":
        return Layout(spec.output_schema(encoding), spec.partition_by, spec.cluster_by)


def _laid_out(content: DataFrame, layout: Layout, gathered: bool) -> DataFrame:
    """The table's columns, in the order in which tasks write them."""
    rows = content.select(*layout.columns)
    return (rows.sortWithinPartitions(*layout.cluster_by) if gathered
            else _clustered_by(rows, layout.cluster_by, layout.partition_by))


def _swap(spark: SparkSession, path: str, layout: Layout, run_id: str, dates: list,
          groups: int, stop_after: int | None) -> None:
    staged = f"{path}/{MERGE_DIR}/{run_id}/merged"
    ordered = sorted(dates, key=lambda d: (d is None, d))
    groups = max(1, min(groups, len(ordered) or 1))
    size = -(-len(ordered) // groups) if ordered else 0
    chunks = [ordered[i:i + size] for i in range(0, len(ordered), size)] if ordered else []
    for i, chunk in enumerate(chunks):
        if stop_after is not None and i >= stop_after:
            raise MergeStopped(f"merge {run_id} stopped after {i} of {len(chunks)} groups")
        part = (spark.read.schema(layout.schema).parquet(staged)
                .where(_date_filter(chunk, layout.partition_by)).select(*layout.columns))
        (part.sortWithinPartitions(*layout.cluster_by).write.mode("overwrite")
         .option("compression", COMPRESSION)
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(layout.partition_by).parquet(path))


def finish_pending(spark: SparkSession, path: str, layout: Layout, groups: int = 1) -> dict | None:
    """Complete a staged run left unfinished; returns its record, or None when there is none."""
    run = pending_merge(spark, path)
    if run is None:
        return None
    dates = [None if d is None else dt.date.fromisoformat(d) for d in json.loads(run["dates"])]
    _swap(spark, path, layout, run["run_id"], dates, groups, None)
    if target_exists(spark, _staged_changes(path, run["run_id"])):
        _publish_changes(spark, path, run["run_id"])
    _append_log(spark, path, run["run_id"], "done", run["cutoff"], dates,
                None if run["tables"] is None else json.loads(run["tables"]))
    return {"run_id": run["run_id"], "cutoff": run["cutoff"], "dates": dates}


def _drop_staging(spark: SparkSession, path: str, run_id: str) -> None:
    """Remove the staging folder of a finished run; only for runs that the caller started itself."""
    staging = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{MERGE_DIR}/{run_id}")
    staging.getFileSystem(spark._jsc.hadoopConfiguration()).delete(staging, True)


def changes_path(path: str) -> str:
    """Table of the changes that tracked upserts made to a target, one partition per run."""
    return f"{path.rstrip('/')}_changes"


def _staged_changes(path: str, run_id: str) -> str:
    return f"{path}/{MERGE_DIR}/{run_id}/changes"


def _publish_changes(spark: SparkSession, path: str, run_id: str) -> None:
    """Copy a run's staged changes to the change table; copying them again changes nothing."""
    (spark.read.parquet(_staged_changes(path, run_id))
     .write.mode("overwrite").parquet(f"{changes_path(path)}/run_id={run_id}"))


def changed_keys(old: DataFrame, new: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Merge keys of ``new`` whose rows differ from those in ``old``, with sums before and after.

    The rows of a key are compared as bags: each distinct row counts as often as it occurs. Load and
    audit columns are left out, so a key that was only loaded again is not listed. Equal rows are
    counted before keys are grouped, so many copies of one row are no burden to a task.
    """
    compared = [c for c in new.columns if c not in _LOAD_FACTS]
    sides = [df.select(*compared, F.lit(before).alias("n_old"), F.lit(1 - before).alias("n_new"))
             for df, before in ((old, 1), (new, 0))]
    rows = (sides[0].unionByName(sides[1]).groupBy(*compared)
            .agg(F.sum("n_old").alias("n_old"), F.sum("n_new").alias("n_new")))
    sums = [F.sum(F.when(F.col(f"n_{side}") > 0, F.col(m) * F.col(f"n_{side}"))).alias(f"{side}_{m}")
            for m in _CHANGE_MEASURES for side in ("old", "new")]
    return (rows.groupBy(*key)
            .agg(F.bool_or(F.col("n_old") != F.col("n_new")).alias("differs"),
                 F.sum("n_old").alias("n_old"), F.sum("n_new").alias("n_new"), *sums)
            .where("differs and n_new > 0")
            .select(*key, F.when(F.col("n_old") == 0, "inserted").otherwise("updated").alias("change"),
                    *[f"{side}_{m}" for m in _CHANGE_MEASURES for side in ("old", "new")]))


def read_changes(spark: SparkSession, path: str, spec: ReportSpec, encoding: str) -> DataFrame:
    """The changes of every tracked upsert of a target, with the ``run_id`` that made them."""
    types = {f.name: f.dataType.simpleString() for f in spec.output_schema(encoding)}
    columns = [*[f"{k} {types[k]}" for k in spec.merge_key], "change string",
               *[f"{side}_{m} {types[m]}" for m in _CHANGE_MEASURES for side in ("old", "new")],
               "run_id string"]
    schema = ", ".join(columns)
    if not target_exists(spark, changes_path(path)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(changes_path(path))


def replace_partitions(spark: SparkSession, content: DataFrame, path: str, layout: Layout,
                       dates: list, cutoff=None, groups: int = 1,
                       stop_after: int | None = None, run_id: str | None = None,
                       tables: list[str] | None = None, changes: DataFrame | None = None,
                       gathered: bool = False) -> dict:
    """Replace the given date partitions of a table with ``content``, restartably.

    ``gathered`` content has few dates in each task already and is written without a shuffle.

    ``tables`` are recorded as held by the table once the run is done, and ``changes`` are added to
    its change table.

    ``content`` must hold the complete new rows of exactly those dates. It is written to a
    staging folder and logged before any partition of the table changes; see
    :func:`finish_pending` for the restart.
    """
    started_here = run_id is None
    run_id = run_id or uuid.uuid4().hex[:16]
    if dates:
        (_laid_out(content, layout, gathered).write.mode("overwrite")
         .option("compression", COMPRESSION)
         .partitionBy(layout.partition_by).parquet(f"{path}/{MERGE_DIR}/{run_id}/merged"))
    if changes is not None:
        changes.write.mode("overwrite").parquet(_staged_changes(path, run_id))
    _append_log(spark, path, run_id, "staged", cutoff, dates, tables)
    if dates:
        _swap(spark, path, layout, run_id, dates, groups, stop_after)
    if changes is not None:
        _publish_changes(spark, path, run_id)
    _append_log(spark, path, run_id, "done", cutoff, dates, tables)
    if started_here:
        _drop_staging(spark, path, run_id)
    return {"run_id": run_id, "cutoff": cutoff, "dates": dates}


def overwrite_partitions(content: DataFrame, path: str, layout: Layout, gathered: bool = False) -> None:
    """Replace the date partitions present in ``content`` directly (dynamic overwrite).

    For tables derived from another table: a stop midway is repaired by deriving the same
    partitions again, so no staging is needed. ``gathered`` content, such as rows read from another
    table with a folder for each date, is written without a shuffle.
    """
    (_laid_out(content, layout, gathered).write.mode("overwrite")
     .option("compression", COMPRESSION).option("partitionOverwriteMode", "dynamic")
     .partitionBy(layout.partition_by).parquet(path))


def rows_by_date(df: DataFrame, column: str = "date") -> dict:
    """Number of rows of each date of ``df``: one small row a day, so safe to collect."""
    return {r[column]: r["n"] for r in df.groupBy(column).agg(F.count("*").alias("n")).collect()}


def touched_dates(df: DataFrame, column: str = "date") -> list:
    """Distinct dates of ``df``: at most one value per calendar day, so safe to collect."""
    return [r[column] for r in df.select(column).distinct().collect()]


def read_partitions(spark: SparkSession, path: str, layout: Layout, dates: list) -> DataFrame:
    """Rows of the given date partitions (pruned at listing time); empty when the table is new."""
    if not target_exists(spark, path):
        return spark.createDataFrame([], layout.schema)
    return (spark.read.schema(layout.schema).parquet(path)
            .where(_date_filter(dates, layout.partition_by)).select(*layout.columns))


class DuplicateKeyError(ValueError):
    """The new rows of an upsert hold one merge key more than once."""


def merge_into(spark: SparkSession, new_rows: DataFrame, path: str, spec: ReportSpec,
               encoding: str, cutoff=None, null_safe: bool = True, groups: int = 1,
               stop_after: int | None = None, on_duplicate: str = "replace",
               tables: list[str] | None = None, track_changes: bool = False) -> dict:
    """Upsert ``new_rows`` into the target on the report's merge key.

    Every target row whose key occurs in the new rows is replaced by all new rows of that key;
    other new rows are inserted; dates without new rows keep their files untouched. With
    ``on_duplicate="error"`` the upsert stops before changing anything when the new rows hold
    a merge key more than once (ties, or several tables sharing a key). ``tables`` names raw tables
    that the target holds from now on. With ``track_changes`` the keys whose rows changed are added
    to the table that :func:`read_changes` reads.
    """
    if track_changes and not null_safe:
        raise ValueError("changes can only be tracked where NULL key values match")
    if on_duplicate not in ("replace", "error"):
        raise ValueError(f"on_duplicate must be 'replace' or 'error', not {on_duplicate!r}")
    layout = Layout.of(spec, encoding)
    run_id = uuid.uuid4().hex[:16]
    # Materialize the new rows once, so the date list, the merge and the write see the same rows.
    new_path = f"{path}/{MERGE_DIR}/{run_id}/new"
    new_rows.select(*layout.columns).write.mode("overwrite").parquet(new_path)
    staged_new = spark.read.schema(layout.schema).parquet(new_path)
    if on_duplicate == "error":
        dup = (staged_new.groupBy(*spec.merge_key).count().where(F.col("count") > 1)
               .limit(1).collect())
        if dup:
            raise DuplicateKeyError(f"merge key held {dup[0]['count']} times: "
                                    f"{[dup[0][k] for k in spec.merge_key]}")
    dates = touched_dates(staged_new)
    touched = read_target(spark, path, spec, encoding).where(_date_filter(dates))
    merged = merged_partitions(touched, staged_new, spec.merge_key, null_safe)
    changes = changed_keys(touched, staged_new, spec.merge_key) if track_changes else None
    done = replace_partitions(spark, merged, path, layout, dates, cutoff, groups, stop_after,
                              run_id=run_id, tables=tables, changes=changes)
    _drop_staging(spark, path, run_id)
    return done
