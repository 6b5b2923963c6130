"""The unified report pipeline: discover, read, flatten, keep the newest load, attach rates,
tag and stamp; then full load, incremental upsert or refresh of a date-partitioned target.

One lazy plan per report: the family filter and the load-time cutoff reach the Parquet scan,
the flatten is a chain of generators in one stage, the newest-load rule costs one shuffle of
the rows (plus a pre-aggregated shuffle of keys), and the rate dimension is broadcast.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unifeed.functions.columns import tag_columns
from unifeed.operators.currency import attach_last_rates, attach_rates
from unifeed.operators.dedup import keep_one, latest_batch
from unifeed.operators.flatten import flatten, flatten_keys
from unifeed.operators.quarantine import malformed_cells
from unifeed.sources.catalog import RAW_NAMESPACES, family_names, restrict_to_family
from unifeed.sources.feeds import read_feed, read_tables
from unifeed.sources.sinks import (Layout, finish_pending, fully_loaded, high_water_mark,
                                   known_tables, log_full_load, merge_into, read_target,
                                   target_exists, write_target)
from unifeed.session import shared_root
from unifeed.sources.warehouse import Warehouse
from unifeed.specs import (BATCH_ID, JSON, LOAD_INPUT, LOOKBACK_MS, NATIVE, RUNTIME, SOURCE,
                           ReportSpec)


@dataclass(frozen=True)
class BuildOptions:
    """How a report is built.

    ``rates``: attach exchange rates (conversion switch). ``brand_position`` and
    ``store_position``: 0-based table-name tokens, or None to use the defaults instead.
    ``ties``: ``"keep"`` keeps every row of the newest batch; ``"one"`` keeps one row per key
    by a total order. ``check_unique_rates``: fail when a day and currency have several rate
    rows. ``run_time``: the ``_last_updated`` stamp, fixed for the whole run. ``namespace``:
    catalog and schema whose raw tables are read, unless it is the encoding's usual one.
    """

    encoding: str = NATIVE
    rates: bool = True
    brand_position: int | None = 0
    store_position: int | None = 1
    default_brand: str = ""
    default_store: str = ""
    run_id: str = "manual"
    ties: str = "keep"
    check_unique_rates: bool = False
    run_time: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc))
    namespace: tuple[str, str] | None = None

    @property
    def raw_namespace(self) -> tuple[str, str]:
        return self.namespace or RAW_NAMESPACES[self.encoding]


def family_feed(wh: Warehouse, spec: ReportSpec, encoding: str, cutoff: int | None = None,
                before: int | None = None, namespace: tuple[str, str] | None = None,
                whole: list[str] | None = None) -> DataFrame:
    """Raw rows of the report's family tables, optionally limited by load time.

    ``cutoff`` keeps runtimes at or after it (an incremental run), ``before`` keeps runtimes
    below it (the feed as it stood at that time); either one drops NULL runtimes. The cutoff does
    not apply to the tables named in ``whole``, which one scan reads along with the others.
    """
    namespace = namespace or RAW_NAMESPACES[encoding]
    if wh.raw_tables:
        names = family_names(wh.catalog(), spec, namespace)
        raw = read_tables(wh.spark, wh.raw_tables, names, spec, encoding)
    else:
        raw = read_feed(wh.spark, wh.feed_path(spec, encoding), spec, encoding)
        raw = restrict_to_family(raw, wh.catalog(), spec, namespace)
    runtime = F.col(LOAD_INPUT[encoding][RUNTIME])
    if cutoff is not None:
        recent = runtime >= F.lit(cutoff)
        raw = raw.where(recent | F.col(SOURCE).isin(whole) if whole else recent)
    if before is not None:
        raw = raw.where(runtime < F.lit(before))
    return raw


def default_nulls(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace NULLs in the given columns with their defaults."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def ranked_order(spec: ReportSpec) -> list[str]:
    """Total order for keeping one row: runtime, batch id, table, then the output columns."""
    return [RUNTIME, BATCH_ID, SOURCE, *spec.report_columns, "_feed_user_id"]


def newest_rows(raw: DataFrame, spec: ReportSpec, encoding: str, ties: str = "keep",
                apply_defaults: bool = True) -> DataFrame:
    """Flat rows of the newest load per source table and raw key, with NULL defaults applied.

    Ranking uses raw values, defaults come afterwards, so a NULL id and a 0 id rank apart.
    """
    keys = (SOURCE, *spec.raw_key)
    flat = flatten(raw, spec, encoding)
    if ties == "keep":
        if encoding == JSON:
            # Parsing dominates JSON feeds: parse once, cut the lineage in the shared checkpoint
            # folder, and let both sides of the newest-load rule read the parsed rows.
            shared_root(raw.sparkSession)
            flat = flat.checkpoint(eager=True)
            pairs = flat.select(*keys, RUNTIME)
        else:
            pairs = flatten_keys(raw, spec, encoding, spec.raw_key, extra=(SOURCE, RUNTIME))
        kept = latest_batch(flat, keys, RUNTIME, key_rows=pairs)
    elif ties == "one":
        kept = keep_one(flat, keys, ranked_order(spec))
    else:
        raise ValueError(f"ties must be 'keep' or 'one', not {ties!r}")
    return default_nulls(kept, spec.null_defaults(encoding)) if apply_defaults else kept


def finish_rows(rows: DataFrame, spec: ReportSpec, rates: DataFrame | None,
                options: BuildOptions) -> DataFrame:
    """Attach rates, name tags and audit columns, in output column order."""
    if spec.last_rate_days is None:
        out = attach_rates(rows, rates, options.check_unique_rates)
    else:
        out = attach_last_rates(rows, rates, spec.last_rate_days)
    out = out.withColumns(tag_columns(SOURCE, options.brand_position, options.store_position,
                                      options.default_brand, options.default_store))
    out = out.withColumns({
        "_last_updated": F.lit(options.run_time).cast("timestamp"),
        "_run_id": F.lit(options.run_id).cast("string"),
    })
    return out.select(*spec.output_columns)


def build_report(wh: Warehouse, spec: ReportSpec, options: BuildOptions = BuildOptions(),
                 cutoff: int | None = None, before: int | None = None,
                 whole: list[str] | None = None) -> DataFrame:
    """The report's rows (lazy), from the family tables of ``options.encoding``.

    See :func:`family_feed` for ``cutoff``, ``before`` and ``whole``.
    """
    raw = family_feed(wh, spec, options.encoding, cutoff, before, options.namespace, whole)
    rows = newest_rows(raw, spec, options.encoding, options.ties)
    rates = wh.rates() if options.rates else None
    return finish_rows(rows, spec, rates, options)


def quarantine_path(target_path: str) -> str:
    return f"{target_path.rstrip('/')}_quarantine"


def write_quarantine(wh: Warehouse, spec: ReportSpec, target_path: str, cutoff=None,
                     before=None, mode: str = "overwrite",
                     namespace: tuple[str, str] | None = None,
                     whole: list[str] | None = None) -> None:
    """Set aside the unparseable JSON cells of the rows a JSON build reads.

    Appending skips cells that an earlier run over the same loads has set aside already.
    """
    raw = family_feed(wh, spec, JSON, cutoff, before, namespace, whole)
    cells = malformed_cells(raw, spec.arrays, wh.feed_name(spec, JSON))
    if mode == "append" and target_exists(wh.spark, quarantine_path(target_path)):
        known = wh.spark.read.schema(cells.schema).parquet(quarantine_path(target_path))
        cells = cells.exceptAll(known.select(*cells.columns))
    cells.write.mode(mode).parquet(quarantine_path(target_path))


def full_load(wh: Warehouse, spec: ReportSpec, target_path: str,
              options: BuildOptions = BuildOptions(), before: int | None = None) -> DataFrame:
    """Build the report from all history and replace the target; returns the stored rows."""
    write_target(build_report(wh, spec, options, before=before), target_path, spec)
    if options.encoding == JSON:
        write_quarantine(wh, spec, target_path, before=before, namespace=options.namespace)
    log_full_load(wh.spark, target_path, family_names(wh.catalog(), spec, options.raw_namespace))
    return read_target(wh.spark, target_path, spec, options.encoding)


@dataclass(frozen=True)
class RefreshResult:
    mode: str
    cutoff: int | None
    target_path: str


def incremental_load(wh: Warehouse, spec: ReportSpec, target_path: str,
                     options: BuildOptions = BuildOptions(), before: int | None = None,
                     lookback_ms: int = LOOKBACK_MS, null_safe: bool = True, groups: int = 1,
                     stop_after: int | None = None, on_duplicate: str = "replace",
                     track_changes: bool = False) -> RefreshResult:
    """One incremental run: cutoff from the target, rebuild of recent loads, key upsert.

    Raw tables that the catalog has listed since the target's last run bring their whole history,
    not just recent loads. With ``track_changes`` the run also lists the keys it changed.

    A run that stopped after staging is finished first, with the cutoff it recorded, instead
    of starting a new one.
    """
    pending = finish_pending(wh.spark, target_path, Layout.of(spec, options.encoding), groups)
    if pending is not None:
        return RefreshResult("incremental", pending["cutoff"], target_path)
    _, cutoff = high_water_mark(read_target(wh.spark, target_path, spec, options.encoding),
                                lookback_ms)
    known = known_tables(wh.spark, target_path)
    names = family_names(wh.catalog(), spec, options.raw_namespace)
    added = [] if known is None else sorted(set(names) - known)
    if options.encoding == JSON:  # first, since a stopped merge is finished without a new build
        write_quarantine(wh, spec, target_path, cutoff=cutoff, before=before, mode="append",
                         namespace=options.namespace, whole=added)
    new_rows = build_report(wh, spec, options, cutoff=cutoff, before=before, whole=added)
    merge_into(wh.spark, new_rows, target_path, spec, options.encoding, cutoff=cutoff,
               null_safe=null_safe, groups=groups, stop_after=stop_after,
               on_duplicate=on_duplicate, tables=added or None, track_changes=track_changes)
    return RefreshResult("incremental", cutoff, target_path)


def refresh(wh: Warehouse, spec: ReportSpec, target_path: str,
            options: BuildOptions = BuildOptions(), full_refresh: bool = False,
            **incremental) -> RefreshResult:
    """Full load when no full load of the target has finished or one is asked for, else incremental."""
    if full_refresh or not fully_loaded(wh.spark, target_path):
        full_load(wh, spec, target_path, options)
        return RefreshResult("full", None, target_path)
    return incremental_load(wh, spec, target_path, options, **incremental)


def refresh_reports(wh: Warehouse, target_root: str, enabled=("campaign", "shopping"),
                    options: BuildOptions = BuildOptions(), full_refresh: bool = False) -> list[dict]:
    """Refresh every enabled report into ``target_root``: build a missing target, otherwise
    run incrementally. Returns, per report, the mode, the cutoff used and the target's size.
    """
    from unifeed.specs import REPORTS
    out = []
    for name in enabled:
        spec = REPORTS[name]
        path = f"{target_root.rstrip('/')}/{spec.output_table}"
        result = refresh(wh, spec, path, options, full_refresh)
        rows = read_target(wh.spark, path, spec, options.encoding).count()
        out.append({"report": name, "mode": result.mode, "cutoff": result.cutoff,
                    "target_rows": rows})
    return out


def month_starts_after(first_bound: dt.datetime, last_ms: int) -> list[int]:
    """Epoch ms of successive month starts from ``first_bound`` through the first one past
    ``last_ms`` (UTC)."""
    bounds, current = [], first_bound.replace(tzinfo=dt.timezone.utc)
    while True:
        ms = int(current.timestamp() * 1000)
        bounds.append(ms)
        if ms > last_ms:
            return bounds
        year, month = divmod(current.month, 12)
        current = current.replace(year=current.year + year, month=month + 1)


def backfill_by_month(wh: Warehouse, spec: ReportSpec, target_path: str, first_bound: dt.datetime,
                      options: BuildOptions = BuildOptions()) -> list[RefreshResult]:
    """Replay history month by month: a full load of loads before ``first_bound``, then one
    incremental run per following month over the loads before that month's end."""
    rt = LOAD_INPUT[options.encoding][RUNTIME]
    last = family_feed(wh, spec, options.encoding, namespace=options.namespace).agg(F.max(rt)).first()[0]
    bounds = month_starts_after(first_bound, last if last is not None else 0)
    full_load(wh, spec, target_path, options, before=bounds[0])
    results = [RefreshResult("full", None, target_path)]
    for bound in bounds[1:]:
        results.append(incremental_load(wh, spec, target_path, options, before=bound))
    return results
