"""Audits of the raw feeds and the catalog, run before or beside a load.

They read every raw row, so each is one scan with filters and projections pushed into it,
followed by a grouped aggregate that combines on the map side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unifeed.functions import json as J
from unifeed.functions.columns import (MS_PER_HOUR, date_start_millis, datetime_add_millis,
                                       epoch_ms_to_timestamp, utc_date_of_millis)
from unifeed.operators.currency import ambiguous_rates, load_rates
from unifeed.operators.flatten import unnest_child_json, unnest_json
from unifeed.operators.joins import bounded_broadcast
from unifeed.operators.quarantine import malformed_cells
from unifeed.operators.timezones import shift_to_local
from unifeed.plans.inputs import flat_rows, per_feed, report_rows
from unifeed.plans.reports import BuildOptions, family_feed, full_load
from unifeed.session import new_work_dir
from unifeed.sources.catalog import RAW_NAMESPACES, family_tables
from unifeed.sources.feeds import check_schema, read_feed
from unifeed.sources.sinks import empty_target
from unifeed.sources.warehouse import Warehouse
from unifeed.specs import (CAMPAIGN, FEED_TABLES, JSON, LOAD_INPUT, LOOKBACK_MS, NATIVE,
                           REPORTS, SHOPPING)

# Load time (2025-07-01 00:00 UTC) of the snapshot whose high-water mark is reported.
SNAPSHOT_MS = 1_751_328_000_000
# Load-time cutoff (2025-06-01 00:00 UTC) whose reads are counted per raw table.
SINCE_CUTOFF_MS = 1_748_736_000_000


def _load(encoding: str, name: str) -> str:
    return LOAD_INPUT[encoding][name]


def discover_feed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw tables each report reads, per encoding, with the tags taken from their names."""
    catalog = Warehouse(spark, data_dir).catalog()
    frames = [family_tables(catalog, spec, RAW_NAMESPACES[enc])
              .select(F.lit(spec.name).alias("report"), F.lit(enc).alias("encoding"),
                      "table_catalog", "table_schema", "table_name", "table_name_lower",
                      "brand", "store")
              for spec in REPORTS.values() for enc in (NATIVE, JSON)]
    return reduce(DataFrame.unionByName, frames)


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def validate_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and counts of rows lacking what the reports need, per feed and raw table.

    Fails before reading any rows when a feed's schema lacks a field a report needs.
    """
    wh = Warehouse(spark, data_dir)

    def native(feed, spec, enc):
        path = wh.feed_path(spec, enc)
        check_schema(spark.read.parquet(path).schema, spec, enc, feed)
        schema = ("source_table string, _feed_batch_runtime bigint, "
                  "metrics array<struct<clicks: bigint>>, segments array<struct<date: date>>, "
                  "campaign array<struct<id: bigint>>")
        raw = spark.read.schema(schema).parquet(path)
        return raw.groupBy("source_table").agg(
            F.count(F.lit(1)).alias("rows"),
            _count_if(F.col("_feed_batch_runtime").isNull()).alias("null_runtime_rows"),
            _count_if(F.coalesce(F.size("metrics"), F.lit(-1)) <= 0).alias("no_metrics_rows"),
            _count_if(~F.coalesce(F.exists("segments", lambda e: e["date"].isNotNull()),
                                  F.lit(False))).alias("no_date_rows"),
            _count_if(~F.coalesce(F.exists("campaign", lambda e: e["id"].isNotNull()),
                                  F.lit(False))).alias("null_campaign_id_rows"),
            F.lit(0).cast("long").alias("unparseable_rows"),
        ).withColumn("feed", F.lit(feed))

    def json(feed, spec, enc):
        path = wh.feed_path(spec, enc)
        check_schema(spark.read.parquet(path).schema, spec, enc, feed)
        raw = spark.read.parquet(path).select("source_table", *spec.arrays,
                                              _load(enc, "_feed_batch_runtime"))
        bad = reduce(lambda a, b: a | b, [J.is_unparseable(c) for c in spec.arrays])
        parsed = raw.withColumn("_bad", bad).withColumns({c: J.parse(c) for c in spec.arrays})
        ok = ~F.col("_bad")
        dates = F.transform(J.elements("segments"), lambda e: J.field(e, "date", "date"))
        ids = F.transform(J.elements("campaign"), lambda e: J.field(e, "id", "string"))
        return parsed.groupBy("source_table").agg(
            F.count(F.lit(1)).alias("rows"),
            _count_if(ok & F.col(_load(enc, "_feed_batch_runtime")).isNull())
            .alias("null_runtime_rows"),
            _count_if(ok & (J.element_count("metrics") == 0)).alias("no_metrics_rows"),
            _count_if(ok & ~F.coalesce(F.exists(dates, lambda d: d.isNotNull()), F.lit(False)))
            .alias("no_date_rows"),
            _count_if(ok & ~F.coalesce(F.exists(ids, lambda i: i.isNotNull()), F.lit(False)))
            .alias("null_campaign_id_rows"),
            _count_if(F.col("_bad")).alias("unparseable_rows"),
        ).withColumn("feed", F.lit(feed))

    out = per_feed(wh, lambda feed, spec, enc: native(feed, spec, enc) if enc == NATIVE
                   else json(feed, spec, enc))
    return out.select("feed", "source_table", "rows", "null_runtime_rows", "no_metrics_rows",
                      "no_date_rows", "null_campaign_id_rows", "unparseable_rows")


def rate_ambiguity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate days where one quoted currency has several rate rows."""
    return ambiguous_rates(Warehouse(spark, data_dir).rates())


def missing_rate_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days and currencies that fall back to rate 1.0 because no rate row exists."""
    wh = Warehouse(spark, data_dir)
    frames = []
    for spec in (CAMPAIGN, SHOPPING):
        frames.append(report_rows(wh, spec)
                      .where(F.col("currency_code").isNotNull() & F.col("date").isNotNull())
                      .groupBy("currency_code", "date").agg(F.count(F.lit(1)).alias("report_rows"))
                      .withColumn("report", F.lit(spec.name)))
    days = reduce(DataFrame.unionByName, frames)
    quoted = bounded_broadcast(load_rates(wh.rates())
                               .select(F.col("date"), F.col("to_currency_code").alias("currency_code"))
                               .distinct())
    return (days.join(quoted, on=["date", "currency_code"], how="left_anti")
            .select("report", "currency_code", "date", "report_rows"))


def flatten_campaign_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw campaign row flattened (outer), without dedup, for load audits."""
    return flat_rows(Warehouse(spark, data_dir), CAMPAIGN)


def flatten_shopping_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw shopping row flattened (outer), without dedup."""
    return flat_rows(Warehouse(spark, data_dir), SHOPPING)


def flatten_campaign_json(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every JSON campaign row parsed and flattened (inner).

    Unparseable cells are written to the table ``quarantine``, with their raw table, batch and text;
    where none is named, to a new one under the session's checkpoint folder.
    """
    wh = Warehouse(spark, data_dir)
    raw = read_feed(spark, wh.feed_path(CAMPAIGN, JSON), CAMPAIGN, JSON)
    quarantine = quarantine or new_work_dir(spark, "campaign_feed_json_quarantine")
    malformed_cells(raw, CAMPAIGN.arrays, FEED_TABLES[(CAMPAIGN.name, JSON)]) \
        .write.mode("overwrite").parquet(quarantine)
    return flat_rows(wh, CAMPAIGN, encoding=JSON)


def campaign_labels_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign labels from the JSON feed; campaigns without labels give no row."""
    wh = Warehouse(spark, data_dir)
    raw = spark.read.parquet(wh.feed_path(CAMPAIGN, JSON)).select(
        "source_table", F.col(_load(JSON, "_feed_batch_id")).alias("_feed_batch_id"),
        "segments", "campaign")
    first_date = J.field(F.try_element_at(J.elements(J.parse("segments")), F.lit(1)), "date", "date")
    raw = raw.withColumn("date", first_date).drop("segments")
    camp = unnest_json(raw, "campaign")
    labels = unnest_child_json(camp, "_e_campaign", "labels", "_label")
    return labels.select("source_table", "_feed_batch_id", "date",
                         J.field("_e_campaign", "id", "string").alias("campaign_id"),
                         J.field("_e_campaign", "name", "string").alias("campaign_name"),
                         J.field("_label", "name", "string").alias("label_name"))


def target_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next incremental run's cutoff for a loaded target and for an empty one."""
    wh = Warehouse(spark, data_dir)
    loaded = full_load(wh, CAMPAIGN, new_work_dir(spark, CAMPAIGN.output_table), BuildOptions(),
                       before=SNAPSHOT_MS)
    empty = empty_target(spark, CAMPAIGN, NATIVE)

    def mark(df, name):
        newest = F.max("_feed_batch_runtime")
        return df.agg(F.lit(name).alias("target"), newest.alias("max_runtime"),
                      F.coalesce(newest - F.lit(LOOKBACK_MS), F.lit(0)).cast("long")
                      .alias("cutoff"))

    return mark(loaded, "loaded").unionByName(mark(empty, "empty"))


def rows_since_cutoff(spark: SparkSession, data_dir: str, cutoff: int = SINCE_CUTOFF_MS) -> DataFrame:
    """Per raw campaign table, the raw rows an incremental run with ``cutoff`` would read."""
    raw = family_feed(Warehouse(spark, data_dir), CAMPAIGN, NATIVE, cutoff=cutoff)
    rt = "_feed_batch_runtime"
    return raw.groupBy("source_table").agg(F.count(F.lit(1)).alias("raw_rows"),
                                           F.min(rt).alias("min_runtime"),
                                           F.max(rt).alias("max_runtime"))


def _load_columns(wh: Warehouse, feed: str, spec, enc) -> DataFrame:
    df = wh.table(feed)
    return df.select(F.lit(feed).alias("feed"), "source_table",
                     F.col(_load(enc, "_feed_batch_id")).cast("long").alias("batch_id"),
                     F.col(_load(enc, "_feed_user_id")).cast("long").alias("user_id"),
                     F.col(_load(enc, "_feed_batch_runtime")).cast("long").alias("batch_runtime"))


def feed_load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every load batch of the four feeds, with one spelling of the load columns."""
    wh = Warehouse(spark, data_dir)
    loads = per_feed(wh, lambda feed, spec, enc: _load_columns(wh, feed, spec, enc))
    return (loads.groupBy("feed", "source_table", "batch_id", "user_id", "batch_runtime")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("feed", "source_table", "batch_id", "user_id", "batch_runtime",
                    epoch_ms_to_timestamp("batch_runtime").alias("batch_time"), "rows"))


def _batches(wh: Warehouse, spec) -> DataFrame:
    return (wh.spark.read.parquet(wh.feed_path(spec, NATIVE))
            .select("source_table", "_feed_batch_id", "_feed_batch_runtime")
            .where(F.col("_feed_batch_runtime").isNotNull()).distinct())


def batch_retention_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each campaign load batch, the time one calendar month after its load."""
    batches = _batches(Warehouse(spark, data_dir), CAMPAIGN)
    return batches.select("source_table", "_feed_batch_id", "_feed_batch_runtime",
                          epoch_ms_to_timestamp("_feed_batch_runtime").alias("batch_time"),
                          datetime_add_millis("_feed_batch_runtime", 1, "MONTH").alias("expires_at"))


def local_batch_times(spark: SparkSession, data_dir: str,
                      namespace: str = "adwarehouse.raw_feeds") -> DataFrame:
    """Each native batch's load time shifted by its raw table's configured hour offset."""
    wh = Warehouse(spark, data_dir)
    batches = (_batches(wh, CAMPAIGN).unionByName(_batches(wh, SHOPPING)).distinct()
               .withColumn("batch_time", epoch_ms_to_timestamp("_feed_batch_runtime")))
    local = shift_to_local(batches, wh.timezones(), ["batch_time"], namespace, suffix="_local")
    return local.select("source_table", "_feed_batch_id", "_feed_batch_runtime", "batch_time",
                        "offset_hours", F.col("batch_time_local").alias("local_time"))


def quarantine_malformed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON-feed cells that cannot be parsed, written to their own table and read back."""
    wh = Warehouse(spark, data_dir)
    cells = reduce(DataFrame.unionByName, [
        malformed_cells(spark.read.parquet(wh.feed_path(spec, JSON)), spec.arrays,
                        FEED_TABLES[(spec.name, JSON)]) for spec in (CAMPAIGN, SHOPPING)])
    path = new_work_dir(spark, "json_quarantine")
    cells.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _last_report_date(spec, enc) -> F.Column:
    if enc == NATIVE:
        return F.array_max(F.transform("segments", lambda e: e["date"]))
    return F.array_max(F.transform(J.elements(J.parse("segments")),
                                   lambda e: J.field(e, "date", "date")))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table of every feed: last load, last report date and load volume."""
    wh = Warehouse(spark, data_dir)

    def build(feed, spec, enc):
        df = wh.table(feed)
        rt = F.col(_load(enc, "_feed_batch_runtime"))
        return (df.select("source_table", rt.alias("rt"),
                          F.col(_load(enc, "_feed_batch_id")).alias("bid"),
                          _last_report_date(spec, enc).alias("d"))
                .groupBy("source_table")
                .agg(F.count(F.lit(1)).alias("raw_rows"),
                     F.countDistinct("bid").alias("batches"),
                     F.max("rt").alias("last_runtime"),
                     F.max("d").alias("last_report_date"))
                .withColumn("feed", F.lit(feed)))

    out = per_feed(wh, build)
    return out.select("feed", "source_table", "raw_rows", "batches", "last_runtime",
                      "last_report_date",
                      F.datediff(utc_date_of_millis("last_runtime"), F.col("last_report_date"))
                      .cast("int").alias("lag_days"))


def row_fingerprint(df: DataFrame) -> list:
    """Two 64-bit hashes of a row's canonical JSON text (field names included, so a NULL in
    one column cannot be confused with a NULL in another). Equal rows always share the pair;
    unequal rows share it with probability about 2^-128 per pair of rows.
    """
    text = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    return [F.xxhash64(F.lit("unifeed-row-a"), text).alias("_fp_a"),
            F.xxhash64(F.lit("unifeed-row-b"), text).alias("_fp_b")]


def duplicate_load_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated raw rows per raw table of each feed, a sign of double loads.

    Rows are grouped by a 128-bit fingerprint instead of their full content, so the shuffle
    carries a few bytes per distinct row; copies combine on the map side before it.
    """
    wh = Warehouse(spark, data_dir)

    def build(feed, spec, enc):
        df = wh.table(feed)
        groups = (df.select("source_table", *row_fingerprint(df))
                  .groupBy("source_table", "_fp_a", "_fp_b").agg(F.count(F.lit(1)).alias("_n")))
        return (groups.groupBy("source_table")
                .agg(F.sum("_n").alias("raw_rows"), F.count(F.lit(1)).alias("distinct_rows"))
                .withColumn("feed", F.lit(feed)))

    out = per_feed(wh, build)
    return out.select("feed", "source_table", "raw_rows", "distinct_rows",
                      (F.col("raw_rows") - F.col("distinct_rows")).alias("repeated_rows"))


def store_currency_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each native raw table reports a single account currency.

    A table whose rows name no customer at all is listed too, without codes.
    """
    wh = Warehouse(spark, data_dir)

    def build(feed, spec, enc):
        df = spark.read.schema("source_table string, customer array<struct<currency_code: string>>") \
            .parquet(wh.path(feed))
        cur = df.select("source_table", F.posexplode_outer("customer").alias("place", "c")) \
            .select("source_table", "place", F.col("c.currency_code").alias("code"))
        return (cur.groupBy("source_table")
                .agg(F.array_sort(F.collect_set("code")).alias("codes"),
                     _count_if(F.col("place").isNotNull() & F.col("code").isNull()).alias("null_codes"))
                .withColumn("feed", F.lit(feed)))

    out = per_feed(wh, build, encodings=(NATIVE,))
    return out.select("feed", "source_table", "codes", "null_codes",
                      (F.size("codes") == 1).alias("consistent"))


def _flat_native(wh: Warehouse) -> DataFrame:
    frames = [flat_rows(wh, spec).select(F.lit(FEED_TABLES[(spec.name, NATIVE)]).alias("feed"),
                                         "source_table", "date", "_feed_batch_runtime")
              for spec in (CAMPAIGN, SHOPPING)]
    return (reduce(DataFrame.unionByName, frames)
            .where(F.col("_feed_batch_runtime").isNotNull() & F.col("date").isNotNull()))


def late_arrival_share(spark: SparkSession, data_dir: str, lookback_days: int = 30) -> DataFrame:
    """Share of report rows per raw table loaded more than the look-back after their date."""
    flat = _flat_native(Warehouse(spark, data_dir)).withColumn(
        "lag_days", F.datediff(utc_date_of_millis("_feed_batch_runtime"), F.col("date")))
    return (flat.groupBy("feed", "source_table")
            .agg(F.count(F.lit(1)).alias("rows"),
                 _count_if(F.col("lag_days") > lookback_days).alias("late_rows"),
                 F.max("lag_days").cast("int").alias("max_lag_days"))
            .select("feed", "source_table", "rows", "late_rows",
                    (F.col("late_rows").cast("double") / F.col("rows").cast("double"))
                    .alias("late_share"), "max_lag_days"))


def load_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of load delay in hours, per raw table."""
    flat = _flat_native(Warehouse(spark, data_dir)).withColumn(
        "lag_hours", (F.col("_feed_batch_runtime") - date_start_millis("date")).cast("double")
        / F.lit(float(MS_PER_HOUR)))
    q = F.percentile_approx("lag_hours", [0.5, 0.95], accuracy)
    return (flat.groupBy("feed", "source_table")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("feed", "source_table", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95")))


def catalog_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family tables holding no feed rows, and feed rows from tables the catalog does not list."""
    wh = Warehouse(spark, data_dir)
    catalog = wh.catalog()
    frames = []
    for (report, enc), feed in FEED_TABLES.items():
        spec = REPORTS[report]
        table_catalog, table_schema = RAW_NAMESPACES[enc]
        sources = (wh.table(feed).groupBy("source_table")
                   .agg(F.count(F.lit(1)).alias("rows")))
        family = family_tables(catalog, spec, RAW_NAMESPACES[enc]).select(
            F.col("table_name").alias("source_table"))
        frames.append(family.join(sources, on="source_table", how="left_anti").select(
            F.lit("empty_table").alias("issue"), F.lit(feed).alias("feed"),
            F.col("source_table").alias("table_name"), F.lit(0).cast("long").alias("rows")))
        listed = (catalog.where((F.col("table_catalog") == table_catalog)
                                & (F.col("table_schema") == table_schema))
                  .select(F.col("table_name").alias("source_table")).distinct())
        frames.append(sources.join(listed, on="source_table", how="left_anti").select(
            F.lit("unlisted_source").alias("issue"), F.lit(feed).alias("feed"),
            F.col("source_table").alias("table_name"), "rows"))
    return reduce(DataFrame.unionByName, frames)


def _version_sums(wh: Warehouse) -> DataFrame:
    """Per raw key and load runtime: summed clicks and conversions (family tables only)."""
    flat = flat_rows(wh, CAMPAIGN, family_only=True).where(
        F.col("_feed_batch_runtime").isNotNull())
    return (flat.groupBy("source_table", "date", "campaign_id", "campaign_name",
                         "_feed_batch_runtime")
            .agg(F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions")))


def restatement_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each report row's clicks and conversions moved from its first to its last load."""
    sums = _version_sums(Warehouse(spark, data_dir))
    rt = "_feed_batch_runtime"
    first = F.min_by(F.struct("clicks", "conversions"), rt)
    last = F.max_by(F.struct("clicks", "conversions"), rt)
    return (sums.groupBy("source_table", "date", "campaign_id", "campaign_name")
            .agg(F.count(F.lit(1)).alias("versions"), F.min(rt).alias("first_runtime"),
                 F.max(rt).alias("last_runtime"), first.alias("_first"), last.alias("_last"))
            .where(F.col("versions") >= 2)
            .select("source_table", "date", "campaign_id", "campaign_name", "versions",
                    "first_runtime", "last_runtime",
                    F.col("_first.clicks").alias("first_clicks"),
                    F.col("_last.clicks").alias("last_clicks"),
                    F.col("_first.conversions").alias("first_conversions"),
                    F.col("_last.conversions").alias("last_conversions")))


def conversion_settlement_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average share of a report row's final conversions reached at each load lag."""
    sums = _version_sums(Warehouse(spark, data_dir))
    keys = ["source_table", "date", "campaign_id", "campaign_name"]
    final = (sums.groupBy(*keys)
             .agg(F.max_by("conversions", "_feed_batch_runtime").alias("_final"))
             .where(F.col("_final").isNotNull() & (F.col("_final") != 0))
             .select(*[F.col(k).alias(f"_f_{k}") for k in keys], "_final"))
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_f_{k}")) for k in keys])
    pairs = (sums.where(F.col("conversions").isNotNull()).join(final, cond, "inner")
             .withColumn("lag_days", F.datediff(utc_date_of_millis("_feed_batch_runtime"),
                                                F.col("date")).cast("int"))
             .where(F.col("lag_days").isNotNull()))
    return (pairs.groupBy("source_table", "lag_days")
            .agg(F.count(F.lit(1)).alias("keys"),
                 F.avg(F.col("conversions") / F.col("_final")).alias("avg_ratio")))

