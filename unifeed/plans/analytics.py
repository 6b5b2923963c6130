"""Analytics over the unified report tables: totals, rankings, mixes, trends and sketches.

The jobs take report rows as a DataFrame: a stored table (``sinks.read_target``), of which a date
filter reads only its partitions, or a lazy build from raw feeds, as the functions that take a
folder do. Every job aggregates before it ranks or windows, so windows only ever see one row per
(store, day) or (campaign, day) and never a raw group. Sums combine on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unifeed.operators.currency import usable_rates
from unifeed.operators.flatten import unnest_child_outer, unnest_outer
from unifeed.plans.inputs import flat_rows, month_of, report_rows, zero_if_null
from unifeed.functions.columns import store_country, tag_columns
from unifeed.plans.reports import BuildOptions, build_report, family_feed, newest_rows
from unifeed.sources.catalog import RAW_NAMESPACES, restrict_to_family
from unifeed.sources.warehouse import Warehouse
from unifeed.specs import CAMPAIGN, NATIVE, SHOPPING


def campaign_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per brand and store: distinct campaigns and summed metrics."""
    return daily_totals(report_rows(Warehouse(spark, data_dir), CAMPAIGN))


def daily_totals(rows: DataFrame) -> DataFrame:
    """Per brand, store and date: distinct campaigns and summed metrics."""
    return (rows.groupBy("brand", "store", "date")
            .agg(F.countDistinct("campaign_id").alias("campaigns"),
                 F.sum("clicks").alias("clicks"),
                 F.sum("impressions").alias("impressions"),
                 F.sum("cost_micros").alias("cost_micros"),
                 F.sum("conversions").alias("conversions"),
                 F.sum("conversions_value").alias("conversions_value")))


def monthly_spend(rows: DataFrame) -> DataFrame:
    """Monthly spend (account currency units), clicks and conversions per store and currency."""
    return (rows.withColumn("month", month_of("date"))
            .groupBy("brand", "store", "currency_code", "month")
            .agg((F.sum("cost_micros") / F.lit(1_000_000.0)).alias("spend"),
                 F.sum("clicks").alias("clicks"),
                 F.sum("conversions").alias("conversions"),
                 F.sum("conversions_value").alias("conversions_value")))


def store_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`monthly_spend` of the campaign table built from a folder's feeds."""
    return monthly_spend(report_rows(Warehouse(spark, data_dir), CAMPAIGN))


def spend_in_base_currency(rows: DataFrame, rates: DataFrame, base: str = "USD") -> DataFrame:
    """Monthly spend and conversion value per brand and store, converted to ``base`` by daily rates.

    A rate says how many units of the account currency one unit of ``base`` buys. Days without a
    usable rate keep their amounts in the account currency, as rows of their own.
    """
    daily = (rows.groupBy("brand", "store", "date", "currency_code")
             .agg(F.sum("cost_micros").alias("cost_micros"),
                  F.sum("conversions_value").alias("conversions_value")))
    value = F.when(F.col("currency_code") == base, F.lit(1.0)).otherwise(F.col("value"))
    per_unit = F.coalesce(value, F.lit(1.0))
    return (daily.join(usable_rates(rates, base).withColumnRenamed("to_currency_code", "currency_code"),
                       ["date", "currency_code"], "left")
            .groupBy("brand", "store", month_of("date").alias("month"),
                     F.when(value.isNotNull(), base).otherwise(F.col("currency_code")).alias("currency"))
            .agg(F.sum(F.col("cost_micros") / 1_000_000 / per_unit).alias("spend"),
                 F.sum(F.col("conversions_value") / per_unit).alias("conversions_value")))


def spend_in_one_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`spend_in_base_currency` in US dollars, from the newest load of each campaign row.

    Exactly one row per table and raw key is taken, so rows that a feed repeats count once.
    """
    wh = Warehouse(spark, data_dir)
    return spend_in_base_currency(build_report(wh, CAMPAIGN, BuildOptions(rates=False, ties="one")),
                                  wh.rates())


def costliest_campaigns(rows: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` campaigns by total cost per brand and store, with their latest name.

    The name comes from the rows of the campaign's greatest date: the greatest one there by
    code-point order, NULL only when those rows have no name.
    """
    rows = rows.where(F.col("campaign_id") != 0)
    per_campaign = (rows.groupBy("brand", "store", "campaign_id")
                    .agg(F.sum(zero_if_null("cost_micros")).alias("cost_micros"),
                         F.sum(zero_if_null("clicks")).alias("clicks"),
                         F.max(F.struct(F.col("date"), F.col("campaign_name").isNotNull(),
                                        F.col("campaign_name"))).alias("_latest")))
    w = Window.partitionBy("brand", "store").orderBy(F.desc("cost_micros"), F.asc("campaign_id"))
    return (per_campaign.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top)
            .select("brand", "store", F.col("rank").cast("int").alias("rank"), "campaign_id",
                    F.col("_latest.campaign_name").alias("campaign_name"), "cost_micros",
                    "clicks"))


def top_campaigns_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`costliest_campaigns` of the campaign table built from a folder's feeds."""
    return costliest_campaigns(report_rows(Warehouse(spark, data_dir), CAMPAIGN))


def most_clicked_products(rows: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` products by clicks per brand, store and month."""
    rows = (rows
            .where((F.col("product_item_id") != "") & F.col("date").isNotNull()))
    per_product = (rows.withColumn("month", month_of("date"))
                   .groupBy("brand", "store", "month", "product_item_id")
                   .agg(F.sum(zero_if_null("clicks")).alias("clicks")))
    w = (Window.partitionBy("brand", "store", "month")
         .orderBy(F.desc("clicks"), F.asc("product_item_id")))
    return (per_product.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top)
            .select("brand", "store", "month", F.col("rank").cast("int").alias("rank"),
                    "product_item_id", "clicks"))


def top_products_by_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`most_clicked_products` of the shopping table built from a folder's feeds."""
    return most_clicked_products(report_rows(Warehouse(spark, data_dir), SHOPPING))


def channel_shares(rows: DataFrame) -> DataFrame:
    """Share of each advertising channel in a store's monthly cost."""
    per_channel = (rows.withColumn("month", month_of("date"))
                   .groupBy("brand", "store", "month", "campaign_advertising_channel_type")
                   .agg(F.sum(zero_if_null("cost_micros")).alias("cost_micros")))
    total = F.sum("cost_micros").over(Window.partitionBy("brand", "store", "month"))
    return per_channel.withColumn(
        "cost_share",
        F.when(total != 0, F.col("cost_micros").cast("double") / total.cast("double")))


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`channel_shares` of the campaign table built from a folder's feeds."""
    return channel_shares(report_rows(Warehouse(spark, data_dir), CAMPAIGN))


def running_costs(rows: DataFrame) -> DataFrame:
    """Daily cost per campaign with the cumulative cost to date."""
    rows = rows.where(F.col("date").isNotNull())
    daily = (rows.groupBy("brand", "store", "campaign_id", "date")
             .agg(F.sum(zero_if_null("cost_micros")).alias("day_cost_micros")))
    w = (Window.partitionBy("brand", "store", "campaign_id").orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("running_cost_micros", F.sum("day_cost_micros").over(w))


def campaign_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`running_costs` of the campaign table built from a folder's feeds."""
    return running_costs(report_rows(Warehouse(spark, data_dir), CAMPAIGN))


def weekly_clicks(rows: DataFrame) -> DataFrame:
    """Weekly clicks per campaign (weeks start Monday) and the change from the week before."""
    rows = rows.where(F.col("date").isNotNull())
    weekly = (rows.withColumn("week_start", F.trunc("date", "week"))
              .groupBy("brand", "store", "campaign_id", "week_start")
              .agg(F.sum(zero_if_null("clicks")).alias("clicks")))
    w = Window.partitionBy("brand", "store", "campaign_id").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev = F.when(prev_week == F.date_sub("week_start", 7), F.lag("clicks").over(w))
    return (weekly.withColumn("prev_clicks", prev)
            .withColumn("change",
                        F.when(F.col("prev_clicks") != 0,
                               (F.col("clicks") - F.col("prev_clicks")).cast("double")
                               / F.col("prev_clicks").cast("double"))))


def campaign_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`weekly_clicks` of the campaign table built from a folder's feeds."""
    return weekly_clicks(report_rows(Warehouse(spark, data_dir), CAMPAIGN))


def ad_group_totals(rows: DataFrame) -> DataFrame:
    """Daily ad group totals with the number of distinct products."""
    return (rows.groupBy("brand", "store", "campaign_id", "ad_group_id", "date")
            .agg(F.countDistinct("product_item_id").alias("products"),
                 F.sum("clicks").alias("clicks"),
                 F.sum("impressions").alias("impressions"),
                 F.sum("cost_micros").alias("cost_micros"),
                 F.sum("conversions").alias("conversions"),
                 F.sum("conversions_value").alias("conversions_value")))


def ad_group_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`ad_group_totals` of the shopping table built from a folder's feeds."""
    return ad_group_totals(report_rows(Warehouse(spark, data_dir), SHOPPING))


def reconcile(campaign_rows: DataFrame, product_rows: DataFrame) -> DataFrame:
    """Campaign-level clicks and cost beside the sums over the campaign's product rows."""
    keys = ["brand", "store", "campaign_id", "date"]

    def side(rows, prefix):
        rows = rows.where(
            F.col("campaign_id").isNotNull() & (F.col("campaign_id") != 0)
            & F.col("date").isNotNull())
        return (rows.groupBy(*keys)
                .agg(F.coalesce(F.sum("clicks"), F.lit(0)).alias(f"{prefix}_clicks"),
                     F.coalesce(F.sum("cost_micros"), F.lit(0)).alias(f"{prefix}_cost_micros")))

    both = side(campaign_rows, "campaign").join(side(product_rows, "product"), on=keys, how="full")
    return both.select(*keys, "campaign_clicks", "product_clicks", "campaign_cost_micros",
                       "product_cost_micros",
                       (F.col("campaign_clicks") - F.col("product_clicks")).alias("click_gap"))


def campaign_shopping_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`reconcile` of both tables built from a folder's feeds."""
    wh = Warehouse(spark, data_dir)
    return reconcile(report_rows(wh, CAMPAIGN), report_rows(wh, SHOPPING))


def unusual_spend_days(rows: DataFrame, sigma: float = 3.0,
                        window_days: int = 28, min_days: int = 14) -> DataFrame:
    """Store days whose cost is more than ``sigma`` standard deviations from the prior weeks."""
    totals = daily_totals(rows)
    days = (totals.where(F.col("date").isNotNull())
            .select("brand", "store", "date",
                    F.coalesce(F.col("cost_micros"), F.lit(0)).alias("cost_micros"))
            .withColumn("_day", F.unix_date("date")))
    w = (Window.partitionBy("brand", "store").orderBy("_day")
         .rangeBetween(-window_days, -1))
    cost = F.col("cost_micros").cast("double")
    out = (days.withColumn("window_days", F.count(F.lit(1)).over(w).cast("int"))
           .withColumn("window_mean", F.avg(cost).over(w))
           .withColumn("window_std", F.stddev_pop(cost).over(w))
           .where(F.col("window_days") >= min_days))
    z = F.when(F.col("window_std") != 0,
               (cost - F.col("window_mean")) / F.col("window_std"))
    return (out.withColumn("z", z)
            .withColumn("is_anomaly", F.coalesce(F.abs(F.col("z")) > F.lit(sigma), F.lit(False)))
            .select("brand", "store", "date", "cost_micros", "window_days", "window_mean",
                    "window_std", "z", "is_anomaly"))


def spend_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`unusual_spend_days` of the campaign table built from a folder's feeds."""
    return unusual_spend_days(report_rows(Warehouse(spark, data_dir), CAMPAIGN))


def countries_of_stores(rows: DataFrame) -> DataFrame:
    """Country names for the store tags and account currencies of the campaign table."""
    return (rows.select("brand", "store", "currency_code").distinct()
            .withColumn("store_name", store_country("store"))
            .withColumn("currency_country", store_country("currency_code")))


def store_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`countries_of_stores` of the campaign table built from a folder's feeds."""
    return countries_of_stores(report_rows(Warehouse(spark, data_dir), CAMPAIGN))


def campaign_merge_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge keys the deduplicated campaign batch holds more than once, and why."""
    wh = Warehouse(spark, data_dir)
    raw = family_feed(wh, CAMPAIGN, NATIVE)
    kept = newest_rows(raw, CAMPAIGN, NATIVE, apply_defaults=False)
    rows = kept.withColumn("_raw_null_id", F.col("campaign_id").isNull()).withColumn(
        "campaign_id", F.coalesce(F.col("campaign_id"), F.lit(0)))
    return (rows.groupBy("date", "campaign_id", "campaign_name")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.countDistinct("source_table").alias("source_tables"),
                 F.countDistinct("_feed_batch_id").alias("batches"),
                 F.count(F.when(F.col("_raw_null_id"), F.lit(1))).alias("raw_null_ids"))
            .where(F.col("row_count") > 1))


def shopping_merge_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge keys the deduplicated shopping batch holds more than once."""
    wh = Warehouse(spark, data_dir)
    rows = newest_rows(family_feed(wh, SHOPPING, NATIVE), SHOPPING, NATIVE)
    return (rows.groupBy(*SHOPPING.merge_key)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.countDistinct("source_table").alias("source_tables"),
                 F.countDistinct("_feed_batch_id").alias("batches"))
            .where(F.col("row_count") > 1))


def metrics_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw campaign rows without metrics, and how many all-NULL metric rows survive dedup."""
    wh = Warehouse(spark, data_dir)
    raw = family_feed(wh, CAMPAIGN, NATIVE)
    counts = (raw.groupBy("source_table")
              .agg(F.count(F.lit(1)).alias("raw_rows"),
                   F.count(F.when(F.coalesce(F.size("metrics"), F.lit(-1)) <= 0, F.lit(1)))
                   .alias("no_metrics_rows")))
    metric_cols = ["clicks", "impressions", "cost_micros", "conversions", "conversions_value"]
    all_null = F.lit(True)
    for c in metric_cols:
        all_null = all_null & F.col(c).isNull()
    gaps = (newest_rows(raw, CAMPAIGN, NATIVE).where(all_null)
            .groupBy("source_table").agg(F.count(F.lit(1)).alias("surviving_gaps")))
    return (counts.join(gaps, on="source_table", how="left")
            .select("source_table", "raw_rows", "no_metrics_rows",
                    F.coalesce(F.col("surviving_gaps"), F.lit(0)).alias("surviving_gaps")))


def campaign_rename_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns seen under more than one exact name, with the dates each name covers."""
    flat = flat_rows(Warehouse(spark, data_dir), CAMPAIGN, family_only=True)
    names = (flat.where(F.col("campaign_id").isNotNull() & F.col("campaign_name").isNotNull())
             .groupBy("source_table", "campaign_id", "campaign_name")
             .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                  F.count(F.lit(1)).alias("rows")))
    w = Window.partitionBy("source_table", "campaign_id")
    return (names.withColumn("_names", F.count(F.lit(1)).over(w))
            .where(F.col("_names") >= 2).drop("_names"))


def product_title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose title varies, with the count of variants beyond case and outer spaces."""
    flat = flat_rows(Warehouse(spark, data_dir), SHOPPING, family_only=True)
    normalized = F.lower(F.regexp_replace("product_title", r"(?U)^\s+|\s+$", ""))
    return (flat.where(F.col("product_item_id").isNotNull() & F.col("product_title").isNotNull())
            .groupBy("source_table", "product_item_id")
            .agg(F.countDistinct("product_title").alias("titles"),
                 F.countDistinct(normalized).alias("normalized_titles"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.col("titles") >= 2))


def _labels_native(wh: Warehouse, family_only: bool) -> DataFrame:
    path = wh.feed_path(CAMPAIGN, NATIVE)
    schema = ("source_table string, _feed_batch_id bigint, segments array<struct<date: date>>, "
              "campaign array<struct<id: bigint, name: string, labels: array<struct<name: string>>>>")
    raw = wh.spark.read.schema(schema).parquet(path)
    if family_only:
        raw = restrict_to_family(raw, wh.catalog(), CAMPAIGN, RAW_NAMESPACES[NATIVE])
    raw = raw.withColumn("date", F.try_element_at("segments", F.lit(1))["date"])
    camp = unnest_outer(raw, "campaign")
    labels = unnest_child_outer(camp, "_e_campaign", "labels", "_label")
    return labels.select("source_table", "_feed_batch_id", "date",
                         F.col("_e_campaign.id").alias("campaign_id"),
                         F.col("_e_campaign.name").alias("campaign_name"),
                         F.col("_label.name").alias("label_name"))


def campaign_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign labels flattened from the native feed, keeping campaigns without labels."""
    return _labels_native(Warehouse(spark, data_dir), family_only=False)


def label_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and cost per campaign label, over the campaigns that carry each label."""
    wh = Warehouse(spark, data_dir)
    labels = (_labels_native(wh, family_only=True)
              .where(F.col("campaign_id").isNotNull() & F.col("label_name").isNotNull())
              .withColumns(tag_columns("source_table"))
              .select("brand", "store", "campaign_id", "label_name").distinct())
    per_campaign = (report_rows(wh, CAMPAIGN)
                    .groupBy("brand", "store", "campaign_id")
                    .agg(F.sum(zero_if_null("clicks")).alias("clicks"),
                         F.sum(zero_if_null("cost_micros")).alias("cost_micros")))
    joined = labels.join(per_campaign, on=["brand", "store", "campaign_id"], how="left")
    return (joined.groupBy("label_name")
            .agg(F.count(F.lit(1)).alias("campaigns"),
                 F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"),
                 F.coalesce(F.sum("cost_micros"), F.lit(0)).alias("cost_micros")))


def distinct_products(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct products per brand, store and month (HyperLogLog++)."""
    rows = (rows
            .where((F.col("product_item_id") != "") & F.col("date").isNotNull()))
    return (rows.withColumn("month", month_of("date"))
            .groupBy("brand", "store", "month")
            .agg(F.approx_count_distinct("product_item_id", rsd).cast("double")
                 .alias("products_estimate")))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`distinct_products` of the shopping table built from a folder's feeds."""
    return distinct_products(report_rows(Warehouse(spark, data_dir), SHOPPING))


def cost_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily campaign cost per channel."""
    rows = rows.where(F.col("date").isNotNull())
    daily = (rows.groupBy("brand", "store", "campaign_id", "date")
             .agg(F.sum(zero_if_null("cost_micros")).alias("cost"),
                  F.max("campaign_advertising_channel_type")
                  .alias("campaign_advertising_channel_type")))
    q = F.percentile_approx(F.col("cost").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (daily.groupBy("campaign_advertising_channel_type")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("campaign_advertising_channel_type", "n",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`cost_quantiles` of the campaign table built from a folder's feeds."""
    return cost_quantiles(report_rows(Warehouse(spark, data_dir), CAMPAIGN))


def heavy_hitter_products(rows: DataFrame,
                                 share: float = 0.01) -> DataFrame:
    """Products taking at least ``share`` of their store's clicks.

    Click sums per (store, product) combine on the map side, so the pass holds one counter
    per product and store; the counts it reports are exact. Store totals (one row per store)
    are joined back rather than computed by a window, so no store is gathered into one task;
    adaptive execution broadcasts them once their real size is known.
    """
    rows = (rows
            .where(F.col("product_item_id") != ""))
    per_product = (rows.groupBy("brand", "store", "product_item_id")
                   .agg(F.sum(zero_if_null("clicks")).alias("clicks")))
    totals = per_product.groupBy("brand", "store").agg(F.sum("clicks").alias("_total"))
    return (per_product.join(totals, on=["brand", "store"])
            .where(F.col("clicks") >= F.lit(share) * F.col("_total"))
            .select("brand", "store", "product_item_id",
                    F.col("clicks").cast("double").alias("clicks_estimate"),
                    F.try_divide(F.col("clicks").cast("double"), F.col("_total").cast("double"))
                    .alias("share_estimate")))


def approx_heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`heavy_hitter_products` of the shopping table built from a folder's feeds."""
    return heavy_hitter_products(report_rows(Warehouse(spark, data_dir), SHOPPING))
