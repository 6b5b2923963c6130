"""Forecasting the final conversions of recent report days from their early loads.

A loader fetches each report day again until it leaves the table's look-back, and conversions
keep growing over these loads. A report row is settled once its day is a look-back older than the
table's newest report day, or was loaded that late: no later load will restate it. Settled rows
teach how conversions change after a load of a given lag (days between report date and load) and
level (the power of two below its conversions): the median ratio of final to early conversions.
Levels matter since unusually low early figures mostly rise and unusually high ones mostly fall.
A table's own ratio is averaged with that of all tables, which counts as ``PRIOR_ROWS`` rows, so
thin tables lean on the others.

Everything is grouped aggregates and equi-joins on (table, lag, level) or the row key. The
learned ratios are few: lags are bounded by the look-back, levels by the logarithm.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unifeed.functions.columns import utc_date_of_millis
from unifeed.plans.inputs import flat_rows
from unifeed.sources.warehouse import Warehouse
from unifeed.specs import CAMPAIGN

KEY = ["source_table", "date", "campaign_id", "campaign_name"]
RUNTIME = "_feed_batch_runtime"
PRIOR_ROWS = 20


def conversion_versions(flat: DataFrame) -> DataFrame:
    """Per report row and load: summed conversions and the lag in days. Exact repeats count once."""
    return (flat.where(F.col(RUNTIME).isNotNull() & F.col("date").isNotNull()).distinct()
            .groupBy(*KEY, RUNTIME)
            .agg(F.sum("conversions").alias("conversions"))
            .withColumn("lag_days",
                        F.datediff(utc_date_of_millis(RUNTIME), F.col("date")).cast("int")))


def latest_versions(versions: DataFrame, settle_days: int) -> DataFrame:
    """Per report row: its latest load's lag and conversions, and whether they are final.

    A table's look-back is the longest lag it was loaded at, ``settle_days`` at most.
    """
    latest = F.max_by(F.struct("lag_days", "conversions"), RUNTIME)
    tables = versions.groupBy("source_table").agg(
        F.max("date").alias("_newest"),
        F.least(F.lit(settle_days), F.max("lag_days")).alias("_lookback"))
    return (versions.groupBy(*KEY).agg(latest.alias("_l")).join(tables, "source_table")
            .select(*KEY, F.col("_l.lag_days").alias("latest_lag"),
                    F.col("_l.conversions").alias("latest_conversions"),
                    (F.greatest(F.datediff("_newest", "date"), F.col("_l.lag_days"))
                     >= F.col("_lookback")).alias("settled")))


def early_loads(versions: DataFrame, latest: DataFrame) -> DataFrame:
    """The loads before the last one of every settled row, beside its final conversions."""
    final = (latest.where(F.col("settled") & F.col("latest_conversions").isNotNull())
             .select(*[F.col(k).alias(f"_r_{k}") for k in KEY], "latest_lag", "latest_conversions"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in KEY])
    return (versions.where(F.col("conversions").isNotNull()).join(final, same)
            .where(F.col("lag_days") < F.col("latest_lag")).drop(*[f"_r_{k}" for k in KEY]))


def with_forecast(rows: DataFrame, early: DataFrame) -> DataFrame:
    """``rows`` (source_table, lag_days, conversions) with growth and forecast learned from ``early``.

    Where nothing was learned, as for rows without conversions, the latest figure stands.
    """
    level = F.when(F.col("conversions") > 0, F.floor(F.log2("conversions")))
    seen = (early.where(F.col("conversions") > 0).withColumn("level", level)
            .withColumn("ratio", F.col("latest_conversions") / F.col("conversions")))
    middle = F.percentile_approx("ratio", 0.5)
    of_table = seen.groupBy("source_table", "lag_days", "level").agg(
        middle.alias("_own"), F.count(F.lit(1)).alias("_n"))
    of_all = seen.groupBy("lag_days", "level").agg(middle.alias("_all"))
    blended = ((F.col("_n") * F.col("_own") + PRIOR_ROWS * F.col("_all"))
               / (F.col("_n") + PRIOR_ROWS))
    return (rows.withColumn("level", level)
            .join(of_table, ["source_table", "lag_days", "level"], "left")
            .join(of_all, ["lag_days", "level"], "left")
            .withColumn("growth", F.coalesce(blended, F.col("_all"), F.lit(1.0)))
            .withColumn("forecast_conversions", F.col("conversions") * F.col("growth"))
            .drop("level", "_own", "_n", "_all"))


def forecast_final_conversions(flat: DataFrame, settle_days: int = 30) -> DataFrame:
    """Forecast of the final conversions of every report row that later loads may still restate.

    ``settled_share`` is the share of the final conversions expected to be in already.
    """
    versions = conversion_versions(flat)
    latest = latest_versions(versions, settle_days)
    recent = latest.where(~F.col("settled")).select(
        *KEY, F.col("latest_lag").alias("lag_days"), F.col("latest_conversions").alias("conversions"))
    return with_forecast(recent, early_loads(versions, latest)).select(
        *KEY, "lag_days", F.col("conversions").alias("observed_conversions"),
        F.try_divide(F.lit(1.0), F.col("growth")).alias("settled_share"), "forecast_conversions")


def backtest(flat: DataFrame, settle_days: int = 30, holdout_buckets: int = 5) -> DataFrame:
    """Held-out error of the served forecast against settled truth.

    Settled rows are split by a hash of their key. One bucket is held out, the growth is learned
    from the others, and each held-out row's early loads are forecast. Returns the mean absolute
    error of the forecast and of the naive "latest figure is final" guess.
    """
    versions = conversion_versions(flat)
    early = early_loads(versions, latest_versions(versions, settle_days))
    held = F.pmod(F.xxhash64(*KEY), F.lit(holdout_buckets)) == 0
    final = F.col("latest_conversions")
    return with_forecast(early.where(held), early.where(~held)).agg(
        F.count(F.lit(1)).alias("cases"),
        F.avg(F.abs(F.col("forecast_conversions") - final)).alias("forecast_mae"),
        F.avg(F.abs(F.col("conversions") - final)).alias("naive_mae"))


def conversion_settlement_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast final conversions of recent campaign report rows from their early loads."""
    flat = flat_rows(Warehouse(spark, data_dir), CAMPAIGN, family_only=True)
    return forecast_final_conversions(flat)


def conversion_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the forecast: its mean absolute error beside the naive guess."""
    flat = flat_rows(Warehouse(spark, data_dir), CAMPAIGN, family_only=True)
    return backtest(flat)
