"""Attaching daily exchange rates to report rows.

"Currency conversion" attaches a rate and its base currency; no amount is converted. A row
joins every rate row of its date whose quoted currency (``to_currency_code``) equals the row's
``currency_code`` exactly, so several base currencies for one day repeat the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unifeed.operators.joins import bounded_broadcast

RATE_COLUMNS = ("date", "from_currency_code", "to_currency_code", "value")


class AmbiguousRatesError(ValueError):
    """A day and quoted currency have several rate rows, which would repeat report rows."""


def load_rates(rates: DataFrame, check_unique: bool = False) -> DataFrame:
    """The four rate columns, typed.

    With ``check_unique`` the load fails when a (date, quoted currency) pair has several rate
    rows; the check reads at most one such group.
    """
    typed = rates.select(
        F.col("date").cast("date").alias("date"),
        F.col("from_currency_code").cast("string").alias("from_currency_code"),
        F.col("to_currency_code").cast("string").alias("to_currency_code"),
        F.col("value").cast("double").alias("value"),
    )
    if check_unique:
        clash = ambiguous_rates(typed).limit(1).collect()
        if clash:
            r = clash[0]
            raise AmbiguousRatesError(
                f"{r['rate_rows']} rate rows for {r['to_currency_code']} on {r['date']}")
    return typed


def ambiguous_rates(rates: DataFrame) -> DataFrame:
    """(date, to_currency_code) groups holding more than one rate row."""
    return (load_rates(rates)
            .groupBy("date", "to_currency_code")
            .agg(F.count(F.lit(1)).alias("rate_rows"),
                 F.countDistinct("from_currency_code").alias("from_codes"),
                 F.countDistinct("value").alias("distinct_values"))
            .where(F.col("rate_rows") > 1))


def attach_rates(rows: DataFrame, rates: DataFrame | None, check_unique: bool = False) -> DataFrame:
    """Add ``exchange_currency_rate`` and ``exchange_currency_code``.

    With rates: left join on date and quoted currency; the rate is the matched value, else 1.0,
    and the code is the matched base currency, else the row's own currency. Without rates
    (conversion switched off): rate 1.0 and code NULL, with no join.
    """
    if rates is None:
        return rows.withColumns({
            "exchange_currency_rate": F.lit(1.0).cast("double"),
            "exchange_currency_code": F.lit(None).cast("string"),
        })
    r = load_rates(rates, check_unique).select(
        F.col("date").alias("_rate_date"),
        F.col("from_currency_code").alias("_rate_from"),
        F.col("to_currency_code").alias("_rate_to"),
        F.col("value").alias("_rate_value"),
    )
    r = bounded_broadcast(r)
    cond = (F.col("date") == F.col("_rate_date")) & (F.col("currency_code") == F.col("_rate_to"))
    return (rows.join(r, on=cond, how="left")
            .withColumns({
                "exchange_currency_rate": F.coalesce(F.col("_rate_value"), F.lit(1.0)),
                "exchange_currency_code": F.coalesce(F.col("_rate_from"), F.col("currency_code")),
            })
            .drop("_rate_date", "_rate_from", "_rate_to", "_rate_value"))


def usable_rates(rates: DataFrame, base: str = "USD") -> DataFrame:
    """One rate per day and quoted currency: the greatest finite one above 0 from ``base``."""
    value = F.col("value")
    return (load_rates(rates)
            .where((F.col("from_currency_code") == base) & (value > 0) & ~F.isnan(value)
                   & (value < float("inf")))
            .groupBy("date", "to_currency_code").agg(F.max("value").alias("value")))


def last_known_rates(rates: DataFrame, days: int, base: str = "USD") -> DataFrame:
    """(date, to_currency_code, value, rate_date): every day's newest usable rate of that day or the
    ``days`` before it.

    Each rate is laid out over the days it may serve, so finding the newest one is a grouped
    maximum and using it an ordinary equality join.
    """
    newest = F.max(F.struct(F.col("date").alias("rate_date"), "value")).alias("newest")
    return (usable_rates(rates, base)
            .withColumn("for_date", F.explode(F.sequence("date", F.date_add("date", days))))
            .groupBy(F.col("for_date").alias("date"), "to_currency_code").agg(newest)
            .select("date", "to_currency_code", "newest.value", "newest.rate_date"))


def attach_last_rates(rows: DataFrame, rates: DataFrame | None, days: int,
                      base: str = "USD") -> DataFrame:
    """As :func:`attach_rates`, but a day without a rate takes the last known one.

    ``rate_date`` is the day the rate comes from. There is one output row per input row: without a
    usable rate it is 1.0, the row's own currency and NULL.
    """
    if rates is None:
        return attach_rates(rows, None).withColumn("rate_date", F.lit(None).cast("date"))
    known = last_known_rates(rates, days, base).select(
        F.col("date").alias("_on"), F.col("to_currency_code").alias("_to"), "value", "rate_date")
    return (rows.join(known, (F.col("date") == F.col("_on")) & (F.col("currency_code") == F.col("_to")),
                      "left")
            .withColumns({
                "exchange_currency_rate": F.coalesce("value", F.lit(1.0)),
                "exchange_currency_code": F.when(F.col("value").isNotNull(), base)
                                           .otherwise(F.col("currency_code")),
            })
            .drop("_on", "_to", "value"))
