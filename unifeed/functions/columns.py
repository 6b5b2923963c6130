"""Column helpers: load times, calendar arithmetic, table-name tags and country names.

All time arithmetic here works on epoch milliseconds and dates, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(c) -> Column:
    """Epoch milliseconds (UTC) as a timestamp with millisecond precision."""
    return F.timestamp_millis(_col(c).cast("long"))


def utc_date_of_millis(c) -> Column:
    """The UTC calendar date of an epoch-millisecond instant."""
    return F.date_from_unix_date(F.floor(_col(c).cast("long") / F.lit(MS_PER_DAY)).cast("int"))


def date_start_millis(c) -> Column:
    """Epoch milliseconds of 00:00 UTC on a date."""
    return F.unix_date(_col(c)).cast("long") * F.lit(MS_PER_DAY)


def days_between_load_and_report(runtime, report_date) -> Column:
    """Whole days from a report date to the UTC date its row was loaded."""
    return F.datediff(utc_date_of_millis(runtime), _col(report_date))


_UNITS_MS = {
    "MILLISECOND": 1,
    "SECOND": 1000,
    "MINUTE": 60_000,
    "HOUR": MS_PER_HOUR,
    "DAY": MS_PER_DAY,
    "WEEK": 7 * MS_PER_DAY,
}


def datetime_add_millis(runtime, amount: int, unit: str) -> Column:
    """Add ``amount`` of ``unit`` to an epoch-millisecond instant, giving a timestamp.

    Fixed-length units add exactly. ``MONTH``, ``QUARTER`` and ``YEAR`` move the UTC calendar
    date and keep the time of day; a day that does not exist becomes the month's last day.
    """
    unit = unit.upper()
    ms = _col(runtime).cast("long")
    if unit in _UNITS_MS:
        return F.timestamp_millis(ms + F.lit(amount * _UNITS_MS[unit]))
    months = {"MONTH": 1, "QUARTER": 3, "YEAR": 12}.get(unit)
    if months is None:
        raise ValueError(f"unsupported unit {unit!r}")
    day = utc_date_of_millis(ms)
    time_of_day = ms - date_start_millis(day)
    moved = F.add_months(day, amount * months)
    return F.timestamp_millis(date_start_millis(moved) + time_of_day)


def shift_hours_millis(runtime, offset_hours) -> Column:
    """A load time moved by an hour offset (fractions exact); unchanged when the offset is NULL."""
    ms = _col(runtime).cast("long")
    shift = F.round(_col(offset_hours) * F.lit(MS_PER_HOUR)).cast("long")
    return F.timestamp_millis(ms + F.coalesce(shift, F.lit(0)))


def name_token(source, position: int) -> Column:
    """Token ``position`` (0-based) of a table name split on ``_``; ``''`` past the end."""
    index = position + 1 if position >= 0 else position
    return F.split_part(_col(source), F.lit("_"), F.lit(index))


def tag_columns(source="source_table", brand_position: int | None = 0,
                store_position: int | None = 1, default_brand: str = "",
                default_store: str = "") -> dict[str, Column]:
    """``brand`` and ``store`` from table-name tokens, or constants when a position is None."""
    brand = (name_token(source, brand_position) if brand_position is not None
             else F.lit(default_brand))
    store = (name_token(source, store_position) if store_position is not None
             else F.lit(default_store))
    return {"brand": brand.cast("string"), "store": store.cast("string")}


# Marketplace, currency and country codes mapped to country names; exact, case-sensitive.
# Any other value maps to itself.
STORE_COUNTRIES = {
    "Amazon.co.mx": "Mexico",
    "Amazon.ca": "Canada",
    "Amazon.co.uk": "United Kingdom",
    "Amazon.com": "United States",
    "USD": "United States",
    "CAD": "Canada",
    "INR": "India",
    "UK": "United Kingdom",
    "US": "United States",
}


def store_country(c) -> Column:
    """Country name of a store, marketplace or currency code; other values pass through."""
    c = _col(c)
    expr = None
    for code, country in STORE_COUNTRIES.items():
        expr = (F.when(c == code, F.lit(country)) if expr is None
                else expr.when(c == code, F.lit(country)))
    return expr.otherwise(c)
