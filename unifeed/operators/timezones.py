"""Shifting load times to each raw table's local time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unifeed.operators.joins import bounded_broadcast

MICROS_PER_HOUR = 3_600_000_000


def table_offsets(timezones: DataFrame) -> DataFrame:
    """One offset per lower-cased qualified table name (the larger when spellings collide)."""
    return (timezones.groupBy(F.lower("table_name").alias("_tz_name"))
            .agg(F.max("offset_hours").cast("double").alias("offset_hours")))


def shift_to_local(df: DataFrame, timezones: DataFrame, columns, namespace: str,
                   source: str = "source_table", suffix: str = "") -> DataFrame:
    """Add ``offset_hours`` and shift the timestamp ``columns`` by their table's offset.

    A row's table is ``namespace + "." + source``, matched case-insensitively. Fractions are
    exact (5.5 adds 5 h 30 min); a table without an offset, or a NULL offset, is not shifted.
    Shifted values replace the columns, or go to new columns named with ``suffix``.
    """
    offsets = bounded_broadcast(table_offsets(timezones))
    qualified = F.lower(F.concat(F.lit(namespace + "."), F.col(source)))
    joined = df.join(offsets, qualified == F.col("_tz_name"), "left").drop("_tz_name")
    shift = F.coalesce(F.round(F.col("offset_hours") * F.lit(MICROS_PER_HOUR)).cast("long"),
                       F.lit(0))
    return joined.withColumns({
        f"{c}{suffix}": F.timestamp_micros(F.unix_micros(F.col(c)) + shift) for c in columns})
