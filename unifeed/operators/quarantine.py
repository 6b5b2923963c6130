"""Setting aside JSON cells that cannot be parsed, with what is needed to trace and reload them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unifeed.functions.json import is_unparseable

QUARANTINE_COLUMNS = ("feed", "source_table", "feed_batch_id", "feed_batch_runtime",
                      "column_name", "raw_text")


def malformed_cells(raw: DataFrame, cells, feed: str) -> DataFrame:
    """One row per nested cell whose text is not valid JSON (NULL and JSON null are valid).

    ``raw`` holds the JSON feed's own columns (``feed_batch_id``, ``feed_batch_runtime``).
    Rows are first narrowed to those with any bad cell, then their cells are stacked.
    """
    cells = [c for c in cells if c in raw.columns]
    any_bad = reduce(lambda a, b: a | b, [is_unparseable(c) for c in cells])
    stacked = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw_text"))
        for c in cells]))
    return (raw.where(any_bad)
            .select(F.lit(feed).alias("feed"), "source_table",
                    F.col("feed_batch_id").cast("long").alias("feed_batch_id"),
                    F.col("feed_batch_runtime").cast("long").alias("feed_batch_runtime"),
                    stacked)
            .where(is_unparseable("raw_text"))
            .select(*QUARANTINE_COLUMNS))
