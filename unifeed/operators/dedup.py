"""Keeping the newest load of each report row.

Raw feeds re-deliver the same report row in several load batches. Two rules are offered:

* :func:`latest_batch` keeps **every** row of the newest batch of each key (ties and repeats
  stay), as a dense rank of 1 would. It is built as a grouped ``max`` joined back to the rows,
  not as a window: the ``max`` is pre-aggregated on the map side, and the join lets adaptive
  execution split a key that holds a large share of all rows, where a window would sort that
  whole key in one task.
* :func:`keep_one` keeps exactly one row per key, the greatest under a total order. It is a
  single grouped ``max`` over a struct, which also combines on the map side.

Keys compare NULL equal to NULL; a NULL version ranks lowest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_batch(rows: DataFrame, keys, version: str, key_rows: DataFrame | None = None) -> DataFrame:
    """Rows whose ``version`` is the greatest of their key (NULL lowest); ties all stay.

    ``key_rows`` may supply the (keys, version) pairs from a cheaper read of the same input;
    it must hold exactly the key and version values of ``rows``.
    """
    keys = list(keys)
    pairs = key_rows if key_rows is not None else rows.select(*keys, version)
    renamed = [f"_top_k{i}" for i in range(len(keys))]
    top = (pairs.groupBy(*keys).agg(F.max(version).alias("_top_version"))
           .select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)], "_top_version"))
    cond = [F.col(k).eqNullSafe(F.col(r)) for k, r in zip(keys, renamed)]
    cond.append(F.col(version).eqNullSafe(F.col("_top_version")))
    return (rows.join(top, on=reduce(lambda a, b: a & b, cond), how="inner")
            .drop(*renamed, "_top_version"))


def keep_one(rows: DataFrame, keys, order) -> DataFrame:
    """One row per key: the greatest by the columns ``order`` compared left to right.

    NULL compares lowest. Candidates equal in every ordered column are the same row, so the
    order should end with every column that is output.
    """
    keys = list(keys)
    order = [c for c in order if c not in keys]
    best = rows.groupBy(*keys).agg(F.max(F.struct(*order)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order])
