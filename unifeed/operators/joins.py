"""Broadcasting small dimensions only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension sent to every executor. Rate rows grow with calendar days and currencies,
# not with feed volume: a million rows is centuries of daily rates for hundreds of pairs.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``dim`` hinted for broadcast when it has at most ``max_rows`` rows, else unhinted.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the join falls back to a
    shuffle join chosen by the optimizer.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim
