"""Join helpers: broadcast a side only when its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a dimension-like side (watchlist, per-preset lists) is broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows.

    The row count is checked with a limited count (at most ``max_rows + 1`` rows
    are read); a larger side is returned unmarked so the optimizer plans a
    shuffled join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
