"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound below which a small side is shipped to every task instead of
# shuffling the large side.  Rows here are a few ids wide (well under 100
# bytes), so the bound keeps a broadcast under about 100 MB.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The size is checked with a count (cheap for the narrow, name-derived
    tables this is used on).  Larger inputs are returned unmarked and the
    join falls back to a shuffle join chosen by the optimizer.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
