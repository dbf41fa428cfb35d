"""Join helpers with an explicit size check before any broadcast.

A side is broadcast only when its row count is measured below a bound; beyond
it the join is left to the planner (sort-merge, or a broadcast that adaptive
execution chooses from the actual shuffle size at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a dimension is broadcast to every executor. A few million
# narrow rows stay well under the default 8 GiB broadcast limit.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of ``df`` only when it has at most ``max_rows`` rows.

    Meant for dimension tables read straight from files, whose count is cheap
    (Parquet answers it from footers). Larger sides are returned unchanged.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
