"""Small hand-kept dimensions joined to aggregated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when its counted size is at most this.
DIMENSION_BROADCAST_ROWS = 500_000


def sized_broadcast(frame: DataFrame, limit: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``frame`` when a count proves it small; else leave the join to the planner."""
    rows = frame.count()
    return F.broadcast(frame) if rows <= limit else frame
