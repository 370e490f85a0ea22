"""Send a join side to all tasks only after counting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.session import materialize

MAX_ROWS = 500_000


def counted_side(rows: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """The written rows, marked for broadcast if there are at most ``max_rows``; else joins shuffle them."""
    rows = materialize(rows)
    return F.broadcast(rows) if rows.count() <= max_rows else rows
