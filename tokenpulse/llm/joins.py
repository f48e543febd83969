"""Join sides whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_few(rows: DataFrame, limit: int) -> DataFrame:
    """``rows``, marked for broadcast if there are at most ``limit``; else the join shuffles."""
    return F.broadcast(rows) if rows.limit(limit + 1).count() <= limit else rows
