"""Row filters shared by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_events(events: DataFrame, names) -> DataFrame:
    """Keep events whose raw name is one of ``names`` (pushed into the scan as an IN filter)."""
    return events.where(F.col("event_name").isin(*list(names)))


def require_keys(df: DataFrame, cols) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def min_support(df: DataFrame, col: str, n: int) -> DataFrame:
    """Post-aggregation threshold: keep rows with ``col >= n``."""
    return df.where(F.col(col) >= F.lit(n))
