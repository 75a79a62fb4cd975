"""Small shared pieces: typed session fields and guarded broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions import event_param, page_path, session_id

# Largest number of rows a lookup table may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 100_000


def with_session_fields(events: DataFrame) -> DataFrame:
    """Add ``sid`` (tagged session id) and ``ms`` (engagement milliseconds) of each event."""
    return events.withColumn("sid", session_id()).withColumn("ms", event_param("engagement_time_msec"))


def with_page_path(events: DataFrame) -> DataFrame:
    """Add ``page_path``: the first ``page_location`` cut at '?' with one trailing '/' removed."""
    return events.withColumn("page_path", page_path(event_param("page_location", "string")))


def broadcast_if_small(table: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, known_rows: int | None = None) -> DataFrame:
    """Mark a lookup table for broadcast only after checking its size.

    The check counts the (small) table itself, unless the caller built it
    from a literal list and passes ``known_rows``. A table over the bound is
    left to the planner, which then shuffles both sides.
    """
    n = known_rows if known_rows is not None else table.count()
    return F.broadcast(table) if n <= max_rows else table
