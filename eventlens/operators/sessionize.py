"""Sessions rebuilt from event times with an inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions import event_time
from eventlens.operators.sequence import gap_session_parts

DEFAULT_GAP_MICROS = 30 * 60 * 1_000_000


def sessionize_by_inactivity(
    rows: DataFrame, gap_micros: int = DEFAULT_GAP_MICROS, session_id_col: str = "sid"
) -> DataFrame:
    """One row per (cookie, inactivity session): start, end, events and distinct tagged session ids.

    ``rows`` needs ``user_pseudo_id`` (non-NULL), ``event_timestamp`` and the
    tagged session id column. A new session starts at a cookie's first row and
    wherever a row comes more than ``gap_micros`` after the previous one.
    """
    parts = gap_session_parts(
        rows.select("user_pseudo_id", "event_timestamp", F.col(session_id_col).alias("sid")),
        "user_pseudo_id",
        "event_timestamp",
        gap_micros,
        "sid",
    )
    agg = parts.groupBy("user_pseudo_id", "session_start_us").agg(
        F.max("last_us").alias("end_us"),
        F.sum("rows").cast("long").alias("events"),
        F.count_distinct("sid").alias("tagged_ids"),
    )
    return agg.select(
        "user_pseudo_id",
        event_time("session_start_us").alias("session_start"),
        event_time("end_us").alias("session_end"),
        "events",
        "tagged_ids",
    )
