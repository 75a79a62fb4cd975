"""Attributing session totals to ``session_start`` rows and their first-touch source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens import config
from eventlens.functions import channel_group
from eventlens.operators.common import with_session_fields
from eventlens.sources.events import shard_range

TOTAL_COLUMNS = ("session_eng_ms", "cme_completions", "cme_starts")


def _session_totals(ev: DataFrame, keys: list[str]) -> DataFrame:
    return ev.groupBy(*keys).agg(
        F.sum("ms").alias("session_eng_ms"),
        F.count_if(F.col("event_name") == config.MODULE_COMPLETE).alias("cme_completions"),
        F.count_if(F.col("event_name") == config.MODULE_START).alias("cme_starts"),
    )


def _start_rows(ev: DataFrame) -> DataFrame:
    return ev.where(F.col("event_name") == config.SESSION_START).select(
        F.col("sid"),
        "user_pseudo_id",
        F.col("traffic_source.source").alias("source"),
        F.col("traffic_source.medium").alias("medium"),
        F.col("traffic_source.name").alias("campaign"),
    )


# Start rows whose session key is NULL never match; they are spread over this many join partitions.
NULL_KEY_SPREAD = 64


def attribute(events: DataFrame, keys: list[str], start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """Every ``session_start`` row (repeats kept) with the totals of its session.

    ``keys`` is ``["sid"]`` (sessions by id alone, users merged) or
    ``["user_pseudo_id", "sid"]`` (the documented composite key). Totals are
    computed only for non-NULL keys. The join is an equi-join of two
    relations that both grow with sessions, so it is left to the planner; a
    salt column, 0 on the totals and on keyed start rows and spread over
    ``NULL_KEY_SPREAD`` values on start rows with a NULL key part, keeps those
    never-matching rows from piling into one join task.
    """
    ev = with_session_fields(shard_range(events, start, end))
    key_present = None
    for k in keys:
        c = F.col(k).isNotNull()
        key_present = c if key_present is None else key_present & c
    totals = _session_totals(ev.where(key_present), keys).withColumn("_salt", F.lit(0))
    starts = _start_rows(ev).withColumn(
        "_salt",
        F.when(key_present, F.lit(0)).otherwise(
            F.lit(1) + F.pmod(F.xxhash64("source", "medium", "campaign", "user_pseudo_id"), F.lit(NULL_KEY_SPREAD))
        ),
    )
    out = starts.join(totals, [*keys, "_salt"], "left")
    return out.select(
        F.col("sid").alias("session_id"),
        "user_pseudo_id",
        "source",
        "medium",
        "campaign",
        channel_group("source", "medium").alias("channel_group"),
        *TOTAL_COLUMNS,
    )


def attribute_sessions(events: DataFrame, start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """Session totals joined by session id alone to every start row."""
    return attribute(events, ["sid"], start, end)


def attribute_user_sessions(events: DataFrame, start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """Session totals joined by (user, session id) to every start row."""
    return attribute(events, ["user_pseudo_id", "sid"], start, end)
