"""Session rollups, one per session grain the reports use.

The reports deliberately identify sessions differently (by id alone, by user
plus id, split at midnight or not), and merging the grains changes the
answers, so each grain has its own rollup. All are exact hash aggregations
with map-side partial aggregation, so a hot session or cookie is reduced in
each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens import config
from eventlens.functions import event_date, event_param, pct
from eventlens.functions.metrics import any_event, count_events
from eventlens.operators.filters import filter_events, require_keys
from eventlens.operators.common import with_page_path, with_session_fields
from eventlens.sources.events import shard_range


def _count_name(name: str):
    return count_events(name)


def session_day_rollup(events: DataFrame, start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """Per (date, session id, user): engagement and completion, start and download counts.

    A session crossing midnight gives one row per date; a NULL user is a value;
    events without a session id are dropped.
    """
    ev = with_session_fields(shard_range(events, start, end)).where(F.col("sid").isNotNull())
    return ev.groupBy(event_date("event_date").alias("date"), F.col("sid").alias("session_id"), "user_pseudo_id").agg(
        F.sum("ms").alias("session_eng_ms"),
        _count_name(config.MODULE_COMPLETE).alias("cme_completions"),
        _count_name(config.MODULE_START).alias("cme_starts"),
        _count_name(config.PDF_DOWNLOAD).alias("pdf_downloads"),
    )


def user_session_rollup(events: DataFrame, start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """Per (user, session id), both non-NULL, over all days: total engagement and event count."""
    ev = with_session_fields(shard_range(events, start, end)).where(
        F.col("sid").isNotNull() & F.col("user_pseudo_id").isNotNull()
    )
    return ev.groupBy("user_pseudo_id", F.col("sid").alias("session_id")).agg(
        F.sum("ms").alias("total_eng_ms"), F.count(F.lit(1)).alias("events")
    )


def session_id_rollup(events: DataFrame, start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """Per session id alone (users sharing an id merged; NULL id is one more row)."""
    ev = with_session_fields(shard_range(events, start, end))
    return ev.groupBy(F.col("sid").alias("session_id")).agg(
        F.sum("ms").alias("session_eng_ms"),
        _count_name(config.MODULE_COMPLETE).alias("cme_completions"),
        _count_name(config.MODULE_START).alias("cme_starts"),
    )


def page_session_rollup(events: DataFrame, start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """Per (page path, session id), users ignored, over the content events.

    The event-name filter is on the raw column, so it is pushed into the scan.
    """
    ev = filter_events(shard_range(events, start, end), config.CONTENT_EVENTS)
    ev = require_keys(with_page_path(with_session_fields(ev)), ["sid", "page_path"])
    return ev.groupBy("page_path", F.col("sid").alias("session_id")).agg(
        _count_name(config.PAGE_VIEW).alias("page_views"),
        F.sum("ms").alias("session_page_eng_ms"),
        any_event(config.SCROLL).alias("reached_scroll_depth"),
        any_event(config.PDF_DOWNLOAD).alias("pdf_downloaded"),
    )


def session_engaged_flag(
    events: DataFrame, start=config.DEFAULT_START, end=config.DEFAULT_END, engaged_ms: int = config.ENGAGED_MS
) -> DataFrame:
    """Per (user, session id): the wider engaged rule.

    Engaged when engagement is over ten seconds, or there are two or more page
    views, or a module completion. The tag's own ``session_engaged`` is not read.
    """
    return _engaged_sessions(events, start, end, engaged_ms)


def _engaged_sessions(events: DataFrame, start: str, end: str, engaged_ms: int, *more: Column) -> DataFrame:
    ev = with_session_fields(shard_range(events, start, end)).where(
        F.col("sid").isNotNull() & F.col("user_pseudo_id").isNotNull()
    )
    agg = ev.groupBy("user_pseudo_id", F.col("sid").alias("session_id")).agg(
        F.sum("ms").alias("total_eng_ms"),
        _count_name(config.PAGE_VIEW).alias("page_views"),
        _count_name(config.MODULE_COMPLETE).alias("completions"),
        *more,
    )
    engaged = (
        F.coalesce(F.col("total_eng_ms") > engaged_ms, F.lit(False))
        | (F.col("page_views") >= 2)
        | (F.col("completions") >= 1)
    )
    return agg.withColumn("engaged", engaged.cast("int"))


def session_engaged_agreement(
    events: DataFrame, start=config.DEFAULT_START, end=config.DEFAULT_END, engaged_ms: int = config.ENGAGED_MS
) -> DataFrame:
    """Sessions by the tag's own ``session_engaged`` and by the wider engaged rule, and whether the two agree.

    The tag is 0 or 1, as a number or as text; one 1 in a session suffices, and a
    session without a tag counts as not engaged.
    """
    text = F.coalesce(event_param("session_engaged").cast("string"), event_param("session_engaged", "string"))
    tagged = F.max(F.when(text == "1", 1).when(text == "0", 0)).alias("tagged")
    sessions = _engaged_sessions(events, start, end, engaged_ms, tagged)
    found = sessions.groupBy("tagged", "engaged").agg(F.count(F.lit(1)).alias("sessions"))  # at most six rows
    return found.select(
        "tagged", "engaged", "sessions",
        pct(F.col("sessions"), F.sum("sessions").over(Window.partitionBy())).alias("share_pct"),
        (F.coalesce("tagged", F.lit(0)) == F.col("engaged")).alias("agrees"),
    )
