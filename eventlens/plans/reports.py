"""The four reports: daily sessions, content performance, CME funnel and traffic sources.

Each is one declarative plan over the event export: a pruned scan with the
shard range pushed down, parameter lookups inside codegen, and exact
two- or three-level aggregations whose grain follows the report's definition
of a session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens import config
from eventlens.functions import channel_group, content_category, event_date, mean_ratio, pct
from eventlens.operators import funnel as funnel_ops
from eventlens.functions.metrics import is_engaged
from eventlens.operators.common import with_session_fields
from eventlens.operators.filters import min_support
from eventlens.operators.rollups import page_session_rollup, session_day_rollup
from eventlens.sources.events import shard_range

DAILY_COLUMNS = [
    "sessions",
    "engaged_sessions",
    "engagement_rate_pct",
    "avg_engagement_seconds",
    "pdf_downloads",
    "cme_completions",
    "cme_starts",
    "cme_completion_rate_pct",
]


def _daily_metrics(grouped: DataFrame, key: str) -> DataFrame:
    return grouped.select(
        key,
        "sessions",
        "engaged_sessions",
        pct(F.col("engaged_sessions"), F.col("sessions")).alias("engagement_rate_pct"),
        mean_ratio(F.col("ms_total"), F.col("ms_groups"), 1000, 1).alias("avg_engagement_seconds"),
        "pdf_downloads",
        "cme_completions",
        "cme_starts",
        pct(F.col("cme_completions"), F.col("cme_starts")).alias("cme_completion_rate_pct"),
    )


def session_metrics_by_period(
    groups: DataFrame, period: str, session_key: str = "id", engaged_ms: int = config.ENGAGED_MS
) -> DataFrame:
    """Roll (period, session id, user) groups up to one row per period.

    With ``session_key="id"`` a session is a distinct id on the period (users
    sharing an id count once; the id is engaged if any of its user groups
    is), reached through an intermediate (period, id) aggregate instead of two
    distinct counts. With ``"user_session"`` each (user, id) group is a
    session and groups with a NULL user are dropped. The mean of engagement
    runs over the non-NULL group sums either way.
    """
    engaged = is_engaged("session_eng_ms", engaged_ms)
    if session_key == "user_session":
        g = groups.where(F.col("user_pseudo_id").isNotNull())
        per_period = g.groupBy(period).agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(engaged).alias("engaged_sessions"),
            F.sum("session_eng_ms").alias("ms_total"),
            F.count("session_eng_ms").alias("ms_groups"),
            F.sum("pdf_downloads").alias("pdf_downloads"),
            F.sum("cme_completions").alias("cme_completions"),
            F.sum("cme_starts").alias("cme_starts"),
        )
    elif session_key == "id":
        per_id = groups.groupBy(period, "session_id").agg(
            F.bool_or(engaged).alias("engaged"),
            F.sum("session_eng_ms").alias("ms_total"),
            F.count("session_eng_ms").alias("ms_groups"),
            F.sum("pdf_downloads").alias("pdf_downloads"),
            F.sum("cme_completions").alias("cme_completions"),
            F.sum("cme_starts").alias("cme_starts"),
        )
        per_period = per_id.groupBy(period).agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("engaged")).alias("engaged_sessions"),
            F.sum("ms_total").alias("ms_total"),
            F.sum("ms_groups").alias("ms_groups"),
            F.sum("pdf_downloads").alias("pdf_downloads"),
            F.sum("cme_completions").alias("cme_completions"),
            F.sum("cme_starts").alias("cme_starts"),
        )
    else:
        raise ValueError("session_key must be 'id' or 'user_session'")
    return _daily_metrics(per_period, period)


def sessions_daily(
    events: DataFrame,
    start=config.DEFAULT_START,
    end=config.DEFAULT_END,
    session_key: str = "id",
    engaged_ms: int = config.ENGAGED_MS,
) -> DataFrame:
    """Daily sessions, engagement, PDF downloads and CME starts, completions and completion rate.

    Sessions are split at midnight: each date's piece is counted and tested
    for engagement on its own.
    """
    groups = session_day_rollup(events, start, end)
    return session_metrics_by_period(groups, "date", session_key, engaged_ms).orderBy("date")


def sessions_weekly(events: DataFrame, start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """The daily report at week grain (weeks start on Monday), recomputed from events."""
    from eventlens.functions import week_start

    ev = with_session_fields(shard_range(events, start, end)).where(F.col("sid").isNotNull())
    groups = ev.groupBy(
        week_start(event_date("event_date")).alias("week"), F.col("sid").alias("session_id"), "user_pseudo_id"
    ).agg(
        F.sum("ms").alias("session_eng_ms"),
        F.count_if(F.col("event_name") == config.MODULE_COMPLETE).alias("cme_completions"),
        F.count_if(F.col("event_name") == config.MODULE_START).alias("cme_starts"),
        F.count_if(F.col("event_name") == config.PDF_DOWNLOAD).alias("pdf_downloads"),
    )
    return session_metrics_by_period(groups, "week").orderBy("week")


def page_summary(
    events: DataFrame, start=config.DEFAULT_START, end=config.DEFAULT_END, engaged_ms: int = config.ENGAGED_MS
) -> DataFrame:
    """Per page: category, views, sessions, engagement, scroll rate and PDF downloads, before any cut.

    The input of the second level is unique per (page, session id), so plain
    counts replace distinct counts.
    """
    ps = page_session_rollup(events, start, end)
    agg = ps.groupBy("page_path").agg(
        F.sum("page_views").alias("page_views"),
        F.count(F.lit(1)).alias("unique_sessions"),
        F.count_if(F.col("session_page_eng_ms") > engaged_ms).alias("engaged_sessions"),
        F.sum("session_page_eng_ms").alias("ms_total"),
        F.count("session_page_eng_ms").alias("ms_groups"),
        F.count_if(F.col("reached_scroll_depth") == 1).alias("scrolled"),
        F.count_if(F.col("pdf_downloaded") == 1).alias("pdf_downloads"),
    )
    return agg.select(
        "page_path",
        content_category("page_path").alias("content_category"),
        "page_views",
        "unique_sessions",
        "engaged_sessions",
        pct(F.col("engaged_sessions"), F.col("unique_sessions")).alias("page_engagement_rate_pct"),
        mean_ratio(F.col("ms_total"), F.col("ms_groups"), 1000, 1).alias("avg_time_on_page_sec"),
        pct(F.col("scrolled"), F.col("unique_sessions")).alias("scroll_depth_75_rate_pct"),
        "pdf_downloads",
    )


def content_performance(
    events: DataFrame,
    start=config.DEFAULT_START,
    end=config.DEFAULT_END,
    min_sessions: int = 10,
    k: int = 50,
) -> DataFrame:
    """Top ``k`` pages by engaged sessions among pages with at least ``min_sessions`` sessions.

    Ties on engaged sessions are broken by page path so the cut is
    deterministic; the sort and limit plan as a top-k, not a full sort.
    """
    pages = min_support(page_summary(events, start, end), "unique_sessions", min_sessions)
    return pages.orderBy(F.desc("engaged_sessions"), F.asc("page_path")).limit(k)


def event_funnel(events: DataFrame, start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """The three-stage CME funnel: content view, module start, module complete.

    Open and unordered: a stage needs neither the earlier stage nor time
    order. Always exactly three rows.
    """
    spark = events.sparkSession
    stages = funnel_ops.stage_table(spark)
    report = funnel_ops.open_funnel(events, stages, start, end, known_rows=len(config.CME_FUNNEL))
    return report.drop("funnel_name").orderBy("stage_order")


def _start_source_groups(events: DataFrame, keys: list[str], start, end) -> DataFrame:
    """One scan: per session key and (for start rows) source and medium, row counts and partial totals.

    Every row contributes to its session's totals; ``session_start`` rows
    also form their own groups by source and medium, counting how many start
    rows each has. A window over each session key's few groups then adds the
    session totals to the start groups, so events are read once and no
    session's rows are gathered in one task.
    """
    from pyspark.sql import Window

    ev = with_session_fields(shard_range(events, start, end))
    is_start = F.col("event_name") == config.SESSION_START
    g = ev.groupBy(
        *keys,
        is_start.alias("is_start"),
        F.when(is_start, F.col("traffic_source.source")).alias("source"),
        F.when(is_start, F.col("traffic_source.medium")).alias("medium"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("ms").alias("ms"),
        F.count_if(F.col("event_name") == config.MODULE_COMPLETE).alias("completions"),
        F.count_if(F.col("event_name") == config.MODULE_START).alias("starts"),
    )
    key_present = None
    for k in keys:
        c = F.col(k).isNotNull()
        key_present = c if key_present is None else key_present & c
    w = Window.partitionBy(*keys)
    totals = {
        "session_eng_ms": F.sum("ms").over(w),
        "cme_completions": F.sum("completions").over(w),
        "cme_starts": F.sum("starts").over(w),
    }
    out = g.select(
        *keys,
        "is_start",
        "source",
        "medium",
        F.col("rows").alias("start_rows"),
        *[F.when(key_present, v).alias(n) for n, v in totals.items()],
    )
    return out.where(F.col("is_start")).drop("is_start")


def _source_report(groups: DataFrame, key_cols: list[str], min_sessions: int, engaged_ms: int) -> DataFrame:
    """Per (source, medium, channel): distinct sessions and start-row-weighted sums."""
    dims = ["source", "medium", "channel_group"]
    key_present = None
    for k in key_cols:
        c = F.col(k).isNotNull()
        key_present = c if key_present is None else key_present & c
    g = groups.withColumn("channel_group", channel_group("source", "medium"))
    n = F.col("start_rows")
    per_source = g.groupBy(*dims).agg(
        F.count_if(key_present).alias("sessions"),
        F.count_if(key_present & (F.col("session_eng_ms") > engaged_ms)).alias("engaged_sessions"),
        F.sum(F.col("session_eng_ms") * n).alias("ms_total"),
        F.sum(F.when(F.col("session_eng_ms").isNotNull(), n)).alias("ms_rows"),
        F.sum(F.col("cme_completions") * n).alias("cme_completions"),
        F.sum(F.col("cme_starts") * n).alias("cme_starts"),
    )
    return (
        min_support(per_source, "sessions", min_sessions)
        .select(
            *dims,
            "sessions",
            "engaged_sessions",
            pct(F.col("engaged_sessions"), F.col("sessions")).alias("engagement_rate_pct"),
            mean_ratio(F.col("ms_total"), F.col("ms_rows"), 1000, 1).alias("avg_engagement_seconds"),
            "cme_completions",
            "cme_starts",
            pct(F.col("cme_completions"), F.col("cme_starts")).alias("cme_completion_rate_pct"),
        )
        .orderBy(F.desc("sessions"), F.asc_nulls_last("source"), F.asc_nulls_last("medium"))
    )


def traffic_source(
    events: DataFrame,
    start=config.DEFAULT_START,
    end=config.DEFAULT_END,
    min_sessions: int = 20,
    session_key: str = "id",
    engaged_ms: int = config.ENGAGED_MS,
) -> DataFrame:
    """Sessions, engagement and CME completions by source, medium and channel group.

    Driven by ``session_start`` rows, repeats included: a repeated start adds
    to the sums and the mean's weight but not to distinct session counts.
    With ``session_key="user_session"`` sessions are (user, id) pairs.
    """
    keys = ["sid"] if session_key == "id" else ["user_pseudo_id", "sid"]
    return _source_report(_start_source_groups(events, keys, start, end), keys, min_sessions, engaged_ms)
