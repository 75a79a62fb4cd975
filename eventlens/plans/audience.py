"""Audience and acquisition reports: new and returning sessions, rolling active
users, weekly cohorts, platform and geography, campaigns, landing-URL tags,
site search, referrers and time-of-day activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens import config
from eventlens.functions import (
    event_date,
    event_param,
    local_hour,
    local_weekday,
    normalize_search_term,
    pct,
    query_param,
    url_host,
    week_start,
)
from eventlens.operators.common import with_session_fields
from eventlens.sources.events import shard_range


def _in_range(events: DataFrame, start, end) -> DataFrame:
    return with_session_fields(shard_range(events, start, end))


def _session_present():
    return F.col("user_pseudo_id").isNotNull() & F.col("sid").isNotNull()


def new_vs_returning_daily(events: DataFrame, start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """Per date: sessions and users that are new (session number 1), returning (>1) or unknown."""
    ev = _in_range(events, start, end).where(_session_present())
    groups = ev.groupBy(event_date("event_date").alias("date"), "user_pseudo_id", "sid").agg(
        F.max(event_param("ga_session_number")).alias("num")
    )
    user_type = (
        F.when(F.col("num") == 1, "new").when(F.col("num") > 1, "returning").otherwise("unknown").alias("user_type")
    )
    return groups.groupBy("date", user_type).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_pseudo_id").alias("users")
    )


def daily_active_users_rolling(events: DataFrame, start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """DAU, WAU (7 days) and MAU (28 days) per date, as distinct cookies over trailing windows.

    Each (cookie, active date) covers the trailing-window dates from itself up
    to the cookie's next active date, so a cookie's coverage intervals never
    overlap and a window count is a running sum of +1/-1 boundary markers over
    the (few) report dates; DAU is the number of +1 markers on the date. All
    markers come from one pass over the distinct (cookie, date) pairs, and no
    per-date set of cookies is ever materialised.
    """
    ud = (
        shard_range(events, start, end)
        .where(F.col("user_pseudo_id").isNotNull())
        .select("user_pseudo_id", event_date("event_date").alias("date"))
        .distinct()
    )
    nxt = F.coalesce(F.lead("date").over(Window.partitionBy("user_pseudo_id").orderBy("date")), F.date_add("date", 28))

    def marker(day, dau, wau, mau):
        return F.struct(day.alias("d"), F.lit(dau).alias("dau"), F.lit(wau).alias("dw"), F.lit(mau).alias("dm"))

    spans = ud.select("date", nxt.alias("nxt"))
    nxt = F.col("nxt")
    markers = spans.select(
        F.inline(
            F.array(
                marker(F.col("date"), 1, 1, 1),
                marker(F.least(nxt, F.date_add("date", 7)), 0, -1, 0),
                marker(F.least(nxt, F.date_add("date", 28)), 0, 0, -1),
            )
        )
    )
    deltas = markers.groupBy("d").agg(F.sum("dau").alias("dau"), F.sum("dw").alias("dw"), F.sum("dm").alias("dm"))
    running = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rolled = deltas.select(
        F.col("d").alias("date"),
        F.col("dau").cast("long").alias("dau"),
        F.sum("dw").over(running).cast("long").alias("wau"),
        F.sum("dm").over(running).cast("long").alias("mau"),
    )
    return rolled.where(F.col("dau") > 0).orderBy("date")


def weekly_cohort_retention(events: DataFrame, start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """Users by first active week (Monday), and the share active in each later week."""
    uw = (
        shard_range(events, start, end)
        .where(F.col("user_pseudo_id").isNotNull())
        .select("user_pseudo_id", week_start(event_date("event_date")).alias("week"))
        .distinct()
    )
    cohort = F.min("week").over(Window.partitionBy("user_pseudo_id"))
    tagged = uw.select("week", cohort.alias("cohort_week"))
    cells = tagged.groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    ).agg(F.count(F.lit(1)).alias("active_users"))
    size = F.max(F.when(F.col("week_offset") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    out = cells.withColumn("cohort_users", size)
    return out.select(
        "cohort_week",
        "week_offset",
        "cohort_users",
        "active_users",
        pct(F.col("active_users"), F.col("cohort_users")).alias("retention_pct"),
    ).orderBy("cohort_week", "week_offset")


def _sessions_by_dimension(ev: DataFrame, dims: list, engaged_ms: int) -> DataFrame:
    """Per dimension combination: events, users, sessions with a row there, and engaged sessions.

    One scan feeds one aggregation at (combination, user, session id) grain.
    A session's engagement is its total over all its rows, across
    combinations; it is attached with a window over the session's few
    combination groups rather than a join. Groups whose user or session id
    is NULL count their events and users but are no session.
    """
    g = ev.groupBy(*dims, "user_pseudo_id", "sid").agg(F.count(F.lit(1)).alias("events"), F.sum("ms").alias("ms"))
    present = _session_present()
    total = F.sum("ms").over(Window.partitionBy("user_pseudo_id", "sid"))
    flagged = g.withColumn("engaged", present & F.coalesce(total > engaged_ms, F.lit(False)))
    return flagged.groupBy(*dims).agg(
        F.sum("events").cast("long").alias("events"),
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count_if(present).alias("sessions"),
        F.count_if(F.col("engaged")).alias("engaged_sessions"),
    )


def platform_device_breakdown(
    events: DataFrame, start=config.DEFAULT_START, end=config.DEFAULT_END, engaged_ms: int = config.ENGAGED_MS
) -> DataFrame:
    """Events, users, sessions and engaged sessions by platform, device category and browser."""
    ev = _in_range(events, start, end).select(
        "platform",
        F.col("device.category").alias("device_category"),
        F.col("device.browser").alias("browser"),
        "user_pseudo_id",
        "sid",
        "ms",
    )
    return _sessions_by_dimension(ev, ["platform", "device_category", "browser"], engaged_ms)


def geo_engagement(
    events: DataFrame, start=config.DEFAULT_START, end=config.DEFAULT_END, engaged_ms: int = config.ENGAGED_MS
) -> DataFrame:
    """Users, sessions, engaged sessions and engagement rate by country and region."""
    ev = _in_range(events, start, end).select(
        F.col("geo.country").alias("country"), F.col("geo.region").alias("region"), "user_pseudo_id", "sid", "ms"
    )
    out = _sessions_by_dimension(ev, ["country", "region"], engaged_ms)
    return out.select(
        "country",
        "region",
        "users",
        "sessions",
        "engaged_sessions",
        pct(F.col("engaged_sessions"), F.col("sessions")).alias("engagement_rate_pct"),
    )


def campaign_performance(events: DataFrame, start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """Module starts and completions, users and sessions by first-touch campaign, source and medium."""
    campaign = ["campaign", "source", "medium"]
    ev = _in_range(events, start, end).select(
        F.col("traffic_source.name").alias("campaign"), "traffic_source.source", "traffic_source.medium",
        "user_pseudo_id", "sid", "event_name",
    )
    # sessions first, so that only users are left to be told apart
    sessions = ev.groupBy(*campaign, "user_pseudo_id", "sid").agg(
        F.count_if(F.col("event_name") == config.MODULE_START).alias("starts"),
        F.count_if(F.col("event_name") == config.MODULE_COMPLETE).alias("completions"),
    )
    agg = sessions.groupBy(*campaign).agg(
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count_if(_session_present()).alias("sessions"),
        F.sum("starts").alias("cme_starts"),
        F.sum("completions").alias("cme_completions"),
    )
    return agg.withColumn("cme_completion_rate_pct", pct(F.col("cme_completions"), F.col("cme_starts")))


def utm_campaign_breakdown(events: DataFrame, start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """Page views, sessions and users by the utm tags of the viewed URL's query string."""
    ev = _in_range(events, start, end).where(F.col("event_name") == config.PAGE_VIEW)
    loc = event_param("page_location", "string")
    tagged = ev.select(
        query_param(loc, "utm_source").alias("utm_source"),
        query_param(loc, "utm_medium").alias("utm_medium"),
        query_param(loc, "utm_campaign").alias("utm_campaign"),
        "user_pseudo_id",
        "sid",
    ).where(F.col("utm_source").isNotNull() | F.col("utm_medium").isNotNull() | F.col("utm_campaign").isNotNull())
    return tagged.groupBy("utm_source", "utm_medium", "utm_campaign").agg(
        F.count(F.lit(1)).alias("page_views"),
        F.count_distinct("user_pseudo_id", "sid").alias("sessions"),
        F.count_distinct("user_pseudo_id").alias("users"),
    )


def site_search_terms(events: DataFrame, start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """Normalised site search terms with searches, sessions, users and raw variants."""
    ev = _in_range(events, start, end).where(F.col("event_name") == config.SEARCH)
    raw = event_param("search_term", "string")
    terms = ev.select(raw.alias("raw"), normalize_search_term(raw).alias("term"), "user_pseudo_id", "sid").where(
        F.col("term").isNotNull() & (F.col("term") != "")
    )
    return terms.groupBy("term").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_distinct("user_pseudo_id", "sid").alias("sessions"),
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count_distinct("raw").alias("variants"),
    )


def referrer_hosts(events: DataFrame, start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """External referring hosts of page views: page views, sessions and users."""
    ev = _in_range(events, start, end).where(F.col("event_name") == config.PAGE_VIEW)
    ref = url_host(event_param("page_referrer", "string"))
    loc = url_host(event_param("page_location", "string"))
    hosts = ev.select(ref.alias("referrer_host"), loc.alias("loc_host"), "user_pseudo_id", "sid").where(
        F.col("referrer_host").isNotNull() & ~F.col("referrer_host").eqNullSafe(F.col("loc_host"))
    )
    return hosts.groupBy("referrer_host").agg(
        F.count(F.lit(1)).alias("page_views"),
        F.count_distinct("user_pseudo_id", "sid").alias("sessions"),
        F.count_distinct("user_pseudo_id").alias("users"),
    )


def hourly_activity_heatmap(events: DataFrame, start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """Events, page views and users by local weekday (1 = Monday) and hour (site time, UTC-5)."""
    ev = shard_range(events, start, end)
    return ev.groupBy(
        local_weekday("event_timestamp").alias("weekday"), local_hour("event_timestamp").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == config.PAGE_VIEW).alias("page_views"),
        F.count_distinct("user_pseudo_id").alias("users"),
    )
