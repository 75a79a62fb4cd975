"""Runnable jobs: each takes a Spark session and the folder holding the export
tables (``web_events.parquet``, ``redelivered_events.parquet`` and the small
lookup tables) and returns the job's result as a DataFrame.

Report parameters default to the reporting range 20201101-20210131 and can
be passed as keyword arguments.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import config
from eventlens.operators import approx, attribution, bots, flatten, identity, quality, rollups, sessionize
from eventlens.operators.common import with_session_fields
from eventlens.operators import funnel as funnel_ops
from eventlens.plans import audience, completion_credit, content, dashboard, incremental, lessons, modeling
from eventlens.plans import people, redelivery_audit, reports, scroll_depth, segments
from eventlens.session import open_file_per_partition, shared_dir
from eventlens.sources import erasure, landing, publish
from eventlens.sources.events import read_table, shard_range, table_path
from eventlens.streaming import pipelines
from eventlens.streaming import source as stream_source

START, END = config.DEFAULT_START, config.DEFAULT_END


# Format of the stored state; raise it when a job's tables change in a way that old state can't be read.
STATE_VERSION = 3


def events(spark: SparkSession, root: str) -> DataFrame:
    """The ``web_events`` export of a table folder."""
    return read_table(spark, root, "web_events")


def events_of_both_sites(spark: SparkSession, root: str) -> DataFrame:
    """The exports of the site and of its course player together."""
    return events(spark, root).unionByName(read_table(spark, root, "course_events"))


def sessions_daily(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Daily session report over shards in [start, end]."""
    return reports.sessions_daily(events(spark, root), start, end)


def content_performance(
    spark: SparkSession, root: str, start: str = START, end: str = END, min_sessions: int = 10, k: int = 50
) -> DataFrame:
    """Top pages by engaged sessions among pages with at least ``min_sessions`` sessions."""
    return reports.content_performance(events(spark, root), start, end, min_sessions, k)


def event_funnel(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Three-stage CME funnel with drop-off and cumulative conversion."""
    return reports.event_funnel(events(spark, root), start, end)


def traffic_source(
    spark: SparkSession, root: str, start: str = START, end: str = END, min_sessions: int = 20
) -> DataFrame:
    """Sessions, engagement and completions by source, medium and channel group."""
    return reports.traffic_source(events(spark, root), start, end, min_sessions)


def traffic_source_by_user_session(
    spark: SparkSession, root: str, start: str = START, end: str = END, min_sessions: int = 20
) -> DataFrame:
    """Traffic source report with sessions identified by (user, session id)."""
    return reports.traffic_source(events(spark, root), start, end, min_sessions, session_key="user_session")


def sessions_daily_by_user_session(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Daily report counting (user, session id) pairs as sessions."""
    return reports.sessions_daily(events(spark, root), start, end, session_key="user_session")


def sessions_weekly(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Weekly session report, recomputed from events."""
    return reports.sessions_weekly(events(spark, root), start, end)


def session_day_rollup(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Per (date, session id, user): engagement and event counts."""
    return rollups.session_day_rollup(events(spark, root), start, end)


def user_session_rollup(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Per (user, session id): engagement over all days and event count."""
    return rollups.user_session_rollup(events(spark, root), start, end)


def session_id_rollup(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Per session id alone: engagement, starts and completions."""
    return rollups.session_id_rollup(events(spark, root), start, end)


def page_session_rollup(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Per (page path, session id): views, engagement, scroll and download flags."""
    return rollups.page_session_rollup(events(spark, root), start, end)


def session_engaged_flag(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Per (user, session id): the documented wider engaged rule."""
    return rollups.session_engaged_flag(events(spark, root), start, end)


def session_stage_flags(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Per (user, session id): which CME funnel stages were reached."""
    return funnel_ops.session_stage_flags(events(spark, root), start, end)


def attribute_sessions(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Session totals (by id alone) attached to every session_start row."""
    return attribution.attribute_sessions(events(spark, root), start, end)


def attribute_user_sessions(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Session totals (by user and id) attached to every session_start row."""
    return attribution.attribute_user_sessions(events(spark, root), start, end)


def configurable_funnels(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Every funnel of the funnel definition table, as open funnels."""
    stages = read_table(spark, root, "funnel_stages").dropDuplicates()
    return funnel_ops.open_funnel(events(spark, root), stages, start, end).orderBy("funnel_name", "stage_order")


def _daily(spark, root, start=START, end=END):
    return reports.sessions_daily(events(spark, root), start, end)


def _content(spark, root, start, end):
    return reports.content_performance(events(spark, root), start, end)


def _traffic(spark, root, start, end):
    return reports.traffic_source(events(spark, root), start, end)


def last_days(events: DataFrame, days: int = 30, as_of: str | None = None) -> tuple[str, str]:
    """First and last shard of the ``days`` calendar days up to ``as_of``, by default the newest delivered shard."""
    last = F.to_date(F.max("shard") if as_of is None else F.lit(as_of), "yyyyMMdd")
    first = F.date_sub(last, days - 1)
    return tuple(events.agg(F.date_format(first, "yyyyMMdd"), F.date_format(last, "yyyyMMdd")).first())


def funnel_steps(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Sessions per funnel stage in stage order, for the funnel bar chart."""
    return dashboard.funnel_steps(event_funnel(spark, root, start, end))


def funnel_detail(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Stage table of the funnel page, in stage order."""
    return dashboard.funnel_detail(event_funnel(spark, root, start, end))


def overview_scorecards(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Overview scorecards from the daily report."""
    return dashboard.overview_scorecards(_daily(spark, root, start, end))


def sessions_trend(spark: SparkSession, root: str, as_of=None, days: int = 90) -> DataFrame:
    """Trailing sessions trend from the daily report over all shards."""
    return dashboard.sessions_trend(_daily(spark, root, None, None), as_of, days)


def content_table(spark: SparkSession, root: str, categories=None, page: int = 0, size: int = 20, start: str = START, end: str = END) -> DataFrame:
    """One page of the content table."""
    return dashboard.content_table(_content(spark, root, start, end), categories, page, size)


def category_engagement(spark: SparkSession, root: str, categories=None, start: str = START, end: str = END) -> DataFrame:
    """Engaged sessions per content category of the content report."""
    return dashboard.category_engagement(_content(spark, root, start, end), categories)


def content_scatter(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Scatter points of the content report."""
    return dashboard.content_scatter(_content(spark, root, start, end))


def completion_scorecard(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Overall completion rate from the daily report."""
    return dashboard.completion_scorecard(_daily(spark, root, start, end))


def channel_share(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Sessions and share per channel group of the traffic report."""
    return dashboard.channel_share(_traffic(spark, root, start, end))


def traffic_table_heat(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Traffic report with min-max heat values."""
    return dashboard.traffic_table_heat(_traffic(spark, root, start, end))


def flatten_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed flat event table."""
    return flatten.flatten_events(events(spark, root))


def event_params_long(spark: SparkSession, root: str) -> DataFrame:
    """One row per parameter element."""
    return flatten.event_params_long(events(spark, root))


def param_slot_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per parameter key: occurrence, slot and repeat profile."""
    return flatten.param_slot_profile(events(spark, root))


def map_event_names(spark: SparkSession, root: str) -> DataFrame:
    """Events with export names mapped to site names."""
    return flatten.map_event_names(events(spark, root), read_table(spark, root, "event_name_map"))


def normalize_page_paths(spark: SparkSession, root: str) -> DataFrame:
    """Distinct page URLs with report path and category."""
    return flatten.normalize_page_paths(events(spark, root))


def categorize_by_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """Distinct page paths labelled by the taxonomy table."""
    pages = flatten.distinct_page_paths(events(spark, root))
    return flatten.categorize_by_taxonomy(pages, read_table(spark, root, "content_taxonomy"))


def channel_groups(spark: SparkSession, root: str) -> DataFrame:
    """Source/medium pairs with their default channel group."""
    return flatten.channel_groups(events(spark, root))


def new_vs_returning_daily(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Daily new and returning sessions and users."""
    return audience.new_vs_returning_daily(events(spark, root), start, end)


def daily_active_users_rolling(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """DAU, WAU and MAU per date."""
    return audience.daily_active_users_rolling(events(spark, root), start, end)


def weekly_cohort_retention(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Weekly cohort retention."""
    return audience.weekly_cohort_retention(events(spark, root), start, end)


def platform_device_breakdown(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Sessions and engagement by platform, device category and browser."""
    return audience.platform_device_breakdown(events(spark, root), start, end)


def geo_engagement(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Users, sessions and engagement by country and region."""
    return audience.geo_engagement(events(spark, root), start, end)


def campaign_performance(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Module starts and completions by first-touch campaign."""
    return audience.campaign_performance(events(spark, root), start, end)


def utm_campaign_breakdown(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Page views by landing-URL utm tags."""
    return audience.utm_campaign_breakdown(events(spark, root), start, end)


def site_search_terms(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Normalised site search terms."""
    return audience.site_search_terms(events(spark, root), start, end)


def referrer_hosts(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """External referring hosts of page views."""
    return audience.referrer_hosts(events(spark, root), start, end)


def hourly_activity_heatmap(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Activity by local weekday and hour."""
    return audience.hourly_activity_heatmap(events(spark, root), start, end)


def session_summary(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """One row per (user, session id)."""
    return content.session_summary(events(spark, root), start, end)


def landing_pages(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Landing page report."""
    return content.landing_pages(events(spark, root), start, end)


def page_transitions(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Page-to-page navigation counts within sessions."""
    return content.page_transitions(events(spark, root), start, end)


def ordered_cme_funnel(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Strict, time-ordered CME funnel."""
    return content.ordered_cme_funnel(events(spark, root), start, end)


def cme_module_completion(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Per-module starts, completions and time to complete."""
    return content.cme_module_completion(events(spark, root), start, end)


def completion_attribution(spark: SparkSession, root: str, start: str = START, end: str = END, days: int = 30) -> DataFrame:
    """Completions credited to the channels of the visits in the days before them."""
    return completion_credit.completion_attribution(events(spark, root), start, end, days)


def scroll_depth_by_page(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """How far visitors scroll on each page of the site and the course player."""
    return scroll_depth.scroll_depth_by_page(events_of_both_sites(spark, root), start, end)


def module_progress(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """How far sessions get through the lessons of each CME module."""
    return lessons.module_progress(events_of_both_sites(spark, root), start, end)


def cme_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Learning record of every signed-in professional, per CME module."""
    return lessons.cme_transcripts(events_of_both_sites(spark, root))


def person_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One profile per person across cookies, signed-in ids and both sites."""
    return people.person_profiles(events_of_both_sites(spark, root))


def redelivery_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rows, sessions and completions that each re-export of a shard added or removed."""
    return redelivery_audit.redelivery_changes(events(spark, root), read_table(spark, root, "redelivered_events"))


def session_engaged_agreement(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """How often the tag's own engaged flag agrees with the wider engaged rule, on both sites."""
    return rollups.session_engaged_agreement(events_of_both_sites(spark, root), start, end)


def top_pages_per_category(spark: SparkSession, root: str, start: str = START, end: str = END, k: int = 5) -> DataFrame:
    """Top pages by sessions within each category."""
    return content.top_pages_per_category(events(spark, root), start, end, k)


def content_category_daily(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Daily page views and sessions per category."""
    return content.content_category_daily(events(spark, root), start, end)


def audience_segments(spark: SparkSession, root: str, start: str = START, end: str = END, k: int = 7) -> DataFrame:
    """Users grouped into segments by the kinds of content they read."""
    return segments.audience_segments(events(spark, root), start, end, k)


def suspected_bots(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Cookies that look automated."""
    return bots.suspected_bots(events(spark, root), start, end)


def sessions_daily_without_bots(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Daily session report with suspected automated cookies removed."""
    ev = events(spark, root)
    # cookies are removed from the session sums, which are far fewer rows than events
    groups = bots.without_cookies(rollups.session_day_rollup(ev, start, end), bots.suspected_bots(ev, start, end))
    return reports.session_metrics_by_period(groups, "date").orderBy("date")


def dedupe_events(spark: SparkSession, root: str) -> DataFrame:
    """Events with exact duplicate rows removed."""
    return quality.dedupe_events(events(spark, root))


def shard_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per-shard delivery quality profile."""
    return quality.shard_quality_profile(events(spark, root))


def shard_completeness(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Delivered shards for every calendar day of the range."""
    return quality.shard_completeness(events(spark, root), start, end)


def session_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Session ids shared by several cookies."""
    return quality.session_id_collisions(events(spark, root))


def identity_stitching(spark: SparkSession, root: str) -> DataFrame:
    """Cookies linked into persons through signed-in ids."""
    return identity.identity_stitching(events(spark, root))


def approx_daily_users(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Approximate distinct cookies per date."""
    return approx.approx_daily_users(events(spark, root), start, end)


def approx_engagement_percentiles(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Approximate median and p90 of session-day engagement per date."""
    return approx.approx_engagement_percentiles(events(spark, root), start, end)


def approx_top_pages(spark: SparkSession, root: str, start: str = START, end: str = END, support: float = 0.01) -> DataFrame:
    """Pages with at least ``support`` of all page views."""
    return approx.approx_top_pages(events(spark, root), start, end, support)


def _state_dir(spark: SparkSession, job: str, root: str) -> str:
    """Folder for one job's stored state over one input folder, under the shared folder."""
    import hashlib

    key = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/eventlens/v{STATE_VERSION}/{job}/{key}"


def land_event_shards(spark: SparkSession, root: str) -> DataFrame:
    """Land the export into a shard-partitioned table, quarantining invalid rows; returns the landed table."""
    base = _state_dir(spark, "land_event_shards", root)
    landing.land_event_shards(events(spark, root), f"{base}/events")
    return landing.read_landed(spark, landing.landed_path(f"{base}/events"))


def _landed_with_redeliveries(spark: SparkSession, root: str, job: str) -> tuple[str, str]:
    base = _state_dir(spark, job, root)
    landing.land_new_shards(events(spark, root), f"{base}/events", f"{base}/shard_versions")
    landed = landing.landed_path(f"{base}/events")
    redelivered = read_table(spark, root, "redelivered_events")
    landing.apply_shard_redeliveries(spark, landed, f"{base}/shard_versions", redelivered)
    return base, landed


def apply_shard_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """Landed events with each redelivered shard replaced by its latest re-export."""
    _, landed = _landed_with_redeliveries(spark, root, "apply_shard_redeliveries")
    return landing.read_landed(spark, landed)


def erase_professionals(spark: SparkSession, root: str, user_ids: DataFrame) -> DataFrame:
    """Store the three event tables without the given users and the cookies only they used; returns what stays.

    ``user_ids`` has one column of ids. They stay erased: later runs and merges
    of re-exports leave them out too.
    """
    names = ("web_events", "redelivered_events", "course_events")
    stored = erasure.ErasableTables(spark, _state_dir(spark, "erase_professionals", root), names)
    for name in names:
        stored.merge(name, read_table(spark, root, name))
    stored.erase(user_ids)
    return erasure.all_events(stored)


def refresh_after_redelivery(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Daily report stored by date, with only the dates recomputed that new or re-exported shards touch.

    If a run stopped between changing the events and the report, the next one
    recomputes the whole report.
    """
    base = _state_dir(spark, f"refresh_after_redelivery-{start}-{end}", root)
    report, versions = incremental.StoredDailyReport(spark, f"{base}/report"), f"{base}/shard_versions"
    landed = landing.landed_path(f"{base}/events")
    redelivered = read_table(spark, root, "redelivered_events")
    is_current = report.version() > landing.last_change(spark, versions)

    new = landing.land_new_shards(events(spark, root), f"{base}/events", versions)
    newer = landing.newer_redeliveries(spark, versions, redelivered)
    changed = new.select("shard").union(newer.select("shard"))
    before = incremental.shard_dates(landing.read_landed(spark, landed), changed).checkpoint()  # of the shards as they were
    landing.apply_shard_redeliveries(spark, landed, versions, redelivered)
    if not is_current:
        report.refresh(landing.read_landed(spark, landed), start, end)
    elif changed.count() > 0:
        after = incremental.shard_dates(landing.read_landed(spark, landed), changed)
        report.refresh_dates(landing.read_landed(spark, landed), before.unionByName(after), start, end)
    return report.read()


def publish_reports(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Write the four reports as tables, point the dashboard views at them, return rows per view."""
    base = _state_dir(spark, "publish_reports", root)
    ev = events(spark, root)
    tables = {
        "v_sessions_daily": reports.sessions_daily(ev, start, end),
        "v_content_performance": reports.content_performance(ev, start, end),
        "v_event_funnel": reports.event_funnel(ev, start, end),
        "v_traffic_source": reports.traffic_source(ev, start, end),
    }
    publish.publish_tables(spark, tables, base)
    return publish.register_views(spark, base)


def refresh_dashboard(spark: SparkSession, root: str, as_of: str | None = None, days: int = 30) -> DataFrame:
    """Refresh all dashboard datasets for one range of shards, by default the last 30 days, and return their values.

    The events are read once for each of the four reports; the datasets are made
    from the stored reports, each in a table of its own. They change over to the
    new range together, when the run has written the last of them.
    """
    base, ev = _state_dir(spark, "refresh_dashboard", root), events(spark, root)
    start, end = last_days(ev, days, as_of)
    found = {
        "daily": reports.sessions_daily(ev, start, end),
        "content": reports.content_performance(ev, start, end),
        "funnel": reports.event_funnel(ev, start, end),
        "traffic": reports.traffic_source(ev, start, end),
    }
    written = publish.publish_tables(spark, found, f"{base}/reports").collect()
    stored = {r["report"]: spark.read.parquet(r["path"]) for r in written}
    publish.publish_tables(spark, dashboard.datasets(**stored), f"{base}/datasets")
    current = publish.current_tables(spark, f"{base}/datasets").collect()
    tables = [dashboard.metrics(r["report"], spark.read.parquet(r["path"])) for r in current]
    return functools.reduce(DataFrame.union, tables)


def incremental_sessions_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily report kept current as shards arrive, one at a time, resuming after the last completed shard."""
    job = incremental.IncrementalDailyReport(spark, _state_dir(spark, "incremental_sessions_daily", root))
    job.run(events(spark, root))
    return job.read()


def upsert_page_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Page dimension merged shard by shard."""
    catalog = incremental.PageCatalog(spark, _state_dir(spark, "upsert_page_catalog", root))
    catalog.run(events(spark, root))
    return catalog.read()


def quarantine_invalid_events(spark: SparkSession, root: str) -> DataFrame:
    """Rows failing validation checks, with the names of the checks they fail.

    One pass writes every row, with its reasons, into a table partitioned by
    outcome: ``status=validated`` holds the passing rows, ``status=quarantine``
    the failing ones.
    """
    base = _state_dir(spark, "quarantine_invalid_events", root)
    checked = quality.with_reasons(events(spark, root))
    status = F.when(F.size("reasons") == 0, "validated").otherwise("quarantine")
    checked = checked.withColumn("status", status)
    replace = checked.write.mode("overwrite").option("partitionOverwriteMode", "static")
    with open_file_per_partition(spark):
        replace.partitionBy("status").parquet(f"{base}/checked")
    failed = spark.read.schema(checked.schema).parquet(f"{base}/checked").where("status = 'quarantine'")
    return failed.select("shard", "event_date", "event_name", "event_timestamp", "user_pseudo_id", "reasons")


def sessionize_by_inactivity(spark: SparkSession, root: str, start: str = START, end: str = END, gap_minutes: int = 30) -> DataFrame:
    """Sessions rebuilt from 30-minute inactivity gaps per cookie."""
    ev = with_session_fields(shard_range(events(spark, root), start, end)).where(F.col("user_pseudo_id").isNotNull())
    return sessionize.sessionize_by_inactivity(ev, gap_minutes * 60_000_000)


def _stream(spark: SparkSession, root: str):
    return stream_source.read_event_stream(spark, table_path(root, "web_events"))


def stream_land_events(spark: SparkSession, root: str) -> DataFrame:
    """Land the export as it arrives, exactly once across restarts; returns the landed table."""
    base = _state_dir(spark, "stream_land_events", root)
    pipelines.run_landing(_stream(spark, root), base)
    return pipelines.read_landed_stream(spark, base)


def stream_sessions_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily session report maintained from the event stream."""
    base = _state_dir(spark, "stream_sessions_daily", root)
    pipelines.run_sessions_daily(_stream(spark, root), base)
    return pipelines.read_sessions_daily(spark, base)


def stream_event_funnel(spark: SparkSession, root: str) -> DataFrame:
    """CME funnel maintained from the event stream."""
    base = _state_dir(spark, "stream_event_funnel", root)
    pipelines.run_event_funnel(_stream(spark, root), base)
    return pipelines.read_event_funnel(spark, base)


def stream_hourly_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly event counts and users per event name from the event stream."""
    base = _state_dir(spark, "stream_hourly_event_counts", root)
    pipelines.run_hourly_event_counts(_stream(spark, root), base)
    return pipelines.read_hourly_event_counts(spark, base)


def stream_inactivity_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Inactivity-gap sessions maintained from the event stream."""
    base = _state_dir(spark, "stream_inactivity_sessions", root)
    pipelines.run_inactivity_sessions(_stream(spark, root), base)
    return pipelines.read_inactivity_sessions(spark, base)


def daily_session_anomalies(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Days whose session count departs strongly from the trailing four weeks."""
    return dashboard.daily_session_anomalies(_daily(spark, root, start, end))


def daily_sessions_forecast(spark: SparkSession, root: str, horizon: int = 28) -> DataFrame:
    """Forecast of daily sessions and engaged sessions after the report's last date."""
    return modeling.daily_sessions_forecast(_daily(spark, root), horizon)


def completion_propensity(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Completion probability of every user session from its first minutes and context."""
    return modeling.completion_propensity(events(spark, root), start, end)


def content_recommendations(spark: SparkSession, root: str, start: str = START, end: str = END, k: int = 10) -> DataFrame:
    """Top unseen content pages per signed-in professional."""
    return modeling.content_recommendations(events(spark, root), start, end, k)


def funnel_by_channel(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """CME funnel stage counts per channel group."""
    return funnel_ops.funnel_by_channel(events(spark, root), start, end)
