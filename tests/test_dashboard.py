"""Dashboard datasets with their parameters, against brute force over the report rows."""

import datetime as dt

from eventlens import jobs
from eventlens.plans import dashboard, reports


def test_content_table_filter_and_pages(spark, sf01):
    content = reports.content_performance(jobs.events(spark, sf01))
    rows = sorted(content.collect(), key=lambda r: (-r["engaged_sessions"], r["page_path"]))
    cats = ["CME Module", "Clinical Journal"]
    kept = [r for r in rows if r["content_category"] in cats]
    page1 = dashboard.content_table(content, cats, page=1, size=5).collect()
    assert [r["page_path"] for r in page1] == [r["page_path"] for r in kept[5:10]]
    assert [r["row_number"] for r in page1] == list(range(6, 6 + len(page1)))
    assert dashboard.content_table(content, cats, page=100, size=5).count() == 0
    assert dashboard.content_table(content).count() == min(20, len(rows))


def test_category_engagement_and_scatter(spark, sf01):
    content = reports.content_performance(jobs.events(spark, sf01))
    rows = content.collect()
    got = {r["content_category"]: (r["engaged_sessions"], r["pages"]) for r in dashboard.category_engagement(content).collect()}
    expected = {}
    for r in rows:
        e, n = expected.get(r["content_category"], (0, 0))
        expected[r["content_category"]] = (e + r["engaged_sessions"], n + 1)
    assert got == expected
    only = dashboard.category_engagement(content, ["Other"]).collect()
    assert all(r["content_category"] == "Other" for r in only)
    assert dashboard.content_scatter(content).count() == len(rows)


def test_sessions_trend_window(spark, sf01):
    daily = reports.sessions_daily(jobs.events(spark, sf01), None, None)
    as_of = dt.date(2020, 12, 15)
    got = [r["date"] for r in dashboard.sessions_trend(daily, as_of, days=10).collect()]
    all_dates = [r["date"] for r in daily.collect()]
    assert got == sorted(d for d in all_dates if as_of - dt.timedelta(days=9) <= d <= as_of)
    latest = max(all_dates)
    default = [r["date"] for r in dashboard.sessions_trend(daily).collect()]
    assert max(default) == latest and min(default) >= latest - dt.timedelta(days=89)


def test_scorecards_on_empty_range(spark, sf01):
    daily = reports.sessions_daily(jobs.events(spark, sf01), "20300101", "20300131")
    r = dashboard.overview_scorecards(daily).first()
    assert tuple(r) == (None, None, None, None)
    c = dashboard.completion_scorecard(daily).first()
    assert c["completion_rate_pct"] is None


def test_heat_and_share_bounds(spark, sf01):
    traffic = reports.traffic_source(jobs.events(spark, sf01))
    heat = dashboard.traffic_table_heat(traffic).collect()
    for r in heat:
        for h in (r["engagement_heat"], r["completion_heat"]):
            assert h is None or 0.0 <= h <= 1.0
    shares = dashboard.channel_share(traffic).collect()
    assert abs(sum(r["share"] for r in shares) - 1.0) < 1e-9
    steps = dashboard.funnel_steps(reports.event_funnel(jobs.events(spark, sf01))).collect()
    assert [r["stage_order"] for r in steps] == [1, 2, 3]


def test_refresh_covers_one_range_with_every_dataset(spark, sf01):
    start, end = jobs.last_days(jobs.events(spark, sf01), 30, "20201215")
    assert (start, end) == ("20201116", "20201215")
    for as_of in ("20210110", "20201215"):  # the second run replaces the first
        rows = jobs.refresh_dashboard(spark, sf01, as_of).collect()
        got = {(r["dataset"], r["item"], r["medium"], r["metric"]): r["value"] for r in rows}
        assert len(got) == len(rows)
    assert len({k[0] for k in got}) == 10
    daily = jobs.sessions_daily(spark, sf01, start, end).collect()
    trend = {(k[1], k[3]): v for k, v in got.items() if k[0] == "sessions_trend"}
    assert trend == {(str(r["date"]), c): r[c] for r in daily for c in ("sessions", "engaged_sessions")}
    assert got["overview_scorecards", None, None, "total_sessions"] == sum(r["sessions"] for r in daily)
    traffic = jobs.traffic_table_heat(spark, sf01, start, end).collect()
    assert all(got["traffic_table_heat", r["source"], r["medium"], "sessions"] == r["sessions"] for r in traffic)
    funnel = jobs.event_funnel(spark, sf01, start, end).collect()
    assert [got["funnel_steps", r["funnel_stage"], None, "sessions"] for r in funnel] == [r["sessions"] for r in funnel]


def test_refresh_without_events_keeps_scorecards_and_stages(spark, sf001):
    got = {(r["dataset"], r["item"], r["metric"]): r["value"] for r in jobs.refresh_dashboard(spark, sf001, "19990101").collect()}
    assert {k[0] for k in got} == {"overview_scorecards", "completion_scorecard", "funnel_steps", "funnel_detail"}
    assert got["completion_scorecard", None, "completion_rate_pct"] is None


def test_funnel_detail_shows_each_stage_in_order(spark):
    columns = "funnel_stage string, stage_order int, users long, sessions long, drop_off_from_prev_pct double, cumulative_conversion_pct double"
    funnel = spark.createDataFrame([("b", 2, 3, 4, 60.0, 40.0), ("a", 1, 7, 10, None, 100.0)], columns)
    assert [tuple(r) for r in dashboard.funnel_detail(funnel).collect()] == [("a", 10, 7, None, 100.0), ("b", 4, 3, 60.0, 40.0)]
