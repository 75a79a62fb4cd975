"""Shard-by-shard jobs: stopping and resuming gives the same stored result as one pass."""

import os
import tempfile

from pyspark.sql import functions as F

from eventlens import jobs
from eventlens.plans import incremental, reports
from eventlens.sources import landing
from tests.helpers import spark_rows


def _sorted(df):
    return sorted(spark_rows(df)[1], key=repr)


def _events(spark, sf01):
    ev = jobs.events(spark, sf01)
    return ev.where(F.col("shard") <= "20201120")


def test_incremental_daily_resumes_after_stop(spark, sf01):
    ev = _events(spark, sf01)
    work = tempfile.mkdtemp(prefix="inc-", dir="/tmp")
    job = incremental.IncrementalDailyReport(spark, work)
    assert job.run(ev, stop_after=5) == 5
    resumed = incremental.IncrementalDailyReport(spark, work)
    assert resumed.run(ev, per_batch=3) > 0
    assert resumed.run(ev) == 0
    expected = reports.sessions_daily(ev, None, None)
    assert _sorted(resumed.read()) == _sorted(expected)


def test_page_catalog_resume_and_remerge(spark, sf01):
    ev = _events(spark, sf01)
    work = tempfile.mkdtemp(prefix="cat-", dir="/tmp")
    cat = incremental.PageCatalog(spark, work)
    cat.run(ev, stop_after=4)
    cat.run(ev)
    before = _sorted(cat.read())
    assert cat.run(ev) == 0
    cat.merge_shards(ev, ["20201120", "20201031"])  # the last one, and one in the middle
    assert _sorted(cat.read()) == before
    one_pass = incremental.PageCatalog(spark, tempfile.mkdtemp(prefix="cat1-", dir="/tmp"))
    shards = sorted(r[0] for r in ev.select("shard").distinct().collect())
    one_pass.merge_shards(ev, shards)
    assert _sorted(one_pass.read()) == before
    views = ev.where("event_name = 'page_view'").count()
    assert sum(r["views"] for r in cat.read().collect()) <= views


def test_refreshed_date_without_rows_leaves_the_report(spark, sf01):
    ev = _events(spark, sf01)
    report = incremental.StoredDailyReport(spark, tempfile.mkdtemp(prefix="daily-", dir="/tmp") + "/report")
    report.refresh(ev, None, None)
    left = ev.where("event_date <> '20201105'")
    dates = spark.sql("SELECT date'2020-11-05' AS date UNION ALL SELECT date'2020-11-06'")
    report.refresh_dates(left, dates, None, None)
    assert _sorted(report.read()) == _sorted(reports.sessions_daily(left, None, None))


def test_no_events_give_empty_tables(spark, sf01):
    none = jobs.events(spark, sf01).where("false")
    work = tempfile.mkdtemp(prefix="none-", dir="/tmp")
    daily, pages = incremental.IncrementalDailyReport(spark, f"{work}/a"), incremental.PageCatalog(spark, f"{work}/b")
    assert daily.run(none) == pages.run(none) == 0
    assert daily.read().count() == pages.read().count() == 0
    landing.land_event_shards(none, f"{work}/c")
    assert landing.read_landed(spark, landing.landed_path(f"{work}/c")).count() == 0


def test_state_folder_follows_the_path_as_given(spark, monkeypatch):
    before = jobs._state_dir(spark, "job", "s3a://bucket/export/")
    monkeypatch.chdir("/tmp")
    assert jobs._state_dir(spark, "job", "s3a://bucket/export") == before


def test_publish_replaces_and_registers_views(spark, sf01):
    out = jobs.publish_reports(spark, sf01)
    rows = dict((r["report"], r["rows"]) for r in out.collect())
    assert rows["v_event_funnel"] == 3
    assert rows["v_sessions_daily"] == reports.sessions_daily(jobs.events(spark, sf01)).count()
    again = dict((r["report"], r["rows"]) for r in jobs.publish_reports(spark, sf01).collect())
    assert again == rows
    assert spark.table("v_sessions_daily").count() == rows["v_sessions_daily"]
    assert os.path.exists(sf01)


def test_events_are_read_once_for_all_shards(spark, sf001, monkeypatch):
    ev = jobs.events(spark, sf001).where("shard <= '20201103'")
    passes, split = [], incremental.shard_range
    monkeypatch.setattr(incremental, "shard_range", lambda rows, *ends: (rows is ev and passes.append(ends)) or split(rows, *ends))
    job = incremental.IncrementalDailyReport(spark, tempfile.mkdtemp(prefix="once-", dir="/tmp"))
    assert job.run(ev) > 2 and len(passes) == 1
    assert _sorted(job.read()) == _sorted(reports.sessions_daily(ev, None, None))
    catalog = incremental.PageCatalog(spark, tempfile.mkdtemp(prefix="once-", dir="/tmp"))
    assert catalog.run(ev) > 2 and len(passes) == 1
