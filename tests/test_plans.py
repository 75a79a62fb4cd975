"""Physical plans keep the properties the jobs rely on at scale."""

import re

import pytest

from eventlens import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def static_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.unset("spark.sql.maxMetadataStringLength")


REPORTS = ["sessions_daily", "content_performance", "event_funnel", "traffic_source"]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_push_the_shard_range_into_the_scan(spark, sf01, static_plans, name):
    plan = _plan(getattr(jobs, name)(spark, sf01))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(shard,20201101\)", plan)
    assert "LessThanOrEqual(shard,20210131)" in plan


def test_parameter_lookup_reads_only_key_and_one_slot(spark, sf01, static_plans):
    plan = _plan(jobs.sessions_daily(spark, sf01))
    schema = re.search(r"ReadSchema: (struct<[^\n]*)", plan).group(1)
    assert "event_params:array<struct<key:string,value:struct<int_value:bigint>>>" in schema
    assert "traffic_source" not in schema and "geo" not in schema


def test_content_report_uses_top_k(spark, sf01, static_plans):
    assert "TakeOrderedAndProject" in _plan(jobs.content_performance(spark, sf01))


@pytest.mark.parametrize(
    "name",
    REPORTS
    + ["platform_device_breakdown", "daily_active_users_rolling", "session_summary", "flatten_events", "param_slot_profile"]
    + ["sessionize_by_inactivity", "page_transitions", "geo_engagement"],
)
def test_single_scan_and_no_python(spark, sf01, static_plans, name):
    plan = _plan(getattr(jobs, name)(spark, sf01))
    assert plan.count("FileScan parquet") == 1, name
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)
    assert "CartesianProduct" not in plan


def test_no_unpartitioned_window_over_events(spark, sf01, static_plans):
    for name in ("session_summary", "page_transitions", "sessionize_by_inactivity", "platform_device_breakdown"):
        plan = _plan(getattr(jobs, name)(spark, sf01))
        assert "SinglePartition" not in plan, name


def test_page_transitions_removes_duplicates_and_orders_in_one_exchange(spark, sf01, static_plans):
    lines = _plan(jobs.page_transitions(spark, sf01)).splitlines()
    first_window = max(i for i, line in enumerate(lines) if "Window [" in line)
    below = [line for line in lines[first_window:] if "Exchange" in line]
    assert len(below) == 1 and "hashpartitioning(user_pseudo_id" in below[0], below
