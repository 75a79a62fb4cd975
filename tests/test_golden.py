"""The four reports on the hand-made event log, against hand-derived rows."""

import datetime as dt

from eventlens.plans import reports
from tests.golden import golden_events
from tests.helpers import spark_rows

RANGE = ("20201101", "20201102")


def rows(df):
    return sorted(spark_rows(df)[1], key=repr)


def test_sessions_daily(spark):
    df = reports.sessions_daily(golden_events(spark), *RANGE)
    assert rows(df) == sorted(
        [
            (dt.date(2020, 11, 1), 2, 1, 50.0, 11.0, 2, 0, 2, 0.0),
            (dt.date(2020, 11, 2), 4, 0, 0.0, 4.7, 0, 3, 0, None),
        ],
        key=repr,
    )


def test_content_performance(spark):
    df = reports.content_performance(golden_events(spark), *RANGE, min_sessions=1)
    assert rows(df) == sorted(
        [
            ("https://h/cme", "Other", 2, 1, 1, 100.0, 14.0, 0.0, 0),
            ("https://h/journal/cme/b", "Clinical Journal", 1, 1, 1, 100.0, 12.0, 0.0, 1),
            ("https://h/cme/a", "CME Module", 1, 1, 0, 0.0, 10.0, 100.0, 0),
        ],
        key=repr,
    )


def test_event_funnel(spark):
    df = reports.event_funnel(golden_events(spark), *RANGE)
    assert spark_rows(df)[1] == [
        (1, "Stage 1: Content view", 5, 3, None, 100.0),
        (2, "Stage 2: CME module start", 2, 2, 33.33, 66.67),
        (3, "Stage 3: CME module complete", 3, 3, -50.0, 100.0),
    ]


def test_event_funnel_empty_input_has_three_rows(spark):
    df = reports.event_funnel(golden_events(spark), "20300101", "20300102")
    assert [r[2:] for r in spark_rows(df)[1]] == [(0, 0, None, None)] * 3


def test_traffic_source(spark):
    df = reports.traffic_source(golden_events(spark), *RANGE, min_sessions=1)
    assert rows(df) == sorted(
        [
            ("(direct)", "(none)", "Direct", 1, 1, 100.0, 14.0, 0, 0, None),
            ("google", "cpc", "Paid Search", 1, 1, 100.0, 14.0, 0, 0, None),
            ("google", "organic", "Organic Search", 1, 1, 100.0, 10.0, 1, 1, 100.0),
            ("newsletter", "email", "Email", 1, 1, 100.0, 12.0, 0, 2, 0.0),
            (None, None, "Other", 1, 0, 0.0, None, 1, 0, None),
        ],
        key=repr,
    )


def test_user_session_keys_agree_without_shared_ids(spark):
    ev = golden_events(spark).where("user_pseudo_id not in ('u4')")
    a = reports.sessions_daily(ev, *RANGE)
    b = reports.sessions_daily(ev, *RANGE, session_key="user_session")
    assert rows(a) == rows(b)
