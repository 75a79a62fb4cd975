"""A small hand-made event log that exercises the reports' edge semantics.

Made up for the tests: two days of events where one session id is shared by
two users, one session has two session_start rows, one session crosses
midnight with exactly 10,000 ms on its first day, and some events lack a
session id or have an empty parameter array.
"""

from __future__ import annotations

from eventlens.schema import EVENT_SCHEMA

# (date, user, session id, event, engagement ms, page URL, source, medium)
ROWS = [
    ("20201101", "u1", 100, "session_start", None, None, "google", "organic"),
    ("20201101", "u1", 100, "page_view", 6000, "https://h/cme/a?x=1", None, None),
    ("20201101", "u1", 100, "scroll", 4000, "https://h/cme/a/", None, None),
    ("20201101", "u1", 100, "add_to_cart", None, "https://h/cme/a", None, None),
    ("20201102", "u1", 100, "purchase", 1, "https://h/cme/a", None, None),
    ("20201101", "u2", 200, "session_start", None, None, "newsletter", "email"),
    ("20201101", "u2", 200, "session_start", None, None, "newsletter", "email"),
    ("20201101", "u2", 200, "page_view", 12000, "https://h/journal/cme/b", None, None),
    ("20201101", "u2", 200, "begin_checkout", None, "https://h/journal/cme/b", None, None),
    ("20201101", "u2", 200, "begin_checkout", None, "https://h/journal/cme/b", None, None),
    ("20201101", "u2", 200, "add_to_cart", None, None, None, None),
    ("20201102", "u3", 300, "session_start", None, None, "(direct)", "(none)"),
    ("20201102", "u3", 300, "page_view", 7000, "https://h/cme/", None, None),
    ("20201102", "u4", 300, "session_start", None, None, "google", "cpc"),
    ("20201102", "u4", 300, "page_view", 7000, "https://h/cme/", None, None),
    ("20201102", "u5", 400, "purchase", None, None, None, None),
    ("20201102", "u6", 500, "session_start", None, None, None, None),
    ("20201102", "u6", 500, "purchase", None, None, None, None),
    ("20201102", "u7", None, "page_view", 3000, "https://h/news/c", None, None),
    ("20201102", "u8", None, "page_view", None, None, None, None),
    ("20210201", "u1", 600, "page_view", 99999, "https://h/cme/a", None, None),
]
EMPTY_PARAMS_ROW = 19  # 0-based index of the row whose parameter array is empty

BASE_MICROS = 1604188800000000  # 2020-11-01 00:00:00 UTC


def _param(key, s=None, i=None):
    return {"key": key, "value": {"string_value": s, "int_value": i, "float_value": None, "double_value": None}}


def event_rows():
    out = []
    for n, (date, user, sid, name, ms, url, source, medium) in enumerate(ROWS):
        params = []
        if sid is not None:
            params.append(_param("ga_session_id", i=sid))
        if ms is not None:
            params.append(_param("engagement_time_msec", i=ms))
        if url is not None:
            params.append(_param("page_location", s=url))
        if n == EMPTY_PARAMS_ROW:
            params = []
        ts = BASE_MICROS + n * 1_000_000 + (86_400_000_000 if date == "20201102" else 0)
        traffic = {"source": source, "medium": medium, "name": None}
        out.append((date, name, ts, user, None, traffic, "WEB", None, None, params, date))
    return out


def golden_events(spark):
    return spark.createDataFrame(event_rows(), EVENT_SCHEMA)
