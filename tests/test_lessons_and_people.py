"""Lessons, persons and re-exports on small rows, made up for the tests, with results derived by hand."""

import datetime as dt

import pytest

from eventlens.operators.rollups import session_engaged_agreement
from eventlens.plans.lessons import cme_transcripts, module_progress
from eventlens.plans.people import person_profiles
from eventlens.plans.redelivery_audit import redelivery_changes
from eventlens.schema import EVENT_SCHEMA, REDELIVERY_SCHEMA

NOON = 1604232000000000  # 2020-11-01 12:00 UTC
MINUTE = 60_000_000


def event(name="page_view", at=0, cookie=None, user=None, sid=1, url=None, ms=None, tag=None, date="20201101", shard="20201101"):
    """One event; ``tag`` is the value of ``session_engaged``, as a number or a text."""
    value = lambda v: {
        "string_value": v if isinstance(v, str) else None, "int_value": v if isinstance(v, int) else None,
        "float_value": None, "double_value": None,
    }
    given = {"ga_session_id": sid, "page_location": url, "engagement_time_msec": ms, "session_engaged": tag}
    params = [{"key": k, "value": value(v)} for k, v in given.items() if v is not None]
    return (date, name, NOON + at * MINUTE, cookie, user, None, "WEB", None, None, params, shard)


@pytest.fixture
def table(spark):
    return lambda rows: spark.createDataFrame(rows, EVENT_SCHEMA)


def test_progress_is_the_furthest_lesson_even_when_others_are_skipped(table):
    base = "https://lesson-9/cme/a"  # a host is no path segment
    visits = {"u1": ["/lesson-1", "/lesson-04?x=/lesson-7", "/lesson-2"], "u2": ["/lesson-1/quiz", "/lesson-1"], "u3": ["/lesson-2#end"]}
    rows = [event(cookie=u, url=base + page) for u, pages in visits.items() for page in pages]
    ignored = ["/Lesson-3", "/lesson-12345", "/lesson-", "/lesson-3x", ""]
    rows += [event(cookie="u4", url=base + page) for page in ignored] + [event(cookie="u5", url="https://h/news/lesson-1")]
    rows += [event(cookie=None, url=base + "/lesson-8"), event(cookie="u6", sid=None, url=base + "/lesson-8")]
    found = module_progress(table(rows)).orderBy("lesson").collect()
    assert [tuple(r) for r in found] == [(base, 1, 2, 3, 1, 100.0), (base, 2, 2, 2, 1, 66.67), (base, 4, 1, 1, 1, 33.33)]


def test_transcript_counts_repeated_deliveries_once(table):
    url = "https://h/cme/a/lesson-%d"
    rows = [
        event(at=5, user="p", url=url % 1, ms=30_000), event(at=5, user="p", url=url % 1, ms=30_000),
        event(at=6, user="p", url=url % 1, ms=60_000), event("add_to_cart", 7, user="p", url=url % 2),
        event("purchase", 9, user="p", url=url % 3), event("purchase", 8, user="p", url=url % 3),
        event("purchase", 4, user="q", url=url % 1), event("scroll", 3, user="r", url=url % 1), event(at=1, cookie="c", url=url % 1),
    ]
    at = lambda m: dt.datetime(2020, 11, 1, 12, m)
    found = {r["user_id"]: tuple(r)[2:] for r in cme_transcripts(table(rows)).collect()}
    assert found == {
        "p": ("completed", at(5), at(7), at(8), 1, 1.5),
        "q": ("completed", at(4), None, at(4), 0, 0.0),
        "r": ("viewed", at(3), None, None, 0, 0.0),
    }


def test_persons_are_linked_through_long_chains_and_lone_ids_stay(table):
    chain = [event(at=i, cookie=f"c{(i + 1) // 2:02}", user=f"u{i // 2:02}", sid=i % 3, ms=10) for i in range(40)]
    rows = chain + [chain[0], event(cookie="c03", date="20201102"), event(cookie="lone", sid=None), event(user="only"), event()]
    found = {r["person_key"]: r for r in person_profiles(table(rows)).collect()}
    assert set(found) == {"u:u00", "c:lone", "u:only"}
    giant = found["u:u00"]
    pairs = {(r[3], i % 3) for i, r in enumerate(chain)} | {("c03", 1)}
    assert (giant["cookies"], giant["user_ids"], giant["active_days"]) == (21, 20, 2)
    assert (giant["sessions"], giant["page_views"], giant["total_eng_ms"]) == (len(pairs), 41, 400)
    assert tuple(found["c:lone"])[1:3] == (1, 0) and found["c:lone"]["sessions"] == 0 and found["c:lone"]["total_eng_ms"] is None
    assert tuple(found["u:only"])[1:3] == (0, 1) and found["u:only"]["sessions"] == 0


def test_each_reexport_is_compared_with_the_content_before_it(spark, table):
    a, b, c = (event(at=i, cookie="u", sid=i) for i in range(3))
    done, other = event("purchase", 4, cookie="u", sid=1), event(shard="20201105")
    new = event(shard="20201107")
    first, second = dt.datetime(2020, 11, 3), dt.datetime(2020, 11, 4)
    exports = [r + (first,) for r in (a, a, b, done)] + [r + (second,) for r in (b, c, done, done)] + [new + (first,)]
    changes = redelivery_changes(table([a, a, a, b, other]), spark.createDataFrame(exports, REDELIVERY_SCHEMA))
    assert sorted(tuple(r) for r in changes.collect()) == [
        ("20201101", first, 4, 4, 3, 1, 1, 2, 2, 0, 1),
        ("20201101", second, 4, 4, 2, 2, 2, 2, 2, 1, 2),
        ("20201107", first, 0, 1, 0, 1, 0, 0, 0, 0, 0),
    ]


def test_tag_and_rule_of_engagement(table):
    rows = [event(cookie="u1", tag=1), event("scroll", cookie="u1", tag="0"), event("scroll", cookie="u2", tag="1", ms=10_001)]
    rows += [event(cookie="u3", tag="yes"), event(cookie="u4", tag=2), event("purchase", cookie="u5", tag=0), event(cookie=None, tag=1)]
    found = session_engaged_agreement(table(rows)).collect()
    assert {tuple(r) for r in found} == {(1, 0, 1, 20.0, False), (1, 1, 1, 20.0, True), (None, 0, 2, 40.0, True), (0, 1, 1, 20.0, False)}


def test_empty_tables(spark, table):
    nothing = table([])
    for report in (module_progress, cme_transcripts, person_profiles, session_engaged_agreement):
        assert report(nothing).count() == 0
    assert redelivery_changes(nothing, spark.createDataFrame([], REDELIVERY_SCHEMA)).count() == 0
