"""Completion credit and scroll depth on small rows with known results."""

from eventlens import config
from eventlens.plans.completion_credit import HOUR, completion_attribution
from eventlens.plans.scroll_depth import scroll_depth_by_page
from eventlens.schema import EVENT_SCHEMA

NOON = 1604232000000000  # 2020-11-01 12:00 UTC
DAY = 24 * HOUR


def _event(name, at, cookie, sid=None, url=None, referrer=None, depth=None):
    slots = lambda s=None, i=None: {"string_value": s, "int_value": i, "float_value": None, "double_value": None}
    ints = [(k, slots(i=v)) for k, v in (("ga_session_id", sid), ("percent_scrolled", depth)) if v is not None]
    texts = [(k, slots(s=v)) for k, v in (("page_location", url), ("page_referrer", referrer)) if v is not None]
    return ("20201101", name, at, cookie, None, None, "WEB", None, None, [{"key": k, "value": v} for k, v in ints + texts], "20201101")


def test_credit_follows_paths_across_hours_and_ends_after_thirty_days(spark):
    mail, search = "https://h/a?utm_source=x&utm_medium=email", "https://h/a?utm_medium=organic"
    views = [
        _event(config.PAGE_VIEW, NOON, "c", 1, mail),
        _event(config.PAGE_VIEW, NOON + 5, "c", 1, search),  # the same session's second page
        _event(config.PAGE_VIEW, NOON + 3 * DAY, "c", 2, "https://h/b", "https://other/x"),
        _event(config.PAGE_VIEW, NOON + 30 * DAY, "c", 4, search),
        _event(config.PAGE_VIEW, NOON + 30 * DAY, "c", 3, "https://h/b", "https://h/a"),
        _event(config.PAGE_VIEW, NOON + 30 * DAY + 1, "c", 5, mail),
    ]
    done = [
        _event(config.MODULE_COMPLETE, NOON + 30 * DAY, "c", 9),  # path: email, referral, direct, search
        _event(config.MODULE_COMPLETE, NOON + 30 * DAY, "c", 9),  # the same row again
        _event(config.MODULE_COMPLETE, NOON + 3 * DAY, "c"),  # email, referral
        _event(config.MODULE_COMPLETE, NOON + 33 * DAY + 1, "c"),  # direct, search, email
        _event(config.MODULE_COMPLETE, NOON - 1, "c"),
        _event(config.MODULE_COMPLETE, NOON, None),
    ]
    found = completion_attribution(spark.createDataFrame(views + done, EVENT_SCHEMA)).collect()
    got = {r["channel"]: (r["first_touch"], r["last_touch"], round(r["linear"], 6), r["assisted"]) for r in found}
    third = 1 / 3
    assert got == {
        "Email": (2, 1, round(0.25 + 0.5 + third, 6), 3),
        "Referral": (0, 1, 0.75, 2),
        "Direct": (1, 0, round(0.25 + third, 6), 2),
        "Organic Search": (0, 1, round(0.25 + third, 6), 2),
        "Unattributed": (2, 2, 2.0, 2),
    }


def test_no_completions_and_no_visits(spark):
    assert completion_attribution(spark.createDataFrame([], EVENT_SCHEMA)).count() == 0
    assert scroll_depth_by_page(spark.createDataFrame([], EVENT_SCHEMA)).count() == 0


def test_depths_of_any_size_count_all_visits_that_reach_them(spark):
    page = "https://h/a"
    scrolls = [("u1", 25), ("u1", 90), ("u1", 90), ("u2", 25), ("u3", 5000), ("u4", -3), ("u4", None)]
    rows = [_event(config.SCROLL, NOON, user, 1, page, depth=depth) for user, depth in scrolls]
    rows += [_event(config.PAGE_VIEW, NOON, user, 1, page + "?q", depth=99) for user in ("u1", "u5")]
    found = scroll_depth_by_page(spark.createDataFrame(rows, EVENT_SCHEMA)).orderBy("depth")
    assert [tuple(r)[1:] for r in found.collect()] == [
        (-3, 1, 4, 5, 80.0), (25, 2, 3, 5, 60.0), (90, 2, 2, 5, 40.0), (5000, 1, 1, 5, 20.0),
    ]
