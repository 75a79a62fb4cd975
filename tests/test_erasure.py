"""Erased people stay out of the stored event tables, whatever is merged later."""

import datetime as dt
import pathlib
import tempfile

from eventlens.schema import EVENT_SCHEMA, REDELIVERY_SCHEMA
from eventlens.sources.erasure import ErasableTables

NAMES = ("web_events", "course_events")


def _row(shard, n, cookie, user):
    return (shard, "page_view", n, cookie, user, None, "WEB", None, None, [], shard)


def _left(tables, name="web_events"):
    return sorted(r["event_timestamp"] for r in tables.read(name).collect())


def _ids(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "id string")


def _files(base):
    return {str(p): p.stat().st_mtime_ns for p in pathlib.Path(base).rglob("part-*")}


def test_erased_people_stay_out_of_later_exports(spark):
    # Made-up people: u1 owns cookie a and shares cookie s with u2.
    web = [
        _row("20201101", 1, "a", "u1"), _row("20201101", 2, "s", None), _row("20201101", 2, "s", None),
        _row("20201102", 3, "a", None), _row("20201103", 4, "s", "u2"), _row("20201103", 5, None, None),
        _row("20201104", 6, "s", "u1"), _row("20201104", 7, "b", "U1"),
    ]
    course = [_row("20201101", 8, "a", None), _row("20201102", 9, "s", "u2")]
    base = tempfile.mkdtemp(prefix="erase-", dir="/tmp")
    tables = ErasableTables(spark, base, NAMES)
    tables.merge("web_events", spark.createDataFrame(web, EVENT_SCHEMA))
    tables.merge("course_events", spark.createDataFrame(course, EVENT_SCHEMA))
    before = _files(base)
    tables.erase(_ids(spark, "u1", None))
    assert _left(tables) == [2, 2, 4, 5, 7] and _left(tables, "course_events") == [9]
    after = _files(base)
    assert [f for f in before if "shard=20201103" in f and after.get(f) != before[f]] == []

    tables.merge("web_events", spark.createDataFrame(web, EVENT_SCHEMA))
    tables.erase(_ids(spark, "u1"))
    assert _files(base) == after  # running again writes nothing

    # a re-export brings erased rows back, and ties cookie c, until now nobody's, to the erased user
    tables.merge("course_events", spark.createDataFrame([_row("20201105", 10, "c", None)], EVENT_SCHEMA))
    assert _left(tables, "course_events") == [9, 10]
    again = [_row("20201102", 11, "a", None), _row("20201101", 12, "c", "u1"), _row("20201101", 13, "s", None)]
    export = spark.createDataFrame([r + (dt.datetime(2020, 11, 9),) for r in again], REDELIVERY_SCHEMA)
    for _ in range(2):
        tables.merge("web_events", export)
        assert _left(tables) == [4, 5, 7, 13] and _left(tables, "course_events") == [9]


def test_shared_cookie_goes_with_its_last_user(spark):
    tables = ErasableTables(spark, tempfile.mkdtemp(prefix="erase-", dir="/tmp"), NAMES)
    tables.merge("web_events", spark.createDataFrame([_row("20201101", n, "s", u) for n, u in enumerate(("u1", "u2", None))], EVENT_SCHEMA))
    tables.erase(_ids(spark, "u1"))
    assert _left(tables) == [1, 2]
    tables.erase(_ids(spark, "u2"))
    assert _left(tables) == []


def test_nothing_stored_and_nobody_asked(spark):
    tables = ErasableTables(spark, tempfile.mkdtemp(prefix="erase-", dir="/tmp"), NAMES)
    tables.merge("web_events", spark.createDataFrame([], EVENT_SCHEMA))
    tables.erase(_ids(spark))
    assert _left(tables) == [] and tables.suppressed().isEmpty()


def test_erasing_shuffles_no_stored_rows(spark, monkeypatch):
    # Made-up people.
    tables = ErasableTables(spark, tempfile.mkdtemp(prefix="erase-", dir="/tmp"), NAMES)
    rows = [_row(f"2020110{1 + n % 3}", n, f"c{n}", f"u{n % 4}") for n in range(12)]
    tables.merge("web_events", spark.createDataFrame(rows, EVENT_SCHEMA))
    frame, moved = type(spark.range(1)), []
    hint = frame.hint
    monkeypatch.setattr(frame, "hint", lambda self, name, *keys: moved.append(name) or hint(self, name, *keys))
    tables.erase(_ids(spark, "u1"))
    assert "rebalance" not in moved and _left(tables) == [n for n in range(12) if n % 4 != 1]
