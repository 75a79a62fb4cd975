"""Column helpers on edge cases: parameter lookup, URLs, labels, rounding."""

import pytest
from pyspark.sql import functions as F

from eventlens.functions import (
    channel_group,
    content_category,
    event_date,
    event_param,
    local_hour,
    local_weekday,
    normalize_search_term,
    page_path,
    pct,
    query_param,
    round_ratio,
    url_host,
)
from eventlens.schema import EVENT_PARAMS


def _p(key, s=None, i=None):
    return {"key": key, "value": {"string_value": s, "int_value": i, "float_value": None, "double_value": None}}


def _params_df(spark, arrays):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("event_params", EVENT_PARAMS)])
    return spark.createDataFrame([(n, a) for n, a in enumerate(arrays)], schema)


def test_event_param_first_match_and_slots(spark):
    arrays = [
        None,
        [],
        [_p("other", i=1)],
        [_p("ga_session_id", s="12")],
        [_p("ga_session_id", i=5), _p("ga_session_id", i=6)],
        [_p("x", i=9), _p("ga_session_id", i=7)],
        [None, _p("ga_session_id", i=8)],
    ]
    df = _params_df(spark, arrays).orderBy("n")
    got = [r[0] for r in df.select(event_param("ga_session_id")).collect()]
    assert got == [None, None, None, None, 5, 7, 8]
    with pytest.raises(Exception):
        _params_df(spark, [[_p("k", i=1), _p("k", i=2)]]).select(event_param("k", strict=True)).collect()
    assert _params_df(spark, [[_p("k", i=1), _p("j", i=2), _p("j", i=3)]]).select(event_param("k", strict=True)).first()[0] == 1


def test_event_date_rejects_invalid_dates(spark):
    df = spark.createDataFrame([("20201341",)], "d string")
    with pytest.raises(Exception):
        df.select(event_date("d")).collect()


@pytest.mark.parametrize(
    "url, expected",
    [
        ("h/a//", "h/a/"),
        ("h/a/#top", "h/a/#top"),
        ("h/cme/?a=1#x", "h/cme"),
        ("https://H/Journal/x/?utm=1", "https://H/Journal/x"),
        ("a?b?c/", "a"),
        ("line/\n", "line/\n"),
        (None, None),
    ],
)
def test_page_path(spark, url, expected):
    assert spark.createDataFrame([(url,)], "u string").select(page_path("u")).first()[0] == expected


def test_categories_and_channels(spark):
    paths = ["https://h/journal/cme/x", "https://h/cme", "https://h/cme/a", "https://h/Journal/a", "https://h/guide/x"]
    got = [r[0] for r in spark.createDataFrame([(p,) for p in paths], "p string").select(content_category("p")).collect()]
    assert got == ["Clinical Journal", "Other", "CME Module", "Other", "Prescribing Guide"]
    pairs = [("google", "CPC"), ("google", "(none)"), ("(direct)", "(none)"), ("x", None), ("x", "social-network"), ("x", "ppc")]
    got = [r[0] for r in spark.createDataFrame(pairs, "s string, m string").select(channel_group("s", "m")).collect()]
    assert got == ["Other", "Other", "Direct", "Other", "Organic Social", "Paid Search"]


def test_exact_rounding_ties(spark):
    df = spark.createDataFrame([(23, 4000), (1, 8), (-1, 8), (2, 3), (0, 0), (5, None)], "n long, d long")
    got = [r[0] for r in df.select(pct(F.col("n"), F.col("d"))).collect()]
    assert got == [0.58, 12.5, -12.5, 66.67, None, None]
    one_dp = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 100, 1)).collect()]
    assert one_dp == [0.6, 12.5, -12.5, 66.7, None, None]


def test_url_parts_and_search_terms(spark):
    rows = [
        ("https://WWW.Example.org:8080/a?b#c", "x?utm_source=news&utm_medium=&utm_source=two#frag"),
        ("no-scheme/path", "x?utm_campaignx=1&utm_campaign=a=b"),
        ("ftp://host?q", "x"),
    ]
    df = spark.createDataFrame(rows, "u string, q string")
    got = df.select(
        url_host("u"), query_param("q", "utm_source"), query_param("q", "utm_medium"), query_param("q", "utm_campaign")
    ).collect()
    assert [tuple(r) for r in got] == [
        ("www.example.org:8080", "news", "", None),
        (None, None, None, "a=b"),
        ("host", None, None, None),
    ]
    # Made-up search terms with odd spacing and case.
    terms = spark.createDataFrame([("  Heart\tFAILURE  ",), ("\u00c4rzte\u00a0 Leitfaden",), ("   ",)], "t string")
    assert [r[0] for r in terms.select(normalize_search_term("t")).collect()] == ["heart failure", "\u00e4rzte leitfaden", ""]


def test_site_time_parts(spark):
    # 2020-11-02 04:30 UTC is Sunday 2020-11-01 23:30 in site time (UTC-5).
    df = spark.createDataFrame([(1604291400000000,)], "ts long")
    assert tuple(df.select(local_weekday("ts"), local_hour("ts")).first()) == (7, 23)


def test_scale_conf_sizes_partitions():
    from eventlens.session import scale_conf

    small = scale_conf(10 * 1024 * 1024)
    assert small["spark.sql.shuffle.partitions"] == "1"
    big = scale_conf(100 * 1024**4)
    assert big["spark.sql.shuffle.partitions"] == "409600"
    assert int(big["spark.sql.files.maxPartitionBytes"]) == 256 * 1024 * 1024
