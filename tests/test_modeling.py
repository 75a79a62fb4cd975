"""Forecast, completion propensity and recommendations: brute-force and held-out checks."""

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from eventlens import jobs
from eventlens.plans import modeling
from eventlens.schema import EVENT_SCHEMA


def test_forecast_reproduces_a_pure_weekly_pattern(spark):
    # Made-up daily history with an exact weekly shape and a constant level.
    shape = [100, 120, 140, 160, 180, 60, 40]
    start = dt.date(2021, 1, 4)  # a Monday
    rows = [(start + dt.timedelta(days=i), shape[i % 7], shape[i % 7] // 2) for i in range(56)]
    daily = spark.createDataFrame(rows, "date date, sessions bigint, engaged_sessions bigint")
    got = modeling.daily_sessions_forecast(daily, horizon=14).collect()
    assert len(got) == 14
    for r in got:
        i = (r["date"] - start).days
        assert abs(r["sessions_forecast"] - shape[i % 7]) < 1e-6
        assert r["sessions_lower"] <= r["sessions_forecast"] <= r["sessions_upper"]


def test_propensity_beats_chance_on_held_out_sessions(spark, sf01):
    scored = jobs.completion_propensity(spark, sf01)
    assert scored.select("user_pseudo_id", "session_id").distinct().count() == scored.count()
    hold = scored.where(F.col("split") == "holdout")
    auc = BinaryClassificationEvaluator(rawPredictionCol="completion_probability", labelCol="label").evaluate(hold)
    assert auc > 0.75


def test_propensity_features_see_nothing_after_the_cut(spark):
    # Made-up sessions: one completes after 30 minutes, one after 3.
    def event(user, minute, name="page_view", signed_in=None):
        view = _view(user, "https://h/cme/a", 1604210400000000 + minute * 60_000_000)
        return (view[0], name, *view[2:4], signed_in, *view[5:])

    early = [event("late", 0), event("late", 9, "scroll"), event("soon", 0), event("soon", 2, "add_to_cart")]
    done = [event("late", 30, "purchase"), event("soon", 3, "purchase")]
    after = [event("late", 10, "add_to_cart", "hcp-1"), event("late", 31), event("soon", 4, "scroll", "hcp-2")]

    def features(rows):
        found = modeling.session_features(spark.createDataFrame(rows, EVENT_SCHEMA))
        return {r["user_pseudo_id"]: r.asDict() for r in found.collect()}

    got = features(early + done)
    assert features(early + done + after) == got
    assert [got["c-late"][c] for c in ("early_events", "early_scrolls", "label", "completed_early")] == [2, 1, 1, False]
    assert [got["c-soon"][c] for c in ("early_events", "early_module_starts", "label", "completed_early")] == [2, 1, 1, True]
    assert features(early)["c-late"]["label"] == 0


def _view(uid, page, ts):
    params = [
        {"key": "ga_session_id", "value": {"string_value": None, "int_value": 1, "float_value": None, "double_value": None}},
        {"key": "page_location", "value": {"string_value": page, "int_value": None, "float_value": None, "double_value": None}},
    ]
    return ("20201101", "page_view", ts, "c-" + uid, uid, None, "WEB", None, None, params, "20201101")


def test_recommendations_follow_planted_groups_and_skip_seen_pages(spark):
    # Made-up readers in two interest groups; each reader misses one page of their group.
    group_a = [f"https://h/cme/a{i}" for i in range(6)]
    group_b = [f"https://h/journal/b{i}" for i in range(6)]
    rows, ts = [], 0
    for g, pages in (("a", group_a), ("b", group_b)):
        for u in range(12):
            uid = f"hcp-{g}{u:02d}"
            for j, page in enumerate(pages):
                if j == u % 6:
                    continue
                for _ in range(3):
                    ts += 1
                    rows.append(_view(uid, page, ts))
    ev = spark.createDataFrame(rows, EVENT_SCHEMA)
    recs = modeling.content_recommendations(ev, k=1, rank=4).collect()
    assert len(recs) == 24
    for r in recs:
        group, u = r["user_id"][4], int(r["user_id"][5:])
        missing = (group_a if group == "a" else group_b)[u % 6]
        assert r["rank"] == 1
        assert r["page_path"] == missing
