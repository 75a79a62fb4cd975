"""Audience segments are as near to their users as promised, and no worse than favourite categories."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens import config, jobs
from eventlens.plans.segments import audience_segments, reading_profiles
from eventlens.schema import EVENT_SCHEMA
from tests.conftest import data_root
from tests.test_lessons_and_people import event


def _squares(profiles: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances of each profile to every group's mean, and to its own group's."""
    names, own = np.unique(groups, return_inverse=True)
    means = np.array([profiles[groups == g].mean(axis=0) for g in names])
    squares = ((profiles[:, None] - means) ** 2).sum(axis=2)
    return squares, squares[np.arange(len(own)), own]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("k", [7, 12])
def test_users_are_nearest_to_their_own_segment(spark, folder, k):
    ev = jobs.events(spark, os.path.join(data_root(), folder))
    profiles = reading_profiles(ev, config.DEFAULT_START, config.DEFAULT_END, 5)
    rows = audience_segments(ev, k=k).join(profiles, "user_pseudo_id").collect()
    assert len(rows) == profiles.count() > 0
    shares, segments = np.array([r["profile"] for r in rows]), np.array([r["segment"] for r in rows])
    assert np.allclose(shares.sum(axis=1), 1) and set(segments) <= set(range(k))
    squares, own = _squares(shares, segments)
    assert np.allclose(np.sqrt(own), [r["distance"] for r in rows], atol=1e-9)
    assert np.mean(own <= squares.min(axis=1) + 1e-12) >= 0.99
    assert own.sum() <= _squares(shares, shares.argmax(axis=1))[1].sum() + 1e-9


def test_few_users_and_none(spark):
    views = [event(cookie=c, url=f"https://h/{page}/x") for c, page in [("a", "news"), ("b", "news"), ("c", "cme")] for _ in range(5)]
    views += [event(cookie="d", url="https://h/news/x")] * 4 + [event(cookie=None, url="https://h/news/x")] * 9
    found = audience_segments(spark.createDataFrame(views, EVENT_SCHEMA)).agg(
        F.collect_set("user_pseudo_id"), F.count_distinct("segment"), F.max("distance")
    ).first()
    assert (set(found[0]), found[1], found[2]) == ({"a", "b", "c"}, 2, 0.0)
    assert audience_segments(spark.createDataFrame([], EVENT_SCHEMA)).count() == 0
