"""Audience segments: users grouped by the kinds of content they read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens import config
from eventlens.functions import content_category
from eventlens.operators.common import with_page_path
from eventlens.sources.events import shard_range

CATEGORIES = [*dict.fromkeys(label for _, label in config.CATEGORY_RULES), config.OTHER]
Centre = tuple[float, ...]


def reading_profiles(events: DataFrame, start: str, end: str, min_views: int) -> DataFrame:
    """Per user with enough page views: the share of each content category in them, as an array ``profile``."""
    views = with_page_path(shard_range(events, start, end).where(F.col("event_name") == config.PAGE_VIEW))
    views = views.where("page_path IS NOT NULL AND user_pseudo_id IS NOT NULL")
    views = views.select("user_pseudo_id", content_category("page_path").alias("category"))
    counts = [F.count_if(F.col("category") == label).alias(f"n{i}") for i, label in enumerate(CATEGORIES)]
    users = views.groupBy("user_pseudo_id").agg(F.count(F.lit(1)).alias("n"), *counts).where(F.col("n") >= min_views)
    return users.select("user_pseudo_id", F.array(*[F.col(f"n{i}") / F.col("n") for i in range(len(CATEGORIES))]).alias("profile"))


def _distances(centres: list[Centre]) -> Column:
    """Squared distance of a profile to each centre."""
    return F.array(*[sum((F.get("profile", F.lit(i)) - F.lit(x)) ** 2 for i, x in enumerate(c)) for c in centres])


def _nearest(centres: list[Centre]) -> Column:
    """Number of the nearest centre, the first of equally near ones."""
    distances = _distances(centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _first_centres(profiles: DataFrame, k: int) -> list[Centre]:
    """Mean profiles of the users of each favourite category, then the profiles farthest from all centres so far."""
    favourite = F.array_position("profile", F.array_max("profile"))
    means = profiles.groupBy(favourite.alias("favourite")).agg(F.count(F.lit(1)).alias("users"), *_mean_profile())
    centres = [tuple(r)[2:] for r in means.orderBy(F.desc("users"), "favourite").limit(k).collect()]
    while centres and len(centres) < k:
        distance, profile = profiles.agg(F.max(F.struct(F.array_min(_distances(centres)), "profile"))).first()[0]
        if distance == 0:
            break  # there are fewer different profiles than segments
        centres.append(tuple(profile))
    return centres


def _mean_profile() -> list[Column]:
    return [F.avg(F.get("profile", F.lit(i))) for i in range(len(CATEGORIES))]


def _moved(profiles: DataFrame, before: list[Centre], centres: list[Centre]) -> tuple[float, list[Centre]]:
    """Put each user to the nearest of ``centres``: the new mean profiles, and the share of users that this brings nearer.

    Users were in the segment of the nearest centre in ``before``. A segment that nobody is in keeps its centre.
    """
    distances = _distances(centres)
    nearer = F.get(distances, _nearest(before)) > F.array_min(distances)
    found = profiles.groupBy(_nearest(centres).alias("segment")).agg(
        F.count(F.lit(1)).alias("users"), F.count_if(nearer).alias("nearer"), *_mean_profile()
    ).collect()
    means = {r["segment"]: tuple(r)[3:] for r in found}
    share = sum(r["nearer"] for r in found) / sum(r["users"] for r in found)
    return share, [means.get(i, c) for i, c in enumerate(centres)]


def audience_segments(
    events: DataFrame, start: str = config.DEFAULT_START, end: str = config.DEFAULT_END,
    k: int = 7, min_views: int = 5, max_misplaced: float = 0.005, max_rounds: int = 200,
) -> DataFrame:
    """Each user's segment, and the distance of their profile to the segment's mean profile.

    Segments start as the users of each favourite category. Each round moves
    every user to the nearest mean and takes new means, which only brings users
    nearer to them, until at most ``max_misplaced`` of the users are nearer to
    another segment's mean than to their own. A round is one pass over the
    users, and only the ``k`` means leave Spark.
    """
    profiles = reading_profiles(events, start, end, min_views).checkpoint()  # read in each round
    before = _first_centres(profiles, k)
    if not before:
        return profiles.select("user_pseudo_id", F.lit(0).alias("segment"), F.lit(0.0).alias("distance"))
    _, centres = _moved(profiles, before, before)
    for _ in range(max_rounds):
        share, after = _moved(profiles, before, centres)
        if share <= max_misplaced:
            own = _nearest(before)
            distance = F.sqrt(F.get(_distances(centres), own))
            return profiles.select("user_pseudo_id", own.alias("segment"), distance.alias("distance"))
        before, centres = centres, after
    raise RuntimeError(f"the segments still changed after {max_rounds} rounds")
