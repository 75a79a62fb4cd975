"""Credit for module completions, shared among the channels of the visits before them.

A completion's path may span weeks, and one cookie may have very many visits
and completions. So neither is joined to the other: counts per channel run over
each hour of a cookie and over its hours, and a path is the difference between
the counts at its two ends.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens import config
from eventlens.functions import channel_group, event_param, query_param, url_host
from eventlens.operators.common import with_session_fields
from eventlens.operators.quality import dedupe_events
from eventlens.sources.events import shard_range

HOUR = 3_600_000_000  # microseconds
CHANNELS = [label for _, label in config.CHANNEL_MEDIUM_RULES] + [config.DIRECT, config.OTHER]
UNATTRIBUTED = "Unattributed"


def _visit_channel(location: Column, referrer: Column) -> Column:
    """Channel of a visit by its first page: its utm tags, else an external referrer, else direct."""
    medium, host = query_param(location, "utm_medium"), url_host(referrer)
    tagged = channel_group(query_param(location, "utm_source"), medium)
    external = host.isNotNull() & ~host.eqNullSafe(url_host(location))
    return F.when(medium.isNotNull(), tagged).when(external, "Referral").otherwise(config.DIRECT)


def session_touches(events: DataFrame) -> DataFrame:
    """Cookie, session id, time and channel (its place in ``CHANNELS``) of every session's first page view.

    Page views are first reduced to one row per page and session, by a hash aggregate.
    """
    views = with_session_fields(events).where(F.col("event_name") == config.PAGE_VIEW)
    views = views.where("user_pseudo_id IS NOT NULL AND sid IS NOT NULL")
    location, referrer = (event_param(key, "string").alias(key) for key in ("page_location", "page_referrer"))
    pages = views.groupBy("user_pseudo_id", "sid", location, referrer).agg(F.min("event_timestamp").alias("at"))
    nulls_last = [c for key in ("page_location", "page_referrer") for c in (F.col(key).isNull().alias(f"no_{key}"), F.col(key))]
    first = pages.groupBy("user_pseudo_id", "sid").agg(F.min(F.struct("at", *nulls_last)).alias("first"))
    channel = _visit_channel(F.col("first.page_location"), F.col("first.page_referrer"))
    place = F.array_position(F.array(*map(F.lit, CHANNELS)), channel).cast("int") - 1
    return first.select("user_pseudo_id", "sid", F.col("first.at").alias("at"), place.alias("channel"))


def completion_paths(touches: DataFrame, completions: DataFrame, days: int) -> DataFrame:
    """``n`` completions, and the ``first`` and ``last`` channel and ``touches`` per channel of the path that led to them.

    ``completions`` has cookie, time and number of completions then. A path holds
    the touches of the ``days`` before it and of its own moment.
    """
    reach = days * 24 * HOUR
    counts = [f"n{i}" for i in range(len(CHANNELS))]

    # at equal times the start of a path comes before touches, its end after them
    none = F.lit(None)
    end = completions.select("user_pseudo_id", "at", F.lit(2).alias("side"), none.cast("long").alias("sid"),
                             none.cast("int").alias("channel"), F.col("at").alias("moment"), "n")
    start = end.withColumn("side", F.lit(0)).withColumn("at", F.col("at") - reach)
    visits = touches.select("user_pseudo_id", "at", F.lit(1), "sid", "channel", none.cast("long"), none.cast("long"))
    steps = end.union(start).union(visits).withColumn("hour", F.col("at") - F.pmod("at", F.lit(HOUR)))

    order = [F.col(c) for c in ("at", "side", "sid")]
    so_far = Window.partitionBy("user_pseudo_id", "hour").rowsBetween(Window.unboundedPreceding, 0)
    forward, backward = so_far.orderBy(*order), so_far.orderBy(*[c.desc() for c in order])
    nearest = lambda c, window: F.last(c, ignorenulls=True).over(window)
    counted = {c: F.count_if(F.col("channel") == i).over(forward) for i, c in enumerate(counts)}
    steps = steps.select("*", *(c.alias(n) for n, c in counted.items()),
                         nearest("channel", forward).alias("before"), nearest("channel", backward).alias("after"))
    steps = steps.checkpoint()  # read twice below

    # the last step of an hour knows the hour's counts and last touch, the first step its first touch
    whole = steps.groupBy("user_pseudo_id", "hour").agg(
        *(F.max(c).alias(c) for c in counts),
        F.max(F.struct(*order, "before"))["before"].alias("last_touch"),
        F.min(F.struct(*order, "after"))["after"].alias("first_touch"),
    )
    others = Window.partitionBy("user_pseudo_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier, later = others.orderBy("hour"), others.orderBy(F.col("hour").desc())
    hours = whole.select(
        F.col("user_pseudo_id").alias("cookie"), F.col("hour").alias("of_hour"),
        *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_earlier") for c in counts),
        nearest("last_touch", earlier).alias("touch_earlier"), nearest("first_touch", later).alias("touch_later"),
    )
    same_hour = F.col("user_pseudo_id").eqNullSafe(F.col("cookie")) & (F.col("hour") == F.col("of_hour"))
    ends = steps.where("side != 1").join(hours, same_hour)

    is_end = F.col("side") == 2
    on_path = [F.sum(F.when(is_end, 1).otherwise(-1) * (F.col(c) + F.col(f"{c}_earlier"))) for c in counts]
    return ends.groupBy("user_pseudo_id", "moment").agg(
        F.max("n").alias("n"),
        F.max(F.when(~is_end, F.coalesce("after", "touch_later"))).alias("first"),
        F.max(F.when(is_end, F.coalesce("before", "touch_earlier"))).alias("last"),
        F.array(*on_path).alias("touches"),
    )


def completion_attribution(
    events: DataFrame, start: str = config.DEFAULT_START, end: str = config.DEFAULT_END, days: int = 30
) -> DataFrame:
    """Completions credited to each channel: by first touch, by last touch, in equal shares, and any part in them.

    A completion that no visit led to counts for ``Unattributed``, so every column
    but ``assisted`` sums to the number of completions. Repeated rows count once.
    """
    ev = shard_range(events, start, end)
    done = dedupe_events(ev.where(F.col("event_name") == config.MODULE_COMPLETE))
    done = done.groupBy("user_pseudo_id", F.col("event_timestamp").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    paths = completion_paths(session_touches(ev), done, days)

    length = functools.reduce(Column.__add__, [F.col("touches")[i] for i in range(len(CHANNELS))])
    channels = F.array(*map(F.lit, CHANNELS))
    n = F.col("n")
    part = lambda touched, i: F.struct(
        F.get(channels, i).alias("channel"),
        F.when(F.col("first") == i, n).otherwise(0).alias("first_touch"),
        F.when(F.col("last") == i, n).otherwise(0).alias("last_touch"),
        (n * touched / F.col("length")).alias("linear"),
        F.when(touched > 0, n).otherwise(0).alias("assisted"),
    )
    nobody = F.struct(F.lit(UNATTRIBUTED).alias("channel"), n.alias("first_touch"), n.alias("last_touch"),
                      n.cast("double").alias("linear"), n.alias("assisted"))
    shares = F.when(F.col("length") > 0, F.transform("touches", part)).otherwise(F.array(nobody))
    credit = paths.withColumn("length", length).select(F.inline(shares)).where("assisted > 0")
    return credit.groupBy("channel").agg(*(F.sum(c).alias(c) for c in ("first_touch", "last_touch", "linear", "assisted")))
