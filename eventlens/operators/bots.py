"""Suspected automated cookies: many page views with almost no engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens import config
from eventlens.operators.common import with_session_fields
from eventlens.sources.events import shard_range


def suspected_bots(
    events: DataFrame,
    start=config.DEFAULT_START,
    end=config.DEFAULT_END,
    min_page_views: int = 100,
    max_eng_ms_per_view: float = 1000,
) -> DataFrame:
    """Cookies with at least ``min_page_views`` page views and under ``max_eng_ms_per_view`` ms per view."""
    ev = with_session_fields(shard_range(events, start, end)).where(F.col("user_pseudo_id").isNotNull())
    per = ev.groupBy("user_pseudo_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == config.PAGE_VIEW).alias("page_views"),
        F.coalesce(F.sum("ms"), F.lit(0)).cast("long").alias("total_eng_ms"),
        F.count_distinct("event_date").alias("active_days"),
    )
    per = per.withColumn("eng_ms_per_view", F.try_divide(F.col("total_eng_ms").cast("double"), F.col("page_views")))
    return per.where((F.col("page_views") >= min_page_views) & (F.col("eng_ms_per_view") < max_eng_ms_per_view))


def without_cookies(rows: DataFrame, cookies: DataFrame) -> DataFrame:
    """Events, or sums of them by cookie, minus the rows of the given cookies; rows without a cookie stay.

    An anti join: the flagged set is left to the planner, which broadcasts it
    when adaptive execution measures it small.
    """
    flagged = cookies.select("user_pseudo_id").distinct()
    return rows.join(flagged, "user_pseudo_id", "left_anti").select(*rows.columns)
