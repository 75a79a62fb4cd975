"""Approximate summaries for dashboards over very large ranges.

Distinct users use mergeable HyperLogLog sketches (exact for small sets),
percentiles use Spark's bounded-error quantile sketch, and frequent pages are
counted with map-side combined hash aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens import config
from eventlens.functions import event_date
from eventlens.operators.common import with_page_path
from eventlens.operators.rollups import session_day_rollup
from eventlens.sources.events import shard_range

# log2 of the HLL sketch's bucket count: relative standard error about 0.4%.
HLL_LG_K = 16


def approx_daily_users(events: DataFrame, start=config.DEFAULT_START, end=config.DEFAULT_END, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct cookies per date from per-task HLL sketches merged by date."""
    ev = shard_range(events, start, end).where(F.col("user_pseudo_id").isNotNull())
    sk = ev.groupBy(event_date("event_date").alias("date")).agg(F.hll_sketch_agg("user_pseudo_id", lg_k).alias("sk"))
    return sk.select("date", F.hll_sketch_estimate("sk").cast("long").alias("users_estimate"))


def approx_engagement_percentiles(
    events: DataFrame, start=config.DEFAULT_START, end=config.DEFAULT_END, accuracy: int = 10000
) -> DataFrame:
    """Per date: number of session-day groups and approximate median and 90th percentile of their engagement."""
    g = session_day_rollup(events, start, end).where(F.col("session_eng_ms").isNotNull())
    q = F.percentile_approx("session_eng_ms", [0.5, 0.9], accuracy)
    agg = g.groupBy("date").agg(F.count(F.lit(1)).alias("groups"), q.alias("q"))
    return agg.select("date", "groups", F.col("q")[0].cast("long").alias("p50_ms"), F.col("q")[1].cast("long").alias("p90_ms"))


def approx_top_pages(
    events: DataFrame, start=config.DEFAULT_START, end=config.DEFAULT_END, support: float = 0.01
) -> DataFrame:
    """Every page whose share of page views is at least ``support``, with its view count.

    Counts are exact (map-side combined), which satisfies any error bound; the
    total is a one-row global aggregate, broadcast on a constant key.
    """
    ev = shard_range(events, start, end).where(F.col("event_name") == config.PAGE_VIEW)
    ev = with_page_path(ev).where(F.col("page_path").isNotNull())
    counts = ev.groupBy("page_path").agg(F.count(F.lit(1)).alias("est_views"))
    total = counts.agg(F.sum("est_views").alias("_n")).withColumn("_k", F.lit(0))
    joined = counts.withColumn("_k", F.lit(0)).join(F.broadcast(total), "_k")
    return joined.where(F.col("est_views") >= F.lit(support) * F.col("_n")).select("page_path", "est_views")
