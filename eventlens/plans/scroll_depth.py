"""How far down their pages visitors scroll."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens import config
from eventlens.functions import event_param, pct
from eventlens.operators.common import with_page_path, with_session_fields
from eventlens.sources.events import shard_range

BLOCK = 1024  # depths whose visits one task adds up


def scroll_depth_by_page(events: DataFrame, start: str = config.DEFAULT_START, end: str = config.DEFAULT_END) -> DataFrame:
    """Per page and scroll depth that occurs there: scroll events, and the visits that went at least so deep.

    A visit is a page in a session. Visits without a scroll count among the
    page's visits only. Depths come from the data and may be any integers, so
    visits are added up within blocks of depths first, then over a page's blocks.
    """
    ev = with_page_path(with_session_fields(shard_range(events, start, end)))
    ev = ev.where(F.col("event_name").isin(config.PAGE_VIEW, config.SCROLL))
    ev = ev.where("page_path IS NOT NULL AND user_pseudo_id IS NOT NULL AND sid IS NOT NULL")
    depth = F.when(F.col("event_name") == config.SCROLL, event_param("percent_scrolled")).alias("depth")
    visit = ["page_path", "user_pseudo_id", "sid"]
    depths = ev.groupBy(*visit, depth).agg(F.count(F.lit(1)).alias("events"))

    # a visit has one row per depth, so it counts at its greatest one
    deepest = F.max("depth").over(Window.partitionBy(*visit))
    ended = depths.withColumn("ends_here", F.col("depth").eqNullSafe(deepest))
    cells = ended.groupBy("page_path", "depth").agg(
        F.sum("events").alias("scroll_events"), F.count_if("ends_here").alias("visits")
    )
    cells = cells.withColumn("block", F.floor(F.col("depth") / BLOCK)).checkpoint()  # read twice below

    page = Window.partitionBy("page_path")
    deeper = page.orderBy(F.col("block").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = cells.groupBy("page_path", "block").agg(F.sum("visits").alias("visits"))
    blocks = blocks.select(
        "page_path", "block",
        F.coalesce(F.sum("visits").over(deeper), F.lit(0)).alias("deeper_blocks"), F.sum("visits").over(page).alias("page_visits"),
    )
    in_block = Window.partitionBy("page_path", "block").orderBy(F.col("depth").desc())
    reached = F.sum("visits").over(in_block.rowsBetween(Window.unboundedPreceding, 0))
    found = cells.where("depth IS NOT NULL").withColumn("reached", reached).join(blocks, ["page_path", "block"])
    visits = (F.col("reached") + F.col("deeper_blocks")).alias("reached_visits")
    found = found.select("page_path", "depth", "scroll_events", visits, "page_visits")
    return found.withColumn("reached_pct", pct(F.col("reached_visits"), F.col("page_visits")))
