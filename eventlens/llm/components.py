"""Connected components of a list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``label`` of every node of the links ``a``, ``b``: the label is the smallest id that it reaches.

    Links move towards the smallest neighbour until each node has one link, to
    its label. Each round shortens paths by half or more, and is stored.
    """
    found = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    found, before = stored(found, "links"), None
    while True:
        # neighbours larger than a node move on to the smallest one around it
        both = found.union(found.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        upward = found.toDF("far", "a").join(nearest, "a").select(F.col("far").alias("a"), F.col("least").alias("b"))
        # smaller neighbours of a node link to the smallest of them
        smallest = upward.groupBy("a").agg(F.min("b").alias("least"))
        moved = upward.join(smallest, "a").select(F.greatest("b", "least").alias("a"), F.least("b", "least").alias("b"))
        found = stored(moved.where("a > b").union(smallest.select("a", "least")).distinct(), "links")
        state = found.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return found.select(F.col("a").alias("id"), F.col("b").alias("label")).union(found.select("b", "b").distinct())
