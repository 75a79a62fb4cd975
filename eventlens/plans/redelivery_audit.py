"""What re-exports of daily shards changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens import config
from eventlens.functions import session_id
from eventlens.operators.common import broadcast_if_small
from eventlens.operators.quality import row_digest


def redelivery_changes(events: DataFrame, redelivered: DataFrame) -> DataFrame:
    """Per re-export: rows, sessions and completions before and after it, and how many rows were added and removed.

    A re-export is compared with the one before it, the first with the shard's
    rows in ``events``. Copies of a row count. Rows are told apart by a digest,
    counted per version, and each count then stands on both sides it belongs to:
    after its own re-export, and before the next.
    """
    by_time = Window.partitionBy("shard").orderBy("exported_at")  # re-exports of one shard: a few
    exports = redelivered.select("shard", "exported_at").distinct()
    exports = exports.withColumn("earlier", F.lag("exported_at").over(by_time))
    before = F.struct(F.col("earlier").alias("content"), F.lit(True).alias("is_before"))
    after = F.struct(F.col("exported_at").alias("content"), F.lit(False).alias("is_before"))
    sides = exports.select("shard", "exported_at", F.inline(F.array(before, after))).checkpoint()

    first = events.withColumn("content", F.lit(None).cast("timestamp"))
    first = first.join(broadcast_if_small(sides.select("shard").distinct()), "shard", "left_semi")
    rows = first.unionByName(redelivered.withColumnRenamed("exported_at", "content"))
    completes = (F.col("event_name") == config.MODULE_COMPLETE).alias("completes")
    rows = rows.select("shard", "content", "user_pseudo_id", session_id().alias("sid"), completes, row_digest())
    counts = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))

    sides = sides.withColumnsRenamed({"shard": "of_shard", "content": "of_content"})
    same = (F.col("shard") == F.col("of_shard")) & F.col("content").eqNullSafe(F.col("of_content"))
    compared = counts.join(broadcast_if_small(sides), same)
    session = ["shard", "exported_at", "user_pseudo_id", "sid"]
    side = lambda is_before: F.coalesce(F.sum(F.when(F.col("is_before") == is_before, F.col("n"))), F.lit(0))
    distinct = compared.groupBy(*session, "completes", "digest").agg(side(True).alias("before"), side(False).alias("after"))
    done = lambda n: F.sum(F.when(F.col("completes"), F.col(n)).otherwise(0))
    sessions = distinct.groupBy(*session).agg(
        F.sum("before").alias("before"), F.sum("after").alias("after"), F.sum(F.least("before", "after")).alias("unchanged"),
        done("before").alias("done_before"), done("after").alias("done_after"),
    )
    known = F.col("user_pseudo_id").isNotNull() & F.col("sid").isNotNull()
    total = sessions.groupBy("shard", "exported_at").agg(
        F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"), F.sum("unchanged").alias("rows_unchanged"),
        F.count_if(known & (F.col("before") > 0)).alias("sessions_before"),
        F.count_if(known & (F.col("after") > 0)).alias("sessions_after"),
        F.sum("done_before").alias("completions_before"), F.sum("done_after").alias("completions_after"),
    )
    return total.select(
        "shard", "exported_at", "rows_before", "rows_after", "rows_unchanged",
        (F.col("rows_after") - F.col("rows_unchanged")).alias("rows_added"),
        (F.col("rows_before") - F.col("rows_unchanged")).alias("rows_removed"),
        "sessions_before", "sessions_after", "completions_before", "completions_after",
    )
