"""Ordered-neighbour operations within a key (a session or a cookie).

A window partitioned by the key alone would put a hot key (a crawler
holding a large share of all rows) into one task. These operators partition
by (key, time bucket) instead, work inside each bucket, and stitch bucket
boundaries through per-bucket first/last summaries, which are small: one
row per non-empty bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MICROS = 3_600_000_000  # one hour


def _bucket(ts: str, bucket_micros: int):
    return F.floor(F.col(ts) / F.lit(bucket_micros))


def time_bucket(ts: str, bucket_micros: int = DEFAULT_BUCKET_MICROS):
    """The time bucket ``consecutive_pairs`` windows by, for callers that partition on it beforehand."""
    return _bucket(ts, bucket_micros)


def consecutive_pairs(
    df: DataFrame,
    keys: list[str],
    ts: str,
    tiebreak: str,
    value: str,
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
    bucket: str | None = None,
) -> DataFrame:
    """Each row's ``value`` paired with the next row's, per key, ordered by (ts, tiebreak).

    Returns ``keys + [from_value, to_value]``; a key with one row gives no pair.
    One window per (key, time bucket) emits the pairs inside the bucket plus
    a marker for the bucket's first and last rows. A second window, over the
    markers only (partitioned by key) with pair rows left in their buckets,
    links each bucket's last row to the next bucket's first row. The input is
    read once, in a single pipeline.

    ``bucket`` names a column of ``df`` that already holds ``time_bucket(ts,
    bucket_micros)``; an input partitioned by ``keys`` and that column then
    reaches the first window without another exchange.
    """
    cols = list(dict.fromkeys([*keys, ts, tiebreak, value]))
    bucket_col = F.col(bucket) if bucket is not None else _bucket(ts, bucket_micros)
    b = df.select(*cols, bucket_col.alias("_bucket"))
    w = Window.partitionBy(*keys, "_bucket").orderBy(ts, tiebreak)
    nxt = F.lead(F.struct(F.col(value).alias("v"))).over(w)
    is_first = F.lag(F.lit(1)).over(w).isNull()
    r = b.select(*keys, "_bucket", F.col(value).alias("_v"), nxt.alias("_next"), is_first.alias("_first"))

    def item(kind, to):
        return F.struct(F.lit(kind).alias("kind"), F.col("_v").alias("from_value"), to.cast("string").alias("to_value"))

    emitted = r.select(
        *keys,
        "_bucket",
        F.inline(
            F.filter(
                F.array(
                    F.when(F.col("_next").isNotNull(), item(0, F.col("_next.v"))),
                    F.when(F.col("_first"), item(1, F.lit(None))),
                    F.when(F.col("_next").isNull(), item(2, F.lit(None))),
                ),
                lambda x: x.isNotNull(),
            )
        ),
    )
    group = F.when(F.col("kind") > 0, F.lit(-1)).otherwise(F.col("_bucket"))
    mw = Window.partitionBy(*keys, group).orderBy("_bucket", "kind")
    following = F.lead(F.struct("kind", "from_value")).over(mw)
    linked = emitted.select(*keys, "kind", "from_value", "to_value", following.alias("_f"))
    across = (F.col("kind") == 2) & (F.col("_f.kind") == 1)
    out = linked.where((F.col("kind") == 0) | across)
    return out.select(*keys, "from_value", F.when(across, F.col("_f.from_value")).otherwise(F.col("to_value")).alias("to_value"))


def gap_session_parts(
    df: DataFrame, key: str, ts: str, gap_micros: int, value: str, bucket_micros: int = DEFAULT_BUCKET_MICROS
) -> DataFrame:
    """Rows of inactivity-gap sessions, rolled up to (key, session start, ``value``) with counts and times.

    A session begins at a key's first row and at every row more than
    ``gap_micros`` after the previous row; equal times never split. Rows are
    windowed per (key, time bucket) to find the session starts inside each
    bucket and rolled up to partial sessions. The partial sessions, a few per
    bucket, are then windowed per key to decide whether each bucket's first
    row continues the previous bucket's last session, and to carry that
    session's start forward. The input is read once and no key's rows are
    ever gathered in one task.

    Returns ``key, session_start_us, value, rows, first_us, last_us``.
    """
    b = df.select(key, ts, value, _bucket(ts, bucket_micros).alias("_bucket"))
    w = Window.partitionBy(key, "_bucket").orderBy(ts)
    prev = F.lag(ts).over(w)
    flagged = b.withColumn("_prev", prev)
    # A range frame takes in every row with the same time, so tied rows agree on their session
    # whatever order the sort gives them.
    local = F.max(F.when(F.col("_prev").isNotNull() & (F.col(ts) - F.col("_prev") > gap_micros), F.col(ts))).over(
        w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    parts = (
        flagged.withColumn("_local", local)
        .groupBy(key, "_bucket", "_local", value)
        .agg(F.count(F.lit(1)).alias("rows"), F.min(ts).alias("first_us"), F.max(ts).alias("last_us"))
    )
    in_bucket = Window.partitionBy(key, "_bucket")
    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    earlier = by_bucket.rangeBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_bfirst", F.min("first_us").over(in_bucket)).withColumn(
        "_prev_last", F.max("last_us").over(earlier)
    )
    first_starts = F.col("_prev_last").isNull() | (F.col("_bfirst") - F.col("_prev_last") > gap_micros)
    parts = parts.withColumn("_first_start", F.when(first_starts, F.col("_bfirst")))
    starts_here = F.greatest(F.col("_local"), F.col("_first_start"))
    parts = parts.withColumn("_carry", F.max(starts_here).over(earlier))
    start = F.coalesce(F.col("_local"), F.col("_first_start"), F.col("_carry"))
    return parts.select(key, start.alias("session_start_us"), value, "rows", "first_us", "last_us")
