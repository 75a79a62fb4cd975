"""Funnels over (user, session id) groups.

An open funnel counts, per stage, the groups that have any event of the
stage, in any order. Stage labels come from a small stage table that is
broadcast after a size check; all stages are counted in one grouped pass,
and the stage table is joined back so every stage has a row, also on empty
input. Rates come from a window over a funnel's few stage rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens import config
from eventlens.functions import has_params, pct, round_ratio
from eventlens.operators.common import broadcast_if_small, with_session_fields
from eventlens.sources.events import shard_range
from eventlens.schema import FUNNEL_STAGES_SCHEMA


def stage_table(spark: SparkSession, stages=config.CME_FUNNEL, funnel_name: str = "cme") -> DataFrame:
    """Stage rows ``(funnel_name, stage_order, funnel_stage, event_name)`` from a list of triples."""
    rows = [(funnel_name, int(o), label, name) for o, label, name in stages]
    return spark.createDataFrame(rows, FUNNEL_STAGES_SCHEMA)


def funnel_groups(events: DataFrame, event_names, start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """Rows in range with one of the funnel's event names and a non-empty parameter array."""
    ev = shard_range(events, start, end).where(F.col("event_name").isin(*event_names) & has_params())
    return with_session_fields(ev)


def session_stage_flags(events: DataFrame, start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """Per (user, session id), NULLs being values: 0/1 flags for each CME stage reached."""
    names = [n for _, _, n in config.CME_FUNNEL]
    ev = funnel_groups(events, names, start, end)

    def flag(name):
        return F.max(F.when(F.col("event_name") == name, 1).otherwise(0))

    return ev.groupBy("user_pseudo_id", F.col("sid").alias("session_id")).agg(
        flag(config.PAGE_VIEW).alias("saw_content"),
        flag(config.MODULE_START).alias("started_module"),
        flag(config.MODULE_COMPLETE).alias("completed_module"),
    )


MAX_FILTERED_NAMES = 1000


def reached_stages(
    events: DataFrame, stages: DataFrame, start=config.DEFAULT_START, end=config.DEFAULT_END, known_rows: int | None = None
) -> DataFrame:
    """One row per (funnel, stage, user, session id) group that reached the stage.

    ``stages`` must be small (a funnel definition table); it is broadcast after
    a row-count check, or directly when ``known_rows`` gives its size.
    """
    stage_events = broadcast_if_small(stages.select("funnel_name", "stage_order", "event_name").distinct(), known_rows=known_rows)
    names = [r["event_name"] for r in stages.select("event_name").distinct().limit(MAX_FILTERED_NAMES + 1).collect()]
    ev = shard_range(events, start, end).where(has_params())
    if len(names) <= MAX_FILTERED_NAMES:  # then the scan skips other events; the join alone can't tell it to
        ev = ev.where(F.col("event_name").isin(names))
    ev = with_session_fields(ev).select("event_name", "user_pseudo_id", "sid")
    return ev.join(stage_events, "event_name").select("funnel_name", "stage_order", "user_pseudo_id", "sid").distinct()


def funnel_report(reached: DataFrame, stages: DataFrame) -> DataFrame:
    """Users, sessions, drop-off and cumulative conversion for every stage row.

    users = distinct non-NULL users, sessions = distinct non-NULL session ids
    among the stage's groups. Drop-off is against the previous stage order and
    conversion against the funnel's lowest stage order, both to 2 dp.
    """
    counts = reached.groupBy("funnel_name", "stage_order").agg(
        F.count_distinct("user_pseudo_id").alias("users"), F.count_distinct("sid").alias("sessions")
    )
    labels = stages.select("funnel_name", "stage_order", "funnel_stage").distinct()
    joined = labels.join(counts, ["funnel_name", "stage_order"], "left").select(
        "funnel_name",
        "stage_order",
        "funnel_stage",
        F.coalesce("users", F.lit(0)).alias("users"),
        F.coalesce("sessions", F.lit(0)).alias("sessions"),
    )
    w = Window.partitionBy("funnel_name").orderBy("stage_order")
    prev = F.lag("sessions").over(w)
    first = F.first("sessions").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return joined.select(
        "funnel_name",
        "stage_order",
        "funnel_stage",
        "users",
        "sessions",
        round_ratio(prev - F.col("sessions"), prev, 100, 2).alias("drop_off_from_prev_pct"),
        pct(F.col("sessions"), first).alias("cumulative_conversion_pct"),
    )


def open_funnel(
    events: DataFrame, stages: DataFrame, start=config.DEFAULT_START, end=config.DEFAULT_END, known_rows: int | None = None
) -> DataFrame:
    """Every funnel of ``stages`` computed as an open funnel over ``events``."""
    return funnel_report(reached_stages(events, stages, start, end, known_rows), stages)


def funnel_by_channel(events: DataFrame, start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """CME funnel stage counts per channel group of the rows' traffic source.

    A (user, session id) group belongs to every channel group found among its
    funnel rows; the set per group is bounded by the number of channel
    labels, so it is gathered with ``collect_set`` and exploded against the
    stages the group reached.
    """
    from eventlens.functions import channel_group

    names = [n for _, _, n in config.CME_FUNNEL]
    ev = funnel_groups(events, names, start, end).withColumn(
        "channel_group", channel_group(F.col("traffic_source.source"), F.col("traffic_source.medium"))
    )

    def reached(name):
        return F.max(F.col("event_name") == name)

    groups = ev.groupBy("user_pseudo_id", "sid").agg(
        F.collect_set("channel_group").alias("channels"),
        *[reached(n).alias(f"s{o}") for o, _, n in config.CME_FUNNEL],
    )
    stages = F.filter(
        F.array(*[F.when(F.col(f"s{o}"), F.lit(o)) for o, _, _ in config.CME_FUNNEL]), lambda x: x.isNotNull()
    )
    with_stages = groups.select("user_pseudo_id", "sid", "channels", stages.alias("stages"))
    by_channel = with_stages.select("user_pseudo_id", "sid", F.explode("channels").alias("channel_group"), "stages")
    cells = by_channel.select("user_pseudo_id", "sid", "channel_group", F.explode("stages").alias("stage_order"))
    counts = cells.groupBy("channel_group", "stage_order").agg(
        F.count_distinct("user_pseudo_id").alias("users"), F.count_distinct("sid").alias("sessions")
    )
    labels = stage_table(events.sparkSession).select("stage_order", "funnel_stage")
    # The labels are the three literal CME stages.
    return counts.join(F.broadcast(labels), "stage_order").select(
        "channel_group", F.col("stage_order").cast("int").alias("stage_order"), "funnel_stage", "users", "sessions"
    )
