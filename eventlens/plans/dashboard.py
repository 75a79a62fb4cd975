"""Dashboard datasets, each derived from a report's rows the way the dashboard
re-aggregates them (scorecards sum daily counts, average daily rates, and so on).

Report outputs are small (one row per date, page, stage or source), so the
unpartitioned windows here run over report-sized inputs only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions import pct, round_ratio


def _all() -> Window:
    """A window over all rows of a (report-sized) DataFrame."""
    return Window.partitionBy()


def _hundredths(rate: Column) -> Column:
    """A rate rounded to 2 dp as an exact integer number of hundredths."""
    return F.round(rate * 100).cast("long")


def overview_scorecards(daily: DataFrame) -> DataFrame:
    """Total sessions, engaged sessions and completions, and the mean daily engagement rate.

    A session crossing midnight counts on each date, as in the daily report.
    The mean is the unweighted mean of the non-NULL daily rates, to 2 dp.
    """
    agg = daily.agg(
        F.sum("sessions").alias("total_sessions"),
        F.sum("engaged_sessions").alias("engaged_sessions"),
        F.sum(_hundredths(F.col("engagement_rate_pct"))).alias("rate_h"),
        F.count("engagement_rate_pct").alias("rate_n"),
        F.sum("cme_completions").alias("cme_completions"),
    )
    return agg.select(
        "total_sessions",
        "engaged_sessions",
        round_ratio(F.col("rate_h"), F.col("rate_n") * 100, 1, 2).alias("avg_engagement_rate_pct"),
        "cme_completions",
    )


def sessions_trend(daily: DataFrame, as_of=None, days: int = 90) -> DataFrame:
    """Sessions and engaged sessions for dates in ``[as_of - (days - 1), as_of]``.

    ``as_of`` defaults to the latest report date. Dates without sessions stay absent.
    """
    end = F.max("date").over(_all()) if as_of is None else F.lit(as_of).cast("date")
    d = daily.select("date", "sessions", "engaged_sessions", end.alias("_as_of"))
    return (
        d.where((F.col("date") <= F.col("_as_of")) & (F.col("date") >= F.date_sub(F.col("_as_of"), days - 1)))
        .drop("_as_of")
        .orderBy("date")
    )


def filter_category(content: DataFrame, categories=None) -> DataFrame:
    """Keep report rows whose category is in ``categories`` (all when None)."""
    if categories is None:
        return content
    return content.where(F.col("content_category").isin(*list(categories)))


def content_table(content: DataFrame, categories=None, page: int = 0, size: int = 20) -> DataFrame:
    """One page of the content table: engaged sessions descending, then page path."""
    w = Window.orderBy(F.desc("engaged_sessions"), F.asc("page_path"))
    numbered = filter_category(content, categories).withColumn("row_number", F.row_number().over(w))
    lo, hi = page * size + 1, page * size + size
    return (
        numbered.where(F.col("row_number").between(lo, hi))
        .select(
            "row_number",
            "content_category",
            "page_path",
            "unique_sessions",
            "engaged_sessions",
            "page_engagement_rate_pct",
            "avg_time_on_page_sec",
            "pdf_downloads",
        )
        .orderBy("row_number")
    )


def category_engagement(content: DataFrame, categories=None) -> DataFrame:
    """Engaged sessions summed over each category's reported pages, and the page count."""
    return (
        filter_category(content, categories)
        .groupBy("content_category")
        .agg(F.sum("engaged_sessions").alias("engaged_sessions"), F.count(F.lit(1)).alias("pages"))
        .orderBy(F.desc("engaged_sessions"), "content_category")
    )


def content_scatter(content: DataFrame) -> DataFrame:
    """One point per reported page: time on page (x), scroll rate (y), sessions (size), category."""
    return content.select(
        "page_path",
        "content_category",
        F.col("avg_time_on_page_sec").alias("x"),
        F.col("scroll_depth_75_rate_pct").alias("y"),
        F.col("unique_sessions").alias("size"),
    )


def completion_scorecard(daily: DataFrame) -> DataFrame:
    """Completions over starts across the range, as a percentage to 1 dp."""
    agg = daily.agg(F.sum("cme_completions").alias("cme_completions"), F.sum("cme_starts").alias("cme_starts"))
    return agg.select("cme_completions", "cme_starts", pct(F.col("cme_completions"), F.col("cme_starts"), 1).alias("completion_rate_pct"))


def funnel_steps(funnel: DataFrame) -> DataFrame:
    """Sessions per funnel stage in stage order."""
    return funnel.select("stage_order", "funnel_stage", "sessions").orderBy("stage_order")


def funnel_detail(funnel: DataFrame) -> DataFrame:
    """Stage table: sessions, users, drop-off and conversion, in stage order."""
    return funnel.orderBy("stage_order").select(
        "funnel_stage", "sessions", "users", "drop_off_from_prev_pct", "cumulative_conversion_pct"
    )


def channel_share(traffic: DataFrame) -> DataFrame:
    """Sessions per channel group and the group's share of all reported sessions."""
    per = traffic.groupBy("channel_group").agg(F.sum("sessions").alias("sessions"))
    return per.select(
        "channel_group", "sessions", (F.col("sessions") / F.sum("sessions").over(_all())).alias("share")
    ).orderBy(F.desc("sessions"), "channel_group")


def _heat(col: str) -> Column:
    lo, hi = F.min(col).over(_all()), F.max(col).over(_all())
    return F.when(hi != lo, (F.col(col) - lo) / (hi - lo))


def traffic_table_heat(traffic: DataFrame) -> DataFrame:
    """Traffic rows with min-max heat values for the engagement and completion rates."""
    return traffic.select(
        "channel_group",
        "source",
        "medium",
        "sessions",
        "engagement_rate_pct",
        "avg_engagement_seconds",
        "cme_completions",
        "cme_completion_rate_pct",
        _heat("engagement_rate_pct").alias("engagement_heat"),
        _heat("cme_completion_rate_pct").alias("completion_heat"),
    ).orderBy(F.desc("sessions"), F.asc_nulls_last("source"), F.asc_nulls_last("medium"))


def daily_session_anomalies(daily: DataFrame, window_days: int = 28, min_days: int = 7, threshold: float = 3.0) -> DataFrame:
    """Flag report dates whose sessions depart from the trailing ``window_days`` days.

    For each date the prior rows are the report dates in ``[d - window_days,
    d - 1]``; with at least ``min_days`` of them the z-score uses their mean
    and population standard deviation. The window runs over the report's
    one row per date.
    """
    day = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    prior = Window.orderBy(day).rangeBetween(-window_days, -1)
    stats = daily.select(
        "date",
        "sessions",
        F.count("sessions").over(prior).alias("_n"),
        F.avg("sessions").over(prior).alias("_mean"),
        F.stddev_pop("sessions").over(prior).alias("_std"),
    )
    enough = F.col("_n") >= min_days
    mean = F.when(enough, F.col("_mean"))
    std = F.when(enough, F.col("_std"))
    z = F.when(enough & (F.col("_std") != 0), (F.col("sessions") - F.col("_mean")) / F.col("_std"))
    return stats.select(
        "date",
        "sessions",
        mean.alias("trailing_mean"),
        std.alias("trailing_std"),
        z.alias("z_score"),
        F.coalesce(F.abs(z) >= threshold, F.lit(False)).alias("is_anomaly"),
    ).orderBy("date")


def datasets(daily: DataFrame, content: DataFrame, funnel: DataFrame, traffic: DataFrame) -> dict[str, DataFrame]:
    """Every dataset of the four dashboard pages, from the reports of one date range."""
    return {
        "overview_scorecards": overview_scorecards(daily),
        "sessions_trend": daily.select("date", "sessions", "engaged_sessions"),
        "content_table": content_table(content, size=content.count()),
        "category_engagement": category_engagement(content),
        "content_scatter": content_scatter(content),
        "completion_scorecard": completion_scorecard(daily),
        "funnel_steps": funnel_steps(funnel),
        "funnel_detail": funnel_detail(funnel),
        "channel_share": channel_share(traffic),
        "traffic_table_heat": traffic_table_heat(traffic),
    }


def metrics(name: str, dataset: DataFrame) -> DataFrame:
    """A dataset as one row for each of its rows and numeric columns, so that datasets can stand in one table.

    ``item`` says which row it is: its date, page, stage or source, or else its
    category or channel; scorecards have none.
    """
    keys = ("date", "page_path", "funnel_stage", "source", "content_category", "channel_group")
    item = next((F.col(k).cast("string") for k in keys if k in dataset.columns), F.lit(None).cast("string"))
    medium = F.col("medium") if "medium" in dataset.columns else F.lit(None).cast("string")
    numeric = [f.name for f in dataset.schema if isinstance(f.dataType, T.NumericType)]
    each = F.explode(F.array(*(F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in numeric)))
    return dataset.select(F.lit(name).alias("dataset"), item.alias("item"), medium.alias("medium"), each.alias("m")).select(
        "dataset", "item", "medium", "m.metric", "m.value"
    )
