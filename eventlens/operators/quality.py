"""Data-quality checks of the export: exact duplicates, invalid rows, shard
delivery profiles and session id collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import config
from eventlens.functions import event_time, has_param_value, has_params, has_repeated_key, session_id
from eventlens.functions.time import local_day_number
from eventlens.schema import EVENT_COLUMNS

# Validation checks, in ascending name order so the reasons array comes out sorted.
CHECK_NAMES = ("bad_name", "date_mismatch", "no_params", "no_session_id", "no_user", "repeated_key")
EVENT_NAME_PATTERN = r"^[a-z][a-z0-9_]*\z"


def valid_yyyymmdd(c: str | Column) -> Column:
    """True for an 8-digit string that is a real calendar date."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.rlike(r"^[0-9]{8}\z") & F.try_to_date(col, "yyyyMMdd").isNotNull(), F.lit(False))


def local_date_string(ts: str = "event_timestamp") -> Column:
    """``yyyyMMdd`` of the event time in the site's time zone (UTC-5)."""
    return F.date_format(F.date_from_unix_date(local_day_number(ts)), "yyyyMMdd")


def check_flags(events: DataFrame) -> dict[str, Column]:
    """Boolean column per validation check (true means the row fails it)."""
    return {
        "bad_name": ~F.coalesce(F.col("event_name").rlike(EVENT_NAME_PATTERN), F.lit(False)),
        "date_mismatch": ~F.coalesce(F.col("event_date") == local_date_string(), F.lit(False)),
        "no_params": ~has_params(),
        "no_session_id": ~has_param_value("ga_session_id", "int"),
        "no_user": F.col("user_pseudo_id").isNull(),
        "repeated_key": has_repeated_key(),
    }


def with_reasons(events: DataFrame) -> DataFrame:
    """Add ``reasons``: names of the failed checks, ascending, empty when the row passes."""
    flags = check_flags(events)
    reasons = F.filter(
        F.array(*[F.when(flags[n], F.lit(n)) for n in CHECK_NAMES]), lambda x: x.isNotNull()
    )
    return events.withColumn("reasons", reasons)


def quarantine_invalid_events(events: DataFrame) -> DataFrame:
    """Failing rows, once per occurrence, with the names of the checks they fail."""
    checked = with_reasons(events).where(F.size("reasons") > 0)
    return checked.select("shard", "event_date", "event_name", "event_timestamp", "user_pseudo_id", "reasons")


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per distinct event row, all eleven columns compared, nested values included."""
    return events.select(*EVENT_COLUMNS).distinct()


def row_digest(columns: list[str] = EVENT_COLUMNS) -> Column:
    """SHA-256 of a row's values, nested ones included, as ``digest``.

    It tells rows apart in 32 bytes, so that finding duplicates doesn't shuffle the rows themselves.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256)).alias("digest")


def shard_quality_profile(events: DataFrame) -> DataFrame:
    """Per delivered shard: rows, distinct rows, late and early rows, lag and missing fields.

    Rows are counted by digest first, so that copies show without shuffling whole rows.
    """
    # A profile of delivered data must not fail on a malformed date: it just has no lag.
    lag = F.datediff(F.try_to_date("shard", "yyyyMMdd"), F.try_to_date("event_date", "yyyyMMdd"))
    counts = {
        "rows": F.lit(True),
        "late_rows": F.col("event_date") < F.col("shard"),
        "early_rows": F.col("event_date") > F.col("shard"),
        "no_session_id_rows": ~has_param_value("ga_session_id", "int"),
        "no_params_rows": ~has_params(),
        "no_user_rows": F.col("user_pseudo_id").isNull(),
    }
    copies = events.groupBy("shard", row_digest()).agg(
        *[F.count_if(cond).alias(name) for name, cond in counts.items()], F.max(F.when(lag > 0, lag)).alias("lag")
    )
    total = {name: F.sum(name).alias(name) for name in counts}
    return copies.groupBy("shard").agg(
        total["rows"],
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("rows") - F.count(F.lit(1))).alias("duplicate_rows"),
        total["late_rows"],
        total["early_rows"],
        F.coalesce(F.max("lag"), F.lit(0)).cast("int").alias("max_lag_days"),
        total["no_session_id_rows"],
        total["no_params_rows"],
        total["no_user_rows"],
    )


def calendar(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per calendar day in ``[start, end]`` (``yyyyMMdd``), as column ``day``.

    Generated by Spark from the two bounds, so its size is the length of the range.
    """
    bounds = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start), "yyyyMMdd"), F.to_date(F.lit(end), "yyyyMMdd"))).alias("day")
    )
    return bounds


def shard_completeness(events: DataFrame, start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """Every calendar day of the range: whether its shard arrived, its rows and own-date rows."""
    days = calendar(events.sparkSession, start, end).select(F.date_format("day", "yyyyMMdd").alias("shard"))
    counts = (
        events.where((F.col("shard") >= start) & (F.col("shard") <= end))
        .groupBy("shard")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("event_date") == F.col("shard")).alias("own_date_rows"),
        )
    )
    joined = days.join(counts, "shard", "left")
    rows = F.coalesce("rows", F.lit(0)).cast("long")
    return joined.select(
        "shard", rows.alias("rows"), (rows > 0).alias("present"), F.coalesce("own_date_rows", F.lit(0)).cast("long").alias("own_date_rows")
    ).orderBy("shard")


def session_id_collisions(events: DataFrame) -> DataFrame:
    """Session ids carried by two or more cookies, with their rows and time span."""
    ev = events.select(session_id().alias("sid"), "user_pseudo_id", "event_timestamp").where(F.col("sid").isNotNull())
    agg = ev.groupBy(F.col("sid").alias("session_id")).agg(
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count(F.lit(1)).alias("events"),
        F.min("event_timestamp").alias("t0"),
        F.max("event_timestamp").alias("t1"),
    )
    return agg.where(F.col("users") >= 2).select(
        "session_id", "users", "events", event_time("t0").alias("first_event"), event_time("t1").alias("last_event")
    )
