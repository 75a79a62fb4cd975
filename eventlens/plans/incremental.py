"""Keeping stored tables current as daily shards arrive.

State lives in the shared folder: per-shard partial aggregates, the stored
table, and an append-only progress log of completed shards. Each shard's
writes are partition overwrites keyed by the shard, so redoing a shard after
a stop gives the same state, and a restart resumes after the last shard in
the log.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions import event_date, event_param, event_time, page_path
from eventlens.plans.reports import session_metrics_by_period
from eventlens.session import table_exists
from eventlens.sources.events import shard_range
from eventlens.sources.landing import write_by_shard

PROGRESS_SCHEMA = T.StructType([T.StructField("shard", T.StringType()), T.StructField("finished_at", T.TimestampType())])

PARTIALS_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("session_eng_ms", T.LongType()),
        T.StructField("cme_completions", T.LongType()),
        T.StructField("cme_starts", T.LongType()),
        T.StructField("pdf_downloads", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("shard", T.StringType()),
    ]
)

DAILY_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("sessions", T.LongType()),
        T.StructField("engaged_sessions", T.LongType()),
        T.StructField("engagement_rate_pct", T.DoubleType()),
        T.StructField("avg_engagement_seconds", T.DoubleType()),
        T.StructField("pdf_downloads", T.LongType()),
        T.StructField("cme_completions", T.LongType()),
        T.StructField("cme_starts", T.LongType()),
        T.StructField("cme_completion_rate_pct", T.DoubleType()),
        T.StructField("date", T.DateType()),
    ]
)


def completed_shards(spark: SparkSession, progress_path: str) -> set[str]:
    """Shards recorded as completed in a progress log."""
    if not table_exists(spark, progress_path):
        return set()
    return {r["shard"] for r in spark.read.schema(PROGRESS_SCHEMA).parquet(progress_path).select("shard").distinct().collect()}


def record_shards(spark: SparkSession, progress_path: str, shards: list[str]) -> None:
    """Append completed shards to the progress log."""
    rows = spark.createDataFrame([(s,) for s in shards], "shard string")
    rows.select("shard", F.current_timestamp().alias("finished_at")).coalesce(1).write.mode("append").parquet(progress_path)


def pending_shards(spark: SparkSession, progress_path: str, events: DataFrame, shards: list[str] | None = None) -> list[str]:
    """Delivered shards after the last completed one, ascending."""
    done = completed_shards(spark, progress_path)
    last = max(done) if done else None
    every = shards if shards is not None else delivered_shards(events)
    return sorted(s for s in every if last is None or s > last)


def session_day_rollup_with_shard(events: DataFrame) -> DataFrame:
    """Session-day partials per delivering shard (the grain stored for incremental refresh)."""
    from eventlens.operators.common import with_session_fields
    from eventlens import config

    ev = with_session_fields(events).where(F.col("sid").isNotNull())
    return ev.groupBy(
        event_date("event_date").alias("date"), F.col("sid").alias("session_id"), "user_pseudo_id", "shard"
    ).agg(
        F.sum("ms").alias("session_eng_ms"),
        F.count_if(F.col("event_name") == config.MODULE_COMPLETE).alias("cme_completions"),
        F.count_if(F.col("event_name") == config.MODULE_START).alias("cme_starts"),
        F.count_if(F.col("event_name") == config.PDF_DOWNLOAD).alias("pdf_downloads"),
    )


def delivered_shards(events: DataFrame) -> list[str]:
    """The distinct shard names of an export, ascending (one per delivered day)."""
    return sorted(r["shard"] for r in events.select("shard").distinct().collect())


def split_by_shard(rows: DataFrame, base: str) -> DataFrame:
    """Store rows by shard in a new folder under ``base``, so that taking one shard reads no other.

    An export's files may hold rows of any shard; without this, each shard would take a pass over all of them.
    """
    folder = f"{base}/by-shard/{uuid.uuid4().hex}"
    write_by_shard(rows, folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


class IncrementalDailyReport:
    """The daily session report maintained shard by shard under ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base
        self.partials = f"{base}/partials"
        self.report = f"{base}/report"
        self.progress = f"{base}/progress"

    def process_shards(self, rollup: DataFrame, shards: list[str]) -> None:
        """Fold consecutive shards of a session-day ``rollup`` in: store their partials, then recompute every date they touch.

        Late rows carry earlier dates, so those dates are recomputed from the
        partials of all shards delivered so far. Partials are keyed by shard
        and overwritten, so redoing a shard after a stop changes nothing.
        """
        part = shard_range(rollup, min(shards), max(shards))
        (
            part.hint("rebalance", "date", "shard")
            .write.option("partitionOverwriteMode", "dynamic")
            .mode("overwrite")
            .partitionBy("date", "shard")
            .parquet(self.partials)
        )
        # only the folders of the few dates that these shards have rows of are listed and read
        touched = part.select("date").distinct().collect()
        if not touched:
            record_shards(self.spark, self.progress, shards)
            return
        folders = [f"{self.partials}/date={r['date'] or '__HIVE_DEFAULT_PARTITION__'}" for r in touched]
        stored = self.spark.read.schema(PARTIALS_SCHEMA).option("basePath", self.partials).parquet(*folders)
        groups = stored.groupBy("date", "session_id", "user_pseudo_id").agg(
            F.sum("session_eng_ms").alias("session_eng_ms"),
            F.sum("cme_completions").alias("cme_completions"),
            F.sum("cme_starts").alias("cme_starts"),
            F.sum("pdf_downloads").alias("pdf_downloads"),
        )
        daily = session_metrics_by_period(groups, "date")
        (
            daily.hint("rebalance", "date")
            .write.option("partitionOverwriteMode", "dynamic")
            .mode("overwrite")
            .partitionBy("date")
            .parquet(self.report)
        )
        record_shards(self.spark, self.progress, shards)

    def run(
        self, events: DataFrame, shards: list[str] | None = None, stop_after: int | None = None, per_batch: int = 1
    ) -> int:
        """Process, in ascending order, every shard after the last one in the progress log.

        Shards are folded in ``per_batch`` at a time (1: strictly one by one).
        ``stop_after`` ends the run after that many shards, to stop and
        resume deliberately. Returns the number of shards processed.
        """
        todo = pending_shards(self.spark, self.progress, events, shards)
        if stop_after is not None:
            todo = todo[:stop_after]
        if todo:
            rollup = split_by_shard(session_day_rollup_with_shard(shard_range(events, todo[0], todo[-1])), self.base)
        for i in range(0, len(todo), per_batch):
            self.process_shards(rollup, todo[i : i + per_batch])
        return len(todo)

    def read(self) -> DataFrame:
        """The stored report, one row per date."""
        if not table_exists(self.spark, self.report):
            return self.spark.createDataFrame([], T.StructType([DAILY_REPORT_SCHEMA["date"], *DAILY_REPORT_SCHEMA.fields[:-1]]))
        df = self.spark.read.schema(DAILY_REPORT_SCHEMA).parquet(self.report)
        return df.select("date", *[f.name for f in DAILY_REPORT_SCHEMA.fields if f.name != "date"]).orderBy("date")


CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("page_path", T.StringType()),
        T.StructField("first_us", T.LongType()),
        T.StructField("last_us", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("title_pick", T.StructType([T.StructField("ts", T.LongType()), T.StructField("title", T.StringType())])),
    ]
)


def page_rows(events: DataFrame) -> DataFrame:
    """Per shard and page path of the page views: first and last time, views and the latest titled row."""
    ev = events.where(F.col("event_name") == "page_view").select(
        "shard",
        page_path(event_param("page_location", "string")).alias("page_path"),
        F.col("event_timestamp").alias("ts"),
        event_param("page_title", "string").alias("title"),
    ).where(F.col("page_path").isNotNull())
    # by title with numbers only first, which takes no sorting of page views
    titles = ev.groupBy("shard", "page_path", "title").agg(
        F.min("ts").alias("first_us"), F.max("ts").alias("last_us"), F.count(F.lit(1)).alias("views")
    )
    title = F.when(F.col("title").isNotNull(), F.struct(F.col("last_us").alias("ts"), "title"))
    return merge_page_rows(titles.withColumn("title_pick", title), "shard", "page_path")


def merge_page_rows(rows: DataFrame, *keys: str) -> DataFrame:
    """Combine page rows by their keys: earliest first, latest last, summed views, latest title (greatest on ties)."""
    return rows.groupBy(*keys).agg(
        F.min("first_us").alias("first_us"),
        F.max("last_us").alias("last_us"),
        F.sum("views").cast("long").alias("views"),
        F.max("title_pick").alias("title_pick"),
    )


class PageCatalog:
    """A page dimension merged one shard at a time under ``base``.

    Each shard's page rows are stored by shard, and the catalog is derived from
    all of them. Merging a shard again replaces its rows, so views are never
    counted twice, whichever shard it is.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base
        self.pages = f"{base}/pages"
        self.progress = f"{base}/progress"

    def merge_shards(self, events: DataFrame, shards: list[str]) -> None:
        """Insert new pages and update existing ones from the page views of each shard."""
        if not shards:
            return
        pages = split_by_shard(page_rows(events.where(F.col("shard").isin(shards))), self.base)
        for shard in shards:
            rows = shard_range(pages, shard, shard).drop("shard").write.option("partitionOverwriteMode", "static")
            rows.mode("overwrite").parquet(f"{self.pages}/shard={shard}")
            record_shards(self.spark, self.progress, [shard])

    def run(self, events: DataFrame, shards: list[str] | None = None, stop_after: int | None = None) -> int:
        """Merge, in ascending order, every shard after the last merged one."""
        todo = pending_shards(self.spark, self.progress, events, shards)[:stop_after]
        self.merge_shards(events, todo)
        return len(todo)

    def read(self) -> DataFrame:
        """The current catalog: page_path, first_seen, last_seen, views, title."""
        if not table_exists(self.spark, self.pages):
            return self.spark.createDataFrame([], "page_path string, first_seen timestamp, last_seen timestamp, views bigint, title string")
        snap = merge_page_rows(self.spark.read.schema(CATALOG_SCHEMA).parquet(self.pages), "page_path")
        return snap.select(
            "page_path",
            event_time("first_us").alias("first_seen"),
            event_time("last_us").alias("last_seen"),
            "views",
            F.col("title_pick.title").alias("title"),
        )


class StoredDailyReport:
    """The daily session report stored in versions; readers take the newest one.

    ``refresh_dates`` recomputes only the given dates from all their rows;
    other dates keep their values, and a date without rows leaves the report.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.log = f"{path}-versions"

    def _write(self, daily: DataFrame) -> None:
        version = time.time_ns()
        daily.write.parquet(f"{self.path}/version={version}")
        written = self.spark.createDataFrame([(version,)], "version bigint")
        written.coalesce(1).write.mode("append").parquet(self.log)

    def refresh(self, events: DataFrame, start, end) -> None:
        """Compute the report over the whole range and store it."""
        from eventlens.plans.reports import sessions_daily

        self._write(sessions_daily(events, start, end))

    def refresh_dates(self, events: DataFrame, dates: DataFrame, start, end) -> None:
        """Recompute the report for the dates in ``dates`` (column ``date``)."""
        from eventlens.plans.reports import sessions_daily

        # One row per calendar date: bounded by the number of days, not by rows.
        wanted = F.broadcast(dates.select("date").distinct())
        names = wanted.select(F.date_format("date", "yyyyMMdd").alias("event_date"))
        kept = self.read().join(wanted, "date", "left_anti")
        fresh = sessions_daily(events.join(F.broadcast(names), "event_date", "left_semi"), start, end)
        self._write(kept.unionByName(fresh))

    def version(self) -> int:
        """When the current report was written, in nanoseconds since the epoch; 0 if there is none."""
        if not table_exists(self.spark, self.log):
            return 0
        return self.spark.read.parquet(self.log).agg(F.max("version")).first()[0]

    def read(self) -> DataFrame:
        df = self.spark.read.schema(DAILY_REPORT_SCHEMA).parquet(f"{self.path}/version={self.version()}")
        return df.select("date", *[f.name for f in DAILY_REPORT_SCHEMA.fields if f.name != "date"]).orderBy("date")


def shard_dates(events: DataFrame, shards: DataFrame) -> DataFrame:
    """Distinct event dates (as dates) of the rows in the given shards."""

    # One row per shard (a delivered day): bounded by the number of days.
    return events.join(F.broadcast(shards.select("shard").distinct()), "shard", "left_semi").select(
        event_date("event_date").alias("date")
    ).distinct()
