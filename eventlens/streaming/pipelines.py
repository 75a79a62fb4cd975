"""Streaming pipelines: landing, daily sessions, CME funnel, hourly counts and
inactivity sessions.

Each ``run_*`` function starts its query with an ``availableNow`` trigger
(process what has arrived, then stop) or a processing-time trigger, waits for
it when asked, and each ``read_*`` function gives the maintained result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventlens import config
from eventlens.functions import event_date, event_time, has_params
from eventlens.operators.common import with_session_fields
from eventlens.operators.funnel import funnel_report, stage_table
from eventlens.operators.sessionize import sessionize_by_inactivity
from eventlens.plans.reports import session_metrics_by_period
from eventlens.schema import EVENT_COLUMNS, EVENT_SCHEMA
from eventlens.session import open_file_per_partition, table_exists
from eventlens.sources.landing import LANDED, with_landing_status


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _finish(queries: list[StreamingQuery], wait: bool) -> list[StreamingQuery]:
    if wait:
        for q in queries:
            q.awaitTermination()
    return queries


def run_landing(
    stream: DataFrame, base: str, available_now: bool = True, processing_time: str | None = None, wait: bool = True
) -> list[StreamingQuery]:
    """Land arriving rows into ``base/table``, partitioned by status (landed or quarantine) and shard.

    One file-sink query: the sink's metadata log makes it exactly-once
    across restarts, and the source is read once for both outcomes.
    """
    checked = with_landing_status(stream)
    sink = checked.writeStream.format("parquet").partitionBy("status", "shard").option("path", f"{base}/table")
    with open_file_per_partition(stream.sparkSession):
        return _finish([_start(sink, f"{base}/_checkpoints/table", available_now, processing_time)], wait)


LANDED_STREAM_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields + [T.StructField("reasons", T.ArrayType(T.StringType())), T.StructField("status", T.StringType())]
)


def read_landed_stream(spark: SparkSession, base: str, status: str = LANDED) -> DataFrame:
    """Rows landed by :func:`run_landing` (committed files only, through the sink's log)."""
    table = spark.read.schema(LANDED_STREAM_SCHEMA).parquet(f"{base}/table").where(F.col("status") == status)
    return table.select(*EVENT_COLUMNS) if status == LANDED else table.drop("status")


def _stage_sums(path: str, summed: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` sink writing each batch's own sums to ``path/batch_id=N``, replacing them on replay.

    Sums of batches add up in any order, so rows may arrive as late as they like.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        target = summed(df).write.mode("overwrite").option("partitionOverwriteMode", "static")
        target.parquet(f"{path}/batch_id={batch_id}")

    return write


def run_sessions_daily(
    stream: DataFrame, base: str, available_now: bool = True, processing_time: str | None = None, wait: bool = True
) -> list[StreamingQuery]:
    """Stage, per batch, the sums of each (date, session id, user) session-day group."""

    def groups(df: DataFrame) -> DataFrame:
        ev = with_session_fields(df).where(F.col("sid").isNotNull())
        return ev.groupBy(event_date("event_date").alias("date"), F.col("sid").alias("session_id"), "user_pseudo_id").agg(
            F.sum("ms").alias("session_eng_ms"),
            F.count_if(F.col("event_name") == config.MODULE_COMPLETE).alias("cme_completions"),
            F.count_if(F.col("event_name") == config.MODULE_START).alias("cme_starts"),
            F.count_if(F.col("event_name") == config.PDF_DOWNLOAD).alias("pdf_downloads"),
        )

    sink = stream.writeStream.foreachBatch(_stage_sums(f"{base}/groups", groups))
    return _finish([_start(sink, f"{base}/_checkpoints/groups", available_now, processing_time)], wait)


def read_sessions_daily(spark: SparkSession, base: str) -> DataFrame:
    """The daily session report from the sums of all batches."""
    keys, sums = ["date", "session_id", "user_pseudo_id"], ["session_eng_ms", "cme_completions", "cme_starts", "pdf_downloads"]
    groups = spark.read.parquet(f"{base}/groups").groupBy(*keys).agg(*(F.sum(c).alias(c) for c in sums))
    return session_metrics_by_period(groups, "date").orderBy("date")


def run_event_funnel(
    stream: DataFrame, base: str, available_now: bool = True, processing_time: str | None = None, wait: bool = True
) -> list[StreamingQuery]:
    """Stage, per batch, the distinct (stage, user, session id) groups that reached a CME stage."""
    spark = stream.sparkSession
    stages = stage_table(spark).select("event_name", "stage_order")

    def write(df: DataFrame, batch_id: int) -> None:
        ev = with_session_fields(df.where(has_params()))
        # The stage table is the three literal CME stages.
        reached = ev.join(F.broadcast(stages), "event_name").select("stage_order", "user_pseudo_id", "sid").distinct()
        reached.write.mode("overwrite").parquet(f"{base}/reached/batch_id={batch_id}")

    q = _start(stream.writeStream.foreachBatch(write), f"{base}/_checkpoints/reached", available_now, processing_time)
    return _finish([q], wait)


def read_event_funnel(spark: SparkSession, base: str) -> DataFrame:
    """The three-stage CME funnel over everything staged so far."""
    stages = stage_table(spark)
    if table_exists(spark, f"{base}/reached"):
        staged = spark.read.parquet(f"{base}/reached").drop("batch_id")
    else:
        staged = spark.createDataFrame([], "stage_order int, user_pseudo_id string, sid bigint")
    reached = staged.distinct().withColumn("funnel_name", F.lit("cme"))
    return funnel_report(reached, stages).drop("funnel_name").orderBy("stage_order")


def run_hourly_event_counts(
    stream: DataFrame, base: str, available_now: bool = True, processing_time: str | None = None, wait: bool = True
) -> list[StreamingQuery]:
    """Stage, per batch, the row counts of each (UTC hour, event name, cookie)."""

    def counts(df: DataFrame) -> DataFrame:
        hour = F.window(event_time("event_timestamp"), "1 hour")["start"].alias("window_start")
        return df.groupBy(hour, "event_name", "user_pseudo_id").agg(F.count(F.lit(1)).alias("n"))

    sink = stream.writeStream.foreachBatch(_stage_sums(f"{base}/counts", counts))
    return _finish([_start(sink, f"{base}/_checkpoints/counts", available_now, processing_time)], wait)


def read_hourly_event_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events and distinct cookies per (hour, event name), from the counts of all batches."""
    counted = spark.read.parquet(f"{base}/counts").groupBy("window_start", "event_name", "user_pseudo_id").agg(F.sum("n").alias("n"))
    return counted.groupBy("window_start", "event_name").agg(
        F.sum("n").cast("long").alias("events"), F.count("user_pseudo_id").alias("users")
    )


# Cookies are spread over this many buckets; a batch rewrites only the buckets it touches.
SESSION_BUCKETS = 64
STAGED_SCHEMA = "user_pseudo_id string, event_timestamp bigint, sid bigint, bucket int, batch int"
SESSIONS_SCHEMA = (
    "user_pseudo_id string, session_start timestamp, session_end timestamp, events bigint, tagged_ids bigint,"
    " batch int, bucket int"
)
VERSIONS_SCHEMA = "bucket int, batch int"


def _current_versions(spark: SparkSession, base: str, before: int | None = None) -> DataFrame:
    """Per cookie bucket, the batch whose session version is current (optionally: the latest before ``before``)."""
    if not table_exists(spark, f"{base}/versions"):
        return spark.createDataFrame([], VERSIONS_SCHEMA)
    log = spark.read.schema(VERSIONS_SCHEMA).parquet(f"{base}/versions")
    if before is not None:
        log = log.where(F.col("batch") < before)
    return log.groupBy("bucket").agg(F.max("batch").alias("batch"))


def _read_sessions(spark: SparkSession, base: str, versions: DataFrame) -> DataFrame:
    """Sessions of the given (bucket, batch) versions."""
    if not table_exists(spark, f"{base}/sessions"):
        return spark.createDataFrame([], SESSIONS_SCHEMA)
    table = spark.read.schema(SESSIONS_SCHEMA).parquet(f"{base}/sessions")
    # one row per bucket: at most SESSION_BUCKETS rows
    return table.join(F.broadcast(versions), ["bucket", "batch"])


def run_inactivity_sessions(
    stream: DataFrame,
    base: str,
    gap_micros: int = 1_800_000_000,
    available_now: bool = True,
    processing_time: str | None = None,
    wait: bool = True,
) -> list[StreamingQuery]:
    """Maintain 30-minute inactivity sessions per cookie, for rows arriving in any order.

    Each batch stages its rows (cookie, time, session id) by batch and cookie
    bucket. It then rebuilds, from all their staged rows, the sessions of
    just the cookies it carries, copies the other cookies' sessions of the
    same buckets from the buckets' current versions, and writes each touched
    bucket as a new version named by the batch, recorded in an append-only
    version log. A late row that bridges two sessions therefore merges them,
    open sessions survive restarts in the staging table, and a replayed
    batch rewrites only its own version.
    """
    spark = stream.sparkSession
    bucket = F.pmod(F.xxhash64("user_pseudo_id"), F.lit(SESSION_BUCKETS)).cast("int")

    def write(df: DataFrame, batch_id: int) -> None:
        rows = with_session_fields(df.where(F.col("user_pseudo_id").isNotNull())).select(
            "user_pseudo_id", "event_timestamp", "sid", bucket.alias("bucket")
        )
        rows.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{base}/staged/batch={batch_id}")
        mine = spark.read.schema(STAGED_SCHEMA).parquet(f"{base}/staged/batch={batch_id}")
        cookies = mine.select("user_pseudo_id", "bucket").distinct()
        touched = cookies.select("bucket").distinct()
        staged = spark.read.schema(STAGED_SCHEMA).parquet(f"{base}/staged")
        history = staged.join(F.broadcast(touched), "bucket").join(cookies, ["user_pseudo_id", "bucket"], "left_semi")
        rebuilt = sessionize_by_inactivity(history, gap_micros=gap_micros, session_id_col="sid").withColumn("bucket", bucket)
        previous = _current_versions(spark, base, before=batch_id).join(F.broadcast(touched), "bucket")
        kept = _read_sessions(spark, base, previous).join(cookies, ["user_pseudo_id", "bucket"], "left_anti").drop("batch")
        out = rebuilt.unionByName(kept.select(*rebuilt.columns))
        out.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{base}/sessions/batch={batch_id}")
        touched.select("bucket", F.lit(batch_id).cast("int").alias("batch")).coalesce(1).write.mode("append").parquet(
            f"{base}/versions"
        )

    q = _start(stream.writeStream.foreachBatch(write), f"{base}/_checkpoints/sessions", available_now, processing_time)
    return _finish([q], wait)


def read_inactivity_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sessions maintained by :func:`run_inactivity_sessions` (each bucket's current version)."""
    return _read_sessions(spark, base, _current_versions(spark, base)).drop("batch", "bucket")


__all__ = [
    "read_event_funnel",
    "read_hourly_event_counts",
    "read_inactivity_sessions",
    "read_landed_stream",
    "read_sessions_daily",
    "run_event_funnel",
    "run_hourly_event_counts",
    "run_inactivity_sessions",
    "run_landing",
    "run_sessions_daily",
]
