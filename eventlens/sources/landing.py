"""Landing the daily export into a shard-partitioned table, with bad rows quarantined,
and applying re-exported shards.

Writes use dynamic partition overwrite, so a run replaces exactly the shards
it carries and never appends to them; rerunning on the same input leaves the
same rows. A ``rebalance`` hint on ``shard`` lets adaptive execution split a
large shard over several writers and merge small ones.
"""

from __future__ import annotations

import time
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.common import broadcast_if_small
from eventlens.operators.quality import valid_yyyymmdd
from eventlens.schema import EVENT_COLUMNS, EVENT_SCHEMA
from eventlens.session import open_file_per_partition, table_exists

QUARANTINE_CHECKS = ("invalid_event_date", "invalid_shard", "no_timestamp")


def landing_reasons(events: DataFrame) -> DataFrame:
    """Add ``reasons``: why a row cannot be landed (empty array when it can)."""
    flags = {
        "invalid_event_date": ~valid_yyyymmdd("event_date"),
        "invalid_shard": ~valid_yyyymmdd("shard"),
        "no_timestamp": F.col("event_timestamp").isNull(),
    }
    arr = F.array(*[F.when(flags[n], F.lit(n)) for n in QUARANTINE_CHECKS])
    return events.withColumn("reasons", F.filter(arr, lambda x: x.isNotNull()))


LANDED = "landed"
QUARANTINE = "quarantine"


def landed_path(table: str) -> str:
    """The landed events of a landing table: a shard-partitioned table of its own."""
    return f"{table}/status={LANDED}"


def quarantine_path(table: str) -> str:
    """The quarantined rows of a landing table, with their reasons, partitioned by shard."""
    return f"{table}/status={QUARANTINE}"


def write_by_shard(df: DataFrame, path: str, clustered: bool = False) -> None:
    """Overwrite the shards that ``df`` holds; the others stay as they are.

    Rows read from a table partitioned by shard are ``clustered`` already and need no shuffle.
    """
    rows = df if clustered else df.hint("rebalance", "shard")
    writer = rows.write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy("shard")
    with open_file_per_partition(df.sparkSession):
        writer.parquet(path)


def empty_folders(like: DataFrame, folders: list[str]) -> None:
    """Leave each partition folder without rows, with the columns of ``like``."""
    nothing = like.sparkSession.createDataFrame([], like.schema)
    for folder in folders:
        nothing.write.option("partitionOverwriteMode", "static").mode("overwrite").parquet(folder)


def with_landing_status(events: DataFrame) -> DataFrame:
    """Event columns plus ``reasons`` and ``status`` (landed or quarantine)."""
    checked = landing_reasons(events.select(*EVENT_COLUMNS))
    status = F.when(F.size("reasons") == 0, F.lit(LANDED)).otherwise(F.lit(QUARANTINE))
    return checked.withColumn("status", status)


def _outdated_partitions(checked: DataFrame, table: str) -> list[str]:
    """Folders of a landing table whose shard is delivered again, but now without any row of that status."""
    spark = checked.sparkSession
    if not table_exists(spark, table):
        return []
    delivered = checked.groupBy(F.col("shard").alias("delivered")).agg(F.collect_set("status").alias("statuses"))
    folder = F.regexp_extract("_metadata.file_path", "(status=[^/]*/shard=[^/]*)/[^/]*$", 1).alias("folder")
    stored = spark.read.schema("status string, shard string").parquet(table).select("status", "shard", folder).distinct()
    outdated = stored.join(delivered, F.col("shard").eqNullSafe(F.col("delivered")))
    outdated = outdated.where(~F.array_contains("statuses", F.col("status")))
    return [f"{table}/{unquote(r['folder'])}" for r in outdated.select("folder").collect()]


def land_event_shards(events: DataFrame, table: str, versions_path: str | None = None) -> None:
    """Land an export in one pass: good rows under ``status=landed``, bad rows with reasons under ``status=quarantine``.

    Both sides are partitioned by shard and written by the same job, so the
    export is read once. Every good row is kept once per occurrence, all
    columns unchanged. Landing a shard again replaces all its rows, quarantined
    ones too, and leaves other shards as they are. With ``versions_path``, the landed shards are logged as first
    deliveries, so later re-exports of them apply again.
    """
    checked = with_landing_status(events)
    outdated = _outdated_partitions(checked, table)
    (
        checked.hint("rebalance", "status", "shard")
        .write.option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy("status", "shard")
        .parquet(table)
    )
    empty_folders(checked.drop("status", "shard"), outdated)
    if versions_path is not None:
        landed = read_landed(events.sparkSession, landed_path(table))
        shards = landed.select("shard").distinct().withColumn("exported_at", F.lit(None).cast("timestamp"))
        log_versions(shards, versions_path)


def land_new_shards(events: DataFrame, table: str, versions_path: str) -> DataFrame:
    """Land only the shards that the version log lacks, and log them; returns these, one row each.

    Shards that were landed before stay as they are, whether first delivered or
    re-exported. A run that stops before it logs lands its shards again.
    """
    delivered = events.select("shard").distinct()
    if table_exists(events.sparkSession, versions_path):
        logged = current_versions(events.sparkSession, versions_path).select(F.col("shard").alias("logged"))
        delivered = delivered.join(logged, F.col("shard").eqNullSafe(F.col("logged")), "left_anti")
    new = broadcast_if_small(delivered.checkpoint())  # the log changes below
    if new.count() > 0:
        wanted = new.withColumnRenamed("shard", "wanted")
        land_event_shards(events.join(wanted, F.col("shard").eqNullSafe(F.col("wanted")), "left_semi"), table)
        log_versions(new.withColumn("exported_at", F.lit(None).cast("timestamp")), versions_path)
    return new


VERSION_LOG_SCHEMA = "shard string, exported_at timestamp, logged_ns bigint"


def log_versions(shard_versions: DataFrame, versions_path: str) -> None:
    """Append (shard, exported_at) entries; the newest entry of a shard is its current version."""
    stamp = F.lit(time.time_ns()).cast("long")
    shard_versions.select("shard", "exported_at", stamp.alias("logged_ns")).coalesce(1).write.mode("append").parquet(
        versions_path
    )


def current_versions(spark: SparkSession, versions_path: str) -> DataFrame:
    """Per shard, the ``exported_at`` of its current content (NULL for the first delivery)."""
    log = spark.read.schema(VERSION_LOG_SCHEMA).parquet(versions_path)
    newest = log.groupBy("shard").agg(F.max(F.struct("logged_ns", "exported_at")).alias("v"))
    return newest.select("shard", F.col("v.exported_at").alias("exported_at"))


def last_change(spark: SparkSession, versions_path: str) -> int:
    """When a shard was last logged, in nanoseconds since the epoch; 0 if none was."""
    if not table_exists(spark, versions_path):
        return 0
    return spark.read.schema(VERSION_LOG_SCHEMA).parquet(versions_path).agg(F.max("logged_ns")).first()[0] or 0


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """A landed table, with ``shard`` read back as the declared string column; empty if no row was good."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], EVENT_SCHEMA).select(*EVENT_COLUMNS)
    return spark.read.schema(EVENT_SCHEMA).parquet(path).select(*EVENT_COLUMNS)


def latest_redeliveries(redelivered: DataFrame) -> DataFrame:
    """Rows of each shard's latest re-export (greatest ``exported_at``), with ``exported_at``.

    The latest export time per shard is a one-row-per-shard aggregate; it is
    broadcast after a size check and joined back, so no shard is ever
    gathered into one task.
    """
    latest = broadcast_if_small(redelivered.groupBy("shard").agg(F.max("exported_at").alias("exported_at")))
    return redelivered.join(latest, ["shard", "exported_at"]).select(*EVENT_COLUMNS, "exported_at")


def merge_redeliveries(events: DataFrame, redelivered: DataFrame) -> DataFrame:
    """The event table with every redelivered shard replaced by its latest re-export."""
    latest = latest_redeliveries(redelivered)
    replaced = broadcast_if_small(latest.select("shard").distinct())
    kept = events.select(*EVENT_COLUMNS).join(replaced, "shard", "left_anti").select(*EVENT_COLUMNS)
    return kept.unionByName(latest.select(*EVENT_COLUMNS))


def newer_redeliveries(spark: SparkSession, versions_path: str, redelivered: DataFrame) -> DataFrame:
    """Shard and time of each latest re-export that is newer than the shard's logged content."""
    incoming = redelivered.groupBy("shard").agg(F.max("exported_at").alias("exported_at"))
    if table_exists(spark, versions_path):
        applied = current_versions(spark, versions_path).withColumnRenamed("exported_at", "_cur")
        incoming = incoming.join(applied, "shard", "left").where(
            F.col("_cur").isNull() | (F.col("exported_at") > F.col("_cur"))
        ).select("shard", "exported_at")
    return broadcast_if_small(incoming.checkpoint())  # the log may change after this


def apply_shard_redeliveries(spark: SparkSession, landed: str, versions_path: str, redelivered: DataFrame) -> DataFrame:
    """Overwrite, in the landed table, each redelivered shard whose re-export is newer than its content.

    ``versions_path`` is an append-only log of (shard, exported_at) for every
    re-export applied. A shard is rewritten only when the incoming export is
    newer than the latest logged one, so applying the same or an older
    re-export again changes nothing and batches may come in any order. The
    log row is appended after the shard is rewritten; a run that stops in
    between simply rewrites the same content next time. Other shards are
    not touched. Returns the (shard, exported_at) pairs applied.
    """
    newer = newer_redeliveries(spark, versions_path, redelivered)
    if newer.count() > 0:
        rows = latest_redeliveries(redelivered).join(newer, ["shard", "exported_at"]).select(*EVENT_COLUMNS)
        write_by_shard(rows, landed)
        log_versions(newer, versions_path)
    return newer

