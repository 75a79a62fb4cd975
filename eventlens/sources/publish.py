"""Publishing the four reports as tables behind named views.

Each run writes all four tables into a fresh version folder and only then
appends one manifest row per table. Readers resolve the newest version in
the manifest, so a run that fails part-way leaves the previous tables
current and readable, and a rerun replaces the tables rather than appending
to them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VIEW_NAMES = ("v_sessions_daily", "v_content_performance", "v_event_funnel", "v_traffic_source")
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("report", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def _manifest(base: str) -> str:
    return f"{base}/_manifest"


def new_run_id() -> str:
    """Sortable, unique id of one publishing run."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], base: str) -> DataFrame:
    """Write each named table into a new version folder, then record the version in the manifest."""
    run_id = new_run_id()
    entries = []
    for name, df in tables.items():
        path = f"{base}/run={run_id}/{name}"
        df.write.mode("overwrite").parquet(path)
        entries.append((run_id, name, path, spark.read.parquet(path).count()))
    manifest = spark.createDataFrame(entries, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("append").parquet(_manifest(base))
    return manifest


def current_tables(spark: SparkSession, base: str) -> DataFrame:
    """Manifest rows of the newest completed run."""
    m = spark.read.schema(MANIFEST_SCHEMA).parquet(_manifest(base))
    latest = m.agg(F.max("run_id").alias("run_id"))
    return m.join(latest, "run_id")


def register_views(spark: SparkSession, base: str) -> DataFrame:
    """Point each view name at its table of the newest completed run; returns (report, rows)."""
    current = current_tables(spark, base).select("report", "path", "rows").collect()
    for row in current:
        spark.read.parquet(row["path"]).createOrReplaceTempView(row["report"])
    return spark.createDataFrame([(r["report"], r["rows"]) for r in current], "report string, rows bigint")
