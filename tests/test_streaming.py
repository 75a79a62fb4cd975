"""Streaming pipelines over files arriving in several batches, stopped and restarted."""

import tempfile

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens import jobs
from eventlens.operators import sessionize
from eventlens.operators.common import with_session_fields
from eventlens.plans import reports
from eventlens.streaming import pipelines
from eventlens.streaming.source import read_event_stream
from tests.helpers import spark_rows

GROUPS = [("20201029", "20201115"), ("20201116", "20201215"), ("20201216", "20210115"), ("20210116", "20210210")]


def _sorted(df):
    return sorted(spark_rows(df)[1], key=repr)


def _deliver(ev, src, i):
    lo, hi = GROUPS[i]
    ev.where(F.col("shard").between(lo, hi)).coalesce(1).write.parquet(f"{src}/part{i}")


def _run(runs, spark, src, base):
    for run in runs:
        run(read_event_stream(spark, src, max_files_per_trigger=1, recursive=True), base)


def test_summed_streams_any_arrival_order_across_restarts(spark, sf01):
    # The latest shards arrive first, the earliest ones after a restart.
    ev = jobs.events(spark, sf01)
    src = tempfile.mkdtemp(prefix="arrive-", dir="/tmp")
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    runs = (pipelines.run_sessions_daily, pipelines.run_hourly_event_counts)
    _deliver(ev, src, 3)
    _deliver(ev, src, 2)
    _run(runs, spark, src, base)
    _deliver(ev, src, 1)
    _deliver(ev, src, 0)
    _run(runs, spark, src, base)
    _run(runs, spark, src, base)
    assert _sorted(pipelines.read_sessions_daily(spark, base)) == _sorted(reports.sessions_daily(ev, None, None))
    hourly = ev.groupBy(F.date_trunc("hour", F.timestamp_micros("event_timestamp")).alias("window_start"), "event_name").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_pseudo_id").alias("users")
    )
    assert _sorted(pipelines.read_hourly_event_counts(spark, base)) == _sorted(hourly)


def test_order_free_streams_any_arrival_order_across_restarts(spark, sf01):
    # The latest shards arrive first, the earliest ones after a restart.
    ev = jobs.events(spark, sf01)
    src = tempfile.mkdtemp(prefix="arrive-", dir="/tmp")
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    runs = (pipelines.run_landing, pipelines.run_event_funnel, pipelines.run_inactivity_sessions)
    _deliver(ev, src, 3)
    _deliver(ev, src, 2)
    _run(runs, spark, src, base)
    _deliver(ev, src, 1)
    _deliver(ev, src, 0)
    _run(runs, spark, src, base)
    assert _sorted(pipelines.read_landed_stream(spark, base)) == _sorted(ev)
    assert _sorted(pipelines.read_event_funnel(spark, base)) == _sorted(reports.event_funnel(ev, None, None))
    rows = with_session_fields(ev).where(F.col("user_pseudo_id").isNotNull())
    assert _sorted(pipelines.read_inactivity_sessions(spark, base)) == _sorted(sessionize.sessionize_by_inactivity(rows))


def test_stream_source_keeps_shard_of_partitioned_folders(spark, sf001):
    ev = jobs.events(spark, sf001)
    src = tempfile.mkdtemp(prefix="arrive-", dir="/tmp")
    ev.write.partitionBy("shard").parquet(f"{src}/export")
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    pipelines.run_landing(read_event_stream(spark, f"{src}/export"), base)
    assert _sorted(pipelines.read_landed_stream(spark, base)) == _sorted(ev)


def test_landing_stream_keeps_a_file_open_per_shard_instead_of_sorting(spark, sf001, monkeypatch):
    open_files, wait = [], StreamingQuery.awaitTermination

    def await_termination(self, *args):
        open_files.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        return wait(self, *args)

    monkeypatch.setattr(StreamingQuery, "awaitTermination", await_termination)
    jobs.stream_land_events(spark, sf001)
    assert open_files and min(open_files) > 100
