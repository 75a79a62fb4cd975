"""Landing, quarantine, redeliveries and validation on small constructed inputs."""

import pathlib
import tempfile

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from eventlens import jobs
from eventlens.operators import quality
from eventlens.schema import EVENT_SCHEMA
from eventlens.sources import landing


def _row(date, shard, ts, name="page_view", user="c1", params=None):
    p = params if params is not None else [{"key": "ga_session_id", "value": {"string_value": None, "int_value": 7, "float_value": None, "double_value": None}}]
    return (date, name, ts, user, None, None, "WEB", None, None, p, shard)


def test_land_quarantines_bad_rows_and_rerun_replaces(spark):
    # Made-up rows, some deliberately malformed.
    rows = [
        _row("20201101", "20201101", 1604210400000000),
        _row("20201101", "20201101", 1604210400000000),  # exact duplicate, kept
        _row("20201341", "20201101", 1604210400000001),  # invalid calendar date
        _row("20201102", "2020110", 1604296800000000),  # shard not 8 digits
        _row("20201102", "20201102", None),  # no timestamp
        _row("20201102", "20201102", 1604296800000000),
    ]
    ev = spark.createDataFrame(rows, EVENT_SCHEMA)
    work = tempfile.mkdtemp(prefix="land-", dir="/tmp")
    for _ in range(2):
        landing.land_event_shards(ev, f"{work}/table")
    landed = landing.read_landed(spark, landing.landed_path(f"{work}/table"))
    assert landed.count() == 3
    assert landed.columns == ev.columns
    q = spark.read.parquet(landing.quarantine_path(f"{work}/table"))
    reasons = sorted(tuple(r["reasons"]) for r in q.collect())
    assert reasons == [("invalid_event_date",), ("invalid_shard",), ("no_timestamp",)]


def test_landing_a_repaired_shard_clears_its_quarantine(spark):
    # Made-up rows: one shard is repaired, one turns bad, one isn't delivered again.
    good = {shard: _row(shard, shard, 1604210400000000) for shard in ("20201101", "20201102", "20201103")}
    bad = {shard: _row(shard, shard, None) for shard in good}
    table = tempfile.mkdtemp(prefix="repair-", dir="/tmp") + "/table"
    landing.land_event_shards(spark.createDataFrame([bad["20201101"], good["20201102"], bad["20201103"]], EVENT_SCHEMA), table)
    for _ in range(2):
        landing.land_event_shards(spark.createDataFrame([good["20201101"], bad["20201102"]], EVENT_SCHEMA), table)
        landed = landing.read_landed(spark, landing.landed_path(table))
        quarantined = spark.read.schema(EVENT_SCHEMA).parquet(landing.quarantine_path(table))
        assert [r["shard"] for r in landed.collect()] == ["20201101"]
        assert sorted(r["shard"] for r in quarantined.collect()) == ["20201102", "20201103"]


def _red(shard, exported, ts, n=1):
    base = _row(shard, shard, ts)
    return [base + (exported,) for _ in range(n)]


def test_only_new_shards_are_landed(spark):
    rows = [_row(f"2020110{d}", f"2020110{d}", 1604210400000000 + d) for d in (1, 2, 3)]
    work = tempfile.mkdtemp(prefix="land-", dir="/tmp")
    files = lambda: {str(p): p.stat().st_mtime_ns for p in pathlib.Path(work, "table").rglob("part-*")}
    land = lambda n: sorted(r["shard"] for r in landing.land_new_shards(spark.createDataFrame(rows[:n], EVENT_SCHEMA), f"{work}/table", f"{work}/v").collect())
    assert land(2) == ["20201101", "20201102"]
    before = files()
    assert land(2) == [] and files() == before
    assert land(3) == ["20201103"]
    assert before.items() < files().items() and landing.read_landed(spark, landing.landed_path(f"{work}/table")).count() == 3


def test_redeliveries_latest_wins_idempotent_and_order_free(spark):
    import datetime as dt

    from eventlens.schema import REDELIVERY_SCHEMA

    work = tempfile.mkdtemp(prefix="red-", dir="/tmp")
    ev = spark.createDataFrame(
        [_row("20201101", "20201101", 1), _row("20201102", "20201102", 2), _row("20201102", "20201102", 3)], EVENT_SCHEMA
    )
    landing.land_event_shards(ev, f"{work}/table", f"{work}/v")
    landed = landing.landed_path(f"{work}/table")
    t1, t2 = dt.datetime(2020, 11, 5), dt.datetime(2020, 11, 6)
    newer = spark.createDataFrame(_red("20201102", t2, 20, n=3), REDELIVERY_SCHEMA)
    older = spark.createDataFrame(_red("20201102", t1, 10, n=1), REDELIVERY_SCHEMA)
    both = newer.unionByName(older)
    landing.apply_shard_redeliveries(spark, landed, f"{work}/v", both)
    first = sorted(r["event_timestamp"] for r in landing.read_landed(spark, landed).collect())
    assert first == [1, 20, 20, 20]
    landing.apply_shard_redeliveries(spark, landed, f"{work}/v", both)
    landing.apply_shard_redeliveries(spark, landed, f"{work}/v", older)
    again = sorted(r["event_timestamp"] for r in landing.read_landed(spark, landed).collect())
    assert again == first
    assert landing.merge_redeliveries(ev, both).orderBy("event_timestamp").select("event_timestamp").collect() == [
        (1,),
        (20,),
        (20,),
        (20,),
    ]


def test_validation_reasons(spark):
    # Made-up rows, one per failed check, plus a clean row.
    sid = {"key": "ga_session_id", "value": {"string_value": None, "int_value": 5, "float_value": None, "double_value": None}}
    sid_str = {"key": "ga_session_id", "value": {"string_value": "5", "int_value": None, "float_value": None, "double_value": None}}
    ts = 1604232000000000  # 2020-11-01 12:00 UTC, 07:00 site time
    rows = [
        _row("20201101", "20201101", ts, params=[sid]),
        _row("20201101", "20201101", ts, name="Page_View", params=[sid]),
        _row("20201101", "20201101", ts, name="page_view ", params=[sid]),
        _row("20201101", "20201101", ts, name="page_view\n", params=[sid]),
        _row("20201102", "20201102", ts, params=[sid]),
        _row("20201101", "20201101", ts, params=[]),
        _row("20201101", "20201101", ts, params=[sid_str]),
        _row("20201101", "20201101", ts, user=None, params=[sid]),
        _row("20201101", "20201101", ts, params=[sid, sid]),
    ]
    ev = spark.createDataFrame(rows, EVENT_SCHEMA)
    got = sorted(tuple(r["reasons"]) for r in quality.quarantine_invalid_events(ev).collect())
    assert got == sorted(
        [
            ("bad_name",),
            ("bad_name",),
            ("bad_name",),
            ("date_mismatch",),
            ("no_params", "no_session_id"),
            ("no_session_id",),
            ("no_user",),
            ("repeated_key",),
        ]
    )


def test_dedupe_keeps_rows_that_differ_slightly(spark):
    rows = [_row("20201101", "20201101", 1), _row("20201101", "20201101", 1), _row("20201101", "20201101", 2)]
    ev = spark.createDataFrame(rows, EVENT_SCHEMA)
    assert quality.dedupe_events(ev).count() == 2
    assert quality.dedupe_events(ev.where(F.lit(False))).count() == 0


def test_quality_profile_tolerates_malformed_dates(spark):
    # Made-up rows; the first has an impossible date on purpose.
    rows = [_row("20201341", "20201102", 1), _row("20201031", "20201102", 2), _row("20201102", "20201102", 3)]
    ev = spark.createDataFrame(rows, EVENT_SCHEMA)
    r = quality.shard_quality_profile(ev).first()
    assert (r["rows"], r["late_rows"], r["early_rows"], r["max_lag_days"]) == (3, 1, 1, 2)


def test_validated_and_quarantined_rows_are_written_without_sorting(spark, monkeypatch):
    open_files, write = [], DataFrameWriter.parquet

    def parquet(self, *args, **options):
        open_files.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        write(self, *args, **options)

    root = tempfile.mkdtemp(prefix="check-", dir="/tmp")
    rows = [_row("20201101", "20201101", 1604232000000000), _row("20201101", "20201101", 1604232000000000, user=None)]
    spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.parquet(f"{root}/web_events.parquet")
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    assert [r["reasons"] for r in jobs.quarantine_invalid_events(spark, root).collect()] == [["no_user"]]
    assert open_files and min(open_files) >= 2  # one for each outcome
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
