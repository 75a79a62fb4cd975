"""Reading an export laid out as one table per day."""

import tempfile

from pyspark.sql import functions as F

from eventlens import jobs
from eventlens.sources.events import read_event_shards, shard_range


def test_daily_tables_read_as_one_relation_with_shard(spark, sf001):
    ev = jobs.events(spark, sf001)
    root = tempfile.mkdtemp(prefix="daily-", dir="/tmp")
    shards = [r[0] for r in ev.select("shard").distinct().orderBy("shard").limit(3).collect()]
    for s in shards:
        ev.where(F.col("shard") == s).drop("shard").write.parquet(f"{root}/events_{s}")
    got = read_event_shards(spark, root)
    assert got.columns == ev.columns
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        map(tuple, ev.where(F.col("shard").isin(*shards)).collect()), key=repr
    )
    assert shard_range(got, shards[1], shards[1]).count() == ev.where(F.col("shard") == shards[1]).count()
