"""Order-statistic helpers against brute force."""

import random
import statistics

from eventlens.operators.sequence import consecutive_pairs


def test_consecutive_pairs_across_time_buckets(spark):
    # One key whose rows span several buckets, with a tie on time broken by value.
    rows = [("k", 0, "a"), ("k", 5, "c"), ("k", 5, "b"), ("k", 25, "d"), ("k", 61, "e"), ("j", 3, "x")]
    df = spark.createDataFrame(rows, "key string, ts long, v string")
    got = sorted((r["from_value"], r["to_value"]) for r in consecutive_pairs(df, ["key"], "ts", "v", "v", bucket_micros=10).collect())
    assert got == sorted([("a", "b"), ("b", "c"), ("c", "d"), ("d", "e")])
