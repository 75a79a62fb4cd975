"""Length buckets with the least padding, and token-budget batches inside them.

Sequences of a batch are padded to the upper bound of their bucket. Dynamic
programming over the histogram of all lengths finds the bounds that waste the
fewest tokens. The histogram is all that leaves the executors: it has one entry
for each distinct (rounded) length, however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.common import stored
from eventlens.operators.common import broadcast_if_small

ADDED = ("bucket_tokens", "batch", "slot")


def best_bounds(histogram: dict[int, int], n_buckets: int) -> list[int]:
    """Upper bounds of at most ``n_buckets`` buckets with the least total padding.

    ``histogram`` maps lengths to numbers of sequences. With prefix sums C of the
    numbers and S of the lengths, a bucket over the lengths i to j pads
    ``b[j] * (C[j] - C[i]) - (S[j] - S[i])`` tokens. For a fixed i that is a line
    in b[j], so each layer is a walk along the lower envelope of lines.
    """
    lengths = sorted(histogram)
    n, count, total = len(lengths), [0], [0]
    for length in lengths:
        count.append(count[-1] + histogram[length])
        total.append(total[-1] + histogram[length] * length)
    # one bucket over the first j lengths
    cost = [0] + [lengths[j - 1] * count[j] - total[j] for j in range(1, n + 1)]
    came_from = [[0] * (n + 1)]
    for k in range(2, min(n_buckets, n) + 1):
        best, source = [0] * (n + 1), [0] * (n + 1)
        hull: list[tuple[int, int, int]] = []  # slope, intercept, i
        at = 0
        for j in range(k, n + 1):
            i = j - 1
            slope, intercept = -count[i], cost[i] + total[i]
            while len(hull) > 1:
                (m1, b1, _), (m2, b2, _) = hull[-2:]
                if (intercept - b1) * (m1 - m2) > (b2 - b1) * (m1 - slope):
                    break
                hull.pop()
            hull.append((slope, intercept, i))
            at, x = min(at, len(hull) - 1), lengths[j - 1]
            while at + 1 < len(hull) and hull[at + 1][0] * x + hull[at + 1][1] <= hull[at][0] * x + hull[at][1]:
                at += 1
            m, b, source[j] = hull[at]
            best[j] = m * x + b + x * count[j] - total[j]
        cost = best
        came_from.append(source)
    bounds, j = [], n
    for source in reversed(came_from):
        if j:
            bounds.append(lengths[j - 1])
            j = source[j]
    return bounds[::-1]


def pack(
    documents: DataFrame, length: str = "n_tokens", n_buckets: int = 16, token_budget: int = 65_536, multiple: int = 8
) -> DataFrame:
    """Add ``bucket_tokens``, ``batch`` and ``slot``: the padded length of each document and its place in a batch.

    Lengths count up to the next ``multiple``. A batch has documents of one
    bucket only, and as many as fit ``token_budget`` padded tokens (one, if the
    bucket is longer than that); only the last batch of a bucket has fewer.
    Batches and slots count from 0 in each bucket. Documents of null or zero
    length need no place: theirs is null. Repeated rows each get a place.
    Columns of these names are replaced. Documents are never shuffled: each
    partition numbers its own, and moves its numbers behind those of earlier
    partitions. They are read twice, so pass a stored table.
    """
    kept = documents.drop(*(c for c in documents.columns if c.lower() in ADDED))
    padded = (F.ceil(F.col(length) / multiple) * multiple).cast("long")
    counts = kept.where(F.col(length) > 0).groupBy(padded.alias("n")).count()
    bounds = np.array(best_bounds({r["n"]: r["count"] for r in counts.collect()}, n_buckets), np.int64)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken = np.zeros(len(bounds), np.int64)
        for batch in batches:
            n = np.array(batch.column(length).fill_null(0), np.int64)
            bucket, place = np.searchsorted(bounds, n), np.zeros(len(n), np.int64)
            for b in np.unique(bucket[n > 0]):
                rows = np.flatnonzero((bucket == b) & (n > 0))
                place[rows] = taken[b] + np.arange(len(rows))
                taken[b] += len(rows)
            upper = np.append(bounds, 0)[bucket]
            yield batch.append_column("bucket_tokens", pa.array(upper, mask=n <= 0)).append_column("slot", pa.array(place))

    with_part = kept.withColumn("batch", F.spark_partition_id().cast("long"))
    schema = T.StructType([*with_part.schema, T.StructField("bucket_tokens", T.LongType()), T.StructField("slot", T.LongType())])
    numbered = stored(with_part.mapInArrow(number, schema), "numbered-lengths")

    # one row for each bucket and partition: how many places earlier partitions take
    parts = numbered.where("bucket_tokens is not null").groupBy("bucket_tokens", "batch").agg((F.max("slot") + 1).alias("n"))
    earlier = Window.partitionBy("bucket_tokens").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("bucket_tokens", "batch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("slot"))
    offsets = offsets.toDF(*(f"offset of {c}" for c in offsets.columns))
    moved = numbered.join(
        broadcast_if_small(offsets),
        (F.col("bucket_tokens") == F.col("offset of bucket_tokens")) & (F.col("batch") == F.col("offset of batch")),
        "left",
    )
    place = F.col("slot") + F.col("offset of slot")
    size = F.greatest(F.floor(F.lit(token_budget) / F.col("bucket_tokens")), F.lit(1))
    return moved.select(
        *(F.col(f"`{c}`") for c in kept.columns),
        "bucket_tokens",
        F.floor(place / size).cast("long").alias("batch"),
        (place % size).cast("long").alias("slot"),
    )
