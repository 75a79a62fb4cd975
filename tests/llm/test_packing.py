import itertools
from collections import Counter, defaultdict

import numpy as np

from eventlens.llm.packing import best_bounds, pack


def padding(histogram, bounds):
    return sum(n * (min(b for b in bounds if b >= x) - x) for x, n in histogram.items())


def test_bounds_are_the_best_of_all():
    rng = np.random.default_rng(5)
    for _ in range(40):
        lengths = rng.choice(60, rng.integers(1, 9), replace=False) + 1
        histogram = {int(x): int(rng.integers(1, 50)) for x in lengths}
        for k in (1, 2, 3, 5):
            bounds = best_bounds(histogram, k)
            top, rest = max(histogram), sorted(histogram)[:-1]
            every = [[*c, top] for r in range(k) for c in itertools.combinations(rest, r)]
            assert len(bounds) <= k and padding(histogram, bounds) == min(padding(histogram, b) for b in every)
    assert best_bounds({}, 4) == []


def test_batches_are_full_and_within_budget(spark):
    rng = np.random.default_rng(2)
    rows = [(i // 2, int(n), "x") for i, n in enumerate(rng.lognormal(4, 1, 3000))]
    rows += [(None, 0, None), (None, None, None), (7, 5000, "long")] + [(1, 40, "same")] * 1500
    docs = spark.createDataFrame(rows, "doc_id long, n_tokens long, Batch string").repartition(6)
    got = pack(docs, n_buckets=5, token_budget=2000, multiple=8).collect()
    assert len(got) == len(rows) and list(got[0].asDict()) == ["doc_id", "n_tokens", "bucket_tokens", "batch", "slot"]
    batches = defaultdict(list)
    for r in got:
        if not r["n_tokens"]:
            assert (r["bucket_tokens"], r["batch"], r["slot"]) == (None, None, None)
        else:
            assert r["n_tokens"] <= r["bucket_tokens"]
            batches[r["bucket_tokens"], r["batch"]].append(r["slot"])
    last = {b: max(k for x, k in batches if x == b) for b, _ in batches}
    for (bucket, k), slots in batches.items():
        size = max(1, 2000 // bucket)
        assert sorted(slots) == list(range(len(slots))) and (len(slots) == size or k == last[bucket] and len(slots) < size)
    assert len(Counter(b for b, _ in batches)) <= 5


def test_no_documents(spark):
    assert pack(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0
