import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import fingerprints as fp


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_equal_passages_have_equal_phrases_at_any_offset():
    rng = random.Random(1)
    passage = words(rng, 400)
    sets = [set(x.tolist()) for x in fp.phrase_names([passage, words(rng, 31) + passage, words(rng, 50) + passage + words(rng, 9)])]
    assert len(sets[0] & sets[1] & sets[2]) > 0.95 * len(sets[0])


def test_a_text_has_one_fingerprint_whatever_stands_beside_it():
    rng = random.Random(2)
    texts = ["", "a", "aa", "a" * 5000, "ab" * 3000, "é🙂", "\x00", *(words(rng, n) for n in (1, 2, 5, 300, 30_000)), "", "a"]
    together = fp.fingerprint(texts)
    assert together == [fp.fingerprint([t])[0] for t in texts] and len(set(map(len, together))) == 1
    assert len(set(together)) == len(set(texts))


def test_likeness_follows_the_common_share(spark):
    rng = random.Random(3)
    a, b = words(rng, 2000), words(rng, 2000)
    half = a[: len(a) // 2] + b[: len(a) // 2]
    rows = [(a, a), (a, half), (a, b), (None, ""), (None, None)]
    got = spark.createDataFrame(rows, "x string, y string").select(fp.likeness(fp.fingerprints(F.col("x")), fp.fingerprints(F.col("y"))))
    same, edited, other, empty, nulls = (r[0] for r in got.collect())
    assert same == empty == nulls == 1.0 and edited == pytest.approx(1 / 3, abs=0.15) and other < 0.1
    assert np.isclose(same, 1)
