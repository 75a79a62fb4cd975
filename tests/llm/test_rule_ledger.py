import os
import re
from collections import Counter

from pyspark.sql import functions as F

from eventlens.llm import rule_ledger as rl

ODD = [
    None, "", " \n\t", "one", "a b c", "a b c a b c", "a b c d a b c", "x x x x x x", "a b a b a", "é ü\x0b#a\r|| b\n\nb\n\n b\nb", " lead trail ",
    "same line\nsame line\nsame line\n", "WORD!! " * 80, "q w e r " * 5000, " ".join(str(i) for i in range(30_000)), "x\xa0y z w",
]


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    n, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if n[w] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_plain_counts(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, n_words string")
    sample = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    docs = docs.union(sample.select("doc_id", "text", F.lit("y")))
    got = rl.measured(docs)
    assert set(got.columns) == {"doc_id", "text", *rl.MEASURES}
    for r in got.collect():
        assert tuple(r[c] for c in rl.MEASURES[:5]) == by_hand(r["text"]), r["text"]
    assert rl.ledger(docs.limit(0)).count() == 0


def test_policies_and_what_each_rule_costs(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, clean), (2, clean + " ***" * 9), (3, "too short"), (4, "a|b " * 9)], "doc_id long, text string")
    rows = rl.ledger(docs)
    kept = {p: [r[0] for r in rows.where(rl.passes(p)).select("doc_id").orderBy("doc_id").collect()] for p in rl.POLICIES}
    assert kept == {"base": [1, 2], "v1": [1], "v2": [1]}
    cost = {r["rule"]: (r["n_failed"], r["n_only"]) for r in rl.ablation(rows, "v1").collect()}
    assert cost == {"few_words": (2, 1), "repeated_windows": (1, 0), "symbols": (2, 1), "short_or_long_words": (0, 0)}


def test_clean_documents_stay(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = rl.ledger(spark.read.parquet(f"{root}/documents.parquet")).where("n_words >= 50").join(labels, "doc_id")
    share = {r["quality"]: r["kept"] for r in rows.groupBy("quality").agg(F.avg(rl.passes("v2").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.99 and share[0] < 0.1
