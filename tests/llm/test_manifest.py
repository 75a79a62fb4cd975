import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm.manifest import FIELDS, audit, leaf

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, Tree string"


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row[:5])


def plain_tree(digests, arity):
    """Root, and the siblings of each leaf, by hashing level by level."""
    at, siblings = list(range(len(digests))), [[] for _ in digests]
    while len(digests) > 1:
        for k, i in enumerate(at):
            siblings[k].append((digests[i - i % arity : i], digests[i + 1 : i - i % arity + arity]))
            at[k] = i // arity
        digests = [digest(digests[i : i + arity]) for i in range(0, len(digests), arity)]
    return digests[0], siblings


def expected(rows, changed, arity):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in sources:
        by_source[s].sort(key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r)))
        trees[s] = plain_tree([plain_leaf(r) for r in by_source[s]], arity)
    root, above = plain_tree([trees[s][0] for s in sources], arity)
    found = []
    for s, higher in zip(sources, above):
        for row, lower in zip(by_source[s], trees[s][1]):
            folded = plain_leaf(changed(row))
            for left, right in lower + higher:
                folded = digest([*left, folded, *right])
            proof = digest(x for left, right in lower + higher for x in left + right)
            found.append((row[0], plain_leaf(row), trees[s][0], root, proof, folded, folded == root))
    return found


@pytest.mark.parametrize("arity, levels", [(2, 2), (16, 1), (16, 3)])
def test_equals_hashing_whole_trees(spark, arity, levels):
    rng = np.random.default_rng(arity + levels)
    names = [None, "", "a", "B", "ß", "z", *(f"web{i}" for i in range(14))]
    rows = [(i, names[min(int(rng.exponential(3)), 19)], "en", i % 7, f"Text {i % 50}", "x") for i in range(-100, 500)]
    rows += [(None, "a", None, None, None, None), (None, None, None, None, "", "")] + [(3, "a", "de", 1, "twice", "x")] * 2

    def changed(row):
        return (*row[:4], row[4] and row[4].replace("Text 1", "text 1"))

    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    text = F.expr("replace(text, 'Text 1', 'text 1')")
    found = leaf(text if f == "text" else F.col(f) for f in FIELDS)
    got = [tuple(r) for r in audit(documents, found, arity, levels).collect()]
    assert sorted(got, key=str) == sorted(expected(rows, changed, arity), key=str)
    assert 0 < sum(r[-1] for r in got) < len(got)


def test_one_document_and_none(spark):
    one = spark.createDataFrame([(1, "a", "en", 1, "x", "")], SCHEMA)
    (row,) = audit(one, leaf(F.col(f) for f in FIELDS)).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] and row["verified"]
    assert row["proof_sha256"] == digest([])
    assert audit(one.where("doc_id > 1"), F.lit("")).count() == 0
