import numpy as np
import pytest

from eventlens.llm import near_duplicates as nd
from eventlens.llm import set_links
from eventlens.llm.components import components
from tests.llm.edited_texts import edited_texts, groups_by_brute_force


@pytest.mark.parametrize("block", [2048, 7])
def test_components_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(set_links, "BLOCK_SETS", block)
    rows = edited_texts(block)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, label string").repartition(4)
    got = sorted((tuple(r) for r in nd.near_duplicates(docs).drop("text_hash").collect()), key=str)
    assert got == groups_by_brute_force(rows, 75)


def test_sketch_tells_the_similarity():
    rng = np.random.default_rng(2)
    for share in (0.6, 0.75, 0.9):
        bits = []
        for _ in range(60):
            common, own = rng.integers(0, 1 << 63, int(1000 * share), np.uint64), 1000 - int(1000 * share)
            pair = [np.concatenate((common, rng.integers(0, 1 << 63, own // 2, np.uint64))) for _ in range(2)]
            a, b = (np.frombuffer(nd.odd_sketch(nd.samples(x)), np.uint64) for x in pair)
            bits.append(int(np.bitwise_count(a ^ b).sum()))
        assert abs(np.mean(bits) - nd.differing_bits(share)) < 16


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(1, 200)] + [(500, 400), (400, 500), (7, 7)]
    got = {r["id"]: r["label"] for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 201)} | {500: 400, 400: 400}


def test_one_document_of_each_group_stays(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(5, text), (3, text + " "), (3, text + " "), (9, "other words"), (None, text), (None, "no id"), (7, None), (8, "")]
    kept = nd.without_copies(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string"))
    assert sorted(map(tuple, kept.drop("lang").collect()), key=str) == sorted([rows[1], rows[3], *rows[5:]], key=str)


def test_no_documents(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
