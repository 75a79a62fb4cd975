import pytest

from eventlens.llm import set_links
from eventlens.llm.jaccard_join import prefix_length, similar_documents
from tests.llm.edited_texts import edited_texts, groups_by_brute_force


@pytest.mark.parametrize("block, percent", [(2048, 80), (7, 80), (2048, 60)])
def test_components_equal_brute_force(spark, monkeypatch, block, percent):
    monkeypatch.setattr(set_links, "BLOCK_SETS", block)
    monkeypatch.setattr(set_links, "LISTED_MEMBERS", 3 * block)
    rows = edited_texts(block + percent)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, label string").repartition(4)
    got = sorted(map(tuple, similar_documents(docs, percent).collect()), key=str)
    assert got == groups_by_brute_force(rows, percent)


def test_prefixes_are_as_short_as_the_threshold_allows():
    assert [prefix_length(n, 80) for n in (1, 4, 5, 10, 100)] == [1, 1, 2, 3, 21]


def test_no_documents(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
