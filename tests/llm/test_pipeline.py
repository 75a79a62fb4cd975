import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventlens.llm.common import corpus_table, stored
from eventlens.llm.near_duplicates import near_duplicates


@pytest.fixture(scope="module")
def results(spark, sf001):
    """The documents, and what each stage made of them; they have a column whose name needs quotes."""
    found = [corpus_table(spark, sf001, "documents").withColumn("meta.url", F.lit("x"))]
    for name, stage in corpus_pipeline.STAGES:
        found.append(stored(stage(spark, found[-1], sf001), "test-stage"))
    return found


def test_stages_keep_the_columns(results):
    assert all(r.columns == results[0].columns for r in results[:-1])
    assert "bucket_tokens" in results[-1].columns and results[-1].count() == results[-2].count()


def test_good_documents_stay(results, spark, sf001):
    labelled = corpus_table(spark, sf001, "labels").join(results[0].select("doc_id"), "doc_id")
    kept = labelled.join(results[1].select("doc_id"), "doc_id")
    share = lambda quality: kept.where(F.col("quality") == quality).count() / labelled.where(F.col("quality") == quality).count()
    assert share(1) > 0.9 and share(0) < 0.1


def test_no_near_duplicates_stay(results):
    assert 0 < results[2].count() < results[1].count()
    assert near_duplicates(results[2]).where("component_id <> doc_id").count() == 0


def test_secrets_are_masked(results, spark, sf001):
    assert results[3].count() == results[2].count()
    rows = [(1, 'set password = "abc12345" here', 1), (2, "nothing", 7), (3, None, None)]  # a made-up credential
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_chars long, `meta.url` string")
    got = {r["doc_id"]: r for r in corpus_pipeline.documents_without_secrets(spark, docs, sf001).collect()}
    assert {k: r["text"] for k, r in got.items()} == {1: 'set [secret]" here', 2: "nothing", 3: None}
    assert [got[k]["n_chars"] for k in (1, 2, 3)] == [18, 7, None]


def test_mixture_is_a_sample(results):
    assert 0.5 * results[3].count() < results[4].count() < results[3].count()
