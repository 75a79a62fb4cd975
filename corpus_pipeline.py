"""From raw documents to packed training batches.

Each stage reads what the one before has written, so a lost executor or a
restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import mixing, near_duplicates, packing, quality_model, queries, secrets, token_counts
from eventlens.llm.common import columns, corpus_table, stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learnt from the labelled ones, doesn't reject."""
    model = queries.learnt_quality(queries.text_measures(docs), sf_dir)
    return docs.where(quality_model.score(quality_model.features(F.col("text")), model) >= 0.7)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_copies(docs)


def documents_without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets masked."""
    learnt = secrets.learn_formats(docs)
    found = docs.withColumn("secret spans", secrets.secrets(F.col("text"), learnt))
    masked = found.withColumn("text", secrets.redacted(F.col("text"), F.col("secret spans")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(columns(docs))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample of documents in which no source, language or topic dominates as it did."""
    rated = mixing.with_rates(
        docs.withColumn("text topic", mixing.topic(F.col("text"))), ["source", "lang", "text topic"], F.length("text")
    )
    return rated.where(mixing.is_sampled()).select(columns(docs))


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of each document in the training batches: bucket, batch and slot."""
    n_tokens = token_counts.n_tokens(F.col("text"), queries.tokenizer("byte_bpe_50k.json"))
    return packing.pack(stored(docs.select("doc_id", n_tokens.alias("n_tokens")), "token-counts"))


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("secrets", documents_without_secrets),
    ("mixing", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
