"""Runnable corpus jobs: each takes a Spark session and the folder of the corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import licences as notices
from eventlens.llm import near_duplicates as duplicates
from eventlens.llm import jaccard_join, mixing, packing, quality_model, source_divergence
from eventlens.llm import rule_ledger as rules
from eventlens.llm import secrets as formats
from eventlens.llm import token_counts as counts
from eventlens.llm import token_files as files
from eventlens.llm.common import corpus_table, new_folder, stored


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def length_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Bucket, batch and slot of every document, by its number of tokens."""
    documents = corpus_table(spark, root, "documents")
    n_tokens = counts.n_tokens(F.col("text"), tokenizer("byte_bpe_50k.json"))
    return packing.pack(stored(documents.select("doc_id", n_tokens.alias("n_tokens")), "token-counts"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    documents = corpus_table(spark, root, "documents").select("doc_id", "text")
    return counts.with_token_counts(documents, tokenizer("byte_bpe_50k.json")).drop("text")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as compressed token ids, read the files back, and return position and checksum of each."""
    folder = new_folder(spark, "token-files")
    documents = corpus_table(spark, root, "documents")
    files.write_token_files(documents, folder, tokenizer("word_bpe_49k.json"), end_id=2)
    found = files.read_token_files(spark, folder)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return found.select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by pattern, all spans, and a digest of the pattern spans."""
    documents = corpus_table(spark, root, "documents").select("doc_id", "text")
    learnt = formats.learn_formats(documents)
    found = documents.select("doc_id", formats.secrets(F.col("text"), learnt).alias("s"))

    def n(kind: str) -> Column:
        return F.size(F.filter("s", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_pattern = F.filter("s", lambda s: s["kind"] != formats.LEARNT)
    digest = F.sha2(joined(by_pattern), 256).alias("base_sha256")
    return found.select("doc_id", n("assign"), n("access"), n("hex"), digest, joined(F.col("s")).alias("spans"))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def text_measures(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``features`` of every document, stored."""
    return stored(documents.select("doc_id", quality_model.features(F.col("text")).alias("features")), "text-measures")


def learnt_quality(measured: DataFrame, root: str) -> quality_model.AdditiveModel:
    """Quality model from the labelled documents that aren't held out."""
    labels = corpus_table(measured.sparkSession, root, "labels").where(~is_held_out(F.col("doc_id")))
    return quality_model.fit_on(measured.join(labels.select("doc_id", "quality").distinct(), "doc_id"), "quality")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from labelled ones."""
    measured = text_measures(corpus_table(spark, root, "documents"))
    score = quality_model.score(F.col("features"), learnt_quality(measured, root)).alias("score")
    scored = measured.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group of near duplicates of every document, and the one document of each group that stays."""
    found = duplicates.near_duplicates(corpus_table(spark, root, "documents")).drop("text_hash")
    return found.withColumn("kept", duplicates.is_kept(F.col("component_id"), F.col("doc_id")))


def mixed_sample(spark: SparkSession, root: str) -> DataFrame:
    """Sampling rate of every document for tempered shares of sources, languages and topics, and whether it is taken."""
    documents = corpus_table(spark, root, "documents").withColumn("topic", mixing.topic(F.col("text")))
    rated = mixing.with_rates(documents, ["source", "lang", "topic"], F.length("text"))
    return rated.select("doc_id", "source", "lang", "topic", "sampling_rate", mixing.is_sampled().alias("sampled"))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document: how many, their families and where they stand."""
    documents = corpus_table(spark, root, "documents").select("doc_id", "text")
    found = documents.select("doc_id", notices.licences(F.col("text"), notices.fit_notices(documents)).alias("notices"))
    families = F.array_sort(F.array_distinct(F.col("notices.family"))).alias("families")
    return found.select("doc_id", F.size("notices").alias("n_notices"), families, "notices")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document, the rules it fails as bits, and whether it stays under the newest policy."""
    documents = corpus_table(spark, root, "documents").select("doc_id", "text")
    rows = rules.ledger(documents).withColumns({"base_failed": ~rules.passes("base"), "kept": rules.passes("v2")})
    return rows.select("doc_id", *rules.MEASURES, "base_failed", "kept", "failed")


def source_vocabularies(spark: SparkSession, root: str) -> DataFrame:
    """Distance of every source to the others of its language, and the ten terms that set it apart most."""
    return source_divergence.divergence(corpus_table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of every document by exact similarity of word shingles, 80 per cent or more."""
    return jaccard_join.similar_documents(corpus_table(spark, root, "documents"))
