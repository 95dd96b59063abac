"""Corpus jobs: each reads the tables it needs from a folder and returns one row per document, page or vector."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure_engine.llm import (
    centroid_clusters, html_text, manifest, mixing, packing, personal_data, quality_classifier, quality_rules, repeated_text, sharding, simhash, toxicity, vector_links,
)
from exposure_engine.sources.tables import table_path

ACCEPT_SCORE = 0.3


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def tokenizer_path(folder: str | None = None) -> str:
    """The word tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def id_remainder(parts: int) -> Column:
    """Which of ``parts`` folds a document belongs to, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def judged(scores: DataFrame, held_out: Column, *more: str) -> DataFrame:
    predicted = (F.col("score") >= ACCEPT_SCORE).cast("int")
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", predicted.alias("predicted"), *more)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How good each text is, learned from the labels of four folds in five."""
    documents = table(spark, base_dir, "documents")
    model = quality_classifier.train_quality_model(documents, table(spark, base_dir, "labels"), id_remainder(5) != 0)
    return judged(quality_classifier.score_quality(documents, model), id_remainder(5) == 0)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How toxic each text is, with the nearest labelled examples, learned from the labels of three folds in four."""
    documents = table(spark, base_dir, "documents")
    index = toxicity.train_toxicity_index(documents, table(spark, base_dir, "labels"), id_remainder(4) != 2)
    return judged(toxicity.score_toxicity(documents, index), id_remainder(4) == 2, "evidence")


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents cut and packed into training sequences."""
    return packing.pack_documents(table(spark, base_dir, "documents"), tokenizer_path(tokenizer_dir))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each text without the passages that occur elsewhere too."""
    left = repeated_text.remove_repeats(table(spark, base_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and components of near vectors with equal labels."""
    return vector_links.link_vectors(table(spark, base_dir, "embeddings"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where personal data stand in each text."""
    documents = table(spark, base_dir, "documents")
    found = personal_data.find_personal_data(documents, personal_data.train_span_classifier(documents))
    base = F.sha2(personal_data.joined(F.col("base")), 256).alias("base_sha256")
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", base, personal_data.joined(F.col("spans")).alias("spans"))


def quality_rule_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The counts that quality rules use, and which texts pass."""
    documents = table(spark, base_dir, "documents")
    return quality_rules.apply_quality_rules(documents, quality_rules.train_rule_model(documents, table(spark, base_dir, "labels")))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of each text, and the group of near copies it belongs to."""
    linked = simhash.link_near_copies(table(spark, base_dir, "documents"))
    return linked.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mixing.mixed_sizes(table(spark, base_dir, "documents"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of each page."""
    pages = table(spark, base_dir, "pages")
    return html_text.extract_text(pages, html_text.train_page_model(pages))


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The centroid that each vector belongs to after ten rounds, and how tight the clusters are."""
    return centroid_clusters.cluster_vectors(table(spark, base_dir, "embeddings"))


def checked_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check copies of the documents, half of which lost their line feeds, against the manifest of the documents."""
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    received = F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return manifest.check_documents(table(spark, base_dir, "documents"), received)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and slot of each document, and its shard if there were one more."""
    sharded = sharding.shard_documents(table(spark, base_dir, "documents"))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
