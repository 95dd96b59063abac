"""The corpus jobs and the pipeline as a whole on the small tables, and on empty ones."""

import os
from zlib import crc32

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from exposure_engine.llm import jobs, mixing

PER_DOCUMENT = [jobs.quality_scores, jobs.toxicity_scores, jobs.repeated_passages, jobs.personal_data_spans, jobs.quality_rule_counts, jobs.near_copies, jobs.source_mix, jobs.checked_manifest, jobs.document_shards]


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "pages", "embeddings"):
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).limit(0).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda job: job.__name__)
def test_each_document_has_one_row(spark, small_dir, job):
    ids = sorted(r[0] for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id").collect())
    found = job(spark, small_dir).collect()
    assert sorted(r["doc_id"] for r in found) == ids
    if "held_out" in found[0].asDict():
        parts, out = (5, 0) if job is jobs.quality_scores else (4, 2)
        assert all(r["held_out"] == (crc32(str(r["doc_id"]).encode()) % parts == out) and 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in found)


def test_held_out_labels_are_not_used(spark, small_dir):
    documents, labels = (jobs.table(spark, small_dir, name) for name in ("documents", "labels"))
    turned = labels.withColumn("quality", F.when(jobs.id_remainder(5) == 0, 1 - F.col("quality")).otherwise(F.col("quality")))
    score = lambda known: {r["doc_id"]: r["score"] for r in jobs.quality_classifier.score_quality(documents, jobs.quality_classifier.train_quality_model(documents, known, jobs.id_remainder(5) != 0)).collect()}
    assert score(labels) == score(turned)


@pytest.mark.parametrize("job", [*PER_DOCUMENT, jobs.packed_sequences, jobs.page_texts, jobs.near_vectors, jobs.vector_clusters], ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_pipeline_packs_what_its_stages_keep(spark, small_dir):
    documents = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    kept = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, small_dir)
        assert kept.columns == documents.columns
    pieces = corpus_pipeline.run(spark, small_dir)
    assert 0 < pieces.select("doc_id").distinct().count() <= documents.count()
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_a_mix_keeps_columns_with_names_of_its_own(spark):
    table = spark.createDataFrame([(1, "a b", "s", "x", 5), (2, "c", None, "y", 6)], "doc_id long, text string, source string, mix_source string, mix_copies int")
    found = mixing.take_mix(table)
    assert found.columns == table.columns and set(found.distinct().collect()) <= set(table.collect())
