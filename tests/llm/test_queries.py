"""The ready-made corpus jobs on whole tables: which rows are held out, thresholds, and the pipeline from end to end."""

import os
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from surco.llm import labelled, quality, queries, toxicity

JOBS = {"document_toxicity": (4, 2), "document_languages": (3, 1), "document_language_scores": (5, 1)}


@pytest.mark.parametrize("name", JOBS)
def test_rows_held_out(spark, sf0001, name):
    parts, held = JOBS[name]
    found = getattr(queries, name)(spark, sf0001).collect()
    assert len(found) == queries.documents(spark, sf0001).count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == held) for r in found)
    if name == "document_toxicity":
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)


def test_token_limit(spark, sf0001):
    found = queries.document_token_counts(spark, sf0001, limit=100).collect()
    assert all(r.over_limit == (r.n_tokens > 100) for r in found) and {r.over_limit for r in found} == {True, False}


def test_pipeline_from_end_to_end(spark, sf0001):
    rows = sorted(corpus_pipeline.run(spark, sf0001).collect(), key=lambda r: r.start)
    at = 0
    for r in rows:
        assert r.start == at and r.n_tokens > 1
        at += r.n_tokens
    known = {r.doc_id for r in queries.documents(spark, sf0001).select("doc_id").collect()}
    assert 0.3 * len(known) < len({r.doc_id for r in rows}) and {r.doc_id for r in rows} <= known


def test_classifiers_of_empty_tables(spark, sf0001):
    """Nothing to learn from gives every text one score, and no texts give no rows."""
    docs, labels = queries.documents(spark, sf0001), spark.read.parquet(os.path.join(sf0001, "labels.parquet"))
    for rows in (docs.where(F.lit(False)), docs):
        texts, marks = labelled.labelled_sample(rows, labels.where(F.lit(False)), F.col("toxic"), 10)
        assert len(texts) == len(marks) == 0
        scored = toxicity.score_toxicity(rows, toxicity.fit_toxicity(texts, marks))
        assert scored.count() == rows.count() >= scored.select("score").distinct().count()
        assert quality.grade_documents(rows, quality.fit_quality(texts, marks)).where("expected_grade <> 0").count() == 0


def test_sample_is_bounded_in_all(spark):
    """Made-up texts: a long one counts like any other until the sample is full."""
    docs = spark.createDataFrame([(i, "x" * (100_000 if i == 3 else 10)) for i in range(50)], "doc_id long, text string")
    labels = docs.select("doc_id", F.lit(1).alias("toxic"))
    assert len(labelled.labelled_sample(docs, labels, F.col("toxic"), 50)[0]) == 50
    texts, _ = labelled.labelled_sample(docs, labels, F.col("toxic"), 20, max_chars=100)
    assert len(texts) <= 10 and sum(len(t.as_py()) for t in texts) <= 100
