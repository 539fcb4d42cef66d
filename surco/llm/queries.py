"""The corpus operators over a folder of tables, each with the parameters used in production.

Every function takes ``(spark, data_dir)``, reads ``documents.parquet`` and its
companions there, and returns a DataFrame with one row per document unless it
says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surco.llm import (
    decontamination,
    fingerprints,
    labelled,
    languages,
    mixing,
    ngram_model,
    notices,
    quality,
    set_join,
    token_counts,
    token_files,
    toxicity,
)
from surco.sources.store import fresh_store_root

#: Ends each document in the token files.
END_ID = 1
#: Labelled documents that a classifier is fitted on, at most.
SAMPLE_ROWS = 4000


def word_tokenizer() -> str:
    """The word-based tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes: 1.5 times all words, weighted 3, 1, 2 by source."""
    mix = mixing.mix_sources(documents(spark, data_dir), fresh_store_root(spark, "mix"))
    return mixing.words_taken(*mix)


def document_benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each document and benchmark item that share a passage."""
    return decontamination.benchmark_overlaps(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read back each one's place, length and checksum."""
    files = token_files.write_token_files(
        documents(spark, data_dir), fresh_store_root(spark, "tokens"), word_tokenizer(), END_ID)
    return token_files.read_token_files(files)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, and how like it an edited copy and the next document are."""
    return fingerprints.fingerprint_pairs(documents(spark, data_dir))


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability by a language model of four fifths of them; the rest is ``held_out``."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model = ngram_model.fit_model(docs.where(~held_out).select("text"), fresh_store_root(spark, "language-model"))
    return ngram_model.score_documents(docs, model).withColumn("held_out", held_out)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies: those that share nine tenths of their three-word runs."""
    return set_join.similar_documents(documents(spark, data_dir), fresh_store_root(spark, "near-copies"), width=3, percent=90)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, learnt from three quarters of the labelled ones; the rest is ``held_out``."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    texts, toxic = labelled.labelled_sample(
        docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out), F.col("toxic"), SAMPLE_ROWS)
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(texts, toxic))
    return scores.withColumn("held_out", held_out).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def graded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their expected grade (0 poor, 1 good but toxic, 2 good) and the probability of 1 or better."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    texts, grades = labelled.labelled_sample(docs, labels, F.col("quality") * (2 - F.col("toxic")), SAMPLE_ROWS)
    return quality.grade_documents(docs, quality.fit_quality(texts, grades))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's expected grade, and whether it is good enough to keep."""
    rated = graded(spark, documents(spark, data_dir).select("doc_id", "text"), data_dir)
    return rated.drop("text").withColumn("keep", F.col("tail_probability") >= 0.5)


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 2048) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it exceeds a context of ``limit`` tokens."""
    counts = token_counts.count_tokens(documents(spark, data_dir), word_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License and rights notices in each document."""
    return notices.scan_notices(documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's main language and all its languages, learnt from two thirds of them; the rest is ``held_out``."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = languages.identify_languages(docs, languages.fit_languages(docs.where(~held_out)))
    return found.withColumn("held_out", held_out)
