"""From raw documents to token files for training, stage by stage.

Each stage takes ``(spark, docs, data_dir)``, works on all that the stage before it
kept, and returns documents with the columns they came with; the last one returns what
the token files hold.  ``run`` writes each stage's result to the shared folder before
the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surco.llm import decontamination, mixing, queries, set_join, token_files
from surco.llm.links import saved
from surco.sources.store import fresh_store_root


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier finds more likely good than poor; empty ones go."""
    return queries.graded(spark, docs, data_dir).where("tail_probability >= 0.5").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares four fifths of its five-word runs; repeated rows count once.

    Rows are told apart by id and text, so those without an id or with another row's id count too.
    """
    folder = fresh_store_root(spark, "near-copies")
    # The documents travel in one column, so that theirs can have any name.
    keyed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), "doc_id", "text").withColumn("row_key", F.xxhash64("doc_id", "text"))
    groups = set_join.similar_documents(keyed, folder, width=5, percent=80, id_column="row_key")
    linked = groups.where("row_key <> component_id").select("row_key", "component_id")
    members = saved(linked.unionByName(linked.select(F.col("component_id").alias("row_key"), "component_id")).distinct(), f"{folder}/members")
    chosen = keyed.select("row_key", "doc_id").join(members, "row_key").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"].alias("row_key"))
    copies = members.join(chosen, "row_key", "left_anti").select("row_key")
    return keyed.join(copies, "row_key", "left_anti").dropDuplicates(["doc_id", "text"]).select("doc.*")


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """What a weighted mix of the sources takes of the documents; words taken twice come in a second row."""
    mix = mixing.mixed_documents(docs, fresh_store_root(spark, "mix"))
    return mix.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def token_arrays(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the mix as token files; returns each row's place, length and checksum as read back from them."""
    files = token_files.write_token_files(docs, fresh_store_root(spark, "tokens"), queries.word_tokenizer(), queries.END_ID)
    return token_files.read_token_files(files)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("source mix", mixed_documents),
    ("token files", token_arrays),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    rows, folder = queries.documents(spark, data_dir), fresh_store_root(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        rows = saved(stage(spark, rows, data_dir), f"{folder}/{number}")
    return rows
