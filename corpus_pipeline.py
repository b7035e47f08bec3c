"""Turn crawled documents into training sequences, stage by stage.

Every stage is a function of (spark, docs, sf_dir) that returns a DataFrame.
``run`` writes each result as Parquet in the shared checkpoint folder and gives
it to the next stage, so a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogsmith.llm import decontamination, languages, line_dedup, packing, similarity
from catalogsmith.operators.ordering import tell_rows_apart
from catalogsmith.session import scratch_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: those with no text or no letter."""
    return languages.keep_identified(docs)


def remove_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages copied from earlier documents; drop documents that lose all their text.

    ``n_chars`` follows the new text. Rows that share a doc_id or have none are
    documents of their own.
    """
    rows = tell_rows_apart(docs).withColumnRenamed("doc_id", "_doc_id").withColumnRenamed("_row", "doc_id")
    found = line_dedup.remove_copied_lines(rows).drop("doc_id").withColumnRenamed("_doc_id", "doc_id")
    text = F.when(F.col("words_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast("long")
    kept = found.where((F.col("words_removed") == 0) | F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", text).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group that shares 80 % of its five-word shingles."""
    return similarity.keep_one_of_similar(docs)


def remove_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with benchmark passages in one word of twenty or more."""
    return decontamination.keep_clean(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of power-of-two length, each from a single document."""
    return packing.pack_documents(docs)


STAGES = [
    ("languages", identify_languages),
    ("line_dedup", remove_copied_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
