"""Prepares the documents of a corpus for training a language model.

Each stage takes all documents that the stage before kept: unclear languages go, then
exact and near duplicates, then documents that hold benchmark questions; what remains
is encoded.  Stages are written as Parquet tables, so a run can be looked into and a lost
executor repeats no finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlytics.llm.byte_tokens import encode_documents
from scanlytics.llm.decontamination import without_contaminated
from scanlytics.llm.exact_duplicates import exact_duplicates
from scanlytics.llm.languages import train_language_model, with_clear_language
from scanlytics.llm.near_duplicates import near_duplicates
from scanlytics.llm.staging import stored


def clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a clear main language, by a model that learns from the labelled ones."""
    return with_clear_language(docs, train_language_model(docs, F.lit(True)))


def without_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of those with equal texts."""
    return exact_duplicates(docs).where("kept").select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each family of near duplicates."""
    gone = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def without_benchmark_questions(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark beside them."""
    return without_contaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, by the ranks in the folder that TOKENIZER_DIR names."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("clear-language", clear_language),
    ("exact-duplicates", without_exact_duplicates),
    ("near-duplicates", without_near_duplicates),
    ("benchmark-questions", without_benchmark_questions),
    ("encoded", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder of Parquet tables and returns the encoded ones."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
