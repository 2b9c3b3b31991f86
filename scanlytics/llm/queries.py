"""The operators of this package applied to whole tables of a folder of Parquet datasets."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlytics.llm.byte_tokens import decode_documents, encode_documents
from scanlytics.llm.conversations import rendered_conversations
from scanlytics.llm.decontamination import contaminated_documents
from scanlytics.llm.exact_duplicates import exact_duplicates
from scanlytics.llm.filter_audit import failed_filters, order_outcomes, quality_filters
from scanlytics.llm.language_model import score_documents
from scanlytics.llm.languages import identify_languages, train_language_model
from scanlytics.llm.near_duplicates import near_duplicates
from scanlytics.llm.similar_lines import line_classes
from scanlytics.llm.source_mixing import mixed_spans, placed_documents
from scanlytics.llm.staging import new_folder, stored
from scanlytics.llm.token_records import read_token_records, write_token_records
from scanlytics.llm.web_archives import read_archives, write_archives


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Writes all pages to deduplicated web archives and lists the records read back from them."""
    folder = new_folder(spark, "archives")
    files = stored(write_archives(_table(spark, source, "pages"), folder), "archive-list")
    return read_archives(files, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_token_records(spark: SparkSession, source: str) -> DataFrame:
    """Writes all documents' token ids to record files and describes each document's ids as read back."""
    folder = new_folder(spark, "token-records")
    docs = _table(spark, source, "documents")
    files = stored(write_token_records(docs, folder, _tokenizer("word_bpe_49k.json"), end_id=2), "token-files")
    return read_token_records(files, folder).select(
        "doc_id",
        "start",
        F.expr("cast(length(ids) div 4 as long)").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """The near-duplicate family of every document, by shingles of two words."""
    return near_duplicates(_table(spark, source, "documents"), shingle_words=2)


def duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """For every document, the one that stays of all with an equal text."""
    found = exact_duplicates(_table(spark, source, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def byte_encoded_documents(spark: SparkSession, source: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    decoded = decode_documents(encode_documents(_table(spark, source, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def scored_documents(spark: SparkSession, source: str) -> DataFrame:
    """Log-probabilities of every document under a model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(_table(spark, source, "documents"), held_out)


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of every document, by a model that learns from four fifths of the labelled ones."""
    docs = _table(spark, source, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    found = identify_languages(docs, train_language_model(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def rendered_chats(spark: SparkSession, source: str) -> DataFrame:
    """The conversations that no longer one begins with, rendered as text."""
    return rendered_conversations(_table(spark, source, "conversations"))


def benchmark_passages(spark: SparkSession, source: str) -> DataFrame:
    """Documents with passages of benchmark items, also re-parameterised ones."""
    return contaminated_documents(_table(spark, source, "documents"), _table(spark, source, "benchmark"))


def repeated_document_lines(spark: SparkSession, source: str) -> DataFrame:
    """The class of equal lines of every line of documents, with the number of different lines that are similar."""
    return line_classes(_table(spark, source, "documents"))


def filter_interactions(spark: SparkSession, source: str) -> DataFrame:
    """What each quality filter removes from the documents of each language, in every order of the filters."""
    docs = _table(spark, source, "documents").withColumn("part", F.coalesce("lang", F.lit("")))
    failures = failed_filters(docs, quality_filters(F.col("text")), "E", ["part"])
    labels = _table(spark, source, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    measures = {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1}
    found = order_outcomes(failures.join(labels, "doc_id", "left"), "ABCDE", ["part"], measures)
    return found.select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def mixed_documents(spark: SparkSession, source: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    placed = stored(placed_documents(_table(spark, source, "documents")), "placed-documents")
    key = ["source_number", "start"]
    taken = mixed_spans(placed).groupBy(*key).agg(F.sum("n_words").alias("taken"))
    # a document without words begins where the next one does
    some = placed.where("size > 0").join(taken, key, "left")
    none = placed.where("size = 0").withColumn("taken", F.lit(0).cast("long"))
    return some.unionByName(none).select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
