"""The operators over a folder of tables, each as a function of ``(spark, folder)``."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiframe.llm import (
    decontamination,
    exact_copies,
    filter_audit,
    language_id,
    licenses,
    line_dedup,
    main_text,
    neighbours,
    ngram_join,
    pieces,
    pii,
    ranked_search,
    repeated_text,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents not held out."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    learning = language_id.learning_fold(F.col("doc_id"))
    model = language_id.train(documents.where(learning))
    found = language_id.identify_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", (~learning).alias("held_out"), "lang_pred", "score", "ambiguous")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    documents = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return line_dedup.drop_boilerplate_lines(documents).select("doc_id", "text", "n_lines_dropped")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id among the documents that near-duplicate links reach."""
    grouped = ngram_join.near_duplicate_groups(_table(spark, folder, "documents").select("doc_id", "text"))
    grouped = grouped.checkpoint()
    smallest = grouped.where("group_key is not null").groupBy("group_key").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "group_key", "left").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or edited, with the item and the score."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return decontamination.find_benchmark_copies(documents, _table(spark, folder, "benchmark"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as the ids of its pieces, and whether they decode to the same text.

    The model lies in the folder that TOKENIZER_DIR names.
    """
    vocabulary = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    key = lambda text: F.xxhash64(F.coalesce(text, F.lit("")))
    documents = _table(spark, folder, "documents").select("doc_id", key("text").alias("key"), "text")
    decoded = pieces.decode_pieces(pieces.encode_texts(documents, vocabulary), vocabulary)
    return decoded.select("doc_id", "pieces", "n_pieces", (F.col("key") == key("text")).alias("unchanged"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license phrases and notices of every document, with the places of the phrases."""
    found = licenses.scan_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    starts = F.col("phrase_starts")
    return found.select(
        "doc_id",
        "n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data of every document: counts by kind, and all places as text."""
    found = pii.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in pii.KINDS], F.sha2(listed("pattern_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = main_text.extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps without text of 100 bytes or more that stands earlier."""
    kept = repeated_text.remove_repeated_text(_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each quality filter removes from every source, at each step of every order."""
    documents = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return filter_audit.audit_filters(documents, _table(spark, folder, "labels"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stands for all texts equal to its own but for A-Z or a-z."""
    text = F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)
    documents = _table(spark, folder, "documents").select("doc_id", text.alias("text"))
    found = exact_copies.find_exact_copies(documents.withColumn("text_sha256", F.sha2("text", 256)))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search_ranked(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
