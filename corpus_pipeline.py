"""Prepare a corpus for model training: filter, clean, deduplicate and encode documents.

Every stage is a function of ``(spark, docs, sf_dir)`` that returns a DataFrame.
:func:`run` writes each stage's result as Parquet and reads it back for the next.
All stages but the last keep the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiframe.llm import decontamination, language_id, line_dedup, ngram_join, pieces
from lexiframe.sources.fs import fresh_dir


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is clear; drop those without letters, null texts included, and ambiguous ones."""
    model = language_id.train(docs.where(language_id.learning_fold(F.col("doc_id"))).select("doc_id", "text", "lang"))
    found = language_id.identify_languages(docs, model)
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & ~F.col("ambiguous")).select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out the lines that a source repeats on many pages.

    Every document stays, also one that has no text or loses all of it.
    """
    cleaned = line_dedup.drop_boilerplate_lines(docs)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and all that have no words."""
    return ngram_join.keep_one_per_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, edited or not; those without text stay."""
    return decontamination.drop_benchmark_copies(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn each text into piece ids, none for a missing or empty one.

    The model lies in the folder that TOKENIZER_DIR names.
    """
    vocabulary = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_texts(docs, vocabulary)


STAGES = [
    ("identify_languages", identify_languages),
    ("drop_boilerplate", drop_boilerplate),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_copies", drop_benchmark_copies),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
