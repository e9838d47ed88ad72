"""Counts over token streams and documents.

All of them are hash aggregations with a map-side partial step, so only
one row per (partition, key) crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiframe.functions import text as tx


def count_tokens(tokens: DataFrame) -> DataFrame:
    """Global number of token rows as ``n_words``; one row, 0 when empty."""
    return tokens.agg(F.count(F.lit(1)).alias("n_words"))


def total_word_count(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Number of raw tokens over all documents as ``n_words``.

    Tokens are counted in place per row rather than exploded, so the plan
    is a scan and a two-phase sum. One row, 0 when there are no tokens.
    """
    return docs.agg(
        F.coalesce(F.sum(tx.count_raw_tokens(text_col)), F.lit(0)).cast("long").alias("n_words")
    )


def count_by_word(tokens: DataFrame) -> DataFrame:
    """Occurrences of each word as ``(word, n)``."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def term_frequency(tokens: DataFrame) -> DataFrame:
    """Occurrences of each word in each document as ``(word, doc_id, tf)``.

    Rows sharing a ``doc_id`` are one document, so their counts add up.
    This long table is the scalable form of the inverted index.
    """
    return tokens.groupBy("word", "doc_id").agg(F.count(F.lit(1)).alias("tf"))


def document_frequency(tf: DataFrame) -> DataFrame:
    """Number of documents containing each word, from a term-frequency table."""
    return tf.groupBy("word").agg(F.count(F.lit(1)).alias("n_docs"))


def tokens_per_document(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Per ``doc_id``: its number of lines and of normalized tokens.

    Tokens are counted in place per line, never exploded.
    """
    return docs.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(tx.count_normalized_tokens(text_col)).cast("long").alias("n_tokens"),
    )


def merge_counts(*tables: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Add up the ``value`` column of several count tables by ``keys``."""
    if not tables:
        raise ValueError("no tables to merge")
    union = tables[0]
    for t in tables[1:]:
        union = union.unionByName(t)
    if not keys:
        return union.agg(F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(value))
    return union.groupBy(*keys).agg(F.sum(value).cast("long").alias(value))
