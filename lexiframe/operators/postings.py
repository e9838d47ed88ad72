"""Posting lists: each word's documents with their term frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiframe.functions import text as tx


def build_postings(tf: DataFrame) -> DataFrame:
    """``(word, postings)`` with ``postings`` an ``array<struct<doc_id, tf>>``.

    Elements are ascending by numeric ``doc_id``; each document appears
    once because ``tf`` has one row per (word, doc_id). A word's list is
    built in one task, so the typed list of a very common word is as long
    as the number of documents holding it; the long ``tf`` table stays the
    scalable form and this is its output view.
    """
    return tf.groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct(F.col("doc_id"), F.col("tf")))).alias("postings")
    )


def render_postings(postings: DataFrame) -> DataFrame:
    """``(word, postings)`` with the list rendered as ``id,tf id,tf ...``."""
    return postings.select("word", tx.postings_text("postings").alias("postings"))


def inverted_index(tf: DataFrame, ordered: bool = False) -> DataFrame:
    """Rendered inverted index ``(word, postings)`` from a term-frequency table.

    Each ``id,tf`` pair is rendered on its own row before the gathering, so
    the list is joined straight from a struct field without a per-element
    function. With ``ordered`` the rows come out in word order: the pairs
    are range-partitioned by word before they are gathered, so one exchange
    serves both the grouping and the total order, and each partition is
    sorted locally; partitions in order give sorted output.
    """
    pairs = tf.select(
        "word", "doc_id", F.concat_ws(",", F.col("doc_id").cast("string"), F.col("tf").cast("string")).alias("pair")
    )
    if ordered:
        pairs = pairs.repartitionByRange(F.col("word"))
    lists = pairs.groupBy("word").agg(F.sort_array(F.collect_list(F.struct("doc_id", "pair"))).alias("items"))
    out = lists.select("word", F.array_join(F.col("items.pair"), " ").alias("postings"))
    return out.sortWithinPartitions("word") if ordered else out


def explode_postings(postings: DataFrame) -> DataFrame:
    """Back to one row per element: ``(word, pos, doc_id, tf)``, ``pos`` from 0."""
    return postings.select(
        "word", F.posexplode("postings").alias("pos", "p")
    ).select("word", F.col("pos").cast("long").alias("pos"), "p.doc_id", "p.tf")
