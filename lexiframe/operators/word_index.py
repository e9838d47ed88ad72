"""A saved word index with positions, and searches that read only the words they need.

The index is a folder of two Parquet tables. ``words`` has a row per word and text row
that holds it, ``(shard, word, doc_id, row, tf, positions)``, in a folder for each shard
and sorted by word in each file, so a search opens the shards of its own words and skips
the row groups of all others. ``documents`` holds the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiframe.functions import text as tx
from lexiframe.sources.sinks import check_output_location

SHARDS = 64


def _shard(word, shards: int):
    return F.pmod(F.xxhash64(word), F.lit(shards)).cast("int")


def save_index(docs: DataFrame, path: str, shards: int = SHARDS, inputs: Iterable[str] = ()) -> None:
    """Index the normalized words of ``docs`` (``doc_id, text``), replacing the folder ``path``.

    Every row is indexed, rows that share an id as one document. One shuffle serves both
    the grouping and the layout. It is ranged by word and document, so the postings of a
    very common word are written by several tasks.
    """
    check_output_location(docs, path, inputs)
    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    rows = numbered.select("doc_id", "row", F.posexplode(tx.normalized_tokens("text")).alias("at", "word"))
    words = rows.withColumn("word", tx.lower_token("word")).withColumn("shard", _shard("word", shards))
    dealt = words.repartitionByRange("shard", "word", "doc_id", "row")
    postings = dealt.groupBy("shard", "word", "doc_id", "row").agg(F.count("*").alias("tf"), F.sort_array(F.collect_list("at")).alias("positions"))
    postings.sortWithinPartitions("shard", "word").write.mode("overwrite").partitionBy("shard").parquet(f"{path}/words")
    totals = docs.agg(F.count_distinct("doc_id").alias("n_documents"), F.lit(shards).alias("shards"))
    totals.coalesce(1).write.mode("overwrite").parquet(f"{path}/documents")


def phrase_words(spark: SparkSession, phrases: Sequence[str]) -> DataFrame:
    """``(phrase, at, word)``: the words of each phrase by the rules of normalized texts."""
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
    return asked.select("phrase", F.posexplode(tx.normalized_tokens("phrase")).alias("at", "word")).withColumn("word", tx.lower_token("word"))


def _postings(spark: SparkSession, path: str, words: Iterable[str], shards: int) -> DataFrame:
    """The index rows of the given words; other shards aren't opened."""
    asked = spark.createDataFrame([(w,) for w in sorted({*words})], "word string").select("word", _shard("word", shards).alias("shard")).collect()
    index = spark.read.schema("word string, doc_id bigint, row bigint, tf bigint, positions array<int>, shard int").parquet(f"{path}/words")
    return index.where(F.col("shard").isin([r.shard for r in asked]) & F.col("word").isin([r.word for r in asked]))


def search_index(spark: SparkSession, path: str, phrases: Sequence[str]) -> DataFrame:
    """``(query, doc_id, score)`` of every document with a word of a phrase, best first.

    A document scores ``tf * ln(N / n_docs)`` for each distinct word of the phrase that it
    holds, N being the number of documents and ``n_docs`` of those with the word. Rows are
    in order of phrase, falling score and id. The corpus isn't read.
    """
    totals = spark.read.parquet(f"{path}/documents").first()
    asked = phrase_words(spark, phrases).select("phrase", "word").distinct()
    tf = _postings(spark, path, (r.word for r in asked.collect()), totals["shards"]).groupBy("word", "doc_id").agg(F.sum("tf").alias("tf"))
    weights = tf.join(tf.groupBy("word").agg(F.log(totals["n_documents"] / F.count("*")).alias("idf")), "word")
    parts = weights.join(asked, "word").groupBy("phrase", "doc_id").agg(F.sort_array(F.collect_list(F.col("tf") * F.col("idf"))).alias("parts"))
    # Added up in one order, so that equal documents have equal scores.
    score = F.aggregate("parts", F.lit(0.0), lambda total, part: total + part)
    return parts.select(F.col("phrase").alias("query"), "doc_id", score.alias("score")).orderBy("query", F.desc("score"), "doc_id")


def find_phrases(spark: SparkSession, path: str, phrases: Sequence[str]) -> DataFrame:
    """``(phrase, doc_id, n_places)``: where a text row has all words of a phrase in a row.

    Each word's positions are moved back by its place in the phrase; the phrase begins
    where all of them agree. Overlapping places all count. A text row stored
    twice counts twice. The corpus isn't read.
    """
    asked = phrase_words(spark, phrases)
    asked = asked.join(asked.groupBy("phrase").agg(F.count("*").alias("n_words")), "phrase")
    found = _postings(spark, path, (r.word for r in asked.collect()), spark.read.parquet(f"{path}/documents").first()["shards"])
    begins = found.join(asked, "word").select("phrase", "n_words", "doc_id", "row", F.transform("positions", lambda p: p - F.col("at")).alias("begins"))
    rows = begins.groupBy("phrase", "n_words", "doc_id", "row").agg(F.collect_list("begins").alias("begins")).where(F.size("begins") == F.col("n_words"))
    places = F.size(F.aggregate(F.slice("begins", 2, F.size("begins")), F.col("begins")[0], lambda kept, more: F.array_intersect(kept, more)))
    return rows.groupBy("phrase", "doc_id").agg(F.sum(places).cast("long").alias("n_places")).where("n_places > 0")
