"""Data-quality reports on the corpus and the stop list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiframe.functions import text as tx


def repeated_document_ids(docs: DataFrame) -> DataFrame:
    """Ids on two or more rows: ``(doc_id, n_lines, n_files)``.

    ``docs`` must carry ``doc_id`` and ``file_name``. The distinct file
    count is exact: rows are first reduced per ``(doc_id, file_name)``.
    """
    per_file = docs.groupBy("doc_id", "file_name").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy("doc_id")
        .agg(F.sum("n").cast("long").alias("n_lines"), F.count(F.lit(1)).alias("n_files"))
        .where(F.col("n_lines") >= 2)
    )


def stopword_hits(tokens: DataFrame, stopwords: DataFrame) -> DataFrame:
    """For each stop entry, the token occurrences equal to it: ``(word, n_removed)``.

    Tokens are counted per word first (map-side combined), then the small
    stop list is joined to the counts, so entries that match nothing give 0.
    """
    stop = stopwords.select(F.col(stopwords.columns[0]).alias("word")).distinct()
    hits = tokens.join(stop, "word", "left_semi").groupBy("word").agg(
        F.count(F.lit(1)).alias("hits")
    )
    return stop.join(hits, "word", "left").select(
        "word", F.coalesce(F.col("hits"), F.lit(0)).cast("long").alias("n_removed")
    )


def ineffective_stopwords(stopwords: DataFrame) -> DataFrame:
    """Stop entries that can never equal a normalized token: ``(word, reason)``.

    A normalized token is never empty, holds none of space, tab, LF, CR,
    form feed, ``,`` ``.`` ``-``, and is its own lower-case mapping. The
    reason is the first rule an entry breaks: ``empty``, ``delimiter`` or
    ``not_lower_case``.
    """
    w = F.col("word")
    breaks = tx.TOKEN_DELIMITERS + tx.NORMALIZED_BREAKS
    has_delimiter = F.length(F.translate(w, breaks, "")) < F.length(w)
    reason = (
        F.when(w == "", F.lit("empty"))
        .when(has_delimiter, F.lit("delimiter"))
        .when(tx.lower_token(w) != w, F.lit("not_lower_case"))
    )
    entries = stopwords.select(F.col(stopwords.columns[0]).alias("word")).distinct()
    return entries.select("word", reason.alias("reason")).where(F.col("reason").isNotNull())
