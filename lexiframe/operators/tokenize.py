"""Token streams: one row per token occurrence, and the stop-word filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiframe.functions import text as tx


def tokenize_raw(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``(doc_id, word)`` per whitespace-delimited token, case and punctuation kept.

    Space, tab, LF, CR and form feed split; vertical tabs, no-break spaces,
    zero-width spaces and bare punctuation are token characters.
    """
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(tx.raw_tokens(text_col)).alias("word"))


def tokenize_normalized(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``(doc_id, word)`` per lower-cased token that also breaks at ``,`` ``.`` ``-``.

    All other punctuation stays inside tokens (``dog's``, ``fast!``); there
    is no stemming and no Unicode normalization. Each token is lower-cased
    alone, after it is cut out.
    """
    tokens = docs.select(F.col(id_col).alias("doc_id"), F.explode(tx.normalized_tokens(text_col)).alias("word"))
    return tokens.select("doc_id", tx.lower_token("word").alias("word"))


def distinct_words(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The rows of :func:`tokenize_normalized` without repeats inside one text."""
    words = F.array_distinct(F.transform(tx.normalized_tokens(text_col), tx.lower_token))
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(words).alias("word"))


def remove_stopwords(tokens: DataFrame, stopwords: DataFrame, word_col: str = "word") -> DataFrame:
    """Drop tokens exactly equal to a stop entry; the input columns are kept.

    Spark chooses between a broadcast and a shuffle join by the list's size.
    """
    stop = stopwords.select(F.col(stopwords.columns[0]).alias(word_col)).distinct()
    return tokens.join(stop, word_col, "left_anti").select(*tokens.columns)
