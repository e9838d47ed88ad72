"""Total orders and top-k.

Strings compare by their UTF-8 bytes, which is code-point order: ``10``
sorts before ``9`` and ``Z`` before ``a``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP_K = 100


def rank_order(count_col: str = "n", word_col: str = "word") -> list:
    """Sort keys of a ranking: count descending, then word ascending."""
    return [F.col(count_col).desc(), F.col(word_col).asc()]


def rank_by_count(counts: DataFrame, count_col: str = "n", word_col: str = "word") -> DataFrame:
    """Total sort by count descending; ties broken by word ascending.

    A parallel range-partitioned sort; no rank column is added.
    """
    return counts.orderBy(*rank_order(count_col, word_col))


def top_k(counts: DataFrame, k: int = TOP_K, count_col: str = "n", word_col: str = "word") -> DataFrame:
    """The first ``k`` rows of :func:`rank_by_count`.

    The word tie-break makes the row set exact at the cut. Spark plans this
    as a per-partition top-k followed by one small merge.
    """
    return counts.orderBy(*rank_order(count_col, word_col)).limit(k)


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Ascending total sort on ``keys``."""
    return df.orderBy(*[F.col(k).asc() for k in keys])


def top_per_group(df: DataFrame, group: str, order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each group in the given order, with their ``rank`` from 1."""
    ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.where(F.col("rank") <= k)
