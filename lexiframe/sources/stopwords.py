"""The stop list: one entry per line, verbatim."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_stopwords(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct stop entries as ``word string``.

    Nothing is trimmed, case-folded or normalized, a byte-order mark stays
    part of its entry, and the empty line is an entry of its own.
    """
    return lines.select(F.col(line_col).alias("word")).where(F.col("word").isNotNull()).distinct()
