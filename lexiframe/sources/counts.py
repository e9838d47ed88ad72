"""Saved counts: the text lines a first stage writes so a later stage can resume.

* word counts: ``word TAB n``
* term frequencies: ``word TAB doc_id TAB tf``

Lines are read back with an explicit schema and split at their last tabs,
so every part file of the folder is read and nothing is inferred. Text readers take a
byte-order mark at a file's start for a sign of its encoding, so a word that begins
with one is saved with a tab before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiframe.sources.sinks import as_lines, check_output_location

_TEXT = T.StructType([T.StructField("value", T.StringType())])
_MARK = "\ufeff"
_WORD_COUNT = "(?s)^\\t?(.*)\\t([^\\t]*)$"
_TERM_FREQUENCY = "(?s)^\\t?(.*)\\t([^\\t]*)\\t([^\\t]*)$"


def save_counts(df: DataFrame, path: str) -> None:
    """Save ``(word, n)`` or ``(word, doc_id, tf)`` rows as tab-separated lines.

    Refuses a folder that equals or contains an input of ``df``.
    """
    check_output_location(df, path)
    line = F.col("line")
    as_lines(df).select(F.when(line.startswith(_MARK), F.concat(F.lit("\t"), line)).otherwise(line).alias("line")).write.mode("overwrite").text(path)


def _number(text, what: str):
    """``text`` as a long; a missing or unparsable number fails the read."""
    return F.coalesce(
        F.regexp_extract(text, "^[+-]?[0-9]+$", 0).try_cast("long"),
        F.raise_error(F.concat(F.lit(f"saved {what} is not a number: "), F.col("value"))),
    )


def read_counts(spark: SparkSession, path: str, per_document: bool = False) -> DataFrame:
    """Read saved counts as ``(word, n)`` or, per document, ``(word, doc_id, tf)``."""
    return parse_counts(spark.read.schema(_TEXT).text(path), per_document)


def parse_counts(lines: DataFrame, per_document: bool = False) -> DataFrame:
    """Counts from lines in a column ``value``.

    A line that does not split into the expected fields, or whose numbers do
    not parse, fails the read whatever the session's ANSI setting.
    """
    v = F.col("value")
    if per_document:
        return lines.select(
            F.regexp_extract(v, _TERM_FREQUENCY, 1).alias("word"),
            _number(F.regexp_extract(v, _TERM_FREQUENCY, 2), "doc_id").alias("doc_id"),
            _number(F.regexp_extract(v, _TERM_FREQUENCY, 3), "tf").alias("tf"),
        )
    return lines.select(
        F.regexp_extract(v, _WORD_COUNT, 1).alias("word"),
        _number(F.regexp_extract(v, _WORD_COUNT, 2), "count").alias("n"),
    )
