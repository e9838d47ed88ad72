"""Tab-separated metadata lines projected to ``(key, value)``.

Fields are split at every tab and kept verbatim: no header, quoting,
unescaping or trimming, and a present but empty field is ``''``. Only a
field that is missing makes a line malformed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiframe.functions import text as tx
from lexiframe.sources.documents import ON_MALFORMED, _where

# Field positions the joins use: movie id and title, movie id and actor name.
MOVIE_FIELDS = (0, 2)
CHARACTER_FIELDS = (0, 8)


def read_tsv_fields(
    lines: DataFrame,
    key_index: int,
    value_index: int,
    on_malformed: str = "fail",
    line_col: str = "line",
) -> DataFrame:
    """Project fields ``key_index`` and ``value_index`` of each line as text.

    A line needs ``max(key_index, value_index) + 1`` fields; extra fields are
    ignored. ``on_malformed='fail'`` raises on a short line, ``'drop'``
    leaves it out.
    """
    if on_malformed not in ON_MALFORMED:
        raise ValueError(f"on_malformed must be one of {ON_MALFORMED}")
    need = max(key_index, value_index) + 1
    fields = tx.tsv_fields(F.col(line_col))
    projected = lines.select(
        F.get(fields, key_index).alias("key"),
        F.get(fields, value_index).alias("value"),
        tx.field_count(F.col(line_col)).alias("_n"),
        *[c for c in ("file_name", "byte_offset") if c in lines.columns],
    )
    if on_malformed == "drop":
        return projected.where(F.col("_n") >= need).select("key", "value")
    error = F.raise_error(F.concat(F.lit(f"line with fewer than {need} fields at "), _where(projected)))
    return projected.where(F.when(F.col("_n") >= need, True).otherwise(error.cast("boolean"))).select("key", "value")


def read_movie_titles(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Movie id (field 0) and title (field 2) of movie metadata lines."""
    return read_tsv_fields(lines, *MOVIE_FIELDS, on_malformed=on_malformed)


def read_character_actors(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Movie id (field 0) and actor name (field 8) of character metadata lines."""
    return read_tsv_fields(lines, *CHARACTER_FIELDS, on_malformed=on_malformed)


def short_tsv_lines(lines: DataFrame, min_fields: int, source: str) -> DataFrame:
    """Lines with fewer than ``min_fields`` tab-separated fields.

    Columns ``source, file_name, byte_offset, line, n_fields``.
    """
    n = tx.field_count(F.col("line"))
    return lines.select(
        F.lit(source).alias("source"), "file_name", "byte_offset", "line", n.alias("n_fields")
    ).where(F.col("n_fields") < min_fields)


def malformed_tsv_lines(movie_lines: DataFrame, character_lines: DataFrame) -> DataFrame:
    """Quarantine report of metadata lines too short for the cogroup join."""
    return short_tsv_lines(movie_lines, max(MOVIE_FIELDS) + 1, "movie").unionByName(
        short_tsv_lines(character_lines, max(CHARACTER_FIELDS) + 1, "character")
    )
