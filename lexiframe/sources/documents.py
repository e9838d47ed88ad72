"""Plot summary lines read as ``(doc_id, text)`` documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiframe.functions import text as tx

ON_MALFORMED = ("fail", "drop")


def _where(df: DataFrame) -> Column:
    """A readable location for error messages: file and offset when known."""
    if "file_name" in df.columns and "byte_offset" in df.columns:
        return F.concat_ws(":", F.col("file_name"), F.col("byte_offset").cast("string"))
    return F.lit("<unknown>")


def parse_documents(
    lines: DataFrame, mode: str = tx.RAW, line_col: str = "line", blank_text: bool = True
) -> DataFrame:
    """Every input row with ``doc_id`` (null when malformed) and ``text``.

    The input columns are kept, so callers can route bad rows by their
    ``file_name`` and ``byte_offset``. The id is read with an anchored
    match on the head of the line, so testing it costs little even when a
    filter on it is evaluated apart from the text.
    """
    line = F.col(line_col)
    return lines.withColumn("doc_id", tx.parse_id(tx.id_head(line, mode))).withColumn(
        "text", tx.text_after_head(line, mode, blank_text)
    )


def read_documents(
    lines: DataFrame,
    mode: str = tx.RAW,
    on_malformed: str = "fail",
    line_col: str = "line",
    blank_text: bool = True,
) -> DataFrame:
    """Parse plot summary lines into ``doc_id bigint, text string``.

    The first run of non-delimiter characters (after ``,.-`` are blanked in
    normalized mode) must be an optional sign and ASCII digits that fit in
    64 bits. ``text`` is what follows that run minus the one delimiter right
    after it. Text is never lower-cased here.

    ``on_malformed='fail'`` raises on the first bad line, naming its file
    and offset; ``'drop'`` leaves bad lines out (see
    :func:`malformed_document_lines` for the quarantine report).
    """
    if on_malformed not in ON_MALFORMED:
        raise ValueError(f"on_malformed must be one of {ON_MALFORMED}")
    parsed = parse_documents(lines, mode, line_col, blank_text)
    if on_malformed == "drop":
        return parsed.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    error = F.raise_error(F.concat(F.lit(f"malformed document line ({mode} mode) at "), _where(lines)))
    return parsed.where(F.when(F.col("doc_id").isNotNull(), True).otherwise(error.cast("boolean"))).select("doc_id", "text")


def malformed_document_lines(lines: DataFrame, modes: tuple[str, ...] = tx.MODES) -> DataFrame:
    """Quarantine report: one row per (line, mode) whose leading id is unreadable.

    Columns ``file_name, byte_offset, line, mode``; a row stored twice is
    reported twice. Both modes are tested in one pass over the lines.
    """
    checks = [F.when(tx.parse_id(tx.id_head("line", mode)).isNull(), F.lit(mode)) for mode in modes]
    failed = F.filter(F.array(*checks), lambda m: m.isNotNull())
    return (
        lines.select("file_name", "byte_offset", "line", F.explode(failed).alias("mode"))
    )
