"""Incremental merges of newly landed plot summary files.

Each run is a stream that takes the files landed since the last run and ends. Spark
records in the table's own ``_progress`` folder which files a run takes, before it counts
them; a run that stops midway is repeated by the next one with the same files and
replaces what it left. So every file is merged once. A redelivered copy has another name
and is merged like any other file. A run costs as much as the new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiframe.sources.batches import read_batches
from lexiframe.streaming import jobs as streams


def merge_new_files(spark: SparkSession, landing: str, table_root: str, per_document: bool) -> None:
    """Add the counts of the files landed in ``landing`` since the last run to a stored table.

    ``per_document`` picks the table: ``(word, doc_id, tf)`` when true, ``(word, n)``
    otherwise. Without new files nothing changes.
    """
    start = streams.start_term_frequency if per_document else streams.start_word_frequency
    start(spark, landing, table_root, f"{table_root}/_progress", max_files=None).awaitTermination()


def stored_table(spark: SparkSession, table_root: str, per_document: bool) -> DataFrame:
    """The counts of all merged files; empty before the first merge."""
    return (streams.current_term_frequencies if per_document else streams.current_word_counts)(spark, table_root)


def quarantined_lines(spark: SparkSession, table_root: str) -> DataFrame:
    """Malformed lines that the merges set aside."""
    return read_batches(spark, table_root, "quarantine", "file_name string, byte_offset bigint, line string, mode string")
