"""Structured Streaming jobs over landing folders of line files.

Files of landed lines (Parquet, landed-line schema) appear in a landing
folder; the file source picks them up oldest first, ``max_files`` per
micro-batch. Each micro-batch is handled by ``foreachBatch``:

1. its counts (or cogroup lists) are computed from the batch alone,
2. they and the batch's malformed lines are written as the batch's own Parquet
   folders, see :mod:`lexiframe.sources.batches`; readers add them up by key.

Exactly once: Spark's checkpoint replays an unfinished batch with the same
number and the same files after a restart, and the replay replaces the batch's
folders, so no row is lost or counted twice.

:func:`start_drop_repeated_lines` keeps what it has seen in Spark's state store instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lexiframe.functions import text as tx
from lexiframe.operators import cogroup as cg
from lexiframe.operators import counting, tokenize
from lexiframe.sources import documents, redeliveries, stopwords, tsv
from lexiframe.sources.batches import read_batches, write_batch
from lexiframe.sources.lines import LINES_SCHEMA, read_lines


def landed_stream(spark: SparkSession, landing_dir: str, max_files: int | None = 1) -> DataFrame:
    """Stream of landed lines from ``landing_dir``, oldest file first, ``max_files`` at a time."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(landing_dir)


def _merger(
    table_root: str, counts: Callable[[DataFrame], DataFrame], quarantine: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(counts(batch), table_root, "data", batch_id)
            write_batch(quarantine(batch), table_root, "quarantine", batch_id)
        finally:
            batch.unpersist()

    return handle


def _run(writer: DataStreamWriter, checkpoint_dir: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _start(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    available_now: bool,
    processing_time: str | None,
) -> StreamingQuery:
    return _run(stream.writeStream.foreachBatch(handler), checkpoint_dir, available_now, processing_time)


def _normalized_tokens(batch: DataFrame) -> DataFrame:
    return tokenize.tokenize_normalized(documents.read_documents(batch, tx.NORMALIZED, "drop", blank_text=False))


def _normalized_quarantine(batch: DataFrame) -> DataFrame:
    return documents.malformed_document_lines(batch, (tx.NORMALIZED,))


def start_word_frequency(
    spark: SparkSession,
    landing_dir: str,
    table_root: str,
    checkpoint_dir: str,
    stop_list: str | None = None,
    max_files: int | None = 1,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep ``(word, n)`` current; with ``stop_list`` its entries are left out."""
    stop = None
    if stop_list:
        stop = stopwords.read_stopwords(read_lines(spark, stop_list))

    def counts(batch: DataFrame) -> DataFrame:
        tokens = _normalized_tokens(batch)
        if stop is not None:
            tokens = tokenize.remove_stopwords(tokens, stop)
        return counting.count_by_word(tokens)

    handler = _merger(table_root, counts, _normalized_quarantine)
    return _start(landed_stream(spark, landing_dir, max_files), handler, checkpoint_dir, available_now, processing_time)


def start_term_frequency(
    spark: SparkSession,
    landing_dir: str,
    table_root: str,
    checkpoint_dir: str,
    max_files: int | None = 1,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep ``(word, doc_id, tf)`` current; lines of one id in any batch are one document."""

    def counts(batch: DataFrame) -> DataFrame:
        return counting.term_frequency(_normalized_tokens(batch)).select("word", "doc_id", "tf")

    handler = _merger(table_root, counts, _normalized_quarantine)
    return _start(landed_stream(spark, landing_dir, max_files), handler, checkpoint_dir, available_now, processing_time)


def start_total_word_count(
    spark: SparkSession,
    landing_dir: str,
    table_root: str,
    checkpoint_dir: str,
    max_files: int | None = 1,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the raw token total current as a one-row ``(n_words)`` table."""

    def counts(batch: DataFrame) -> DataFrame:
        return counting.total_word_count(documents.read_documents(batch, tx.RAW, "drop"))

    def quarantine(batch: DataFrame) -> DataFrame:
        return documents.malformed_document_lines(batch, (tx.RAW,))

    handler = _merger(table_root, counts, quarantine)
    return _start(landed_stream(spark, landing_dir, max_files), handler, checkpoint_dir, available_now, processing_time)


def start_cogroup_join(
    spark: SparkSession,
    movie_landing: str,
    character_landing: str,
    table_root: str,
    checkpoint_dir: str,
    max_files: int | None = 1,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep ``(key, left, right)`` title and actor lists current from two landings."""
    movies = landed_stream(spark, movie_landing, max_files).withColumn("source", F.lit("movie"))
    characters = landed_stream(spark, character_landing, max_files).withColumn("source", F.lit("character"))
    both = movies.unionByName(characters)

    def counts(batch: DataFrame) -> DataFrame:
        titles = tsv.read_movie_titles(batch.where(F.col("source") == "movie"), "drop")
        actors = tsv.read_character_actors(batch.where(F.col("source") == "character"), "drop")
        return cg.cogroup(titles, actors)

    def quarantine(batch: DataFrame) -> DataFrame:
        movie_rows = batch.where(F.col("source") == "movie").drop("source")
        character_rows = batch.where(F.col("source") == "character").drop("source")
        return tsv.malformed_tsv_lines(movie_rows, character_rows)

    handler = _merger(table_root, counts, quarantine)
    return _start(both, handler, checkpoint_dir, available_now, processing_time)


def current_word_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """Stored ``(word, n)``; empty before the first batch."""
    return counting.merge_counts(read_batches(spark, table_root, "data", "word string, n bigint"), keys=["word"], value="n")


def current_term_frequencies(spark: SparkSession, table_root: str) -> DataFrame:
    """Stored ``(word, doc_id, tf)``; empty before the first batch."""
    batches = read_batches(spark, table_root, "data", "word string, doc_id bigint, tf bigint")
    return counting.merge_counts(batches, keys=["word", "doc_id"], value="tf")


def current_total(spark: SparkSession, table_root: str) -> DataFrame:
    """One row ``n_words``: the stored total, or 0 while nothing has arrived."""
    return counting.merge_counts(read_batches(spark, table_root, "data", "n_words bigint"), keys=[], value="n_words")


def current_cogroups(spark: SparkSession, table_root: str) -> DataFrame:
    """Stored ``(key, left, right)`` lists of titles and actors, sorted; empty before the first batch."""
    batches = read_batches(spark, table_root, "data", "key string, left array<string>, right array<string>")
    merged = lambda side: F.sort_array(F.flatten(F.collect_list(side))).alias(side)
    return batches.groupBy("key").agg(merged("left"), merged("right"))


def current_cogroup_join(spark: SparkSession, table_root: str) -> DataFrame:
    """``(key, joined)`` from the stored lists, ordered by key."""
    lists = current_cogroups(spark, table_root)
    return lists.select("key", F.array_join(F.concat("left", "right"), ",").alias("joined")).orderBy("key")


def start_drop_repeated_lines(
    spark: SparkSession,
    landing_dir: str,
    output: str,
    checkpoint_dir: str,
    max_files: int | None = 1,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append every landed line to the Parquet folder ``output`` once: ``(original, byte_offset, line)``.

    ``original`` is the file's name without a redelivery's ending. A line repeats another if
    it stands at the same place of the same original with the same text, however much later
    it lands. So Spark's state store keeps a digest of every line for good; with much data,
    let the session use the RocksDB state store, which holds it on disk.
    """
    lines = landed_stream(spark, landing_dir, max_files)
    placed = lines.select(redeliveries.original_name("file_name").alias("original"), "byte_offset", "line", F.sha2("line", 256).alias("digest"))
    kept = placed.dropDuplicates(["original", "byte_offset", "digest"]).drop("digest")
    writer = kept.writeStream.format("parquet").option("path", output)
    return _run(writer, checkpoint_dir, available_now, processing_time)
