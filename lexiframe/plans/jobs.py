"""End-to-end batch jobs: input locations in, text results out.

Every job

* reads its line tables with the explicit landed-line schema, from Parquet
  line tables (``fmt='parquet'``) or raw text files (``fmt='text'``); the
  stop list may come in another format (``stop_fmt``),
* sets malformed lines aside, with file name and offset, in a quarantine
  location that must lie outside the inputs,
* refuses an output location that is empty or equals or contains an input,
* replaces the output folder; the classic results are ``key TAB value`` text lines,
  which with ``single_file`` are sorted into one file written by one task.

The two-stage jobs save their first stage as text lines in a fresh folder
under ``spark.checkpoint.dir``. The saved stage cuts the lineage, so a lost
executor during the final sort recomputes from it rather than from the
corpus; it is removed only after the final write succeeds, and a failed
final stage can be resumed from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiframe.functions import text as tx
from lexiframe.operators import cogroup as cg
from lexiframe.operators import counting, genres, postings, ranking, tokenize, weights, word_index
from lexiframe.sources import counts as saved
from lexiframe.sources import documents, fs, movies, redeliveries, sinks, stopwords, tsv
from lexiframe.sources.lines import open_lines


def _check_quarantine(spark: SparkSession, path: str | None, others: list[str]) -> None:
    """The quarantine must not be, contain, or sit inside an input or the output."""
    if path is None:
        return
    out = fs.qualify(spark, path)
    for item in others:
        src = fs.qualify(spark, item)
        if src == out or src.startswith(out + "/") or out.startswith(src + "/"):
            raise ValueError(f"quarantine location {path!r} overlaps {item!r}")


def write_quarantine(spark: SparkSession, bad: DataFrame, path: str | None, inputs: list[str]) -> None:
    """Write set-aside rows as Parquet to ``path``, replacing it; skip when None."""
    if path is None:
        return
    _check_quarantine(spark, path, inputs)
    bad.write.mode("overwrite").parquet(path)


def _tokens(
    spark: SparkSession, plot_lines: str, quarantine: str | None, stop_list: str | None, fmt: str, stop_fmt: str | None
) -> DataFrame:
    lines = open_lines(spark, plot_lines, fmt)
    inputs = [plot_lines] + ([stop_list] if stop_list else [])
    write_quarantine(spark, documents.malformed_document_lines(lines, (tx.NORMALIZED,)), quarantine, inputs)
    tokens = tokenize.tokenize_normalized(documents.read_documents(lines, tx.NORMALIZED, "drop", blank_text=False))
    if stop_list:
        stop = stopwords.read_stopwords(open_lines(spark, stop_list, stop_fmt or fmt))
        tokens = tokenize.remove_stopwords(tokens, stop)
    return tokens


def run_total_word_count(
    spark: SparkSession, plot_lines: str, output: str, quarantine: str | None = None, fmt: str = "parquet"
) -> None:
    """Write the corpus's raw token total as one text line."""
    lines = open_lines(spark, plot_lines, fmt)
    sinks.check_output_location(lines, output, [plot_lines])
    _check_quarantine(spark, quarantine, [output])
    write_quarantine(spark, documents.malformed_document_lines(lines, (tx.RAW,)), quarantine, [plot_lines])
    total = counting.total_word_count(documents.read_documents(lines, tx.RAW, "drop"))
    sinks.write_number(total, output, inputs=[plot_lines])


def save_word_counts(
    spark: SparkSession,
    plot_lines: str,
    stop_list: str | None = None,
    quarantine: str | None = None,
    saved_dir: str | None = None,
    fmt: str = "parquet",
    stop_fmt: str | None = None,
) -> str:
    """First stage of the ranking: save ``word TAB n`` lines; return their folder."""
    _check_quarantine(spark, quarantine, [saved_dir] if saved_dir else [])
    saved_dir = saved_dir or fs.fresh_dir(spark, "word-counts")
    saved.save_counts(counting.count_by_word(_tokens(spark, plot_lines, quarantine, stop_list, fmt, stop_fmt)), saved_dir)
    return saved_dir


def resume_word_frequency(
    spark: SparkSession,
    saved_dir: str,
    output: str,
    remove_saved: bool = False,
    inputs: list[str] = (),
    single_file: bool = False,
) -> None:
    """Second stage: rank saved counts without tokenizing again and write them."""
    counts = saved.read_counts(spark, saved_dir)
    sinks.write_results(
        counts, output, order_by=ranking.rank_order(), single_file=single_file, inputs=[saved_dir, *inputs]
    )
    if remove_saved:
        fs.delete(spark, saved_dir)


def run_word_frequency(
    spark: SparkSession,
    plot_lines: str,
    output: str,
    stop_list: str | None = None,
    quarantine: str | None = None,
    fmt: str = "parquet",
    single_file: bool = False,
    stop_fmt: str | None = None,
) -> None:
    """Write ``word TAB n`` lines in rank order, optionally without stop words."""
    inputs = [plot_lines] + ([stop_list] if stop_list else [])
    sinks.check_output_location(open_lines(spark, plot_lines, fmt), output, inputs)
    _check_quarantine(spark, quarantine, [output])
    saved_dir = save_word_counts(spark, plot_lines, stop_list, quarantine, fmt=fmt, stop_fmt=stop_fmt)
    resume_word_frequency(spark, saved_dir, output, remove_saved=True, inputs=inputs, single_file=single_file)


def save_term_frequencies(
    spark: SparkSession,
    plot_lines: str,
    stop_list: str | None = None,
    quarantine: str | None = None,
    saved_dir: str | None = None,
    fmt: str = "parquet",
    stop_fmt: str | None = None,
) -> str:
    """First stage of the index: save ``word TAB id TAB tf`` lines; return their folder."""
    _check_quarantine(spark, quarantine, [saved_dir] if saved_dir else [])
    saved_dir = saved_dir or fs.fresh_dir(spark, "term-frequencies")
    tf = counting.term_frequency(_tokens(spark, plot_lines, quarantine, stop_list, fmt, stop_fmt))
    saved.save_counts(tf.select("word", "doc_id", "tf"), saved_dir)
    return saved_dir


def resume_inverted_index(
    spark: SparkSession,
    saved_dir: str,
    output: str,
    remove_saved: bool = False,
    inputs: list[str] = (),
    single_file: bool = False,
) -> None:
    """Second stage: gather saved term frequencies into ``word TAB postings`` lines."""
    tf = saved.read_counts(spark, saved_dir, per_document=True)
    if single_file:
        index = postings.inverted_index(tf)
        sinks.write_results(index, output, order_by=["word"], single_file=True, inputs=[saved_dir, *inputs])
    else:
        sinks.write_results(postings.inverted_index(tf, ordered=True), output, inputs=[saved_dir, *inputs])
    if remove_saved:
        fs.delete(spark, saved_dir)


def run_inverted_index(
    spark: SparkSession,
    plot_lines: str,
    output: str,
    stop_list: str | None = None,
    quarantine: str | None = None,
    fmt: str = "parquet",
    single_file: bool = False,
    stop_fmt: str | None = None,
) -> None:
    """Write the inverted index as ``word TAB id,tf id,tf ...`` lines sorted by word."""
    inputs = [plot_lines] + ([stop_list] if stop_list else [])
    sinks.check_output_location(open_lines(spark, plot_lines, fmt), output, inputs)
    _check_quarantine(spark, quarantine, [output])
    saved_dir = save_term_frequencies(spark, plot_lines, stop_list, quarantine, fmt=fmt, stop_fmt=stop_fmt)
    resume_inverted_index(spark, saved_dir, output, remove_saved=True, inputs=inputs, single_file=single_file)


def run_cogroup_join(
    spark: SparkSession,
    movie_lines: str,
    character_lines: str,
    output: str,
    quarantine: str | None = None,
    fmt: str = "parquet",
    single_file: bool = False,
) -> None:
    """Write ``key TAB titles,actors`` lines sorted by key as text."""
    movies = open_lines(spark, movie_lines, fmt)
    characters = open_lines(spark, character_lines, fmt)
    inputs = [movie_lines, character_lines]
    sinks.check_output_location(movies.unionByName(characters), output, inputs)
    _check_quarantine(spark, quarantine, [output])
    write_quarantine(spark, tsv.malformed_tsv_lines(movies, characters), quarantine, inputs)
    titles, actors = tsv.read_movie_titles(movies, "drop"), tsv.read_character_actors(characters, "drop")
    if single_file:
        joined = cg.cogroup_join(titles, actors)
        sinks.write_results(joined, output, order_by=["key"], single_file=True, inputs=inputs)
    else:
        sinks.write_results(cg.cogroup_join(titles, actors, ordered=True), output, inputs=inputs)


def run_document_keywords(
    spark: SparkSession,
    plot_lines: str,
    stop_list: str,
    output: str,
    quarantine: str | None = None,
    fmt: str = "parquet",
    stop_fmt: str | None = None,
    k: int = 10,
) -> None:
    """Write each document's ``k`` most telling words as a Parquet table ``(doc_id, rank, word, weight)``."""
    lines, inputs = open_lines(spark, plot_lines, fmt), [plot_lines, stop_list]
    sinks.check_output_location(lines, output, inputs)
    _check_quarantine(spark, quarantine, [output])
    kept = _tokens(spark, plot_lines, quarantine, stop_list, fmt, stop_fmt)
    docs = documents.read_documents(lines, tx.NORMALIZED, "drop", blank_text=False)
    weighted = weights.tf_idf(counting.term_frequency(kept), docs)
    weights.keywords(weighted, k).write.mode("overwrite").parquet(output)


def run_clean_lines(spark: SparkSession, landed: str, output: str, fmt: str = "parquet") -> None:
    """Write a landed line table once more without redelivered files and rows stored twice.

    The result is a Parquet line table that all jobs and queries take in place of the landed one.
    """
    lines = open_lines(spark, landed, fmt)
    sinks.check_output_location(lines, output, [landed])
    redeliveries.drop_redelivered_lines(lines).write.mode("overwrite").parquet(output)


def run_movie_catalog(spark: SparkSession, movie_lines: str, output: str, quarantine: str | None = None, fmt: str = "parquet") -> None:
    """Write one typed record per movie as a Parquet table for other jobs."""
    lines = open_lines(spark, movie_lines, fmt)
    sinks.check_output_location(lines, output, [movie_lines])
    _check_quarantine(spark, quarantine, [output])
    write_quarantine(spark, movies.malformed_movie_lines(lines), quarantine, [movie_lines])
    movies.read_catalog(lines).write.mode("overwrite").parquet(output)


def run_word_index(spark: SparkSession, plot_lines: str, index: str, quarantine: str | None = None, fmt: str = "parquet") -> None:
    """Save the index that :mod:`lexiframe.operators.word_index` searches."""
    lines = open_lines(spark, plot_lines, fmt)
    sinks.check_output_location(lines, index, [plot_lines])
    _check_quarantine(spark, quarantine, [index])
    write_quarantine(spark, documents.malformed_document_lines(lines, (tx.NORMALIZED,)), quarantine, [plot_lines])
    word_index.save_index(documents.read_documents(lines, tx.NORMALIZED, "drop"), index, inputs=[plot_lines])


def run_genre_model(spark: SparkSession, plot_lines: str, movie_lines: str, model: str, fmt: str = "parquet", held_out_part: int = 5) -> float | None:
    """Save a genre model learned from plot summaries; return its log loss on those left out.

    Documents whose id is divisible by ``held_out_part`` are left out.
    """
    plots, metadata = open_lines(spark, plot_lines, fmt), open_lines(spark, movie_lines, fmt)
    labelled = movies.add_genres(documents.read_documents(plots, tx.RAW, "drop"), metadata)
    left_out = F.col("doc_id") % held_out_part == 0
    genres.save_genre_model(labelled.where(~left_out), model, inputs=[plot_lines, movie_lines])
    new = labelled.where(left_out)
    return genres.log_loss(genres.predict_genres(spark, model, new), new)
