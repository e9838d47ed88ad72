"""The corpus queries over a folder of landed line tables.

Each function takes a ``SparkSession`` and the folder holding the tables
``plot_lines``, ``movie_lines``, ``character_lines`` and ``stop_list`` (one
Parquet dataset each, with the landed-line schema) and returns a lazy
DataFrame. Malformed lines are left out here; the jobs in
:mod:`lexiframe.plans.jobs` also write them to a quarantine location.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiframe.functions import text as tx
from lexiframe.operators import cogroup as cg
from lexiframe.operators import counting, postings, quality, ranking, sketches, tokenize, weights
from lexiframe.sources import counts as saved
from lexiframe.sources import documents, fs, redeliveries, sinks, stopwords, tsv
from lexiframe.sources.lines import read_lines, read_text_lines

PLOT_LINES = "plot_lines"
MOVIE_LINES = "movie_lines"
CHARACTER_LINES = "character_lines"
STOP_LIST = "stop_list"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def plot_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_lines(spark, table_path(base, PLOT_LINES))


def movie_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_lines(spark, table_path(base, MOVIE_LINES))


def character_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_lines(spark, table_path(base, CHARACTER_LINES))


def stop_entries(spark: SparkSession, base: str) -> DataFrame:
    return stopwords.read_stopwords(read_lines(spark, table_path(base, STOP_LIST)))


def _docs(spark: SparkSession, base: str, mode: str, blank_text: bool = True) -> DataFrame:
    return documents.read_documents(plot_lines(spark, base), mode, on_malformed="drop", blank_text=blank_text)


def _norm_tokens(spark: SparkSession, base: str) -> DataFrame:
    return tokenize.tokenize_normalized(_docs(spark, base, tx.NORMALIZED, blank_text=False))


def _titles(spark: SparkSession, base: str) -> DataFrame:
    return tsv.read_movie_titles(movie_lines(spark, base), on_malformed="drop")


def _actors(spark: SparkSession, base: str) -> DataFrame:
    return tsv.read_character_actors(character_lines(spark, base), on_malformed="drop")


# Readers -------------------------------------------------------------------


def read_documents(spark: SparkSession, base: str) -> DataFrame:
    """Well-formed plot lines parsed in raw mode: ``(doc_id, text)``."""
    return _docs(spark, base, tx.RAW)


def read_documents_normalized(spark: SparkSession, base: str) -> DataFrame:
    """Well-formed plot lines parsed in normalized mode: ``(doc_id, text)``."""
    return _docs(spark, base, tx.NORMALIZED)


def malformed_document_lines(spark: SparkSession, base: str) -> DataFrame:
    """Plot lines whose id is unreadable, once per failing mode."""
    return documents.malformed_document_lines(plot_lines(spark, base))


def read_movie_titles(spark: SparkSession, base: str) -> DataFrame:
    """Movie id and title of every movie line with at least 3 fields."""
    return _titles(spark, base)


def read_character_actors(spark: SparkSession, base: str) -> DataFrame:
    """Movie id and actor name of every character line with at least 9 fields."""
    return _actors(spark, base)


def malformed_tsv_lines(spark: SparkSession, base: str) -> DataFrame:
    """Movie and character lines too short for the join."""
    return tsv.malformed_tsv_lines(movie_lines(spark, base), character_lines(spark, base))


def read_stopwords(spark: SparkSession, base: str) -> DataFrame:
    """Distinct stop entries, verbatim."""
    return stop_entries(spark, base)


# Tokens and counts ---------------------------------------------------------


def tokenize_raw(spark: SparkSession, base: str) -> DataFrame:
    """One row per raw token occurrence: ``(doc_id, word)``."""
    return tokenize.tokenize_raw(_docs(spark, base, tx.RAW))


def tokenize_normalized(spark: SparkSession, base: str) -> DataFrame:
    """One row per normalized token occurrence: ``(doc_id, word)``."""
    return _norm_tokens(spark, base)


def remove_stopwords(spark: SparkSession, base: str) -> DataFrame:
    """Normalized tokens without those equal to a stop entry."""
    return tokenize.remove_stopwords(_norm_tokens(spark, base), stop_entries(spark, base))


def total_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of raw tokens over all well-formed plot lines."""
    return counting.total_word_count(_docs(spark, base, tx.RAW))


def word_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Normalized word counts, most frequent first."""
    return ranking.rank_by_count(counting.count_by_word(_norm_tokens(spark, base)))


def word_frequency_no_stopwords(spark: SparkSession, base: str) -> DataFrame:
    """Normalized word counts without stop entries, most frequent first."""
    kept = tokenize.remove_stopwords(_norm_tokens(spark, base), stop_entries(spark, base))
    return ranking.rank_by_count(counting.count_by_word(kept))


def top_words(spark: SparkSession, base: str) -> DataFrame:
    """The hundred most frequent normalized words, in rank order."""
    return ranking.top_k(counting.count_by_word(_norm_tokens(spark, base)), ranking.TOP_K)


def term_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences per (word, doc_id); lines sharing an id are one document."""
    return counting.term_frequency(_norm_tokens(spark, base))


def document_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Number of documents containing each normalized word."""
    words = tokenize.distinct_words(_docs(spark, base, tx.NORMALIZED, blank_text=False))
    return counting.document_frequency(words.distinct())


def tokens_per_document(spark: SparkSession, base: str) -> DataFrame:
    """Lines and normalized tokens per document id."""
    return counting.tokens_per_document(_docs(spark, base, tx.NORMALIZED, blank_text=False))


def build_postings(spark: SparkSession, base: str) -> DataFrame:
    """Typed posting list per word, ascending by doc_id."""
    return postings.build_postings(counting.term_frequency(_norm_tokens(spark, base)))


def inverted_index(spark: SparkSession, base: str) -> DataFrame:
    """Rendered inverted index, ordered by word."""
    tf = counting.term_frequency(_norm_tokens(spark, base))
    return postings.inverted_index(tf, ordered=True)


def inverted_index_no_stopwords(spark: SparkSession, base: str) -> DataFrame:
    """Rendered inverted index without stop entries, ordered by word."""
    kept = tokenize.remove_stopwords(_norm_tokens(spark, base), stop_entries(spark, base))
    return postings.inverted_index(counting.term_frequency(kept), ordered=True)


def title_word_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Normalized word counts over all movie titles, most frequent first."""
    titles = _titles(spark, base).select(F.lit(None).cast("long").alias("doc_id"), F.col("value").alias("text"))
    return ranking.rank_by_count(counting.count_by_word(tokenize.tokenize_normalized(titles)))


def character_name_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Normalized word counts over all character names, most frequent first."""
    names = tsv.read_tsv_fields(character_lines(spark, base), 0, 3, on_malformed="drop")
    words = tokenize.tokenize_normalized(names, text_col="value", id_col="key")
    return ranking.rank_by_count(counting.count_by_word(words))


def actor_movie_counts(spark: SparkSession, base: str) -> DataFrame:
    """Number of distinct movies of each actor name, most first."""
    movies = _actors(spark, base).distinct().groupBy(F.col("value").alias("actor")).agg(F.count("*").alias("n_movies"))
    return ranking.rank_by_count(movies, "n_movies", "actor")


def tf_idf(spark: SparkSession, base: str) -> DataFrame:
    """Weight of every word in every document: frequent there, rare elsewhere."""
    docs = _docs(spark, base, tx.NORMALIZED, blank_text=False)
    return weights.tf_idf(counting.term_frequency(tokenize.tokenize_normalized(docs)), docs)


def document_keywords(spark: SparkSession, base: str) -> DataFrame:
    """The ten most telling words of every document, without stop entries."""
    docs = _docs(spark, base, tx.NORMALIZED, blank_text=False)
    kept = tokenize.remove_stopwords(tokenize.tokenize_normalized(docs), stop_entries(spark, base))
    return weights.keywords(weights.tf_idf(counting.term_frequency(kept), docs))


# Quality reports -----------------------------------------------------------


def repeated_document_ids(spark: SparkSession, base: str) -> DataFrame:
    """Document ids on more than one well-formed line (normalized mode)."""
    parsed = documents.parse_documents(plot_lines(spark, base), tx.NORMALIZED)
    return quality.repeated_document_ids(parsed.where(F.col("doc_id").isNotNull()))


def _by_source(spark: SparkSession, base: str, report) -> DataFrame:
    """``report`` of each line table, with the table's kind in ``source``."""
    tables = {"plot": plot_lines, "movie": movie_lines, "character": character_lines}
    return reduce(DataFrame.unionByName, [report(read(spark, base)).select(F.lit(k).alias("source"), "*") for k, read in tables.items()])


def redelivered_files(spark: SparkSession, base: str) -> DataFrame:
    """Landed files that only repeat the beginning of another file."""
    return _by_source(spark, base, redeliveries.redelivered_files)


def drop_redelivered_lines(spark: SparkSession, base: str) -> DataFrame:
    """All landed lines once, without redelivered copies of files."""
    return _by_source(spark, base, redeliveries.drop_redelivered_lines)


def stopword_hits(spark: SparkSession, base: str) -> DataFrame:
    """Token occurrences each stop entry removes."""
    return quality.stopword_hits(_norm_tokens(spark, base), stop_entries(spark, base))


def ineffective_stopwords(spark: SparkSession, base: str) -> DataFrame:
    """Stop entries that can never match a normalized token."""
    return quality.ineffective_stopwords(stop_entries(spark, base))


# Approximate statistics ----------------------------------------------------


def approx_vocabulary_size(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct normalized words."""
    return sketches.vocabulary_size(_norm_tokens(spark, base))


def approx_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Every normalized word's occurrences as an estimate without error.

    Each word is returned, so counting them exactly shuffles no more than an estimate would.
    """
    return counting.count_by_word(_norm_tokens(spark, base)).select("word", F.col("n").alias("n_estimate"))


def approx_frequent_words(spark: SparkSession, base: str) -> DataFrame:
    """Words that make up at least one percent of all normalized tokens."""
    return sketches.frequent_words(_norm_tokens(spark, base), share=0.01)


# Cogroup -------------------------------------------------------------------


def cogroup(spark: SparkSession, base: str) -> DataFrame:
    """Titles and actor names per movie id, as two sorted arrays."""
    return cg.cogroup(_titles(spark, base), _actors(spark, base))


def cogroup_join(spark: SparkSession, base: str) -> DataFrame:
    """Titles then actor names per movie id on one comma-joined line, by key."""
    return cg.cogroup_join(_titles(spark, base), _actors(spark, base), ordered=True)


def orphan_join_keys(spark: SparkSession, base: str) -> DataFrame:
    """Movie ids found only among titles or only among actors."""
    return cg.orphan_join_keys(_titles(spark, base), _actors(spark, base))


# Written results -----------------------------------------------------------


def write_results(spark: SparkSession, base: str) -> DataFrame:
    """The word ranking written as ``word TAB n`` lines, read back as ``line``."""
    out = fs.fresh_dir(spark, "word-frequency-lines")
    counts = counting.count_by_word(_norm_tokens(spark, base))
    sinks.write_results(counts, out, order_by=ranking.rank_order(), inputs=[base])
    lines = read_text_lines(spark, out).select("line")
    parts = F.split("line", "\t")
    return lines.orderBy(F.element_at(parts, -1).cast("long").desc(), F.element_at(parts, 1))


def word_frequency_resume(spark: SparkSession, base: str) -> DataFrame:
    """Word ranking rebuilt from saved ``word TAB n`` counts, most frequent first."""
    from lexiframe.plans import jobs

    out = fs.fresh_dir(spark, "word-frequency")
    saved_dir = jobs.save_word_counts(spark, table_path(base, PLOT_LINES))
    jobs.resume_word_frequency(spark, saved_dir, out, remove_saved=True)
    return ranking.rank_by_count(saved.parse_counts(read_text_lines(spark, out).select(F.col("line").alias("value"))))


def inverted_index_resume(spark: SparkSession, base: str) -> DataFrame:
    """Inverted index rebuilt from saved ``word TAB id TAB tf`` lines, by word."""
    from lexiframe.plans import jobs

    out = fs.fresh_dir(spark, "inverted-index")
    saved_dir = jobs.save_term_frequencies(spark, table_path(base, PLOT_LINES))
    jobs.resume_inverted_index(spark, saved_dir, out, remove_saved=True)
    lines = read_text_lines(spark, out)
    parts = F.split("line", "\t", 2)
    return ranking.sort_by_key(
        lines.select(F.get(parts, 0).alias("word"), F.get(parts, 1).alias("postings")), "word"
    )


# Building blocks on the corpus ---------------------------------------------


def count_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Raw token rows counted one by one: ``n_words`` through the token stream."""
    return counting.count_tokens(tokenize.tokenize_raw(_docs(spark, base, tx.RAW)))


def count_by_word(spark: SparkSession, base: str) -> DataFrame:
    """Normalized word counts, unordered."""
    return counting.count_by_word(_norm_tokens(spark, base))


def sort_by_key(spark: SparkSession, base: str) -> DataFrame:
    """The term-frequency table in total order by word, then numeric doc_id."""
    return ranking.sort_by_key(counting.term_frequency(_norm_tokens(spark, base)), "word", "doc_id")


def read_counts(spark: SparkSession, base: str) -> DataFrame:
    """Term frequencies saved as ``word TAB id TAB tf`` lines and read back typed."""
    from lexiframe.plans import jobs

    saved_dir = jobs.save_term_frequencies(spark, table_path(base, PLOT_LINES))
    return saved.read_counts(spark, saved_dir, per_document=True)


def tagged_union(spark: SparkSession, base: str) -> DataFrame:
    """Titles (src 1) and actor names (src 2) as one bag of ``(key, value, src)``."""
    return cg.tagged_union(_titles(spark, base), _actors(spark, base))


def order_within_group(spark: SparkSession, base: str) -> DataFrame:
    """Each key's values in join order, one row per value: ``(key, pos, src, value)``."""
    return cg.order_within_group(cg.tagged_union(_titles(spark, base), _actors(spark, base)))


def concat_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Each key's titles then actor names joined by commas, unordered."""
    return cg.concat_by_key(cg.tagged_union(_titles(spark, base), _actors(spark, base)))


def read_tsv_fields(spark: SparkSession, base: str) -> DataFrame:
    """The generic field reader on character lines: movie id (field 0) and character name (field 3)."""
    return tsv.read_tsv_fields(character_lines(spark, base), 0, 3, on_malformed="drop")


def rank_by_count(spark: SparkSession, base: str) -> DataFrame:
    """The ranking operator over normalized word counts: count descending, then word."""
    return ranking.rank_by_count(counting.count_by_word(_norm_tokens(spark, base)))
