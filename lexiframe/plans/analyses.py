"""Search, similarity, casts, genres and topics over a folder of landed line tables.

Like the queries in :mod:`lexiframe.plans.catalog`, each function takes a
``SparkSession`` and the folder with the tables and returns a DataFrame.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiframe.operators import associations, casts, genres, profiles, similarity, topics, word_index
from lexiframe.plans import catalog
from lexiframe.sources import fs, movies, tsv

_log = logging.getLogger(__name__)

SEARCH_PHRASES = ("Secret army", "escape-plan, police", "ΑΣΤΕΡΑΣ")
EXACT_PHRASES = ("the the", "And, in the", "His father")


def _index(spark: SparkSession, base: str) -> str:
    path = fs.fresh_dir(spark, "word-index")
    word_index.save_index(catalog.read_documents_normalized(spark, base), path, inputs=[base])
    return path


def search_documents(spark: SparkSession, base: str, phrases: Sequence[str] = SEARCH_PHRASES) -> DataFrame:
    """The documents that hold a word of each phrase, best first, found in a saved index."""
    return word_index.search_index(spark, _index(spark, base), phrases)


def phrase_matches(spark: SparkSession, base: str, phrases: Sequence[str] = EXACT_PHRASES) -> DataFrame:
    """The documents that hold each phrase word for word, found in a saved index."""
    return word_index.find_phrases(spark, _index(spark, base), phrases)


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ten plot summaries most like each one in wording."""
    return similarity.most_similar(catalog.tf_idf(spark, base))


def word_associations(spark: SparkSession, base: str) -> DataFrame:
    """Neighbouring words that stand together more often than chance."""
    return associations.word_associations(catalog.read_documents_normalized(spark, base))


def plot_topics(spark: SparkSession, base: str) -> DataFrame:
    """Each plot summary's share in ten topics, with their most telling words."""
    return topics.document_topics(catalog.read_documents_normalized(spark, base))


def _cast(spark: SparkSession, base: str) -> DataFrame:
    return movies.read_cast(catalog.character_lines(spark, base))


def actor_distance(spark: SparkSession, base: str) -> DataFrame:
    """How many shared movies link each actor to the one with the most movies."""
    return casts.distances(_cast(spark, base))


def actor_importance(spark: SparkSession, base: str) -> DataFrame:
    """Actors weighted by the importance of those they play with."""
    return casts.importance(_cast(spark, base))


def actor_careers(spark: SparkSession, base: str) -> DataFrame:
    """Span, longest break and busiest five years of every actor."""
    return casts.careers(_cast(spark, base))


def actor_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Actor names one or two edits apart."""
    return associations.name_variants(_cast(spark, base).select(F.col("actor").alias("name")))


def genre_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Movies by genre, country and decade, with subtotals."""
    return genres.genre_rollup(movies.read_movies(catalog.movie_lines(spark, base)))


def documents_with_genres(spark: SparkSession, base: str) -> DataFrame:
    """``(doc_id, text, genres)`` of the plot summaries whose movie's genres can be read."""
    return movies.add_genres(catalog.read_documents(spark, base), catalog.movie_lines(spark, base))


def genre_prediction(spark: SparkSession, base: str) -> DataFrame:
    """Probability of every genre for each fifth document, learned from the others.

    The model is saved and read again; its log loss on the held-out documents is logged.
    """
    documents = documents_with_genres(spark, base)
    held_out = F.col("doc_id") % 5 == 0
    path = fs.fresh_dir(spark, "genre-model")
    genres.save_genre_model(documents.where(~held_out), path, inputs=[base])
    predicted = genres.predict_genres(spark, path, documents.where(held_out)).checkpoint()
    _log.warning("log loss on held-out documents: %s", genres.log_loss(predicted, documents.where(held_out)))
    return predicted


def movie_catalog(spark: SparkSession, base: str) -> DataFrame:
    """One typed record per movie, the latest landed line winning."""
    return movies.read_catalog(catalog.movie_lines(spark, base))


def movie_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Titles, cast size and plot length of every movie in any of the tables."""
    return profiles.movie_profiles(catalog.read_documents_normalized(spark, base), catalog.read_movie_titles(spark, base), catalog.read_character_actors(spark, base))


def character_mentions(spark: SparkSession, base: str) -> DataFrame:
    """How often each movie's summary names each of its characters."""
    names = tsv.read_tsv_fields(catalog.character_lines(spark, base), 0, 3, on_malformed="drop")
    return profiles.character_mentions(catalog.read_documents_normalized(spark, base), names)
