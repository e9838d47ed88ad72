"""Plots, metadata and casts brought together by movie id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiframe.functions import text as tx


def _movie_id(key: str):
    """An id in metadata as plot lines have it: leading zeros and spaces don't count."""
    return tx.parse_id(tx.id_head(key, tx.NORMALIZED))


def movie_profiles(docs: DataFrame, titles: DataFrame, actors: DataFrame) -> DataFrame:
    """``(movie_id, titles, n_actors, n_words)`` of every id found in any of the three inputs.

    ``docs`` has ``doc_id`` and ``text``, the others ``key`` and ``value``. Titles are
    distinct and sorted; ``n_actors`` counts distinct names that aren't empty; ``n_words``
    adds up all of the movie's text rows. Names are made distinct before they meet by
    movie, so a very large cast is counted by many tasks.
    """
    words = docs.groupBy(F.col("doc_id").alias("movie_id")).agg(F.sum(tx.count_normalized_tokens("text")).alias("n_words"))
    named = titles.select(_movie_id("key").alias("movie_id"), "value").where("movie_id is not null").groupBy("movie_id").agg(F.array_sort(F.collect_set("value")).alias("titles"))
    cast = actors.select(_movie_id("key").alias("movie_id"), "value").where("movie_id is not null").distinct()
    sizes = cast.groupBy("movie_id").agg(F.count_if(F.col("value") != "").alias("n_actors"))
    joined = named.join(sizes, "movie_id", "full").join(words, "movie_id", "full")
    return joined.select("movie_id", F.coalesce("titles", F.array().cast("array<string>")).alias("titles"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_actors", "n_words")])


def character_mentions(docs: DataFrame, characters: DataFrame) -> DataFrame:
    """``(movie_id, character, n_mentions)``: how often a movie's text names each of its characters.

    ``characters`` has ``key``, the movie's id, and ``value``, the name. A mention is a place
    where one text row has all of the name's words in a row; 0 if there is none. Movies
    without text and names without words have no rows.

    Names and texts meet word by word, at the place where the name would begin, so a movie
    with very many characters isn't compared with its text name by name.
    """
    names = characters.select(_movie_id("key").alias("movie_id"), F.col("value").alias("character")).where("movie_id is not null").distinct()
    names = names.join(docs.select(F.col("doc_id").alias("movie_id")).distinct(), "movie_id", "left_semi")
    words = names.withColumn("n_words", tx.count_normalized_tokens("character")).where("n_words > 0").select("*", F.posexplode(tx.normalized_tokens("character")).alias("at", "word")).withColumn("word", tx.lower_token("word"))
    texts = docs.select(F.col("doc_id").alias("movie_id"), "text", F.monotonically_increasing_id().alias("row"))
    tokens = texts.select("movie_id", "row", F.posexplode(tx.normalized_tokens("text")).alias("place", "word")).withColumn("word", tx.lower_token("word"))
    met = tokens.join(words, ["movie_id", "word"]).groupBy("movie_id", "character", "n_words", "row", (F.col("place") - F.col("at")).alias("begin")).count()
    mentions = met.where("count = n_words").groupBy("movie_id", "character").agg(F.count("*").alias("n_mentions"))
    return words.where("at = 0").select("movie_id", "character").join(mentions, ["movie_id", "character"], "left").fillna(0, ["n_mentions"])
