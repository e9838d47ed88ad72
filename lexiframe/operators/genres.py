"""Genres of movies: counts with subtotals, and prediction from plot summaries.

The predictor holds, for each word and genre, how much more often than usual documents
with the word have the genre. A document's evidence for a genre is the mean over its
words. Its weight against the genre's overall share is chosen on documents that the word
table wasn't counted from. Everything is counted for all genres at once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiframe.operators.tokenize import distinct_words
from lexiframe.sources.sinks import check_output_location

_SMOOTHING = 5.0
_STRENGTHS = (0.0, 0.25, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0)
_TUNING_PART = 5


def genre_rollup(movies: DataFrame) -> DataFrame:
    """``(level, genre, country, decade, n_movies)``: movies with subtotals.

    ``movies`` is read by :func:`lexiframe.sources.movies.read_movies`. A movie counts once
    in every group it belongs to. ``level`` is the number of columns grouped by: 3, 2 (genre
    and country), 1 (genre) or 0 (all). A missing genre, country or decade is a null of its own.
    """
    decade = (F.col("year") - F.col("year") % 10).alias("decade")
    rows = movies.select("movie_id", decade, "countries", F.explode_outer("genres").alias("genre")).select("movie_id", "decade", "genre", F.explode_outer("countries").alias("country"))
    totals = rows.distinct().rollup("genre", "country", "decade").agg(F.count_distinct("movie_id").alias("n_movies"), F.grouping_id().alias("left_out"))
    return totals.select((3 - F.bit_count("left_out")).cast("int").alias("level"), "genre", "country", "decade", "n_movies")


def _count(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(genre, odds)`` over all documents, and each word's ``lift`` for every genre it was seen with."""
    n_documents = F.lit(documents.select("doc_id").distinct().count())
    labelled = documents.select("doc_id", F.explode("genres").alias("genre")).distinct()
    genres = labelled.groupBy("genre").agg(F.count("*").alias("n")).select("genre", ((F.col("n") + 0.5) / (n_documents + 1)).alias("share"))
    words = distinct_words(documents).distinct()
    spread = words.groupBy("word").agg(F.count("*").alias("n_word"))
    together = words.join(labelled, "doc_id").groupBy("word", "genre").agg(F.count("*").alias("n_both"))
    # A genre never seen with a word has the word's base, the logarithm of the smoothing alone.
    base = F.log(_SMOOTHING / (F.col("n_word") + _SMOOTHING))
    lift = F.log((F.col("n_both") + _SMOOTHING * F.col("share")) / (_SMOOTHING * F.col("share")))
    known = together.join(genres, "genre").select("word", "genre", lift.alias("lift"))
    table = spread.select("word", F.lit(None).cast("string").alias("genre"), base.alias("lift")).unionByName(known)
    return genres, table


def _evidence(documents: DataFrame, genres: DataFrame, table: DataFrame) -> DataFrame:
    """``(doc_id, genre, odds, evidence)`` for every document and genre."""
    words = distinct_words(documents).distinct()
    sums = words.join(table, "word").groupBy("doc_id", "genre").agg(F.sum("lift").alias("lift"), F.count("*").alias("n"))
    bases = sums.where("genre is null").select("doc_id", F.col("lift").alias("base"), F.col("n").alias("n_words"))
    odds = F.log(F.col("share") / (1 - F.col("share")))
    every = documents.select("doc_id").distinct().crossJoin(genres.select("genre", odds.alias("odds"))).join(bases, "doc_id", "left")
    mean = (F.col("base") + F.coalesce("lift", F.lit(0.0))) / F.col("n_words")
    return every.join(sums.where("genre is not null").select("doc_id", "genre", "lift"), ["doc_id", "genre"], "left").select("doc_id", "genre", "odds", F.coalesce(mean, F.lit(0.0)).alias("evidence"))


def _probability(strength):
    return 1 / (1 + F.exp(-(F.col("odds") + strength * F.col("evidence"))))


def log_loss(predictions: DataFrame, documents: DataFrame) -> float | None:
    """Mean log loss of ``(doc_id, genre, probability)`` against the documents' own ``genres``."""
    return _losses(predictions, documents, [F.col("probability")])[0]


def _losses(predictions: DataFrame, documents: DataFrame, probabilities: Iterable) -> list[float | None]:
    truth = documents.select("doc_id", F.explode("genres").alias("genre"), F.lit(True).alias("has")).distinct()
    rated = predictions.join(truth, ["doc_id", "genre"], "left")
    bounded = [F.least(F.greatest(p, F.lit(1e-15)), F.lit(1 - 1e-15)) for p in probabilities]
    return list(rated.agg(*[F.avg(-F.log(F.when(F.col("has"), p).otherwise(1 - p))).alias(f"loss_{i}") for i, p in enumerate(bounded)]).first())


def save_genre_model(documents: DataFrame, path: str, inputs: Iterable[str] = ()) -> float:
    """Learn from ``(doc_id, text, genres)`` and write the model to the folder ``path``, replacing it.

    ``genres`` is an array. Rows that share an id are one document. Returns the weight given to the words; 0 means that they tell
    nothing and every document gets the genres' shares.
    """
    check_output_location(documents, path, inputs)
    documents = documents.checkpoint()
    tuning = F.pmod(F.xxhash64("doc_id"), F.lit(_TUNING_PART)) == 0
    tried = _evidence(documents.where(tuning), *_count(documents.where(~tuning)))
    losses = _losses(tried, documents, map(_probability, _STRENGTHS))
    strength = min(zip((x if x is not None else 0.0 for x in losses), _STRENGTHS, strict=True))[1]
    genres, table = _count(documents)
    table.write.mode("overwrite").parquet(f"{path}/words")
    genres.withColumn("strength", F.lit(strength)).write.mode("overwrite").parquet(f"{path}/genres")
    return strength


def predict_genres(spark: SparkSession, path: str, documents: DataFrame) -> DataFrame:
    """``(doc_id, genre, probability)`` for every document and every genre of a saved model."""
    genres = spark.read.parquet(f"{path}/genres")
    strength = genres.agg(F.max("strength")).first()[0] or 0.0
    found = _evidence(documents, genres, spark.read.parquet(f"{path}/words"))
    return found.select("doc_id", "genre", _probability(strength).alias("probability"))
