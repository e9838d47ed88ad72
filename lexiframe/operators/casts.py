"""Actors and the casts they share: distance, importance, careers.

All functions take ``(movie, actor)`` rows. Two actors are linked when a movie has both,
but the links are never written out: one very large cast would make far too many of them.
Whatever passes between actors passes through the movie, in two joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_STEPS = 4  # of passing importance on between two checkpoints


def distances(cast: DataFrame) -> DataFrame:
    """``(actor, distance)``: links from the actor with the most movies; null if none lead there.

    A breadth-first search: each step goes from the actors reached last to their movies not
    seen yet, and on to the actors there who haven't been reached. Every movie is opened once.
    The start is the first name, by code point, among those with the most movies.
    """
    cast = cast.select("movie", "actor").distinct().checkpoint()
    movies = cast.groupBy("actor").agg(F.count("*").alias("n"))
    reached = movies.orderBy(F.desc("n"), "actor").limit(1).select("actor", F.lit(0).alias("distance")).checkpoint()
    last, left, step = reached, cast, 0
    while not last.isEmpty():
        step += 1
        opened = left.join(last, "actor", "left_semi").select("movie").distinct()
        # Of the casts left, only those not opened yet can lead on.
        both = left.join(opened.withColumn("opened", F.lit(True)), "movie", "left").checkpoint()
        left = both.where("opened is null").select("movie", "actor")
        last = both.where("opened").select("actor").distinct().join(reached, "actor", "left_anti").select("actor", F.lit(step).alias("distance")).checkpoint()
        reached = reached.union(last)
        if step % 10 == 0:
            reached = reached.checkpoint()
    return movies.select("actor").join(reached, "actor", "left")


def importance(cast: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``(actor, importance)``: actors who play with important actors are important.

    An actor hands their importance to their movies in equal parts; a movie hands the mean
    of what it gets to each of its cast. Of what arrives, ``damping`` counts, and the rest is
    the same for all. This is repeated until what could still change is within ``tolerance``
    of every value. Importance averages 1.
    """
    cast = cast.select("movie", "actor").distinct()
    sizes = cast.groupBy("actor").agg(F.count("*").alias("n_movies"))
    cast = cast.join(sizes, "actor").checkpoint()
    scores, left = sizes.select("actor", F.lit(1.0).alias("importance")), 1.0
    while left > tolerance:
        for _ in range(_STEPS):
            last = scores
            given = cast.join(scores, "actor").groupBy("movie").agg(F.avg(F.col("importance") / F.col("n_movies")).alias("mean"))
            scores = cast.join(given, "movie").groupBy("actor").agg((F.lit(1 - damping) + damping * F.sum("mean")).alias("importance"))
        both = scores.join(last.withColumnRenamed("importance", "before"), "actor").checkpoint()
        change = both.agg(F.max(F.abs(F.col("importance") - F.col("before")) / F.col("importance"))).first()[0] or 0.0
        # Each further step changes at most ``damping`` of what the one before did.
        scores, left = both.select("actor", "importance"), change * damping / (1 - damping)
    return scores


def careers(cast: DataFrame) -> DataFrame:
    """Each actor's career from ``(movie, actor, year)`` rows, one row per actor with a dated movie.

    A movie's year is the smallest given for it. ``longest_gap`` is the largest number of
    years between a movie and the next, ``busiest_five`` the most movies in five calendar
    years in a row.
    """
    years = cast.where("year is not null").groupBy("movie").agg(F.min("year").alias("year"))
    movies = cast.select("movie", "actor").distinct().join(years, "movie").groupBy("actor", "year").agg(F.count("*").alias("n"))
    in_order = Window.partitionBy("actor").orderBy("year")
    dated = movies.select(
        "actor",
        "year",
        "n",
        (F.col("year") - F.lag("year").over(in_order)).alias("gap"),
        F.sum("n").over(in_order.rangeBetween(-4, 0)).alias("five"),
    )
    return dated.groupBy("actor").agg(
        F.sum("n").alias("n_movies"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap"),
        F.max("five").alias("busiest_five"),
    )
