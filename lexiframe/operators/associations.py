"""Words that stand together, and names that nearly equal each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiframe.functions import text as tx

_SHORT_NAME = 40


def word_associations(docs: DataFrame, least: float = 10.83) -> DataFrame:
    """``(word, next_word, n, score)``: pairs of neighbouring words found together more than by chance.

    The score is the log-likelihood ratio of the pair's four counts: rows of text where
    the first word does or doesn't stand before the second or another one. 10.83 is reached
    by chance in 0.1% of pairs. Words are normalized; a pair doesn't cross text rows.

    Pairs are counted once; the totals of first and of second words are sums over those counts.
    """
    words = F.transform(tx.normalized_tokens("text"), tx.lower_token)
    texts = docs.select(words.alias("words"))
    following = F.arrays_zip(F.slice("words", 1, F.size("words") - 1).alias("word"), F.slice("words", 2, F.size("words")).alias("next_word"))
    pairs = texts.where(F.size("words") > 1).select(F.explode(following).alias("pair")).groupBy("pair.word", "pair.next_word").agg(F.count("*").alias("n")).checkpoint()
    total = F.lit(pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]).cast("double")
    firsts = pairs.groupBy("word").agg(F.sum("n").alias("a"))
    seconds = pairs.groupBy("next_word").agg(F.sum("n").alias("b"))
    n, a, b = (F.col(c).cast("double") for c in ("n", "a", "b"))
    cells = [(n, a, b), (a - n, a, total - b), (b - n, total - a, b), (total - a - b + n, total - a, total - b)]
    score = 2 * sum((F.when(o > 0, o * F.log(o * total / (row * column))).otherwise(0.0) for o, row, column in cells), F.lit(0.0))
    scored = pairs.join(firsts, "word").join(seconds, "next_word").where(n * total > a * b)
    return scored.select("word", "next_word", "n", score.alias("score")).where(F.col("score") >= least)


def _without_one(text):
    """Every string that ``text`` becomes by losing one character."""
    return F.transform(F.sequence(F.lit(1), F.char_length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))))


def name_variants(names: DataFrame) -> DataFrame:
    """``(name, variant, edits)``: all pairs of different names one or two edits apart.

    ``names`` has a column ``name``. An edit inserts, deletes or replaces a character.
    Of two such names, each loses at most two characters to become the same string, so
    short names meet by what is left of them after up to two losses. Long names would have
    too many of those. They are cut into three parts instead: two edits leave one part
    whole, moved by two places at most. Both ways find every pair; the edits are then counted.
    """
    # A name becomes hundreds of rows, so few bytes of names are spread over all tasks.
    names = names.select("name").where("name <> ''").distinct().repartition(int(names.sparkSession.conf.get("spark.sql.shuffle.partitions")), "name").checkpoint()
    size = F.char_length("name")
    one = F.array_distinct(F.concat(F.array("name"), _without_one(F.col("name"))))
    two = F.array_distinct(F.concat(F.array("name"), F.flatten(F.transform(one, lambda x: F.when(x == "", F.array(x)).otherwise(F.concat(F.array(x), _without_one(x)))))))
    left = names.where(size <= _SHORT_NAME).select("name", F.explode(two).alias("left"))
    pairs = left.join(left.withColumnRenamed("name", "variant"), "left").where("name < variant").select("name", "variant")

    # A name of n characters is cut at n / 3 and 2n / 3; the other may have up to two more or fewer.
    long, places = names.where(size >= _SHORT_NAME - 1), range(-2, 3)
    ways = F.array(*[F.struct(F.lit(more).alias("more"), F.lit(k).alias("k"), F.lit(move).alias("move")) for more in places for k in range(3) for move in places])
    cut = lambda k: F.floor(F.col("n") * k / 3).cast("int")
    parts = (
        long.select("name", F.explode(ways).alias("way"))
        .select("name", "way.*", (size + F.col("way.more")).alias("n"))
        .select("name", "n", "k", F.substring("name", cut(F.col("k")) + 1 + F.col("move"), cut(F.col("k") + 1) - cut(F.col("k"))).alias("part"), ((F.col("more") == 0) & (F.col("move") == 0)).alias("own"))
    )
    own = parts.where("own").drop("own")
    sought = parts.drop("own").distinct().withColumnRenamed("name", "variant")
    pairs = pairs.union(own.join(sought, ["n", "k", "part"]).select(F.least("name", "variant"), F.greatest("name", "variant")).where("name <> variant"))
    edits = F.levenshtein("name", "variant", 2)
    return pairs.distinct().select("name", "variant", edits.alias("edits")).where("edits between 1 and 2")
