"""Tagged union and full outer cogroup of two ``(key, value)`` inputs.

A cogroup yields one row per key found on either side, holding every value
of both sides: a key with m left and n right rows gives m + n values, never
m x n pairs. Keys compare as exact text, so ``007``, ``7`` and `` 7`` are
three keys.

Hot keys: rows are first counted per ``(key, side, value)``, a shuffle that
spreads one key's rows over many tasks and folds repeated values into one
row each. Only the distinct values of a key then meet in the task that
builds its row, and the repeats are expanded there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEFT, RIGHT = 1, 2


def tagged_union(left: DataFrame, right: DataFrame) -> DataFrame:
    """Bag union of two ``(key, value)`` inputs as ``(key, value, src)``.

    ``src`` is 1 for the left rows and 2 for the right; a null value
    becomes ``''``.
    """

    def tag(df: DataFrame, src: int) -> DataFrame:
        return df.select(
            F.col("key"), F.coalesce(F.col("value"), F.lit("")).alias("value"), F.lit(src).alias("src")
        )

    return tag(left, LEFT).unionByName(tag(right, RIGHT))


def _value_counts(tagged: DataFrame) -> DataFrame:
    return tagged.groupBy("key", "src", "value").agg(F.count(F.lit(1)).alias("copies"))


def _expand(items) -> object:
    """``array<struct<value, copies>>`` to the flat list of values with repeats."""
    return F.flatten(F.transform(items, lambda x: F.array_repeat(x["value"], x["copies"].cast("int"))))


def order_within_group(tagged: DataFrame) -> DataFrame:
    """``(key, pos, src, value)``: each key's values, left first, each side by value.

    Positions come from running totals over the folded values, so no key's
    values are gathered in an array and a large key can spill to disk.
    """
    before = Window.partitionBy("key").orderBy("src", "value").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("copies").over(before), F.lit(0))
    placed = _value_counts(tagged).withColumn("first", first)
    return placed.select(
        "key", F.explode(F.sequence("first", F.col("first") + F.col("copies") - 1)).alias("pos"), "src", "value"
    )


def cogroup(left: DataFrame, right: DataFrame, ordered: bool = False) -> DataFrame:
    """``(key, left, right)``: each side's values sorted by code point.

    Repeats and empty strings keep their slots; an absent side is an empty
    array, never null. With ``ordered`` the rows come out in key order: the
    value counts are range-partitioned by key before they are gathered, so
    the same exchange serves the grouping and the order.
    """
    counted = _value_counts(tagged_union(left, right))
    if ordered:
        counted = counted.repartitionByRange(F.col("key"))

    def side(src: int):
        return F.sort_array(F.collect_list(F.when(F.col("src") == src, F.struct("value", "copies"))))

    grouped = counted.groupBy("key").agg(side(LEFT).alias("l"), side(RIGHT).alias("r"))
    out = grouped.select("key", _expand(F.col("l")).alias("left"), _expand(F.col("r")).alias("right"))
    return out.sortWithinPartitions("key") if ordered else out


def cogroup_join(left: DataFrame, right: DataFrame, sep: str = ",", ordered: bool = False) -> DataFrame:
    """``(key, joined)``: left values, then right values, joined by ``sep``.

    Nothing is escaped, so a value holding ``sep`` cannot be split back;
    :func:`cogroup` keeps the lossless arrays. ``ordered`` as in :func:`cogroup`.
    """
    return cogroup(left, right, ordered).select(
        "key", F.array_join(F.concat("left", "right"), sep).alias("joined")
    )


def concat_by_key(tagged: DataFrame, sep: str = ",") -> DataFrame:
    """Join each key's values into one string, ordered by ``src`` then value."""
    items = F.sort_array(F.collect_list(F.struct("src", "value", "copies")))
    return _value_counts(tagged).groupBy("key").agg(F.array_join(_expand(items), sep).alias("joined"))


def orphan_join_keys(left: DataFrame, right: DataFrame, names: tuple[str, str] = ("movie", "character")) -> DataFrame:
    """Keys found on exactly one side: ``(key, side, n_values)``.

    A plain two-phase count per key; no value lists are built.
    """
    counts = tagged_union(left, right).groupBy("key").agg(
        F.count(F.when(F.col("src") == LEFT, 1)).alias("n_left"),
        F.count(F.when(F.col("src") == RIGHT, 1)).alias("n_right"),
    )
    return counts.where((F.col("n_left") == 0) != (F.col("n_right") == 0)).select(
        "key",
        F.when(F.col("n_left") > 0, F.lit(names[0])).otherwise(F.lit(names[1])).alias("side"),
        F.greatest("n_left", "n_right").alias("n_values"),
    )
