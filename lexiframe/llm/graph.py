"""Helpers on keys and links that stay distributed: components and fixed-size key filters."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 23


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every linked node; the component is its smallest node.

    Links are turned, by joins, into stars around ever smaller nodes until
    nothing changes, which takes a number of rounds logarithmic in the
    longest chain. Each round is a checkpoint, so lineage stays short.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct().checkpoint()
    before = None
    while before != (now := edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()):
        before = now
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        below = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(below, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(below.select("u", "m"))
        edges = small.where("u <> v").distinct().checkpoint()
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def key_filter(keys: DataFrame, key: str) -> np.ndarray:
    """A bitmap of fixed size that has the bit of every key, whatever their number.

    It lets a task leave out rows early; rows that pass by chance are left to
    the join that follows.
    """
    bit = F.pmod(key, F.lit(FILTER_BITS))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 32).cast("int"))
    words = keys.groupBy(F.floor(bit / 32).cast("int").alias("word")).agg(F.bit_or(mask).alias("bits")).toPandas()
    bitmap = np.zeros(FILTER_BITS // 32, np.uint32)
    bitmap[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint32)
    return np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each 64-bit key may be among those of the filter."""
    return bitmap[np.mod(keys.astype(np.int64), len(bitmap))]
