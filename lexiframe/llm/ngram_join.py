"""Exact similarity join on word n-gram sets by vertical partitioning.

All n-grams have one global order, that of their hashes. It is cut into
fragments; the overlap of a candidate pair is counted in each fragment on its
own and summed per pair.

Candidates come from prefixes: two sets that share enough n-grams also share
some among the first ones of each. Texts that share none there drop out before
their whole sets are shuffled. Of the others, those go on whose n-grams stand
often enough in other texts, and meet where they share one of their rarest; a
passage that many texts hold doesn't bring these together. Links are found in two steps so that a large group of
near copies isn't expanded into all pairs: first each text is compared with one
central text per shared n-gram; then only texts of different components are
compared with each other. No link between different components is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiframe.llm.arrow_text import mixed
from lexiframe.llm.graph import connected_components, key_filter, may_hold
from lexiframe.llm.shingles import shingle_sets

WORDS = 5
FRAGMENTS = 4
_SPARE = 10  # a prefix is longer by this part of its set than the shortest that works


def _set_key(grams: np.ndarray) -> int:
    """One signed 64-bit number for a whole set."""
    return int(mixed(np.array([mixed(grams).sum(dtype=np.uint64) + np.uint64(len(grams))])).view(np.int64)[0])


def _signatures(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), _set_key(s) if len(s) else None) for s in shingle_sets(batch.column("text"), n)]
            added = [pa.array([x[0] for x in sets], pa.int64()), pa.array([x[1] for x in sets], pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("rest"), *added], names=["rest", "n_shingles", "set_key"])

    return run


def _grams(n: int, first, wanted: np.ndarray | None = None):
    """The first ``first(size)`` n-grams of each set, one row each; of all sets or of wanted ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, keys, grams = set(), [], []
            for s in shingle_sets(batch.column(0), n):
                if len(s) and (key := _set_key(s)) not in seen and (wanted is None or may_hold(wanted, np.array([key]))[0]):
                    seen.add(key)
                    keys.append(key)
                    grams.append(s[: first(len(s))])
            if keys:
                repeated = np.repeat(np.array(keys), [len(g) for g in grams])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(grams).view(np.int64)), pa.array(repeated)], names=["gram", "set_key"])

    return run


def _shared_grams(grams: DataFrame) -> DataFrame:
    """Rows ``(gram, set_key, uses)`` of the n-grams that at least two different sets hold."""
    by_gram = Window.partitionBy("gram")
    different = F.min("set_key").over(by_gram) != F.max("set_key").over(by_gram)
    return grams.select("gram", "set_key", F.count("*").over(by_gram).alias("uses"), different.alias("shared")).where("shared").drop("shared").distinct()


def _segments(n: int, wanted: np.ndarray):
    """The sets that candidates need, one row per set and fragment of the global order."""
    cuts = np.array([(k << 64) // FRAGMENTS for k in range(1, FRAGMENTS)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, rows = set(), []
            for s in shingle_sets(batch.column(0), n):
                if len(s) and (key := _set_key(s)) not in seen and may_hold(wanted, np.array([key]))[0]:
                    seen.add(key)
                    parts = np.split(s, np.searchsorted(s, cuts))
                    rows += [(key, len(s), k, part.tobytes()) for k, part in enumerate(parts)]
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            types = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["set_key", "size", "fragment", "grams"])

    return run


def _count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("grams_a").to_pylist(), batch.column("grams_b").to_pylist(), strict=True)
        shared = [len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True)) for x, y in pairs]
        yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in ("a", "b", "both")), pa.array(shared, pa.int64())], names=["a", "b", "both", "shared"])


def _links(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The candidate pairs ``(a, b)`` of set keys that are similar enough."""
    pairs = pairs.checkpoint()
    keys = pairs.select(F.explode(F.array("a", "b")).alias("key"))
    segments = texts.mapInArrow(_segments(n, key_filter(keys, "key")), "set_key bigint, size bigint, fragment int, grams binary")
    segments = segments.join(keys.distinct(), F.col("set_key") == F.col("key"), "left_semi").dropDuplicates(["set_key", "fragment"])
    side = lambda k: segments.select(F.col("set_key").alias(k), "fragment", F.col("size").alias(f"size_{k}"), F.col("grams").alias(f"grams_{k}"))
    met = pairs.join(side("a"), "a").join(side("b"), ["b", "fragment"]).select("a", "b", (F.col("size_a") + F.col("size_b")).alias("both"), "grams_a", "grams_b")
    partial = met.mapInArrow(_count_shared, "a bigint, b bigint, both bigint, shared bigint")
    summed = partial.groupBy("a", "b", "both").agg(F.sum("shared").alias("shared"))
    return summed.where(100 * F.col("shared") >= percent * (F.col("both") - F.col("shared"))).select("a", "b")


def near_duplicate_groups(documents: DataFrame, text: str = "text", n: int = WORDS, percent: int = 75) -> DataFrame:
    """Give every row the number of its distinct word n-grams and the key of its group.

    Two texts are linked when their n-gram sets have a Jaccard similarity of at
    least ``percent``; a group is everything that links reach. A text shorter
    than ``n`` words is one n-gram. Null texts and texts without words are linked
    with nothing and have 0 n-grams and a null ``group_key``. All rows are kept,
    repeated ones included; columns named ``n_shingles``, ``set_key`` or
    ``group_key`` are replaced. The text itself isn't returned.
    """
    documents = documents.drop("n_shingles", "set_key", "group_key")
    rest = [k for k in documents.columns if k != text]
    packed = documents.select(F.struct(F.lit(True).alias("_row"), *[F.col(f"`{k}`") for k in rest]).alias("rest"), F.col(text).alias("text"))
    schema = f"rest {packed.schema['rest'].dataType.simpleString()}, n_shingles bigint, set_key bigint"
    sized = packed.mapInArrow(_signatures(n), schema).checkpoint()
    texts = packed.select("text")

    sizes = sized.where("set_key is not null").select("set_key", F.col("n_shingles").alias("size")).distinct()
    overlap = F.ceil(percent * F.col("size") / 100)

    prefix = lambda size: size - -(-percent * size // 100) + size // _SPARE + 1
    met = _shared_grams(texts.mapInArrow(_grams(n, prefix), "gram bigint, set_key bigint")).groupBy("set_key").count().join(sizes, "set_key")
    met = met.where(F.col("count") > F.floor(overlap / _SPARE)).select("set_key").checkpoint()

    whole = texts.mapInArrow(_grams(n, lambda size: size, key_filter(met, "set_key")), "gram bigint, set_key bigint")
    by_set = Window.partitionBy("set_key")
    reach = F.count("*").over(by_set) - F.row_number().over(by_set.orderBy("uses", "gram")) + 1
    rare = (
        _shared_grams(whole)
        .select("gram", "set_key", F.count("*").over(by_set).alias("n_shared"), reach.alias("reach"))
        .join(sizes, "set_key")
        .where(F.col("reach") >= overlap)
        .select("gram", "set_key", "size", "reach", (F.col("n_shared") / F.col("size")).alias("central"))
        .checkpoint()
    )

    central = rare.groupBy("gram").agg(F.max(F.struct("central", "set_key")).alias("hub"))
    stars = rare.join(central, "gram").select(F.greatest("set_key", "hub.set_key").alias("a"), F.least("set_key", "hub.set_key").alias("b")).where("a <> b").distinct()
    links = _links(stars, texts, n, percent).checkpoint()

    groups = connected_components(links)
    placed = rare.join(groups, rare["set_key"] == groups["node"], "left").select("gram", "set_key", "size", "reach", F.coalesce("component", "set_key").alias("component"))
    split = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("gram")
    left = placed.join(split, "gram").checkpoint()
    x, y = left.alias("x"), left.alias("y")
    apart = x.join(y, "gram").where(
        (F.col("x.set_key") > F.col("y.set_key"))
        & (F.col("x.component") != F.col("y.component"))
        & ((100 + percent) * F.least("x.reach", "y.reach") >= percent * (F.col("x.size") + F.col("y.size")))
    )
    more = _links(apart.select(F.col("x.set_key").alias("a"), F.col("y.set_key").alias("b")).distinct().exceptAll(stars), texts, n, percent)
    groups = connected_components(links.union(more))
    return sized.join(groups, sized["set_key"] == groups["node"], "left").select(
        *[F.col("rest")[k].alias(k) for k in rest], "n_shingles", F.coalesce("component", "set_key").alias("group_key")
    )


def keep_one_per_group(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and repeated rows once.

    Texts without words have no group; they all stay, but for repeated rows. A
    null id comes first.
    """
    keyed = documents.withColumn("_text_key", F.xxhash64(text))
    grouped = near_duplicate_groups(keyed.select(F.col(doc_id).alias("_id"), "_text_key", text), text)
    one = F.struct("_id", "_text_key")
    first = grouped.where("group_key is not null").groupBy("group_key").agg(F.min(one).alias("one")).select("one.*")
    stay = first.union(grouped.where("group_key is null").select("_id", "_text_key").distinct())
    matched = keyed.alias("d").join(stay.alias("s"), F.col(f"d.{doc_id}").eqNullSafe(F.col("s._id")) & (F.col("d._text_key") == F.col("s._text_key")), "left_semi")
    return matched.dropDuplicates([doc_id, "_text_key"]).select(documents.columns)
