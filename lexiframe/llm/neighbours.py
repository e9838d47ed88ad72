"""Approximate nearest neighbours by cosine on a neighbour graph.

NN-descent improves a first graph in rounds: neighbours of one node are likely to
be neighbours of each other, so each node's surroundings are joined with their
vectors, compared, and the better links kept. A search walks the graph from a few
entry nodes, always on from the best nodes found so far.

Equal vectors are one node; its smallest ids stand for all its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_GROUP = 1024
_LINKS = "node bigint, near bigint, sim float"


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each vector's direction as bytes, a float per component: near copies differ too little for fewer bits."""
    for batch in batches:
        vectors = _matrix(batch.column("vector"))
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        units = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([u.tobytes() for u in units], pa.binary())], names=[*batch.schema.names, "unit"])


def _stacked(units) -> np.ndarray:
    return np.frombuffer(b"".join(units), np.float32).reshape(len(units), -1)


def distinct_vectors(vectors: DataFrame, vec_id: str, vector: str, copies: int) -> DataFrame:
    """``(node, ids, vector, unit)``: each usable vector once, with its ``copies`` smallest ids.

    Nulls, zero vectors and those with a null or non-finite component are left
    out, and so are vectors of another length than the most frequent one.
    """
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    usable = vectors.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull()).where(finite).select(F.col(vec_id).cast("long").alias("id"), x.alias("vector"))
    length = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.where(F.size("vector") == (length["n"] if length else 0)).withColumn("key", F.xxhash64("vector"))
    ranked = usable.withColumn("rank", F.row_number().over(Window.partitionBy("key").orderBy("id"))).where(F.col("rank") <= copies)
    nodes = ranked.groupBy("key").agg(F.min("id").alias("node"), F.sort_array(F.collect_list("id")).alias("ids"), F.first("vector").alias("vector"))
    return nodes.drop("key").mapInArrow(_units, "node bigint, ids array<bigint>, vector array<double>, unit binary")


def _best(links: DataFrame, k: int, by: str = "node", other: str = "near") -> DataFrame:
    ranked = links.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(F.desc("sim"), other)))
    return ranked.where(F.col("rank") <= k).drop("rank")


def _compare_group(k: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        vectors, nodes = _stacked(group["unit"].tolist()), group["node"].to_numpy()
        sims, most = vectors @ vectors.T, min(k, len(nodes) - 1)
        np.fill_diagonal(sims, -2)
        near = np.argpartition(-sims, most, axis=1)[:, :most]
        return pd.DataFrame({"node": np.repeat(nodes, most), "near": nodes[near].ravel(), "sim": np.take_along_axis(sims, near, 1).ravel()})

    return run


def _first_graph(nodes: DataFrame, k: int, splits: int) -> DataFrame:
    """Links within groups of vectors that lie on the same sides of random planes.

    Every vector is in one group of each of ``splits`` such splits. Planes through
    the origin don't part a dense group of vectors, so sides with too many vectors are
    split again at their own medians. What is still too large is dealt by a hash,
    in each split anew; a group has at most about ``2 * _GROUP`` vectors.
    """
    n_planes = max(0, int(np.log2(max(nodes.count() / _GROUP, 1))))

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, rng = _stacked(batch.column("unit").to_pylist()), np.random.default_rng(0)
            for turn in range(splits):
                along = vectors @ rng.standard_normal((vectors.shape[1], 2 * n_planes))
                side = ((along[:, :n_planes] > 0) << np.arange(n_planes)).sum(axis=1)
                columns = [pa.array(side + (turn << n_planes), pa.int64()), pa.array(list(along[:, n_planes:]), pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=["node", "unit", "side", "along"])

    parts = F.ceil(F.count("*") / (2 * _GROUP))
    placed = nodes.select("node", "unit").mapInArrow(sides, "node bigint, unit binary, side bigint, along array<double>").checkpoint()
    medians = F.array(*[F.percentile_approx(F.col("along")[i], 0.5, 1000) for i in range(n_planes)]).cast("array<double>")
    middles = placed.groupBy("side").agg(F.ceil(F.log2(parts)).alias("cuts"), medians.alias("middle"))
    above = F.transform(F.slice(F.zip_with("along", "middle", lambda x, m: x > m), 1, F.col("cuts").cast("int")), lambda x: x.cast("string"))
    halved = placed.join(middles, "side").select("node", "unit", F.xxhash64("side", F.array_join(above, "")).alias("side"))
    sizes = halved.groupBy("side").agg(parts.alias("parts"))
    dealt = halved.join(sizes, "side").withColumn("part", F.pmod(F.xxhash64("node", "side"), "parts"))
    links = dealt.groupBy("side", "part").applyInPandas(_compare_group(k), _LINKS)
    return _best(links.groupBy("node", "near").agg(F.max("sim").alias("sim")), k).checkpoint()


def _around(links: DataFrame, k: int) -> DataFrame:
    """``(node, near, is_new)``: each node's links and the best ones that lead to it."""
    back = _best(links, k, "near", "node").select(F.col("near").alias("node"), F.col("node").alias("near"), "is_new")
    return links.select("node", "near", "is_new").union(back).groupBy("node", "near").agg(F.max("is_new").alias("is_new"))


def _compare_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Better links between the nodes around each node; two that both were there before have been compared."""
    for whole in batches:
        for first in range(0, len(whole), 500):
            around = whole.column("around").slice(first, 500)
            size = np.diff(around.offsets.to_numpy())
            members = around.flatten()
            node, worst, is_new = (members.field(k).to_numpy(zero_copy_only=False) for k in ("near", "worst", "is_new"))
            unit = _stacked(members.field("unit").to_pylist())
            at = np.minimum(np.cumsum(size)[:, None] - size[:, None] + np.arange(size.max()), len(node) - 1)
            real = np.arange(size.max()) < size[:, None]
            sims = unit[at] @ unit[at].transpose(0, 2, 1)
            better = (sims > worst[at][:, :, None]) & real[:, :, None] & real[:, None, :] & (node[at][:, :, None] != node[at][:, None, :])
            better &= is_new[at][:, :, None] | is_new[at][:, None, :]
            row, i, j = np.nonzero(better)
            found = np.unique(np.rec.fromarrays((node[at[row, i]], node[at[row, j]], sims[row, i, j]), names="node,near,sim"))
            yield pa.RecordBatch.from_arrays([pa.array(found[k]) for k in ("node", "near", "sim")], names=["node", "near", "sim"])


def neighbour_graph(nodes: DataFrame, k: int = 24, splits: int = 16, rounds: int = 8, settled: float = 0.02) -> DataFrame:
    """``(node, near, sim, is_new)``: about the ``k`` nearest nodes of each node, by NN-descent.

    A round compares the nodes around each node, but only pairs of which one was
    linked there in the round before (``is_new``). Ends after ``rounds``, or when a
    round changes at most the share ``settled`` of the links. ``splits`` is 2 or more:
    the groups of a single one have no links between them that a round could follow.
    """
    graph = _first_graph(nodes, k, splits).withColumn("is_new", F.lit(True))
    for _ in range(rounds):
        worst = graph.groupBy("node").agg(F.when(F.count("*") >= k, F.min("sim")).otherwise(F.lit(-2.0)).cast("float").alias("worst"))
        known = nodes.select(F.col("node").alias("near"), "unit").join(worst.withColumnRenamed("node", "near"), "near")
        changed = F.max("is_new").over(Window.partitionBy("node"))
        ways = _around(graph, k).withColumn("changed", changed).where("changed")
        around = ways.join(known, "near").groupBy("node").agg(F.collect_list(F.struct("near", "worst", "unit", "is_new")).alias("around"))
        found = around.select("around").mapInArrow(_compare_surroundings, _LINKS).withColumn("is_new", F.lit(True))
        # A link found again is no new one.
        both = graph.withColumn("is_new", F.lit(False)).union(found).groupBy("node", "near").agg(F.max("sim").alias("sim"), F.min("is_new").alias("is_new"))
        graph = _best(both, k).checkpoint()
        new, links = graph.agg(F.count_if("is_new"), F.count("*")).first()
        if new <= settled * links:
            break
    return graph


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sims = (_stacked(batch.column("a").to_pylist()) * _stacked(batch.column("b").to_pylist())).sum(axis=1)
        yield pa.RecordBatch.from_arrays([batch.column("query_id"), batch.column("near"), pa.array(sims)], names=["query_id", "near", "sim"])


def _exact_score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cosine of the original vectors in double precision."""
    for batch in batches:
        a, b = (_matrix(batch.column(k)) for k in ("a", "b"))
        lengths = np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
        yield pa.RecordBatch.from_arrays([batch.column("query_id"), batch.column("near"), pa.array((a * b).sum(axis=1) / lengths)], names=["query_id", "near", "sim"])


def search(queries: DataFrame, nodes: DataFrame, graph: DataFrame, beam: int = 64, entries: int = 256, steps: int = 12) -> DataFrame:
    """``(query_id, near, sim)``: the ``beam`` best nodes that a greedy walk finds for each query.

    ``queries`` has ``query_id``, ``vector``, ``unit`` and ``start``, a node to begin
    at or null. All queries also begin at the ``entries`` nodes that come first by hash.
    In each step the neighbours of all new nodes of the beam are scored; the walk
    ends when no beam changes, or after ``steps``.
    """
    k = graph.groupBy("node").count().agg(F.max("count")).first()[0] or 1
    ways = _around(graph, k).select("node", F.col("near").alias("next")).checkpoint()
    vectors = nodes.select(F.col("node").alias("near"), F.col("unit").alias("b"))
    asked = queries.select("query_id", F.col("unit").alias("a"))
    score = lambda pairs: pairs.join(asked, "query_id").join(vectors, "near").select("query_id", "near", "a", "b").mapInArrow(_score, "query_id bigint, near bigint, sim float")

    first = nodes.select(F.col("node").alias("near")).orderBy(F.xxhash64("node")).limit(entries)
    begin = queries.where("start is not null").select("query_id", F.col("start").alias("near")).union(asked.select("query_id").join(F.broadcast(first)))
    found = _best(score(begin.distinct()), beam, "query_id").withColumn("is_new", F.lit(True)).checkpoint()
    for _ in range(steps):
        ahead = found.where("is_new").join(ways, F.col("near") == F.col("node")).select("query_id", F.col("next").alias("near")).distinct()
        scored = score(ahead.join(found, ["query_id", "near"], "left_anti"))
        found = _best(found.withColumn("is_new", F.lit(False)).union(scored.withColumn("is_new", F.lit(True))), beam, "query_id").checkpoint()
        if not found.where("is_new").limit(1).count():
            break
    exact = found.select("query_id", "near").join(queries.select("query_id", F.col("vector").alias("a")), "query_id").join(nodes.select(F.col("node").alias("near"), F.col("vector").alias("b")), "near")
    return exact.mapInArrow(_exact_score, "query_id bigint, near bigint, sim double")


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows found for each query row.

    Queries are the rows for which the condition ``is_query`` holds; all other
    rows are candidates, and so are other queries. The score is the cosine of the
    vectors in double precision; equal scores go by the smaller id. Unusable
    vectors take no part, see :func:`distinct_vectors`. Ids are whole numbers;
    rows that share an id and a vector count once.
    """
    nodes = distinct_vectors(vectors, vec_id, vector, k + 1).checkpoint()
    graph = neighbour_graph(nodes)
    asked = vectors.where(is_query).select(F.col(vec_id).cast("long").alias("query_id"), F.xxhash64(F.col(vector).cast("array<double>")).alias("key")).distinct()
    queries = asked.join(nodes.withColumn("key", F.xxhash64("vector")), "key").select("query_id", "vector", "unit", F.col("node").alias("start")).checkpoint()
    found = search(queries, nodes, graph).join(nodes.select(F.col("node").alias("near"), F.explode(F.array_distinct("ids")).alias("vec_id")), "near")
    order = Window.partitionBy("query_id").orderBy(F.desc("sim"), "vec_id")
    ranked = found.where("vec_id <> query_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", F.col("sim").alias("score"))
